"""Toxicity by a classifier chain over labelled categories.

The categories are learned one after the other. Each is a linear model of the
words a text holds and of the probabilities of the categories before it; those
are predicted out of fold while training, so that a later model learns from
probabilities as unsure as the ones it will meet.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.shared import cut_lineage, slices, texts_of

#: Labelled documents to learn from; of more, those with the least id hashes are taken.
SAMPLE_ROWS = 20_000
FOLDS = 3
#: A word counts as a sign of a category from so many standard errors; of many
#: thousand words hardly one gets there by chance.
LEAST_Z = 4.5
#: Different texts that must bear a sign out.
LEAST_TEXTS = 3
#: Least hashes by which near copies are told, how many of them make a key, and
#: the share that two near copies have in common.
HASHES = 64
KEY = 4
ALIKE = 0.6
RIDGE = 1.0

_ODD = np.random.default_rng(1).integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_ASCII = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32
               for c in range(256))


def words_of(text: bytes) -> set[bytes]:
    """Distinct words: runs of letters, A-Z lower-cased."""
    return set(text.translate(_ASCII).split())


@dataclass
class Link:
    """One category's model: weights of words and of the earlier categories."""

    category: str
    bias: float = -30.0
    words: dict[bytes, float] = field(default_factory=dict)
    earlier: list[float] = field(default_factory=list)
    #: Documents at or above this probability are taken to be in the category.
    cut: float = 1.0


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class _Design:
    """What the rows of a model hold: words, as pairs of row and word, earlier probabilities, and a bias."""

    def __init__(self, row: np.ndarray, word: np.ndarray, n_words: int, before: np.ndarray):
        self.row, self.word, self.n, self.before = row, word, n_words, before

    def scores(self, w: np.ndarray) -> np.ndarray:
        """Every row's score under weights ``w``, the bias last."""
        words = np.bincount(self.row, w[self.word], len(self.before))
        return words + self.before @ w[self.n:-1] + w[-1]

    def sums(self, of_rows: np.ndarray, power: int = 1) -> np.ndarray:
        """For each weight, the sum over the rows that it acts on."""
        return np.r_[np.bincount(self.word, of_rows[self.row], self.n), (self.before ** power).T @ of_rows, of_rows.sum()]


def _fit(design: _Design, y: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Ridge logistic regression on the ``used`` rows; the last weight is the bias.

    Each Newton step is found by conjugate gradients, which only read the pairs
    of row and word.
    """
    w = np.zeros(design.n + design.before.shape[1] + 1)
    penalty = np.r_[np.full(len(w) - 1, RIDGE), 1e-3]
    for _ in range(25):
        p = _sigmoid(design.scores(w))
        curve = used * (p * (1 - p) + 1e-6)
        rest = penalty * w + design.sums(used * (p - y))
        scale, step, follow, size = design.sums(curve, 2) + penalty, np.zeros(len(w)), 0.0, 1.0
        enough = 1e-5 * (rest @ (rest / scale))
        for _ in range(500):
            z = rest / scale
            before, size = size, rest @ z
            if size <= enough:
                break
            follow = z + size / before * follow
            bent = design.sums(curve * design.scores(follow)) + penalty * follow
            step = step + size / (follow @ bent) * follow
            rest = rest - size / (follow @ bent) * bent
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _best_cut(p: np.ndarray, y: np.ndarray) -> float:
    """The probability from which on F1 is best, halfway to the next lower one."""
    order = np.argsort(-p)
    p, hits = p[order], np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(p) + 1) + y.sum())
    f1[:-1][p[:-1] == p[1:]] = 0
    at = int(np.argmax(f1))
    return float((p[at] + (p[at + 1] if at + 1 < len(p) else 0)) / 2)


def _sample(docs: DataFrame, labels: DataFrame, categories: Sequence[str], rows: int) -> DataFrame:
    """(row, categories..., words, their least hashes) of at most ``rows`` labelled documents."""
    known = labels.select(F.col("doc_id").alias("row"),
                          *[F.col(c).cast("int").alias(c) for c in categories]).dropna()
    known = known.dropDuplicates(["row"]).orderBy(F.xxhash64("row"), "row").limit(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 16 << 20):
                found = [sorted(words_of(t)) for t in texts_of(batch.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("row", *categories)),
                     pa.array(found, pa.list_(pa.binary())),
                     pa.array([least_hashes(w).tobytes() for w in found], pa.binary())],
                    ["row", *categories, "words", "least"])

    kinds = ", ".join(f"`{c}` int" for c in categories)
    texts = docs.select(F.col("doc_id").alias("row"), "text").join(F.broadcast(known), "row")
    return cut_lineage(texts.mapInArrow(run, f"row long, {kinds}, words array<binary>, least binary"))


def least_hashes(words: Sequence[bytes]) -> np.ndarray:
    """The least of the words' hashes under each of ``HASHES`` hash functions.

    Two texts agree in about as large a share of them as of their words.
    """
    found = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    least = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(found), 10_000):
        mixed = (found[at:at + 10_000, None] * _ODD) >> np.uint64(32)
        least = np.minimum(least, mixed.min(axis=0).astype(np.uint32))
    return least


def near_copies(least: np.ndarray) -> np.ndarray:
    """For each row of ``least_hashes`` the number of its group of near copies.

    Rows that share a key are compared with the first of them.
    """
    group = np.arange(len(least))
    for at in range(0, HASHES, KEY):
        _, first, key = np.unique(least[:, at:at + KEY], axis=0, return_index=True, return_inverse=True)
        other = first[key.ravel()]
        for i in np.flatnonzero((other != np.arange(len(least)))
                                & ((least == least[other]).mean(axis=1) >= ALIKE)).tolist():
            a, b = i, int(other[i])
            while group[a] != a:
                group[a] = a = group[group[a]]
            while group[b] != b:
                group[b] = b = group[group[b]]
            group[max(a, b)] = min(a, b)
    while (group != group[group]).any():
        group = group[group]
    return group


def _vocabulary(sample: DataFrame, category: str) -> list[bytes]:
    """Words that go with the category or its absence, the surest first.

    A group of near copies counts once, so that a word which only they hold is
    no sign of anything. The labelled sample bounds how many words there are.
    """
    y = F.avg(category).alias("y")
    p = sample.groupBy("group").agg(y).agg(F.avg("y")).first()[0]
    seen = sample.select("group", category, F.explode("words").alias("word")).groupBy("word", "group").agg(y)
    z = (F.col("s") - F.col("n") * p) / F.sqrt((F.col("n") + 1) * p * (1 - p))
    texts = F.when(F.col("z") > 0, F.col("s")).otherwise(F.col("n") - F.col("s"))
    found = (seen.groupBy("word").agg(F.count("*").alias("n"), F.sum("y").alias("s"))
             .withColumn("z", z).where((F.abs("z") >= LEAST_Z) & (texts >= LEAST_TEXTS))
             .orderBy(F.desc(F.abs("z")), "word"))
    return [bytes(r["word"]) for r in found.collect()]


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str],
          sample_rows: int = SAMPLE_ROWS) -> list[Link]:
    """Learn the chain from ``docs`` (doc_id, text) and ``labels`` (doc_id, 0/1 categories).

    Labels with a null and those of unknown documents are left out. Without
    labels of both kinds, a category's probability is 0 for every text.
    """
    sample = _sample(docs, labels, categories, sample_rows)
    rows = sample.select("row", "least", *categories).orderBy("row").toPandas()
    rows = rows.drop_duplicates("row", ignore_index=True)
    group = near_copies(np.frombuffer(b"".join(rows.pop("least")), np.uint32).reshape(-1, HASHES))
    groups = sample.sparkSession.createDataFrame(
        list(zip(rows["row"].tolist(), group.tolist())), "row long, group long")
    sample = sample.drop("least").join(F.broadcast(groups), "row")
    # Near copies share a fold: none is predicted by a model that knows another.
    fold, chain, before = np.unique(group, return_inverse=True)[1] % FOLDS, [], np.empty((len(rows), 0))
    for category in categories:
        y = rows[category].to_numpy().astype(float)
        if not 0 < y.sum() < len(y):
            chain.append(Link(category, earlier=[0.0] * before.shape[1]))
            before = np.c_[before, np.zeros(len(rows))]
            continue
        vocabulary = _vocabulary(sample, category)
        row = word = np.empty(0, np.int64)
        if vocabulary:
            terms = sample.sparkSession.createDataFrame(
                [(bytearray(w), i) for i, w in enumerate(vocabulary)], "word binary, at int")
            held = (sample.select("row", F.explode("words").alias("word"))
                    .join(F.broadcast(terms), "word").select("row", "at").distinct().toArrow())
            row = np.searchsorted(rows["row"].to_numpy(), held.column("row").to_numpy())
            word = held.column("at").to_numpy()
        design = _Design(row, word, len(vocabulary), before)
        unseen = np.zeros(len(rows))
        for f in np.unique(fold):
            own = fold == f
            unseen[own] = _sigmoid(design.scores(_fit(design, y, ~own)))[own]
        w, n = _fit(design, y, np.ones(len(y))), len(vocabulary)
        chain.append(Link(category, float(w[-1]), dict(zip(vocabulary, w[:n].tolist())),
                          w[n:-1].tolist(), _best_cut(unseen, y)))
        before = np.c_[before, unseen]
    return chain


def probabilities(text: bytes, chain: Sequence[Link]) -> list[float]:
    words, found = words_of(text), []
    for link in chain:
        score = link.bias + sum(link.words[w] for w in link.words.keys() & words)
        score += sum(a * b for a, b in zip(link.earlier, found))
        found.append(float(_sigmoid(score)))
    return found


def score(docs: DataFrame, chain: Sequence[Link], id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """(doc_id, a probability and a flag ``is_<category>`` for each category).

    One row for each row of ``docs``, whose other columns are ignored. Null
    and empty texts hold no words: they get the categories' base probability.
    """
    names = [n for link in chain for n in (link.category, f"is_{link.category}")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 16 << 20):
                p = np.array([probabilities(t, chain) for t in texts_of(batch.column("text"))])
                columns = [batch.column("doc_id")]
                for i, link in enumerate(chain):
                    columns += [pa.array(p[:, i]), pa.array(p[:, i] >= link.cut)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *names])

    kinds = ", ".join(f"`{link.category}` double, `is_{link.category}` boolean" for link in chain)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {kinds}")


def without(docs: DataFrame, chain: Sequence[Link], category: str,
            text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, columns unchanged, whose text isn't in ``category``."""
    at = [link.category for link in chain].index(category)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, text_col, 16 << 20):
                yield batch.filter(pa.array(
                    [probabilities(t, chain)[at] < chain[at].cut
                     for t in texts_of(batch.column(text_col))]))

    return docs.mapInArrow(run, docs.schema)
