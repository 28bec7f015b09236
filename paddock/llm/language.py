"""Languages of a text as a mixture, inferred by expectation-maximisation.

A language is a table of log likelihoods of hashed byte n-grams. A text is cut
into short blocks, and EM estimates which share of them each language wrote.
Of the nested sets of the largest languages, the one with the best penalised
likelihood is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.shared import slices

#: Documents of each language to learn from, about; of more, an even share by id hash is taken.
SAMPLE_ROWS = 3_000
#: Buckets of the n-gram hash.
BUCKETS = 1 << 16
#: N-grams of one block.
BLOCK = 32
STEPS = 12
UNKNOWN = "und"

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True
_CODE = np.where(_LETTER, np.arange(256), 32).astype(np.uint32)


@dataclass
class Languages:
    names: list[str]
    #: Log likelihood by n-gram bucket and language; bucket 0 says nothing.
    table: np.ndarray


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """N-gram buckets of all texts in one array, and where each text's begin.

    Letters are lower-cased and all else is a gap; an n-gram of gaps only is
    in bucket 0. Each text starts and ends with a gap.
    """
    texts = pc.binary_join_element_wise(" ", pc.utf8_lower(texts.fill_null("")), "  ", "")
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    code = _CODE[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]]
    code = np.r_[code, np.full(2, 32, np.uint32)]
    joined = (code[:-2] << 16) | (code[1:-1] << 8) | code[2:]
    mixed = (joined * np.uint32(2654435761)) >> np.uint32(16)
    mixed[joined == 0x202020] = 0
    return mixed, offsets[:-1] - offsets[0]


def learn(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Languages:
    """N-gram tables from ``docs`` (doc_id, text, lang); rows with a null lang are left out."""
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    share = known.groupBy("lang").agg((F.lit(float(sample_rows)) / F.count("*")).alias("share"))
    even = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for whole in batches:
            for batch in slices(whole, "text", 8 << 20):
                grams, starts = _grams(batch.column("text"))
                for lang, part in zip(batch.column("lang").to_pylist(),
                                      np.split(grams, starts[1:]) if len(starts) else []):
                    own = sums.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    if len(part) * 20 > BUCKETS:
                        own += np.bincount(part, minlength=BUCKETS)
                    else:
                        np.add.at(own, part, 1)
        for lang, own in sums.items():
            held = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(held), pa.string()), pa.array(held), pa.array(own[held])],
                ["lang", "gram", "n"])

    # The model holds a table for each language, so their number is small.
    found = (known.join(F.broadcast(share), "lang").where(even < F.col("share")).select("text", "lang")
             .mapInArrow(run, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(found["lang"].unique())
    table = np.full((BUCKETS, len(names)), 0.5)
    table[found["gram"], found["lang"].map({n: i for i, n in enumerate(names)}).astype(int)] += found["n"]
    table = np.log(table / table.sum(axis=0)).astype(np.float32)
    table[0] = 0
    return Languages(names, table)


def _mix(like: np.ndarray, starts: np.ndarray, counts: np.ndarray, allowed: np.ndarray):
    """EM for many texts at once: the languages' shares of each, and its log likelihood."""
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(STEPS):
        part = like * np.repeat(share, counts, axis=0)
        total = part.sum(axis=1, keepdims=True)
        share = np.add.reduceat(part / total, starts, axis=0) / counts[:, None]
    total = (like * np.repeat(share, counts, axis=0)).sum(axis=1)
    return share, np.add.reduceat(np.log(np.maximum(total, 1e-300)), starts)


def infer(texts: pa.Array, model: Languages) -> np.ndarray:
    """Each text's shares of the model's languages; those not selected have share 0."""
    grams, begins = _grams(texts)
    sizes = np.diff(np.r_[begins, len(grams)])
    counts = -(-sizes // BLOCK)
    starts = np.r_[0, np.cumsum(counts)][:-1]
    within = np.arange(counts.sum()) - np.repeat(starts, counts)
    log = np.add.reduceat(model.table[grams], np.repeat(begins, counts) + within * BLOCK, axis=0)
    # Neighbouring n-grams share all but one byte: each counts for a third.
    log = log.astype(np.float64) / 3
    like = np.exp(np.maximum(log - log.max(axis=1, keepdims=True), -60))
    k = len(model.names)
    best, _ = _mix(like, starts, counts, np.ones((len(texts), k)))
    order = np.argsort(-best, axis=1, kind="stable")
    rank = np.argsort(order, axis=1)
    left, value = np.arange(len(texts)), np.full(len(texts), -np.inf)
    for size in range(1, k + 1):
        n = counts[left]
        own = np.repeat(starts[left] - np.r_[0, np.cumsum(n)][:-1], n) + np.arange(n.sum())
        share, fit = _mix(like[own], np.r_[0, np.cumsum(n)][:-1], n, (rank[left] < size) * 1.0)
        fit -= (size - 1) * (1 + np.log(n))
        better = fit > value[left]
        best[left[better]], value[left[better]] = share[better], fit[better]
        left = left[better]
        if not len(left):
            break
    return best


def _lettered(texts: pa.Array) -> np.ndarray:
    """Whether a text has any letter of any script."""
    plain = pc.match_substring_regex(texts, "[A-Za-z]").fill_null(False).to_numpy(zero_copy_only=False)
    return np.array([p or any(map(str.isalpha, t.as_py() or "")) for p, t in zip(plain, texts)], bool)


def _judge(texts: pa.Array, model: Languages) -> tuple[np.ndarray, np.ndarray]:
    """The largest language of each text and its share."""
    names, share = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    has = np.flatnonzero(_lettered(texts)) if model.names else []
    if len(has):
        mix = infer(texts.take(pa.array(has)), model)
        names[has] = np.array(model.names, object)[mix.argmax(axis=1)]
        share[has] = np.clip(mix.max(axis=1), 0, 1)
    return names, share


def predict(docs: DataFrame, model: Languages) -> DataFrame:
    """(doc_id, lang_pred, score): the main language of every text and its share of it.

    ``und`` with score 0 stands for null texts and texts without a letter.
    Only ``text`` is looked at; one row for each row of ``docs``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 4 << 20):
                names, share = _judge(batch.column("text"), model)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(share)],
                    ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def in_one_language(docs: DataFrame, model: Languages, least_share: float = 0.5) -> DataFrame:
    """The rows of ``docs``, columns unchanged, of which one language has ``least_share``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 4 << 20):
                names, share = _judge(batch.column("text"), model)
                yield batch.filter(pa.array((names != UNKNOWN) & (share >= least_share)))

    return docs.mapInArrow(run, docs.schema)
