"""Document fingerprints from spot signatures.

Wherever a common word stands, the next content words after it form a chain.
Where none stands for long, as in tables, code and other languages, every word
begins a chain.
The set of a document's chains survives changes elsewhere in the text, so
that likeness is the Jaccard overlap of two sets. The search for similar
documents deals the sets by length, and compares two only where their lengths
and their rarest chains allow the wanted likeness.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.shared import cut_lineage, parts_for, slices, texts_of

#: Common words of English, German, French and Spanish after which a chain starts.
ANCHORS = frozenset("""
a an and are as at be by for from in is it of on or that the this to was with
als auf das dem den der die ein eine im ist mit nicht sich sie und von zu
au dans de des du elle en est et il la le les par pas pour que qui sur un une
al como con del el es esta las lo los no para por se una y
""".encode().split())
#: Content words of a chain.
CHAIN = 2
#: After so many content words without a common one, each begins a chain itself.
GAP = 16
#: Text that one part of the neighbour search holds.
PART_BYTES = 8 << 20
#: Common chains that the search for similar sets looks at last; no more can be as common.
COMMON = 100_000
#: Room for rounding where a bound is compared.
ROUNDING = 1e-9

_ASCII = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 or 48 <= c <= 57 else 32
               for c in range(256))


def signatures(text: bytes, chain: int = CHAIN) -> np.ndarray:
    """Sorted distinct 32-bit hashes of the chains in a UTF-8 text.

    The start of the text counts as an anchor too, and so does every content
    word before the first common one or ``GAP`` or more after the last. A text
    of common words only has the chain of all its words; one without words has
    none.
    """
    words = text.translate(_ASCII).split()
    content = [w for w in words if w not in ANCHORS]
    if not content:
        chains = {b" ".join(words)} if words else set()
    else:
        chains, seen, last, since = {b" " + b" ".join(content[:chain])}, 0, b"", GAP
        for word in words:
            if word in ANCHORS:
                last, since = word, 0
            else:
                if last:
                    chains.add(b" ".join([last, *content[seen:seen + chain]]))
                    last = b""
                elif since >= GAP:
                    chains.add(b" ".join(content[seen:seen + 1 + chain]))
                seen += 1
                since += 1
    digest = xxhash.xxh32_intdigest
    return np.unique(np.fromiter(map(digest, chains), np.uint32, len(chains)))


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard overlap of two signature sets; 0 if their lengths keep it under ``least``."""
    if not len(a) and not len(b):
        return 1.0
    short, long = sorted((len(a), len(b)))
    if not short or short < least * long:
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def fingerprint(signature: np.ndarray) -> str:
    """The set as text: eight hexadecimal digits for each chain."""
    return signature.astype(">u4").tobytes().hex()


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 8 << 20):
                found = [fingerprint(signatures(t)) for t in texts_of(batch.column("text"))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string())],
                                                 ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint string")


def _chains(text: str) -> np.ndarray:
    """The signature set that ``fingerprint`` wrote."""
    return np.frombuffer(bytes.fromhex(text), ">u4").astype(np.uint32)


def _common_chains(sets: DataFrame) -> np.ndarray:
    """Chains that make up more than one in ``COMMON`` of all, the rarer first."""
    total = sets.agg(F.sum(F.length("fingerprint"))).first()[0] or 0
    chains = sets.select(F.explode(F.regexp_extract_all("fingerprint", F.lit("(.{8})"))).alias("chain"))
    found = (chains.groupBy("chain").count().where(F.col("count") > max(1, total / 8 / COMMON))
             .orderBy("count", "chain").collect())
    return np.array([int(r["chain"], 16) for r in found], np.uint32)


def _rarest(sets: DataFrame, common: np.ndarray, least: float) -> DataFrame:
    """(class_id, n, band, chain, place): the chains of each set of which a similar one has one too.

    Two sets that are alike differ in so few chains that their rarest ones,
    counted from the same end of one order, can't all differ. ``band`` numbers
    the lengths so that similar sets are in the same band or the next.
    """
    by_value = np.argsort(common)
    width = math.log(1 / least) + ROUNDING

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "fingerprint", 8 << 20):
                sizes, chains, places = [], [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
                for text in batch.column("fingerprint").to_pylist():
                    own = _chains(text)
                    rank = np.zeros(len(own), np.int64)
                    if len(common):
                        at = by_value[np.minimum(np.searchsorted(common, own, sorter=by_value), len(common) - 1)]
                        rank = np.where(common[at] == own, at + 1, 0)
                    first = own[np.lexsort((own, rank))][:len(own) - math.ceil(least * len(own) - ROUNDING) + 1]
                    sizes.append((len(own), len(first)))
                    chains.append(first)
                    places.append(np.arange(len(first)))
                n, taken = np.array(sizes).T
                band = np.floor(np.log(np.maximum(n, 1)) / width).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(c, taken)) for c in (batch.column("class_id").to_numpy(), n, band)]
                    + [pa.array(np.concatenate(chains).astype(np.int64)), pa.array(np.concatenate(places))],
                    ["class_id", "n", "band", "chain", "place"])

    return sets.select("class_id", "fingerprint").mapInArrow(
        run, "class_id long, n long, band long, chain long, place long")


def similar_documents(docs: DataFrame, least: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """All documents whose signature sets overlap by ``least`` (above 0, at most 1) or more.

    Returns the members (doc_id, class_id) and the links (a, b, likeness).
    Documents with equal sets are one class, named after its least id; links
    join different classes, a < b, each once. Null texts count as empty, and
    all texts without words are one class. Rows with a null id are left out,
    repeated rows are returned as often, and other columns are ignored. Ids must
    not stand for different texts: the classes of such texts can share a name.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    prints = cut_lineage(fingerprints(rows))
    sets = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("class_id")))
    rare = cut_lineage(_rarest(sets, _common_chains(sets), least))

    a = rare.select(*[F.col(c).alias(f"{c}_a") for c in rare.columns])
    b = rare.withColumn("seat", F.explode(F.array("band", F.col("band") + 1)))
    short, long = F.least("n_a", "n"), F.greatest("n_a", "n")
    left = F.least(F.col("n_a") - F.col("place_a"), F.col("n") - F.col("place"))
    pairs = (a.join(b, (F.col("band_a") == F.col("seat")) & (F.col("chain_a") == F.col("chain"))
                    & ((F.col("band") < F.col("band_a")) | (F.col("class_id_a") < F.col("class_id")))
                    & (short >= least * long - ROUNDING)
                    & (left >= least / (1 + least) * (F.col("n_a") + F.col("n")) - ROUNDING))
             .select(F.least("class_id_a", "class_id").alias("a"), F.greatest("class_id_a", "class_id").alias("b"))
             .distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([likeness(_chains(x), _chains(y), least) for x, y in zip(
                batch.column("of_a").to_pylist(), batch.column("of_b").to_pylist())], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), found], ["a", "b", "likeness"])

    held = lambda end: sets.select(F.col("class_id").alias(end), F.col("fingerprint").alias(f"of_{end}"))
    links = (pairs.join(held("a"), "a").join(held("b"), "b").select("a", "b", "of_a", "of_b")
             .mapInArrow(run, "a long, b long, likeness double").where(F.col("likeness") >= least))
    return prints.join(sets, "fingerprint").select("doc_id", "class_id"), links


def _with_next(docs: DataFrame) -> DataFrame:
    """(part, guest, doc_id, text): ranges of ids, each with the document that follows its last.

    Documents follow each other by descending id, and the first follows the
    last. Only the bounds and the largest id of each range reach the driver.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    parts = parts_for(docs, PART_BYTES, size)
    bounds = sorted({int(b) for b in docs.approxQuantile(
        "doc_id", [i / parts for i in range(1, parts)], 0.2 / parts)})
    limits = F.array(*map(F.lit, bounds)) if bounds else F.lit([]).cast("array<bigint>")
    held = docs.withColumn("part", F.size(F.filter(limits, lambda b: b <= F.col("doc_id"))))
    tops = held.groupBy("part").agg(F.max("doc_id").alias("top")).orderBy("part").collect()
    hosts = docs.sparkSession.createDataFrame(
        [(r["top"], tops[(i + 1) % len(tops)]["part"]) for i, r in enumerate(tops)],
        "top long, host int")
    own = F.struct("part", F.lit(False).alias("guest"))
    away = F.struct(F.col("host").alias("part"), F.lit(True).alias("guest"))
    seats = F.when(F.col("host").isNull(), F.array(own)).otherwise(F.array(own, away))
    return (held.join(F.broadcast(hosts), F.col("doc_id") == F.col("top"), "left")
            .select("doc_id", "text", F.explode(seats).alias("seat"))
            .select("seat.part", "seat.guest", "doc_id", "text"))


def edited_likeness(docs: DataFrame) -> DataFrame:
    """How well fingerprints tell an edited copy from another text, for every document.

    The edited text is the document's, its last third of code points replaced
    by as many from the start of the next document (by descending id). Returns
    doc_id, n_chars, edited_sha256, the two fingerprints, and the likeness of
    the document's own to the edited text's (``near_edited``) and to the next
    document's (``near_next``). Null texts count as empty; rows with a null id
    are left out; rows that repeat an id follow each other by text.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("guest", "ascending"), ("doc_id", "descending"), ("text", "ascending")])
        texts = table.column("text").to_pylist()
        marks = [signatures(t.encode()) for t in texts]
        found = []
        n = pc.sum(pc.invert(table.column("guest")).cast(pa.int64())).as_py()
        for i in range(n):
            text, cut = texts[i], len(texts[i]) // 3
            edited = (text[:len(text) - cut] + texts[i + 1][:cut]).encode()
            mark = signatures(edited)
            found.append((len(text), hashlib.sha256(edited).hexdigest(), fingerprint(marks[i]),
                          fingerprint(mark), likeness(marks[i], mark), likeness(marks[i], marks[i + 1])))
        columns = list(zip(*found)) or [[]] * 6
        kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        return pa.table([table.column("doc_id")[:n], *map(pa.array, columns, kinds)], names=[
            "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
            "near_edited", "near_next"])

    return _with_next(rows.where("doc_id IS NOT NULL")).groupBy("part").applyInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
             "edited_fingerprint string, near_edited double, near_next double")
