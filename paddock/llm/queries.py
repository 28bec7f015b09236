"""The corpus operators applied to whole tables, with production parameters.

Each function takes the session and the folder of the tables, runs its
operator over every row, and returns digests of the operator's output that are
small enough to keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (bitsliced, language, packing, pieces, repeats, secrets, sharding, simhash,
                         spotsigs, toxicity, urls)
from paddock.llm.shared import table

#: Categories of the toxicity chain, in the order in which they are predicted.
CATEGORIES = ("low_quality", "toxic")
SHARDS = 24
URL_RULES = (
    urls.Rule("allow", "org/"),
    urls.Rule("block", "example.org/es/"),
    urls.Rule("block", "example.org/en/1"),
    urls.Rule("allow", "com/fr/"),
    urls.Rule("block", "com/de/"),
)


def toxicity_chain(spark: SparkSession, folder: str) -> list[toxicity.Link]:
    """The chain learned from the labelled documents: poor quality first, then toxic."""
    labels = table(spark, folder, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return toxicity.train(table(spark, folder, "documents"), labels, CATEGORIES)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Category probabilities and decisions for every document."""
    return toxicity.score(table(spark, folder, "documents"), toxicity_chain(spark, folder))


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in SentencePiece ids, and whether they decode to its text again."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    docs = table(spark, folder, "documents").select("doc_id", "text", digest.alias("given"))
    found = pieces.decode(pieces.encode(docs, "given"), "given")
    return found.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_ids"), F.crc32("ids").alias("ids_crc32"),
        (F.sha2("text", 256) == F.col("given")).alias("round_trip"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        "component_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; shards hold nearly equal bytes."""
    found = sharding.shard_by_bytes(table(spark, folder, "documents"), shards=SHARDS)
    return found.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    found = repeats.without_repeats(table(spark, folder, "documents").select("doc_id", "text"), length=50)
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in sequences of 2048 tokens."""
    found = packing.pack(table(spark, folder, "documents"), length=2048)
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                        "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products for every hundredth vector."""
    vectors = table(spark, folder, "embeddings")
    return bitsliced.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10, scale=1024)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict for the URL of every page."""
    return urls.judge(table(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return spotsigs.edited_likeness(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the four fifths that are not held out."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language.predict(docs, language.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of all secrets in every document."""
    found = secrets.find_secrets(table(spark, folder, "documents"))
    strong = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(strong), 256).alias("base_sha256"), listed("secrets").alias("spans"))
