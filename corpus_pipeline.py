"""A training corpus from raw documents, in five stages.

Each stage takes what the one before kept, and its result is written before
the next one reads it: toxic documents go, then those not mainly in one known
language, then all but one of each group of near duplicates, then passages that
an earlier document has too; what is left is packed into token sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm import language, packing, queries, repeats, simhash, toxicity
from paddock.llm.shared import table
from paddock.workspace import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain doesn't take to be toxic."""
    return toxicity.without(docs, queries.toxicity_chain(spark, sf_dir), "toxic")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents at least half of which is in one language of the corpus."""
    return language.in_one_language(docs, language.learn(table(spark, sf_dir, "documents")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each near-duplicate group, once if its row is repeated.

    Documents with a null id are in no group and stay.
    """
    found = simhash.near_duplicates(docs, shingle_words=3, distance=3)
    left = docs.join(found.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    return left.withColumn("__copy", copy).where("__copy = 1 OR doc_id IS NULL").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document without the passages of 50 bytes or more that an earlier one has.

    Characters cut in two go as a whole. Null texts stay null, and untouched
    texts as they are.
    """
    found = repeats.without_repeats(docs, length=50, kept_col="__kept", spans_col="__removed")
    left = F.regexp_replace(F.make_valid_utf8(F.col("__kept").cast("string")), "\N{REPLACEMENT CHARACTER}", "")
    cut = F.size("__removed") > 0
    text = F.when(cut, left).otherwise(F.col("text"))
    found = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        found = found.withColumn("n_chars", F.when(cut, F.length("text")).otherwise(F.col("n_chars")).cast(kind))
    return found.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 2048 ids, a row for each piece of a document."""
    return packing.pack(docs, length=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; results lie in the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
