"""Raw tables: each landing feed exposed in place to SQL with its declared
schema, so raw batches can be queried without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.feeds import ALL_FEEDS
from paddock.sources.landing import Landing


def raw_table_name(feed_name: str, prefix: str = "raw_") -> str:
    return f"{prefix}{feed_name}"


def declare_raw_tables(landing: Landing, prefix: str = "raw_") -> list[str]:
    """Register one view per feed over the landing data, declared schema.

    Nothing is copied: each view is a typed scan of the landing files, so a
    query on it prunes columns and pushes filters into that scan.
    """
    names = []
    for feed in ALL_FEEDS:
        name = raw_table_name(feed.name, prefix)
        landing.read(feed).createOrReplaceTempView(name)
        names.append(name)
    return names


def raw_row_counts(spark: SparkSession, prefix: str = "raw_") -> DataFrame:
    """Raw rows per feed and batch date over the declared raw tables."""
    out = None
    for feed in ALL_FEEDS:
        part = spark.table(raw_table_name(feed.name, prefix)).groupBy("file_date").agg(
            F.count(F.lit(1)).alias("raw_rows")
        ).select(F.lit(feed.name).alias("feed"), "file_date", "raw_rows")
        out = part if out is None else out.unionByName(part)
    return out
