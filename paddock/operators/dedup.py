"""Deduplication operators.

Every one is a ``row_number() == 1`` over a window. Spark plans it as a
partial WindowGroupLimit before the shuffle and a final one after it, so a
hot group (one key holding a large share of the rows) is cut down to one
row per map task before it reaches the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def row_hash(df: DataFrame) -> Column:
    """64-bit hash of a whole row; it skips NULLs, so where they stand is hashed as well."""
    return F.xxhash64(*[x for c in df.columns for x in (F.col(c), F.col(c).isNull())])


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first under ``order``; NULL keys count as equal.

    Ties go by the row's hash, so that every run keeps the same row.
    """
    w = Window.partitionBy(*keys).orderBy(*order, row_hash(df))
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def lowest_result_per_driver(raw: DataFrame) -> DataFrame:
    """Within each batch, keep only the lowest ``resultId`` per race and driver.

    A batch may carry a second row for the same race and driver under another
    id; keeping the lowest id on every run makes a replay idempotent. Exact
    repeats collapse as well, since copies share the lowest id.
    """
    return first_per_group(raw, ["file_date", "raceId", "driverId"], [F.col("resultId")])


def rows_of_lowest_result(raw: DataFrame) -> DataFrame:
    """All rows that carry the lowest ``resultId`` of their batch, race and driver.

    Unlike ``lowest_result_per_driver`` this keeps repeats and rows that
    differ under one id, so that a key check can see them.
    """
    w = Window.partitionBy("file_date", "raceId", "driverId").orderBy("resultId")
    return raw.withColumn(_RN, F.rank().over(w)).where(F.col(_RN) == 1).drop(_RN)


def latest_per_key(df: DataFrame, keys: Sequence[str], date_col: str = "file_date") -> DataFrame:
    """Each key takes its row from its latest batch date (exact repeats once)."""
    return first_per_group(df, keys, [F.col(date_col).desc()])
