"""Merge-key checks run on a batch before anything is written.

Two different rows under one key would make the result of a merge depend on
row order, so they stop the batch. Rows with a NULL in their key are reported
and loaded: merges let NULL match NULL, so a replay adds none.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.dedup import row_hash


class MergeKeyError(ValueError):
    """A batch holds different rows under one merge key."""


def any_null(keys: Sequence[str]):
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def key_report(
    rows: DataFrame, checked: DataFrame, keys: Sequence[str], feed: str
) -> DataFrame:
    """Per batch date: raw rows, rows with a NULL key, conflicting keys.

    ``rows`` are the raw rows (repeats counted every time); ``checked`` the
    rows whose keys are merged (for results, after the lowest-id rule).
    A key conflicts when two of its rows differ in some column: the minimum
    and maximum of a 64-bit hash of the whole row differ. That is a
    fixed-width partial aggregate, so no group is ever collected and a hot
    key costs no more than any other. (Two different rows with equal hashes
    would hide a conflict; for a given pair that is next to impossible.)
    """
    keys = list(keys)
    whole = row_hash(checked)
    if checked is rows:
        counts = rows.groupBy("file_date").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(any_null(keys)).alias("null_keys"))
    else:
        counts = rows.groupBy("file_date").agg(F.count(F.lit(1)).alias("rows")).join(
            checked.groupBy("file_date").agg(F.count_if(any_null(keys)).alias("null_keys")),
            "file_date", "left")
    conflicts = (
        checked.where(~any_null(keys))
        .groupBy("file_date", *keys)
        .agg((F.min(whole) != F.max(whole)).alias("__differs"))
        .where(F.col("__differs"))
        .groupBy("file_date")
        .agg(F.count(F.lit(1)).alias("conflicting_keys"))
    )
    return (
        counts.join(conflicts, "file_date", "left")
        .select(
            F.lit(feed).alias("feed"),
            "file_date",
            "rows",
            F.coalesce("null_keys", F.lit(0)).cast("bigint").alias("null_keys"),
            F.coalesce("conflicting_keys", F.lit(0)).cast("bigint").alias("conflicting_keys"),
        )
    )


def assert_valid(report: DataFrame) -> None:
    """Raise ``MergeKeyError`` when any reported batch has conflicting keys."""
    bad = report.where(F.col("conflicting_keys") > 0).collect()
    if bad:
        detail = ", ".join(
            f"{r.feed} {r.file_date}: {r.conflicting_keys} conflicting, {r.null_keys} NULL"
            for r in bad
        )
        raise MergeKeyError(f"merge keys rejected before writing ({detail})")
