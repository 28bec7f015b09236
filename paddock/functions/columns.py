"""Column expressions shared by the loaders, marts and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start times arrive as HH:mm:ss text; the literal Z pins the parse to UTC so
# the result does not depend on the session time zone.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def full_name(name: Column) -> Column:
    """Forename, one space, surname; NULL when either part is NULL."""
    return F.concat(name.getField("forename"), F.lit(" "), name.getField("surname"))


def race_timestamp(date: Column, time: Column) -> Column:
    """Race date plus its HH:mm:ss start time read as UTC.

    NULL when the time is the missing-value sentinel or not a valid time of
    day; never an error, even with ANSI mode on.
    """
    text = F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit("T"), time, F.lit("Z"))
    return F.try_to_timestamp(text, F.lit(_TIMESTAMP_FORMAT))


def position_score(position: Column, cutoff: int = 10) -> Column:
    """Era-neutral score of a classified finish: 10 for a win, 1 for tenth."""
    return (F.lit(cutoff + 1) - position).cast("int")


def win_flag(position: Column) -> Column:
    """TRUE for a win, otherwise NULL, so a count of it counts wins."""
    return F.when(position == 1, F.lit(True))


def race_bucket(race_id: Column, width: int) -> Column:
    """Range bucket of a race id, the partition value of race-keyed tables.

    Race ids grow with time, so a batch of recent races touches few buckets.
    """
    return F.floor(race_id / F.lit(width)).cast("bigint")


def lineage(data_source: str, file_date: Column | str, load_instant) -> list[Column]:
    """The three lineage columns every silver row carries."""
    fd = F.lit(file_date) if isinstance(file_date, str) else file_date
    return [
        F.lit(data_source).cast("string").alias("data_source"),
        fd.cast("string").alias("file_date"),
        F.lit(load_instant).cast("timestamp").alias("ingestion_date"),
    ]
