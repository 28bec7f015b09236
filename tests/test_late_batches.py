"""Batches that land late, partitions that empty, and a reset of the lake.

All rows of the small landing are made up.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from paddock.operators.dedup import rows_of_lowest_result
from paddock.operators.keys import key_report
from paddock.operators.merge import replace_partitions
from paddock.sources.landing import TableLanding, typed_schema
from paddock.sources.feeds import ALL_FEEDS, RESULTS
from paddock.workspace import new_lake
from support import data_dir


def landing_of(spark, folder: str, dates: list[str]) -> TableLanding:
    """The given table set with only some of its batches."""
    for f in ALL_FEEDS:
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/{f.name}.parquet")
        rows.where(F.col("file_date").isin(dates)).write.mode("overwrite").parquet(f"{folder}/{f.name}.parquet")
    return TableLanding(spark, folder)


def test_emptied_partition_leaves_the_others_alone(spark):
    lake = new_lake(spark)
    table = "gold.driver_standings"
    row = lambda year: (year, "A", "B", 1.0, 1, 1)
    frame = lambda rows: spark.createDataFrame(rows, lake.schema(table))
    replace_partitions(lake, table, frame([row(2001), row(2002), row(2003)]), [2001, 2002, 2003])
    files = lambda: {f for f in lake.read(table).inputFiles() if "race_year=2001" in f}
    before = files()
    replace_partitions(lake, table, frame([row(2003)]), [2002, 2003, 2004])
    assert sorted(r.race_year for r in lake.read(table).collect()) == [2001, 2003]
    assert files() == before


def test_key_check_sees_conflicts_under_one_id_and_swapped_nulls(spark):
    names = [f.name for f in typed_schema(RESULTS).fields]
    base = {"resultId": 1, "raceId": 1, "driverId": 1, "file_date": "2031-01-05"}
    rows = [base | {"points": 1.0}, base | {"points": 2.0},
            base | {"resultId": 2, "driverId": 2, "grid": 5},
            base | {"resultId": 2, "driverId": 2, "position": 5}]
    raw = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], typed_schema(RESULTS))
    found = key_report(raw, rows_of_lowest_result(raw), RESULTS.raw_keys, "results").first()
    assert (found.rows, found.null_keys, found.conflicting_keys) == (4, 0, 2)
