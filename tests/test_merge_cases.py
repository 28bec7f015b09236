"""NULL merge keys, results that change race, stopped batches and split stream dates.

All rows are made up.
"""

from __future__ import annotations

import pytest
from paddock.jobs.ingest import ingest_feed, now
from paddock.lake import Lake
from paddock.plans.silver import silver_as_of
from paddock.queries import race_classification
from paddock.sources.feeds import FEEDS
from paddock.sources.landing import TableLanding, typed_schema
from support import same
from test_edge_cases import D1, D2, D3, ROWS, result


def land(spark, folder, **extra):
    """The small landing with more rows for some feeds."""
    for feed, rows in ROWS.items():
        frame = spark.createDataFrame(rows + extra.get(feed, []), typed_schema(FEEDS[feed]))
        frame.coalesce(1).write.parquet(f"{folder}/{feed}.parquet")
    return TableLanding(spark, str(folder))


def test_last_race_without_a_name_is_not_the_default(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    schema = lake.schema("gold.race_results")
    row = {f.name: None for f in schema.fields} | {"race_year": 2020, "race_bucket": 0}
    rows = [row | {"race_id": 1, "race_name": "First GP", "race_date": now()}, row | {"race_id": 2}]
    spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema) \
        .write.partitionBy("race_bucket").parquet(lake.path("gold.race_results"))
    assert [r.race_id for r in race_classification(spark, lake).collect()] == [1]


def test_batch_adds_files_and_rewrites_only_partitions_with_replaced_rows(spark, tmp_path):
    lap = lambda race, lap, ms, date: (race, 1, lap, 1, "1:30.000", ms, date)
    landing = land(spark, tmp_path / "in", lap_times=[
        lap(1, 8, 90000, D1), lap(2, 8, 90000, D1), lap(1, 9, 91000, D3), lap(2, 8, 92000, D3)])
    lake = Lake(spark, str(tmp_path / "lake"), bucket_width=1)
    files = lambda race: {f for f in lake.read("silver.lap_times").inputFiles() if f"race_bucket={race}/" in f}
    for date in (D1, D2):
        ingest_feed(lake, landing, "lap_times", date, "test")
    before = {race: files(race) for race in (1, 2)}
    ingest_feed(lake, landing, "lap_times", D3, "test")
    assert before[1] < files(1) and not before[2] & files(2)
    ingest_feed(lake, landing, "lap_times", D1, "test")
    same(lake.view("silver.lap_times"), silver_as_of(landing, "lap_times", D3, "test", None))
