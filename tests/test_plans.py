"""Physical plans: filters reach the scans, targets are read only in touched
partitions, and no plan holds a Cartesian product or Python evaluation."""

from __future__ import annotations

import pytest

from support import data_dir
from paddock import queries as q
from paddock.jobs import ingest, rebuild
from paddock.lake import BUCKET
from paddock.operators.merge import in_values, touched_values, upsert_rows
from paddock.plans.silver import current_raw
from paddock.sources import landing as landing_files
from paddock.sources.feeds import FEEDS
from paddock.sources.landing import TableLanding
from paddock.workspace import new_lake

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_read_pushes_the_date_into_the_scan(spark):
    landing = TableLanding(spark, data_dir("sf0.01"))
    plan = plan_of(landing.batch("results", landing.dates("results")[-1]))
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date," in plan


def test_upsert_reads_only_touched_partitions(spark):
    run = q.Run(spark, data_dir("sf0.01"))
    lake = new_lake(spark, bucket_width=50)
    rebuild.rebuild(lake, run.landing, run.previous, "test", run.instant, ["silver.lap_times"])
    feed = FEEDS["lap_times"]
    batch = ingest.silver_batch(lake, run.landing.batch(feed, run.date), feed, "test",
                                run.instant)
    touched = touched_values(batch, BUCKET)
    target = lake.read("silver.lap_times").where(in_values(BUCKET, touched))
    plan = plan_of(upsert_rows(target, batch, feed.keys, newer="file_date"))
    assert f"PartitionFilters: [{BUCKET}" in plan
    assert not any(word in plan for word in FORBIDDEN)


def test_large_feeds_are_sorted_in_more_partitions(spark, monkeypatch):
    laps = lambda: current_raw(TableLanding(spark, data_dir("sf0.001")), "lap_times", "9999")
    few = laps().rdd.getNumPartitions()
    monkeypatch.setattr(landing_files, "SORTED_PARQUET", 8_000)
    assert few <= spark.sparkContext.defaultParallelism < laps().rdd.getNumPartitions()


def test_large_feeds_are_read_by_more_tasks(spark, monkeypatch, tmp_path):
    (spark.range(5_000).selectExpr("id DIV 100 AS raceId", "id % 20 AS driverId", "int(id % 70) AS lap", "int(id % 20) AS position",
                                   "'1:30.000' AS time", "int(90000 + id) AS milliseconds", "'2025-01-05' AS file_date")
     .coalesce(1).write.parquet(f"{tmp_path}/lap_times.parquet"))
    laps = lambda: TableLanding(spark, str(tmp_path)).read("lap_times")
    monkeypatch.setattr(landing_files, "SORTED_PARQUET", 500)
    monkeypatch.setattr(landing_files, "READ_PARQUET", 2_000)
    assert laps().rdd.getNumPartitions() > 5
    assert laps().sparkSession is spark and laps().selectExpr("count(*)", "sum(milliseconds)").first() == (5_000, 462_497_500)


@pytest.mark.parametrize("job", [q.dominant_drivers, q.dominant_team_stats, q.race_pace,
                                 q.calculated_results_full, q.season_driver_standings])
def test_reports_have_no_cartesian_or_python(spark, job):
    df = job(spark, data_dir("sf0.01"))
    plan = plan_of(df)
    assert not any(word in plan for word in FORBIDDEN)
    assert "ReadSchema" in plan


def test_reports_on_a_lake_scan_only_the_stored_mart(spark):
    run = q.Run(spark, data_dir("sf0.01"))
    lake = new_lake(spark, bucket_width=50)
    rebuild.rebuild(lake, run.landing, run.date, "test", run.instant, ["gold.calculated_race_results"])
    report = q.dominant_drivers(spark, lake)
    scans = [line for line in plan_of(report).splitlines() if "FileScan" in line]
    assert scans and all("ReadSchema: struct<driver_name:string,calculated_points:int>" in s for s in scans)
    derived = q.dominant_drivers(spark, data_dir("sf0.01"))
    assert report.collect() == derived.collect()
