"""Where rows go, and whether the feeds of a race agree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.dedup import row_hash
from paddock.plans.marts import _as_of_dims, _calendar
from paddock.sources.feeds import RESULTS
from paddock.sources.landing import Landing

CAUSES = ("no_race", "no_circuit", "no_driver", "no_team")


def results_reconciliation(landing: Landing, date: str) -> DataFrame:
    """What became of every raw results row, per batch date.

    Each row counts once: as an exact repeat, as a duplicate of a lower result
    id, as superseded by a later batch, under the first dimension that it has no
    row in, or as a row of the race results mart. Repeats and duplicates are
    counted while they are reduced to the one row that is kept, so the raw rows
    are read once and a hot race or driver is reduced before it moves.
    """
    raw = landing.read_upto(RESULTS, date)
    distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    kept = distinct.groupBy("file_date", "raceId", "driverId").agg(
        F.sum("copies").alias("raw_rows"), F.count(F.lit(1)).alias("different"),
        F.min(F.struct("resultId", row_hash(raw).alias("hash"), "constructorId")).alias("row"))
    later = F.lead("file_date").over(Window.partitionBy("result_id").orderBy("file_date"))
    kept = kept.select("file_date", "raw_rows", "different", F.col("raceId").alias("race_id"),
                       F.col("driverId").alias("driver_id"), F.col("row.resultId").alias("result_id"),
                       F.col("row.constructorId").alias("constructor_id")).withColumn("superseded", later.isNotNull())
    touched = kept.groupBy("race_id").agg(F.max("file_date").alias("touch_date"))
    rows = kept.join(touched, "race_id", "left").join(
        _calendar(landing, date), F.col("touch_date") == F.col("batch_date"), "left")
    for name, snaps in _as_of_dims(landing, date, "", None).items():
        key = {"circuits": "circuit_id", "races": "race_id", "drivers": "driver_id", "constructors": "constructor_id"}[name]
        columns = [key, F.col("snap").alias(f"snap_{name}"), F.lit(True).alias(f"in_{name}")]
        if name == "races":
            columns.append("circuit_id")
        dims = snaps.select(*columns).distinct()
        if name == "circuits":
            circuits = dims
            continue
        rows = rows.join(dims, [key, f"snap_{name}"], "left")
    rows = rows.join(circuits, ["circuit_id", "snap_circuits"], "left")
    fate = F.when(F.col("superseded"), "superseded_rows")
    for cause, name in zip(CAUSES, ("races", "circuits", "drivers", "constructors")):
        fate = fate.when(F.col(f"in_{name}").isNull(), cause)
    rows = rows.withColumn("fate", fate.otherwise("mart_rows"))
    counted = lambda name: F.count_if(F.col("fate") == name).alias(name)
    return rows.groupBy("file_date").agg(
        F.sum("raw_rows").alias("raw_rows"), F.sum(F.col("raw_rows") - F.col("different")).alias("repeated_rows"),
        F.sum(F.col("different") - 1).alias("duplicate_rows"), counted("superseded_rows"),
        *map(counted, CAUSES), counted("mart_rows"))


def race_feed_check(results: DataFrame, lap_times: DataFrame, pit_stops: DataFrame, qualifying: DataFrame,
                    races: DataFrame, drivers: DataFrame) -> DataFrame:
    """For every race, how many drivers each feed has and where the feeds disagree.

    Each feed is reduced to a row for each race and driver before they meet.
    Races that only the calendar knows are listed too, with zeros.
    """
    car = ["race_id", "driver_id"]
    feeds = {
        "result": results.groupBy(*car).agg(F.min_by("laps", "result_id").alias("told")),
        "lap": lap_times.groupBy(*car).agg(F.count("lap").alias("driven")),
        "stop": pit_stops.select(*car).distinct(),
        "qualifying": qualifying.select(*car).distinct(),
        "race": races.select("race_id").distinct(),
    }
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [df.withColumn(f"in_{name}", F.lit(True)) for name, df in feeds.items()])
    rows = rows.groupBy(*car).agg(*[F.max(f"in_{name}").alias(name) for name in feeds],
                                  F.max("told").alias("told"), F.max("driven").alias("driven"))
    known = drivers.select("driver_id", F.lit(True).alias("known")).distinct()
    rows = rows.join(known, "driver_id", "left")
    driver = F.col("driver_id").isNotNull()
    drivers_in = lambda name: F.count_if(driver & F.col(name)).alias(f"{name}_drivers")
    wrong = F.count_if(driver & F.col("result") & (F.coalesce("told", F.lit(0)) != F.coalesce("driven", F.lit(0))))
    return rows.groupBy("race_id").agg(
        (F.coalesce(F.max("race"), F.lit(False)) & F.col("race_id").isNotNull()).alias("known_race"),
        *map(drivers_in, ("result", "lap", "stop", "qualifying")),
        F.count_if(driver & F.col("result").isNull()).alias("no_result"),
        F.count_if(driver & F.col("known").isNull()).alias("unknown_drivers"),
        F.when(F.max("lap"), wrong).alias("wrong_laps"))
