"""How races went: stints, lap-by-lap traces, overtakes, qualifying and teammates.

All plans take silver tables. Text times are parsed without errors, and every
shuffle is keyed by race, so that the work spreads over the races.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.dedup import first_per_group
from paddock.plans.silver import needed

_CAR = ("race_id", "driver_id")


def _timed_laps(lap_times: DataFrame, *needed: str) -> DataFrame:
    return lap_times.dropna(subset=["driver_id", "lap", *needed])


def _one_line(laps: DataFrame, stops: DataFrame, parts: int) -> DataFrame:
    """Laps and stops together, each race in one of at least ``parts`` partitions."""
    both = laps.unionByName(stops)
    return both.repartition(*needed(both, parts), "race_id")


def stint_pace(lap_times: DataFrame, pit_stops: DataFrame, parts: int = 0) -> DataFrame:
    """Laps between pit stops with their pace and how it drifts.

    A stop on a lap ends a stint with that lap. Laps and stop laps of a car are
    put in one line, laps first, so a running count of the stops before a lap is
    its stint: no range join is needed. The drift is the slope of the least
    squares line through lap number and time.
    """
    stops = (_timed_laps(pit_stops).groupBy(*_CAR, "lap").agg(F.sum("milliseconds").alias("stop_ms"))
             .withColumns({"stops": F.lit(1), "milliseconds": F.lit(None).cast("int")}))
    laps = _timed_laps(lap_times).select(
        *_CAR, "lap", F.lit(None).cast("long").alias("stop_ms"), F.lit(0).alias("stops"), "milliseconds")
    line = Window.partitionBy(*_CAR).orderBy("lap", "stops").rowsBetween(Window.unboundedPreceding, -1)
    driving = _one_line(laps, stops, parts).withColumn(
        "stint", (F.coalesce(F.sum("stops").over(line), F.lit(0)) + 1).cast("int"))
    driven = F.col("stops") == 0
    lap = F.when(driven, F.col("lap"))
    found = driving.groupBy(*_CAR, "stint").agg(
        F.min(lap).alias("first_lap"), F.max(lap).alias("last_lap"), F.count(lap).alias("laps"),
        F.min("milliseconds").alias("best_ms"), F.avg("milliseconds").alias("avg_ms"),
        F.count("milliseconds").alias("timed"),
        F.regr_slope(F.col("milliseconds").cast("double"), F.col("lap").cast("double")).alias("drift_ms"),
        F.sum("stop_ms").alias("stop_ms"))
    return (found.where("laps > 0").withColumn("drift_ms", F.when(F.col("timed") > 1, F.col("drift_ms")))
            .select(*_CAR, "stint", "first_lap", "last_lap", "laps", "best_ms", "avg_ms", "drift_ms", "stop_ms"))


def race_trace(lap_times: DataFrame) -> DataFrame:
    """Every car's elapsed time after each lap, and its gaps to the leader and the car ahead.

    Both windows work where the rows are if each race is in one partition.
    """
    laps = _timed_laps(lap_times).where("lap >= 1").select(*_CAR, "lap", "milliseconds")
    driven = Window.partitionBy(*_CAR).orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    elapsed = F.when(F.count("milliseconds").over(driven) == F.col("lap"), F.sum("milliseconds").over(driven))
    rows = laps.withColumn("elapsed_ms", elapsed.cast("long"))
    known = F.col("elapsed_ms").isNotNull()
    level = Window.partitionBy("race_id", "lap", known).orderBy("elapsed_ms")
    ahead = F.max("elapsed_ms").over(level.rangeBetween(Window.unboundedPreceding, -1))
    least = F.min("elapsed_ms").over(level.rowsBetween(Window.unboundedPreceding, 0))
    return rows.select(
        *_CAR, "lap", "elapsed_ms", F.when(known, F.rank().over(level)).cast("int").alias("place"),
        (F.col("elapsed_ms") - least).alias("gap_ms"), (F.col("elapsed_ms") - ahead).alias("interval_ms"))


def overtakes(lap_times: DataFrame, pit_stops: DataFrame, parts: int = 0) -> DataFrame:
    """Passes made and suffered by every driver of every race, on the track and through pit stops.

    Laps and stops of a car are put in one line, which tells its position one lap
    before and whether it has just stopped. Cars that swap places are then found
    among those on the same lap, a few dozen at most. All of it works on whole
    races, after one shuffle.
    """
    laps = _timed_laps(lap_times, "position").select(*_CAR, "lap", "position", F.lit(False).alias("pit"))
    stops = _timed_laps(pit_stops).select(*_CAR, "lap", F.lit(None).cast("int").alias("position"), F.lit(True).alias("pit"))
    line = Window.partitionBy(*_CAR).orderBy(F.col("lap").cast("long"))
    moves = _one_line(laps, stops, parts).withColumns({
        "was": F.max("position").over(line.rangeBetween(-1, -1)), "pit": F.max("pit").over(line.rangeBetween(-1, 0)),
    }).where("position IS NOT NULL")
    level = moves.groupBy("race_id", "lap").agg(F.collect_list(F.struct("driver_id", "was", "position", "pit")).alias("cars"))
    passes = lambda a, b: (a["was"] > b["was"]) & (a["position"] < b["position"])
    count = lambda test: F.size(F.filter("cars", test))
    told = level.select("race_id", F.inline(F.transform("cars", lambda a: F.struct(
        a["driver_id"].alias("driver_id"), a["pit"].alias("pit"),
        count(lambda b: passes(a, b) & ~b["pit"]).alias("track_passes"),
        count(lambda b: passes(a, b) & b["pit"]).alias("pit_passes"),
        count(lambda b: passes(b, a)).alias("losses")))))
    lost = lambda pit: F.sum(F.when(F.col("pit") == pit, F.col("losses")).otherwise(0))
    return told.groupBy(*_CAR).agg(
        F.sum("track_passes").alias("track_passes"), F.sum("pit_passes").alias("pit_passes"),
        lost(False).alias("track_losses"), lost(True).alias("pit_losses"))


def lap_ms(text: Column) -> Column:
    """Milliseconds of a time like ``1:23.456``; NULL for any other text, never an error."""
    form = r"\A([0-9]+):([0-5][0-9])\.([0-9]{3})\z"
    part = lambda i: F.regexp_extract(text, form, i).try_cast("long")
    return F.when(text.rlike(form), F.try_add(F.try_multiply(part(1), F.lit(60_000)), part(2) * 1000 + part(3)))


def qualifying_gaps(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    """Best qualifying time of every entry, its gap to the fastest, and places gained by the finish."""
    best = F.least(*[lap_ms(F.col(q)) for q in ("q1", "q2", "q3")])
    rows = qualifying.select("qualifying_id", *_CAR, "position", best.alias("best_ms"))
    fastest = rows.where("race_id IS NOT NULL").groupBy("race_id").agg(F.min("best_ms").alias("fastest"))
    finish = results.dropna(subset=list(_CAR)).groupBy(*_CAR).agg(F.min_by("position", "result_id").alias("finish_position"))
    return rows.join(fastest, "race_id", "left").join(finish, list(_CAR), "left").select(
        "qualifying_id", *_CAR, "best_ms", (F.col("best_ms") - F.col("fastest")).alias("gap_ms"), "position",
        "finish_position", (F.col("position") - F.col("finish_position")).alias("places_gained"))


def teammate_duels(results: DataFrame, qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, team and pair of drivers: who was ahead in the races they shared, and who was faster."""
    own = first_per_group(results.select("result_id", *_CAR, "constructor_id", "position"), _CAR, [F.col("result_id")])
    own = own.dropna(subset=[*_CAR, "constructor_id"]).join(races.select("race_id", "race_year"), "race_id")
    grid = qualifying.dropna(subset=list(_CAR)).groupBy(*_CAR).agg(F.min_by("position", "qualifying_id").alias("grid"))
    own = own.join(grid, list(_CAR), "left").select("race_id", "race_year", "constructor_id", "driver_id", "position", "grid")
    mate = own.select("race_id", "constructor_id", F.col("driver_id").alias("teammate_id"),
                      F.col("position").alias("mate_position"), F.col("grid").alias("mate_grid"))
    pairs = own.join(mate, ["race_id", "constructor_id"]).where("driver_id < teammate_id")
    ahead = lambda a, b: F.count_if(F.coalesce(F.col(a) < F.col(b), F.col(a).isNotNull() & F.col(b).isNull()))
    faster = lambda a, b: F.count_if(F.col(a) < F.col(b))
    return pairs.groupBy("race_year", "constructor_id", "driver_id", "teammate_id").agg(
        F.count(F.lit(1)).alias("shared_races"),
        ahead("position", "mate_position").alias("driver_ahead"), ahead("mate_position", "position").alias("teammate_ahead"),
        faster("grid", "mate_grid").alias("driver_faster"), faster("mate_grid", "grid").alias("teammate_faster"))
