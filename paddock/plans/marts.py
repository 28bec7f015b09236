"""Gold marts as pure DataFrame plans.

* ``race_result_rows`` widens results with race, circuit, driver and team.
* ``calculated_rows`` keeps top-ten finishes with their era-neutral score.
* The ``*_as_of`` functions are the closed forms of running the incremental
  jobs for every batch up to a date, written as one plan each. They are how
  a lake is rebuilt or backfilled in one pass, and they are the reference
  the incremental jobs are tested against.

Dimensions change between snapshots, and the incremental marts join each
batch to the snapshots current at that batch. The closed forms reproduce
that with an as-of join: a calendar maps each batch date to the snapshot
date of every dimension (one row per batch date, so its size is bounded by
the calendar, not the data), and the dimension is joined on its id and that
snapshot date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import position_score
from paddock.lake import WRITTEN_BY
from paddock.operators.dedup import lowest_result_per_driver
from paddock.plans.silver import silver_as_of, to_silver
from paddock.sources.feeds import CIRCUITS, CONSTRUCTORS, DRIVERS, RACES, RESULTS
from paddock.sources.landing import Landing
from paddock.workspace import checkpoint_root

TOP = 10

RACE_RESULT_COLUMNS = [
    "race_id", "race_name", "race_date", "race_year", "circuit_location", "driver_number",
    "driver_name", "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points",
    "position", "file_date", "created_date",
]
CALC_FULL_COLUMNS = [
    "race_year", "team_name", "driver_name", "position", "points", "calculated_points",
]


def _races(races: DataFrame) -> DataFrame:
    return races.select(
        "race_id", "race_year", F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("race_date"), "circuit_id",
    )


def _drivers(drivers: DataFrame) -> DataFrame:
    return drivers.select(
        "driver_id", F.col("number").alias("driver_number"),
        F.col("name").alias("driver_name"), F.col("nationality").alias("driver_nationality"),
    )


def race_result_rows(
    results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
    constructors: DataFrame, instant,
) -> DataFrame:
    """Results inner-joined to race, circuit, driver and team.

    Orphan results (unknown race, circuit, driver or team) drop out;
    non-finishers stay. Join strategy is left to Spark: with adaptive
    execution a dimension is broadcast only when its measured size is under
    the broadcast threshold, otherwise the join shuffles.
    """
    rc = _races(races).join(
        circuits.select("circuit_id", F.col("location").alias("circuit_location")), "circuit_id"
    )
    res = results.select(
        "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
        F.col("time").alias("race_time"), "points", "position", "file_date",
    )
    out = (
        res.join(rc, "race_id")
        .join(_drivers(drivers), "driver_id")
        .join(constructors.select("constructor_id", F.col("name").alias("team")), "constructor_id")
    )
    return out.select(
        *[c for c in RACE_RESULT_COLUMNS if c != "created_date"],
        F.lit(instant).cast("timestamp").alias("created_date"),
    )


def calculated_rows(
    results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame
) -> DataFrame:
    """Top-ten finishes with their score; no circuit join, so a race at an
    unknown circuit still counts. ``points`` stay as delivered (float)."""
    top = results.where(F.col("position") <= TOP)
    out = (
        top.join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
        .join(constructors.select("constructor_id", F.col("name").alias("team_name")),
              "constructor_id")
        .join(races.select("race_id", "race_year"), "race_id")
    )
    return out.select(
        "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
        position_score(F.col("position"), TOP).alias("calculated_points"), "file_date",
    )


def dims_at(landing: Landing, date: str, data_source: str, instant) -> dict[str, DataFrame]:
    return {
        f.name: silver_as_of(landing, f, date, data_source, instant)
        for f in (CIRCUITS, RACES, DRIVERS, CONSTRUCTORS)
    }


def current_results(landing: Landing, date: str, data_source: str, instant) -> DataFrame:
    return silver_as_of(landing, RESULTS, date, data_source, instant)


def race_results_rebuild(landing: Landing, date: str, data_source: str, instant) -> DataFrame:
    """Every current result at ``date`` widened with the latest snapshots."""
    d = dims_at(landing, date, data_source, instant)
    return race_result_rows(
        current_results(landing, date, data_source, instant),
        d["races"], d["circuits"], d["drivers"], d["constructors"], instant,
    )


def calculated_full(landing: Landing, date: str, data_source: str, instant) -> DataFrame:
    """Full-history calculated results: six columns, float points kept."""
    d = dims_at(landing, date, data_source, instant)
    rows = calculated_rows(
        current_results(landing, date, data_source, instant),
        d["races"], d["drivers"], d["constructors"],
    )
    return rows.select(*CALC_FULL_COLUMNS)


# ---------------------------------------------------------------- as-of forms


#: Result columns that the race results mart and the calculated results use.
MART_COLUMNS = ("race_id", "driver_id", "constructor_id", "grid", "fastest_lap", "time", "points",
                "position")
SCORE_COLUMNS = ("race_id", "driver_id", "constructor_id", "position", "points")


def _around_races(raw: DataFrame, races: DataFrame) -> DataFrame:
    """Raw results of ``races`` and of every race that one of them has moved from or to."""
    wanted = races.select(F.col("race_id").alias("raceId"))
    ids = raw.join(wanted, "raceId", "left_semi").select("resultId")
    near = raw.join(ids, "resultId", "left_semi").select("raceId").distinct()
    return raw.join(near, "raceId", "left_semi")


def result_versions(landing: Landing, date: str, data_source: str, instant,
                    columns: tuple[str, ...], races: DataFrame | None = None) -> DataFrame:
    """Every merged result row up to ``date`` with the batch that supersedes it.

    One row per batch and result id (after the lowest-id rule), in silver
    names, with ``next_date``: the next batch that delivers the same result
    id (NULL while it is current). A row is current at batch ``d`` exactly
    when ``file_date <= d < next_date``.

    The marts read these rows several times, so the ``columns`` they use are
    checkpointed once to the shared folder instead of re-scanning the feed.
    With ``races`` (a frame of ``race_id``) only what bears on them is worked out.
    """
    raw = landing.read_upto(RESULTS, date)
    rows = lowest_result_per_driver(raw if races is None else _around_races(raw, races))
    silver = to_silver(rows, RESULTS, data_source, instant)
    w = Window.partitionBy("result_id").orderBy("file_date")
    checkpoint_root(landing.spark)
    versions = silver.withColumn("next_date", F.lead("file_date").over(w))
    return versions.select(*columns, "file_date", "next_date").checkpoint(eager=True)


def _calendar(landing: Landing, date: str) -> DataFrame:
    """Batch date -> snapshot date of each dimension, for batches <= ``date``.

    Built from the landing's date listing, one row per batch date: a small
    table of known, bounded size, so it is safe to broadcast.
    """
    rows = []
    for d in landing.all_dates(upto=date):
        rows.append((d, *[landing.snapshot_date(f, d) for f in (CIRCUITS, RACES, DRIVERS,
                                                                 CONSTRUCTORS)]))
    schema = "batch_date string, snap_circuits string, snap_races string, " \
             "snap_drivers string, snap_constructors string"
    return F.broadcast(landing.spark.createDataFrame(rows, schema))


def _snapshots(landing: Landing, feed, date: str, data_source: str, instant) -> DataFrame:
    raw = landing.read_upto(feed, date)
    return to_silver(raw, feed, data_source, instant).withColumnRenamed("file_date", "snap")


def _as_of_dims(landing, date, data_source, instant):
    return {
        f.name: _snapshots(landing, f, date, data_source, instant)
        for f in (CIRCUITS, RACES, DRIVERS, CONSTRUCTORS)
    }


def _join_as_of(rows: DataFrame, dims: dict, with_circuit: bool) -> DataFrame:
    """Join rows carrying ``snap_*`` columns to the matching dimension snapshots."""
    races = dims["races"].select(
        "race_id", F.col("snap").alias("snap_races"), "race_year",
        F.col("name").alias("race_name"), F.col("race_timestamp").alias("race_date"),
        "circuit_id",
    )
    out = rows.join(races, ["race_id", "snap_races"])
    if with_circuit:
        circ = dims["circuits"].select(
            "circuit_id", F.col("snap").alias("snap_circuits"),
            F.col("location").alias("circuit_location"),
        )
        out = out.join(circ, ["circuit_id", "snap_circuits"])
    drv = dims["drivers"].select(
        "driver_id", F.col("snap").alias("snap_drivers"), F.col("number").alias("driver_number"),
        F.col("name").alias("driver_name"), F.col("nationality").alias("driver_nationality"),
    )
    con = dims["constructors"].select(
        "constructor_id", F.col("snap").alias("snap_constructors"), F.col("name").alias("team"),
    )
    return out.join(drv, ["driver_id", "snap_drivers"]).join(
        con, ["constructor_id", "snap_constructors"])


def race_results_as_of(landing: Landing, date: str, data_source: str, instant,
                       races: DataFrame | None = None) -> DataFrame:
    """The race results mart after refreshing every batch up to ``date``.

    ``races`` limits the work to some races; rows of a few others may appear.

    A batch replaces the rows of the races it delivers, so each race holds
    its current results at the last batch that delivered it, joined to the
    snapshots current at that batch.
    """
    v = result_versions(landing, date, data_source, instant, MART_COLUMNS, races)
    last = v.groupBy("race_id").agg(F.max("file_date").alias("touch_date"))
    return _mart_rows(v, last, landing, date, data_source, instant).drop("touch_date")


def race_results_history(landing: Landing, date: str, data_source: str, instant) -> DataFrame:
    """Every state that the races had in the mart, batch by batch.

    Mart rows with the batch that wrote them (``since``) and the next one that
    replaced the race (``until``, NULL while they are current). A race has a
    state for each batch that delivered it.
    """
    v = result_versions(landing, date, data_source, instant, MART_COLUMNS)
    touches = v.select("race_id", F.col("file_date").alias("touch_date")).distinct()
    until = F.lead("touch_date").over(Window.partitionBy("race_id").orderBy("touch_date"))
    return _mart_rows(v, touches.withColumn("until", until), landing, date, data_source, instant,
                      "until").withColumnRenamed("touch_date", "since")


def _mart_rows(versions: DataFrame, touches: DataFrame, landing: Landing, date: str, data_source: str,
               instant, *kept: str) -> DataFrame:
    """Results current at the given batches of their races, joined to the snapshots of those batches."""
    cur = versions.join(touches, "race_id").where(
        (F.col("file_date") <= F.col("touch_date"))
        & (F.col("next_date").isNull() | (F.col("next_date") > F.col("touch_date"))))
    cal = _calendar(landing, date)
    cur = cur.join(cal, cur.touch_date == cal.batch_date)
    out = _join_as_of(cur, _as_of_dims(landing, date, data_source, instant), True)
    return out.select(
        "race_id", "race_name", "race_date", "race_year", "circuit_location", "driver_number",
        "driver_name", "driver_nationality", "team", "grid", "fastest_lap",
        F.col("time").alias("race_time"), "points", "position", "file_date",
        F.lit(instant).cast("timestamp").alias("created_date"), "touch_date", *kept,
    )


def calculated_as_of(landing: Landing, date: str, data_source: str, instant,
                     races: DataFrame | None = None) -> DataFrame:
    """Calculated race results after merging every batch up to ``date``.

    ``races`` limits the work to some races; rows of a few others may appear.

    Per race and driver the merge is a small state machine over the batches
    that deliver the race: a source row inserts (or, when present, updates
    position, points and score), and a batch that leaves the pair outside
    the current top ten removes it. So the stored row is the run of source
    rows after the last removal: its first row fixes year and names, its
    last row the result columns, and it was updated iff the run has more
    than one row. Every step is a join or an aggregate keyed by race and
    driver; the fan-out per race is bounded by the batches delivering it.
    """
    v = result_versions(landing, date, data_source, instant, SCORE_COLUMNS, races)
    key = ["race_id", "driver_id"]
    touches = v.select("race_id", F.col("file_date").alias("d")).distinct()
    pairs = v.select(*key).distinct().join(touches, "race_id")
    valid = v.select(*key, "file_date", "next_date", "position")
    status = (
        pairs.join(valid, key)
        .where((F.col("file_date") <= F.col("d"))
               & (F.col("next_date").isNull() | (F.col("next_date") > F.col("d"))))
        .groupBy(*key, "d")
        .agg(F.max(F.coalesce(F.col("position") <= TOP, F.lit(False))).alias("top"))
    )
    removals = (
        pairs.join(status, [*key, "d"], "left")
        .where(~F.coalesce(F.col("top"), F.lit(False)))
        .groupBy(*key).agg(F.max("d").alias("removed_at"))
    )
    cal = _calendar(landing, date)
    top = v.where(F.col("position") <= TOP)
    top = top.join(cal, top.file_date == cal.batch_date)
    dims = _as_of_dims(landing, date, data_source, instant)
    src = (
        top.join(dims["drivers"].select("driver_id", F.col("snap").alias("snap_drivers"),
                                        F.col("name").alias("driver_name")),
                 ["driver_id", "snap_drivers"])
        .join(dims["constructors"].select("constructor_id",
                                          F.col("snap").alias("snap_constructors"),
                                          F.col("name").alias("team_name")),
              ["constructor_id", "snap_constructors"])
        .join(dims["races"].select("race_id", F.col("snap").alias("snap_races"), "race_year"),
              ["race_id", "snap_races"])
    )
    life = src.join(removals, key, "left").where(
        F.col("removed_at").isNull() | (F.col("file_date") > F.col("removed_at"))
    )
    first = F.struct("race_year", "team_name", "driver_name")
    last = F.struct(
        "position", F.col("points").cast("int").alias("points"),
        position_score(F.col("position"), TOP).alias("calculated_points"),
    )
    agg = life.groupBy(*key).agg(
        F.min_by(first, "file_date").alias("f"),
        F.max_by(last, "file_date").alias("l"),
        F.count(F.lit(1)).alias("n"),
        F.max("file_date").alias(WRITTEN_BY),
    )
    ts = F.lit(instant).cast("timestamp")
    return agg.select(
        F.col("f.race_year").alias("race_year"), F.col("f.team_name").alias("team_name"),
        "driver_id", F.col("f.driver_name").alias("driver_name"), "race_id",
        F.col("l.position").alias("position"), F.col("l.points").alias("points"),
        F.col("l.calculated_points").alias("calculated_points"),
        ts.alias("created_date"),
        F.when(F.col("n") > 1, ts).alias("updated_date"),
        WRITTEN_BY,
    )


def race_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Per race and driver: laps, best and mean lap, pit stops and stop time.

    Both feeds are aggregated per race and driver before they meet, so the
    join sees one row per pair; the aggregates are partial before their
    shuffle, so a driver holding a large share of all laps costs one row per
    map task. A pair with laps but no stop (or the reverse) is kept.
    """
    key = ["race_id", "driver_id"]
    laps = lap_times.groupBy(*key).agg(
        F.count(F.lit(1)).alias("laps"),
        F.min("milliseconds").alias("best_lap_ms"),
        F.avg("milliseconds").cast("double").alias("mean_lap_ms"),
    )
    stops = pit_stops.groupBy(*key).agg(
        F.count(F.lit(1)).alias("pit_stops"),
        F.sum("milliseconds").cast("bigint").alias("pit_ms"),
    )
    return laps.join(stops, key, "full_outer").select(
        *key,
        F.coalesce("laps", F.lit(0)).cast("bigint").alias("laps"),
        "best_lap_ms", "mean_lap_ms",
        F.coalesce("pit_stops", F.lit(0)).cast("bigint").alias("pit_stops"),
        "pit_ms",
    )
