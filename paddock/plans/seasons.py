"""How standings develop: after every race day, and with every batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import win_flag

DRIVER = ("driver_name", "driver_nationality")
_SUMS = ("entries", "scored", "points", "wins")


def _tallied(rows: DataFrame, sign: int = 1) -> DataFrame:
    """Mart rows as the amounts they add to (or take from) their season's standings."""
    points = F.col("points").cast("double")
    return rows.select(
        "race_year", *DRIVER, "step", F.lit(sign).alias("entries"),
        (F.when(points.isNotNull(), 1).otherwise(0) * sign).alias("scored"),
        (F.coalesce(points, F.lit(0.0)) * sign).alias("points"),
        (F.when(win_flag(F.col("position")), 1).otherwise(0) * sign).alias("wins"))


def _carried(amounts: DataFrame) -> DataFrame:
    """Totals of every driver at every step of the season from the driver's first one on.

    A season has a step for each race day or batch at most, so its list of steps
    is bounded by the calendar. Steps without an amount get a zero, which keeps
    the driver's totals.
    """
    season = F.col("race_year").eqNullSafe(F.col("season"))
    steps = amounts.groupBy(F.col("race_year").alias("season")).agg(F.collect_set("step").alias("steps"))
    first = amounts.groupBy("race_year", *DRIVER).agg(F.min("step").alias("first"))
    later = F.explode(F.filter("steps", lambda s: s >= F.col("first")))
    zeros = first.join(steps, season).select(
        "race_year", *DRIVER, later.alias("step"), *[F.lit(0).alias(c) for c in _SUMS])
    summed = amounts.unionByName(zeros).groupBy("race_year", *DRIVER, "step").agg(
        *[F.sum(c).alias(c) for c in _SUMS])
    so_far = Window.partitionBy("race_year", *DRIVER).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    totals = summed.select("race_year", *DRIVER, "step", *[F.sum(c).over(so_far).alias(c) for c in _SUMS])
    present = F.col("entries") > 0
    total = F.when(F.col("scored") > 0, F.col("points"))
    order = Window.partitionBy("race_year", "step", "present").orderBy(
        F.col("total_points").desc_nulls_last(), F.col("wins").desc())
    return (totals.withColumns({"present": present, "total_points": total, "wins": F.col("wins").cast("long")})
            .withColumn("rank", F.rank().over(order).cast("int")).drop("entries", "scored", "points"))


def championship_progress(mart: DataFrame, races: DataFrame) -> DataFrame:
    """Points, wins, rank and gap to the leader of every driver after every race day.

    Drivers who skip a day keep their totals. Races without a date count as
    one last day of their season.
    """
    undated = F.lit("9999-12-31").cast("date")
    days = races.select("race_id", F.col("date").alias("day"))
    rows = mart.join(days, "race_id", "left").withColumn("step", F.coalesce("day", undated))
    leader = F.max("total_points").over(Window.partitionBy("race_year", "step"))
    return _carried(_tallied(rows)).select(
        "race_year", F.when(F.col("step") < undated, F.col("step")).alias("race_day"), *DRIVER,
        "total_points", "wins", "rank", (leader - F.col("total_points")).alias("points_behind"))


def standings_changes(history: DataFrame) -> DataFrame:
    """What each batch changed in the driver standings: rows inserted, updated and deleted.

    ``history`` has every state that a race had in the race results mart, with
    the batch that brought it (``since``) and the one that replaced it
    (``until``). A state counts from the one to the other.
    """
    ended = history.where("until IS NOT NULL").withColumn("step", F.col("until"))
    rows = _carried(_tallied(history.withColumn("step", F.col("since"))).unionByName(_tallied(ended, -1)))
    before = Window.partitionBy("race_year", *DRIVER).orderBy("step")
    old = lambda c: F.when(F.col("was"), F.lag(c).over(before))
    rows = rows.withColumn("was", F.coalesce(F.lag("present").over(before), F.lit(False)))
    rows = rows.withColumns({f"old_{c}": old(c) for c in ("total_points", "wins", "rank")})
    near = F.abs(F.col("total_points") - F.col("old_total_points")) <= 1e-9 * F.abs("total_points")
    equal = F.coalesce(near, F.col("total_points").isNull() & F.col("old_total_points").isNull()) & (
        F.col("wins") == F.col("old_wins")) & (F.col("rank") == F.col("old_rank"))
    change = (F.when(~F.col("was") & F.col("present"), "insert").when(F.col("was") & ~F.col("present"), "delete")
              .when(F.col("was") & ~equal, "update"))
    now = lambda c: F.when(F.col("present"), F.col(c)).alias(c)
    return rows.withColumn("change", change).where("change IS NOT NULL").select(
        F.col("step").alias("file_date"), "race_year", *DRIVER, "change", now("total_points"), now("wins"),
        now("rank"), "old_total_points", "old_wins", "old_rank")
