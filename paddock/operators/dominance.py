"""Dominance reports over calculated race results.

Each top-ten finish scores ``calculated_points`` (10 for a win, 1 for
tenth), so averages compare eras with different points scales. A report
groups finishes per driver or team, keeps entities with a minimum number of
finishes, optionally inside an era, and ranks them by average score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.ranking import global_rank

DRIVER = "driver_name"
TEAM = "team_name"

# Era bounds and minimum finish counts of the published reports, inclusive.
LATE_ERA = (2011, 2020)
EARLY_DRIVER_ERA = (2001, 2010)
EARLY_TEAM_ERA = (2001, 2011)
MIN_DRIVER_FINISHES = 50
MIN_TEAM_FINISHES = 100
TOP_DRIVERS = 10
TOP_TEAMS = 5


def _figures():
    return [
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"),
        F.avg("calculated_points").cast("double").alias("avg_points"),
    ]


def dominant(
    calc: DataFrame, entity: str, min_count: int, years: tuple[int, int] | None = None
) -> DataFrame:
    """Entities with at least ``min_count`` finishes, best average first.

    The era filter applies before the minimum; a NULL name is its own group.
    """
    if years is not None:
        calc = calc.where(F.col("race_year").between(years[0], years[1]))
    out = (
        calc.groupBy(entity)
        .agg(*_figures())
        .where(F.col("total_races") >= min_count)
    )
    return out.orderBy(F.col("avg_points").desc())


def ranked(calc: DataFrame, entity: str, min_count: int, rank_col: str) -> DataFrame:
    """``dominant`` plus a global rank by average (shared ranks, gaps).

    The rank runs after the aggregate and the minimum, on one row per
    qualifying entity, and is computed across range partitions rather than
    in a single task.
    """
    agg = calc.groupBy(entity).agg(*_figures()).where(F.col("total_races") >= min_count)
    return global_rank(agg, "avg_points", rank_col).orderBy(F.col("avg_points").desc())


def yearly_stats(
    calc: DataFrame, entity: str, min_count: int, top: int, rank_col: str
) -> DataFrame:
    """Yearly figures of the entities ranked ``<= top``, with no yearly minimum.

    Ties at the cut select every tied entity; a NULL name is never selected
    (a semi join on NULL matches nothing).
    """
    chosen = ranked(calc, entity, min_count, rank_col).where(F.col(rank_col) <= top)
    rows = calc.join(chosen.select(entity), entity, "left_semi")
    return (
        rows.groupBy("race_year", entity)
        .agg(*_figures())
        .orderBy(F.col("race_year").asc(), F.col("avg_points").desc())
    )
