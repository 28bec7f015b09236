"""Season standings: points, wins and rank per season and entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import win_flag


def season_standings(
    mart: DataFrame, entity: Sequence[str], season: str = "race_year"
) -> DataFrame:
    """Per season and entity: summed points, wins and the season rank.

    ``total_points`` ignores NULL points and is NULL when all are NULL;
    ``wins`` counts first places and is 0, not NULL, without any. The rank
    orders by points then wins, both descending, NULL points last; equal
    pairs share a rank and the next rank skips. The aggregate is partial
    before its shuffle, so the window only sees one row per entity.
    """
    entity = list(entity)
    totals = mart.groupBy(season, *entity).agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count(win_flag(F.col("position"))).cast("bigint").alias("wins"),
    )
    order = Window.partitionBy(season).orderBy(
        F.col("total_points").desc_nulls_last(), F.col("wins").desc()
    )
    return totals.withColumn("rank", F.rank().over(order).cast("int"))


def driver_standings(mart: DataFrame) -> DataFrame:
    return season_standings(mart, ["driver_name", "driver_nationality"]).select(
        "race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank"
    )


def constructor_standings(mart: DataFrame) -> DataFrame:
    return season_standings(mart, ["team"]).select(
        "race_year", "team", "total_points", "wins", "rank"
    )
