"""Versions of dimension rows with their periods of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.dedup import first_per_group
from paddock.plans.silver import to_silver
from paddock.sources.feeds import FEEDS, LINEAGE, Feed
from paddock.sources.landing import Landing

VERSION_COLUMNS = ("version", "valid_from", "valid_to")


def versions(landing: Landing, feed: Feed | str, date: str) -> DataFrame:
    """Every version of each row of a snapshot feed up to ``date``.

    An id's rows in snapshots that follow each other are one version while all
    silver columns stay equal. Any change, also one back to earlier values,
    begins a new version, and so does the return of an id that was missing.
    ``valid_to`` is the date of the first snapshot without the version, NULL
    while it is current.

    An id has one row in each snapshot, so the windows stay small; the list of
    snapshots has a row for each date.
    """
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    dates = [d for d in landing.dates(feed) if d <= date]
    calendar = F.broadcast(landing.spark.createDataFrame(
        [(d, i, dates[i + 1] if i + 1 < len(dates) else None) for i, d in enumerate(dates)],
        "file_date string, snapshot int, following string"))
    rows = to_silver(landing.read_upto(feed, date), feed, "", None)
    key = feed.keys[0]
    columns = [c for c in rows.columns if c not in LINEAGE]
    rows = first_per_group(rows, [key, "file_date"], []).join(calendar, "file_date")
    in_time = Window.partitionBy(key).orderBy("snapshot")
    content = F.struct(*columns)
    same = content.eqNullSafe(F.lag(content).over(in_time)) & (
        F.lag("snapshot").over(in_time) == F.col("snapshot") - 1)
    begun = rows.withColumn("begins", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
    numbered = begun.withColumn("version", F.sum("begins").over(in_time).cast("int"))
    found = numbered.groupBy(key, "version").agg(
        F.first(content).alias("content"), F.min("file_date").alias("valid_from"),
        F.max_by("following", "snapshot").alias("valid_to"))
    return found.select("content.*", *VERSION_COLUMNS)
