"""Silver layer: raw feed rows projected to snake-case, typed, lineage-stamped
tables, and the silver state of every feed as of a batch date.

``silver_as_of`` is the closed form of loading every batch up to a date in
order: a dimension table is its latest snapshot, a fact table holds each
key's row from its latest batch. It is one declarative plan, so a backfill or
a rebuild costs one scan of the landing data instead of one job per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import lineage
from paddock.operators.dedup import first_per_group, latest_per_key, lowest_result_per_driver
from paddock.sources.feeds import FACT, FEEDS, RESULTS, Feed
from paddock.sources.landing import Landing, typed_schema


def to_silver(raw: DataFrame, feed: Feed, data_source: str, load_instant) -> DataFrame:
    """Rename, drop and derive the feed's columns and stamp lineage.

    ``file_date`` is taken from each row, so one projection serves a single
    batch and a multi-batch backfill alike.
    """
    return raw.select(
        *feed.silver_columns(), *lineage(data_source, F.col("file_date"), load_instant)
    )


def prepare_batch(raw: DataFrame, feed: Feed) -> DataFrame:
    """Rows of one fact batch as they are merged: one row per merge key.

    Results first keep the lowest result id per race and driver; every fact
    feed then drops exact repeats (rows sharing a key within a batch are
    copies of each other).
    """
    if feed.name == RESULTS.name:
        raw = lowest_result_per_driver(raw)
    return first_per_group(raw, ["file_date", *feed.merged_on], [])


def current_raw(landing: Landing, feed: Feed | str, date: str) -> DataFrame:
    """Raw rows of the feed's silver state at ``date``, still in raw names."""
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    if feed.kind != FACT:
        snap = landing.snapshot_date(feed, date)
        if snap is None:
            return landing.spark.createDataFrame([], typed_schema(feed))
        return landing.batch(feed, snap)
    rows = landing.read_upto(feed, date)
    if feed.name == RESULTS.name:
        rows = lowest_result_per_driver(rows)
    return latest_per_key(by_race(rows, feed, landing.parts(feed)), feed.merged_on)


def by_race(rows: DataFrame, feed: Feed, parts: int = 0) -> DataFrame:
    """Raw rows dealt by ranges of races when the race is part of the feed's key.

    Finding one row per key, looking through a race or a car, and writing race
    partitions then all work on the rows where they are, after one shuffle.
    With more ``parts`` than tasks run at a time, there are as many ranges, so
    that no sort has to spill to disk; fewer are left to Spark.
    """
    if not feed.dealt_by_race:
        return rows
    return rows.repartitionByRange(*needed(rows, parts), "raceId")


def needed(rows: DataFrame, parts: int) -> list[int]:
    """``parts`` as an argument for a repartition, if they are more than tasks run at a time."""
    return [parts] if parts > rows.sparkSession.sparkContext.defaultParallelism else []


def silver_as_of(
    landing: Landing, feed: Feed | str, date: str, data_source: str, load_instant
) -> DataFrame:
    """The silver table of a feed after loading every batch up to ``date``."""
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    return to_silver(current_raw(landing, feed, date), feed, data_source, load_instant)
