"""Bronze -> silver loads of one dated batch.

Snapshot feeds replace their silver table; fact feeds are validated, reduced
to one row per merge key and upserted into the race-range partitions they
touch. A batch that lacks a feed is no work for that feed.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.lake import BUCKET, Lake
from paddock.operators.dedup import rows_of_lowest_result
from paddock.operators.keys import assert_valid, key_report
from paddock.operators.merge import (
    append_partitions,
    in_values,
    overwrite_table,
    replace_partitions,
    touched_values,
    upsert_rows,
    without_keys,
)
from paddock.plans.silver import prepare_batch, to_silver
from paddock.sources.feeds import FACT, FACT_FEEDS, FEEDS, RESULTS, Feed
from paddock.sources.landing import Landing


def now() -> datetime:
    return datetime.now(timezone.utc)


def checked_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Rows whose merge keys are validated (results: all that the lowest-id rule may keep)."""
    return rows_of_lowest_result(raw) if feed.name == RESULTS.name else raw


def batch_key_report(landing: Landing, date: str, feeds=FACT_FEEDS) -> DataFrame | None:
    """Merge-key report of every fact feed present in one batch (one job)."""
    out = None
    for feed in feeds:
        raw = landing.batch(feed, date)
        if raw is None:
            continue
        rep = key_report(raw, checked_rows(raw, feed), feed.raw_keys, feed.name)
        out = rep if out is None else out.unionByName(rep)
    return out


def validate_batch(landing: Landing, date: str, feeds=FACT_FEEDS) -> None:
    """Stop the batch before any write when keys of a fact feed conflict."""
    rep = batch_key_report(landing, date, feeds)
    if rep is not None:
        assert_valid(rep)


def silver_batch(lake: Lake, raw: DataFrame, feed: Feed, data_source: str, instant) -> DataFrame:
    """One fact batch as silver rows, one per merge key, with its partition."""
    return lake.with_bucket(to_silver(prepare_batch(raw, feed), feed, data_source, instant))


def merge_facts(lake: Lake, feed: Feed, batch: DataFrame, dealt: bool = False) -> None:
    """Upsert silver rows, one per key, into the partitions they touch.

    Most rows of a batch are new, so they are added to their partitions as
    further files. Only partitions with a row that the batch replaces are
    rewritten, also the one that a row leaves which has moved to another race.
    A stored row of a later batch stays. New rows are added first, so a stop in
    between loses none, and running the batch again replaces them. The batch is
    worked out once, into a staging folder; a first load writes it as it is, without a
    shuffle if it is ``dealt`` by ranges of races.
    """
    table = f"silver.{feed.name}"
    if not lake.exists(table):
        replace_partitions(lake, table, batch, [], dealt=dealt)
        return
    stage = lake.staging_path(table)
    batch.write.parquet(stage)
    _merge_staged(lake, feed, lake.spark.read.schema(lake.schema(table)).parquet(stage))
    lake.remove_staging(stage)


def _merge_staged(lake: Lake, feed: Feed, batch: DataFrame) -> None:
    table = f"silver.{feed.name}"
    touched = touched_values(batch, BUCKET)
    if not touched:
        return
    stored = lake.read(table)
    if "race_id" in feed.keys:
        stored = stored.where(in_values(BUCKET, touched))
    dates = batch.select(*[F.col(k).alias(f"__{k}") for k in feed.keys], F.col("file_date").alias("__date"))
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in feed.keys]
    stays = F.coalesce(F.col("file_date") > F.col("__date"), F.lit(False))
    matched = stored.select(*feed.keys, "file_date", BUCKET).join(dates, same).select(
        *feed.keys, BUCKET, stays.alias("stays")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = matched.select(BUCKET, "stays").distinct().collect()
        rewritten = [r[BUCKET] for r in found if not r.stays]
        if any(r.stays for r in found):
            batch = without_keys(batch, matched.where("stays"), feed.keys)
        if added := [b for b in touched if b not in rewritten]:
            append_partitions(lake, table, batch.where(in_values(BUCKET, added)))
        if rewritten:
            here = in_values(BUCKET, rewritten)
            merged = upsert_rows(lake.read(table).where(here), batch, feed.keys).where(here)
            replace_partitions(lake, table, merged, rewritten, may_empty=not set(rewritten) <= set(touched))
    finally:
        matched.unpersist()


def ingest_feed(
    lake: Lake, landing: Landing, feed: Feed | str, date: str, data_source: str,
    instant=None, validate: bool = True,
) -> bool:
    """Load one feed of batch ``date`` into silver; False when it has no rows.

    The newest batch always wins: a replayed snapshot older than the stored
    one is skipped, and an upserted row never replaces a row of a later
    batch, so replaying any batch changes no business column.
    """
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    instant = instant or now()
    raw = landing.batch(feed, date)
    if raw is None:
        return False
    table = f"silver.{feed.name}"
    if feed.kind != FACT:
        if stored_batch(lake, table) > date:
            return False
        overwrite_table(lake, table, to_silver(raw, feed, data_source, instant))
        return True
    if validate:
        assert_valid(key_report(raw, checked_rows(raw, feed), feed.raw_keys, feed.name))
    batch = silver_batch(lake, raw, feed, data_source, instant)
    merge_facts(lake, feed, batch)
    if feed.name == RESULTS.name:
        write_batch_races(lake, batch, date)
    return True


BATCH_RACES = "batch_races"


def write_batch_races(lake: Lake, batch: DataFrame, date: str) -> None:
    """Record which races (and race buckets) a results batch delivered.

    A small manifest partitioned by batch date: the mart refresh reads the
    batch's races from it with partition pruning, instead of scanning every
    partition of silver results for rows of that date.
    """
    (batch.select("race_id", BUCKET).distinct()
     .withColumn("file_date", F.lit(date))
     .hint("rebalance").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_date").parquet(lake.control_path(BATCH_RACES)))


def stored_batch(lake: Lake, table: str) -> str:
    """Batch date of the snapshot a table holds ('' when empty or absent)."""
    if not lake.exists(table):
        return ""
    row = lake.read(table).agg(F.max("file_date").alias("d")).collect()[0]
    return row.d or ""


def batch_rows_renamed(lake: Lake, landing: Landing, date: str, data_source: str,
                       instant) -> DataFrame | None:
    """Batch results after the lowest-id rule, in silver names, with partition."""
    raw = landing.batch(RESULTS, date)
    if raw is None:
        return None
    return silver_batch(lake, raw, RESULTS, data_source, instant)


def _without_races(rows: DataFrame, batch: DataFrame) -> DataFrame:
    """``rows`` of the races that ``batch`` doesn't deliver; a NULL race counts as one race."""
    races = batch.select(F.col("race_id").alias("__race")).distinct()
    return rows.join(races, F.col("race_id").eqNullSafe(F.col("__race")), "left_anti")


def overwrite_race_partitions(
    lake: Lake, landing: Landing, date: str, data_source: str, instant=None
) -> bool:
    """Replace, in silver results, exactly the races batch ``date`` delivers.

    Every race in the batch ends up holding exactly the batch's rows; every
    other race keeps its rows, and partitions without a batch race keep
    their files.
    """
    instant = instant or now()
    batch = batch_rows_renamed(lake, landing, date, data_source, instant)
    if batch is None:
        return False
    assert_valid(key_report(landing.batch(RESULTS, date),
                            checked_rows(landing.batch(RESULTS, date), RESULTS),
                            RESULTS.raw_keys, RESULTS.name))
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = touched_values(batch, BUCKET)
        table = "silver.results"
        target = lake.read(table).where(in_values(BUCKET, touched))
        kept = _without_races(target, batch)
        replace_partitions(lake, table, kept.unionByName(batch.select(*target.columns)),
                           touched, may_empty=False)
    finally:
        batch.unpersist()
    return True


def drop_races_then_append(
    lake: Lake, landing: Landing, date: str, data_source: str, instant=None
) -> bool:
    """Drop the races batch ``date`` delivers from silver results, then append
    the batch's rows for them (two steps; a rerun repeats both)."""
    instant = instant or now()
    batch = batch_rows_renamed(lake, landing, date, data_source, instant)
    if batch is None:
        return False
    assert_valid(key_report(landing.batch(RESULTS, date),
                            checked_rows(landing.batch(RESULTS, date), RESULTS),
                            RESULTS.raw_keys, RESULTS.name))
    table = "silver.results"
    # The batch is written out first: the append must not depend on the
    # partitions the drop is about to rewrite.
    stage = lake.staging_path("silver.results_batch")
    batch.write.mode("overwrite").parquet(stage)
    staged = lake.spark.read.schema(lake.schema(table)).parquet(stage)
    touched = touched_values(staged, BUCKET)
    target = lake.read(table).where(in_values(BUCKET, touched))
    kept = _without_races(target, staged)
    replace_partitions(lake, table, kept, touched)
    append_partitions(lake, table, staged)
    lake.remove_staging(stage)
    return True
