"""Rebuild stored tables to their state at a batch date in one pass.

Equivalent to running every batch up to the date in order, but computed from
the closed forms in ``paddock.plans``: one scan of the landing data per
table instead of one job per batch. Used for initial loads, for recovering a
lake, and to bring a lake to the batch before the one a job should run.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from paddock.jobs.batches import replace_completed
from paddock.jobs.ingest import BATCH_RACES, now
from paddock.jobs.parallel import concurrently
from paddock.lake import BUCKET, STORED_TABLES, Lake
from paddock.operators.dedup import lowest_result_per_driver
from paddock.operators.merge import overwrite_table
from paddock.operators.standings import constructor_standings, driver_standings
from paddock.plans.marts import calculated_as_of, race_results_as_of
from paddock.plans.silver import silver_as_of
from paddock.sources.feeds import FACT, FEEDS, RESULTS
from paddock.sources.landing import Landing


def rebuild_table(lake: Lake, landing: Landing, table: str, date: str, data_source: str,
                  instant) -> None:
    layer, name = table.split(".")
    dealt = layer == "silver" and FEEDS[name].dealt_by_race
    if layer == "silver":
        feed = FEEDS[name]
        df = silver_as_of(landing, feed, date, data_source, instant)
        if feed.kind == FACT:
            df = lake.with_bucket(df)
    elif name == "race_results":
        df = lake.with_bucket(race_results_as_of(landing, date, data_source, instant))
    elif name == "calculated_race_results":
        df = lake.with_bucket(calculated_as_of(landing, date, data_source, instant))
    elif name == "driver_standings":
        df = driver_standings(lake.view("gold.race_results"))
    elif name == "constructor_standings":
        df = constructor_standings(lake.view("gold.race_results"))
    else:
        raise ValueError(f"no rebuild for {table}")
    overwrite_table(lake, table, df, dealt=dealt)


def rebuild(lake: Lake, landing: Landing, date: str, data_source: str, instant,
            tables=STORED_TABLES) -> None:
    """Write ``tables`` as of ``date``.

    The silver tables and the two race-keyed marts depend only on the landing
    data, so they are written side by side; the standings follow, since they
    are computed from the rebuilt race results mart.
    """
    first = [t for t in STORED_TABLES if t in tables and "standings" not in t]
    then = [t for t in STORED_TABLES if t in tables and "standings" in t]
    for group in (first, then):
        concurrently([
            (lambda t=t: rebuild_table(lake, landing, t, date, data_source, instant))
            for t in group
        ])


def rebuild_to_date(lake: Lake, landing: Landing, data_source: str, date: str | None = None,
                    instant=None) -> str:
    """Bring every stored table to its state at batch ``date``, the latest by default.

    Whatever the tables held before, they end as if each batch up to the date
    had been loaded in order, and nothing later remains. The list of loaded
    batches is emptied first and written last: a rebuild that was stopped
    leaves no batch that counts as loaded, and running it again is safe. The
    next batch then follows on as after loading batch by batch.
    """
    date, instant = date or landing.latest_date(), instant or now()
    replace_completed(lake, [], data_source)
    rebuild(lake, landing, date, data_source, instant)
    rows = lowest_result_per_driver(landing.read_upto(RESULTS, date))
    races = lake.with_bucket(rows.select(F.col("raceId").alias("race_id"), "file_date"))
    (races.select("race_id", BUCKET, "file_date").distinct().hint("rebalance", "file_date")
     .write.mode("overwrite").partitionBy("file_date").parquet(lake.control_path(BATCH_RACES)))
    replace_completed(lake, landing.all_dates(upto=date), data_source)
    return date
