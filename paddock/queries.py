"""Runnable jobs and reports over a landing folder of feed tables.

Every function takes a Spark session and the folder holding the eight
landing tables (``<dir>/<feed>.parquet``) and returns a DataFrame. Defaults:
the batch date is the latest landed one, the season is 2020 (2021 for the
list of all race results). The dominance,
race and season reports also take a ``Lake`` in place of the folder and then
read only its stored gold tables.

Jobs that maintain stored tables work in a fresh lake under the shared
checkpoint folder. To run the incremental job of batch D on realistic state,
the lake is first rebuilt, in one pass, to the batch before D (equal to
having loaded every earlier batch), then the job runs batch D for real:
reading only its batch, validating keys, and rewriting only the partitions
it touches. The returned frame reads the stored result back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import catalog
from paddock.jobs import ingest, rebuild
from paddock.lake import GOLD_TABLES, SILVER_TABLES, Lake
from paddock.operators import dominance as dom
from paddock.operators.keys import key_report
from paddock.operators.merge import overwrite_table
from paddock.operators.profile import profile_columns
from paddock.operators.standings import constructor_standings, driver_standings
from paddock.plans import marts
from paddock.plans.silver import silver_as_of
from paddock.sources.feeds import CIRCUITS, FACT_FEEDS, FEEDS, RACES, RESULTS
from paddock.sources.landing import TableLanding
from paddock.sources.raw import declare_raw_tables, raw_row_counts
from paddock.workspace import new_lake

DATA_SOURCE = "feed"
SEASON = 2020
#: Season whose whole race results are listed by default.
RESULTS_SEASON = 2021


class Run:
    """One job run: landing, batch date, load instant and label."""

    def __init__(self, spark: SparkSession, landing_dir: str, date: str | None = None,
                 data_source: str = DATA_SOURCE):
        self.spark = spark
        self.landing = TableLanding(spark, landing_dir)
        self.date = date or self.landing.latest_date()
        self.data_source = data_source
        self.instant = ingest.now()

    @property
    def previous(self) -> str | None:
        earlier = [d for d in self.landing.all_dates() if d < self.date]
        return earlier[-1] if earlier else None

    def lake_before(self, tables) -> Lake:
        """A fresh lake holding ``tables`` as loaded up to the previous batch."""
        lake = new_lake(self.spark)
        if self.previous is not None:
            rebuild.rebuild(lake, self.landing, self.previous, self.data_source, self.instant,
                            tables)
        return lake

    def calculated(self) -> DataFrame:
        """Calculated race results after every batch up to the run's date."""
        return marts.calculated_as_of(self.landing, self.date, self.data_source, self.instant)

    def race_results(self) -> DataFrame:
        return marts.race_results_as_of(self.landing, self.date, self.data_source,
                                        self.instant)


# ------------------------------------------------------------------ ingestion


def _ingest(spark: SparkSession, sf_dir: str, feed: str) -> DataFrame:
    run = Run(spark, sf_dir)
    table = f"silver.{feed}"
    lake = run.lake_before([table])
    ingest.ingest_feed(lake, run.landing, feed, run.date, run.data_source, run.instant)
    return lake.view(table)


def ingest_circuits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Circuits snapshot of the batch into silver, replacing the table."""
    return _ingest(spark, sf_dir, "circuits")


def ingest_races(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Races snapshot of the batch into silver, with a UTC race timestamp."""
    return _ingest(spark, sf_dir, "races")


def ingest_constructors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Constructors snapshot of the batch into silver, replacing the table."""
    return _ingest(spark, sf_dir, "constructors")


def ingest_drivers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drivers snapshot of the batch into silver, with the full name flattened."""
    return _ingest(spark, sf_dir, "drivers")


def ingest_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch results, lowest id per race and driver, upserted by result id."""
    return _ingest(spark, sf_dir, "results")


def ingest_pit_stops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch pit stops upserted by race, driver and stop."""
    return _ingest(spark, sf_dir, "pit_stops")


def ingest_lap_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch lap times upserted by race, driver and lap."""
    return _ingest(spark, sf_dir, "lap_times")


def ingest_qualifying(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch qualifying rows upserted by qualifying id and race."""
    return _ingest(spark, sf_dir, "qualifying")


def raw_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Declare the eight raw tables in place; raw rows per feed and batch."""
    landing = TableLanding(spark, sf_dir)
    declare_raw_tables(landing)
    return raw_row_counts(spark)


def validate_merge_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """NULL and conflicting merge keys per fact feed and batch."""
    landing = TableLanding(spark, sf_dir)
    out = None
    for feed in FACT_FEEDS:
        raw = landing.read(feed)
        rep = key_report(raw, ingest.checked_rows(raw, feed), feed.raw_keys, feed.name)
        out = rep if out is None else out.unionByName(rep)
    return out


# --------------------------------------------------------------- partitions


def _results_partition_job(spark: SparkSession, sf_dir: str, job) -> DataFrame:
    run = Run(spark, sf_dir)
    lake = run.lake_before(["silver.results"])
    job(lake, run.landing, run.date, run.data_source, run.instant)
    return lake.view("silver.results").select(
        "result_id", "race_id", "driver_id", "position", "points", "file_date")


def overwrite_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace in silver results exactly the races the batch delivers."""
    return _results_partition_job(spark, sf_dir, ingest.overwrite_race_partitions)


def drop_partitions_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop the races the batch delivers from silver results, then append them."""
    return _results_partition_job(spark, sf_dir, ingest.drop_races_then_append)


# -------------------------------------------------------------------- marts


MART_INPUTS = ("circuits", "races", "constructors", "drivers", "results")


def calculated_results_full(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild calculated results from the whole history as a new table."""
    run = Run(spark, sf_dir)
    lake = new_lake(spark)
    table = "gold.calculated_race_results_full"
    overwrite_table(lake, table, marts.calculated_full(
        run.landing, run.date, run.data_source, run.instant))
    catalog.register(lake)
    return spark.table(table)


def race_results_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the whole race results mart from the latest snapshots."""
    run = Run(spark, sf_dir)
    lake = new_lake(spark)
    _store_rebuilt_mart(run, lake)
    return lake.view("gold.race_results")


def _store_rebuilt_mart(run: Run, lake: Lake) -> None:
    mart = marts.race_results_rebuild(run.landing, run.date, run.data_source, run.instant)
    overwrite_table(lake, "gold.race_results", lake.with_bucket(mart))


def driver_standings_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Driver standings of all seasons from the rebuilt mart, overwritten."""
    run = Run(spark, sf_dir)
    lake = new_lake(spark)
    _store_rebuilt_mart(run, lake)
    overwrite_table(lake, "gold.driver_standings",
                    driver_standings(lake.view("gold.race_results")))
    return lake.view("gold.driver_standings")


def constructor_standings_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Constructor standings of all seasons from the rebuilt mart, overwritten."""
    run = Run(spark, sf_dir)
    lake = new_lake(spark)
    _store_rebuilt_mart(run, lake)
    overwrite_table(lake, "gold.constructor_standings",
                    constructor_standings(lake.view("gold.race_results")))
    return lake.view("gold.constructor_standings")


# ------------------------------------------------------------------ batches


# ------------------------------------------------------------------ reports


def rows_per_race_of(results: DataFrame) -> DataFrame:
    return (results.groupBy("race_id").agg(F.count(F.lit(1)).alias("result_rows"))
            .orderBy(F.col("race_id").desc()))


def rows_per_race(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load check: stored results per race, newest race first."""
    run = Run(spark, sf_dir)
    return rows_per_race_of(silver_as_of(run.landing, RESULTS, run.date, run.data_source,
                                         run.instant))


def merge_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Source rows of the batch's calculated-results merge and target rows after it."""
    run = Run(spark, sf_dir)
    cur = marts.current_results(run.landing, run.date, run.data_source, run.instant)
    d = marts.dims_at(run.landing, run.date, run.data_source, run.instant)
    src = marts.calculated_rows(
        cur.where(F.col("file_date") == F.lit(run.date)),
        d["races"], d["drivers"], d["constructors"])
    s = src.agg(F.count(F.lit(1)).alias("source_rows")).withColumn("k", F.lit(1))
    t = run.calculated().agg(F.count(F.lit(1)).alias("target_rows")).withColumn("k", F.lit(1))
    return s.join(t, "k").select("source_rows", "target_rows")


def profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Numeric column statistics of the loaded circuits and races tables."""
    run = Run(spark, sf_dir)
    c = silver_as_of(run.landing, CIRCUITS, run.date, run.data_source, run.instant)
    r = silver_as_of(run.landing, RACES, run.date, run.data_source, run.instant)
    return profile_columns(c, "circuits", ["circuit_id", "latitude", "longitude", "altitude"]) \
        .unionByName(profile_columns(r, "races",
                                     ["race_id", "race_year", "round", "circuit_id"]))


def race_pace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per race and driver: laps, best and mean lap time, pit stops and stop time."""
    run = Run(spark, sf_dir)
    laps = silver_as_of(run.landing, "lap_times", run.date, run.data_source, run.instant)
    stops = silver_as_of(run.landing, "pit_stops", run.date, run.data_source, run.instant)
    return marts.race_pace(laps, stops)


def _calculated(spark: SparkSession, source: str | Lake) -> DataFrame:
    """Calculated results: the stored table of a lake, or derived from a landing folder."""
    if isinstance(source, Lake):
        return source.view("gold.calculated_race_results")
    return Run(spark, source).calculated()


def _race_results(spark: SparkSession, source: str | Lake) -> DataFrame:
    """The race results mart, stored or derived likewise."""
    return source.view("gold.race_results") if isinstance(source, Lake) else Run(spark, source).race_results()


def _standings_of(spark: SparkSession, source: str | Lake, table: str, derive) -> DataFrame:
    """A standings table, stored (one partition per season) or derived from the mart."""
    return source.view(table) if isinstance(source, Lake) else derive(_race_results(spark, source))


def dominant_drivers(spark: SparkSession, sf_dir: str | Lake) -> DataFrame:
    """All-time dominant drivers: at least 50 top-ten finishes, best average first."""
    return dom.dominant(_calculated(spark, sf_dir), dom.DRIVER, dom.MIN_DRIVER_FINISHES)


def dominant_drivers_late_era(spark: SparkSession, sf_dir: str | Lake) -> DataFrame:
    """Dominant drivers of 2011-2020."""
    return dom.dominant(_calculated(spark, sf_dir), dom.DRIVER, dom.MIN_DRIVER_FINISHES,
                        dom.LATE_ERA)


def dominant_drivers_early_era(spark: SparkSession, sf_dir: str | Lake) -> DataFrame:
    """Dominant drivers of 2001-2010."""
    return dom.dominant(_calculated(spark, sf_dir), dom.DRIVER, dom.MIN_DRIVER_FINISHES,
                        dom.EARLY_DRIVER_ERA)


def dominant_teams(spark: SparkSession, sf_dir: str | Lake) -> DataFrame:
    """All-time dominant teams: at least 100 top-ten finishes (every car counts)."""
    return dom.dominant(_calculated(spark, sf_dir), dom.TEAM, dom.MIN_TEAM_FINISHES)


def dominant_teams_late_era(spark: SparkSession, sf_dir: str | Lake) -> DataFrame:
    """Dominant teams of 2011-2020."""
    return dom.dominant(_calculated(spark, sf_dir), dom.TEAM, dom.MIN_TEAM_FINISHES,
                        dom.LATE_ERA)


def dominant_teams_early_era(spark: SparkSession, sf_dir: str | Lake) -> DataFrame:
    """Dominant teams of 2001-2011 (this era overlaps the late one by a year)."""
    return dom.dominant(_calculated(spark, sf_dir), dom.TEAM, dom.MIN_TEAM_FINISHES,
                        dom.EARLY_TEAM_ERA)


def ranked_drivers(spark: SparkSession, sf_dir: str | Lake) -> DataFrame:
    """All-time dominant drivers with their rank, registered as a named view."""
    df = dom.ranked(_calculated(spark, sf_dir), dom.DRIVER, dom.MIN_DRIVER_FINISHES,
                    "driver_rank")
    df.createOrReplaceTempView("ranked_drivers")
    return spark.table("ranked_drivers")


def ranked_teams(spark: SparkSession, sf_dir: str | Lake) -> DataFrame:
    """All-time dominant teams with their rank, registered as a named view."""
    df = dom.ranked(_calculated(spark, sf_dir), dom.TEAM, dom.MIN_TEAM_FINISHES,
                    "team_rank")
    df.createOrReplaceTempView("ranked_teams")
    return spark.table("ranked_teams")


def _stored_stats(spark, sf_dir, entity, min_count, top, rank_col, table):
    lake = sf_dir if isinstance(sf_dir, Lake) else new_lake(spark)
    stats = dom.yearly_stats(_calculated(spark, sf_dir), entity, min_count, top, rank_col)
    overwrite_table(lake, table, stats)
    catalog.register(lake)
    return spark.table(table).orderBy(F.col("race_year").asc(), F.col("avg_points").desc())


def dominant_driver_stats(spark: SparkSession, sf_dir: str | Lake) -> DataFrame:
    """Yearly figures of the top 10 dominant drivers, stored for the dashboard."""
    return _stored_stats(spark, sf_dir, dom.DRIVER, dom.MIN_DRIVER_FINISHES, dom.TOP_DRIVERS,
                         "driver_rank", "gold.dominant_driver_stats")


def dominant_team_stats(spark: SparkSession, sf_dir: str | Lake) -> DataFrame:
    """Yearly figures of the top 5 dominant teams, stored for the dashboard."""
    return _stored_stats(spark, sf_dir, dom.TEAM, dom.MIN_TEAM_FINISHES, dom.TOP_TEAMS,
                         "team_rank", "gold.dominant_team_stats")


def race_classification(spark: SparkSession, sf_dir: str | Lake, year: int = SEASON,
                        race_name: str | None = None) -> DataFrame:
    """One named race of a season from the mart, highest points first.

    Without a name, the season's last named race (latest date) is shown.
    """
    mart = _race_results(spark, sf_dir)
    if race_name is None:
        last = (mart.where((F.col("race_year") == year) & F.col("race_name").isNotNull())
                .orderBy(F.col("race_date").desc_nulls_last(), F.col("race_id").desc())
                .select("race_name").limit(1).collect())
        race_name = last[0].race_name if last else ""
    return (mart.where((F.col("race_year") == year) & (F.col("race_name") == race_name))
            .orderBy(F.col("points").desc_nulls_last()))


def season_race_results(spark: SparkSession, sf_dir: str | Lake,
                        year: int = RESULTS_SEASON) -> DataFrame:
    """Every race result row of one season from the mart."""
    return _race_results(spark, sf_dir).where(F.col("race_year") == year)


def season_driver_standings(spark: SparkSession, sf_dir: str | Lake, year: int = SEASON) -> DataFrame:
    """Driver standings of one season, best rank first."""
    st = _standings_of(spark, sf_dir, "gold.driver_standings", driver_standings)
    return st.where(F.col("race_year") == year).orderBy("rank")


def season_constructor_standings(spark: SparkSession, sf_dir: str | Lake,
                                 year: int = SEASON) -> DataFrame:
    """Constructor standings of one season, best rank first."""
    st = _standings_of(spark, sf_dir, "gold.constructor_standings", constructor_standings)
    return st.where(F.col("race_year") == year).orderBy("rank")
