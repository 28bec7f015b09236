"""Storage layout of the silver and gold layers.

A ``Lake`` is a root folder on shared storage holding one Parquet table per
stored table (``<root>/silver/results``, ``<root>/gold/race_results``, ...),
a control folder for durable job progress and a staging folder for merges.
A third layer, ``history``, holds all versions of the dimension tables.
Every table has a fixed schema, so an absent or empty table reads as an
empty DataFrame of the right type instead of failing schema inference.

Race-keyed tables are partitioned by a race range (``race_bucket``), season
tables by ``race_year``; dimension tables are small and unpartitioned.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from paddock.sources.feeds import ALL_FEEDS, FEEDS, LINEAGE
from paddock.sources.landing import SORTED_PARQUET, hadoop_fs, path_bytes, path_exists

BUCKET = "race_bucket"
#: Races in one partition. A race has some hundred laps, so this makes lap files of about 100 MB.
DEFAULT_BUCKET_WIDTH = 10_000
#: Storage-only column of merged marts: the batch that wrote the row last.
WRITTEN_BY = "written_by_batch"
#: Control table with a row for each reset of the lake.
RESETS = "resets"

GOLD_SCHEMAS = {
    "race_results": (
        "race_id BIGINT, race_name STRING, race_date TIMESTAMP, race_year INT, "
        "circuit_location STRING, driver_number INT, driver_name STRING, "
        "driver_nationality STRING, team STRING, grid INT, fastest_lap INT, race_time STRING, "
        "points FLOAT, position INT, file_date STRING, created_date TIMESTAMP"
    ),
    "driver_standings": (
        "race_year INT, driver_name STRING, driver_nationality STRING, total_points DOUBLE, "
        "wins BIGINT, rank INT"
    ),
    "constructor_standings": (
        "race_year INT, team STRING, total_points DOUBLE, wins BIGINT, rank INT"
    ),
    "calculated_race_results": (
        "race_year INT, team_name STRING, driver_id BIGINT, driver_name STRING, race_id BIGINT, "
        "position INT, points INT, calculated_points INT, created_date TIMESTAMP, "
        f"updated_date TIMESTAMP, {WRITTEN_BY} STRING"
    ),
    "calculated_race_results_full": (
        "race_year INT, team_name STRING, driver_name STRING, position INT, points FLOAT, "
        "calculated_points INT"
    ),
    "dominant_driver_stats": (
        "race_year INT, driver_name STRING, total_races BIGINT, total_points BIGINT, "
        "avg_points DOUBLE"
    ),
    "dominant_team_stats": (
        "race_year INT, team_name STRING, total_races BIGINT, total_points BIGINT, "
        "avg_points DOUBLE"
    ),
    "standings_changes": (
        "file_date STRING, race_year INT, driver_name STRING, driver_nationality STRING, "
        "change STRING, total_points DOUBLE, wins BIGINT, rank INT, old_total_points DOUBLE, "
        "old_wins BIGINT, old_rank INT"
    ),
}

# Partition column of each partitioned table.
PARTITIONS = {
    "silver.results": BUCKET,
    "silver.pit_stops": BUCKET,
    "silver.lap_times": BUCKET,
    "silver.qualifying": BUCKET,
    "gold.race_results": BUCKET,
    "gold.calculated_race_results": BUCKET,
    "gold.driver_standings": "race_year",
    "gold.constructor_standings": "race_year",
    "gold.standings_changes": "file_date",
}

SILVER_TABLES = tuple(f"silver.{f.name}" for f in ALL_FEEDS)
GOLD_TABLES = (
    "gold.race_results",
    "gold.driver_standings",
    "gold.constructor_standings",
    "gold.calculated_race_results",
)
STORED_TABLES = SILVER_TABLES + GOLD_TABLES
REPORT_TABLES = (
    "gold.calculated_race_results_full",
    "gold.dominant_driver_stats",
    "gold.dominant_team_stats",
    "gold.standings_changes",
)


def silver_schema(spark: SparkSession, feed_name: str) -> StructType:
    """Schema of a silver table, derived from the feed's projection."""
    from paddock.plans.silver import to_silver
    from paddock.sources.landing import typed_schema

    feed = FEEDS[feed_name]
    empty = spark.createDataFrame([], typed_schema(feed))
    return to_silver(empty, feed, "x", None).schema


@dataclass
class Lake:
    """A silver/gold lakehouse rooted at ``root`` (any Hadoop file system URI)."""

    spark: SparkSession
    root: str
    bucket_width: int = DEFAULT_BUCKET_WIDTH

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        self._schemas: dict[str, StructType] = {}

    def path(self, table: str) -> str:
        layer, name = table.split(".")
        return f"{self.root}/{layer}/{name}"

    def partition_col(self, table: str) -> str | None:
        return PARTITIONS.get(table)

    def schema(self, table: str) -> StructType:
        """Stored schema, partition column last."""
        if table not in self._schemas:
            layer, name = table.split(".")
            if layer == "silver":
                base = silver_schema(self.spark, name)
            elif layer == "history":
                fields = [f for f in silver_schema(self.spark, name) if f.name not in LINEAGE]
                base = StructType(fields).add("version", IntegerType()).add("valid_from", StringType()).add("valid_to", StringType())
            else:
                base = StructType.fromDDL(GOLD_SCHEMAS[name])
            part = self.partition_col(table)
            if part == BUCKET:
                base = base.add(BUCKET, LongType())
            self._schemas[table] = base
        return self._schemas[table]

    def business_columns(self, table: str) -> list[str]:
        return [f.name for f in self.schema(table).fields if f.name not in (BUCKET, WRITTEN_BY)]

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def parts(self, table: str) -> int:
        """Partitions in which the rows of a table can be sorted in memory."""
        return math.ceil(path_bytes(self.spark, self.path(table)) / SORTED_PARQUET)

    def read(self, table: str) -> DataFrame:
        """The stored table, or an empty frame of its schema when absent."""
        schema = self.schema(table)
        if not self.exists(table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table))

    def ensure(self, table: str) -> None:
        """Create the table empty, with its declared types, when it is absent."""
        if self.exists(table):
            return
        empty = self.spark.createDataFrame([], self.schema(table))
        part = self.partition_col(table)
        writer = empty.write.mode("overwrite")
        if part:
            writer = writer.partitionBy(part)
        writer.parquet(self.path(table))

    def view(self, table: str) -> DataFrame:
        """The stored table without its storage-only columns."""
        return self.read(table).select(*self.business_columns(table))

    def with_bucket(self, df: DataFrame) -> DataFrame:
        from paddock.functions.columns import race_bucket

        return df.withColumn(BUCKET, race_bucket(F.col("race_id"), self.bucket_width))

    def staging_path(self, table: str) -> str:
        return f"{self.root}/_staging/{table}/{uuid.uuid4().hex}"

    def control_path(self, name: str) -> str:
        return f"{self.root}/_control/{name}"

    def progress_path(self, name: str) -> str:
        """Control folder for progress that a reset of the lake starts anew."""
        resets = self.control_path(RESETS)
        count = self.spark.read.schema("id long").parquet(resets).count() if path_exists(
            self.spark, resets) else 0
        return self.control_path(name + (f"_{count}" if count else ""))

    def stream_checkpoint(self, feed: str) -> str:
        """Checkpoint of a feed's stream."""
        return self.progress_path(f"stream_{feed}")

    def partition_values(self, path: str, part: str) -> set[str]:
        """Partition values present under a partitioned folder (a listing, no job)."""
        fs, jpath = hadoop_fs(self.spark, path)
        if not fs.exists(jpath):
            return set()
        prefix = f"{part}="
        return {
            s.getPath().getName()[len(prefix):]
            for s in fs.listStatus(jpath)
            if s.isDirectory() and s.getPath().getName().startswith(prefix)
        }

    def remove_staging(self, path: str) -> None:
        """Delete a staging folder this process created during the current run."""
        if "/_staging/" not in path:
            raise ValueError("only staging folders are removed")
        fs, jpath = hadoop_fs(self.spark, path)
        fs.delete(jpath, True)

    def counts_frame(self, tables=STORED_TABLES) -> DataFrame:
        """One row per table with its row count, computed in one job."""
        frames = [
            self.read(t).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(t).alias("table_name"), "row_count")
            for t in tables
        ]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
