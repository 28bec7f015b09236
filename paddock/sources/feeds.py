"""The eight landing feeds of the results service, described as data.

Each feed carries its declared raw schema (the landing column names and
types), the format and path it lands in inside a dated landing folder, the
silver projection (renames, drops, derived columns), its merge key and its
load mode: dimension feeds arrive as full snapshots and replace the silver
table, fact feeds arrive as increments and are upserted by key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.functions.columns import full_name, race_timestamp

SNAPSHOT = "snapshot"
FACT = "fact"

# Landing formats, as the raw files arrive inside a dated folder.
CSV_HEADER = "csv_header"  # one CSV file with a header row
CSV_FOLDER = "csv_folder"  # a folder of headerless CSV splits
JSON_LINES = "json_lines"  # one JSON object per line
JSON_ARRAY = "json_array"  # one file holding a top-level JSON array
JSON_ARRAY_FOLDER = "json_array_folder"  # a folder of such arrays

LINEAGE = ("data_source", "file_date", "ingestion_date")


@dataclass(frozen=True)
class Feed:
    name: str
    schema_ddl: str
    fmt: str
    path: str
    kind: str
    silver: tuple[tuple[str, str], ...]
    raw_keys: tuple[str, ...]
    keys: tuple[str, ...]
    derived: tuple[str, ...] = field(default=())

    @property
    def raw_schema(self) -> StructType:
        return StructType.fromDDL(self.schema_ddl)

    @property
    def raw_columns(self) -> list[str]:
        return [f.name for f in self.raw_schema.fields]

    @property
    def partitioned(self) -> bool:
        return self.kind == FACT

    @property
    def dealt_by_race(self) -> bool:
        """Whether the rows of a key belong to one race, so that work on keys can be dealt by race."""
        return self.kind == FACT and "race_id" in self.keys

    def silver_columns(self) -> list[Column]:
        """Business columns of the silver table, in stored order."""
        cols = []
        for src, dst in self.silver:
            cols.append(_derive(self.name, src).alias(dst))
        return cols

    @property
    def merged_on(self) -> list[str]:
        """Raw names of the columns that identify a silver row.

        Results are checked by id and race, but a correction may move one to
        another race, so they are merged by id alone.
        """
        raw = {dst: src for src, dst in self.silver}
        return [raw[k] for k in self.keys]

    @property
    def silver_names(self) -> list[str]:
        return [dst for _, dst in self.silver] + list(LINEAGE)


def _derive(feed: str, src: str) -> Column:
    if src == "name" and feed == "drivers":
        return full_name(F.col("name"))
    if src == "race_timestamp":
        return race_timestamp(F.col("date"), F.col("time"))
    if src == "driverRef":
        return F.col("driverRef").cast("string")
    return F.col(src)


CIRCUITS = Feed(
    name="circuits",
    schema_ddl=(
        "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
        "lat DOUBLE, lng DOUBLE, alt INT, url STRING"
    ),
    fmt=CSV_HEADER,
    path="circuits.csv",
    kind=SNAPSHOT,
    silver=(
        ("circuitId", "circuit_id"),
        ("circuitRef", "circuit_ref"),
        ("name", "name"),
        ("location", "location"),
        ("country", "country"),
        ("lat", "latitude"),
        ("lng", "longitude"),
        ("alt", "altitude"),
    ),
    raw_keys=("circuitId",),
    keys=("circuit_id",),
)

RACES = Feed(
    name="races",
    schema_ddl=(
        "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
        "time STRING, url STRING"
    ),
    fmt=CSV_HEADER,
    path="races.csv",
    kind=SNAPSHOT,
    silver=(
        ("raceId", "race_id"),
        ("year", "race_year"),
        ("round", "round"),
        ("circuitId", "circuit_id"),
        ("name", "name"),
        ("date", "date"),
        ("time", "time"),
        ("race_timestamp", "race_timestamp"),
    ),
    raw_keys=("raceId",),
    keys=("race_id",),
)

CONSTRUCTORS = Feed(
    name="constructors",
    schema_ddl=(
        "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
    ),
    fmt=JSON_LINES,
    path="constructors.json",
    kind=SNAPSHOT,
    silver=(
        ("constructorId", "constructor_id"),
        ("constructorRef", "constructor_ref"),
        ("name", "name"),
        ("nationality", "nationality"),
    ),
    raw_keys=("constructorId",),
    keys=("constructor_id",),
)

DRIVERS = Feed(
    name="drivers",
    schema_ddl=(
        "driverId BIGINT, driverRef STRING, number INT, code STRING, "
        "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING"
    ),
    fmt=JSON_LINES,
    path="drivers.json",
    kind=SNAPSHOT,
    silver=(
        ("driverId", "driver_id"),
        ("driverRef", "driver_ref"),
        ("number", "number"),
        ("code", "code"),
        ("name", "name"),
        ("dob", "dob"),
        ("nationality", "nationality"),
    ),
    raw_keys=("driverId",),
    keys=("driver_id",),
)

RESULTS = Feed(
    name="results",
    schema_ddl=(
        "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
        "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
        "fastestLapSpeed STRING, statusId INT"
    ),
    fmt=JSON_LINES,
    path="results.json",
    kind=FACT,
    silver=(
        ("resultId", "result_id"),
        ("raceId", "race_id"),
        ("driverId", "driver_id"),
        ("constructorId", "constructor_id"),
        ("number", "number"),
        ("grid", "grid"),
        ("position", "position"),
        ("positionText", "position_text"),
        ("positionOrder", "position_order"),
        ("points", "points"),
        ("laps", "laps"),
        ("time", "time"),
        ("milliseconds", "milliseconds"),
        ("fastestLap", "fastest_lap"),
        ("rank", "rank"),
        ("fastestLapTime", "fastest_lap_time"),
        ("fastestLapSpeed", "fastest_lap_speed"),
    ),
    raw_keys=("resultId", "raceId"),
    keys=("result_id",),
)

PIT_STOPS = Feed(
    name="pit_stops",
    schema_ddl=(
        "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
        "milliseconds INT"
    ),
    fmt=JSON_ARRAY,
    path="pit_stops.json",
    kind=FACT,
    silver=(
        ("raceId", "race_id"),
        ("driverId", "driver_id"),
        ("stop", "stop"),
        ("lap", "lap"),
        ("time", "time"),
        ("duration", "duration"),
        ("milliseconds", "milliseconds"),
    ),
    raw_keys=("raceId", "driverId", "stop"),
    keys=("race_id", "driver_id", "stop"),
)

LAP_TIMES = Feed(
    name="lap_times",
    schema_ddl=(
        "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT"
    ),
    fmt=CSV_FOLDER,
    path="lap_times",
    kind=FACT,
    silver=(
        ("raceId", "race_id"),
        ("driverId", "driver_id"),
        ("lap", "lap"),
        ("position", "position"),
        ("time", "time"),
        ("milliseconds", "milliseconds"),
    ),
    raw_keys=("raceId", "driverId", "lap"),
    keys=("race_id", "driver_id", "lap"),
)

QUALIFYING = Feed(
    name="qualifying",
    schema_ddl=(
        "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "position INT, q1 STRING, q2 STRING, q3 STRING"
    ),
    fmt=JSON_ARRAY_FOLDER,
    path="qualifying",
    kind=FACT,
    silver=(
        ("qualifyId", "qualifying_id"),
        ("raceId", "race_id"),
        ("driverId", "driver_id"),
        ("constructorId", "constructor_id"),
        ("number", "number"),
        ("position", "position"),
        ("q1", "q1"),
        ("q2", "q2"),
        ("q3", "q3"),
    ),
    raw_keys=("qualifyId", "raceId"),
    keys=("qualifying_id", "race_id"),
)

SNAPSHOT_FEEDS = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS)
FACT_FEEDS = (RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
ALL_FEEDS = SNAPSHOT_FEEDS + FACT_FEEDS
FEEDS = {f.name: f for f in ALL_FEEDS}
