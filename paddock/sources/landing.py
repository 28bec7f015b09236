"""Readers for the landing zone, where raw feed batches arrive by date.

Two layouts are supported:

* ``TableLanding``: one Parquet table per feed whose rows carry their batch
  date in a ``file_date`` column (a landing table, possibly partitioned by
  ``file_date``). Reading one batch is a filter that Spark pushes into the
  scan (partition pruning or row-group statistics).
* ``FolderLanding``: one folder per batch date, ``<root>/<yyyy-MM-dd>/``,
  holding each feed in its native text format (CSV with a header, a folder
  of headerless CSV splits, JSON lines, a JSON array, a folder of arrays).
  The batch date comes from the folder name.

Both read with the feed's declared schema, never with inference, and both in
Spark's default PERMISSIVE mode: a value that does not fit its declared
type (the source's two-character missing-value sentinel in a numeric field)
becomes NULL and the row is kept; text fields keep the sentinel exactly.
"""

from __future__ import annotations

import math
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.sources.feeds import (
    ALL_FEEDS,
    CSV_FOLDER,
    CSV_HEADER,
    FEEDS,
    JSON_ARRAY,
    JSON_ARRAY_FOLDER,
    JSON_LINES,
    Feed,
)

#: Bytes of Parquet and of text with about 800,000 lap times, which take some 100 MB while they are sorted.
SORTED_PARQUET, SORTED_TEXT = 4 << 20, 32 << 20
#: Bytes of Parquet that a task reads of a large feed, as many rows as in the 128 MB of text that Spark gives it.
READ_PARQUET = 16 << 20
_READ_SETTING = "spark.sql.files.maxPartitionBytes"

_DATE_CACHE: dict[tuple, dict[str, list[str]]] = {}


def _feed(feed: Feed | str) -> Feed:
    return FEEDS[feed] if isinstance(feed, str) else feed


def typed(df: DataFrame, feed: Feed) -> DataFrame:
    """Project raw rows onto the declared schema plus ``file_date``."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in feed.raw_schema.fields]
    return df.select(*cols, F.col("file_date").cast("string").alias("file_date"))


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def path_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files that ``path`` matches, from the file system's listing."""
    fs, jpath = hadoop_fs(spark, path)
    return sum(fs.getContentSummary(s.getPath()).getLength() for s in fs.globStatus(jpath) or [])


def read_in_pieces(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet files of which a task reads ``READ_PARQUET`` bytes, or one row group if that is larger.

    Rows take far more room in memory than in Parquet, and a shuffle into more than 200
    partitions sorts all rows that a task has read; what doesn't fit in memory is spilled.
    Spark takes the size from the session that opens the files, so they get one of their own
    with otherwise the same settings. The frame itself belongs to ``spark``.
    """
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if own.conf.get(name, None) != value:
            own.conf.set(name, value)
    size = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(_READ_SETTING))
    own.conf.set(_READ_SETTING, min(size, READ_PARQUET))
    none = spark.read.schema(schema).parquet(path).limit(0)
    return none.union(own.read.schema(schema).parquet(path))


class Landing:
    """Where raw feed batches arrive; subclasses define the layout."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._dates: dict[str, list[str]] = {}

    def read(self, feed: Feed | str) -> DataFrame:
        """Every raw row of a feed, all batches, typed, with ``file_date``."""
        raise NotImplementedError

    def _list_dates(self, feed: Feed) -> list[str]:
        raise NotImplementedError

    def parts(self, feed: Feed | str) -> int:
        """Partitions in which all rows of a feed can be sorted in memory."""
        raise NotImplementedError

    def read_upto(self, feed: Feed | str, date: str) -> DataFrame:
        return self.read(feed).where(F.col("file_date") <= F.lit(date))

    def batch(self, feed: Feed | str, date: str) -> DataFrame | None:
        """Raw rows of one dated batch, or None when the batch lacks the feed."""
        feed = _feed(feed)
        if date not in self.dates(feed):
            return None
        return self.read(feed).where(F.col("file_date") == F.lit(date))

    def dates(self, feed: Feed | str) -> list[str]:
        """Batch dates at which the feed landed, ascending.

        One entry per landed batch (one a week), so the list is small and
        bounded by the calendar, not by the data volume.
        """
        feed = _feed(feed)
        if feed.name not in self._dates:
            self._list_all_dates()
        if feed.name not in self._dates:
            self._dates[feed.name] = sorted(self._list_dates(feed))
        return self._dates[feed.name]

    def forget_dates(self) -> None:
        """List the batch dates afresh when they are next asked for."""
        self._dates.clear()

    def _list_all_dates(self) -> None:
        """Fill the date lists of every feed at once, when the layout allows."""

    def all_dates(self, upto: str | None = None) -> list[str]:
        out = sorted({d for f in ALL_FEEDS for d in self.dates(f)})
        return [d for d in out if upto is None or d <= upto]

    def latest_date(self) -> str:
        return self.all_dates()[-1]

    def snapshot_date(self, feed: Feed | str, date: str) -> str | None:
        """Date of the latest snapshot of a dimension feed at or before ``date``."""
        earlier = [d for d in self.dates(feed) if d <= date]
        return earlier[-1] if earlier else None


class TableLanding(Landing):
    """One Parquet landing table per feed, ``<root>/<feed>.parquet``."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        super().__init__(spark)
        self.root = root.rstrip("/")
        self.suffix = suffix
        self._schemas: dict[str, StructType] = {}

    def path(self, feed: Feed | str) -> str:
        return f"{self.root}/{_feed(feed).name}{self.suffix}"

    def read(self, feed: Feed | str) -> DataFrame:
        feed, reader = _feed(feed), self.spark.read
        if feed.name not in self._schemas:
            self._schemas[feed.name] = reader.parquet(self.path(feed)).schema
        if self.parts(feed) > self.spark.sparkContext.defaultParallelism:
            return typed(read_in_pieces(self.spark, self.path(feed), self._schemas[feed.name]), feed)
        return typed(reader.schema(self._schemas[feed.name]).parquet(self.path(feed)), feed)

    def _list_dates(self, feed: Feed) -> list[str]:
        rows = self.read(feed).select("file_date").distinct().collect()
        return [r.file_date for r in rows if r.file_date is not None]

    def parts(self, feed: Feed | str) -> int:
        return math.ceil(path_bytes(self.spark, self.path(feed)) / SORTED_PARQUET)

    def _signature(self) -> tuple:
        """Modification time and size of every feed's landing path."""
        out = []
        for f in ALL_FEEDS:
            fs, jpath = hadoop_fs(self.spark, self.path(f))
            if fs.exists(jpath):
                st = fs.getFileStatus(jpath)
                out.append((f.name, st.getModificationTime(), st.getLen()))
        return tuple(out)

    def _list_all_dates(self) -> None:
        """Distinct batch dates of all eight feeds in one job (a union of
        per-feed distinct scans of the one ``file_date`` column).

        The lists are kept for the life of the process, keyed by the landing
        root and every feed path's modification time and size, so a new
        landing invalidates them and repeated runs do not rescan.
        """
        key = (self.root, self._signature())
        if key in _DATE_CACHE:
            self._dates.update({k: list(v) for k, v in _DATE_CACHE[key].items()})
            return
        parts = [
            self.read(f).select(F.lit(f.name).alias("feed"), "file_date").distinct()
            for f in ALL_FEEDS
        ]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        found: dict[str, list[str]] = {f.name: [] for f in ALL_FEEDS}
        for r in union.where(F.col("file_date").isNotNull()).collect():
            found[r.feed].append(r.file_date)
        for name, dates in found.items():
            self._dates.setdefault(name, sorted(dates))
        _DATE_CACHE[key] = {k: list(v) for k, v in self._dates.items()}

    def forget_dates(self) -> None:
        super().forget_dates()
        self._schemas.clear()
        for key in [k for k in _DATE_CACHE if k[0] == self.root]:
            del _DATE_CACHE[key]


def native_reader(reader, feed: Feed):
    """``reader`` (of a session or of a stream) set up for the format a feed lands in."""
    reader = reader.schema(feed.raw_schema)
    if feed.fmt == CSV_HEADER:
        return reader.option("header", True).format("csv")
    if feed.fmt == CSV_FOLDER:
        return reader.option("header", False).format("csv")
    if feed.fmt == JSON_LINES:
        return reader.format("json")
    if feed.fmt in (JSON_ARRAY, JSON_ARRAY_FOLDER):
        return reader.option("multiLine", True).format("json")
    raise ValueError(f"unknown landing format {feed.fmt}")


def with_folder_date(df: DataFrame, feed: Feed, file: str = "_metadata.file_path") -> DataFrame:
    """Typed rows with ``file_date`` from the dated folder right above the feed's path."""
    dated = rf"/(\d{{4}}-\d{{2}}-\d{{2}})/{re.escape(feed.path)}(?:/|$)"
    date = F.regexp_extract(F.col(file), dated, 1)
    return typed(df.withColumn("file_date", date), feed)


def array_pieces(reader, path: str) -> DataFrame:
    """JSON arrays cut after each closing brace, so that many tasks can read one of them."""
    return reader.format("text").option("lineSep", "}").load(path).select("value", F.col("_metadata.file_path").alias("file"))


def array_rows(pieces: DataFrame, feed: Feed) -> DataFrame:
    """Typed rows, with ``file_date``, of JSON arrays that were read in pieces.

    The objects hold no others, so each piece is one of them. Only a brace within
    a text cuts one in two: then a quote is left open, and that file is read anew as a whole.
    """
    quotes = F.length(F.regexp_replace("value", r'[^"\\]++|\\.', ""))
    cut = [r.file for r in pieces.where(quotes % 2 == 1).select("file").distinct().collect()]
    found = pieces.where(F.col("value").contains("{") & ~F.col("file").isin(cut))
    text = F.concat(F.regexp_replace("value", r"^[^{]+", ""), F.lit("}"))
    rows = with_folder_date(found.select(F.from_json(text, feed.raw_schema).alias("row"), "file").select("row.*", "file"), feed, "file")
    if cut:
        whole = native_reader(pieces.sparkSession.read, feed).load([unquote(f) for f in cut])
        rows = rows.unionByName(with_folder_date(whole, feed))
    return rows


class FolderLanding(Landing):
    """Dated landing folders holding each feed in its native text format."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = root.rstrip("/")

    def read(self, feed: Feed | str) -> DataFrame:
        feed = _feed(feed)
        if not self.dates(feed):
            return self.spark.createDataFrame([], typed_schema(feed))
        return with_folder_date(native_reader(self.spark.read, feed).load(f"{self.root}/*/{feed.path}"), feed)

    def parts(self, feed: Feed | str) -> int:
        return math.ceil(path_bytes(self.spark, f"{self.root}/*/{_feed(feed).path}") / SORTED_TEXT)

    def batch(self, feed: Feed | str, date: str) -> DataFrame | None:
        feed = _feed(feed)
        path = f"{self.root}/{date}/{feed.path}"
        if not path_exists(self.spark, path):
            return None
        df = native_reader(self.spark.read, feed).load(path).withColumn("file_date", F.lit(date))
        return typed(df, feed)

    def _list_dates(self, feed: Feed) -> list[str]:
        fs, jpath = hadoop_fs(self.spark, self.root)
        if not fs.exists(jpath):
            return []
        out = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if status.isDirectory() and len(name) == 10 and name[4] == "-":
                if fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                        status.getPath(), feed.path)):
                    out.append(name)
        return out


def typed_schema(feed: Feed):
    from pyspark.sql.types import StringType, StructField, StructType

    return StructType(list(feed.raw_schema.fields) + [StructField("file_date", StringType())])
