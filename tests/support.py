"""Helpers of the tests: the given table sets, DuckDB views over them, comparisons.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime
import math
import os

import duckdb
from pyspark.sql import functions as F

FEEDS = ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times",
         "qualifying")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalise(value):
    if hasattr(value, "to_pydatetime"):
        value = value.to_pydatetime()
    if isinstance(value, datetime.datetime):
        if value.time() == datetime.time(0):
            return value.date().isoformat()
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    return value


def rows_of(records, columns):
    return sorted(
        (tuple(normalise(r[c]) for c in columns) for r in records),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def assert_same_rows(spark_df, con, sql, columns=None, drop=()):
    """Spark result equals the SQL result as a multiset over ``columns``."""
    expected = con.sql(sql).fetchdf()
    columns = columns or [c for c in spark_df.columns if c not in drop]
    got = [r.asDict() for r in spark_df.select(*columns).collect()]
    exp = expected[columns].astype(object).where(expected[columns].notna(), None)
    want = [dict(zip(columns, row)) for row in exp.itertuples(index=False, name=None)]
    g, w = rows_of(got, columns), rows_of(want, columns)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"first difference: {a} != {b}"


INSTANTS = {"ingestion_date", "created_date", "updated_date", "data_source"}


def business(df, with_updated=True):
    """Business columns; for calculated results also whether the row was updated."""
    cols = [c for c in df.columns if c not in INSTANTS]
    if with_updated and "updated_date" in df.columns:
        return df.select(*cols, F.col("updated_date").isNotNull().alias("updated"))
    return df.select(*cols)


def same(a, b):
    a, b = business(a), business(b)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
