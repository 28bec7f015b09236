"""Summary statistics of numeric columns (a typed form of ``describe``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: non-NULL count, mean, sample stddev, min, max.

    Columns are unpivoted to (column_name, value) and aggregated per column,
    so all statistics of all columns come from one partial aggregate.
    Statistics are doubles, NULL when no value is present; the standard
    deviation is NULL below two values.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value"
    )
    return long.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ).select(F.lit(table_name).alias("table_name"), "column_name", "n",
             F.col("mean").cast("double"), F.col("stddev").cast("double"),
             F.col("min").cast("double"), F.col("max").cast("double"))
