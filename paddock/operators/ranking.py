"""A global rank computed across many tasks.

``rank() OVER (ORDER BY x DESC)`` with no partition key moves every row into
one task. Here the rows are range-partitioned on ``x`` instead: equal values
always land in the same range, so a row's rank is the number of rows in all
earlier ranges plus its rank within its own range. The per-range counts (one
number per partition) are the only thing brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PART = "__range"


def global_rank(df: DataFrame, order_col: str, rank_col: str, partitions: int | None = None,
                descending: bool = True) -> DataFrame:
    """Add ``rank_col``: 1 + rows ordered strictly before (shared ranks, gaps).

    NULL values of ``order_col`` sort last. The range-partitioned rows are
    checkpointed, so the counting job and the ranking job see the same
    partitions, and a lost executor recomputes from the checkpoint.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.col(order_col).desc_nulls_last() if descending else F.col(order_col).asc_nulls_last()
    ranged = df.repartitionByRange(n, key).withColumn(_PART, F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    counts = sorted(
        (r[_PART], r["count"]) for r in ranged.groupBy(_PART).count().collect())
    offsets, total = [], 0
    for part, cnt in counts:
        offsets.append((part, total))
        total += cnt
    offset_df = F.broadcast(spark.createDataFrame(offsets, f"{_PART} int, __offset long"))
    local = Window.partitionBy(_PART).orderBy(key)
    return (
        ranged.withColumn("__local", F.rank().over(local))
        .join(offset_df, _PART)
        .withColumn(rank_col, (F.col("__offset") + F.col("__local")).cast("int"))
        .drop(_PART, "__local", "__offset")
    )
