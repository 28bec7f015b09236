"""Keyed upserts and partition replacement on Parquet tables.

Parquet has no MERGE, so an upsert is expressed as DataFrame algebra and a
partition-scoped rewrite:

1. ``upsert_rows`` / ``upsert_columns`` compute the new content of the
   touched partitions as a pure function (joins on the key);
2. ``replace_partitions`` swaps that content in with a dynamic partition
   overwrite by path, so every partition the batch does not touch keeps its
   files. Spark writes the new partitions to a job staging folder and moves
   them in at commit, so the merge may read the partitions it replaces.

Only the batch's partitions of the target are read: the target is filtered
on the partition column before the join, which prunes at file listing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], newer: str | None = None
) -> DataFrame:
    """Matched keys take the source row, new keys are inserted, others stay.

    With ``newer`` set, a source row replaces a target row only when its
    ``newer`` value is at least the target's, so a late file can never undo
    a newer batch. NULL keys match each other. Both are anti joins on the key,
    so a small source is broadcast and the target isn't shuffled. Each key must
    be there once on either side.
    """
    cols = target.columns
    if newer is not None:
        source = without_keys(source, target.where(F.col(newer).isNotNull()), keys, older_than=newer)
    return without_keys(target, source, keys).unionByName(source.select(*cols))


def without_keys(rows: DataFrame, others: DataFrame, keys: Sequence[str],
                 older_than: str | None = None) -> DataFrame:
    """``rows`` whose key isn't among ``others``; NULLs are equal.

    With ``older_than`` set, only rows go whose value in that column is lower
    than the other's, or NULL.
    """
    named = [*keys, older_than] if older_than else list(keys)
    others = others.select(*[F.col(c).alias(f"__{c}") for c in named])
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    if older_than:
        same.append(F.coalesce(F.col(older_than) < F.col(f"__{older_than}"), F.lit(True)))
    return rows.join(others, same, "left_anti")


def upsert_columns(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    updated_col: str,
    created_col: str,
    instant,
    batch_col: str | None = None,
) -> DataFrame:
    """Selective upsert: a match updates only ``update_cols`` and stamps
    ``updated_col``; an insert sets ``created_col`` and leaves ``updated_col``
    NULL; target rows without a match stay as they are. With ``batch_col`` set,
    which names the batch that wrote a row last, the same batch once more stamps
    nothing."""
    again = F.lit(False)
    if batch_col:
        again = F.col(batch_col).eqNullSafe(F.col(f"__s_{batch_col}"))
    keys = list(keys)
    t = target.withColumn("__in_t", F.lit(True))
    s = source.select(*[F.col(c).alias(f"__s_{c}") for c in source.columns]).withColumn(
        "__in_s", F.lit(True)
    )
    cond = [t[k] == s[f"__s_{k}"] for k in keys]
    j = t.join(s, cond, "full_outer")
    ts = F.lit(instant).cast("timestamp")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.coalesce(F.col(c), F.col(f"__s_{c}")).alias(c))
        elif c == updated_col:
            out.append(
                F.when(F.col("__in_t") & F.col("__in_s") & ~again, ts).otherwise(F.col(c)).alias(c)
            )
        elif c == created_col:
            out.append(F.when(F.col("__in_t"), F.col(c)).otherwise(ts).alias(c))
        elif c in update_cols or c == batch_col:
            out.append(
                F.when(F.col("__in_s"), F.col(f"__s_{c}")).otherwise(F.col(c)).alias(c)
            )
        elif f"__s_{c}" in s.columns:
            out.append(F.when(F.col("__in_t"), F.col(c)).otherwise(F.col(f"__s_{c}")).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def in_values(col: str, values: Sequence) -> Column:
    """Membership in a bounded list of partition values (NULL-aware)."""
    vals = [v for v in values if v is not None]
    cond = F.col(col).isin(vals) if vals else F.lit(False)
    if len(vals) != len(values):
        cond = cond | F.col(col).isNull()
    return cond


def touched_values(df: DataFrame, col: str) -> list:
    """Distinct partition values of a batch: one per touched partition."""
    return [r[0] for r in df.select(col).distinct().collect()]


def replace_partitions(
    lake, table: str, rows: DataFrame, touched: Sequence, may_empty: bool = True,
    present: set | None = None, dealt: bool = False,
) -> None:
    """Make ``rows`` the whole content of the ``touched`` partitions of ``table``.

    Partitions outside ``touched`` keep their files. A dynamic partition
    overwrite writes into a job staging folder and swaps partitions in at
    commit, so ``rows`` may be computed from the partitions it replaces.

    A dynamic overwrite leaves a partition as it is when no row goes to it.
    When that can happen (``may_empty``: a refresh that removes rows), the
    rows are staged first, and each stored partition that is missing from them
    is overwritten with an empty file; no other partition is touched.
    An upsert never empties a touched partition, since each holds batch rows.
    A caller that already knows which partitions ``rows`` fills passes them
    as ``present``, which skips the staging if none is missing. A new table is
    written without a shuffle if ``rows`` are ``dealt`` by ranges of partitions.
    """
    part = lake.partition_col(table)
    path = lake.path(table)
    cols = [f.name for f in lake.schema(table).fields]
    rows = rows.select(*cols)
    if not lake.exists(table):
        rows = rows if dealt else rows.hint("rebalance", part)
        rows.write.mode("overwrite").partitionBy(part).parquet(path)
        return
    if not touched:
        return
    if present is not None:
        may_empty = not {_partition_text(v) for v in touched} <= {
            _partition_text(v) for v in present}
    if not may_empty:
        (rows.hint("rebalance", part).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path))
        return
    stage = lake.staging_path(table)
    rows.hint("rebalance", part).write.mode("overwrite").partitionBy(part).parquet(stage)
    present = lake.partition_values(stage, part)
    wanted = {_partition_text(v) for v in touched}
    staged = lake.spark.read.schema(lake.schema(table)).parquet(stage)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part).parquet(path))
    empty = lake.spark.createDataFrame([], lake.schema(table)).drop(part)
    for value in sorted((wanted - present) & lake.partition_values(path, part)):
        empty.write.mode("overwrite").parquet(f"{path}/{part}={value}")
    lake.remove_staging(stage)


def append_partitions(lake, table: str, rows: DataFrame) -> None:
    part = lake.partition_col(table)
    cols = [f.name for f in lake.schema(table).fields]
    (rows.select(*cols).hint("rebalance", part).write.mode("append")
     .partitionBy(part).parquet(lake.path(table)))


def overwrite_table(lake, table: str, rows: DataFrame, reads_target: bool = False,
                    dealt: bool = False) -> None:
    """Replace a table as a whole (snapshots, rebuilds, stored reports).

    When ``rows`` is computed from the table it replaces, it is staged first,
    since Spark refuses to overwrite a path the same plan reads. Rows that are
    ``dealt`` by ranges of the partition column are written where they are.
    """
    cols = [f.name for f in lake.schema(table).fields]
    rows = rows.select(*cols)
    part = lake.partition_col(table)

    def write(df: DataFrame, path: str) -> None:
        if part:
            df = df if dealt else df.hint("rebalance", part)
            df.write.mode("overwrite").partitionBy(part).parquet(path)
        else:
            df.write.mode("overwrite").parquet(path)

    if not reads_target:
        write(rows, lake.path(table))
        return
    stage = lake.staging_path(table)
    write(rows, stage)
    write(lake.spark.read.schema(lake.schema(table)).parquet(stage), lake.path(table))
    lake.remove_staging(stage)


def _partition_text(v) -> str:
    return "__HIVE_DEFAULT_PARTITION__" if v is None else str(v)
