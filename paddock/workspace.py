"""Where jobs keep the lakes and scratch data they create.

Scratch data must live on storage every executor shares. The cluster names
that place in ``spark.checkpoint.dir``; only when it is unset (a local
session, a test) is a checkpoint folder set under the SQL warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from paddock.lake import DEFAULT_BUCKET_WIDTH, Lake


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(f"{warehouse}/_checkpoints")
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def new_lake(spark: SparkSession, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> Lake:
    """A fresh, empty lake under the shared checkpoint folder."""
    return Lake(spark, f"{checkpoint_root(spark)}/lake-{uuid.uuid4().hex}", bucket_width)
