"""Recommended session settings for running the jobs.

The jobs rely on adaptive execution: it sizes shuffle partitions from the
measured map output, broadcasts a dimension only when its measured size is
under the threshold, splits a skewed join partition, and honours the
``rebalance`` hint the writers use to size output files. Timestamps are
compared and written in UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None):
    """Apply the settings to a session builder (the caller picks the master)."""
    for key, value in SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
