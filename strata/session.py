"""Session settings the jobs rely on, and the shared work folder.

Jobs never pick a machine-local temporary folder: intermediate tables,
stream checkpoints and run logs go under the folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job assumes: UTC session time, AQE, repeated JSON keys allowed."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Listing a date-partitioned table runs one task per folder by default;
    # a few folders per task keeps the listing job short at any scale.
    spark.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        str(max(8, spark.sparkContext.defaultParallelism)),
    )
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where it is unset, a folder in the warehouse: executors reach that too.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/_work").rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the work root for one job's own tables."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
