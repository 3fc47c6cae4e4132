"""Reading input tables and keeping intermediate ones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from strata.session import fresh_work_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs a re-read and no recomputation, and Spark knows the table's
    size when it picks a join.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def bucketed(df: DataFrame, purpose: str, key: str, buckets: int) -> Iterator[DataFrame]:
    """``df`` stored in buckets by ``key``, for jobs that group the same rows by it again and again.

    It is shuffled once, when it is written.  Only the catalog knows of buckets, so the table has
    an entry there until this ends; its files stay, like those of :func:`stored`.
    """
    spark, path = df.sparkSession, fresh_work_dir(df.sparkSession, purpose)
    name = path.rpartition("/")[2].replace("-", "_")
    writer = df.repartition(buckets, key).write.bucketBy(buckets, key).option("compression", "zstd")
    try:
        writer.saveAsTable(name, format="parquet", path=path)
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class LatestPass:
    """Keeps the table of a repeated job's last pass only.

    Each pass is stored like any other table.  The one before it is then deleted, as nothing reads it any more;
    only folders that this object made itself are.
    """

    def __init__(self, purpose: str) -> None:
        self.purpose, self._made = purpose, None

    def stored(self, df: DataFrame) -> DataFrame:
        spark, before = df.sparkSession, self._made
        path = fresh_work_dir(spark, self.purpose)
        df.write.option("compression", "zstd").parquet(path)
        self._made = path
        if before:
            place = spark._jvm.org.apache.hadoop.fs.Path(before)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
        return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete a query's shuffle files when the query ends, for jobs of many passes.

    Results must be stored before this ends; a table that is still lazy would shuffle again.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
