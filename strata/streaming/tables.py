"""Tables that a stream keeps up to date, with a commit log.

A stream first takes arrived files into its *intake*, a Parquet sink that Spark's checkpoint writes exactly once.  Set-based
steps then work out what the new rows change, however many files or runs came together, and write it into folders of
their own.  One entry in the commit log makes a step count: it names the intake files that the step used up and
the folders' name, and readers see only named folders.  A stream that was stopped anywhere takes the same files up again, and a
step that was entered is never repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.sources.tables import table_exists

STEP = "step"
_LOG = StructType([StructField("file", StringType()), StructField(STEP, StringType())])


def run_to_end(rows: DataFrame, path: str) -> None:
    """Write a stream's waiting rows to the Parquet sink ``path``, then stop."""
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", f"{path}/_checkpoint")
        .trigger(availableNow=True)
        .start(path)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@dataclass
class StreamedTables:
    """The tables under ``path`` that one stream grows; ``schemas`` names their columns."""

    spark: SparkSession
    path: str
    schemas: dict[str, StructType]

    def _log(self) -> list[tuple[str, str]]:
        log = f"{self.path}/log"
        if not table_exists(self.spark, log):
            return []
        return [tuple(r) for r in self.spark.read.schema(_LOG).parquet(log).collect()]

    def _rows(self, name: str, steps: list[str]) -> DataFrame:
        schema = self.schemas[name]
        folder, full = f"{self.path}/{name}", StructType([*schema.fields, StructField(STEP, StringType())])
        if not steps or not table_exists(self.spark, folder):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(full).parquet(folder)
        return rows.where(F.col(STEP).isin(steps)).select(*schema.fieldNames())

    def read(self, name: str) -> DataFrame:
        """A table's rows from all steps that the log names."""
        return self._rows(name, sorted({step for _, step in self._log()}))

    def update(self, arriving: DataFrame, change: Callable[[DataFrame, Callable[[str, DataFrame], DataFrame]], None]) -> bool:
        """Take in what a stream has waiting and apply ``change`` to all rows not used up yet.

        ``change(rows, add)`` calls ``add(table, rows)`` for what it adds to a table, and gets the rows back as they are stored.
        Returns whether there was anything to do.
        """
        intake = f"{self.path}/intake"
        run_to_end(arriving, intake)
        if not table_exists(self.spark, intake):
            return False
        done = {file for file, _ in self._log()}
        files = sorted(set(self.spark.read.schema(arriving.schema).parquet(intake).inputFiles()) - done)
        if not files:
            return False
        step = f"s{uuid.uuid4().hex}"

        def add(name: str, rows: DataFrame) -> DataFrame:
            rows.select(*self.schemas[name].fieldNames()).write.parquet(f"{self.path}/{name}/{STEP}={step}")
            return self._rows(name, [step])

        change(self.spark.read.schema(arriving.schema).parquet(*files), add)
        self._enter(files, step)
        return True

    def _enter(self, files: list[str], step: str) -> None:
        """One file, which appears as a whole or not at all."""
        entries = self.spark.createDataFrame([(file, step) for file in files], _LOG)
        entries.coalesce(1).write.mode("append").parquet(f"{self.path}/log")
