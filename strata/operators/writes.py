"""Writing lake tables: overwrite, append with a schema check, partitioned
layouts and insert-only merges.

Storage is Spark's file writer with the format as a parameter (Parquet by
default).  One writer per table is assumed; no transaction log is kept.  Replaced
tables keep their versions (see :mod:`strata.sources.tables`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.operators.merge import rows_to_insert
from strata.sources.tables import (
    VERSIONS,
    current_path,
    enter_version,
    file_schemas,
    new_version,
    read_table,
    table_exists,
)


class SchemaMismatch(ValueError):
    """A batch whose column names or types differ from the table's."""


def _writer(df: DataFrame, partition_by: Sequence[str] | None):
    if partition_by:
        # Rebalance on the partition columns: files are grouped by value, and
        # adaptive execution splits a value holding a large share of rows
        # over several tasks instead of one.
        df = df.hint("rebalance", *partition_by)
        return df.write.partitionBy(*partition_by)
    return df.write


def write_overwrite(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] | None = None
) -> None:
    """Create a table or replace all its rows.

    The rows go into a folder of their own and count once it is whole, in one step.  A write that breaks off at any
    moment leaves the table as it was, and the rows may be read from the table that they replace.  Read it with
    :func:`strata.sources.tables.read_table`.  Earlier versions stay in ``_versions`` until somebody deletes them.
    """
    version = new_version(df.sparkSession, path)
    _writer(df, partition_by).format(fmt).save(f"{path}/{VERSIONS}/{version}")
    enter_version(df.sparkSession, path, version)


def save_table(df: DataFrame, path: str, mode: str) -> str:
    """Save under the mode ``overwrite``, ``append``, ``error`` or ``ignore``.

    Returns 'written', or, where a table is there already and stays as it is, 'refused' (``error``) or 'skipped' (``ignore``).
    """
    if mode not in ("overwrite", "append", "error", "ignore"):
        raise ValueError(f"unknown save mode {mode!r}")
    if mode == "overwrite" or not table_exists(df.sparkSession, path):
        write_overwrite(df, path)
    elif mode == "append":
        df.write.mode("append").parquet(current_path(df.sparkSession, path))
    else:
        return "refused" if mode == "error" else "skipped"
    return "written"


def check_schema(batch: StructType, table: StructType) -> None:
    """Raise :class:`SchemaMismatch` unless names, order and types agree."""
    got = [(f.name, f.dataType.simpleString()) for f in batch.fields]
    want = [(f.name, f.dataType.simpleString()) for f in table.fields]
    if got != want:
        raise SchemaMismatch(f"batch columns {got} do not match table columns {want}")


def check_files(spark: SparkSession, path: str, schema: StructType, among_others: bool = False) -> None:
    """Raise :class:`SchemaMismatch` unless every single file of a table declares these columns.

    Spark fills a column that some file lacks with NULL, so a look at one file or at the table as a whole isn't enough.  With
    ``among_others`` files may hold further columns.
    """
    for file, found in file_schemas(spark, path).items():
        fields = [f for f in found if not among_others or f.name in schema.fieldNames()]
        try:
            check_schema(StructType(fields), schema)
        except SchemaMismatch as mismatch:
            raise SchemaMismatch(f"{file}: {mismatch}") from None


def append_checked(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] | None = None,
) -> bool:
    """Append ``batch`` after checking it against the declared schema and the table's files.

    A mismatched batch is refused and the table left unchanged; an empty
    batch writes nothing.  Returns whether rows were written.
    """
    check_schema(batch.schema, schema)
    if table_exists(spark, path):
        check_files(spark, path, StructType([f for f in schema if f.name not in (partition_by or ())]))
    if batch.isEmpty():
        return False
    _writer(batch, partition_by).mode("append").parquet(current_path(spark, path))
    return True


def merge_insert_new(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    schema: StructType,
    keys: Sequence[str] = ("ticker", "date"),
    condition: str | None = None,
    null_safe: bool = False,
    within: tuple[str, str, str] | None = None,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Insert the batch rows whose key the table does not hold (first write
    wins).  Creates the table from the whole batch when it has no data files.
    ``condition`` and ``within`` state other matches, see :func:`strata.operators.merge.rows_to_insert`.
    Returns the inserted rows (lazily, as read from the batch)."""
    check_schema(batch.schema, schema)
    if not table_exists(spark, path):
        write_overwrite(batch, path, fmt, partition_by)
        return batch
    target = read_table(spark, path, schema, fmt)
    # Stored, as the rows returned would otherwise be sought again in the grown table.
    new = rows_to_insert(batch, target, keys, condition, null_safe, within).checkpoint(eager=True)
    _writer(new, partition_by).mode("append").format(fmt).save(current_path(spark, path))
    return new
