"""Reading lake tables.

Every table is read with its declared schema: no inference pass over the
files, stable column order, and partition columns restored to their place.
Checks and profiles of the files themselves read what these declare.

A table that is replaced as a whole keeps each version in a folder of its own.  The name of an empty file
says which one counts, so readers see the old or the new version, whole, at any moment.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.schemas import INPUT_SCHEMAS

# Folders beside a replaced table's files: its versions, and the names of those that were entered.
VERSIONS, CURRENT = "_versions", "_current"


def table_path(root: str, name: str) -> str:
    """Location of a named table under a lake root (one Parquet dataset each)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _file_system(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, place = _file_system(spark, folder)
    return sorted(f.getPath().getName() for f in fs.listStatus(place)) if fs.exists(place) else []


def current_path(spark: SparkSession, path: str) -> str:
    """The folder with a table's files: its current version, or ``path`` itself where it was never replaced."""
    entered = _names(spark, f"{path}/{CURRENT}")
    return f"{path}/{VERSIONS}/{entered[-1]}" if entered else path


def new_version(spark: SparkSession, path: str) -> str:
    """The name of a version that follows all others."""
    last = _names(spark, f"{path}/{CURRENT}")
    number = int(last[-1].split("-")[0]) + 1 if last else 1
    return f"{number:09d}-{uuid.uuid4().hex}"


def enter_version(spark: SparkSession, path: str, version: str) -> None:
    """Make a version, stored under its name in ``_versions``, the current one."""
    fs, place = _file_system(spark, f"{path}/{CURRENT}/{version}")
    fs.createNewFile(place)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """A table with all columns that any of its files has, with the files' own types."""
    return spark.read.option("mergeSchema", "true").parquet(current_path(spark, path))


def file_schemas(spark: SparkSession, path: str) -> dict[str, StructType]:
    """The schema that each file of a table declares, without partition columns.  Only the files' ends are read."""
    files = spark.read.parquet(current_path(spark, path)).inputFiles()
    with ThreadPoolExecutor(16) as pool:
        return dict(zip(files, pool.map(lambda file: spark.read.parquet(file).schema, files), strict=True))


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the lake's named tables with its declared schema."""
    return read_table(spark, table_path(root, name), INPUT_SCHEMAS[name])


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    base_path: str | None = None,
) -> DataFrame:
    """Read a stored table and return exactly the declared columns in order.

    Partition columns come back at the end of the file schema, so the result
    is re-projected; columns a layout adds (such as a run partition) are
    dropped.
    """
    reader = spark.read.format(fmt).schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.load(current_path(spark, path)).select(*schema.fieldNames())


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when the folder holds at least one data file.

    A missing folder and an empty one both count as "no table": only then
    may a writer create it from a batch.  Any other problem is left to
    surface when the table is read.
    """
    path = current_path(spark, path)
    fs, place = _file_system(spark, path)
    if not fs.exists(place):
        return False
    if fs.isFile(place):
        return True
    files, base = fs.listFiles(place, True), len(fs.makeQualified(place).toString())
    while files.hasNext():
        below = files.next().getPath().toString()[base:].strip("/").split("/")
        if not any(name.startswith(("_", ".")) for name in below):
            return True
    return False
