"""Profiles of the five input tables: shape, columns, missing values and
duplicate keys.  Each is one aggregation pass per table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import session
from strata.operators import profiling
from strata.plans.short_volume import PARSED, with_parsed_date
from strata.plans.sql_parts import PARSED_DATE
from strata.schemas import BRONZE_COLUMNS, INPUT_SCHEMAS
from strata.sources.tables import read_files, read_input, table_path

TABLES = list(INPUT_SCHEMAS)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of each input table, by the columns that its files hold."""
    session.prepare(spark)
    return _union([profiling.table_shape(read_files(spark, table_path(root, t)), t) for t in TABLES])


TABLE_SHAPE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, {len(s.fields)}::INTEGER AS columns FROM {t}"
    for t, s in INPUT_SCHEMAS.items()
)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Name, position, type and non-null count of every column that each table's files hold."""
    session.prepare(spark)
    return _union([profiling.column_profile(read_files(spark, table_path(root, t)), t) for t in TABLES])


COLUMN_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, {i + 1}::INTEGER AS position, '{f.name}' AS column_name, "
    f"'{f.dataType.simpleString()}' AS data_type, count({f.name}) AS non_null, count(*) AS rows FROM {t}"
    for t, s in INPUT_SCHEMAS.items()
    for i, f in enumerate(s.fields)
)


def null_counts_short_volume(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per bronze column (a NaN ratio counts) plus the
    strictly parsed date."""
    session.prepare(spark)
    bronze = with_parsed_date(read_input(spark, root, "short_volume_bronze"))
    return profiling.null_counts(bronze, nan_as_null=True)


NULL_COUNTS_SHORT_VOLUME_SQL = "\nUNION ALL ".join(
    [
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
        + (" OR isnan(short_volume_ratio)" if c == "short_volume_ratio" else "")
        + ") AS nulls FROM short_volume_bronze"
        for c in BRONZE_COLUMNS
    ]
    + [f"SELECT '{PARSED}', count(*) FILTER (WHERE ({PARSED_DATE}) IS NULL) FROM short_volume_bronze"]
)

# The natural keys profiled for duplicates.
NATURAL_KEYS = [
    ("ticker_listing", ["ticker"]),
    ("short_volume_bronze", ["ticker"]),
    ("short_volume_bronze", ["ticker", "date"]),
    ("short_volume_landed", ["ticker", "date"]),
]


def duplicate_key_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows beyond the first per natural key; NULL is a key value of its own."""
    session.prepare(spark)
    return _union(
        [profiling.duplicate_count(read_input(spark, root, t), keys, t) for t, keys in NATURAL_KEYS]
    )


DUPLICATE_KEY_COUNT_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{','.join(k)}' AS key_columns, count(*) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {t})) AS distinct_keys, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {t})) AS duplicates FROM {t}"
    for t, k in NATURAL_KEYS
)

__all__ = ["F", "column_profile", "duplicate_key_count", "null_counts_short_volume", "table_shape"]
