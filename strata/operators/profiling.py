"""Profiling operators: missing values, duplicates, distinct values, shape.

Each profile is one ``agg`` over the table (all columns at once, partial
aggregation map-side), reshaped with ``unpivot`` into one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _missing(df: DataFrame, name: str, nan_as_null: bool):
    c = F.col(f"`{name}`")
    if nan_as_null and isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame, nan_as_null: bool = False) -> DataFrame:
    """``(column_name, nulls)`` for every column, zero counts included."""
    names = df.columns
    wide = df.agg(*[F.count_if(_missing(df, n, nan_as_null)).alias(f"c{i}") for i, n in enumerate(names)])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"c{i}").alias("nulls")) for i, n in enumerate(names)])
    )
    return wide.select(stacked.alias("p")).select("p.column_name", "p.nulls")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Name, position, Spark SQL type and non-null count of every column."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"c{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return wide.select(F.lit(table_name).alias("table_name"), F.explode(entries).alias("p"), "rows").select(
        "table_name", "p.position", "p.column_name", "p.data_type", "p.non_null", "rows"
    )


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """Row count (repeats included) and column count of a table."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns")
    )


def duplicate_count(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Rows beyond the first for each key; a NULL key is a value of its own.

    Distinct keys are counted as a struct so that NULL members are kept
    (a plain multi-column distinct count skips rows with any NULL).
    """
    key = F.struct(*[F.col(k) for k in keys])
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_keys")).select(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        "rows",
        "distinct_keys",
        (F.col("rows") - F.col("distinct_keys")).alias("duplicates"),
    )


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value, rows)`` per distinct value, NULL included.

    Values are compared as exact text; mixed types are cast to string first.
    """
    stacked = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "value"
    )
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def category_dictionary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value, code)``: codes are 0-based ranks of the distinct
    non-null values of each column in code-point order."""
    from pyspark.sql import Window

    values = distinct_values(df, cols).filter(F.col("value").isNotNull()).select("column_name", "value")
    w = Window.partitionBy("column_name").orderBy("value")
    return values.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def encode_with(df: DataFrame, dictionary: DataFrame, cols: Sequence[str], suffix: str = "_code") -> DataFrame:
    """Add ``<col>_code`` for each column from a dictionary; NULL codes -1.

    Values themselves are left unchanged.  The dictionary join is left to the
    planner, which broadcasts it when its measured size allows.
    """
    out = df
    for c in cols:
        codes = dictionary.filter(F.col("column_name") == c).select(
            F.col("value").alias(f"__v_{c}"), F.col("code").alias(f"{c}{suffix}")
        )
        out = out.join(codes, out[c] == codes[f"__v_{c}"], "left").drop(f"__v_{c}")
        out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"{c}{suffix}"), F.lit(-1)))
    return out
