"""Insert-only merges: which batch rows a target does not hold yet.

The match is an equi join on key columns by default (NULL never matches
NULL unless ``null_safe``), or any SQL condition over the aliases
``source`` and ``target``.  Existing rows are never updated; repeated batch
rows are all inserted, so callers wanting uniqueness select one row per key
first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampType

DEFAULT_KEYS = ("ticker", "date")


def _key_match(left: str, right: str, keys: Sequence[str], null_safe: bool) -> Column:
    cond = None
    for k in keys:
        lc, rc = F.col(f"{left}.`{k}`"), F.col(f"{right}.`{k}`")
        c = lc.eqNullSafe(rc) if null_safe else lc == rc
        cond = c if cond is None else cond & c
    return cond


def rows_to_insert(
    source: DataFrame,
    target: DataFrame | None,
    keys: Sequence[str] = DEFAULT_KEYS,
    condition: str | None = None,
    null_safe: bool = False,
    within: tuple[str, str, str] | None = None,
) -> DataFrame:
    """Rows of ``source`` that match no row of ``target``.

    The target is reduced to its distinct keys before they are shuffled, so a
    key that holds a large share of its rows arrives as one row per task.

    ``within`` names a source column and two target columns: a row matches where its value lies from the first to
    the second, both included, and the ``keys`` (there may be none) agree.  Give ranges so, not as a ``condition``: without an equality
    in it, Spark compares every source row with every target row.
    """
    if target is None:
        return source
    if within is not None:
        return _rows_outside(source, target, keys, within, null_safe)
    src = source.alias("source")
    if condition is not None:
        return src.join(target.alias("target"), F.expr(condition), "left_anti").select("source.*")
    tgt_keys = target.select(*keys).distinct()
    return src.join(tgt_keys.alias("target"), _key_match("source", "target", keys, null_safe), "left_anti").select(
        "source.*"
    )


def _position(df: DataFrame, name: str) -> Column:
    """Whole numbers, dates and timestamps as whole numbers in the same order."""
    kind = df.schema[name].dataType
    if isinstance(kind, DateType):
        return F.unix_date(F.col(name)).cast("bigint")
    if isinstance(kind, TimestampType):
        return F.unix_micros(F.col(name))
    if isinstance(kind, IntegralType):
        return F.col(name).cast("bigint")
    raise TypeError(f"ranges need whole numbers, dates or timestamps, not {kind.simpleString()} ({name})")


def _rows_outside(source: DataFrame, target: DataFrame, keys: Sequence[str], within: tuple[str, str, str], null_safe: bool) -> DataFrame:
    """Anti join on ranges by buckets of the ranges' own size.

    A range up to 16 times as wide as a bucket touches 17 buckets at most.  Each size of bucket that occurs, 16 at most, takes one
    equality join, and the exact limits are checked in it.
    """
    value, low, high = within
    ranges = target.select(*keys, _position(target, low).alias("__low"), _position(target, high).alias("__high"))
    ranges = ranges.where("__low <= __high").distinct()
    width = (F.col("__high").cast("double") - F.col("__low")) + 1
    size = F.least(F.floor(F.log2(width) / 4), F.lit(15)).cast("int") * 4
    ranges = ranges.withColumn("__size", size)
    left = source.withColumn("__value", _position(source, value))
    for (bits,) in sorted(ranges.select("__size").distinct().collect()):
        buckets = F.sequence(F.shiftright("__low", bits), F.shiftright("__high", bits))
        near = ranges.where(F.col("__size") == bits).withColumn("__bucket", F.explode(buckets)).alias("target")
        matches = F.shiftright("source.__value", bits) == F.col("target.__bucket")
        matches &= F.col("source.__value").between(F.col("target.__low"), F.col("target.__high"))
        if keys:
            matches &= _key_match("source", "target", keys, null_safe)
        left = left.alias("source").join(near, matches, "left_anti")
    return left.select(*source.columns)


def rows_to_insert_by_run(
    source: DataFrame,
    target: DataFrame | None,
    run_col: str,
    keys: Sequence[str] = DEFAULT_KEYS,
    null_safe: bool = False,
) -> DataFrame:
    """Rows an insert-only merge adds when the batch's runs are applied one
    after another in the order of ``run_col``, computed in one pass.

    A row is added exactly when the target did not hold its key and no
    earlier run carried it: an earlier run would have inserted it.  All rows
    of the first run carrying a key are added (repeats included).  Without
    ``null_safe``, NULL keys never match and are always added; with it, a
    NULL key behaves like any other value.  The first run per key is a
    partial aggregate, so a key repeated in many rows is reduced map-side.
    """
    fresh = rows_to_insert(source, target, keys, null_safe=null_safe)
    firsts = source.groupBy(*keys).agg(F.min(run_col).alias("__first_run"))
    joined = fresh.alias("s").join(firsts.alias("f"), _key_match("s", "f", keys, True), "left")
    keep = F.col(f"s.{run_col}") == F.col("__first_run")
    if not null_safe:
        for k in keys:
            keep = keep | F.col(f"s.`{k}`").isNull()
    return joined.filter(keep).select("s.*")
