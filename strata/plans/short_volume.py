"""Short volume, bronze to silver: parse, newest row per ticker, measures.

Silver short volume is a history of snapshots: each refinement adds every
ticker's newest bronze row (with derived measures) when its (ticker, date)
is not yet in silver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import session
from strata.functions.dates import parse_strict_date
from strata.functions.measures import long_volume, ratio_gap, short_ratio
from strata.operators.latest import latest_per_key
from strata.operators.ordering import asc_last, desc_last
from strata.plans.sql_parts import DAY_ROWS_CTE, LATEST_SILVER_ROWS, SILVER_LIST
from strata.schemas import BRONZE_COLUMNS, SILVER_COLUMNS
from strata.sources.tables import read_input

PARSED = "parsed_date"
DAY = "day"

_TIE_BREAKERS = [c for c in BRONZE_COLUMNS if c not in ("ticker", "date")]


def with_parsed_date(df: DataFrame, src: str = "date", dst: str = PARSED) -> DataFrame:
    """Add the strictly parsed date (YYYY-MM-DD, real day) next to the raw text."""
    return df.withColumn(dst, parse_strict_date(src))


def to_silver_columns(df: DataFrame, parsed: str = PARSED, first: Sequence[str] = ()) -> DataFrame:
    """Derive long volume, computed ratio and ratio gap; project the 18 silver
    columns in order, with the parsed date as ``date``, behind the columns of ``first``."""
    return (
        df.withColumn("long_volume", long_volume())
        .withColumn("short_volume_ratio_calc", short_ratio())
        .withColumn("short_ratio_diff", ratio_gap())
        .withColumn("date", F.col(parsed))
        .select(*first, *SILVER_COLUMNS)
    )


def newest_first() -> list[Column]:
    """The order of a ticker's bronze rows that :func:`latest_rows` takes the first of."""
    return desc_last([PARSED]) + asc_last(["date", *_TIE_BREAKERS])


def latest_rows(bronze: DataFrame) -> DataFrame:
    """Each ticker's newest bronze row (15 columns plus ``parsed_date``).

    Newest is the latest parsed date; a row without one wins only when its
    ticker has no other.  Ties go to the raw date text, then the other
    columns in table order, all ascending with NULLs last.
    """
    return latest_per_key(with_parsed_date(bronze), ["ticker"], newest_first())


def latest_short_volume(bronze: DataFrame) -> DataFrame:
    """Newest row per ticker as silver rows (18 columns)."""
    return to_silver_columns(latest_rows(bronze))


def day_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows usable as one ticker's figures for one trading day.

    Rows need a ticker and a strictly parsed date; of several rows for the
    same (ticker, day) the first in column order (NULLs last) is kept.  Adds
    ``day``.  Repeated copies are cut to one per map task before the shuffle.
    """
    dated = with_parsed_date(bronze, dst=DAY).filter(F.col("ticker").isNotNull() & F.col(DAY).isNotNull())
    return latest_per_key(dated, ["ticker", DAY], asc_last(BRONZE_COLUMNS))


def latest_short_volume_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    """For each ticker, its newest bronze row with long volume, computed short
    ratio and the gap to the published ratio (the silver row it would get)."""
    session.prepare(spark)
    return latest_short_volume(read_input(spark, root, "short_volume_bronze"))


LATEST_SHORT_VOLUME_PER_TICKER_SQL = LATEST_SILVER_ROWS.replace("{source}", "short_volume_bronze")


def silver_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state of silver: each ticker's newest snapshot row, unchanged."""
    session.prepare(spark)
    silver = read_input(spark, root, "short_volume_silver")
    others = [c for c in SILVER_COLUMNS if c not in ("ticker", "date")]
    return latest_per_key(silver, ["ticker"], desc_last(["date"]) + asc_last(others))


SILVER_CURRENT_STATE_SQL = f"""
SELECT {SILVER_LIST} FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC NULLS LAST,
    {", ".join(f"{c} ASC NULLS LAST" for c in SILVER_COLUMNS if c not in ("ticker", "date"))}) rn
  FROM short_volume_silver)
WHERE rn = 1
"""

__all__ = [
    "DAY_ROWS_CTE",
    "day_rows",
    "latest_rows",
    "latest_short_volume",
    "latest_short_volume_per_ticker",
    "newest_first",
    "silver_current_state",
    "to_silver_columns",
    "with_parsed_date",
]
