"""Tickers, bronze to silver, and the listing-based reports.

Cleaning keeps every row: drop the sparse ``cik``, fill missing
identifiers with ``UNKNOWN``, lower-case the currency (nothing trimmed) and
parse the update time to a UTC instant.  Categorical columns keep their text
in silver; their dictionary is produced alongside.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import session
from strata.functions.dates import parse_utc_timestamp
from strata.functions.measures import short_ratio
from strata.operators import profiling
from strata.operators.latest import latest_per_key
from strata.operators.ordering import asc_last, desc_last
from strata.operators.writes import write_overwrite
from strata.plans.short_volume import DAY, day_rows, with_parsed_date
from strata.plans.sql_parts import DAY_ROWS_CTE, PARSED_DATE, RATIO
from strata.schemas import TICKER_LISTING, TICKER_SILVER
from strata.sources.tables import read_files, read_input, read_table

CATEGORY_COLUMNS = ["market", "type", "primary_exchange"]
FILLED_IDENTIFIERS = ["composite_figi", "share_class_figi"]
UNKNOWN = "UNKNOWN"
SILVER_TICKER_COLUMNS = TICKER_SILVER.fieldNames()


def clean_tickers(listing: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Bronze listing rows (12 columns) to silver rows (11), one for one, behind the columns to ``keep`` as they are."""
    missing = [c for c in ("cik", *FILLED_IDENTIFIERS, "currency_name", "last_updated_utc") if c not in listing.columns]
    if missing:
        raise ValueError(f"listing lacks columns {missing}")
    return (
        listing.drop("cik")
        .fillna({c: UNKNOWN for c in FILLED_IDENTIFIERS})
        .withColumn("currency_name", F.lower("currency_name"))
        .withColumn("last_updated_utc", parse_utc_timestamp("last_updated_utc"))
        .select(*keep, *SILVER_TICKER_COLUMNS)
    )


def _listing(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return read_input(spark, root, "ticker_listing")


def write_silver_tickers(spark: SparkSession, root: str, out_dir: str) -> None:
    """Replace the silver listing and what belongs to it.

    ``tickers`` holds the cleaned rows with a ``<column>_code`` for each categorical column, ``category_dictionary`` the
    codes' values, ``null_counts`` the missing values before and after cleaning.
    """
    encoded, dictionary = encoded_silver_tickers(_listing(spark, root))
    write_overwrite(encoded, f"{out_dir}/tickers")
    write_overwrite(dictionary, f"{out_dir}/category_dictionary")
    write_overwrite(null_counts_tickers(spark, root), f"{out_dir}/null_counts")


def clean_tickers_silver(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Silver tickers as written: the cleaned listing, same rows, eleven columns."""
    out_dir = out_dir or session.fresh_work_dir(spark, "silver-tickers")
    write_silver_tickers(spark, root, out_dir)
    return read_table(spark, f"{out_dir}/tickers", TICKER_SILVER)


_DUCK_TS = (
    "CASE WHEN regexp_full_match(last_updated_utc, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})"
    "| [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?)') "
    "THEN try_cast(CASE WHEN regexp_full_match(last_updated_utc, '.* [0-9:.]+') "
    "THEN last_updated_utc || '+00:00' ELSE last_updated_utc END AS TIMESTAMPTZ) END"
)

CLEAN_TICKERS_SILVER_SQL = f"""
SELECT ticker, name, market, locale, primary_exchange, type, active, lower(currency_name) AS currency_name,
       coalesce(composite_figi, 'UNKNOWN') AS composite_figi,
       coalesce(share_class_figi, 'UNKNOWN') AS share_class_figi,
       {_DUCK_TS} AS last_updated_utc
FROM ticker_listing
"""


def listing_latest(listing: DataFrame) -> DataFrame:
    """One cleaned row per ticker: the most recently updated one.

    NULL update times lose unless all are NULL; ties go to the other columns
    in output order, ascending, NULLs last (false before true).
    """
    cleaned = clean_tickers(listing)
    others = [c for c in SILVER_TICKER_COLUMNS if c not in ("ticker", "last_updated_utc")]
    return latest_per_key(cleaned, ["ticker"], desc_last(["last_updated_utc"]) + asc_last(others))


def ticker_listing_latest(spark: SparkSession, root: str) -> DataFrame:
    """One cleaned listing row per ticker, the most recently updated."""
    return listing_latest(_listing(spark, root))


_LATEST_CTE = f"""
cleaned AS ({CLEAN_TICKERS_SILVER_SQL}),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY last_updated_utc DESC NULLS LAST,
      name ASC NULLS LAST, market ASC NULLS LAST, locale ASC NULLS LAST, primary_exchange ASC NULLS LAST,
      type ASC NULLS LAST, active ASC NULLS LAST, currency_name ASC NULLS LAST,
      composite_figi ASC NULLS LAST, share_class_figi ASC NULLS LAST) rn
    FROM cleaned)
  WHERE rn = 1)
"""

TICKER_LISTING_LATEST_SQL = f"WITH {_LATEST_CTE} SELECT * FROM latest"


def short_activity_report(spark: SparkSession, root: str) -> DataFrame:
    """Each listed ticker's newest short ratio, placed within its own history and among its exchange's tickers of that day.

    ``history_percentile`` is the share of the ticker's days with a ratio no higher than the newest one.
    """
    session.prepare(spark)
    days = day_rows(read_input(spark, root, "short_volume_bronze")).withColumn("ratio", short_ratio()).where(F.col("ratio").isNotNull())
    newest = days.groupBy("ticker").agg(F.max(F.struct(DAY, "ratio")).alias("newest")).select("ticker", "newest.*")
    # Ratios are counted before they meet the newest one, so a long history travels as few rows.
    ratios = days.groupBy("ticker", "ratio").agg(F.count(F.lit(1)).alias("days")).withColumnRenamed("ratio", "past")
    placed = newest.join(ratios, "ticker").groupBy("ticker", DAY, "ratio").agg(
        F.sum("days").alias("days"), F.sum(F.when(F.col("past") <= F.col("ratio"), F.col("days"))).alias("below")
    )
    names = ticker_listing_latest(spark, root).select("ticker", "name", "market", "primary_exchange", "type", "active")
    peers = Window.partitionBy("primary_exchange", DAY)
    return placed.join(names, "ticker").select(
        *names.columns,
        F.col(DAY).alias("date"),
        F.col("ratio").alias("short_ratio"),
        "days",
        (F.lit(100.0) * (F.col("below") / F.col("days"))).alias("history_percentile"),
        F.rank().over(peers.orderBy(F.desc("ratio"))).cast("bigint").alias("exchange_rank"),
        F.count(F.lit(1)).over(peers).alias("exchange_peers"),
    )


SHORT_ACTIVITY_REPORT_SQL = f"""
WITH {DAY_ROWS_CTE}, {_LATEST_CTE},
r AS (SELECT ticker, day, {RATIO.format(s='short_volume', t='total_volume')} AS ratio FROM day_rows),
n AS (SELECT ticker, max(day) AS day, arg_max(ratio, day) AS ratio, count(*) AS days FROM r WHERE ratio IS NOT NULL GROUP BY ticker)
SELECT l.ticker, name, market, primary_exchange, type, active, n.day AS date, n.ratio AS short_ratio, n.days,
       100.0::DOUBLE * ((SELECT count(*) FROM r WHERE r.ticker = n.ticker AND r.ratio <= n.ratio) / n.days) AS history_percentile,
       rank() OVER (PARTITION BY primary_exchange, n.day ORDER BY n.ratio DESC) AS exchange_rank,
       count(*) OVER (PARTITION BY primary_exchange, n.day) AS exchange_peers
FROM latest l JOIN n USING (ticker)
"""


def listing_counts_by_market(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tickers per market, locale and active flag in the current listing."""
    latest = ticker_listing_latest(spark, root)
    return latest.groupBy("market", "locale", "active").agg(F.count(F.lit(1)).alias("tickers"))


LISTING_COUNTS_BY_MARKET_SQL = f"""
WITH {_LATEST_CTE}
SELECT market, locale, active, count(*) AS tickers FROM latest GROUP BY ALL
"""


def figi_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Composite identifiers the listing assigns to more than one ticker."""
    listing = _listing(spark, root).filter(F.col("composite_figi").isNotNull() & (F.col("composite_figi") != ""))
    grouped = listing.groupBy("composite_figi").agg(F.array_sort(F.collect_set("ticker")).alias("ticker_list"))
    return grouped.select(
        "composite_figi", F.size("ticker_list").cast("bigint").alias("tickers"), "ticker_list"
    ).filter(F.col("tickers") >= 2)


FIGI_CONFLICTS_SQL = """
SELECT composite_figi, count(DISTINCT ticker) AS tickers, list_sort(list(DISTINCT ticker)) AS ticker_list
FROM ticker_listing WHERE composite_figi IS NOT NULL AND composite_figi <> ''
GROUP BY composite_figi HAVING count(DISTINCT ticker) >= 2
"""


def tickers_without_short_volume(spark: SparkSession, root: str) -> DataFrame:
    """Listed tickers with no short-volume row in bronze, with their market."""
    latest = ticker_listing_latest(spark, root).select("ticker", "market")
    bronze_tickers = read_input(spark, root, "short_volume_bronze").select("ticker").distinct()
    return latest.join(bronze_tickers, "ticker", "left_anti")


TICKERS_WITHOUT_SHORT_VOLUME_SQL = f"""
WITH {_LATEST_CTE}
SELECT ticker, market FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM short_volume_bronze b WHERE b.ticker = l.ticker)
"""


def short_volume_orphan_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Bronze tickers the listing does not know, with their row count and
    parsed-date span.  Bronze is reduced per ticker before the anti join."""
    session.prepare(spark)
    bronze = with_parsed_date(read_input(spark, root, "short_volume_bronze").select("ticker", "date"))
    per_ticker = (
        bronze.filter(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("parsed_date").alias("first_date"),
            F.max("parsed_date").alias("last_date"),
        )
    )
    known = read_input(spark, root, "ticker_listing").select("ticker")
    return per_ticker.join(known, "ticker", "left_anti")


SHORT_VOLUME_ORPHAN_TICKERS_SQL = f"""
SELECT ticker, count(*) AS rows, min({PARSED_DATE}) AS first_date, max({PARSED_DATE}) AS last_date
FROM short_volume_bronze b
WHERE ticker IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ticker_listing t WHERE t.ticker = b.ticker)
GROUP BY ticker
"""


def _day_rows_with_listing(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    session.prepare(spark)
    rows = day_rows(read_input(spark, root, "short_volume_bronze"))
    dims = ticker_listing_latest(spark, root).select("ticker", *cols)
    return rows.join(dims, "ticker", "left")


def short_volume_by_exchange(spark: SparkSession, root: str) -> DataFrame:
    """Short and total volume per primary exchange and trading day."""
    rows = _day_rows_with_listing(spark, root, ["primary_exchange"])
    out = rows.groupBy("primary_exchange", DAY).agg(
        F.count(F.lit(1)).alias("tickers"),
        F.sum("short_volume").alias("short_volume"),
        F.sum("total_volume").alias("total_volume"),
    )
    return out.select(
        "primary_exchange",
        F.col(DAY).alias("date"),
        "tickers",
        "short_volume",
        "total_volume",
        short_ratio("short_volume", "total_volume").alias("short_ratio"),
    )


SHORT_VOLUME_BY_EXCHANGE_SQL = f"""
WITH {DAY_ROWS_CTE}, {_LATEST_CTE}
SELECT l.primary_exchange, d.day AS date, count(*) AS tickers, sum(d.short_volume)::BIGINT AS short_volume,
       sum(d.total_volume)::BIGINT AS total_volume,
       {RATIO.format(s='sum(d.short_volume)', t='sum(d.total_volume)')} AS short_ratio
FROM day_rows d LEFT JOIN latest l ON l.ticker = d.ticker
GROUP BY ALL
"""


def short_volume_by_market_type(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime short volume per listing market and security type."""
    rows = _day_rows_with_listing(spark, root, ["market", "type"])
    out = rows.groupBy("market", "type").agg(
        F.count_distinct("ticker").alias("tickers"),
        F.count(F.lit(1)).alias("day_rows"),
        F.sum("short_volume").alias("short_volume"),
        F.sum("total_volume").alias("total_volume"),
    )
    return out.withColumn("short_ratio", short_ratio("short_volume", "total_volume"))


SHORT_VOLUME_BY_MARKET_TYPE_SQL = f"""
WITH {DAY_ROWS_CTE}, {_LATEST_CTE}
SELECT l.market, l.type, count(DISTINCT d.ticker) AS tickers, count(*) AS day_rows,
       sum(d.short_volume)::BIGINT AS short_volume, sum(d.total_volume)::BIGINT AS total_volume,
       {RATIO.format(s='sum(d.short_volume)', t='sum(d.total_volume)')} AS short_ratio
FROM day_rows d LEFT JOIN latest l ON l.ticker = d.ticker
GROUP BY ALL
"""


def distinct_category_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of market, type and primary_exchange, NULL included."""
    return profiling.distinct_values(_listing(spark, root), CATEGORY_COLUMNS)


DISTINCT_CATEGORY_VALUES_SQL = """
SELECT 'market' AS column_name, market AS value, count(*) AS rows FROM ticker_listing GROUP BY 2
UNION ALL SELECT 'type', type, count(*) FROM ticker_listing GROUP BY 2
UNION ALL SELECT 'primary_exchange', primary_exchange, count(*) FROM ticker_listing GROUP BY 2
"""


def encode_ticker_categories(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Dictionary of the listing's categorical columns: a 0-based code per
    distinct non-null value, in code-point order.  The codes of each row are
    written to silver with it."""
    out_dir = out_dir or session.fresh_work_dir(spark, "silver-tickers")
    write_silver_tickers(spark, root, out_dir)
    return read_files(spark, f"{out_dir}/category_dictionary")


ENCODE_TICKER_CATEGORIES_SQL = """
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INTEGER AS code
FROM (SELECT DISTINCT 'market' AS column_name, market AS value FROM ticker_listing WHERE market IS NOT NULL
      UNION SELECT DISTINCT 'type', type FROM ticker_listing WHERE type IS NOT NULL
      UNION SELECT DISTINCT 'primary_exchange', primary_exchange FROM ticker_listing WHERE primary_exchange IS NOT NULL)
"""


def encoded_silver_tickers(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Silver tickers with ``<col>_code`` columns (NULL coded -1) and the
    dictionary they come from.  Silver keeps the text values unchanged."""
    dictionary = profiling.category_dictionary(listing, CATEGORY_COLUMNS)
    return profiling.encode_with(clean_tickers(listing), dictionary, CATEGORY_COLUMNS), dictionary


def null_counts_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column before cleaning (bronze) and after (silver)."""
    listing = _listing(spark, root)
    bronze = profiling.null_counts(listing).select(F.lit("bronze").alias("stage"), "column_name", "nulls")
    silver = profiling.null_counts(clean_tickers(listing)).select(F.lit("silver").alias("stage"), "column_name", "nulls")
    return bronze.unionByName(silver)


def _null_count_sql(stage: str, source: str, cols: list[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{stage}' AS stage, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM {source}"
        for c in cols
    )


NULL_COUNTS_TICKERS_SQL = (
    f"WITH silver AS ({CLEAN_TICKERS_SILVER_SQL})\n"
    + _null_count_sql("bronze", "ticker_listing", TICKER_LISTING.fieldNames())
    + "\nUNION ALL "
    + _null_count_sql("silver", "silver", SILVER_TICKER_COLUMNS)
)
