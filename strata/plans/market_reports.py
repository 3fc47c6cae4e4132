"""Market reports over bronze short volume.

All reports start from *day rows*: one row per (ticker, trading day), see
:func:`strata.plans.short_volume.day_rows`.  Aggregations are single
``groupBy`` passes with map-side partial aggregation; per-ticker series are
plain windows, as a ticker has at most one row per trading day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import session
from strata.functions.measures import short_ratio
from strata.operators.latest import rank_within
from strata.plans.short_volume import DAY, day_rows
from strata.plans.sql_parts import DAY_ROWS_CTE, RATIO
from strata.sources.tables import read_input

# The four reporting venues and their short-volume columns.
VENUES = {
    "adf": "adf_short_volume",
    "nasdaq_carteret": "nasdaq_carteret_short_volume",
    "nasdaq_chicago": "nasdaq_chicago_short_volume",
    "nyse": "nyse_short_volume",
}


def _day_rows(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return day_rows(read_input(spark, root, "short_volume_bronze"))


def _totals(df: DataFrame, keys: list[str]) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("tickers"),
            F.sum("short_volume").alias("short_volume"),
            F.sum("total_volume").alias("total_volume"),
        )
        .withColumn("short_ratio", short_ratio("short_volume", "total_volume"))
    )


def daily_market_short_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per trading day: tickers reporting, summed short and total volume and
    the market-wide short ratio from those sums."""
    out = _totals(_day_rows(spark, root), [DAY])
    return out.select(F.col(DAY).alias("date"), "tickers", "short_volume", "total_volume", "short_ratio")


DAILY_MARKET_SHORT_TOTALS_SQL = f"""
WITH {DAY_ROWS_CTE}
SELECT day AS date, count(*) AS tickers, sum(short_volume)::BIGINT AS short_volume,
       sum(total_volume)::BIGINT AS total_volume,
       {RATIO.format(s='sum(short_volume)', t='sum(total_volume)')} AS short_ratio
FROM day_rows GROUP BY day
"""


def venue_share_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Share of each reporting venue in the day's short volume (percent)."""
    sums = _day_rows(spark, root).groupBy(DAY).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(v) for v, c in VENUES.items()]
    )
    venue_total = sum((F.col(v) for v in VENUES), F.lit(0))
    long = sums.withColumn("__all", venue_total).unpivot(
        [DAY, "__all"], list(VENUES), "venue", "short_volume"
    )
    return long.select(
        F.col(DAY).alias("date"),
        "venue",
        "short_volume",
        short_ratio("short_volume", "__all").alias("share"),
    )


VENUE_SHARE_BY_DATE_SQL = f"""
WITH {DAY_ROWS_CTE},
sums AS (
  SELECT day, coalesce(sum(adf_short_volume), 0)::BIGINT AS adf,
         coalesce(sum(nasdaq_carteret_short_volume), 0)::BIGINT AS nasdaq_carteret,
         coalesce(sum(nasdaq_chicago_short_volume), 0)::BIGINT AS nasdaq_chicago,
         coalesce(sum(nyse_short_volume), 0)::BIGINT AS nyse
  FROM day_rows GROUP BY day),
long AS (
  SELECT day, 'adf' AS venue, adf AS v, adf + nasdaq_carteret + nasdaq_chicago + nyse AS t FROM sums
  UNION ALL SELECT day, 'nasdaq_carteret', nasdaq_carteret, adf + nasdaq_carteret + nasdaq_chicago + nyse FROM sums
  UNION ALL SELECT day, 'nasdaq_chicago', nasdaq_chicago, adf + nasdaq_carteret + nasdaq_chicago + nyse FROM sums
  UNION ALL SELECT day, 'nyse', nyse, adf + nasdaq_carteret + nasdaq_chicago + nyse FROM sums)
SELECT day AS date, venue, v AS short_volume, {RATIO.format(s='v', t='t')} AS share FROM long
"""


def rolling_short_ratio_20d(spark: SparkSession, root: str, days: int = 20) -> DataFrame:
    """Per ticker and reported day, the mean published short ratio over the
    ticker's last ``days`` reported days (its own days, not calendar days)."""
    w = Window.partitionBy("ticker").orderBy(DAY).rowsBetween(1 - days, 0)
    return _day_rows(spark, root).select(
        "ticker",
        F.col(DAY).alias("date"),
        "short_volume_ratio",
        F.avg("short_volume_ratio").over(w).alias("rolling_mean"),
        F.count(F.lit(1)).over(w).cast("int").alias("window_rows"),
    )


ROLLING_SHORT_RATIO_20D_SQL = f"""
WITH {DAY_ROWS_CTE}
SELECT ticker, day AS date, short_volume_ratio,
       avg(short_volume_ratio) OVER w AS rolling_mean,
       (count(*) OVER w)::INTEGER AS window_rows
FROM day_rows
WINDOW w AS (PARTITION BY ticker ORDER BY day ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""


def short_ratio_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and reported day, the change of the published short ratio
    from the ticker's previous reported day."""
    w = Window.partitionBy("ticker").orderBy(DAY)
    previous = F.lag("short_volume_ratio").over(w)
    return _day_rows(spark, root).select(
        "ticker",
        F.col(DAY).alias("date"),
        "short_volume_ratio",
        F.lag(DAY).over(w).alias("prev_date"),
        previous.alias("prev_ratio"),
        (F.col("short_volume_ratio") - previous).alias("change"),
    )


SHORT_RATIO_DAY_OVER_DAY_SQL = f"""
WITH {DAY_ROWS_CTE}
SELECT ticker, day AS date, short_volume_ratio,
       lag(day) OVER w AS prev_date, lag(short_volume_ratio) OVER w AS prev_ratio,
       short_volume_ratio - lag(short_volume_ratio) OVER w AS change
FROM day_rows
WINDOW w AS (PARTITION BY ticker ORDER BY day)
"""


def top_shorted_tickers_per_date(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` tickers with the largest short volume on each trading day.

    A top-k report: the limit is the feature.  Spark keeps a partial top-k
    per map task before the shuffle on the date.
    """
    rows = _day_rows(spark, root).filter(F.col("short_volume").isNotNull())
    ranked = rank_within(rows, [DAY], [F.col("short_volume").desc(), F.col("ticker").asc()], k)
    return ranked.select(F.col(DAY).alias("date"), F.col("rank").cast("int"), "ticker", "short_volume", "total_volume")


TOP_SHORTED_TICKERS_PER_DATE_SQL = f"""
WITH {DAY_ROWS_CTE}
SELECT date, rank, ticker, short_volume, total_volume FROM (
  SELECT day AS date, (row_number() OVER (PARTITION BY day ORDER BY short_volume DESC, ticker ASC))::INTEGER AS rank,
         ticker, short_volume, total_volume
  FROM day_rows WHERE short_volume IS NOT NULL)
WHERE rank <= 10
"""


def monthly_ticker_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and calendar month: reported days, summed volumes, average
    and highest published short ratio."""
    rows = _day_rows(spark, root).withColumn("month", F.trunc(DAY, "month"))
    return rows.groupBy("ticker", "month").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("short_volume").alias("short_volume"),
        F.sum("total_volume").alias("total_volume"),
        F.avg("short_volume_ratio").alias("avg_ratio"),
        F.max("short_volume_ratio").alias("max_ratio"),
    )


MONTHLY_TICKER_SUMMARY_SQL = f"""
WITH {DAY_ROWS_CTE}
SELECT ticker, date_trunc('month', day)::DATE AS month, count(*) AS days,
       sum(short_volume)::BIGINT AS short_volume, sum(total_volume)::BIGINT AS total_volume,
       avg(short_volume_ratio) AS avg_ratio, max(short_volume_ratio) AS max_ratio
FROM day_rows GROUP BY ALL
"""


def ticker_history_span(spark: SparkSession, root: str) -> DataFrame:
    """Per bronze ticker: first and last reported day, distinct reported days
    and rows that carry no usable date."""
    session.prepare(spark)
    bronze = read_input(spark, root, "short_volume_bronze").filter(F.col("ticker").isNotNull())
    dated = bronze.withColumn(DAY, _parse("date"))
    return dated.groupBy("ticker").agg(
        F.min(DAY).alias("first_date"),
        F.max(DAY).alias("last_date"),
        F.count_distinct(DAY).alias("day_rows"),
        F.count_if(F.col(DAY).isNull()).alias("undated_rows"),
        F.count(F.lit(1)).alias("rows"),
    )


def _parse(c: str):
    from strata.functions.dates import parse_strict_date

    return parse_strict_date(c)


TICKER_HISTORY_SPAN_SQL = """
WITH b AS (
  SELECT ticker, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN try_strptime(date, '%Y-%m-%d')::DATE END AS day
  FROM short_volume_bronze WHERE ticker IS NOT NULL)
SELECT ticker, min(day) AS first_date, max(day) AS last_date, count(DISTINCT day) AS day_rows,
       count(*) FILTER (WHERE day IS NULL) AS undated_rows, count(*) AS rows
FROM b GROUP BY ticker
"""


def ticker_date_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Trading days missing from each ticker's history between its first and
    last parsed day.

    Trading days are numbered; a jump between the numbers of a ticker's
    neighbouring days is a gap, and only gaps are expanded into days.
    """
    session.prepare(spark)
    bronze = read_input(spark, root, "short_volume_bronze").select("ticker", "date")
    dated = bronze.withColumn(DAY, _parse("date")).filter(F.col(DAY).isNotNull())
    # At most one row per calendar day.
    calendar = dated.select(DAY).distinct().withColumn("number", F.row_number().over(Window.orderBy(DAY)))
    own = dated.filter(F.col("ticker").isNotNull()).select("ticker", DAY).distinct().join(calendar, DAY)
    before = F.lag("number").over(Window.partitionBy("ticker").orderBy("number"))
    jumps = own.withColumn("before", before).filter(F.col("number") > F.col("before") + 1)
    numbers = F.explode(F.sequence(F.col("before") + 1, F.col("number") - 1)).alias("number")
    missing = jumps.select("ticker", numbers).join(calendar, "number")
    return missing.select("ticker", F.col(DAY).alias("missing_date"))


TICKER_DATE_GAPS_SQL = """
WITH d AS (
  SELECT ticker, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN try_strptime(date, '%Y-%m-%d')::DATE END AS day
  FROM short_volume_bronze),
cal AS (SELECT DISTINCT day FROM d WHERE day IS NOT NULL),
own AS (SELECT DISTINCT ticker, day FROM d WHERE day IS NOT NULL AND ticker IS NOT NULL),
spans AS (SELECT ticker, min(day) AS f, max(day) AS l FROM own GROUP BY ticker)
SELECT s.ticker, c.day AS missing_date
FROM spans s JOIN cal c ON c.day > s.f AND c.day < s.l
WHERE NOT EXISTS (SELECT 1 FROM own o WHERE o.ticker = s.ticker AND o.day = c.day)
"""


def approx_short_ratio_percentiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the published short
    ratio per trading day (mergeable quantile sketches, one pass)."""
    rows = _day_rows(spark, root).filter(F.col("short_volume_ratio").isNotNull())
    q = F.percentile_approx("short_volume_ratio", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy(DAY).agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return out.select(
        F.col(DAY).alias("date"),
        "n",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"),
    )


def short_ratio_anomaly_flags(
    spark: SparkSession,
    root: str,
    threshold: float = 3.5,
    least_deviation: float = 0.5,
    accuracy: int = 10_000,
) -> DataFrame:
    """Flag ticker-days whose published short ratio is abnormal for the ticker.

    The model per ticker is robust: the median and the median absolute
    deviation (MAD) of its day-row ratios, both from mergeable quantile
    sketches, so a long history is reduced map-side rather than in one task.
    ``score`` is the robust z-score ``|ratio - median| / (1.4826 * MAD)``, where
    a deviation of zero counts as ``least_deviation``, so a ticker whose ratio
    hardly ever moves is scored too; a day is flagged when its score exceeds ``threshold``.  Every day row is returned with its
    score so the cut can be moved without refitting.
    """
    rows = _day_rows(spark, root).select("ticker", DAY, "short_volume_ratio")
    rated = rows.filter(F.col("short_volume_ratio").isNotNull())
    medians = rated.groupBy("ticker").agg(
        F.percentile_approx("short_volume_ratio", 0.5, accuracy).alias("median_ratio"),
        F.count(F.lit(1)).alias("history_days"),
    )
    with_med = rated.join(medians, "ticker")
    mads = with_med.groupBy("ticker").agg(
        F.percentile_approx(F.abs(F.col("short_volume_ratio") - F.col("median_ratio")), 0.5, accuracy).alias(
            "mad_ratio"
        )
    )
    model = medians.join(mads, "ticker")
    scored = rows.join(model, "ticker", "left").withColumn(
        "score",
        F.try_divide(
            F.abs(F.col("short_volume_ratio") - F.col("median_ratio")),
            F.when(F.col("mad_ratio") == 0, F.lit(least_deviation)).otherwise(F.col("mad_ratio")) * F.lit(1.4826),
        ),
    )
    flagged = F.col("score") > threshold
    return scored.select(
        "ticker",
        F.col(DAY).alias("date"),
        "short_volume_ratio",
        "median_ratio",
        "mad_ratio",
        F.coalesce(F.col("history_days"), F.lit(0)).alias("history_days"),
        "score",
        F.coalesce(flagged, F.lit(False)).alias("is_anomaly"),
    )


__all__ = [
    "VENUES",
    "approx_short_ratio_percentiles",
    "daily_market_short_totals",
    "monthly_ticker_summary",
    "rolling_short_ratio_20d",
    "short_ratio_anomaly_flags",
    "short_ratio_day_over_day",
    "ticker_date_gaps",
    "ticker_history_span",
    "top_shorted_tickers_per_date",
    "venue_share_by_date",
]
