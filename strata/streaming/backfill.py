"""Streams over tables that landed as a whole.

A landed table is first laid out as a landing folder, one folder for each extraction run, as if its runs had just been fetched.  The
streams then start from nothing: a way to rebuild their tables from history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import session
from strata.plans.sql_parts import BRONZE_ORDER, PARSED_DATE, RATIO, SILVER_LIST
from strata.schemas import BRONZE_COLUMNS
from strata.sources.tables import read_input
from strata.streaming import landed, responses


def land_runs(rows: DataFrame, landing_dir: str) -> None:
    """Write a table's rows to a folder for each run, a large run by many tasks."""
    rows.withColumn("run", F.col("run_id")).hint("rebalance", "run").write.partitionBy("run").parquet(landing_dir)


def _landing_folder(spark: SparkSession, root: str, name: str) -> str:
    session.prepare(spark)
    folder = session.fresh_work_dir(spark, "landing")
    land_runs(read_input(spark, root, name), folder)
    return folder


def insert_new_short_volume(spark: SparkSession, root: str) -> DataFrame:
    """Bronze after the stream has inserted the new keys of every landed run."""
    folder, bronze = _landing_folder(spark, root, "short_volume_landed"), read_input(spark, root, "short_volume_bronze")
    added = landed.insert_new_stream(spark, folder, bronze, session.fresh_work_dir(spark, "stream-bronze"))
    return bronze.unionByName(added.select(*BRONZE_COLUMNS))


def latest_snapshot_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver after the stream has promoted the newest bronze rows of every landed run's tickers."""
    folder = _landing_folder(spark, root, "short_volume_landed")
    bronze, silver = (read_input(spark, root, name) for name in ("short_volume_bronze", "short_volume_silver"))
    return landed.latest_snapshot_stream(spark, folder, bronze, silver, session.fresh_work_dir(spark, "stream-silver"))


def corrected_history(spark: SparkSession, root: str) -> DataFrame:
    """The complete short-volume history with the newest landed figures."""
    folder, bronze = _landing_folder(spark, root, "short_volume_landed"), read_input(spark, root, "short_volume_bronze")
    return landed.corrected_history_stream(spark, folder, bronze, session.fresh_work_dir(spark, "stream-history"))


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily market totals of the landed records, each key counted once."""
    folder = _landing_folder(spark, root, "short_volume_landed")
    return landed.daily_totals_stream(spark, folder, session.fresh_work_dir(spark, "stream-daily"))


def decode_responses(spark: SparkSession, root: str) -> DataFrame:
    """The typed records of all readable short-volume responses."""
    folder = _landing_folder(spark, root, "api_responses")
    records, _ = responses.decode_responses_stream(spark, folder, session.fresh_work_dir(spark, "stream-responses"))
    return spark.read.parquet(records).select("response_id", "record_no", *BRONZE_COLUMNS)


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Request and record totals of every run and endpoint."""
    folder = _landing_folder(spark, root, "api_responses")
    return responses.run_metrics_stream(spark, folder, session.fresh_work_dir(spark, "stream-metrics"))


_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in ["fetched_at", "run_id", "page_no", *BRONZE_COLUMNS])

DAILY_TOTALS_SQL = f"""
WITH k AS (
  SELECT * FROM (
    SELECT *, {PARSED_DATE} AS day,
           row_number() OVER (PARTITION BY ticker, date ORDER BY {_ORDER}) AS rn
    FROM short_volume_landed WHERE ticker IS NOT NULL AND {PARSED_DATE} IS NOT NULL)
  WHERE rn = 1)
SELECT day AS date, count(*) AS tickers, sum(short_volume)::BIGINT AS short_volume,
       sum(total_volume)::BIGINT AS total_volume
FROM k GROUP BY day
"""

RUN_METRICS_SQL = """
WITH d AS (
  SELECT *, try(json(body)) AS j FROM api_responses),
c AS (
  SELECT *, status = 200 AND j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.results') = 'ARRAY' AS readable
  FROM d)
SELECT run_id, endpoint, count(*) AS responses, count(*) FILTER (WHERE readable) AS readable,
       count(*) FILTER (WHERE status NOT IN (200, 429) OR (status = 200 AND j IS NULL)) AS failed,
       count(*) FILTER (WHERE status = 429) AS rate_limited,
       coalesce(sum(CASE WHEN readable THEN json_array_length(j, '$.results') END), 0)::BIGINT AS records,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM c GROUP BY run_id, endpoint
"""

_NEWEST = ", ".join(f"{c} DESC NULLS LAST" for c in ["fetched_at", "run_id", "page_no"])

CORRECTED_HISTORY_SQL = f"""
WITH both_tables AS (
  SELECT * FROM short_volume_landed
  UNION ALL BY NAME SELECT * FROM short_volume_bronze),
best AS (
  SELECT * EXCLUDE (date), {PARSED_DATE} AS date,
         row_number() OVER (PARTITION BY ticker, {PARSED_DATE} ORDER BY {_NEWEST}, {BRONZE_ORDER}) AS rn
  FROM both_tables WHERE ticker IS NOT NULL AND {PARSED_DATE} IS NOT NULL),
measured AS (
  SELECT *, total_volume - short_volume AS long_volume,
         {RATIO.format(s='short_volume', t='total_volume')} AS short_volume_ratio_calc FROM best WHERE rn = 1)
SELECT {SILVER_LIST.replace("short_ratio_diff", "short_volume_ratio - short_volume_ratio_calc AS short_ratio_diff")} FROM measured
"""
