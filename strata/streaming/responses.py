"""Raw API responses as a stream: decode pages, land records, quarantine
broken pages, keep per-run request metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from strata import session
from strata.plans.pages import decoded, typed_records
from strata.schemas import API_RESPONSES, BRONZE_COLUMNS
from strata.streaming.tables import StreamedTables, run_to_end


def response_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed raw responses as a streaming DataFrame."""
    reader = spark.readStream.schema(API_RESPONSES).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir).select(*API_RESPONSES.fieldNames())


def decode_responses_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int | None = None
) -> tuple[str, str]:
    """Land typed short-volume records of readable pages and quarantine the
    broken responses of every endpoint (any status but 200, NULL or malformed
    body).  A rate-limited answer holds no page, so it is quarantined too.

    Two queries share the source; each has its own checkpoint and
    exactly-once file sink, so replays after a restart add nothing.
    Returns the record and quarantine table paths.
    """
    session.prepare(spark)
    landed = response_stream(spark, landing_dir, files_per_batch)
    short_volume = decoded(landed.filter(F.col("endpoint") == "short_volume"))
    recs = typed_records(short_volume).select("response_id", "record_no", *BRONZE_COLUMNS)
    broken = decoded(landed).filter(
        ~F.col("status").eqNullSafe(200) | F.col("body_kind").isin("null", "malformed")
    ).select("response_id", "run_id", "endpoint", "seed", "page_no", "status", "body_kind", "fetched_at")
    rec_path, bad_path = f"{out_dir}/records", f"{out_dir}/quarantine"
    for df, path in ((recs, rec_path), (broken, bad_path)):
        run_to_end(df, path)
    return rec_path, bad_path


_METRICS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("endpoint", StringType()),
        *[StructField(name, LongType()) for name in ("responses", "readable", "failed", "rate_limited", "records")],
        StructField("first_fetched_at", TimestampType()),
        StructField("last_fetched_at", TimestampType()),
    ]
)


def _totals(parts: DataFrame) -> DataFrame:
    counts = [F.sum(name).alias(name) for name in ("responses", "readable", "failed", "rate_limited", "records")]
    span = F.min("first_fetched_at").alias("first_fetched_at"), F.max("last_fetched_at").alias("last_fetched_at")
    return parts.groupBy("run_id", "endpoint").agg(*counts, *span)


def run_metrics_stream(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Totals per (run, endpoint) so far: responses, readable pages, failures, rate-limited answers, records and the fetch-time span.

    The stream keeps a few numbers of each response, and each step adds their sums to the table ``run_metrics``.
    """
    session.prepare(spark)
    d = decoded(response_stream(spark, landing_dir, files_per_batch))
    readable = (F.col("status") == 200) & (F.col("results_state") == "array")
    failed = (~F.col("status").isin(200, 429)) | (
        (F.col("status") == 200) & F.col("body_kind").isin("null", "malformed")
    )
    marks = {
        "responses": F.lit(True),
        "readable": readable,
        "failed": failed,
        "rate_limited": F.col("status") == 429,
    }
    facts = d.select(
        "run_id",
        "endpoint",
        *[F.when(mark, 1).otherwise(0).cast("bigint").alias(name) for name, mark in marks.items()],
        F.when(readable, F.col("record_count")).otherwise(0).cast("bigint").alias("records"),
        F.col("fetched_at").alias("first_fetched_at"),
        F.col("fetched_at").alias("last_fetched_at"),
    )
    tables = StreamedTables(spark, out_dir, {"run_metrics": _METRICS})
    tables.update(facts, lambda rows, add: add("run_metrics", _totals(rows)))
    return _totals(tables.read("run_metrics"))
