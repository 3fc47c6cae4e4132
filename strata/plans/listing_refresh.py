"""The ticker listing from raw API pages: replaced as a whole, and its history.

A listing is spread over many pages and chains of cursors.  A run counts only when it has read all of them, so a listing read
in part never replaces a whole one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from strata import session
from strata.functions import json_fields as J
from strata.operators.chains import CHAIN, READ, walk_chains
from strata.operators.flatten import flatten_records
from strata.operators.latest import latest_per_key
from strata.operators.ordering import asc_last, desc_last
from strata.operators.writes import write_overwrite
from strata.plans.pages import TICKERS, decoded, page_fields, records
from strata.plans.tickers import SILVER_TICKER_COLUMNS, clean_tickers
from strata.schemas import TICKER_LISTING, TICKER_SILVER
from strata.sources.tables import read_input, read_table


def _declared_fields(record: str) -> dict[str, Column]:
    """The listing's own fields as sent: ``active`` from a JSON boolean, the others from a JSON string, else NULL."""
    fields = {}
    for f in TICKER_LISTING.fields:
        value = J.member(F.col(record), f.name)
        boolean = F.when(J.json_type(value) == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
        fields[f.name] = boolean if isinstance(f.dataType, BooleanType) else J.json_string(value)
    return fields


def walk_listing(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``run_id, first_fetched_at, complete, records`` of every listing run, and the pages that all runs read.

    A run is complete when each of its chains reaches a page without a next one and every page it read holds a list of records.
    """
    at_end = F.try_element_at("__members", F.lit("next_url"))
    at_end = (F.col("body_kind") == "object") & (at_end.isNull() | F.is_variant_null(at_end) | F.col("next_url").eqNullSafe(""))
    ends = responses.select("response_id", at_end.alias("at_end"), (F.col("results_state") == "array").alias("has_list"))
    fields = page_fields(responses).join(ends, "response_id").checkpoint(eager=True)
    steps = walk_chains(fields).select("response_id").join(fields, "response_id").where(F.col("role") == READ)
    steps = steps.checkpoint(eager=True)
    per_chain = steps.groupBy(*CHAIN).agg(
        (F.bool_or("at_end") & F.bool_and(F.coalesce("has_list", F.lit(False)))).alias("whole"), F.sum("record_count").alias("records")
    )
    chains = fields.groupBy(*CHAIN).agg(F.min("fetched_at").alias("first_fetched_at")).join(per_chain, CHAIN, "left")
    runs = chains.groupBy("run_id").agg(
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.bool_and(F.coalesce("whole", F.lit(False))).alias("complete"),
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
    )
    return runs.checkpoint(eager=True), steps.select("response_id")


def _listing_responses(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return decoded(read_input(spark, root, "api_responses").where(F.col("endpoint") == TICKERS))


def refresh_tickers_from_api(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Silver tickers after all listing runs have refreshed bronze.

    Each complete run with records replaces bronze, so only the last such run is extracted; without any, bronze stays as it is.
    Writes under ``out_dir``: ``bronze_tickers`` with the records' fields, nested and undeclared ones too, ``silver_tickers``, and
    ``incomplete_runs``.  Tables that are there already are replaced in one step each.
    """
    out_dir = out_dir or session.fresh_work_dir(spark, "refresh-tickers")
    responses = _listing_responses(spark, root)
    runs, pages = walk_listing(responses)
    write_overwrite(runs.where("NOT complete"), f"{out_dir}/incomplete_runs")
    last = runs.where("complete AND records > 0").orderBy(F.desc("first_fetched_at"), F.desc("run_id")).first()
    bronze = read_input(spark, root, "ticker_listing")
    if last is not None:
        read = records(responses.where(F.col("run_id") == last.run_id)).join(pages, "response_id")
        listing = flatten_records(read, "__rec", _declared_fields("__rec"))
        write_overwrite(listing, f"{out_dir}/bronze_tickers")
        bronze = read_table(spark, f"{out_dir}/bronze_tickers", TICKER_LISTING)
    write_overwrite(clean_tickers(bronze), f"{out_dir}/silver_tickers")
    return read_table(spark, f"{out_dir}/silver_tickers", TICKER_SILVER)


def ticker_listing_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each ticker's listing, with the time it appeared and the time it changed or vanished.

    The given listing and each complete run with records are states of the listing, cleaned and with one row for each ticker.  A
    version lasts while neighbouring states agree on a ticker in everything but the update time.
    """
    responses = _listing_responses(spark, root)
    runs, pages = walk_listing(responses)
    # One row per run: few enough for a window over all.
    order = Window.orderBy("first_fetched_at", "run_id")
    states = runs.where("complete AND records > 0").withColumn("state", F.row_number().over(order)).select(
        "run_id", "state", F.col("first_fetched_at").alias("at")
    )
    read = records(responses).join(pages, "response_id").join(states.select("run_id", "state"), "run_id")
    read = read.select("state", *[value.alias(name) for name, value in _declared_fields("__rec").items()])
    given = read_input(spark, root, "ticker_listing").select(F.lit(0).alias("state"), *TICKER_LISTING.fieldNames())
    rows = given.unionByName(read).where(F.col("ticker").isNotNull())
    cleaned = clean_tickers(rows, keep=["state"])
    compared = [c for c in SILVER_TICKER_COLUMNS if c not in ("ticker", "last_updated_utc")]
    cleaned = latest_per_key(cleaned, ["state", "ticker"], desc_last(["last_updated_utc"]) + asc_last(compared))

    in_order = Window.partitionBy("ticker").orderBy("state")
    figures = F.struct(*compared)
    goes_on = (F.lag("state").over(in_order) == F.col("state") - 1) & F.lag(figures).over(in_order).eqNullSafe(figures)
    numbered = cleaned.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    numbered = numbered.withColumn("version", F.sum("starts").over(in_order).cast("int"))
    last_state = numbered.groupBy("ticker", "version").agg(F.max("state").alias("last_state"))
    versions = numbered.where("starts = 1").join(last_state, ["ticker", "version"])
    begun = states.select("state", F.col("at").alias("valid_from"))
    ended = states.select((F.col("state") - 1).alias("last_state"), F.col("at").alias("valid_to"))
    return versions.join(begun, "state", "left").join(ended, "last_state", "left").select(
        "ticker", "version", "valid_from", "valid_to", *compared, "last_updated_utc"
    )
