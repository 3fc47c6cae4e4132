"""Landed short-volume records as a stream.

Each job takes in what has landed since it last ran and brings its tables up to date (see :mod:`strata.streaming.tables`):

* :func:`insert_new_stream`: rows that the insert-only merge adds to bronze.
* :func:`latest_snapshot_stream`: the same, and the silver rows that each run promotes.
* :func:`daily_totals_stream`: market totals that count each (ticker, date) once, at its first arrival.
* :func:`corrected_history_stream`: the newest figures of every ticker and trading day.

No row is dropped for lateness.  What was seen before is read from the tables themselves, so there is no state that could be
lost apart from them, and all work is done by joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import session
from strata.functions.dates import parse_strict_date
from strata.operators.latest import latest_per_key
from strata.operators.merge import rows_to_insert_by_run
from strata.operators.ordering import asc_last, desc_last
from strata.plans.loads import RUN_RANK, run_order, with_run_rank
from strata.plans.short_volume import PARSED, to_silver_columns, with_parsed_date
from strata.plans.silver_history import promoted_by_landed_runs
from strata.schemas import BRONZE_COLUMNS, SHORT_VOLUME_LANDED, SHORT_VOLUME_SILVER
from strata.streaming.tables import StreamedTables

KEYS = ["ticker", "date"]


def landed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed records as a stream over all folders below ``landing_dir``."""
    reader = spark.readStream.schema(SHORT_VOLUME_LANDED).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir).select(*SHORT_VOLUME_LANDED.fieldNames())


def _rows_for_bronze(landed: DataFrame, bronze: DataFrame, added: DataFrame) -> DataFrame:
    """New rows that run-by-run merges insert into ``bronze``, grown before by ``added``.

    A run may still arrive in parts: further rows of a key go with the run that brought it first.
    """
    brought = added.select(*KEYS, F.col("run_id").alias("first_run")).distinct()
    same_key = (landed["ticker"] == brought["ticker"]) & (landed["date"] == brought["date"])
    rest = landed.join(brought, same_key & (landed["run_id"] != brought["first_run"]), "left_anti")
    ranked = with_run_rank(rest, run_order(landed))
    return rows_to_insert_by_run(ranked, bronze, RUN_RANK)


def insert_new_stream(
    spark: SparkSession, landing_dir: str, bronze: DataFrame, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """All rows (with lineage columns) that landed runs have added to ``bronze`` so far.

    A row is added when bronze lacks its (ticker, date) and no earlier run brought it; rows without a ticker or date always are.
    Of the runs that have landed since the last call, those fetched first go first.
    """
    session.prepare(spark)
    tables = StreamedTables(spark, out_dir, {"bronze": SHORT_VOLUME_LANDED})
    tables.update(
        landed_stream(spark, landing_dir, files_per_batch),
        lambda landed, add: add("bronze", _rows_for_bronze(landed, bronze, tables.read("bronze"))),
    )
    return tables.read("bronze")


def latest_snapshot_stream(
    spark: SparkSession, landing_dir: str, bronze: DataFrame, silver: DataFrame, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Silver after each landed run has extended bronze and promoted its tickers' newest bronze rows.

    The stream writes both tables, ``bronze`` and ``silver`` under ``out_dir``, and enters them in one step, so silver never
    lacks what bronze already has.  Land a run as a whole: a part that comes after a call is treated as a run of its own.
    """
    session.prepare(spark)
    tables = StreamedTables(spark, out_dir, {"bronze": SHORT_VOLUME_LANDED, "silver": SHORT_VOLUME_SILVER})

    def refine(landed: DataFrame, add) -> None:
        before, promoted = tables.read("bronze"), silver.unionByName(tables.read("silver"))
        added = add("bronze", _rows_for_bronze(landed, bronze, before))
        held = bronze.select(*BRONZE_COLUMNS).unionByName(before.select(*BRONZE_COLUMNS))
        add("silver", promoted_by_landed_runs(held, added, landed, promoted))

    tables.update(landed_stream(spark, landing_dir, files_per_batch), refine)
    return silver.unionByName(tables.read("silver"))


def _keep_best(tables: StreamedTables, name: str, arriving: DataFrame, keys: Sequence[str], order: list[Column], earliest: bool) -> None:
    """Add each key's first row under ``order`` to a table, unless a row there was fetched before (or, if not ``earliest``, after) it.

    The order starts with the time of the fetch; rows fetched at one time are told apart when the table is read.
    """

    def change(landed: DataFrame, add) -> None:
        best = latest_per_key(with_parsed_date(landed).where(F.col("ticker").isNotNull() & F.col(PARSED).isNotNull()), keys, order)
        held = with_parsed_date(tables.read(name))
        held = held.groupBy(*keys).agg((F.min if earliest else F.max)("fetched_at").alias("held_at"))
        better = F.col("fetched_at") <= F.col("held_at") if earliest else F.col("fetched_at") >= F.col("held_at")
        add(name, best.join(held, list(keys), "left").where(F.col("held_at").isNull() | better))

    tables.update(arriving, change)


def daily_totals_stream(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Per trading day the tickers that reported and their summed volumes, from the first arrival of each (ticker, date).

    Late rows count for their old day, and a row fetched earlier than the one counted takes its place.
    """
    session.prepare(spark)
    tables = StreamedTables(spark, out_dir, {"first_arrivals": SHORT_VOLUME_LANDED})
    order = asc_last(["fetched_at", "run_id", "page_no", *BRONZE_COLUMNS])
    _keep_best(tables, "first_arrivals", landed_stream(spark, landing_dir, files_per_batch), KEYS, order, earliest=True)
    firsts = latest_per_key(tables.read("first_arrivals"), KEYS, order)
    return firsts.groupBy(parse_strict_date("date").alias("date")).agg(
        F.count(F.lit(1)).alias("tickers"),
        F.sum("short_volume").alias("short_volume"),
        F.sum("total_volume").alias("total_volume"),
    )


def corrected_history_stream(
    spark: SparkSession, landing_dir: str, bronze: DataFrame, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """One silver row for every ticker and trading day, with the figures fetched last; ``bronze`` stands in where nothing has landed.

    The whole row wins: figures that it lacks aren't filled from older ones.  The order in which runs land makes no difference.
    """
    session.prepare(spark)
    tables = StreamedTables(spark, out_dir, {"corrections": SHORT_VOLUME_LANDED})
    order = desc_last(["fetched_at", "run_id", "page_no"]) + asc_last(BRONZE_COLUMNS)
    keys = ["ticker", PARSED]
    _keep_best(tables, "corrections", landed_stream(spark, landing_dir, files_per_batch), keys, order, earliest=False)
    rows = tables.read("corrections").unionByName(bronze.select(*BRONZE_COLUMNS), allowMissingColumns=True)
    dated = with_parsed_date(rows).where(F.col("ticker").isNotNull() & F.col(PARSED).isNotNull())
    return to_silver_columns(latest_per_key(dated, keys, order))
