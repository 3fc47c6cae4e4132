"""Incremental loads: landed runs into bronze, bronze into silver.

Bronze and silver only ever grow.  Each extraction run is one insert-only
merge on (ticker, date): a landed row is added when the table, as it stood
before that run, holds no row with an equal key (the first write wins).  What
each of several runs adds is worked out in one pass, so the table is scanned
once per load, however many runs are waiting.

A table written by runs is kept as a :class:`RunStore`.  Every load writes its rows,
partitioned by run, into a folder of its own, and then enters its runs in a commit log.
Readers see only what the log names, so a load that stopped half-way leaves nothing
behind, and the next one takes up the runs that are missing from the log.
A store may sit on a read-only *base* table (rows that existed
before the store), which is read in place instead of being copied.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from strata import session
from strata.operators.merge import rows_to_insert, rows_to_insert_by_run
from strata.operators.writes import append_checked, check_files, check_schema, save_table, write_overwrite
from strata.plans.short_volume import latest_short_volume, with_parsed_date
from strata.plans.sql_parts import BRONZE_LIST, LATEST_SILVER_ROWS, SILVER_LIST
from strata.schemas import BRONZE_COLUMNS, SHORT_VOLUME_BRONZE, SHORT_VOLUME_SILVER
from strata.sources.tables import read_input, read_table, table_exists, table_path

RUN_PARTITION = "ingest_run"
LOAD_PARTITION = "load"
RUN_RANK = "run_rank"
KEYS = ("ticker", "date")

_LOG_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField(LOAD_PARTITION, StringType()),
        StructField("committed_at", TimestampType()),
    ]
)


@dataclass
class RunStore:
    """A table grown by runs, optionally on top of a read-only base table."""

    spark: SparkSession
    path: str
    schema: StructType
    base: DataFrame | None = None

    def _log(self) -> list[tuple[int, str]]:
        log = f"{self.path}/committed"
        if not table_exists(self.spark, log):
            return []
        entries = self.spark.read.schema(_LOG_SCHEMA).parquet(log).select("run_id", LOAD_PARTITION)
        return [(r[0], r[1]) for r in entries.collect()]

    def committed_runs(self) -> set[int]:
        return {run for run, _ in self._log()}

    def added(self) -> DataFrame:
        """The rows of all committed runs, with the ``run_id`` that added them."""
        run, load = StructField(RUN_PARTITION, LongType()), StructField(LOAD_PARTITION, StringType())
        loads = sorted({name for _, name in self._log()})
        full = StructType([*self.schema.fields, load, run])
        if not loads:
            rows = self.spark.createDataFrame([], full)
        else:
            rows = self.spark.read.schema(full).parquet(f"{self.path}/rows").filter(F.col(LOAD_PARTITION).isin(loads))
        return rows.select(F.col(RUN_PARTITION).alias("run_id"), *self.schema.fieldNames())

    def read(self) -> DataFrame:
        """The table with all committed runs."""
        rows = self.added().drop("run_id")
        return rows if self.base is None else self.base.select(*self.schema.fieldNames()).unionByName(rows)

    def write(self, rows: DataFrame) -> str:
        """Store rows, which name their run in ``ingest_run``; they count once :meth:`commit` names the load returned."""
        check_schema(rows.drop(RUN_PARTITION).schema, self.schema)
        load = f"l{uuid.uuid4().hex}"
        rows.write.partitionBy(RUN_PARTITION).parquet(f"{self.path}/rows/{LOAD_PARTITION}={load}")
        return load

    def commit(self, run_ids: Sequence[int], load: str) -> None:
        """Enter runs in the log, as one file."""
        now = datetime.now(timezone.utc)
        entries = self.spark.createDataFrame([(run, load, now) for run in run_ids], _LOG_SCHEMA)
        entries.coalesce(1).write.mode("append").parquet(f"{self.path}/committed")


def run_order(rows: DataFrame) -> list[int]:
    """Run ids ordered by their earliest fetch, ties by run id (one row per run)."""
    runs = rows.groupBy("run_id").agg(F.min("fetched_at").alias("first")).orderBy("first", "run_id")
    return [r[0] for r in runs.collect()]


def with_run_rank(rows: DataFrame, order: Sequence[int]) -> DataFrame:
    """The rows of the given runs, with each run's 1-based place among them."""
    ranks = rows.sparkSession.createDataFrame([(run, i + 1) for i, run in enumerate(order)], f"run_id bigint, {RUN_RANK} int")
    return rows.join(ranks, "run_id")


def apply_runs(store: RunStore, batch: DataFrame, order: Sequence[int], null_safe: bool = False) -> None:
    """Insert-only merges of the batch's runs, one after another in the given order."""
    ranked = with_run_rank(batch.select("run_id", *store.schema.fieldNames()), order)
    new = rows_to_insert_by_run(ranked, store.read(), RUN_RANK, null_safe=null_safe)
    load = store.write(new.select(*store.schema.fieldNames(), F.col("run_id").alias(RUN_PARTITION)))
    store.commit(order, load)


def load_landed_runs(
    store: RunStore, landed: DataFrame, null_safe: bool = False, max_runs: int | None = None
) -> list[int]:
    """Merge every uncommitted landed run into the store, in run order.

    ``max_runs`` bounds how many runs one call applies; the next call goes on with the first
    uncommitted run.  Returns the runs applied.
    """
    done = store.committed_runs()
    pending = [r for r in run_order(landed) if r not in done][:max_runs]
    if pending:
        apply_runs(store, landed, pending, null_safe)
    return pending


def read_if_present(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The named table, or None where it doesn't exist yet and the load creates it."""
    return read_input(spark, root, name) if table_exists(spark, table_path(root, name)) else None


def check_landed_schema(spark: SparkSession, root: str) -> None:
    """Raise unless the landed files themselves hold the bronze columns with their types."""
    check_files(spark, table_path(root, "short_volume_landed"), SHORT_VOLUME_BRONZE, among_others=True)


def _bronze_store(
    spark: SparkSession, root: str, purpose: str, store_dir: str | None = None
) -> tuple[RunStore, DataFrame]:
    session.prepare(spark)
    bronze = read_if_present(spark, root, "short_volume_bronze")
    check_landed_schema(spark, root)
    landed = read_input(spark, root, "short_volume_landed")
    store_dir = store_dir or session.fresh_work_dir(spark, purpose)
    return RunStore(spark, store_dir, SHORT_VOLUME_BRONZE, base=bronze), landed


def merge_landed_into_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Bronze after merging every landed run, one insert-only merge per run in
    run order; NULL keys never match, so such rows are always added."""
    store, landed = _bronze_store(spark, root, "bronze-merge")
    load_landed_runs(store, landed)
    return store.read()


def merge_landed_null_safe(spark: SparkSession, root: str) -> DataFrame:
    """Like :func:`merge_landed_into_bronze`, but NULL keys match NULL keys,
    so replaying runs never adds rows again."""
    store, landed = _bronze_store(spark, root, "bronze-merge-null-safe")
    load_landed_runs(store, landed, null_safe=True)
    return store.read()


def restart_incremental_load(
    spark: SparkSession, root: str, first_pass_runs: int | None = None, store_dir: str | None = None
) -> DataFrame:
    """Load the landed runs in two invocations, the first stopping part-way,
    and return bronze after the restart: the same table one uninterrupted pass
    gives.  With the ``store_dir`` of an earlier call, even one that was stopped, runs
    committed there are skipped."""
    store, landed = _bronze_store(spark, root, "bronze-restart", store_dir)
    if first_pass_runs is None:
        first_pass_runs = max(1, len(run_order(landed)) // 2)
    load_landed_runs(store, landed, max_runs=first_pass_runs)
    load_landed_runs(store, landed)
    return store.read()


# Landed rows that the run-by-run merge adds, stated as one query.
_RANKED_RUNS = f"""
runs AS (SELECT run_id, min(fetched_at) AS first, dense_rank() OVER (ORDER BY min(fetched_at), run_id) AS rk
         FROM short_volume_landed GROUP BY run_id),
l AS (SELECT l.*, r.rk FROM short_volume_landed l JOIN runs r USING (run_id)),
firsts AS (SELECT ticker, date, min(rk) AS first_rk FROM l GROUP BY ticker, date),
added AS (
  SELECT l.* FROM l LEFT JOIN firsts f ON f.ticker = l.ticker AND f.date = l.date
  WHERE l.ticker IS NULL OR l.date IS NULL
     OR (l.rk = f.first_rk AND NOT EXISTS (
           SELECT 1 FROM short_volume_bronze b WHERE b.ticker = l.ticker AND b.date = l.date)))
"""

MERGE_LANDED_INTO_BRONZE_SQL = f"""
WITH {_RANKED_RUNS}
SELECT {BRONZE_LIST} FROM short_volume_bronze
UNION ALL SELECT {BRONZE_LIST} FROM added
"""

RESTART_INCREMENTAL_LOAD_SQL = MERGE_LANDED_INTO_BRONZE_SQL

MERGE_LANDED_NULL_SAFE_SQL = f"""
WITH runs AS (SELECT run_id, dense_rank() OVER (ORDER BY min(fetched_at), run_id) AS rk
              FROM short_volume_landed GROUP BY run_id),
l AS (SELECT l.*, r.rk FROM short_volume_landed l JOIN runs r USING (run_id)),
firsts AS (SELECT ticker, date, min(rk) AS first_rk FROM l GROUP BY ticker, date),
added AS (
  SELECT l.* FROM l JOIN firsts f ON f.ticker IS NOT DISTINCT FROM l.ticker AND f.date IS NOT DISTINCT FROM l.date
  WHERE l.rk = f.first_rk AND NOT EXISTS (
    SELECT 1 FROM short_volume_bronze b
    WHERE b.ticker IS NOT DISTINCT FROM l.ticker AND b.date IS NOT DISTINCT FROM l.date))
SELECT {BRONZE_LIST} FROM short_volume_bronze
UNION ALL SELECT {BRONZE_LIST} FROM added
"""


def run_new_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per landed run: rows, NULL-key rows, rows the run-by-run merge adds and
    skips, new distinct keys and the run's first fetch time.

    The sequential merge is restated as one pass (a row is added when bronze
    lacks its key and no earlier run carried it), so no table is written.
    """
    session.prepare(spark)
    bronze = read_input(spark, root, "short_volume_bronze")
    landed = read_input(spark, root, "short_volume_landed")
    runs = landed.groupBy("run_id").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ticker").isNull() | F.col("date").isNull()).alias("null_key_rows"),
    )
    runs = runs.withColumn("run_rank", F.row_number().over(Window.orderBy("first_fetched_at", "run_id")).cast("int"))
    added = rows_to_insert_by_run(
        landed.join(runs.select("run_id", "run_rank"), "run_id"),
        bronze,
        "run_rank",
    )
    key = F.when(F.col("ticker").isNotNull() & F.col("date").isNotNull(), F.struct("ticker", "date"))
    per_run = added.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("inserted"), F.count_distinct(key).alias("new_keys")
    )
    out = runs.join(per_run, "run_id", "left").fillna(0, ["inserted", "new_keys"])
    return out.select(
        "run_id",
        "run_rank",
        "rows",
        "null_key_rows",
        "inserted",
        (F.col("rows") - F.col("inserted")).alias("skipped"),
        "new_keys",
        "first_fetched_at",
    )


RUN_NEW_KEY_COUNTS_SQL = f"""
WITH {_RANKED_RUNS},
per_run AS (SELECT run_id, count(*) AS inserted,
                   count(DISTINCT CASE WHEN ticker IS NOT NULL AND date IS NOT NULL THEN (ticker, date) END) AS new_keys
            FROM added GROUP BY run_id),
stats AS (SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE ticker IS NULL OR date IS NULL) AS null_key_rows,
                 min(fetched_at) AS first_fetched_at FROM short_volume_landed GROUP BY run_id)
SELECT s.run_id, r.rk::INTEGER AS run_rank, s.rows, s.null_key_rows, coalesce(p.inserted, 0) AS inserted,
       s.rows - coalesce(p.inserted, 0) AS skipped, coalesce(p.new_keys, 0) AS new_keys, s.first_fetched_at
FROM stats s JOIN runs r USING (run_id) LEFT JOIN per_run p USING (run_id)
"""


def append_with_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Append every landed row's 15 bronze columns to bronze without a key
    check, after checking names and types in every file of both tables; returns bronze afterwards."""
    session.prepare(spark)
    bronze = read_input(spark, root, "short_volume_bronze")
    check_files(spark, table_path(root, "short_volume_bronze"), SHORT_VOLUME_BRONZE)
    check_landed_schema(spark, root)
    landed = read_input(spark, root, "short_volume_landed").select(*BRONZE_COLUMNS)
    path = session.fresh_work_dir(spark, "bronze-append")
    append_checked(spark, landed, path, SHORT_VOLUME_BRONZE)
    appended = read_table(spark, path, SHORT_VOLUME_BRONZE) if table_exists(spark, path) else None
    return bronze if appended is None else bronze.unionByName(appended)


def save_mode_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What refined short volume leaves in silver under each save mode, with and without a table there.

    One row per case: an existing table (a fresh copy of silver) is replaced, extended, or left alone with or without
    an error; where there is none, every mode creates it.
    """
    session.prepare(spark)
    batch = latest_short_volume(read_input(spark, root, "short_volume_bronze")).checkpoint(eager=True)
    silver = read_input(spark, root, "short_volume_silver")
    folder = session.fresh_work_dir(spark, "save-modes")
    cases = []
    for mode in ("overwrite", "append", "error", "ignore"):
        for existed in (True, False):
            path = f"{folder}/{mode}-{existed}".lower()
            if existed:
                silver.write.parquet(path)
            outcome = save_table(batch, path, mode)
            held = read_table(spark, path, SHORT_VOLUME_SILVER)
            cases.append(
                held.agg(F.count(F.lit(1)).alias("rows_after"), F.sum("short_volume").alias("short_volume_after")).select(
                    F.lit(mode).alias("mode"),
                    F.lit(existed).alias("table_existed"),
                    F.lit(outcome).alias("outcome"),
                    "rows_after",
                    "short_volume_after",
                )
            )
    return reduce(DataFrame.unionByName, cases)


SAVE_MODE_OUTCOMES_SQL = f"""
WITH b AS ({LATEST_SILVER_ROWS.replace("{source}", "short_volume_bronze")}),
batch AS (SELECT count(*) AS n, sum(short_volume) AS v FROM b),
old AS (SELECT count(*) AS n, sum(short_volume) AS v FROM short_volume_silver),
both_tables AS (SELECT count(*) AS n, sum(short_volume) AS v
         FROM (SELECT short_volume FROM b UNION ALL SELECT short_volume FROM short_volume_silver))
SELECT mode, table_existed, outcome, n AS rows_after, v::BIGINT AS short_volume_after FROM (
  SELECT 'overwrite' AS mode, true AS table_existed, 'written' AS outcome, * FROM batch
  UNION ALL SELECT 'append', true, 'written', * FROM both_tables
  UNION ALL SELECT 'error', true, 'refused', * FROM old
  UNION ALL SELECT 'ignore', true, 'skipped', * FROM old
  UNION ALL SELECT unnest(['overwrite', 'append', 'error', 'ignore']), false, 'written', * FROM batch)
"""


APPEND_WITH_SCHEMA_CHECK_SQL = f"""
SELECT {BRONZE_LIST} FROM short_volume_bronze
UNION ALL SELECT {BRONZE_LIST} FROM short_volume_landed
"""


def write_bronze_partitioned_by_date(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write bronze laid out by parsed trading date (unparseable dates in one
    NULL partition) and read it back with the declared schema and order."""
    session.prepare(spark)
    bronze = read_input(spark, root, "short_volume_bronze")
    path = path or session.fresh_work_dir(spark, "bronze-by-date")
    laid_out = with_parsed_date(bronze, dst="trade_date")
    write_overwrite(laid_out, path, partition_by=["trade_date"])
    return read_table(spark, path, SHORT_VOLUME_BRONZE)


WRITE_BRONZE_PARTITIONED_BY_DATE_SQL = f"SELECT {BRONZE_LIST} FROM short_volume_bronze"


def refine_into_silver(store: RunStore, bronze: DataFrame, run_id: int) -> None:
    """One refinement: every ticker's newest bronze row as silver rows,
    inserted when (ticker, date) is new.  NULL keys never match."""
    apply_runs(store, latest_short_volume(bronze).withColumn("run_id", F.lit(run_id).cast("bigint")), [run_id])


def refine_short_volume_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver history after refining the current bronze once."""
    session.prepare(spark)
    bronze = read_input(spark, root, "short_volume_bronze")
    silver = read_if_present(spark, root, "short_volume_silver")
    store = RunStore(spark, session.fresh_work_dir(spark, "silver-refine"), SHORT_VOLUME_SILVER, base=silver)
    refine_into_silver(store, bronze, run_id=1)
    return store.read()


REFINE_SHORT_VOLUME_SILVER_SQL = f"""
WITH latest AS ({LATEST_SILVER_ROWS.replace("{source}", "short_volume_bronze")})
SELECT {SILVER_LIST} FROM short_volume_silver
UNION ALL
SELECT {SILVER_LIST} FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM short_volume_silver s WHERE s.ticker = l.ticker AND s.date = l.date)
"""
