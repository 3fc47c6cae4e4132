"""Silver history over many runs: which rows each run promotes, and whether bronze backs them.

After every run, tickers' newest bronze rows are inserted into silver where (ticker, date)
is new.  The newest row after each run is a running minimum over one row per ticker and run, so no
run needs a scan of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import session
from strata.operators.latest import latest_per_key
from strata.operators.merge import rows_to_insert_by_run
from strata.plans.loads import RUN_RANK, read_if_present, run_order, with_run_rank
from strata.plans.short_volume import PARSED, newest_first, to_silver_columns, with_parsed_date
from strata.plans.sql_parts import PARSED_DATE
from strata.schemas import BRONZE_COLUMNS, FIGURE_COLUMNS, SILVER_COLUMNS
from strata.sources.tables import read_input


def newest_after_runs(bronze: DataFrame, asked: DataFrame) -> DataFrame:
    """Each asked ticker's newest bronze row as the table stood after the asked run.

    ``bronze`` names in ``run_rank`` the run that added a row, 0 for rows from before; ``asked`` holds
    distinct ``ticker, run_rank``.  NULL counts as one ticker.  Returns ``run_rank`` and the silver columns.
    """
    best = latest_per_key(with_parsed_date(bronze), ["ticker", RUN_RANK], newest_first())
    best = best.withColumn("place", F.row_number().over(Window.partitionBy("ticker").orderBy(*newest_first())))
    row = F.struct("place", PARSED, *[c for c in BRONZE_COLUMNS if c != "ticker"])
    events = best.select("ticker", RUN_RANK, row.alias("row")).unionByName(
        asked.select("ticker", RUN_RANK, F.lit(True).alias("asked")), allowMissingColumns=True
    )
    until_run = Window.partitionBy("ticker").orderBy(RUN_RANK).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    newest = events.withColumn("row", F.min("row").over(until_run)).filter("asked AND row IS NOT NULL")
    return to_silver_columns(newest.select(RUN_RANK, "ticker", "row.*"), first=[RUN_RANK])


def promoted_by_landed_runs(
    bronze: DataFrame | None, added: DataFrame, landed: DataFrame, silver: DataFrame | None
) -> DataFrame:
    """``run_id`` and the silver rows that each landed run promotes.

    ``added`` holds the landed rows that the runs' merges put into ``bronze``.  A run looks at the tickers
    among its landed rows, whether their rows were added or not.
    """
    order = run_order(landed)
    rows = with_run_rank(added, order).select(*BRONZE_COLUMNS, RUN_RANK)
    if bronze is not None:
        rows = rows.unionByName(bronze.withColumn(RUN_RANK, F.lit(0)))
    asked = with_run_rank(landed.select("run_id", "ticker").distinct(), order).drop("run_id")
    promoted = rows_to_insert_by_run(newest_after_runs(rows, asked), silver, RUN_RANK)
    return promoted.join(with_run_rank(landed.select("run_id").distinct(), order), RUN_RANK).select("run_id", *SILVER_COLUMNS)


def silver_rows_by_landed_run(spark: SparkSession, root: str) -> DataFrame:
    """The rows that each landed run promotes into the silver history, without those given."""
    session.prepare(spark)
    bronze = read_if_present(spark, root, "short_volume_bronze")
    landed = read_input(spark, root, "short_volume_landed")
    added = rows_to_insert_by_run(with_run_rank(landed, run_order(landed)), bronze, RUN_RANK).drop(RUN_RANK)
    return promoted_by_landed_runs(bronze, added, landed, read_if_present(spark, root, "short_volume_silver"))


def silver_bronze_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows that no bronze row of their ticker and day equals in all 13 figures.

    Bronze is reduced to a count per ticker, day and set of figures before it is joined, so a ticker with a long history
    or a row repeated many times arrives as few rows.
    """
    session.prepare(spark)
    bronze = with_parsed_date(read_input(spark, root, "short_volume_bronze")).filter(
        F.col("ticker").isNotNull() & F.col(PARSED).isNotNull()
    )
    silver = read_input(spark, root, "short_volume_silver").filter(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    versions = bronze.drop("date").withColumnRenamed(PARSED, "date").select("ticker", "date", *FIGURE_COLUMNS)
    same = [silver[c].eqNullSafe(versions[c]) for c in ("ticker", "date", *FIGURE_COLUMNS)]
    all_same = same[0]
    for condition in same[1:]:
        all_same &= condition
    unbacked = silver.join(versions.distinct(), all_same, "left_anti")
    days = versions.groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("bronze_rows"))
    return unbacked.join(days, ["ticker", "date"], "left").select(
        "ticker",
        "date",
        F.when(F.col("bronze_rows").isNull(), "missing").otherwise("restated").alias("issue"),
        F.coalesce("bronze_rows", F.lit(0)).cast("bigint").alias("bronze_rows"),
        "short_volume",
        "total_volume",
        "short_volume_ratio",
    )


_SAME_FIGURES = " AND ".join(f"b.{c} IS NOT DISTINCT FROM s.{c}" for c in FIGURE_COLUMNS)

SILVER_BRONZE_MISMATCHES_SQL = f"""
WITH b AS (SELECT * EXCLUDE (date), {PARSED_DATE} AS date FROM short_volume_bronze),
s AS (SELECT *, (SELECT count(*) FROM b WHERE b.ticker = s.ticker AND b.date = s.date) AS bronze_rows
      FROM short_volume_silver s WHERE ticker IS NOT NULL AND date IS NOT NULL)
SELECT ticker, date, CASE WHEN bronze_rows = 0 THEN 'missing' ELSE 'restated' END AS issue, bronze_rows,
       short_volume, total_volume, short_volume_ratio
FROM s WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.ticker = s.ticker AND b.date = s.date AND {_SAME_FIGURES})
"""
