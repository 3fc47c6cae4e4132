"""Physical plan shapes the jobs rely on at scale."""

from strata.operators.merge import rows_to_insert
from strata.plans import market_reports, short_volume
from strata.schemas import BRONZE_COLUMNS
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_row_per_ticker_limits_before_the_shuffle(spark):
    plan = _plan(short_volume.latest_short_volume_per_ticker(spark, data_root("sf0.01")))
    assert plan.count("Exchange") == 1
    below = plan.split("Exchange", 1)[1]
    assert "WindowGroupLimit" in below
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_anti_join_reads_only_target_keys(spark):
    root = data_root("sf0.01")
    landed = spark.read.parquet(f"{root}/short_volume_landed.parquet").select(*BRONZE_COLUMNS)
    bronze = spark.read.parquet(f"{root}/short_volume_bronze.parquet")
    plan = _plan(rows_to_insert(landed, bronze))
    scans = [line for line in plan.splitlines() if "short_volume_bronze" in line and "ReadSchema" in line]
    assert scans and all("ReadSchema: struct<date:string,ticker:string>" in s for s in scans)


def test_reports_stay_in_the_jvm(spark):
    for job in (market_reports.daily_market_short_totals, market_reports.rolling_short_ratio_20d):
        plan = _plan(job(spark, data_root("sf0.01")))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
