"""A ticker's own deviation decides which of its days are flagged."""

from strata.plans.market_reports import short_ratio_anomaly_flags
from strata.schemas import SHORT_VOLUME_BRONZE
from strata.session import fresh_work_dir


def test_small_deviation_is_used_as_it_is(spark):
    # Made up for the test: A moves by 0.1 and has one day 2 points off; B never moves but for 2 points once.
    ratios = {"A": [39.9, 40.0, 40.1] * 6 + [42.0], "B": [40.0] * 18 + [42.0]}
    rows = []
    for ticker, values in ratios.items():
        for i, ratio in enumerate(values):
            known = {"ticker": ticker, "date": f"2026-07-{i + 1:02d}", "short_volume_ratio": ratio}
            rows.append(tuple(known.get(name) for name in SHORT_VOLUME_BRONZE.fieldNames()))
    root = fresh_work_dir(spark, "bronze")
    spark.createDataFrame(rows, SHORT_VOLUME_BRONZE).write.parquet(f"{root}/short_volume_bronze.parquet")
    flagged = short_ratio_anomaly_flags(spark, root).where("is_anomaly").collect()
    assert [(r.ticker, r.date.day) for r in flagged] == [("A", 19)]
