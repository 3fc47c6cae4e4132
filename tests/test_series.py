"""Per-ticker series against a direct computation on rows made up for the test."""

import datetime as dt

import pytest

from strata.plans import market_reports
from strata.schemas import INPUT_SCHEMAS

START = dt.date(2024, 1, 1)


@pytest.fixture
def history(spark, tmp_path):
    """Two tickers with gaps, missing ratios and rows without a usable key; returns the folder and the usable rows."""
    series = {
        "LONG": [(START + dt.timedelta(days=i + i // 5 * 2), None if i % 7 == 3 else float(i * i % 50)) for i in range(70)],
        "ONE": [(START, 5.0)],
    }
    keyed = [(ticker, day.isoformat(), ratio) for ticker, days in series.items() for day, ratio in days]
    names = INPUT_SCHEMAS["short_volume_bronze"].names
    rows = [dict(zip(("ticker", "date", "short_volume_ratio"), row, strict=True)) for row in [*keyed, (None, "2024-01-02", 1.0), ("LONG", "N/A", 99.0)]]
    bronze = spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], INPUT_SCHEMAS["short_volume_bronze"])
    bronze.repartition(4).write.parquet(f"{tmp_path}/short_volume_bronze.parquet")
    return str(tmp_path), series


def test_rolling_mean_over_the_last_reported_days(spark, history):
    root, series = history
    got = {(r.ticker, r.date): (r.rolling_mean, r.window_rows) for r in market_reports.rolling_short_ratio_20d(spark, root).collect()}
    assert len(got) == sum(map(len, series.values()))
    for ticker, days in series.items():
        for i, (day, _) in enumerate(days):
            frame = days[max(0, i - 19) : i + 1]
            known = [ratio for _, ratio in frame if ratio is not None]
            assert got[ticker, day] == (pytest.approx(sum(known) / len(known)), len(frame))


def test_change_from_the_previous_reported_day(spark, history):
    root, series = history
    got = {(r.ticker, r.date): (r.prev_date, r.prev_ratio, r.change) for r in market_reports.short_ratio_day_over_day(spark, root).collect()}
    assert len(got) == sum(map(len, series.values()))
    for ticker, days in series.items():
        for (before, old), (day, new) in zip([(None, None), *days], days, strict=False):
            assert got[ticker, day] == (before, old, None if old is None or new is None else new - old)
