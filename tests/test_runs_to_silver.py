"""Set-based loads over many runs against the same loads done run by run, in plain Python."""

import json
from datetime import datetime, timedelta

import pytest
from strata.plans.short_volume import latest_short_volume
from strata.plans.silver_history import promoted_by_landed_runs, silver_rows_by_landed_run
from strata.schemas import (
    API_RESPONSES,
    BRONZE_COLUMNS,
    SHORT_VOLUME_BRONZE,
    SHORT_VOLUME_LANDED,
    SHORT_VOLUME_SILVER,
    TICKER_LISTING,
)

START = datetime(2026, 7, 1)


def bronze_row(ticker, date, short):
    known = {"ticker": ticker, "date": date, "short_volume": short}
    return tuple(known.get(c) for c in BRONZE_COLUMNS)


def insert_new(table, batch, key):
    """The rows of a batch whose key the table lacks; keys with a null are new."""
    held = {key(row) for row in table}
    return [row for row in batch if None in key(row) or key(row) not in held]


def bronze_key(row):
    return row[BRONZE_COLUMNS.index("ticker")], row[BRONZE_COLUMNS.index("date")]


def newest(spark, rows):
    return [tuple(r) for r in latest_short_volume(spark.createDataFrame(rows, SHORT_VOLUME_BRONZE)).collect()]


def put(spark, root, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")


BRONZE = [bronze_row("A", "2026-06-01", 1), bronze_row("B", "bad", 2), bronze_row(None, "2026-06-01", 3)]
RUNS = {
    5: [("A", "2026-06-03", 4), ("A", "2026-06-03", 3), ("B", None, 5)],
    2: [("A", "2026-06-02", 6), ("C", "2026-06-01", 7), (None, "2026-06-05", 8), ("A", "2026-06-01", 9)],
    3: [("C", "2026-06-01", 10), ("B", "2026-06-01", 11)],
}


def everything(rows):
    return sorted(rows, key=repr)


def test_promotions_of_landed_runs(spark, tmp_path):
    bronze, silver, want = list(BRONZE), [], []
    landed = []
    for i, (run, rows) in enumerate(RUNS.items()):
        batch = [bronze_row(*row) for row in rows]
        landed += [(run, 1, START + timedelta(days=i), *row) for row in batch]
        bronze += insert_new(bronze, batch, bronze_key)
        tickers = {row[0] for row in rows}
        chosen = [row for row in newest(spark, bronze) if row[0] in tickers]
        promoted = insert_new(silver, chosen, lambda row: row[:2])
        silver += promoted
        want += [(run, *row) for row in promoted]
    put(
        spark,
        tmp_path,
        short_volume_bronze=(BRONZE, SHORT_VOLUME_BRONZE),
        short_volume_landed=(landed, SHORT_VOLUME_LANDED),
        short_volume_silver=([], SHORT_VOLUME_SILVER),
    )
    got = silver_rows_by_landed_run(spark, str(tmp_path)).collect()
    assert everything(tuple(r) for r in got) == everything(want)
    frame = spark.createDataFrame(landed, SHORT_VOLUME_LANDED)
    assert promoted_by_landed_runs(None, frame, frame, None).count() > 0


def response(number, run, page, url, records, next_url=None, status=200, endpoint="short_volume"):
    body = json.dumps({"results": records, "next_url": next_url})
    return (number, run, endpoint, "s", page, url, status, START + timedelta(minutes=number), body)


@pytest.fixture
def api_root(spark, tmp_path):
    """One page per record; the second run's third page fails."""
    responses, number = [], 0
    for run, rows in RUNS.items():
        for page, (ticker, date, short) in enumerate(rows, 1):
            number += 1
            record = {"ticker": ticker, "date": date, "short_volume": short}
            status = 500 if (run, page) == (2, 3) else 200
            responses.append(response(number, run, page, f"u{page}", [record], f"u{page + 1}", status))
    listing = [{"ticker": "A", "address": {"city": "X"}, "tags": ["t"]}, {"ticker": "N", "active": True}]
    responses.append(response(90, 9, 1, "t1", listing, endpoint="tickers"))
    put(
        spark,
        tmp_path,
        api_responses=(responses, API_RESPONSES),
        short_volume_bronze=(BRONZE, SHORT_VOLUME_BRONZE),
        ticker_listing=([("A", *[None] * 11), ("Z", *[None] * 11)], TICKER_LISTING),
    )
    return str(tmp_path)


def read_records(max_pages):
    """What each run's walk reads."""
    return {run: [bronze_row(*row) for row in (rows[:2] if run == 2 else rows)][:max_pages] for run, rows in RUNS.items()}
