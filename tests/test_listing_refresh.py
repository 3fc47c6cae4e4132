"""The listing's refresh and history over made-up responses, against the rules applied in plain Python."""

import json
from datetime import datetime, timedelta

import pytest

from strata.plans.listing_refresh import refresh_tickers_from_api, ticker_listing_history
from strata.schemas import API_RESPONSES, TICKER_LISTING
from strata.sources.tables import read_files

START = datetime(2026, 7, 1)


def entry(ticker, name, **more):
    return {"ticker": ticker, "name": name, "active": True, **more}


# Made up for the test: (run, chain, page, status, records, next page); nested, odd and clashing keys, numbers for text.
PAGES = [
    (4, "a", 1, 200, [entry("A", "one"), entry("B", "b", address={"city": "X"})], "a2"),
    (4, "a", 2, 200, [entry("A", "one", last_updated_utc="2026-01-01T00:00:00Z")], None),
    (4, "b", 1, 200, [entry("C", "c", **{"it's": 1, "Ticker": 2})], ""),
    (2, "a", 1, 200, [entry("D", "cut off")], "a2"),
    (2, "a", 2, 500, None, None),
    (3, "a", 1, 429, None, None),
    (3, "a", 1, 200, [entry("A", "two"), entry(None, "nobody"), entry("C", "c", market=5)], None),
    (5, "a", 1, 200, [], None),
    (6, "a", 1, 200, [entry("E", "e")], "a9"),
]


@pytest.fixture
def root(spark, tmp_path):
    rows = []
    for i, (run, chain, page, status, records, following) in enumerate(PAGES):
        body = None if records is None else json.dumps({"results": records, "next_url": following})
        rows.append((i, run, "tickers", chain, page, f"{chain}{page}", status, START + timedelta(minutes=i), body))
    spark.createDataFrame(rows, API_RESPONSES).write.parquet(f"{tmp_path}/api_responses.parquet")
    given = [tuple({"ticker": t, "name": n, "active": True}.get(c) for c in TICKER_LISTING.fieldNames()) for t, n in [("A", "one"), ("Z", "z"), (None, "x")]]
    spark.createDataFrame(given, TICKER_LISTING).write.parquet(f"{tmp_path}/ticker_listing.parquet")
    return str(tmp_path)


def test_last_whole_run_replaces_the_listing(spark, root, tmp_path):
    out = f"{tmp_path}/out"
    for _ in range(2):
        silver = refresh_tickers_from_api(spark, root, out)
        assert sorted((r.ticker or "", r.name, r.market, r.composite_figi) for r in silver.collect()) == [
            ("", "nobody", None, "UNKNOWN"), ("A", "two", None, "UNKNOWN"), ("C", "c", None, "UNKNOWN")
        ]
    assert sorted(r.run_id for r in read_files(spark, f"{out}/incomplete_runs").collect()) == [2, 6]
    only_early = spark.read.parquet(f"{root}/api_responses.parquet").where("run_id IN (2, 4)")
    only_early.write.parquet(f"{tmp_path}/early/api_responses.parquet")
    spark.read.parquet(f"{root}/ticker_listing.parquet").write.parquet(f"{tmp_path}/early/ticker_listing.parquet")
    assert refresh_tickers_from_api(spark, f"{tmp_path}/early", out).count() == 4
    bronze = read_files(spark, f"{out}/bronze_tickers")
    assert {"address.city", "it's", "Ticker_2", *TICKER_LISTING.fieldNames()} == set(bronze.columns)


def test_versions_last_while_states_agree(spark, root):
    at = {run: min(START + timedelta(minutes=i) for i, page in enumerate(PAGES) if page[0] == run) for run in (3, 4)}
    got = sorted((r.ticker, r.version, r.valid_from, r.valid_to, r.name) for r in ticker_listing_history(spark, root).collect())
    assert got == [
        ("A", 1, None, at[3], "one"),
        ("A", 2, at[3], None, "two"),
        ("B", 1, at[4], at[3], "b"),
        ("C", 1, at[4], None, "c"),
        ("Z", 1, None, at[4], "z"),
    ]
