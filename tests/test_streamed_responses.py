"""The response stream keeps every readable record and quarantines every broken response."""

from datetime import datetime

from strata.schemas import API_RESPONSES
from strata.session import fresh_work_dir
from strata.streaming.responses import decode_responses_stream

PAGE = '{"results": [{"ticker": "A", "date": "2026-07-01", "short_volume": 1}]}'


def test_broken_responses_of_every_endpoint_are_quarantined(spark):
    # Made up for the test: (endpoint, status, body).
    answers = [
        ("short_volume", 200, PAGE),
        ("short_volume", 429, '{"error": "too many requests"}'),
        ("short_volume", 500, None),
        ("short_volume", 200, '{"results": ['),
        ("short_volume", None, PAGE),
        ("tickers", 200, PAGE),
        ("tickers", 503, '{"error": "unavailable"}'),
        ("tickers", 200, None),
    ]
    rows = []
    for i, (endpoint, status, body) in enumerate(answers):
        known = {"response_id": i, "run_id": 1, "endpoint": endpoint, "page_no": 1, "status": status, "body": body, "fetched_at": datetime(2026, 7, 1, 0, i)}
        rows.append(tuple(known.get(name) for name in API_RESPONSES.fieldNames()))
    folder = fresh_work_dir(spark, "landing")
    spark.createDataFrame(rows, API_RESPONSES).write.parquet(folder)
    records, quarantine = decode_responses_stream(spark, folder, fresh_work_dir(spark, "stream"))
    assert [r.response_id for r in spark.read.parquet(records).collect()] == [0]
    assert sorted(r.response_id for r in spark.read.parquet(quarantine).collect()) == [1, 2, 3, 4, 6, 7]
