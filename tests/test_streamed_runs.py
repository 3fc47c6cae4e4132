"""Streamed tables: the same rows however runs are spread over files, and wherever a stream was stopped."""

import glob
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from strata.plans import loads, silver_history
from strata.schemas import API_RESPONSES, BRONZE_COLUMNS, SHORT_VOLUME_BRONZE, SHORT_VOLUME_LANDED, SHORT_VOLUME_SILVER
from strata.session import fresh_work_dir
from strata.sources.tables import read_input
from strata.streaming import backfill, landed, responses
from strata.streaming.tables import StreamedTables
from tests.conftest import data_root
from tests.oracle import assert_matches, normalise


def landed_rows(spark, rows):
    """Rows of (run, minute, ticker, date, short volume); other figures are null."""
    full = []
    for run, minute, ticker, date, short in rows:
        known = {"run_id": run, "page_no": 1, "fetched_at": datetime(2026, 7, run, 0, minute), "ticker": ticker, "date": date, "short_volume": short}
        full.append(tuple(known.get(name) for name in SHORT_VOLUME_LANDED.fieldNames()))
    return spark.createDataFrame(full, SHORT_VOLUME_LANDED)


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_run_in_several_files(spark, files_per_batch):
    files = [
        [(1, 0, "A", "2026-07-01", 1)],
        [(1, 1, "A", "2026-07-01", 2), (1, 1, "B", "2026-07-01", 3)],
        [(2, 0, "A", "2026-07-01", 4), (2, 0, "C", "2026-07-01", 5), (2, 0, None, "2026-07-01", 6)],
    ]
    folder = fresh_work_dir(spark, "landing")
    for i, rows in enumerate(files):
        landed_rows(spark, rows).coalesce(1).write.parquet(f"{folder}/part-{i}")
    bronze = spark.createDataFrame([], SHORT_VOLUME_BRONZE).select(*BRONZE_COLUMNS)
    rows = landed.insert_new_stream(spark, folder, bronze, fresh_work_dir(spark, "stream"), files_per_batch).collect()
    assert sorted(r.short_volume for r in rows) == [1, 2, 3, 5, 6]


def test_run_in_parts_that_come_after_a_later_run(spark):
    folder, out = fresh_work_dir(spark, "landing"), fresh_work_dir(spark, "stream")
    bronze = spark.createDataFrame([], SHORT_VOLUME_BRONZE)
    parts = [[(1, 0, "A", "2026-07-01", 1)], [(2, 0, "A", "2026-07-01", 2), (2, 0, "B", "2026-07-01", 3)], [(1, 1, "A", "2026-07-01", 4), (1, 1, "B", "2026-07-01", 5)]]
    for i, rows in enumerate(parts):
        landed_rows(spark, rows).write.parquet(f"{folder}/part-{i}")
        added = landed.insert_new_stream(spark, folder, bronze, out)
    assert sorted(r.short_volume for r in added.collect()) == [1, 3, 4]


# Made up for the test: restated, late, repeated and incomplete rows.
def made_up_runs(spark, runs=4):
    rng = random.Random(9)
    rows = []
    for run in range(1, runs + 1):
        for minute in range(12):
            date = rng.choice(["2026-07-01", "2026-07-02", "2026-06-30", "bad", None])
            rows.append((run, minute, rng.choice(["A", "B", "C", None]), date, rng.choice([None, 1, 2, 3])))
    return landed_rows(spark, rows)


def made_up_responses(spark):
    page = '{"results": [{"ticker": "A", "date": "2026-07-01", "short_volume": 1}, {}]}'
    rows = []
    for i in range(24):
        status, body = [(200, page), (429, None), (500, None), (200, "{"), (200, "[]"), (200, page)][i % 6]
        known = {"response_id": i, "run_id": 1 + i // 6, "endpoint": ["short_volume", "tickers"][i % 2], "page_no": 1, "status": status, "body": body}
        rows.append(tuple((known | {"fetched_at": datetime(2026, 7, 1) + timedelta(minutes=i)}).get(name) for name in API_RESPONSES.fieldNames()))
    return spark.createDataFrame(rows, API_RESPONSES)


def _streams(spark):
    bronze = landed_rows(spark, [(1, 0, "A", "2026-06-30", 8), (1, 0, "D", "2026-06-30", 9)]).select(*BRONZE_COLUMNS)
    silver = spark.createDataFrame([], SHORT_VOLUME_SILVER)
    return {
        "insert_new": lambda folder, out: landed.insert_new_stream(spark, folder, bronze, out),
        "latest_snapshot": lambda folder, out: landed.latest_snapshot_stream(spark, folder, bronze, silver, out),
        "daily_totals": lambda folder, out: landed.daily_totals_stream(spark, folder, out),
        "corrected_history": lambda folder, out: landed.corrected_history_stream(spark, folder, bronze, out),
        "run_metrics": lambda folder, out: responses.run_metrics_stream(spark, folder, out),
        "decode_responses": lambda folder, out: spark.read.parquet(responses.decode_responses_stream(spark, folder, out)[0]),
    }


@pytest.mark.parametrize("name", ["insert_new", "latest_snapshot", "daily_totals", "corrected_history", "run_metrics", "decode_responses"])
def test_stopped_restarted_and_replayed_stream_leaves_the_same_table(spark, monkeypatch, name):
    stream = _streams(spark)[name]
    rows = made_up_responses(spark) if name in ("run_metrics", "decode_responses") else made_up_runs(spark)
    whole, parts = fresh_work_dir(spark, "landing"), fresh_work_dir(spark, "landing")
    backfill.land_runs(rows, whole)
    want = normalise(tuple(r) for r in stream(whole, fresh_work_dir(spark, "stream")).collect())
    out = fresh_work_dir(spark, "stream")
    backfill.land_runs(rows.where("run_id = 1"), f"{parts}/first")
    stream(parts, out)
    backfill.land_runs(rows.where("run_id IN (2, 3)"), f"{parts}/second")
    if name != "decode_responses":
        # The stream stops after it has written its tables, before it enters the step.
        with monkeypatch.context() as broken:
            broken.setattr(StreamedTables, "_enter", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                stream(parts, out)
    backfill.land_runs(rows.where("run_id = 4"), f"{parts}/third")
    for _ in range(2):
        got = normalise(tuple(r) for r in stream(parts, out).collect())
        assert got == want and want


def test_plans_hold_no_python(spark, capsys):
    folder = fresh_work_dir(spark, "landing")
    backfill.land_runs(made_up_runs(spark), folder)
    for name in ("insert_new", "latest_snapshot", "daily_totals", "corrected_history"):
        _streams(spark)[name](folder, fresh_work_dir(spark, "stream")).explain()
        assert "Python" not in capsys.readouterr().out and "Pandas" not in capsys.readouterr().out


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_streamed_tables_match_reference_sql(spark, sf):
    root = data_root(sf)
    for name in ("daily_totals", "corrected_history", "run_metrics"):
        assert_matches(getattr(backfill, name)(spark, root), root, getattr(backfill, f"{name.upper()}_SQL"))
    assert_matches(backfill.insert_new_short_volume(spark, root), root, loads.MERGE_LANDED_INTO_BRONZE_SQL)
    promoted = silver_history.silver_rows_by_landed_run(spark, root).drop("run_id")
    want = read_input(spark, root, "short_volume_silver").unionByName(promoted)
    got = backfill.latest_snapshot_silver(spark, root)
    assert normalise(tuple(r) for r in got.collect()) == normalise(tuple(r) for r in want.collect())


def test_a_large_run_is_written_by_many_tasks(spark):
    rows = spark.range(0, 400_000, 1, 4).selectExpr("id", "id % 2 AS run_id", "uuid() AS text")
    folder, size = fresh_work_dir(spark, "landing"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "1m")
    try:
        backfill.land_runs(rows, folder)
    finally:
        spark.conf.unset(size)
    for run in (0, 1):
        part = f"{folder}/run={run}"
        assert len(glob.glob(f"{part.removeprefix('file:')}/*.parquet")) > 1
        assert spark.read.parquet(part).agg(F.count("*"), F.min("run_id"), F.max("run_id")).first()[:] == (200_000, run, run)
