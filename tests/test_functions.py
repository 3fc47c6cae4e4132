"""Strict date and time parsing, JSON field typing."""

import datetime as dt

from pyspark.sql import functions as F

from strata import session
from strata.functions import json_fields as J
from strata.functions.dates import parse_strict_date, parse_utc_timestamp
from strata.plans import tickers
from strata.sources.tables import read_files


def test_strict_date(spark):
    texts = ["2026-04-01", "20260401", " 2026-04-01 ", "2025-02-30", "N/A", "", "2026-04-01T00:00:00Z",
             "2026-04-01 (revised)", "2026-04-01\n", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_strict_date("t")).collect()]
    assert got == [dt.date(2026, 4, 1)] + [None] * 9


def test_utc_timestamp(spark):
    texts = ["2026-01-02T03:04:05Z", "2026-01-02T03:04:05.5-05:00", "2026-01-02 03:04:05",
             "2026-01-02T03:04:05", "n/a", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.date_format(parse_utc_timestamp("t"), "yyyy-MM-dd HH:mm:ss.S")).collect()]
    assert got == ["2026-01-02 03:04:05.0", "2026-01-02 08:04:05.5", "2026-01-02 03:04:05.0", None, None, None, None]


def test_json_integer_and_number_typing(spark):
    body = '{"a": 12, "b": 12.0, "c": "12", "d": 12.5, "e": "x", "f": true, "g": null, "h": "-3", "i": 1e3}'
    df = spark.createDataFrame([(body,)], "body string").select(J.parse_body("body").alias("v"))
    cols = "abcdefghi"
    ints = df.select(*[J.json_integer(J.member(F.col("v"), c)).alias(c) for c in cols]).first()
    assert [ints[c] for c in cols] == [12, 12, 12, None, None, None, None, -3, 1000]
    nums = df.select(*[J.json_number(J.member(F.col("v"), c)).alias(c) for c in cols]).first()
    assert [nums[c] for c in cols] == [12.0, 12.0, None, 12.5, None, None, None, None, 1000.0]


def test_json_bodies_are_one_whole_value(spark):
    session.prepare(spark)
    kinds = {
        '{"results": []} trailing': "malformed",
        '{"a": 1, "a": 2}': "object",
        '{"a": 1}}': "malformed",
        "1, 2": "malformed",
        "": "malformed",
        " null ": "scalar",
        "[1]": "array",
    }
    bodies = spark.createDataFrame([(text,) for text in kinds], "body string")
    got = bodies.select("body", J.body_kind(F.col("body"), J.parse_body("body"))).collect()
    assert dict(map(tuple, got)) == kinds


def test_large_json_integers_are_integers(spark):
    numbers = {"12": "BIGINT", "12.0": "DECIMAL", "12345678901234567890": "BIGINT", "1e3": "DOUBLE"}
    texts = spark.createDataFrame([(text,) for text in numbers], "body string")
    got = texts.select("body", J.json_type(J.parse_body("body"))).collect()
    assert dict(map(tuple, got)) == numbers


def test_silver_listing_is_written_with_codes(spark, odd, tmp_path):
    silver = tickers.clean_tickers_silver(spark, odd, str(tmp_path))
    written = read_files(spark, f"{tmp_path}/tickers")
    values = {(r.column_name, r.value): r.code for r in read_files(spark, f"{tmp_path}/category_dictionary").collect()}
    assert written.count() == silver.count()
    for row in written.collect():
        assert row.market_code == values.get(("market", row.market), -1)
        assert row.type_code == values.get(("type", row.type), -1)
    assert read_files(spark, f"{tmp_path}/null_counts").count() == 23
