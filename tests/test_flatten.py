"""Flat tables from JSON records with any keys."""

import json

import pytest
from pyspark.sql import functions as F

from strata.operators.flatten import column_names, flatten_records
from strata.session import fresh_work_dir


def flattened(spark, *records):
    rows = spark.createDataFrame([(json.dumps(r),) for r in records], "text string")
    return flatten_records(rows.select(F.parse_json("text").alias("record")), "record")


# Made up for the test: keys with quotes, dots, blanks and backticks, keys that differ in case alone, and a dotted key beside a nested one.
@pytest.mark.parametrize(
    "record,want",
    [
        ({"it's": 1, 'say "a"': 2, "b`c": 3, "$['x']": 4}, {"it's": 1, 'say "a"': 2, "b`c": 3, "$['x']": 4}),
        ({"Name": "a", "name": "b", "NAME": "c"}, {"NAME": "c", "Name_2": "a", "name_3": "b"}),
        ({"a.b": 1, "a": {"b": 2, "c": {"d e": True}}}, {"a.b": 1, "a.b_2": 2, "a.c.d e": True}),
        ({"a": {"B": 1, "b": 2}, "a.b_2": 3}, {"a.B": 1, "a.b_3": 2, "a.b_2": 3}),
        ({"": 1, "n": None, "o": {}, "l": [1, 2]}, {"_": 1, "n": None, "l": [1, 2]}),
        ({"l": [{"it's": [1]}], "m": [{"x": 1, "X": 2}]}, {"l": [{"it's": [1]}], "m": '[{"X":2,"x":1}]'}),
    ],
)
def test_any_keys_make_a_table_that_can_be_stored(spark, record, want):
    path = fresh_work_dir(spark, "flat")
    flattened(spark, record, {}).coalesce(1).write.parquet(path)
    rows = [r.asDict(recursive=True) for r in spark.read.parquet(path).collect()]
    assert sorted(rows, key=lambda r: all(v is None for v in r.values()))[0] == want
    assert len(rows) == 2


def test_values_of_several_types_become_text(spark):
    rows = flattened(spark, {"a": 1, "b": {"c": 1}}, {"a": "x", "b": 5}, {"a": None}).collect()
    assert [r.a for r in rows] == ["1", "x", None]
    assert [r.b for r in rows] == ['{"c":1}', "5", None]


def test_names_never_clash():
    paths = [("a", "b"), ("a.b",), ("A.B",), ("a.b_2",), ("A", "b"), ("",), ("_",)]
    names = column_names(paths)
    assert len({n.lower() for n in names.values()}) == len(paths)
    assert (names["A.B",], names["a.b_2",]) == ("A.B", "a.b_2")
