"""Columns whose names the operators use themselves, and numbers as long as a text."""

import time

import corpus_pipeline
from strata.llm import pii, toxicity


def test_clashing_columns_are_ignored_or_kept(spark):
    # Made up for the test: one marked word makes a text toxic.
    rows = [(i, "some words" + (" vile" if i % 4 == 0 else f" more{i % 3}"), int(i % 4 == 0), "z", 5) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, label string, row_number int")
    model = toxicity.learn_toxicity(docs, docs.select("doc_id", "toxic"))
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == 150
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        left = stage(spark, docs, "")
        assert left.columns == docs.columns
        assert {r.row_number for r in left.collect()} == {5} and left.count() >= 1


def test_a_million_digits_are_searched_once(spark):
    text = "1" * 1_000_000 + " 10.1.2.3 1.2.3.4.5.6.7.8"
    start = time.perf_counter()
    (found,) = pii.find_pii(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).collect()
    assert time.perf_counter() - start < 60
    assert [text[s.start : s.end] for s in found.spans if s.kind == "ip"] == ["10.1.2.3", "1.2.3.4", "5.6.7.8"]
