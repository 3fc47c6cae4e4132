"""Filled sequences: every token once, only long documents cut, and close to the fewest sequences possible."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import best_fit


@pytest.mark.parametrize("pieces", [0, 1, 40, 3000, 300_000])
def test_plans_hold_every_length_in_few_sequences(pieces):
    random = np.random.default_rng(pieces)
    counts = np.bincount(np.minimum(random.lognormal(3, 1, pieces).astype(int) + 1, 256), minlength=257)
    plan = best_fit.plan_sequences(counts)
    held = np.zeros_like(counts)
    for config, uses in plan.items():
        assert sum(config) <= 256 and uses > 0
        for length in config:
            held[length] += uses
    assert np.array_equal(held, counts)
    amounts, bound = best_fit.solve(counts)
    assert sum(plan.values()) <= 1.002 * bound + 3
    assert all(sum(config) <= 256 for config in amounts)


def test_the_program_beats_filling_from_the_longest_down():
    # Two of 6, two of 5 or one of each kind with 7: only mixed company fills 18 tokens without a gap.
    counts = np.zeros(19, np.int64)
    counts[[5, 6, 7]] = 600
    assert sum(best_fit.plan_sequences(counts).values()) == 600
    assert sum(best_fit.fit_best(counts).values()) > 600


def test_bound_holds_where_halves_do_not_fit():
    counts = np.zeros(11, np.int64)
    counts[6] = 50
    amounts, bound = best_fit.solve(counts)
    assert bound == pytest.approx(50) and sum(best_fit.plan_sequences(counts).values()) == 50


def test_documents_fill_sequences(spark):
    # Made up for the test: missing, empty, repeated and long texts; a column with a name of the result's.
    texts = [None, "", *["the cat"] * 30, *(" ".join(["word"] * n) for n in range(1, 90)), "of the " * 400]
    docs = spark.createDataFrame([(i % 100, t, 5) for i, t in enumerate(texts)], "doc_id bigint, text string, length int")
    rows = best_fit.fill_sequences(docs.repartition(3), capacity=100).collect()
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    filled = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id] and r.length * 4 == len(r.token_ids)
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 100
    assert len(filled) <= sum(filled.values()) / 100 + 3
    want = Counter()
    for i, text in enumerate(texts):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        want.update((i % 100, p, s, tuple(ids[s : s + 100])) for p, s in enumerate(range(0, len(ids), 100)))
    assert Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.token_ids, "<u4").tolist())) for r in rows) == want
    assert best_fit.fill_sequences(docs.limit(0)).count() == 0
