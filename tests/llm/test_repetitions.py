"""Periodic runs against a search of every period, word by word."""

import hashlib
import random

import numpy as np
import pytest

from strata.llm import repetitions


def all_runs(words, least):
    """``start, end, smallest period`` of every run, by comparing each word with the one a period later."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(2 * period, least):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((start, end, period) for (start, end), period in found.items())


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_match_a_search_of_every_period(least):
    rng = random.Random(least)
    for _ in range(300):
        texts = []
        for _ in range(rng.randint(1, 4)):
            words = [rng.randrange(rng.choice([1, 2, 3, 8])) for _ in range(rng.choice([0, 1, 5, 30, 90]))]
            if words and rng.random() < 0.5:
                start, period = rng.randrange(len(words)), rng.randint(1, 12)
                words[start:] = [words[start + (i - start) % period] for i in range(start, len(words))]
            texts.append(words)
        want, before = [], 0
        for words in texts:
            want += [(start + before, end + before, period) for start, end, period in all_runs(words, least)]
            before += len(words)
        text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        got = repetitions.find_runs(np.array(sum(texts, []), np.int64), text, least)
        assert [tuple(r) for r in got.T.tolist()] == sorted(want, key=lambda r: (r[0], r[2]))


def test_one_word_a_million_times_is_one_run():
    words = np.zeros(1_000_000, np.int64)
    assert repetitions.find_runs(words, words).tolist() == [[0], [1_000_000], [1]]


def test_repeats_are_removed_from_texts(spark):
    # Made up for the test: repeated phrases, odd white space, missing, empty and repeated rows, columns of clashing names.
    phrase = "a\u00a0b c\td "
    texts = [None, "", " \n", "one two", "x " + phrase * 5 + "a\u00a0b y", "na " * 12, "na " * 11, "na " * 12]
    rows = [(i % 7, t, 0, "z") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int, collapsed string")
    found = repetitions.find_repetitions(docs.coalesce(1)).collect()
    assert [r.collapsed for r in found] == ["", "", "", "one two", "x a\u00a0b c d y", "na", ("na " * 11).strip(), "na"]
    assert [[tuple(run) for run in r.runs] for r in found] == [[], [], [], [], [(1, 16, 3)], [(0, 12, 1)], [], [(0, 12, 1)]]
    digests = repetitions.repetition_digests(docs).collect()
    by_id = {r.doc_id: r for r in digests}
    assert by_id[4][1:6] == (1, 1, 16, 3, 5333)
    assert by_id[4].runs_sha256 == hashlib.sha256(b"1,16,3\n").hexdigest()
    assert by_id[3][1:7] == (0, None, None, None, None, hashlib.sha256(b"").hexdigest())
    assert repetitions.find_repetitions(docs.limit(0)).count() == 0
