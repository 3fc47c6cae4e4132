"""Hard negatives against a comparison of every anchor with every row."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import hard_negatives


def compared(rows, anchors, positives=5, negatives=10):
    """The mined rows by plain Python over ``(id, label, components)``."""
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    out = []
    for place, (anchor, label, vector) in enumerate(rows):
        if not anchors(anchor):
            continue
        scored = [(-sum(map(int.__mul__, vector, v)), i, other) for at, (i, other, v) in enumerate(rows) if at != place and len(v) == len(vector)]
        scored.sort()
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and -30 * score <= -100 * s[0] <= -90 * score][:negatives]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("slab_rows", [16384, 150])
def test_all_hard_negatives_are_found(spark, monkeypatch, slab_rows):
    monkeypatch.setattr(hard_negatives, "SLAB_ROWS", slab_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    random = np.random.default_rng(3)
    centres = random.standard_normal((6, 8))
    rows = [(i, int(i % 3), (centres[i % 6] + random.standard_normal(8)).tolist()) for i in range(700)]
    # A third of the rows are copies of one vector; some have another length.
    rows += [(700 + i, i % 2, rows[0][2]) for i in range(350)]
    rows += [(1100 + i, i % 2, [1.0, float(i)]) for i in range(30)]
    odd = [(2000, None, rows[0][2]), (2010, 1, None), (2020, 1, [float("nan")] * 8), (2030, 1, [None] * 8), (2040, 1, [float("inf")] * 8)]
    # Made up for the test: columns whose names the search uses itself.
    vectors = spark.createDataFrame([(*r, 1, 2) for r in rows + odd], "vec_id bigint, label int, embedding array<double>, row int, slab int")
    got = hard_negatives.mine_hard_negatives(vectors.repartition(4), F.col("vec_id") % 10 == 0)
    want = compared(rows, lambda i: i % 10 == 0)
    assert len(want) > 500
    assert sorted(tuple(r) for r in got.collect()) == want


def test_search_passes_over_boxes_that_cannot_help():
    random = np.random.default_rng(4)
    points = random.integers(-50, 50, (20_000, 3)).astype(float)
    tree, ids = hard_negatives.pack(points), np.arange(len(points))
    seen = []

    class Counting(np.ndarray):
        def __getitem__(self, rows):
            seen.append(len(rows))
            return np.asarray(self)[rows]

    anchor = np.array([3.0, -20.0, 7.0])
    (rows, scores), = hard_negatives.search(tree, points.view(Counting), ids, anchor, np.array([100.0]), np.array([900.0]), 10)
    every = points @ anchor
    fits = np.flatnonzero((every >= 100) & (every <= 900))
    best = fits[np.lexsort((fits, -every[fits]))[:10]]
    assert rows.tolist() == best.tolist() and scores.tolist() == every[best].tolist()
    assert sum(seen) < 0.7 * len(points)


def test_scores_stay_exact_beyond_floats(spark):
    # Made up for the test: components so large that floats would round their products.
    rows = [(0, 0, [2.0**21 + 1, 1.0]), (1, 0, [2.0**21, 3.0]), (2, 1, [2.0**20 + 1, 5.0]), (3, 1, [2.0**20 + 1, 6.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>")
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") == 0).collect()
    assert sorted(tuple(r) for r in got) == compared([(i, label, v) for i, label, v in rows], lambda i: i == 0)
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
