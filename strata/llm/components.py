"""Connected components of a graph whose links may not fit on one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of ``a[i]`` and ``b[i]`` for every i; a group's label is its smallest index."""
    while True:
        left, right = label[a], label[b]
        differ = left != right
        if not differ.any():
            return label
        a, b = a[differ], b[differ]
        np.minimum.at(label, np.maximum(left, right)[differ], np.minimum(left, right)[differ])
        while not np.array_equal(label, nearer := label[label]):
            label = nearer


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("least"))


def _to_larger(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node it knows."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    joined = both.join(_least_neighbour(both), "u").where("v > u")
    return joined.select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of these."""
    joined = links.join(_least_neighbour(links), "u")
    moved = joined.where("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.unionByName(joined.select("u", F.col("least").alias("v"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that is not the smallest of its component.

    ``links`` has two columns of one orderable type; direction, repeats and
    self-links don't matter.  The two steps alternate until every link is a
    node's link to its component's smallest node, which takes a number of
    rounds logarithmic in the longest chain.
    """
    a, b = links.columns
    now = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    ).distinct()
    now, before = stored(now, "links"), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        now, before = stored(_to_smaller(_to_larger(now)), "links"), state
