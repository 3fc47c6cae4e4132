"""Newest whole row per key.

A window ``row_number() ... = 1`` rather than ``orderBy().dropDuplicates()``
(which does not promise which row survives) or ``max_by`` (which returns NULL
for a key whose order values are all NULL).  Spark plans it as a partial
top-1 before the shuffle and a final one after, so at most one row per key
and map task crosses the network even when one key holds a large share of
the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "__rank",
) -> DataFrame:
    """Keep one row per ``keys``: the first under ``order``.

    ``order`` must be a total order over the rows that matter (state NULL
    placement in every key and end with tie-breakers), otherwise the kept row
    is not deterministic.  NULL keys form one group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) == 1).drop(rank_col)


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Top ``limit`` rows per key under ``order``, numbered 1..limit."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= limit)
