"""Sort keys with explicit NULL placement.

Spark's plain ascending order puts NULL first; the lake's rules want
missing values last, so every key states its NULL placement.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def asc_last(cols: Iterable[str | Column]) -> list[Column]:
    """Ascending, NULLs last, for each column."""
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in cols]


def desc_last(cols: Iterable[str | Column]) -> list[Column]:
    """Descending, NULLs last, for each column."""
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in cols]
