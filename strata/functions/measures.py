"""Derived short-volume measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_volume(short: str = "short_volume", total: str = "total_volume") -> Column:
    """Volume not sold short: total - short.  Not clamped, so it may be negative."""
    return F.col(total) - F.col(short)


def short_ratio(short: str | Column = "short_volume", total: str | Column = "total_volume") -> Column:
    """Short volume as a percentage of total, NULL when total is 0 or NULL.

    Divides first and then scales, the order the published ratio is
    reconciled against.
    """
    s = F.col(short) if isinstance(short, str) else short
    t = F.col(total) if isinstance(total, str) else total
    return F.try_divide(s.cast("double"), F.when(t != 0, t).cast("double")) * F.lit(100.0)


def ratio_gap(published: str = "short_volume_ratio", computed: str = "short_volume_ratio_calc") -> Column:
    """Published minus computed ratio; signed, no tolerance."""
    return F.col(published) - F.col(computed)
