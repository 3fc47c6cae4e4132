"""Strict parsing of date and timestamp text.

The feed sends dates as text and some values are dirty (`20260401`,
` 2026-04-01 `, `2025-02-30`, `N/A`).  Only exact layouts are accepted;
anything else becomes NULL and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly YYYY-MM-DD with nothing around it (\z: no trailing newline either).
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# ISO instant with T, seconds, optional fraction up to 6 digits and Z or an
# offset; or the same with a space for T and no zone (read as UTC).
UTC_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})"
    r"| [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)\z"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_strict_date(c: str | Column) -> Column:
    """YYYY-MM-DD text forming a real calendar day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(STRICT_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_utc_timestamp(c: str | Column) -> Column:
    """Update-time text to a UTC instant, else NULL.

    Relies on the session time zone being UTC for the zone-less form.
    """
    c = _col(c)
    return F.when(c.rlike(UTC_TIMESTAMP_PATTERN), F.try_to_timestamp(c))
