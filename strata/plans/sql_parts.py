"""SQL fragments shared by the reference statements of the jobs.

They are written for an embedded SQL engine over views named after the
lake tables and restate the job rules in plain SQL.
"""

from __future__ import annotations

from strata.schemas import BRONZE_COLUMNS, SILVER_COLUMNS

# Date text parsed strictly as YYYY-MM-DD (a real day, nothing around it).
PARSED_DATE = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN try_strptime(date, '%Y-%m-%d')::DATE END"
)

BRONZE_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in BRONZE_COLUMNS)

# Day rows: one row per (ticker, parsed date), the first in column order.
DAY_ROWS_CTE = f"""
day_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT b.*, {PARSED_DATE} AS day,
           row_number() OVER (PARTITION BY ticker, {PARSED_DATE} ORDER BY {BRONZE_ORDER}) AS rn
    FROM short_volume_bronze b
    WHERE ticker IS NOT NULL AND {PARSED_DATE} IS NOT NULL)
  WHERE rn = 1)
"""

RATIO = "CASE WHEN {t} <> 0 THEN {s}::DOUBLE / {t}::DOUBLE * 100 END"

_TIE = ", ".join(f"{c} ASC NULLS LAST" for c in BRONZE_COLUMNS if c not in ("ticker", "date"))

# Newest bronze row per ticker as the 18 silver columns.
LATEST_SILVER_ROWS = f"""
SELECT ticker, day AS date, short_volume, total_volume,
       total_volume - short_volume AS long_volume,
       short_volume_ratio,
       {RATIO.format(s='short_volume', t='total_volume')} AS short_volume_ratio_calc,
       short_volume_ratio - ({RATIO.format(s='short_volume', t='total_volume')}) AS short_ratio_diff,
       adf_short_volume, adf_short_volume_exempt, exempt_volume,
       nasdaq_carteret_short_volume, nasdaq_carteret_short_volume_exempt,
       nasdaq_chicago_short_volume, nasdaq_chicago_short_volume_exempt,
       non_exempt_volume, nyse_short_volume, nyse_short_volume_exempt
FROM (
  SELECT b.*, {PARSED_DATE} AS day,
         row_number() OVER (PARTITION BY ticker
                            ORDER BY {PARSED_DATE} DESC NULLS LAST, date ASC NULLS LAST, {_TIE}) AS rn
  FROM {{source}} b)
WHERE rn = 1
"""

SILVER_LIST = ", ".join(SILVER_COLUMNS)
BRONZE_LIST = ", ".join(BRONZE_COLUMNS)
