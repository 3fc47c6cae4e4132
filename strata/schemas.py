"""Declared schemas of the lake's tables.

Reading with a declared schema keeps column order and types stable across
files written by different runs, and skips schema inference on large tables.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The twelve integer volume fields of a short-volume record, in table order.
VOLUME_COLUMNS = [
    "adf_short_volume",
    "adf_short_volume_exempt",
    "exempt_volume",
    "nasdaq_carteret_short_volume",
    "nasdaq_carteret_short_volume_exempt",
    "nasdaq_chicago_short_volume",
    "nasdaq_chicago_short_volume_exempt",
    "non_exempt_volume",
    "nyse_short_volume",
    "nyse_short_volume_exempt",
    "short_volume",
    "total_volume",
]

# Bronze short volume: the 15 record fields as the API sends them, in this order.
SHORT_VOLUME_BRONZE = StructType(
    [
        StructField("adf_short_volume", LongType()),
        StructField("adf_short_volume_exempt", LongType()),
        StructField("date", StringType()),
        StructField("exempt_volume", LongType()),
        StructField("nasdaq_carteret_short_volume", LongType()),
        StructField("nasdaq_carteret_short_volume_exempt", LongType()),
        StructField("nasdaq_chicago_short_volume", LongType()),
        StructField("nasdaq_chicago_short_volume_exempt", LongType()),
        StructField("non_exempt_volume", LongType()),
        StructField("nyse_short_volume", LongType()),
        StructField("nyse_short_volume_exempt", LongType()),
        StructField("short_volume", LongType()),
        StructField("short_volume_ratio", DoubleType()),
        StructField("ticker", StringType()),
        StructField("total_volume", LongType()),
    ]
)
BRONZE_COLUMNS = SHORT_VOLUME_BRONZE.fieldNames()

# Figures compared when looking for restated values: 12 volumes and the ratio.
FIGURE_COLUMNS = [c for c in BRONZE_COLUMNS if c not in ("date", "ticker")]

LINEAGE_FIELDS = [
    StructField("run_id", LongType()),
    StructField("page_no", IntegerType()),
    StructField("fetched_at", TimestampType()),
]
LINEAGE_COLUMNS = [f.name for f in LINEAGE_FIELDS]

# Landed short volume: lineage of the fetch, then the 15 bronze fields.
SHORT_VOLUME_LANDED = StructType(LINEAGE_FIELDS + SHORT_VOLUME_BRONZE.fields)

# Silver short volume: keys and headline measures first, then the venues.
SHORT_VOLUME_SILVER = StructType(
    [
        StructField("ticker", StringType()),
        StructField("date", DateType()),
        StructField("short_volume", LongType()),
        StructField("total_volume", LongType()),
        StructField("long_volume", LongType()),
        StructField("short_volume_ratio", DoubleType()),
        StructField("short_volume_ratio_calc", DoubleType()),
        StructField("short_ratio_diff", DoubleType()),
        StructField("adf_short_volume", LongType()),
        StructField("adf_short_volume_exempt", LongType()),
        StructField("exempt_volume", LongType()),
        StructField("nasdaq_carteret_short_volume", LongType()),
        StructField("nasdaq_carteret_short_volume_exempt", LongType()),
        StructField("nasdaq_chicago_short_volume", LongType()),
        StructField("nasdaq_chicago_short_volume_exempt", LongType()),
        StructField("non_exempt_volume", LongType()),
        StructField("nyse_short_volume", LongType()),
        StructField("nyse_short_volume_exempt", LongType()),
    ]
)
SILVER_COLUMNS = SHORT_VOLUME_SILVER.fieldNames()

# Bronze tickers: a flattened listing snapshot, every column as received.
TICKER_LISTING = StructType(
    [
        StructField("ticker", StringType()),
        StructField("name", StringType()),
        StructField("market", StringType()),
        StructField("locale", StringType()),
        StructField("primary_exchange", StringType()),
        StructField("type", StringType()),
        StructField("active", BooleanType()),
        StructField("currency_name", StringType()),
        StructField("cik", StringType()),
        StructField("composite_figi", StringType()),
        StructField("share_class_figi", StringType()),
        StructField("last_updated_utc", StringType()),
    ]
)

# Silver tickers: cik dropped, update time parsed to a UTC instant.
TICKER_SILVER = StructType(
    [f for f in TICKER_LISTING.fields if f.name not in ("cik", "last_updated_utc")]
    + [StructField("last_updated_utc", TimestampType())]
)

# Raw API responses, one row per request made.
API_RESPONSES = StructType(
    [
        StructField("response_id", LongType()),
        StructField("run_id", LongType()),
        StructField("endpoint", StringType()),
        StructField("seed", StringType()),
        StructField("page_no", IntegerType()),
        StructField("request_url", StringType()),
        StructField("status", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

INPUT_SCHEMAS = {
    "api_responses": API_RESPONSES,
    "ticker_listing": TICKER_LISTING,
    "short_volume_bronze": SHORT_VOLUME_BRONZE,
    "short_volume_landed": SHORT_VOLUME_LANDED,
    "short_volume_silver": SHORT_VOLUME_SILVER,
}
