"""Landed API pages: decoding, cursor walks, retries, failures and record
projection.

``api_responses`` holds one row per request an extraction run made.  These
jobs re-read those raw pages with Spark: decode each body once as VARIANT,
walk the cursor chains with :mod:`strata.operators.chains`, and turn the
records of the pages read into typed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import session
from strata.functions import json_fields as J
from strata.operators.chains import CHAIN, FAIL, READ, RETRY, chain_starts, walk_chains
from strata.operators.writes import write_overwrite
from strata.schemas import BRONZE_COLUMNS, SHORT_VOLUME_BRONZE
from strata.sources.tables import read_input, read_table

MAX_PAGES = 10
SHORT_VOLUME = "short_volume"
TICKERS = "tickers"

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FRACTIONAL = ("DECIMAL", "DOUBLE", "FLOAT")


def _api(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return read_input(spark, root, "api_responses")


def decoded(api: DataFrame) -> DataFrame:
    """Responses with their body decoded: ``__v`` (VARIANT), ``body_kind``,
    ``results_state``, ``record_count``, ``next_url``, the walk ``role``
    (read, retry, fail) and the failure ``reason``."""
    v = J.parse_body("body")
    out = api.withColumn("__v", v).withColumn("body_kind", J.body_kind(F.col("body"), F.col("__v")))
    members = J.as_object(F.col("__v"))
    is_obj = F.col("body_kind") == "object"
    out = (
        out.withColumn("__members", F.when(is_obj, members))
        .withColumn("results_state", F.when(is_obj, J.results_state(F.col("__members"))))
        .withColumn("__results", J.as_array(F.try_element_at(F.col("__members"), F.lit("results"))))
        .withColumn("record_count", F.size("__results").cast("int"))
        .withColumn("record_count", F.when(F.col("results_state") == "array", F.col("record_count")))
        .withColumn("next_url", J.json_string(F.try_element_at(F.col("__members"), F.lit("next_url"))))
    )
    reason = (
        F.when(~F.col("status").isin(200, 429), F.lit("http_error"))
        .when((F.col("status") == 200) & F.col("body_kind").isin("null", "malformed"), F.lit("malformed_body"))
        .when((F.col("status") == 200) & (F.col("results_state") == "null"), F.lit("null_results"))
    )
    role = F.when(F.col("status") == 429, F.lit(RETRY)).when(reason.isNotNull(), F.lit(FAIL)).otherwise(F.lit(READ))
    return out.withColumn("reason", reason).withColumn("role", role)


def _readable(d: DataFrame) -> DataFrame:
    return d.filter((F.col("status") == 200) & (F.col("results_state") == "array"))


def decode_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every response's body classified: kind, state of ``results``, record
    count and cursor.  Status is not consulted."""
    d = decoded(_api(spark, root))
    return d.select("response_id", "status", "body_kind", "results_state", "record_count", "next_url")


DECODE_PAGES_SQL = """
WITH d AS (
  SELECT response_id, status, body, try(json(body)) AS j FROM api_responses),
k AS (
  SELECT *, CASE WHEN body IS NULL THEN 'null' WHEN j IS NULL THEN 'malformed'
                 WHEN json_type(j) = 'OBJECT' THEN 'object' WHEN json_type(j) = 'ARRAY' THEN 'array'
                 ELSE 'scalar' END AS body_kind FROM d)
SELECT response_id, status, body_kind,
       CASE WHEN body_kind <> 'object' THEN NULL
            WHEN NOT json_exists(j, '$.results') THEN 'missing'
            WHEN json_type(j, '$.results') = 'NULL' THEN 'null'
            WHEN json_type(j, '$.results') = 'ARRAY' THEN 'array' ELSE 'other' END AS results_state,
       CASE WHEN body_kind = 'object' AND json_type(j, '$.results') = 'ARRAY'
            THEN json_array_length(j, '$.results')::INTEGER END AS record_count,
       CASE WHEN body_kind = 'object' AND json_type(j, '$.next_url') = 'VARCHAR'
            THEN j ->> '$.next_url' END AS next_url
FROM k
"""


def records(d: DataFrame) -> DataFrame:
    """One row per element of ``results`` of readable pages, with its 1-based
    ``record_no`` and the element as ``__rec`` (VARIANT)."""
    return _readable(d).select(
        *CHAIN, "response_id", "page_no", "fetched_at", F.posexplode("__results").alias("__pos", "__rec")
    ).withColumn("record_no", (F.col("__pos") + 1).cast("int")).drop("__pos")


def typed_records(d: DataFrame) -> DataFrame:
    """Record objects as rows of the 15 declared short-volume fields, typed."""
    recs = records(d).withColumn("__m", J.as_object(F.col("__rec"))).filter(F.col("__m").isNotNull())
    return recs.select(*CHAIN, "response_id", "page_no", "fetched_at", "record_no", *J.project_record(F.col("__m")))


def project_short_volume_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every readable short-volume page as a typed row of
    the 15 declared fields; no chain walk, repeats kept."""
    d = decoded(_api(spark, root).filter(F.col("endpoint") == SHORT_VOLUME))
    return typed_records(d).select("response_id", "record_no", *BRONZE_COLUMNS)


def page_fields(d: DataFrame) -> DataFrame:
    """What a walk needs of each response, stored once so that bodies are decoded once."""
    return d.select(
        *CHAIN, "response_id", "page_no", "request_url", "status", "fetched_at", "role", "reason", "record_count", "next_url"
    ).checkpoint(eager=True)


def walked(d: DataFrame) -> DataFrame:
    """Uncapped walk of every chain, with each response's page fields."""
    slim = page_fields(d)
    return walk_chains(slim).join(slim.drop(*CHAIN), "response_id")


def _read_pages(w: DataFrame, max_pages: int | None) -> DataFrame:
    out = w.filter(F.col("role") == READ)
    if max_pages is not None:
        out = out.filter(F.col("reads_before") < max_pages)
    return out


_RAW_PAGE = ["request_url", "status", "fetched_at", "body"]


def replayed_paged_scan(spark: SparkSession, root: str, max_pages: int = MAX_PAGES) -> DataFrame:
    """The raw pages that a paged scan by :mod:`strata.sources.rest` lands, replayed from kept responses.

    One row per request, rate-limited and failed ones too; ``page_no`` counts the pages read from 1 and a retry repeats it.
    All chains are followed at once by joins, so extracts can be run again without asking the API.
    """
    api = _api(spark, root)
    steps = walk_chains(page_fields(decoded(api))).filter(F.col("reads_before") < max_pages)
    page_no = (F.col("reads_before") + 1).cast("int").alias("page_no")
    return steps.select("response_id", page_no).join(api.drop("page_no"), "response_id").select(*CHAIN, "page_no", *_RAW_PAGE)


def replayed_single_scan(spark: SparkSession, root: str) -> DataFrame:
    """The first response of every chain, as a scan without cursors and retries lands it, replayed from kept responses."""
    api = _api(spark, root)
    first = chain_starts(api).select(F.col("node").alias("response_id"))
    return api.join(first, "response_id").select(*CHAIN, "page_no", *_RAW_PAGE)


def follow_page_cursors(spark: SparkSession, root: str, max_pages: int = MAX_PAGES) -> DataFrame:
    """Records each chain's walk yields, in reading order (``step``, then
    ``record_no``), honouring retries, failures and the page cap."""
    pages = _read_pages(walked(decoded(_api(spark, root))), max_pages)
    recs = pages.filter(F.col("record_count") > 0).withColumn(
        "record_no", F.explode(F.sequence(F.lit(1), F.col("record_count")))
    )
    return recs.select(*CHAIN, "page_no", "response_id", F.col("record_no").cast("int"))


def _chains(api: DataFrame) -> DataFrame:
    return api.select(*CHAIN).distinct()


def first_page_per_chain(spark: SparkSession, root: str) -> DataFrame:
    """The single-request scan: each chain's first page-1 request, whether it
    succeeded and how many records it returned.  No retry, no cursor."""
    d = decoded(_api(spark, root))
    first = (
        d.filter(F.col("page_no") == 1)
        .groupBy(*CHAIN)
        .agg(F.min_by(F.struct("response_id", "status", "results_state", "record_count", "next_url"),
                      F.struct("fetched_at", "response_id")).alias("f"))
    )
    ok = (F.col("f.status") == 200) & (F.col("f.results_state") == "array")
    out = _chains(d).join(first, CHAIN, "left")
    return out.select(
        *CHAIN,
        F.col("f.response_id").alias("response_id"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
        F.when(ok, F.col("f.record_count")).alias("record_count"),
        F.coalesce(ok & (F.col("f.next_url") != ""), F.lit(False)).alias("has_next"),
    )


def page_cap_per_chain(spark: SparkSession, root: str, max_pages: int = MAX_PAGES) -> DataFrame:
    """Per chain, pages and records a ``max_pages`` cap cuts off."""
    d = decoded(_api(spark, root))
    pages = _read_pages(walked(d), None)
    capped = F.col("reads_before") < max_pages
    per = pages.groupBy(*CHAIN).agg(
        F.count(F.lit(1)).cast("int").alias("pages_uncapped"),
        F.count_if(capped).cast("int").alias("pages_read"),
        F.sum(F.when(~capped, F.coalesce(F.col("record_count"), F.lit(0))).otherwise(0)).cast("bigint").alias("records_dropped"),
    )
    out = _chains(d).join(per, CHAIN, "left").fillna(0, ["pages_uncapped", "pages_read", "records_dropped"])
    return out.withColumn("truncated", F.col("pages_uncapped") > F.col("pages_read"))


def rate_limit_retries(spark: SparkSession, root: str) -> DataFrame:
    """Per run and endpoint: rate-limited answers, the URLs affected, whether
    their retries succeeded and the longest wait before a retry."""
    api = _api(spark, root).select("run_id", "endpoint", "request_url", "status", "fetched_at", "response_id")
    url_w = Window.partitionBy("run_id", "endpoint", "request_url").orderBy("fetched_at", "response_id")
    api = api.withColumn("__next_at", F.lead("fetched_at").over(url_w))
    per_url = api.groupBy("run_id", "endpoint", "request_url").agg(
        F.min(F.when(F.col("status") == 429, F.col("fetched_at"))).alias("__first_429"),
        F.max(F.when(F.col("status") == 200, F.col("fetched_at"))).alias("__last_200"),
    )
    limited = F.col("__first_429").isNotNull()
    urls = per_url.groupBy("run_id", "endpoint").agg(
        F.count_if(limited).alias("urls_limited"),
        F.count_if(limited & (F.col("__last_200") > F.col("__first_429"))).alias("urls_recovered"),
    )
    wait = F.unix_micros("__next_at") - F.unix_micros("fetched_at")
    rows = api.groupBy("run_id", "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == 429).alias("rate_limited"),
        F.max(F.when(F.col("status") == 429, wait)).alias("__wait_us"),
    )
    return rows.join(urls, ["run_id", "endpoint"]).select(
        "run_id",
        "endpoint",
        "requests",
        "rate_limited",
        "urls_limited",
        "urls_recovered",
        (F.col("__wait_us") / F.lit(1_000_000.0)).alias("max_wait_seconds"),
    )


RATE_LIMIT_RETRIES_SQL = """
WITH a AS (
  SELECT *, lead(fetched_at) OVER (PARTITION BY run_id, endpoint, request_url ORDER BY fetched_at, response_id) AS nxt
  FROM api_responses),
u AS (
  SELECT run_id, endpoint, request_url,
         min(fetched_at) FILTER (WHERE status = 429) AS f429, max(fetched_at) FILTER (WHERE status = 200) AS l200
  FROM api_responses GROUP BY ALL),
uu AS (
  SELECT run_id, endpoint, count(*) FILTER (WHERE f429 IS NOT NULL) AS urls_limited,
         count(*) FILTER (WHERE f429 IS NOT NULL AND l200 > f429) AS urls_recovered
  FROM u GROUP BY ALL)
SELECT a.run_id, a.endpoint, count(*) AS requests, count(*) FILTER (WHERE status = 429) AS rate_limited,
       any_value(uu.urls_limited) AS urls_limited, any_value(uu.urls_recovered) AS urls_recovered,
       max(CASE WHEN status = 429 THEN (epoch_us(nxt) - epoch_us(fetched_at)) / 1000000.0 END)::DOUBLE AS max_wait_seconds
FROM a JOIN uu USING (run_id, endpoint) GROUP BY a.run_id, a.endpoint
"""


def quarantined_fetches(d: DataFrame) -> DataFrame:
    """Responses at which an uncapped walk broke off, with the reason and the
    pages read before them in the chain."""
    w = walked(d).filter(F.col("role") == FAIL)
    return w.select(
        "response_id", *CHAIN, "page_no", "status", "reason", F.col("reads_before").cast("int").alias("pages_before")
    )


def failed_fetch_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine table of the responses where chains broke off; written to
    ``out_dir`` (a fresh work folder by default) and read back."""
    q = quarantined_fetches(decoded(_api(spark, root)))
    out_dir = out_dir or session.fresh_work_dir(spark, "fetch-quarantine")
    write_overwrite(q, out_dir)
    return read_table(spark, out_dir, q.schema)


def chain_records(d: DataFrame, max_pages: int | None = MAX_PAGES) -> DataFrame:
    """Typed short-volume records of the pages each capped walk reads, with
    their chain, page and position on the walk."""
    pages = _read_pages(walked(d), max_pages).select("response_id", "step")
    return typed_records(d).join(pages, "response_id")


def repeated_records_across_pages(spark: SparkSession, root: str) -> DataFrame:
    """Short-volume records one chain delivered more than once (same exact
    ticker and date text), and whether the copies agree in all fields."""
    d = decoded(_api(spark, root).filter(F.col("endpoint") == SHORT_VOLUME))
    recs = chain_records(d).filter(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    grouped = recs.groupBy("run_id", "seed", "ticker", "date").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("page_no").cast("int").alias("pages"),
        F.count_distinct(F.struct(*BRONZE_COLUMNS)).alias("__variants"),
    )
    return grouped.filter(F.col("occurrences") > 1).select(
        "run_id", "seed", "ticker", "date", "occurrences", "pages", (F.col("__variants") == 1).alias("values_equal")
    )


_AUTHORITY = r"^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#@]*@)?([^/?#]*)"


def _host(url: F.Column) -> F.Column:
    scheme = F.regexp_extract(url, _AUTHORITY, 1)
    host = F.regexp_extract(url, _AUTHORITY, 2)
    return F.when(scheme != "", F.lower(F.concat(scheme, F.lit("://"), host)))


def foreign_host_cursors(spark: SparkSession, root: str) -> DataFrame:
    """Cursors pointing to another host than the chain's first request, where
    a bearer token sent with every request would leak."""
    d = decoded(_api(spark, root))
    seeds = (
        d.filter(F.col("page_no") == 1)
        .groupBy(*CHAIN)
        .agg(F.min_by("request_url", F.struct("fetched_at", "response_id")).alias("__seed_url"))
        .withColumn("seed_host", _host(F.col("__seed_url")))
    )
    cursors = d.filter((F.col("body_kind") == "object") & (F.col("next_url") != "")).withColumn(
        "next_host", _host(F.col("next_url"))
    )
    out = cursors.join(seeds, CHAIN).filter(~F.col("next_host").eqNullSafe(F.col("seed_host")))
    return out.select("response_id", *CHAIN, "page_no", "seed_host", "next_host")


def _type_name(v: F.Column) -> F.Column:
    t = J.json_type(v)
    return (
        F.when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.isin(*_INTEGRAL), F.lit("integer"))
        .when(t.isin(*_FRACTIONAL), F.lit("number"))
        .when(t == "ARRAY", F.lit("array"))
        .when(t == "VOID", F.lit("null"))
        .when(t == "OBJECT", F.lit("object"))
    )


def leaf_paths(recs: DataFrame, value: str = "__rec") -> DataFrame:
    """``(path, json_type)`` for every leaf of every record object: nested
    objects are descended level by level (one explode per level), arrays
    are leaves."""
    level = recs.select(F.explode(J.as_object(F.col(value))).alias("path", "__val"))
    leaves = []
    while True:
        level = level.withColumn("json_type", _type_name(F.col("__val"))).checkpoint(eager=True)
        leaves.append(level.filter(F.col("json_type") != "object").select("path", "json_type"))
        nested = level.filter(F.col("json_type") == "object")
        if nested.isEmpty():
            break
        level = nested.select(
            F.col("path").alias("__parent"), F.explode(J.as_object(F.col("__val"))).alias("__key", "__val")
        ).select(F.concat_ws(".", "__parent", "__key").alias("path"), "__val")
    out = leaves[0]
    for more in leaves[1:]:
        out = out.unionByName(more)
    return out


def ticker_record_schema(spark: SparkSession, root: str) -> DataFrame:
    """Inferred schema of the listing records: every leaf path with its JSON
    types and in how many records each occurs."""
    d = decoded(_api(spark, root).filter(F.col("endpoint") == TICKERS))
    leaves = leaf_paths(records(d))
    return leaves.groupBy("path", "json_type").agg(F.count(F.lit(1)).alias("records"))


def schema_drift_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per run, records whose declared fields are absent, null, of another
    JSON type than declared, or which carry unexpected keys."""
    d = decoded(_api(spark, root).filter(F.col("endpoint") == SHORT_VOLUME))
    recs = records(d).withColumn("__m", J.as_object(F.col("__rec"))).filter(F.col("__m").isNotNull())
    issues = []
    for f in SHORT_VOLUME_BRONZE.fields:
        m = F.col("__m")
        v = F.try_element_at(m, F.lit(f.name))
        t = J.json_type(v)
        kind = f.dataType.simpleString()
        if kind == "bigint":
            wrong = (
                F.when(t.isin(*_FRACTIONAL), F.lit("float_for_integer"))
                .when(t == "STRING", F.lit("string_for_number"))
                .when(~t.isin(*_INTEGRAL), F.lit("other_type"))
            )
        elif kind == "double":
            wrong = F.when(t == "STRING", F.lit("string_for_number")).when(
                ~t.isin(*_INTEGRAL, *_FRACTIONAL), F.lit("other_type")
            )
        else:
            wrong = F.when(t != "STRING", F.lit("other_type"))
        issue = (
            F.when(~F.map_contains_key(m, F.lit(f.name)), F.lit("absent"))
            .when(F.is_variant_null(v), F.lit("null"))
            .otherwise(wrong)
        )
        issues.append(F.struct(F.lit(f.name).alias("field"), issue.alias("issue")))
    declared = F.array(*[F.lit(n) for n in BRONZE_COLUMNS])
    unexpected = F.transform(
        F.filter(F.map_keys("__m"), lambda k: ~F.array_contains(declared, k)),
        lambda k: F.struct(k.alias("field"), F.lit("unexpected").alias("issue")),
    )
    found = F.filter(F.concat(F.array(*issues), unexpected), lambda s: s["issue"].isNotNull())
    exploded = recs.select("run_id", F.explode(found).alias("i")).select("run_id", "i.field", "i.issue")
    return exploded.groupBy("run_id", "field", "issue").agg(F.count(F.lit(1)).alias("records"))
