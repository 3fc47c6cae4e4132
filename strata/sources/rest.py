"""A paged JSON REST API as a Spark data source.

Each seed (a starting URL: endpoint plus query) is one input partition, so
seeds are fetched in parallel on the executors while each cursor chain is
followed in order inside its task.  Every response is emitted as a row -
successes, rate-limited answers and failures alike - so the raw pages can be
landed once and decoded, walked and audited with the jobs in
:mod:`strata.plans.pages`.

Options (all strings):

``seeds``           JSON list of ``{"seed": name, "url": first_url}``.
``mode``            ``paged`` (follow ``next_url``) or ``single`` (one request).
``max_pages``       pages read per seed; retries do not count (default 10).
``page_pause``      seconds between pages (default 5).
``retry_pause``     seconds to wait after HTTP 429 (default 60).
``max_retries``     429 retries per URL before giving up (default 5).
``timeout``         request timeout in seconds (default 30).
``on_error``        ``raise`` fails the task when a request fails or its retries
                    are used up; ``partial`` keeps the rows fetched so far and
                    stops the chain (default ``raise``).
``token_env``       environment variable on the executors holding a bearer
                    token; it is sent only to the seed's own scheme and host.
``transport``       ``module:factory``; ``factory(config)`` returns a function
                    ``(url, headers, timeout) -> (status, body)``.  It is called
                    once per partition read, so a transport may keep state for
                    one chain.  Default: :func:`urllib_transport`.
``transport_config`` JSON object handed to the factory.

Partitions share the API's rate limit, so the number of seeds per read
bounds the request concurrency.
"""

from __future__ import annotations

import importlib
import json
import os
import time
from datetime import datetime, timezone
from urllib.parse import urlsplit

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = (
    "seed string, page_no int, request_url string, status int, fetched_at timestamp, body string, error string"
)


def urllib_transport(config: dict):
    """Factory of a plain HTTP GET returning the status and the body text."""
    return _urllib_get


def _urllib_get(url: str, headers: dict, timeout: float) -> tuple[int, str | None]:
    import urllib.error
    import urllib.request

    # A redirect may lead to another host; the token must not go along.
    req = urllib.request.Request(url, headers={k: v for k, v in headers.items() if k != "Authorization"})
    if "Authorization" in headers:
        req.add_unredirected_header("Authorization", headers["Authorization"])
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp else None
        return err.code, body


def _resolve(spec: str | None, config: dict):
    if not spec:
        return urllib_transport(config)
    module, _, func = spec.partition(":")
    return getattr(importlib.import_module(module), func)(config)


def _origin(url: str) -> str:
    parts = urlsplit(url)
    return f"{parts.scheme.lower()}://{parts.netloc.lower()}"


def _next_url(body: str | None) -> str | None:
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        return None
    if isinstance(doc, dict) and isinstance(doc.get("next_url"), str) and doc["next_url"]:
        return doc["next_url"]
    return None


def _failure(status: int, body: str | None) -> bool:
    if status != 200 or body is None:
        return True
    try:
        doc = json.loads(body)
    except ValueError:
        return True
    return isinstance(doc, dict) and "results" in doc and doc["results"] is None


class SeedPartition(InputPartition):
    def __init__(self, seed: str, url: str):
        super().__init__((seed, url))
        self.seed = seed
        self.url = url


class RestReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.seeds = json.loads(options.get("seeds", "[]"))
        self.paged = options.get("mode", "paged") == "paged"
        self.max_pages = int(options.get("max_pages", 10))
        self.page_pause = float(options.get("page_pause", 5))
        self.retry_pause = float(options.get("retry_pause", 60))
        self.max_retries = int(options.get("max_retries", 5))
        self.timeout = float(options.get("timeout", 30))
        self.on_error = options.get("on_error", "raise")
        self.token_env = options.get("token_env")
        self.transport = options.get("transport")
        self.transport_config = json.loads(options.get("transport_config", "{}"))

    def partitions(self):
        return [SeedPartition(s["seed"], s["url"]) for s in self.seeds]

    def read(self, partition: SeedPartition):
        fetch = _resolve(self.transport, self.transport_config)
        token = os.environ.get(self.token_env) if self.token_env else None
        home = _origin(partition.url)
        url, page_no, pages, retries = partition.url, 1, 0, 0
        while url is not None:
            headers = {"Accept": "application/json"}
            if token and _origin(url) == home:
                headers["Authorization"] = f"Bearer {token}"
            error = None
            try:
                status, body = fetch(url, headers, self.timeout)
            except Exception as exc:
                if self.on_error == "raise":
                    raise
                status, body, error = None, None, f"{type(exc).__name__}: {exc}"
            yield (partition.seed, page_no, url, status, datetime.now(timezone.utc), body, error)
            if status == 429 and self.paged and retries < self.max_retries:
                retries += 1
                time.sleep(self.retry_pause)
                continue
            if error is not None or status is None or _failure(status, body):
                if self.on_error == "raise" and error is None:
                    raise RuntimeError(f"request for {url} failed with status {status}")
                return
            pages += 1
            retries = 0
            if not self.paged or pages >= self.max_pages:
                return
            url = _next_url(body)
            page_no += 1
            if url is not None and self.page_pause > 0:
                time.sleep(self.page_pause)


class RestDataSource(DataSource):
    """``spark.read.format("strata_rest")`` after :func:`register`."""

    @classmethod
    def name(cls) -> str:
        return "strata_rest"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return RestReader(self.options)


def register(spark) -> None:
    """Make the source available as ``format("strata_rest")``."""
    spark.dataSource.register(RestDataSource)


def read_pages(spark, seeds: list[dict], **options):
    """Read raw pages for the given seeds; options as in the module doc."""
    register(spark)
    reader = spark.read.format("strata_rest").option("seeds", json.dumps(seeds))
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
