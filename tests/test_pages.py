"""The distributed cursor walk against a direct, hop-by-hop walk."""

import json
from collections import defaultdict

import duckdb
import pytest

from strata.operators.chains import walk_chains
from strata.plans import pages
from tests.conftest import data_root


def _responses(root):
    rows = duckdb.sql(
        f"SELECT response_id, run_id, endpoint, seed, page_no, request_url, status, fetched_at, body "
        f"FROM read_parquet('{root}/api_responses.parquet')"
    ).fetchall()
    cols = ["response_id", "run_id", "endpoint", "seed", "page_no", "request_url", "status", "fetched_at", "body"]
    return [dict(zip(cols, r)) for r in rows]


def _classify(r):
    if r["status"] == 429:
        return "retry", None, 0, None
    if r["status"] != 200:
        return "fail", "http_error", 0, None
    try:
        body = json.loads(r["body"]) if r["body"] is not None else None
    except ValueError:
        body = None
    if r["body"] is None or (body is None and r["body"].strip() != "null"):
        return "fail", "malformed_body", 0, None
    if isinstance(body, dict):
        if "results" in body and body["results"] is None:
            return "fail", "null_results", 0, None
        res = body.get("results")
        nxt = body.get("next_url")
        return "read", None, len(res) if isinstance(res, list) else 0, nxt if isinstance(nxt, str) and nxt else None
    return "read", None, 0, None


def unread(rows, seen, url):
    return next((r for r in rows if r["request_url"] == url and r["response_id"] not in seen), None)


def brute_walks(root, max_pages=None):
    chains = defaultdict(list)
    for r in _responses(root):
        chains[(r["run_id"], r["endpoint"], r["seed"])].append(r)
    out = {}
    for key, rows in chains.items():
        rows.sort(key=lambda r: (r["fetched_at"], r["response_id"]))
        starts = [r for r in rows if r["page_no"] == 1]
        visited, reads = [], 0
        cur = starts[0] if starts else None
        seen = set()
        while cur is not None:
            if max_pages is not None and reads >= max_pages:
                break
            seen.add(cur["response_id"])
            role, reason, n, nxt = _classify(cur)
            visited.append((cur, role, reason, n, reads))
            if role == "retry":
                cur = unread(rows, seen, cur["request_url"])
            elif role == "fail":
                cur = None
            else:
                reads += 1
                cur = unread(rows, seen, nxt) if nxt else None
        out[key] = visited
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd", "sf0.1"])
def test_follow_page_cursors_matches_direct_walk(spark, sf):
    root = data_root(sf)
    want = sorted(
        (r["run_id"], r["endpoint"], r["seed"], r["page_no"], r["response_id"], i + 1)
        for walk in brute_walks(root, 10).values()
        for r, role, _, n, _ in walk if role == "read"
        for i in range(n)
    )
    got = sorted(tuple(r) for r in pages.follow_page_cursors(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd", "sf0.1"])
def test_quarantine_and_cap_match_direct_walk(spark, sf):
    root = data_root(sf)
    walks = brute_walks(root)
    want_q = sorted(
        (r["response_id"], r["run_id"], r["endpoint"], r["seed"], r["page_no"], r["status"], reason, before)
        for walk in walks.values() for r, role, reason, _, before in walk if role == "fail"
    )
    got_q = sorted(tuple(r) for r in pages.failed_fetch_quarantine(spark, root).collect())
    assert got_q == want_q
    capped = brute_walks(root, 10)
    want_cap = {}
    for key, walk in walks.items():
        reads = [n for _, role, _, n, _ in walk if role == "read"]
        kept = [n for _, role, _, n, _ in capped[key] if role == "read"]
        want_cap[key] = (len(reads), len(kept), sum(reads) - sum(kept), len(reads) > len(kept))
    got_cap = {tuple(r[:3]): tuple(r[3:]) for r in pages.page_cap_per_chain(spark, root).collect()}
    assert got_cap == want_cap


def test_first_page_per_chain(spark):
    root = data_root("odd")
    got = {tuple(r[:3]): tuple(r[3:]) for r in pages.first_page_per_chain(spark, root).collect()}
    chains = defaultdict(list)
    for r in _responses(root):
        chains[(r["run_id"], r["endpoint"], r["seed"])].append(r)
    for key, rows in chains.items():
        first = min((r for r in rows if r["page_no"] == 1), key=lambda r: (r["fetched_at"], r["response_id"]))
        role, _, n, nxt = _classify(first)
        body = json.loads(first["body"]) if role == "read" else None
        ok = role == "read" and first["status"] == 200 and isinstance(body, dict) and isinstance(body.get("results"), list)
        assert got[key] == (first["response_id"], ok, n if ok else None, bool(ok and nxt))


def test_cursor_that_points_back_reads_the_next_response_of_its_url(spark):
    def page(number, url, role, next_url=None):
        return (1, "short_volume", "s", 1 if number == 1 else 2, number, url, number, role, next_url)

    rows = [
        page(1, "a", "read", "b"),
        page(2, "b", "read", "a"),
        page(3, "a", "retry"),
        page(4, "a", "read", "b"),
        page(5, "b", "read", "b"),
        page(6, "b", "fail"),
        page(7, "b", "read"),
    ]
    columns = "run_id long, endpoint string, seed string, page_no int, response_id long, request_url string, fetched_at long, role string, next_url string"
    pages_read = spark.createDataFrame(rows, columns)
    steps = walk_chains(pages_read)
    assert sorted((r.step, r.response_id, r.reads_before) for r in steps.collect()) == [
        (0, 1, 0), (1, 2, 1), (2, 3, 2), (3, 4, 2), (4, 5, 3), (5, 6, 4)
    ]
    rest = walk_chains(pages_read, steps.filter("step < 2"))
    assert sorted(r.response_id for r in rest.collect()) == [3, 4, 5, 6]
