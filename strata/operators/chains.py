"""Walking cursor chains of landed API pages, as Spark joins.

A chain is the responses of one (run, endpoint, seed), fetched one after
another: page 1 carries the query, each later request the previous page's
``next_url``; a rate-limited (429) request is repeated.  From each response
the walk goes on to

* after a 429: the first unread response with the same URL (the retry);
* after a readable page: the first unread response whose URL is its ``next_url``;
* after a failure (HTTP error, malformed body, ``results`` null): none.

While no response comes up twice, every walk is a path in a functional graph.
Instead of following it hop by hop in one task, the path is found by pointer
doubling: table ``J_k`` maps a response to the response ``2^k`` hops later
together with the number of pages read on the way, ``J_{k+1} = J_k o J_k``.
Positions ``0 .. 2^K - 1`` along each walk are then enumerated from its first
response with one join per ``k``.  That is ``2 K`` joins for chains of up to
``2^K`` responses, whatever their length or number, and each round is stored in
the checkpoint folder so plans stay small.

A cursor may point back to a URL read before.  Such a chain is cut there, and a
further pass over its unread responses takes it on; other chains need one pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHAIN = ["run_id", "endpoint", "seed"]

READ = "read"
RETRY = "retry"
FAIL = "fail"


def _first_by_time(col: str) -> Column:
    return F.min_by(col, F.struct("fetched_at", "response_id"))


def _wanted_url() -> Column:
    return F.when(F.col("role") == RETRY, F.col("request_url")).when(
        (F.col("role") == READ) & (F.col("next_url") != ""), F.col("next_url")
    )


def successor_links(pages: DataFrame, begin: DataFrame) -> DataFrame:
    """``(node, nxt, reads)`` per response: its successor and whether it is a
    read page.  Of the responses with one URL, those in ``begin`` come first."""
    begin = begin.select(F.col("node").alias("response_id"), F.lit(0).alias("__later"))
    turns = Window.partitionBy(*CHAIN, "request_url").orderBy(F.coalesce("__later", F.lit(1)), "fetched_at", "response_id")
    pages = (
        pages.join(begin, "response_id", "left")
        .withColumn("__retry", F.lead("response_id").over(turns))
        .withColumn("__turn", F.row_number().over(turns))
    )
    first = pages.filter(F.col("__turn") == 1).select(
        *CHAIN, F.col("request_url").alias("next_url"), F.col("response_id").alias("__first")
    )
    return pages.join(first, [*CHAIN, "next_url"], "left").select(
        F.col("response_id").alias("node"),
        F.when(F.col("role") == RETRY, F.col("__retry"))
        .when((F.col("role") == READ) & (F.col("next_url") != ""), F.col("__first"))
        .alias("nxt"),
        (F.col("role") == READ).cast("long").alias("reads"),
    )


def chain_starts(pages: DataFrame) -> DataFrame:
    """Each chain's first page-1 response (by fetch time, then id), as step 0."""
    first = pages.filter(F.col("page_no") == 1).groupBy(*CHAIN).agg(_first_by_time("response_id").alias("node"))
    zero = F.lit(0).cast("long")
    return first.withColumn("step", zero).withColumn("reads_before", zero)


def _next_starts(pages: DataFrame, unread: DataFrame, steps: DataFrame) -> DataFrame:
    """Where each chain goes on behind its last step; chains at their end are left out."""
    last = steps.groupBy(*CHAIN).agg(F.max_by(F.struct("response_id", "step", "reads_before"), "step").alias("l"))
    reached = last.select("l.*").join(pages, "response_id").withColumn("__url", _wanted_url())
    first = unread.groupBy(*CHAIN, F.col("request_url").alias("__url")).agg(_first_by_time("response_id").alias("node"))
    return reached.join(first, [*CHAIN, "__url"]).select(
        *CHAIN,
        "node",
        (F.col("step") + 1).alias("step"),
        (F.col("reads_before") + (F.col("role") == READ).cast("long")).alias("reads_before"),
    )


def _walk_until_repeat(pages: DataFrame, begin: DataFrame) -> DataFrame:
    """The walks from ``begin`` on, each up to the first response that comes up again."""
    longest = pages.groupBy(*CHAIN).count().agg(F.max("count")).collect()[0][0] or 0
    rounds = max(1, math.ceil(math.log2(longest + 1)))

    jumps = [successor_links(pages, begin).checkpoint(eager=True)]
    for _ in range(1, rounds):
        prev = jumps[-1]
        a, b = prev.alias("a"), prev.alias("b")
        nxt = a.join(b, F.col("a.nxt") == F.col("b.node"), "left").select(
            F.col("a.node").alias("node"),
            F.col("b.nxt").alias("nxt"),
            (F.col("a.reads") + F.coalesce(F.col("b.reads"), F.lit(0))).alias("reads"),
        )
        jumps.append(nxt.checkpoint(eager=True))

    walk = begin
    for k in range(rounds - 1, -1, -1):
        j = jumps[k].filter(F.col("nxt").isNotNull()).alias("j")
        w = walk.alias("w")
        moved = w.join(j, F.col("w.node") == F.col("j.node")).select(
            *[F.col(f"w.{c}") for c in CHAIN],
            F.col("j.nxt").alias("node"),
            (F.col("w.step") + F.lit(2**k)).alias("step"),
            (F.col("w.reads_before") + F.col("j.reads")).alias("reads_before"),
        )
        walk = walk.unionByName(moved).checkpoint(eager=True)

    first_seen = walk.groupBy(*CHAIN, "node").agg(F.min("step").alias("__first"))
    repeats = (
        walk.join(first_seen, [*CHAIN, "node"])
        .filter(F.col("step") > F.col("__first"))
        .groupBy(*CHAIN)
        .agg(F.min("step").alias("__cut"))
    )
    walk = walk.join(repeats, CHAIN, "left").filter(F.col("__cut").isNull() | (F.col("step") < F.col("__cut")))
    return walk.select(*CHAIN, F.col("node").alias("response_id"), "step", "reads_before")


def walk_chains(pages: DataFrame, walked: DataFrame | None = None) -> DataFrame:
    """Every response each chain's walk reaches, without a page cap.

    ``pages`` needs the chain columns, ``response_id``, ``page_no``,
    ``request_url``, ``fetched_at``, ``role`` and ``next_url``.  Returns the
    chain columns, ``response_id``, ``step`` (0-based position on the walk) and
    ``reads_before`` (pages read earlier on the walk).  No response is read
    twice.  A page cap ``n`` keeps the responses with ``reads_before < n``.

    With ``walked``, steps of an earlier call, each of its chains goes on behind its last
    step, and only the new steps are returned.
    """
    parts = []
    if walked is None:
        walked = _walk_until_repeat(pages, chain_starts(pages)).checkpoint(eager=True)
        parts.append(walked)
    while True:
        unread = pages.join(walked, "response_id", "left_anti")
        begin = _next_starts(pages, unread, walked).checkpoint(eager=True)
        if parts and begin.isEmpty():
            break
        steps = _walk_until_repeat(unread.join(begin, CHAIN, "left_semi"), begin).checkpoint(eager=True)
        parts.append(steps)
        walked = walked.unionByName(steps)
    out = parts[0]
    for steps in parts[1:]:
        out = out.unionByName(steps)
    return out
