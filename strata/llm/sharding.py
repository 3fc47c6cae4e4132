"""Shards of near-equal size that keep equal texts together.

Texts are ordered by a 64-bit hash; the rows of one hash value are an atomic
group.  The smallest shard capacity for which the ordered groups fit into the
given number of shards is found by binary search with a greedy check, and the
order is cut there.  The search works on sums over stretches of the order, and
only stretches that a cut may fall into are split further, so the driver holds a
few thousand sums however many groups there are.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored, table

# Bits of the hash that tell stretches apart: at first, and more in each round, up to all 64.
FIRST_BITS, MORE_BITS = 10, 6


def _stretches(groups: DataFrame, bits: int, within: list[int] | None = None) -> list[tuple]:
    """``(first hash, last hash, size)`` by the leading ``bits`` of the hash, in order."""
    lead = F.shiftright("place", 64 - bits)
    if within is not None:
        outer = F.shiftright("place", 64 - bits + MORE_BITS)
        groups = groups.where(outer.isin(within))
    rows = groups.groupBy(lead.alias("lead")).agg(F.min("place"), F.max("place"), F.sum("size"))
    return sorted((r[1], r[2], int(r[3]), r[0], bits) for r in rows.collect())


class _Line:
    """Known cut positions along the ordered groups, and what lies between them."""

    def __init__(self, parts: list[tuple]) -> None:
        self.parts = parts
        self.ends = [0, *accumulate(p[2] for p in parts)]

    def open(self, i: int) -> bool:
        return i < len(self.parts) and self.parts[i][0] != self.parts[i][1]

    def reach(self, start: int, capacity: int, hopeful: bool) -> int:
        """How far a shard gets: to a known cut, or hopefully into an open stretch."""
        i = bisect_right(self.ends, start + capacity) - 1
        return min(start + capacity, self.ends[-1]) if hopeful and self.open(i) else self.ends[i]

    def walk(self, capacity: int, shards: int, hopeful: bool) -> list[int]:
        at, cuts = 0, []
        for _ in range(shards):
            at = self.reach(at, capacity, hopeful)
            cuts.append(at)
        return cuts

    def least(self, shards: int, hopeful: bool) -> int:
        """The smallest capacity at which the greedy walk reaches the end."""
        low, high = -(-self.ends[-1] // shards), self.ends[-1]
        while low < high:
            middle = (low + high) // 2
            if self.walk(middle, shards, hopeful)[-1] == self.ends[-1]:
                high = middle
            else:
                low = middle + 1
        return low

    def level(self, capacity: int, shards: int) -> list[int]:
        """Cuts near equal shares of what is left, each shard within ``capacity``.

        ``earliest[n]`` is the first cut after which the rest fits into n shards.
        """
        earliest = [self.ends[-1]]
        for _ in range(shards - 1):
            i = bisect_right(self.ends, earliest[-1] - capacity - 1)
            earliest.append(self.ends[min(i, len(self.ends) - 1)])
        at, cuts = 0, []
        for left in range(shards, 1, -1):
            target = at + (self.ends[-1] - at) / left
            i = bisect_right(self.ends, target) - 1
            nearest = min(self.ends[i : i + 2], key=lambda x: abs(x - target))
            at = max(earliest[left - 1], min(nearest, self.reach(at, capacity, False)))
            cuts.append(at)
        return cuts


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """The first hash of every shard but the first, for rows ``(place, size)``."""
    line = _Line(_stretches(groups, FIRST_BITS))
    while True:
        low, high = line.least(shards, True), line.least(shards, False)
        spans = list(zip(line.walk(low, shards, False), line.walk(high, shards, True), strict=True))
        spans += [(cut, cut) for cut in line.level(high, shards)]
        near = set()
        for first, last in spans:
            i = max(0, bisect_right(line.ends, first) - 2)
            while i < len(line.parts) and line.ends[i] <= last:
                near.add(i)
                i += 1
        split = [line.parts[i] for i in sorted(near) if line.open(i)]
        if not split:
            starts = [p[0] for p in line.parts] + [2**63 - 1]
            return [starts[line.ends.index(cut)] for cut in line.level(high, shards)]
        bits = min(p[4] for p in split)
        chosen = {p[3] for p in split if p[4] == bits}
        rest = [p for p in line.parts if p[4] != bits or p[3] not in chosen]
        line = _Line(sorted(rest + _stretches(groups, bits + MORE_BITS, sorted(chosen))))


def balanced_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A shard and a gapless slot in it for every row.

    Returns ``doc_id, size, text_crc32, shard, slot``.  A row's size is its text's
    UTF-8 length plus 8 bytes for the id; a null text has none.  Equal texts share
    a shard.  Rows that repeat an id are placed like any others.  A group larger than an
    equal share fills a shard of its own, and sets the capacity.
    """
    text = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("place"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("line"),
    )
    rows = stored(rows, "sizes")
    cuts = minimax_cuts(rows.select("place", "size"), shards) if not rows.isEmpty() else []
    shard = sum((F.when(F.col("place") >= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    rows = rows.withColumn("shard", shard.cast("int"))
    # Slots count within an input partition and go on where the partition before ended,
    # so neither a shard nor a text with many copies has to meet in one task.
    by_part = rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_part.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    own = F.row_number().over(Window.partitionBy("part", "shard").orderBy("line")) - 1
    return rows.withColumn("own", own).join(offsets, ["part", "shard"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("own")).alias("slot")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    return balanced_shards(table(spark, root, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
