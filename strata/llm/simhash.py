"""Near duplicates by SimHash, linked through vantage-point trees.

Every text gets a 64-bit fingerprint: the majority vote, bit by bit, of its
shingles' hashes.  Distinct fingerprints are partitioned by their Hamming distance
to vantage points: the upper levels of the tree come from a bounded sample and deal
all fingerprints to shards, the lower levels are built inside each shard.  A
fingerprint within reach of a boundary also visits the other side, so every pair
within the distance meets in a shard; all other branches are pruned by the triangle
inequality.  Pairs are checked exactly and become links of a graph, whose connected
components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.components import connected_components, join_labels
from strata.llm.storage import stored, table

SHINGLE_WORDS, MAX_DISTANCE, SEED = 3, 2, 42
SHARD_ROWS = 4096
# The sample that the upper levels are built from, in all and for each shard.
SAMPLE_ROWS, SAMPLE_PER_SHARD = 2**20, 64
# Below so many comparisons, or where a split parts nothing, fingerprints are compared outright.
OUTRIGHT = 2**18
COMPARED_AT_ONCE = 2**22
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# For each byte value, its eight bits from the lowest.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of the text's shingles of ``words`` words (unsigned).

    A-Z count as a-z, words part at ASCII white space.  A shorter text is one
    shingle; a text without words has fingerprint 0.
    """
    parts = (text or "").encode().translate(LOWER).split()
    if not parts:
        return 0
    line = b" ".join(parts)
    if len(parts) <= words:
        return xxh64_intdigest(line, SEED)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-words] + 1])
    digests = [xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts.tolist(), ends[words - 1 :].tolist(), strict=True)]
    octets = np.array(digests, "<u8").view(np.uint8).reshape(-1, 8)
    votes = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BITS for i in range(8)])
    return int(np.packbits(votes * 2 > len(digests), bitorder="little").view("<u8")[0])


def _split(prints: np.ndarray, random: np.random.Generator, reach: int) -> tuple[int, int] | None:
    """A vantage point and radius that part the fingerprints, or None where nothing is gained."""
    vantage = prints[random.integers(len(prints))]
    near = np.cumsum(np.bincount(np.bitwise_count(prints ^ vantage), minlength=65 + 2 * reach))
    radius = int(np.searchsorted(near, len(prints) / 2))
    # An inner side also gets what lies just outside.
    if near[radius] == len(prints) or near[radius + reach] > 0.9 * len(prints):
        return None
    return int(vantage), radius


def _upper_levels(sample: np.ndarray, shards: int, reach: int) -> list[tuple[int, int, int, int]]:
    """Nodes ``(vantage, radius, inner, outer)``; a negative number is a shard."""
    random = np.random.default_rng(SEED)
    nodes: list[tuple[int, int, int, int]] = []
    counter = iter(range(1, len(sample) + 2))

    def grow(prints: np.ndarray, shards: int) -> int:
        split = _split(prints, random, reach) if shards > 1 and len(prints) > 8 else None
        if split is None:
            return -next(counter)
        place = len(nodes)
        nodes.append((*split, 0, 0))
        inside = np.bitwise_count(prints ^ np.uint64(split[0])) <= split[1]
        nodes[place] = (*split, grow(prints[inside], shards // 2), grow(prints[~inside], shards - shards // 2))
        return place

    if grow(sample, shards) < 0:
        return []
    return nodes


def _route(prints: np.ndarray, nodes: list[tuple[int, int, int, int]], reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``row, shard, home`` for every visit: each row is at home once, and a guest where a partner may be."""
    todo = [(0 if nodes else -1, np.arange(len(prints)), np.ones(len(prints), bool))]
    rows, shards, homes = [], [], []
    while todo:
        node, row, home = todo.pop()
        if not len(row):
            continue
        if node < 0:
            rows.append(row)
            shards.append(np.full(len(row), -node))
            homes.append(home)
            continue
        vantage, radius, inner, outer = nodes[node]
        distance = np.bitwise_count(prints[row] ^ np.uint64(vantage)).astype(np.int64)
        # A row at home outside visits the inside too. The other way round isn't needed: its partner comes.
        inside = distance <= radius + reach
        outside = (distance > radius) | (~home & (distance > radius - reach))
        todo.append((inner, row[inside], (home & (distance <= radius))[inside]))
        todo.append((outer, row[outside], home[outside]))
    empty = np.empty(0, np.int64)
    return np.concatenate([empty, *rows]), np.concatenate([empty, *shards]), np.concatenate([empty.astype(bool), *homes])


def link_shard(prints: np.ndarray, home: np.ndarray, reach: int) -> np.ndarray:
    """For each fingerprint, the first of its group; a link needs one side at home and ``reach`` bits at most."""
    random = np.random.default_rng(SEED)
    label = np.arange(len(prints))
    todo = [(np.flatnonzero(home), np.flatnonzero(~home))]
    while todo:
        own, guests = todo.pop()
        every = np.concatenate([own, guests])
        split = _split(prints[own], random, reach) if len(own) * len(every) > OUTRIGHT else None
        if split is not None:
            vantage, radius = np.uint64(split[0]), split[1]
            a = np.bitwise_count(prints[own] ^ vantage).astype(np.int64)
            b = np.bitwise_count(prints[guests] ^ vantage).astype(np.int64)
            crossing = own[(a > radius) & (a <= radius + reach)]
            todo.append((own[a <= radius], np.concatenate([crossing, guests[b <= radius + reach]])))
            todo.append((own[a > radius], guests[b > radius - reach]))
            continue
        step = max(1, COMPARED_AT_ONCE // max(1, len(every)))
        for start in range(0, len(own), step):
            some = own[start : start + step]
            i, j = np.nonzero(np.bitwise_count(prints[some][:, None] ^ prints[every]) <= reach)
            label = join_labels(label, some[i], every[j])
    return label


def simhash_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, print`` for every row; the unsigned fingerprint is stored as a signed number."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), words) for text in batch[1]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(found.view(np.int64))], ["doc_id", "print"])

    return docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(prints, "doc_id bigint, print bigint")


def link_fingerprints(distinct: DataFrame, reach: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``reach`` bits of each other.

    ``distinct`` has each ``print`` once, with the ``first_id`` that stands for it.  Of a
    group in a shard only the links to its first member come out, not all pairs.
    """
    count = distinct.count()
    shards = max(1, min(-(-count // SHARD_ROWS), SAMPLE_ROWS // SAMPLE_PER_SHARD))
    share = min(1.0, shards * SAMPLE_PER_SHARD / max(1, count))
    picked = F.pmod(F.xxhash64("print"), F.lit(2**30)) < int(share * 2**30)
    sample = np.sort(distinct.where(picked).select("print").toPandas()["print"].to_numpy(np.int64)).view(np.uint64)
    nodes = distinct.sparkSession.sparkContext.broadcast(_upper_levels(sample, shards, reach))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, shard, home = _route(batch[0].to_numpy().view(np.uint64), nodes.value, reach)
            dealt = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(home), *dealt.columns], ["shard", "home", "print", "first_id"])

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        ids = shard["first_id"].to_numpy()
        label = link_shard(shard["print"].to_numpy(np.int64).view(np.uint64), shard["home"].to_numpy(bool), reach)
        moved = label != np.arange(len(label))
        return pd.DataFrame({"a": ids[moved], "b": ids[label[moved]]})

    dealt = distinct.select("print", "first_id").mapInArrow(deal, "shard bigint, home boolean, print bigint, first_id bigint")
    return dealt.groupBy("shard").applyInPandas(link, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest id that links lead to.  Null and empty texts have
    fingerprint 0 and are linked like any others.  Rows may repeat an id; a row without an id
    gets its group's component and never names one.
    """
    prints = stored(simhash_fingerprints(docs, words, id_col, text_col), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = link_fingerprints(distinct.where("first_id IS NOT NULL"), max_distance)
    groups = distinct.join(connected_components(links), F.col("first_id") == F.col("node"), "left")
    groups = groups.select("print", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(groups, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    return near_duplicates(table(spark, root, "documents"))
