"""Hard negatives for contrastive training, found with R-trees over embeddings.

For each anchor, the nearest rows of its own label are its positives.  A hard negative of such a pair has another label and
scores close to the positive, but not so close that its label may be wrong: between two shares of the positive's score.

Rows are packed by sort-tile-recursion: Spark cuts them into slabs of near-equal size, by label and first component, and
each task goes on inside its slab, one component after another, down to leaves of a few hundred rows.  The smallest and largest components of a
box bound the scores in it.  A search takes the most promising box first and leaves out those
that lie outside the wanted scores, or below the last row it would still return.

Anchors are a stated share of the rows.  They meet all slabs in blocks, so neither the anchors nor a large label gathers in one task.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored, table

SLAB_ROWS, BLOCK_ANCHORS = 16384, 4096
LEAF_ROWS, FANOUT = 256, 8
FOUND = "anchor bigint, pair int, vec_id bigint, row bigint, score bigint"


def tile(points: np.ndarray, rows: np.ndarray, leaf: int = LEAF_ROWS) -> list[np.ndarray]:
    """The rows in leaves of ``leaf`` at most: halved by the component that spreads most, as often as it takes."""
    if len(rows) <= leaf:
        return [rows]
    own = points[rows]
    order = np.argsort(own[:, (own.max(axis=0) - own.min(axis=0)).argmax()], kind="stable") if own.shape[1] else np.arange(len(rows))
    half = leaf * (-(-len(rows) // leaf) // 2)
    return tile(points, rows[order[:half]], leaf) + tile(points, rows[order[half:]], leaf)


@dataclass
class Box:
    """A node: the least and greatest components below it, and its boxes or, in a leaf, its rows."""

    low: np.ndarray
    high: np.ndarray
    inner: list[Box] | None = None
    rows: np.ndarray | None = None

    def __post_init__(self) -> None:
        if self.inner:
            self.lows, self.highs = np.stack([b.low for b in self.inner]), np.stack([b.high for b in self.inner])

    def bounds(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score that each inner box allows."""
        up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
        return self.lows @ up + self.highs @ down, self.highs @ up + self.lows @ down


def pack(points: np.ndarray) -> Box:
    """An R-tree over the points."""
    level = [Box(points[rows].min(axis=0), points[rows].max(axis=0), rows=rows) for rows in tile(points, np.arange(len(points)))]
    while len(level) > 1 or level[0].rows is not None:
        groups = [level[i : i + FANOUT] for i in range(0, len(level), FANOUT)]
        level = [Box(np.min([b.low for b in g], axis=0), np.max([b.high for b in g], axis=0), g) for g in groups]
    return level[0]


def search(
    tree: Box, points: np.ndarray, ids: np.ndarray, anchor: np.ndarray, least: np.ndarray, most: np.ndarray, count: int, without: int = -1
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window ``least`` to ``most``, the ``count`` best-scoring points in it, with their scores.

    Higher scores come first, and smaller ids among equal ones.  The point numbered ``without`` is passed over.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, points.dtype)) for _ in least]
    floor = least.copy()
    queue, order = [(0, 0, tree)], 0
    while queue:
        bound, _, box = heapq.heappop(queue)
        if box is not tree and -bound < floor.min():
            break
        if box.inner:
            low, high = box.bounds(anchor)
            wanted = ((high[:, None] >= floor) & (low[:, None] <= most)).any(axis=1)
            for i in np.flatnonzero(wanted).tolist():
                order += 1
                heapq.heappush(queue, (-high[i], order, box.inner[i]))
            continue
        score = points[box.rows] @ anchor
        fits = (score >= floor[:, None]) & (score <= most[:, None])
        for window in np.flatnonzero(fits.any(axis=1)).tolist():
            new = np.flatnonzero(fits[window])
            rows, scores = np.append(found[window][0], box.rows[new]), np.append(found[window][1], score[new])
            if without >= 0:
                scores, rows = scores[rows != without], rows[rows != without]
            best = np.lexsort((ids[rows], -scores))[:count]
            found[window] = rows[best], scores[best]
            if len(best) == count:
                floor[window] = scores[best[-1]]
    return found


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), size)


def _exact(*matrices: np.ndarray) -> list[np.ndarray]:
    """The whole numbers as floats where all sums stay exact, else as Python's integers."""
    peak = max(max(abs(int(m.max(initial=0))), abs(int(m.min(initial=0)))) for m in matrices)
    kind = np.float64 if peak * peak * max(1, matrices[0].shape[1]) < 2**53 else object
    return [m.astype(kind) for m in matrices]


def _search_slabs(rows: DataFrame, anchors: DataFrame, slabs: Column, blocks: int, count: int, same_label: bool) -> DataFrame:
    """Each anchor's best rows in every slab named, for each of its windows."""

    def meet(slab: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if slab.num_rows and asked.num_rows:
            slab_kind, asked_kind = (list(zip(t["size"].to_pylist(), t["label"].to_pylist(), strict=True)) for t in (slab, asked))
            for kind in sorted(set(slab_kind)):
                own = slab.filter(pa.array([k == kind for k in slab_kind]))
                for_kind = asked.filter(pa.array([k[0] == kind[0] and (k[1] == kind[1]) == same_label for k in asked_kind]))
                if not for_kind.num_rows:
                    continue
                points, wanted = _exact(_matrix(own["vector"], kind[0]), _matrix(for_kind["vector"], kind[0]))
                ids, numbers = own["vec_id"].to_numpy(), own["row"].to_numpy()
                place, tree = {n: i for i, n in enumerate(numbers.tolist())}, pack(points)
                windows = zip(for_kind["least"].to_pylist(), for_kind["most"].to_pylist(), strict=True)
                for anchor, vector, (least, most) in zip(for_kind["row"].to_pylist(), wanted, windows, strict=True):
                    limits = np.array(least, points.dtype), np.array(most, points.dtype)
                    best = search(tree, points, ids, vector, *limits, count, place.get(anchor, -1))
                    for pair, (chosen, scores) in enumerate(best):
                        scores = [int(s) for s in scores]
                        out += zip([anchor] * len(chosen), [pair] * len(chosen), ids[chosen].tolist(), numbers[chosen].tolist(), scores, strict=True)
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*out, strict=True) if out else [[]] * len(kinds)
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [f.split()[0] for f in FOUND.split(", ")])

    block = F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")
    asked = anchors.withColumn("block", block).withColumn("slab", F.explode(slabs))
    met = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = met.groupBy("slab", "block").cogroup(asked.groupBy("slab", "block")).applyInArrow(meet, FOUND)
    best_first = Window.partitionBy("anchor", "pair").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, for every anchor and positive.

    Components count in steps of ``1 / scale``, rounded down, which makes a score, the inner product of two rows, a whole number.  An anchor's
    positives are the ``positives`` rows of its label that score highest with it; ties go by smaller ids.
    Negatives are the highest-scoring rows of other labels from ``least_percent`` to ``most_percent`` of the positive's score; a pair without any
    gives no row.

    Rows take no part whose label or vector is null or that hold null or non-finite components, and vectors of
    different length don't meet.  Rows that repeat an id count as rows of their own.  Scores have to fit into 64 bits.
    """
    vector = F.col(vector_col)
    usable = (
        F.col(id_col).isNotNull()
        & F.col(label_col).isNotNull()
        & vector.isNotNull()
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    rows = vectors.where(usable).select(
        F.col(id_col).cast("bigint").alias("vec_id"),
        F.col(label_col).cast("string").alias("label"),
        F.size(vector).alias("size"),
        whole.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = stored(rows, "whole-vectors")
    # Equal components are told apart by a hash, so copies of one vector fill several slabs.
    slabs = -(-rows.count() // SLAB_ROWS) or 1
    rows = rows.repartitionByRange(slabs, "size", "label", F.get("vector", F.lit(0)), F.xxhash64("row"))
    rows = stored(rows.withColumn("slab", F.spark_partition_id()), "slabs")
    kinds = rows.groupBy("size", "label").agg(F.min("slab").alias("first"), F.max("slab").alias("last"))
    last_slab = kinds.agg(F.max("last")).first()[0] or 0
    anchors = stored(rows.where("is_anchor").drop("slab", "is_anchor").join(kinds, ["size", "label"]), "anchors")
    blocks = -(-anchors.count() // BLOCK_ANCHORS) or 1
    rows = rows.drop("is_anchor")

    far = F.array(F.lit(2**62).cast("bigint"))
    open_window = anchors.withColumns({"least": F.transform(far, lambda x: -x), "most": far})
    found = _search_slabs(rows, open_window, F.sequence("first", "last"), blocks, positives, True)
    pairs = found.select(F.col("anchor").alias("row"), F.struct("rank", F.col("vec_id").alias("id"), "score").alias("positive"))
    pairs = pairs.groupBy("row").agg(F.array_sort(F.collect_list("positive")).alias("positives"))

    def limit(percent: int, up: bool) -> Column:
        """The share of each positive's score as a whole number, rounded into the window."""
        return F.transform("positives", lambda p: (F.ceil if up else F.floor)(p.score.cast("decimal(20,0)") * percent / 100).cast("bigint"))

    paired = stored(anchors.join(pairs, "row").withColumns({"least": limit(least_percent, True), "most": limit(most_percent, False)}), "positives")
    # Slabs between the first and last of a label hold no other label.
    others = F.filter(F.sequence(F.lit(0), F.lit(last_slab)), lambda s: (s <= F.col("first")) | (s >= F.col("last")))
    mined = _search_slabs(rows, paired.drop("positives"), others, blocks, negatives, False)
    known = paired.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"), "positives")
    positive = F.get("positives", F.col("pair"))
    return mined.join(known, "anchor").select(
        "anchor_id",
        positive["id"].alias("positive_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
