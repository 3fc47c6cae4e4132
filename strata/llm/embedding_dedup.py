"""Near-duplicate vectors by p-stable hashing for Euclidean distance.

Vectors of equal label are brought to length one, projected on random Gaussian
directions and cut into intervals.  The intervals of several projections make a
bucket; several tables of buckets make it all but certain that close vectors meet
once.  Vectors in a bucket are compared exactly, in double precision, and a pair
counts in the first table that it meets in.

Equal vectors are compared once and counted as often as they occur.  A crowded bucket is
cut into parts, and every two parts are compared in a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components, join_labels
from strata.llm.storage import stored, table

LEAST_COSINE = 0.93
# Share of the pairs at the least cosine that the tables find at least; closer pairs are found more surely.
RECALL = 0.998
WIDTH = 4.0
SEED = 7
# Rows in a bucket that the number of projections aims at, and those that one comparison takes.
USUAL_BUCKET, LARGEST_PART = 64, 2048
GROUP_ROWS = 8192


def same_interval(distance: float, width: float = WIDTH) -> float:
    """The chance that a projection puts two vectors at this distance into one interval."""
    x = width / distance
    return math.erf(x / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * x) * (1 - math.exp(-x * x / 2))


def table_plan(rows: int, least_cosine: float = LEAST_COSINE, recall: float = RECALL) -> tuple[int, int]:
    """``projections, tables`` for so many vectors of one label."""
    far, near = same_interval(math.sqrt(2)), same_interval(math.sqrt(2 - 2 * least_cosine))
    projections = max(1, math.ceil(math.log(max(1, rows / USUAL_BUCKET)) / -math.log(far)))
    return projections, max(1, math.ceil(math.log(1 - recall) / math.log(1 - near**projections)))


def _directions(size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng([SEED, size])
    return random.standard_normal((size, count)), random.uniform(0, WIDTH, count)


def _unit(vectors: np.ndarray) -> np.ndarray:
    rows = vectors.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _compare(rows: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For the rows of one bucket: links to other vectors, and the first row of each one's group."""
    unit, copies = _unit(_matrix(rows["vector"])), rows["copies"].to_numpy()
    earlier = _matrix(rows["earlier"]).T
    part, across = rows["part"].to_numpy(), pc.any(rows["off"]).as_py()
    links, label = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for start in range(0, len(rows), 512):
        linked = unit[start : start + 512] @ unit.T >= least
        np.fill_diagonal(linked[:, start:], False)
        if across:
            linked &= part[start : start + 512, None] != part
        i, j = np.nonzero(linked)
        i += start
        # Few pairs are close, so only these are looked up in the tables before.
        for codes in earlier:
            new = codes[i] != codes[j]
            i, j = i[new], j[new]
        np.add.at(links, i, copies[j])
        label = join_labels(label, i, j)
    return links, label


def link_vectors(
    vectors: DataFrame,
    least_cosine: float = LEAST_COSINE,
    recall: float = RECALL,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row.

    Vectors link when their labels are equal and not null and their cosine is
    ``least_cosine`` or more; vectors of different length never link.  Vectors that are null, empty, zero or hold
    null or non-finite components link with nothing.  ``component_id`` is the smallest id that
    links lead to, and ``kept`` marks the row that has it.  Repeated rows link with each other.
    """
    vector = F.col(vector_col)
    usable = (
        F.col(label_col).isNotNull()
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0)
    )
    rows = vectors.select(
        F.col(id_col).alias("vec_id"),
        F.when(usable, F.struct(F.col(label_col).alias("label"), F.size(vector).alias("size"))).alias("kind"),
        F.when(usable, vector).alias("vector"),
    )
    rows = stored(rows.withColumns({"key": F.xxhash64("kind", "vector"), "check": F.hash("vector", "kind")}), "vectors")
    distinct = rows.where("kind IS NOT NULL").groupBy("key", "check").agg(
        F.first("kind").alias("kind"),
        F.first("vector").alias("vector"),
        F.min("vec_id").alias("first_id"),
        F.count(F.lit(1)).alias("copies"),
    )
    distinct = stored(distinct, "distinct-vectors")
    largest = distinct.groupBy("kind").count().agg(F.max("count")).first()[0] or 1
    projections, tables = table_plan(largest, least_cosine, recall)

    # Single precision stays as it is, as vectors are most of what is shuffled.
    held = "float" if distinct.schema["vector"].dataType.elementType.typeName() == "float" else "double"

    def bucket_codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = pd.Series([None] * len(batch), index=batch.index, dtype=object)
            for size, some in batch.groupby(batch["vector"].map(len)):
                directions, shifts = _directions(size, projections * tables)
                intervals = np.floor((_unit(np.stack(some["vector"])) @ directions + shifts) / WIDTH).astype(np.int64)
                mixed = np.zeros((len(some), tables), np.int64)
                for i in range(projections):
                    mixed = mixed * 1_000_003 + intervals[:, i * tables : (i + 1) * tables]
                codes[some.index] = list(mixed)
            yield batch.assign(codes=codes)

    hashed = distinct.select("first_id", "copies", "vector", F.xxhash64("kind").alias("kind_key")).mapInPandas(
        bucket_codes, f"first_id bigint, copies bigint, vector array<{held}>, kind_key bigint, codes array<bigint>"
    )
    hashed = stored(hashed, "vector-buckets")
    meets = hashed.select("*", F.posexplode("codes").alias("place", "code")).withColumn("earlier", F.slice("codes", 1, F.col("place"))).drop("codes")
    bucket = F.xxhash64("kind_key", "place", "code")
    sizes = stored(hashed.select("kind_key", F.posexplode("codes").alias("place", "code")).groupBy(bucket.alias("bucket")).count().where("count > 1"), "bucket-sizes")
    meets = meets.withColumn("bucket", bucket).join(sizes, "bucket")
    # A row meets the other rows of its own part, and in turn those of every other part.
    parts = F.ceil(F.col("count") / LARGEST_PART).cast("int")
    own = F.pmod(F.xxhash64("first_id"), parts).cast("int")
    meets = meets.withColumn("part", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    meeting = F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))
    total = sizes.agg(F.sum("count")).first()[0] or 1
    meets = meets.select(
        "first_id", "copies", "vector", "earlier", "part", (F.col("part") != F.col("other")).alias("off"), meeting.alias("meeting")
    ).withColumn("task", F.pmod("meeting", F.lit(-(-total // GROUP_ROWS))))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("meeting")
        ends = [*(np.flatnonzero(np.diff(rows["meeting"].to_numpy())) + 1).tolist(), len(rows)]
        found = [pa.schema([(name, pa.int64()) for name in ("first_id", "links", "peer")]).empty_table()]
        for start, end in zip([0, *ends], ends, strict=False):
            if end - start > 1:
                some = rows.slice(start, end - start)
                links, label = _compare(some, least_cosine)
                if links.any():
                    ids = some["first_id"]
                    found.append(pa.table({"first_id": ids, "links": links, "peer": ids.take(label)}).filter(links > 0))
        return pa.concat_tables(found)

    found = stored(meets.groupBy("task").applyInArrow(compare, "first_id bigint, links bigint, peer bigint"), "vector-links")
    links = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("first_id", "peer"))
    distinct = distinct.join(links, "first_id", "left").join(groups, F.col("first_id") == F.col("node"), "left").select(
        "key",
        "check",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"),
    )
    joined = rows.join(distinct, ["key", "check"], "left")
    linked = F.col("kind").isNotNull()
    component = F.when(linked, F.col("component_id")).otherwise(F.col("vec_id"))
    return joined.select(
        "vec_id",
        F.when(linked, F.col("n_links")).otherwise(F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every vector with its number of near duplicates of equal label and their group."""
    return link_vectors(table(spark, root, "embeddings"))
