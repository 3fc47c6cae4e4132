"""Exact duplicates, found by merging sorted runs of text digests in a tree.

Each input partition reduces its rows to a run: one entry per digest, in digest
order, with the smallest document id and the number of copies.  In every round,
``FAN_IN`` neighbouring runs meet and are merged, so a text with any number of
copies reaches a task as at most ``FAN_IN`` entries.  Runs are cut into slices
by digest, and a slice is merged on its own: no task sees a whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored, table

# Column that numbers rows inside a pipeline stage.
ROW = "__row_of_stage"
FAN_IN = 16
SLICES = 4096
# Stands in for a null id while ids are compared.
NO_ID = 2**63 - 1
RUN_KEY = ["run", "slice", "digest", "proof"]
RUN_SCHEMA = "run int, slice int, digest binary, proof bigint, keep_id bigint, group_size bigint"


def normalized_text(text: str = "text"):
    """The text with each stretch of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _merge_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for each key of a sorted stream: smallest id, summed copies."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows], promote_options="default")
        rows = rows.combine_chunks()
        if not rows.num_rows:
            continue
        new = np.ones(rows.num_rows, bool)
        new[1:] = False
        for key in RUN_KEY:
            column = rows[key]
            new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy()
        first = np.flatnonzero(new)
        ids = rows["keep_id"].fill_null(NO_ID).to_numpy()
        merged = rows.take(pa.array(first))
        least, copies = np.minimum.reduceat(ids, first), np.add.reduceat(rows["group_size"].to_numpy(), first)
        merged = merged.set_column(4, "keep_id", pa.array(least)).set_column(5, "group_size", pa.array(copies))
        # The last entry may go on in the next batch.
        yield from merged[:-1].to_batches()
        held = merged[-1:]
    if held is not None:
        yield from held.to_batches()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which document stays for each text: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when :func:`normalized_text` is; the smallest id stays.  A
    second, independent hash goes along with the SHA-256 digest, so two texts
    count as one only if both agree.  One row per input row.  Rows that repeat an id
    share its decision; a null id never wins over another and is not kept.
    """
    text = normalized_text(text_col)
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text")).select(
        "doc_id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.xxhash64("text").alias("proof"),
        F.spark_partition_id().alias("run"),
    )
    rows = stored(rows, "digests")
    runs = rows.select(
        "run",
        F.pmod("proof", F.lit(SLICES)).cast("int").alias("slice"),
        "digest",
        "proof",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("bigint").alias("group_size"),
    )
    count = (rows.agg(F.max("run")).first()[0] or 0) + 1
    runs = runs.sortWithinPartitions(*RUN_KEY).mapInArrow(_merge_run, RUN_SCHEMA)
    while True:
        runs = runs.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))
        runs = runs.repartition("run", "slice").sortWithinPartitions(*RUN_KEY).mapInArrow(_merge_run, RUN_SCHEMA)
        if count <= FAN_IN:
            break
        count = -(-count // FAN_IN)
    joined = rows.join(runs.select("digest", "proof", "keep_id", "group_size"), ["digest", "proof"])
    keep_id = F.when(F.col("keep_id") != F.lit(NO_ID), F.col("keep_id"))
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        "group_size",
        F.coalesce(F.col("doc_id") == keep_id, F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def keep_listed(docs: DataFrame, decisions: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rows that ``decisions`` doesn't keep, all columns unchanged.

    Only the dropped ids are joined, from a stored table whose size Spark knows:
    a short list is broadcast and the texts stay where they are.
    """
    dropped = stored(decisions.where("not kept").select(F.col("doc_id").alias("dropped_id")).distinct(), "dropped")
    return docs.join(dropped, docs[id_col].eqNullSafe(dropped["dropped_id"]), "left_anti")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a stored column :data:`ROW` that no two rows share, whatever their ids."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def keep_one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """One row of :func:`numbered` ``docs`` for each group: the one with the smallest id, null ids last.

    ``groups`` has the column :data:`ROW` and ``group`` for every row.  Rows are told apart by their number, so a
    repeated or missing id takes no other row along.
    """
    groups = stored(groups.join(docs.select(ROW, "doc_id"), ROW), "grouped-rows")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = groups.groupBy("group").agg(F.min_by(ROW, order).alias(ROW))
    dropped = stored(groups.join(first, ROW, "left_anti").select(ROW), "dropped")
    return docs.join(dropped, ROW, "left_anti").drop(ROW)


def duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the id of the equal text that stays, and the number of copies."""
    return exact_duplicates(table(spark, root, "documents"))
