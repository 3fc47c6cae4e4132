"""Token sequences of near-equal length, packed by Karmarkar-Karp differencing.

Documents become token ids.  Whole windows are cut from the front of long ones;
the rest are dealt to windows by multiway differencing: every piece starts as a
partition with one filled window, and the two partitions with the largest
imbalance are merged, fullest window against emptiest, until one is left.  The
number of windows is the least that could hold the tokens, and rises whenever one
exceeds the capacity.  Pieces are packed a few thousand at a time where they are
read, so no text is shuffled.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import table
from strata.llm.wordwise import wordwise

CAPACITY = 2048
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """A window number for each size such that the windows' sums are near equal."""
    # A partition is (-imbalance, order, sums, trees): sums descending, less the smallest;
    # trees say which pieces a window holds, as nodes of a binary forest; -1 is an empty one.
    left, right = list(range(len(sizes))), [-1] * len(sizes)
    heap = []
    for i, size in enumerate(sizes.tolist()):
        heap.append((-size, i, np.array([size]), np.array([i])))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, a, a_trees = heapq.heappop(heap)
        _, _, b, b_trees = heapq.heappop(heap)
        both = len(a) + len(b) - windows
        if both > 0:  # a's smallest windows meet b's smallest, largest against smallest
            met = a[-both:] + b[-both:][::-1]
            trees = np.arange(len(left), len(left) + both)
            left += a_trees[-both:].tolist()
            right += b_trees[-both:][::-1].tolist()
            sums = np.concatenate([a[:-both], met, b[:-both]])
            trees = np.concatenate([a_trees[:-both], trees, b_trees[:-both]])
        else:
            sums, trees = np.concatenate([a, b]), np.concatenate([a_trees, b_trees])
        ranked = np.argsort(-sums, kind="stable")
        sums, trees = sums[ranked], trees[ranked]
        least = sums[-1] if len(sums) == windows else 0
        heapq.heappush(heap, (int(least - sums[0]), order, sums - least, trees))
    window = np.zeros(len(sizes), np.int64)
    todo = [(int(tree), n) for n, tree in enumerate(heap[0][3])]
    while todo:
        tree, n = todo.pop()
        if tree < len(sizes):
            window[tree] = n
        else:
            todo += [(left[tree], n), (right[tree], n)]
    return window


def near_equal_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Window numbers by :func:`difference` with as few windows as hold every sum within ``capacity``."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = difference(sizes, windows)
        fullest = np.bincount(window, sizes).max()
        if fullest <= capacity:
            return window
        windows += 1 + int(windows * (fullest / capacity - 1) / 4)


class _Packer:
    """Collects pieces and hands them out as Arrow batches, a block of rests at a time."""

    def __init__(self, capacity: int, block: int) -> None:
        self.capacity, self.block = capacity, block
        # Task retries get the same partition number, and so the same sequence ids.
        self.next_sequence = TaskContext.get().partitionId() << 36
        self.whole: list[tuple] = []
        self.rests: list[tuple] = []
        self.held = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        tokens = len(ids) // 4
        for start in range(0, tokens, self.capacity):
            piece = ids[4 * start : 4 * (start + self.capacity)]
            length = len(piece) // 4
            if length == self.capacity:
                self.whole.append((doc_id, start, length, piece, tokens, self.next_sequence, 0))
                self.next_sequence += 1
            else:
                self.rests.append((doc_id, start, length, piece, tokens))
            self.held += length

    def ready(self) -> bool:
        return len(self.rests) >= self.block or self.held > self.block * self.capacity

    def batch(self) -> pa.RecordBatch:
        rows = self.whole
        if self.rests:
            sizes = np.array([piece[2] for piece in self.rests])
            windows = near_equal_windows(sizes, self.capacity)
            filled = np.zeros(windows.max() + 1, np.int64)
            for piece, window in zip(self.rests, windows.tolist(), strict=True):
                rows.append((*piece, self.next_sequence + window, int(filled[window])))
                filled[window] += piece[2]
            self.next_sequence += len(filled)
        self.whole, self.rests, self.held = [], [], 0
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    end_id: int = 1,
    capacity: int = CAPACITY,
    block: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of tokenized documents and their places in sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id, start, length, token_ids, doc_tokens, sequence_id,
    offset``; ``token_ids`` holds the ids as little-endian unsigned 32-bit numbers.
    A document's ids end with ``end_id``, so a null or empty text gives one piece
    with that id alone.  Repeated rows are packed as often as they occur.
    ``tokenizer_file`` is a tokenizers file whose vocabulary drops white space
    (default: ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names); it is read once, here, and sent along.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = wordwise(definition.value)
        packer = _Packer(capacity, block)
        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), batch[1], strict=True):
                packer.add(doc_id, tokenizer.encode(text.as_py() or "") + end)
                if packer.ready():
                    yield packer.batch()
        yield packer.batch()

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(pack, PIECE_SCHEMA)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences, with a checksum for each piece's ids."""
    return pack_documents(table(spark, root, "documents")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
