"""Token sequences filled by a configuration linear program over the lengths of documents.

Documents become token ids, and only those longer than a sequence are cut.  What is left to place is known by
its lengths alone: a histogram.  A configuration is a set of lengths that fits into one sequence, and the program asks for the
fewest configurations that hold the histogram.  Multiplicative weights solve it: each length has a weight,
a knapsack recursion finds the configurations of greatest weight, and lengths that lag behind gain weight.
The amounts are then rounded to whole sequences, and the few pieces left over go where they fit best.

The plan depends on the histogram only, so its size is bounded however many documents there are.  Pieces find their places in it
by their number among the pieces of their length; these numbers come from counts for each input partition, so no length
has to meet in one task, and texts stay where they are read.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored, table
from strata.llm.wordwise import wordwise

CAPACITY = 2048
# Rounds of pricing, the share of a length that one configuration takes at most, and how fast weights follow.
ROUNDS, STEP, RATE = 128, 0.25, 0.02
PIECES = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary, part int, number bigint"

Plan = Counter[tuple[int, ...]]


def heaviest(weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A knapsack recursion: for each room up to the capacity the greatest weight that fits, a length to take for it, and the room that it uses."""
    best = np.zeros(len(weight))
    take, used = np.zeros(len(weight), np.int64), np.zeros(len(weight), np.int64)
    for room in range(1, len(weight)):
        total = best[:room][::-1] + weight[1 : room + 1]
        length = int(total.argmax())
        if total[length] > best[room - 1]:
            best[room], take[room], used[room] = total[length], length + 1, room
        else:
            best[room], take[room], used[room] = best[room - 1], take[room - 1], used[room - 1]
    return best, take, used


def solve(counts: np.ndarray) -> tuple[dict[tuple[int, ...], float], float]:
    """Amounts of configurations that hold the pieces, and a lower bound on the number of sequences.

    ``counts[n]`` is the number of pieces of ``n`` tokens; the last index is the capacity.  Any weights give a bound: all
    pieces' weight over the greatest weight that one sequence holds.
    """
    capacity = len(counts) - 1
    size = np.arange(len(counts)) / capacity
    left, bound = counts.astype(float), 0.0
    amounts: dict[tuple[int, ...], float] = defaultdict(float)
    for _ in range(ROUNDS):
        lengths = np.flatnonzero(left > 1e-9)
        if not len(lengths):
            break
        weight = np.full(len(counts), -1.0)
        weight[lengths] = size[lengths] * np.exp(RATE * left[lengths] / counts[lengths])
        best, take, used = heaviest(weight)
        bound = max(bound, counts[lengths] @ weight[lengths] / best[capacity])
        take, used = take.tolist(), used.tolist()
        # Each length left takes the heaviest company that it can have.
        for length in lengths[::-1].tolist():
            uses, room = {length: 1}, capacity - length
            while take[room]:
                chosen = take[room]
                uses[chosen] = uses.get(chosen, 0) + 1
                room = used[room] - chosen
            amount = min(min(left[n], max(counts[n] * STEP, 1)) / k for n, k in uses.items())
            if amount > 1e-9:
                amounts[tuple(n for n in sorted(uses, reverse=True) for _ in range(uses[n]))] += float(amount)
                for n, k in uses.items():
                    left[n] -= k * amount
    return amounts, bound


def fit_best(counts: np.ndarray) -> Plan:
    """Pieces from the longest down, each put where it leaves the least room; like sequences are filled together."""
    capacity, plan = len(counts) - 1, Counter()
    rooms: list[int] = []
    with_room: defaultdict[int, list] = defaultdict(list)

    def add(room: int, config: tuple[int, ...], uses: int) -> None:
        if not with_room[room]:
            insort(rooms, room)
        with_room[room].append((config, uses))

    for length in np.flatnonzero(counts)[::-1].tolist():
        pieces = int(counts[length])
        while pieces:
            at = bisect_left(rooms, length)
            room, config, uses = capacity, (), pieces
            if at < len(rooms):
                room = rooms[at]
                config, uses = with_room[room].pop()
                if not with_room[room]:
                    del rooms[at]
            copies = min(room // length, pieces)
            filled = min(uses, pieces // copies)
            add(room - copies * length, config + (length,) * copies, filled)
            if config and uses > filled:
                add(room, config, uses - filled)
            pieces -= copies * filled
    for group in with_room.values():
        for config, uses in group:
            plan[config] += uses
    return plan


def plan_sequences(counts: np.ndarray) -> Plan:
    """How many sequences each configuration fills, so that every piece has a place."""
    amounts, _ = solve(counts)
    left, plan = counts.astype(np.int64), Counter()
    parts = []
    for config, amount in amounts.items():
        parts.append((int(amount + 1e-6), config))
        parts.append((amount % 1, config))
    # Whole amounts first, then the largest fractions as long as there are pieces for them.
    for amount, config in sorted(parts, reverse=True):
        uses = Counter(config)
        times = min(int(np.ceil(amount)), *(int(left[n]) // k for n, k in uses.items()))
        if times > 0:
            plan[config] += times
            for n, k in uses.items():
                left[n] -= k * times
    return plan + fit_best(left)


def places(plan: Plan, capacity: int) -> tuple[np.ndarray, ...]:
    """Where the pieces of each length go, in order of length and of the first number that a row holds.

    Returns ``key, copies, sequence, offset``: ``key`` is the length and that number in one, and a configuration takes
    ``copies`` pieces of the length into each sequence from ``sequence`` on.
    """
    taken, sequence, rows = np.zeros(capacity + 1, np.int64), 0, []
    for config, uses in plan.items():
        offset = 0
        for length, copies in Counter(config).items():
            rows.append((length << 48 | int(taken[length]), copies, sequence, offset))
            taken[length] += copies * uses
            offset += copies * length
        sequence += uses
    return tuple(np.array(column, np.int64) for column in zip(*sorted(rows), strict=True))


def cut_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int) -> DataFrame:
    """Documents' token ids, the longer ones cut, with each piece's number among those of its length in a partition."""
    shared, end = docs.sparkSession.sparkContext.broadcast(definition), end_id.to_bytes(4, "little")
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    names = [field.split()[0] for field in PIECES.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = wordwise(shared.value), TaskContext.get().partitionId()
        seen: defaultdict[int, int] = defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1], strict=True):
                ids = tokenizer.encode(text.as_py() or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start : start + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc_id, piece, start // 4, length, own, part, seen[length]))
                    seen[length] += 1
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return docs.mapInArrow(cut, PIECES)


def fill_sequences(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of tokenized documents in as few sequences of at most ``capacity`` tokens as the program finds.

    One row per piece: ``doc_id, piece, start, length, token_ids, ids_crc32, sequence_id, offset``; ``token_ids`` holds the ids
    as little-endian unsigned 32-bit numbers.  A document's ids end with ``end_id``, so a null or empty text gives one piece
    with that id alone.  Only documents longer than a sequence are cut, into whole sequences and a rest.
    Repeated rows are packed as often as they occur; other columns are left out.  An empty table gives no rows.
    ``tokenizer_file`` is a tokenizers file whose vocabulary drops white space (default:
    ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names); it is read once, here, and sent along.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    texts = docs.select(F.col(id_col).cast("bigint"), F.col(text_col))
    pieces = stored(cut_pieces(texts, definition, end_id, capacity), "pieces")
    by_part = stored(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("pieces")), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for length, total in by_part.groupBy("length").agg(F.sum("pieces")).collect():
        counts[length] = total
    plan = plan_sequences(counts) or Counter({(capacity,): 0})
    key, copies, sequence, offset = places(plan, capacity)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        wanted = length.to_numpy() << 48 | number.to_numpy()
        row = np.searchsorted(key, wanted, "right") - 1
        whole, copy = np.divmod(wanted - key[row], copies[row])
        return pd.DataFrame({"sequence_id": sequence[row] + whole, "offset": offset[row] + copy * length.to_numpy()})

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_part.select("part", "length", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("before"))
    # The checksum is taken where ids are read, so that a caller who needs no ids moves none.
    numbered = pieces.withColumn("ids_crc32", F.crc32("token_ids")).join(firsts, ["part", "length"])
    placed = numbered.withColumn("place", place("length", F.col("before") + F.col("number")))
    return placed.select("doc_id", "piece", "start", "length", "token_ids", "ids_crc32", "place.sequence_id", "place.offset")


def filled_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents in as few sequences as possible, with a checksum for each piece's ids."""
    return fill_sequences(table(spark, root, "documents")).drop("token_ids")
