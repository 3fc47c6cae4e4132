"""Scoring texts with a hidden Markov model of words.

The hidden states follow each other and emit words.  A text's score is its log probability by the
scaled forward recursion, and is exact.

Texts are encoded once, in blocks, as numbers into each block's own word list.  The vocabulary is
dealt to shelves by the words' hashes, about one shelf per block, so no task holds it whole and a
frequent word takes one place per block, not one per occurrence.  The words are compared once.  From then
on blocks and shelves exchange arrays in a fixed order: Baum-Welch training sends each block's expected
counts to the shelves, which add them up and send every block the sums of its own words.
What doesn't change, the texts and the words' places, is dealt to blocks and shelves once; only counts travel in every pass.
Counts of words are exact; between passes, a state's share in a word's count is kept in half precision.

Each pass is stored in the shared folder, and the one before it is then removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from strata.llm.storage import LatestPass, bucketed, short_lived_shuffles, stored, table

STATES, PASSES = 6, 16
# Training reads texts as stretches of so many tokens; scoring reads them whole.
STRETCH = 64
PART = 2**14 * STRETCH
# The recursion takes so many stretches at once: few enough for a processor's cache.
TILE = 2**12
BLOCK_BYTES, BLOCK_DOCUMENTS = 2**26, 2**15
# The end of a text is a token, and no word is empty.  It is number 0 in every block.
END = ""
BLOCK_FIELDS = {
    "block": pa.int64(),
    "number": pa.int32(),
    "learned": pa.bool_(),
    "ids": pa.list_(pa.int64()),
    "lengths": pa.list_(pa.int32()),
    "words": pa.binary(),
    "word": pa.string(),
    "uses": pa.int64(),
}
BLOCK_SCHEMA = "block bigint, number int, learned boolean, ids array<bigint>, lengths array<int>, words binary, word string, uses bigint"


# What a shelf and a block have in common: the words' numbers in the block, their places on the shelf, their uses in
# the block's learned texts and their counts in all of them.
PLACE_SCHEMA = "shelf bigint, block bigint, numbers binary, places binary, uses binary, counts binary, shares binary, sums array<double>"
# The same arrays as a pass sends them, compressed: numbers and counts to the blocks, places and uses to the shelves.
PACKED = ["shelf", "block", "size", "here", "there"]
PACKED_SCHEMA = "shelf bigint, block bigint, size int, here binary, there binary"
# The states' shares in the counts of the same words.  One row of each block, or shelf, also carries what is added up over all:
# moves between states, words and ends of texts in each state, tokens, and distinct words.
SHARE_SCHEMA = "shelf bigint, block bigint, shares binary, sums array<double>"
SUMS = STATES * STATES + 2 * STATES + 2
SCORE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("learned", pa.bool_()),
        ("n_tokens", pa.int64()),
        ("n_known", pa.int64()),
        ("train_tokens", pa.int64()),
        ("base_score", pa.float64()),
        ("score", pa.float64()),
    ]
)


def _rows(block: int, **columns) -> pa.RecordBatch:
    size = len(next(iter(columns.values())))
    columns["block"] = np.full(size, block)
    arrays = [pa.array(columns[n], k) if n in columns else pa.nulls(size, k) for n, k in BLOCK_FIELDS.items()]
    return pa.RecordBatch.from_arrays(arrays, list(BLOCK_FIELDS))


def _inverse(order: np.ndarray) -> np.ndarray:
    """Where each number stands in ``order``."""
    places = np.empty(len(order), np.intp)
    places[order] = np.arange(len(order))
    return places


def _encoded(block: int, parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One block: its documents as word numbers, and the words they stand for."""
    docs = pa.Table.from_batches(parts).combine_chunks()
    texts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(docs["text"], "")))
    words, owners = pc.list_flatten(texts), pc.list_parent_indices(texts)
    real = pc.greater(pc.binary_length(words), 0)
    words, owners = words.filter(real).combine_chunks(), owners.filter(real).to_numpy()
    coded = words.dictionary_encode()
    lengths = np.bincount(owners, minlength=len(docs))
    tokens = np.insert(coded.indices.to_numpy() + np.int32(1), np.cumsum(lengths), 0)
    lengths += 1
    learned, ids = pc.fill_null(docs["learned"], False).to_numpy(), docs["doc_id"].to_pylist()
    known = pa.concat_arrays([pa.array([END]), coded.dictionary.cast(pa.string())])
    uses = np.bincount(tokens[np.repeat(learned, lengths)], minlength=len(known))
    # Frequent words get neighbouring numbers, so that what is kept for them stays in a processor's cache.
    order = np.append(0, np.argsort(-uses[1:], kind="stable") + 1)
    tokens, uses, known = _inverse(order).astype(np.int32)[tokens], uses[order], known.take(pa.array(order))
    texts = np.split(tokens, np.cumsum(lengths)[:-1])
    for kind in (True, False):
        chosen = np.flatnonzero(learned == kind).tolist()
        for start in range(0, len(chosen), 1024):
            some = chosen[start : start + 1024]
            packed = pa.compress(np.concatenate([texts[i] for i in some]), "zstd", asbytes=True)
            yield _rows(block, number=[start], learned=[kind], ids=[[ids[i] for i in some]], lengths=[lengths[some]], words=[packed])
    yield _rows(block, word=known, number=np.arange(len(known)), uses=uses)


def encode_documents(docs: DataFrame) -> DataFrame:
    """Two kinds of rows per block: up to 1,024 documents ``(number, learned, ids, lengths, words)`` and a word ``(word, number, uses)``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for start in range(0, len(batch), 256):
                parts.append(batch.slice(start, 256))
                size += pc.sum(pc.binary_length(parts[-1]["text"])).as_py() or 0
                if size >= BLOCK_BYTES or len(parts) * 256 >= BLOCK_DOCUMENTS:
                    yield from _encoded(block, parts)
                    block, parts, size = block + 1, [], 0
        if parts:
            yield from _encoded(block, parts)

    return docs.select("doc_id", "text", "learned").mapInArrow(encode, BLOCK_SCHEMA)


def word_numbers(words: bytes, lengths: list[int]) -> np.ndarray:
    """The documents of one encoded row, one after the other."""
    return np.frombuffer(pa.decompress(words, 4 * sum(lengths), "zstd"), np.int32)


class HiddenMarkovModel:
    """States that follow each other and emit words; ``emits`` has the words of one block."""

    def __init__(self, moves: np.ndarray, totals: np.ndarray, ended: np.ndarray, kinds: int) -> None:
        """Expected counts: ``moves[i, j]`` from state i to j, ``totals`` of words and ``ended`` of ends of texts in each state."""
        moves = moves + 0.01
        self.moves = moves / moves.sum(axis=1, keepdims=True)
        self.usual = (totals + 1) / (totals + 1).sum()
        # A text begins where another has ended.
        self.start = (ended + 0.01) / (ended + 0.01).sum()
        self.all = totals / self.usual + kinds + 1
        self.emits = np.empty((0, STATES))

    def with_words(self, counts: np.ndarray) -> HiddenMarkovModel:
        """The model for words with the expected ``counts[w, i]``; each word counts once more, in the states' usual shares."""
        model = copy(self)
        model.emits = counts / self.usual
        model.emits += 1
        model.emits /= self.all
        return model

    def _stretches(self, words: np.ndarray, likely: np.ndarray, states: np.ndarray, room: np.ndarray) -> np.ndarray:
        """Expected moves over columns of words; ``states[state, step, stretch]`` receives each word's states.

        ``likely`` has each state's share in a word's chance; a word's own factor cancels out.
        ``room`` is overwritten.
        """
        steps, size = words.shape
        seen, held = room[:, : steps * STATES * size].reshape(2, steps, STATES, size)
        for i in range(STATES):
            seen[:, i] = likely[i].take(words, out=states[i], mode="clip")
        # Single precision holds one step's smallest chances, so every step is scaled.
        back = self.moves.astype(np.float32)
        onward = back.T.copy()
        now = np.repeat(self.usual.astype(np.float32)[:, None], size, axis=1)
        for t in range(steps):
            if t:
                np.matmul(onward, held[t - 1], out=now)
            np.multiply(now, seen[t], out=held[t])
            scale = np.reciprocal(np.add.reduce(held[t], axis=0))
            held[t] *= scale
            seen[t] *= scale
        moves, later = np.zeros((STATES, STATES)), np.ones((STATES, size), np.float32)
        for t in range(steps - 1, -1, -1):
            after = np.multiply(later, seen[t], out=seen[t])
            np.multiply(held[t], later, out=states[:, t])
            if t:
                moves += held[t - 1] @ after.T
                np.matmul(back, after, out=later)
        return moves * self.moves

    def expected(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected ``moves[i, j]`` and ``emits[w, i]`` over a row of texts, by the forward-backward recursion on its stretches."""
        moves, emits = np.zeros((STATES, STATES)), np.zeros((STATES, len(self.emits)))
        likely = np.ascontiguousarray(self.emits.T / self.emits.sum(axis=1), np.float32)
        whole = len(words) // STRETCH * STRETCH
        parts = [words[i : min(i + PART, whole)].reshape(-1, STRETCH) for i in range(0, whole, PART)]
        parts = [p for p in [*parts, words[whole:].reshape(1, -1)] if p.size]
        # Fresh memory costs more than the work done in it, so all parts share these arrays.
        most = max((p.size for p in parts), default=0)
        all_numbers, all_states, weights = np.empty(most, np.intp), np.empty(STATES * most, np.float32), np.empty(most)
        room = np.empty((2, STATES * min(most, TILE * STRETCH)), np.float32)
        for part in parts:
            numbers, states = all_numbers[: part.size], all_states[: STATES * part.size].reshape(STATES, -1)
            for start in range(0, len(part), TILE):
                columns = part[start : start + TILE].T
                at = slice(start * len(columns), start * len(columns) + columns.size)
                numbers[at].reshape(columns.shape)[...] = columns
                moves += self._stretches(numbers[at].reshape(columns.shape), likely, states[:, at].reshape(STATES, *columns.shape), room)
            for i in range(STATES):
                weights[: part.size] = states[i]
                np.add.at(emits[i], numbers, weights[: part.size])
        return moves, emits.T

    def log_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log probability of each text's words, by the scaled forward recursion over all texts at once."""
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        flat = np.concatenate([texts[i] for i in order])
        begins = np.concatenate([[0], np.cumsum(lengths[order])[:-1]])
        emits = np.ascontiguousarray(self.emits)
        result, now = np.zeros(len(texts)), np.broadcast_to(self.start, (len(texts), STATES))
        going = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
        for t, left in enumerate(going.tolist()):
            now = (now[:left] @ self.moves) * emits[flat[begins[:left] + t]]
            total = now.sum(axis=1)
            result[:left] += np.log(total)
            now /= total[:, None]
        back = np.empty(len(texts))
        back[order] = result
        return back


def _joined(rows: pa.Table, column: str, kind: type) -> np.ndarray:
    """The arrays that a column holds, one after the other."""
    return np.frombuffer(b"".join(rows[column].to_pylist()), kind)


# A table of words and states is worked through state by state, as long rows are faster than short ones.
def _shares(counts: np.ndarray) -> np.ndarray:
    by_state = np.ascontiguousarray(counts.T)
    by_state = by_state / np.maximum(by_state.sum(axis=0), 1e-30)
    return np.ascontiguousarray(by_state.astype(np.float16).T)


def _counts(shares: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Counts for each state that add up to ``totals``."""
    by_state = np.ascontiguousarray(shares.T, np.float64)
    by_state *= totals / np.maximum(by_state.sum(axis=0), 1e-30)
    return by_state.T


def _rows_of(rows: pa.Table, column: str, order: str) -> pa.Table:
    return rows.filter(rows[column].is_valid()).sort_by(order)


def pack_places(placed: DataFrame) -> DataFrame:
    """Rows of :data:`PLACE_SCHEMA` as rows for :data:`PACKED_SCHEMA`."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, counts, places, uses = (batch[n].to_pylist() for n in ("numbers", "counts", "places", "uses"))
            # Numbers rise, so their steps are small.
            steps = [np.diff(np.frombuffer(x, np.int32), prepend=np.int32(0)).tobytes() for x in numbers]
            here, there = ([pa.compress(a + b, "zstd", asbytes=True) for a, b in zip(*x, strict=True)] for x in ((steps, counts), (places, uses)))
            columns = [batch["shelf"], batch["block"], pa.array([len(x) // 4 for x in numbers], pa.int32())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(here, pa.binary()), pa.array(there, pa.binary())], PACKED)

    return placed.select("shelf", "block", "numbers", "counts", "places", "uses").mapInArrow(pack, PACKED_SCHEMA)


def _unpacked(places: pa.Table, column: str, *kinds: type) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The first and the second arrays in the rows of a packed column."""
    first, second = (np.dtype(k) for k in kinds)
    parts = ([], [])
    for packed, size in zip(places[column].to_pylist(), places["size"].to_pylist(), strict=True):
        both = pa.decompress(packed, size * (first.itemsize + second.itemsize), "zstd")
        parts[0].append(np.frombuffer(both, first, size))
        parts[1].append(np.frombuffer(both, second, size, size * first.itemsize))
    return parts


def _sent(places: pa.Table, shares: np.ndarray, sums: np.ndarray) -> pa.Table:
    """Shares cut up as ``places`` lists them, as rows for :data:`SHARE_SCHEMA`."""
    ends = np.cumsum(places["size"].to_numpy())[:-1]
    parts = [x.tobytes() for x in np.split(shares, ends)]
    columns = {"shelf": places["shelf"], "block": places["block"], "shares": pa.array(parts, pa.binary())}
    return pa.table(columns | {"sums": pa.array([sums.tolist(), *[None] * (len(parts) - 1)], pa.list_(pa.float64()))})


def _place(words: pa.Table) -> pa.Table:
    """One shelf's words: equal ones of all blocks get one place, and their counts are dealt to the states by the word's hash."""
    words = words.sort_by([("block", "ascending"), ("number", "ascending")])
    coded = words["word"].combine_chunks().dictionary_encode()
    places, kinds = coded.indices.to_numpy(), len(coded.dictionary)
    uses, numbers, blocks = (words[name].to_numpy() for name in ("uses", "number", "block"))
    counts = np.bincount(places, uses, kinds).astype(np.int64)
    draws = words["draw"].to_numpy()[:, None] >> (10 * np.arange(STATES)) & 1023
    shares = _shares(-np.log((draws + 0.5) / 1024))
    one_each = np.unique(places, return_index=True)[1]
    dealt = _counts(shares[one_each], counts)
    ended = dealt[places[numbers == 0][:1]].sum(axis=0)
    sums = np.concatenate([np.zeros(STATES**2), dealt.sum(axis=0), ended, [counts.sum(), np.count_nonzero(counts)]])
    ends = np.flatnonzero(np.diff(blocks)) + 1
    arrays = {"numbers": numbers, "places": places.astype(np.int32), "uses": uses.astype(np.int32), "counts": counts[places]}
    columns = {name: pa.array([x.tobytes() for x in np.split(values, ends)], pa.binary()) for name, values in arrays.items()}
    firsts = np.concatenate([[0], ends])
    columns |= {"shelf": words["shelf"].take(firsts), "block": words["block"].take(firsts)}
    sent = _sent(pa.table(columns | {"size": np.diff(np.append(firsts, len(words)))}), shares, sums)
    return pa.table(columns | {"shares": sent["shares"], "sums": sent["sums"]}).select([f.split()[0] for f in PLACE_SCHEMA.split(", ")])


def _add_up(places: pa.Table, sent: pa.Table) -> pa.Table:
    """One shelf's expected counts, summed over the blocks and sent back to each."""
    places, sent = places.sort_by("block"), sent.sort_by("block")
    at, uses = (np.concatenate(x) for x in _unpacked(places, "there", np.int32, np.int32))
    at = at.astype(np.intp)
    expected = _counts(_joined(sent, "shares", np.float16).reshape(-1, STATES), uses)
    totals = np.array([np.bincount(at, expected[:, i]) for i in range(STATES)]).T
    sums = sum((np.array(x) for x in sent["sums"].to_pylist() if x), np.zeros(SUMS))
    return _sent(places, _shares(totals).take(at, axis=0), sums)


def _numbers(texts: pa.Table) -> np.ndarray:
    parts = map(word_numbers, texts["words"].to_pylist(), texts["lengths"].to_pylist())
    return np.concatenate([np.empty(0, np.int32), *parts])


def _known(rows: pa.Table, sent: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """A block's places, the words' numbers in their order, and by number the words' counts, in all and for each state."""
    places, sent = _rows_of(rows, "here", "shelf"), sent.sort_by("shelf")
    steps, totals = _unpacked(places, "here", np.int32, np.int64)
    numbers = np.concatenate([np.cumsum(x, dtype=np.intp) for x in steps])
    order = _inverse(numbers)
    counts = np.concatenate(totals)[order].astype(np.float64)
    return places, numbers, counts, _counts(_joined(sent, "shares", np.float16).reshape(-1, STATES).take(order, axis=0), counts)


def _expecting(model: HiddenMarkovModel):
    """Expected counts of a block's learned texts, sent to the shelves."""

    def expected(rows: pa.Table, sent: pa.Table) -> pa.Table:
        places, numbers, _, by_state = _known(rows, sent)
        texts = _rows_of(rows, "words", "number")
        moves, emits = model.with_words(by_state).expected(_numbers(texts))
        sums = np.concatenate([moves.ravel(), emits.sum(axis=0), emits[0], [0, 0]])
        return _sent(places, _shares(emits).take(numbers, axis=0), sums)

    return expected


def _added(shares: DataFrame) -> np.ndarray:
    """What single rows carry, added up over all blocks or shelves."""
    return np.array([x or 0.0 for x in shares.agg(*(F.sum(F.col("sums")[i]) for i in range(SUMS))).first()])


def place_words(words: DataFrame, shelves: int) -> DataFrame:
    """The blocks' word lists ``block, word, number, uses`` as rows for :data:`PLACE_SCHEMA`, one for each shelf and block."""
    hashed = words.withColumn("draw", F.xxhash64("word")).withColumn("shelf", F.pmod(F.hash("word"), F.lit(shelves)).cast("bigint"))
    return hashed.groupBy("shelf").applyInArrow(_place, PLACE_SCHEMA)


def train_states(texts: DataFrame, placed: DataFrame, passes: int = PASSES) -> tuple[HiddenMarkovModel, DataFrame]:
    """Baum-Welch: every pass reads all learned documents whole.

    ``texts`` has the documents' rows of :func:`encode_documents`.  Returns the model and the states' shares in the words' counts.
    """
    learned = texts.where("learned").select("block", "number", "lengths", "words")
    packed = stored(pack_places(placed), "packed-places")
    here, there = packed.select("shelf", "block", "size", "here"), packed.select("shelf", "block", "size", "there")
    shares = placed.select("shelf", "block", "shares", "sums")
    sums = _added(shares)
    kinds = int(sums[-1])
    moves, latest = np.eye(STATES) * 20 + 1, LatestPass("expected-counts")
    # Blocks fall into buckets by a hash; with spare ones, few tasks get several blocks.
    buckets = max(1, 2 * packed.select("block").distinct().count())
    with (
        bucketed(learned.unionByName(here, True), "texts-by-block", "block", buckets) as blocks,
        bucketed(there, "places-by-shelf", "shelf", buckets) as shelves,
    ):
        for done in range(passes + 1):
            totals, ended = sums[STATES**2 : -2].reshape(2, STATES)
            model = HiddenMarkovModel(moves, totals, ended, kinds)
            if done == passes:
                break
            sent = blocks.groupBy("block").cogroup(shares.drop("sums").groupBy("block")).applyInArrow(_expecting(model), SHARE_SCHEMA)
            shares = latest.stored(shelves.groupBy("shelf").cogroup(sent.groupBy("shelf")).applyInArrow(_add_up, SHARE_SCHEMA))
            sums = _added(shares)
            moves = sums[: STATES**2].reshape(STATES, STATES)
    return model, shares


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of every text, by the hidden Markov model and by single words.

    ``docs`` has ``doc_id``, ``text`` and ``learned``, which marks the texts to learn from; other
    columns are ignored.  Returns ``doc_id, learned, n_tokens, n_known, train_tokens, base_score, score``,
    one row per input row.  A null or empty text is the end token alone.
    A word outside the training texts has the chance of one seen once less than never, in both scores.
    """
    with short_lived_shuffles(docs.sparkSession):
        encoded = stored(encode_documents(docs), "encoded-texts")
        words = encoded.where("word IS NOT NULL").select("block", "number", "word", "uses")
        placed = stored(place_words(words, max(1, words.where("number = 0").count())), "placed-words")
        tokens, kinds = (int(x) for x in _added(placed)[-2:])
        texts = encoded.where("words IS NOT NULL").select("block", "number", "learned", "ids", "lengths", "words")
        model, shares = train_states(texts, placed)

        def score(rows: pa.Table, sent: pa.Table) -> pa.Table:
            _, _, count, by_state = _known(rows, sent)
            alone = np.log10((count + 1) / (tokens + kinds + 1))
            texts = rows.filter(rows["words"].is_valid())
            lengths = pc.list_flatten(texts["lengths"]).to_numpy()
            coded = np.split(_numbers(texts), np.cumsum(lengths)[:-1]) if len(lengths) else []
            columns = [
                pc.list_flatten(texts["ids"]),
                texts["learned"].take(pc.list_parent_indices(texts["ids"])),
                lengths,
                [np.count_nonzero(count[c]) for c in coded],
                [tokens] * len(coded),
                [alone[c].sum() for c in coded],
                model.with_words(by_state).log_likelihoods(coded) / np.log(10),
            ]
            return pa.table(dict(zip(SCORE_SCHEMA.names, columns, strict=True)), schema=SCORE_SCHEMA)

        known = texts.unionByName(pack_places(placed).select("shelf", "block", "size", "here"), True)
        scores = known.groupBy("block").cogroup(shares.drop("sums").groupBy("block")).applyInArrow(score, from_arrow_schema(SCORE_SCHEMA))
        return stored(scores, "scores")


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probabilities of all documents; a seventh of them, by their id, is held out from learning."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    scores = score_texts(table(spark, root, "documents").withColumn("learned", remainder != 2))
    return scores.withColumn("held_out", ~F.col("learned")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
