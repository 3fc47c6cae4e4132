"""SentencePiece encoding as a shortest path through a weighted transducer.

The model file is compiled into three machines.  The normaliser writes a space as
``SPACE`` and puts one in front.  The lexicon reads a piece's characters, or one
byte of a character that no piece has, and writes its id.  The third machine has an arc from one
piece to the next.  For a unigram model every arc is free and a piece costs its negative log
probability.  For a BPE model an arc costs nothing if merging would leave the two pieces as they
are, and is missing if it wouldn't; by this, one path is left, and it is the one that merging yields.
A text is composed with these machines from left to right, and the path of least cost is kept.

Where no piece goes on past the end of a run of letters or of other signs, a path through a text is made
of its runs' paths, so these are worked out once and kept.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from strata.llm.storage import table

SPACE = "▁"
FIGURES = "²³¹¼½¾"
# Runs of letters and runs of other signs, each with the spaces in front; then the same without a cut between the two.
RUN = re.compile(rf"{SPACE}*(?:[^\W\d_{FIGURES}]+|(?:[\W\d_{FIGURES}](?<!{SPACE}))+)|{SPACE}+")
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
WHOLE = re.compile(".+", re.DOTALL)
KEPT_RUNS = 1_000_000
NEVER = float("inf")


class Kept(dict):
    """What a function gives for each argument, worked out when first asked for."""

    def __init__(self, function: Callable[[str], bytes]) -> None:
        self.function = function

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.function(key)
        return value


class Transducer:
    """A compiled SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        source = SentencePieceProcessor(model_proto=model)
        if source.normalize("a  ﬁ\n") != f"{SPACE}a{SPACE * 2}ﬁ\n":
            raise ValueError("only models that keep characters as they are and put a space in front are compiled")
        self.pieces = [source.id_to_piece(i) for i in range(source.get_piece_size())]
        plain = [
            i for i in range(len(self.pieces)) if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))
        ]
        self.ids = {self.pieces[i]: i for i in plain}
        self.rank = {self.pieces[i]: -source.get_score(i) for i in plain}
        # A character that no piece has costs more than any piece.
        self.unseen = max(self.rank.values(), default=0.0) + 10
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(len(self.pieces)) if source.is_byte(i)}
        self.unknown = source.unk_id()
        self.longest = max(map(len, self.ids), default=1)
        lengths: dict[str, set[int]] = {}
        for piece in self.ids:
            lengths.setdefault(piece[:3], {1}).add(len(piece))
        for start, found in lengths.items():
            found |= {2} if start[:2] in self.ids else set()
        # For up to three first characters: how long the pieces are that may begin there, longest first.
        self.lengths = {start: sorted(found, reverse=True) for start, found in lengths.items()}
        # Scores of a BPE model are ranks: 0, -1, -2, ...; those of a unigram model are not whole numbers.
        self.merging = all(float(c).is_integer() for c in self.rank.values())
        # The finest cut that goes through no piece.
        self.cut = next(cut for cut in (RUN, WORD, WHOLE) if all(cut.fullmatch(piece) for piece in self.ids))
        self.follows = lru_cache(2**18)(self._follows)
        self.written = {piece: np.array([i], "<i4").tobytes() for piece, i in self.ids.items()}
        self.runs = Kept(self._ids_of)

    def merged(self, text: str) -> list[str]:
        """The pieces that merging the best-ranked neighbours, leftmost first, leaves of a text."""
        parts, rank = list(text), self.rank.get
        while len(parts) > 1:
            ranks = [rank(a + b, NEVER) for a, b in pairwise(parts)]
            best = min(ranks)
            if best == NEVER:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _follows(self, first: str, second: str) -> bool:
        return self.merged(first + second) == [first, second]

    def path(self, text: str) -> list[str]:
        """The pieces on the path of least cost; characters without a piece stand alone."""
        return self._only_path(text) if self.merging else self._cheapest_path(text)

    def _only_path(self, text: str) -> list[str]:
        """The one path that arcs leave, tried with long pieces first; no path leads on from ``dead`` places."""
        rank, follows, lengths, size = self.rank, self.follows, self.lengths, len(text)
        path: list[str] = []
        dead: set[int] = set()
        start, below = 0, size + 1
        while start < size:
            for length in lengths.get(text[start : start + 3]) or lengths.get(text[start : start + 2], (1,)):
                end = start + length
                if length < below and end <= size and end not in dead:
                    piece = text[start:end]
                    if (length == 1 or piece in rank) and (not path or follows(path[-1], piece)):
                        path.append(piece)
                        start, below = end, size + 1
                        break
            else:
                dead.add(start)
                below = len(path.pop())
                start -= below
        return path

    def _cheapest_path(self, text: str) -> list[str]:
        # For each place: the last piece of the best path to it, and the path's cost.
        last, costs = [""] * (len(text) + 1), [0.0] + [NEVER] * len(text)
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = text[start:end]
                if piece in self.rank or start == end - 1:
                    cost = costs[start] + self.rank.get(piece, self.unseen)
                    if cost < costs[end]:
                        last[end], costs[end] = piece, cost
        path = []
        at = len(text)
        while at:
            path.append(last[at])
            at -= len(last[at])
        return path[::-1]

    def _ids_of(self, text: str) -> bytes:
        return b"".join([self.written.get(piece) or self._bytewise(piece) for piece in self.path(text)])

    def _bytewise(self, character: str) -> bytes:
        ids = [self.byte_ids.get(b, self.unknown) for b in character.encode()] if self.byte_ids else [self.unknown]
        return np.array(ids, "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        """Piece ids as packed little-endian 32-bit numbers; none for an empty text."""
        if not text:
            return b""
        if len(self.runs) > KEPT_RUNS:
            self.runs.clear()
        return b"".join(map(self.runs.__getitem__, self.cut.findall(SPACE + text.replace(" ", SPACE))))


@lru_cache(1)
def compiled(model: bytes) -> Transducer:
    """The model's transducer; a worker keeps it, and the runs it has seen, from task to task."""
    return Transducer(model)


class Decoder:
    """The way back: ids to text."""

    def __init__(self, transducer: Transducer) -> None:
        self.written = [p.replace(SPACE, " ").encode() for p in transducer.pieces]
        for value, i in transducer.byte_ids.items():
            self.written[i] = bytes([value])

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, without the space that encoding put in front."""
        text = b"".join(map(self.written.__getitem__, np.frombuffer(ids, "<i4").tolist()))
        return text.decode(errors="replace").removeprefix(" ")


def _model(docs: DataFrame, model_file: str | None):
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_pieces(
    docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """``doc_id, piece_ids`` for every row; ids are little-endian 32-bit numbers.

    Null and empty texts have no ids.  ``model_file`` is a SentencePiece model (default:
    ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names); it is read once, here, and sent along.
    With ``decoded`` a column ``text`` holds what the ids decode to.
    """
    model = _model(docs, model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model.value)
        decoder = Decoder(transducer)
        for batch in batches:
            ids = [transducer.encode(text.as_py() or "") for text in batch[1]]
            columns = {"doc_id": batch[0], "piece_ids": pa.array(ids, pa.binary())}
            if decoded:
                columns["text"] = pa.array(map(decoder.decode, ids), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id bigint, piece_ids binary" + (", text string" if decoded else "")
    return docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, text`` for rows of ``doc_id, piece_ids``; the exact text, but that a ``SPACE`` in it becomes a space."""
    model = _model(encoded, model_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(compiled(model.value))
        for batch in batches:
            texts = [decoder.decode(ids.as_py() or b"") for ids in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "piece_ids").mapInArrow(decode, "doc_id bigint, text string")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """All documents as SentencePiece ids: how many, their checksum, and that of the text they decode to."""
    return encode_pieces(table(spark, root, "documents"), decoded=True).select(
        "doc_id",
        (F.length("piece_ids") / 4).cast("bigint").alias("n_pieces"),
        F.crc32("piece_ids").alias("ids_crc32"),
        F.crc32(F.col("text").cast("binary")).alias("decoded_crc32"),
    )
