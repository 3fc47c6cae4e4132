"""Toxicity scores from a sparse logistic regression trained by FTRL-Proximal.

A text's features are its distinct words, pairs of neighbouring words and pairs
with one word between them, hashed to 32 bits.  Each coordinate has its own
learning rate, and the L1 term keeps all but a few thousand weights at zero, so
the model is small enough to broadcast and texts are scored where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored, table

THRESHOLD = 0.3
# At most about so many labelled documents are learned from, chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
PASSES, ALPHA, BETA, L1, L2 = 4, 1.0, 1.0, 10.0, 0.0
# Features of fewer training documents are not learned.
LEAST_DOCUMENTS = 3
KEPT_WORDS = 1_000_000
# Odd multipliers that spread word hashes over 64 bits, one for each role of a word in a feature.
WORD, FIRST, SECOND, BEFORE_GAP, AFTER_GAP = (
    np.uint64(0x9E3779B97F4A7C15 * (2 * role + 1) % 2**64) for role in range(5)
)
# ASCII punctuation and control characters part words.
BREAKS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = crc32(word)
        return value


class Features:
    """Feature numbers of texts, repeats included."""

    def __init__(self) -> None:
        self.hashes = _WordHashes()

    def __call__(self, text: str | None) -> np.ndarray:
        if len(self.hashes) > KEPT_WORDS:
            self.hashes.clear()
        words = (text or "").lower().encode().translate(BREAKS).split()
        h = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        pairs = h[:-1] * FIRST + h[1:] * SECOND
        gapped = h[:-2] * BEFORE_GAP + h[2:] * AFTER_GAP
        return (np.concatenate([h * WORD, pairs, gapped]) >> np.uint64(32)).astype(np.uint32)


def train(texts: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """``features, weights, bias`` by FTRL-Proximal over each text's distinct features."""
    bias = float(np.log((labels.sum() + 0.1) / ((1 - labels).sum() + 1)))
    seen, documents = np.unique(np.concatenate([*texts, np.empty(0, np.uint32)]), return_counts=True)
    seen = seen[documents >= LEAST_DOCUMENTS]
    if not len(seen):
        return seen, np.empty(0), bias
    rows = []
    for text in texts:
        at = np.minimum(np.searchsorted(seen, text), len(seen) - 1)
        rows.append(at[seen[at] == text])
    z, n = np.zeros(len(seen)), np.zeros(len(seen))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)

    for _ in range(PASSES):
        for row, label in zip(rows, labels.tolist(), strict=True):
            z_row, n_row = z[row], n[row]
            w = weights(z_row, n_row)
            error = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30))) - label
            more = n_row + error * error
            z[row] = z_row + error - (np.sqrt(more) - np.sqrt(n_row)) / ALPHA * w
            n[row] = more
            bias -= 0.01 * error
    w = weights(z, n)
    return seen[w != 0], w[w != 0], bias


class ToxicityModel:
    """Sorted feature numbers with their weights, and a bias."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float) -> None:
        self.features, self.weights, self.bias = features, weights, bias

    def scorer(self):
        """A function from a text to its probability of being toxic."""
        extract = Features()
        mask = np.uint32(2**20 - 1)
        maybe = np.zeros(2**20, bool)
        maybe[self.features & mask] = True

        def score(text: str | None) -> float:
            found = extract(text)
            found = np.unique(found[maybe[found & mask]])
            total = self.bias
            if len(found) and len(self.features):
                at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
                total += float(self.weights[at[self.features[at] == found]].sum())
            return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

        return score


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    documents: int = TRAINING_DOCUMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train on labelled documents, at most about ``documents`` of them.

    Rows without an id or a label are left out; an id with several labels
    counts as toxic if one says so.  Other columns are ignored.  Without labels every text scores about 0.09.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("labelled_id")).agg(F.max(label_col).cast("double").alias("label"))
    share = min(1.0, documents / max(1, known.count()))
    # Two hashes make a fraction fine enough for any number of labels.
    place = F.pmod(F.xxhash64("labelled_id"), F.lit(1_000_000)) + F.pmod(F.xxhash64("labelled_id", F.lit(1)), F.lit(2**40)) / 2**40
    known = known.where(place < share * 1_000_000)
    texts = docs.select(F.col(id_col).alias("text_id"), F.col(text_col).alias("text"))
    chosen = texts.join(F.broadcast(known), F.col("text_id") == F.col("labelled_id")).select("labelled_id", "text", "label")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extract = Features()
        for batch in batches:
            found = [np.unique(extract(text.as_py())).tobytes() for text in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(found, pa.binary()), batch[2]], ["id", "features", "label"])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches, pd.DataFrame({"id": [], "features": [], "label": []})])
        rows["order"] = [crc32(str(i).encode()) for i in rows["id"]]
        rows = rows.sort_values(["order", "id"])
        seen, weights, bias = train([np.frombuffer(x, np.uint32) for x in rows["features"]], rows["label"].to_numpy(float))
        yield pd.DataFrame({"feature": [-1, *seen.tolist()], "weight": [bias, *weights.tolist()]})

    sample = stored(chosen.mapInArrow(features, "id bigint, features binary, label double"), "toxicity-sample")
    model = sample.repartition(1).mapInPandas(fit, "feature bigint, weight double").toPandas().sort_values("feature")
    return ToxicityModel(model["feature"].to_numpy()[1:].astype(np.uint32), model["weight"].to_numpy()[1:], model["weight"].iloc[0])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row; null texts count as empty ones, repeated rows score alike."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = sent.value.scorer()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch[0], pa.array([of(t.as_py()) for t in batch[1]], pa.float64())], ["doc_id", "score"])

    return docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(score, "doc_id bigint, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more, all columns unchanged."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = sent.value.scorer()
        for batch in batches:
            yield batch.filter(pa.array([of(t.as_py()) < threshold for t in batch[place]], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def held_out(doc_id: str = "doc_id"):
    """A quarter of all documents, by their id, that the model never learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, from a model of the labels that are not held out."""
    docs = table(spark, root, "documents")
    model = learn_toxicity(docs, table(spark, root, "labels").where(~held_out()))
    scores = score_toxicity(docs, model)
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
