"""A quality classifier: learned vectors of hashed words and character n-grams, averaged over a document.

A softmax over the average gives the score. The vectors are trained by stochastic gradient descent
in numpy, on a bounded sample of labelled documents; their features are counted on the executors.
For scoring, vectors and output weights fold into one number for each bucket, so a text of any
length takes one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import textarrays as T
from clickweave.llm.tables import earliest, map_texts, read_table

BUCKET_BITS = 16
GRAMS = (3, 4)
#: At most this many labelled documents are learned from.
TRAINING_ROWS = 4000


@dataclass
class QualityModel:
    """What each bucket adds to the average, and the constant of the score."""

    weights: np.ndarray
    constant: float


def _gram_buckets(data: np.ndarray, n: int) -> np.ndarray:
    value = data[: max(0, len(data) - n + 1)].astype(np.uint32)
    for i in range(1, n):
        value = value * np.uint32(16777619) ^ data[i : len(data) - n + 1 + i]
    return (value + np.uint32(n)) * np.uint32(2654435769) >> np.uint32(32 - BUCKET_BITS)


def features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature the buckets of all texts, and the pairs of positions that bound each text.

    A word equal to the one before it counts as a mark of repetition instead, the same for all words.
    """
    data, bounds = T.joined(texts)
    starts, ends, cuts = T.word_bounds(T.LOWER[data], bounds)
    words = (T.span_hashes(data, starts, ends) >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32)
    again = np.flatnonzero(words[1:] == words[:-1]) + 1
    words[again[~np.isin(again, cuts)]] = 0
    found = [(words, np.stack([cuts[:-1], cuts[1:]]))]
    for n in GRAMS:
        found.append((_gram_buckets(data, n), np.stack([bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - n + 1)])))
    return found


def _counts(texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
    found, buckets, shares = features(texts), [], []
    for i in range(len(texts)):
        own = np.concatenate([values[slice(*limits[:, i])] for values, limits in found])
        bucket, count = np.unique(own, return_counts=True)
        buckets.append(bucket.astype(np.int32))
        shares.append((count / max(1, len(own))).astype(np.float32))
    return buckets, shares


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def train(documents: DataFrame, labels: DataFrame, *, rows: int = TRAINING_ROWS, size: int = 8, epochs: int = 6, rate: float = 0.3, seed: int = 11) -> QualityModel:
    """Learns ``labels.quality`` (0 or 1) from texts, of at most ``rows`` labels that aren't held out.

    Labels are drawn by a hash of doc_id, so reruns learn alike. Null labels and labels without a
    document are left out. Without any label, every text scores one half.
    """
    place = F.xxhash64(F.lit(seed), "doc_id") / F.lit(2.0**64) + 0.5
    chosen = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality", place.alias("place"))
    chosen = F.broadcast(earliest(chosen, "place", rows, chosen.count(), "doc_id", "quality").drop("place"))  # bounded by rows
    sample = documents.select("doc_id", "text").join(chosen, "doc_id")
    counted = map_texts(sample, ["doc_id", "quality"], "buckets array<int>, shares array<float>", _counts).toArrow().sort_by([("doc_id", "ascending")])
    examples = [(b.values.to_numpy(), s.values.to_numpy(), int(y)) for b, s, y in zip(counted["buckets"], counted["shares"], counted["quality"].to_pylist()) if len(b)]
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-0.5, 0.5, (1 << BUCKET_BITS, size)).astype(np.float32) / size
    output, constant = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    for epoch in range(epochs):
        for i in rng.permutation(len(examples)):
            bucket, share, label = examples[i]
            mean = share @ vectors[bucket]
            chance = np.exp(mean @ output + constant)
            chance /= chance.sum()
            chance[label] -= 1
            step = rate * (1 - epoch / epochs) * chance
            vectors[bucket] -= np.outer(np.sqrt(share), output @ step)
            output -= np.outer(mean, step)
            constant -= 0.1 * step
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float64), float(constant[1] - constant[0]))


def score(documents: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """Adds ``score`` (0 to 1, higher for better texts) to the columns ``keep``, from the text alone.

    Null and empty texts have no features and get the model's constant.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # 2**BUCKET_BITS numbers

    def scored(texts: pa.Array) -> list[np.ndarray]:
        total, number = np.zeros(len(texts)), np.zeros(len(texts))
        for buckets, (start, end) in features(texts):
            upto = np.append(0.0, np.cumsum(shared.value.weights[buckets]))
            total += upto[end] - upto[start]
            number += end - start
        return [np.round(1 / (1 + np.exp(-total / np.maximum(number, 1) - shared.value.constant)), 6)]

    return map_texts(documents, keep, "score double", scored)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels that aren't held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = train(documents, read_table(spark, tables_dir, "labels"))
    return score(documents, model, ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
