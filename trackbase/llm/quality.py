"""Document quality: logistic regression on hashed word n-grams.

Training runs follow-the-regularised-leader updates in several shards of the
labelled documents at once and averages their weights between rounds.  Scoring
is one sparse dot product per document, where the documents lie.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackbase.llm.common import table
from trackbase.session import materialize

#: Byte tables that blank out all but words (ASCII letters, digits, characters beyond ASCII), or
#: all but punctuation.
WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
MARKS = bytes(32 if c > 127 or chr(c).isalnum() or c < 33 else c for c in range(256))
#: Weights: one per hashed n-gram, and the intercept as the last one.
SIZE = 1 << 18
#: Learning rate, its offset, and the L1 and L2 penalties of the updates.
ALPHA, BETA, L1, L2 = 3.0, 1.0, 0.05, 0.01
REPEATED = 0x9E3779B9


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of the hashed words, word pairs and punctuation; the values have length one.

    A value is the square root of the n-gram's share.  A word that repeats the
    one before it becomes one common word, so repetition is learnt as such.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words, marks = data.translate(WORDS).split(), data.translate(MARKS).split()
    h = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    h[1:][h[1:] == h[:-1]] = REPEATED
    pairs = (h[:-1] * np.uint32(0x85EBCA6B)) ^ (h[1:] * np.uint32(0xC2B2AE35))
    index = np.sort(np.concatenate([h, pairs ^ (pairs >> 15), np.fromiter(map(zlib.crc32, marks), np.uint32, len(marks))])
                    % np.uint32(SIZE))
    first = np.flatnonzero(np.append(True, index[1:] != index[:-1])[:len(index)])
    values = np.sqrt(np.diff(np.append(first, len(index))) / max(len(index), 1))
    return np.append(index[first].astype(np.int64), SIZE), np.append(values, 1.0)


def probability(weights: np.ndarray, index: np.ndarray, values: np.ndarray) -> float:
    return float(1 / (1 + np.exp(-np.clip(weights[index] @ values, -35, 35))))


class Learner:
    """Follow-the-regularised-leader state, started from given weights."""

    def __init__(self, start: np.ndarray):
        self.squares = np.zeros(SIZE + 1)
        self.z = -start * (BETA / ALPHA + L2) - np.sign(start) * L1

    def weights(self, index=slice(None)) -> np.ndarray:
        z = self.z[index]
        return np.where(np.abs(z) <= L1, 0.0,
                        (np.sign(z) * L1 - z) / ((BETA + np.sqrt(self.squares[index])) / ALPHA + L2))

    def learn(self, index: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(index)
        gradient = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
        squares = self.squares[index]
        self.z[index] += gradient - (np.sqrt(squares + gradient ** 2) - np.sqrt(squares)) / ALPHA * w
        self.squares[index] = squares + gradient ** 2


def train(labelled: DataFrame, rounds: int = 3, shards: int = 8) -> np.ndarray:
    """Weights learnt from ``labelled(key, text, label)``; without rows, all zero.

    A shard returns one row with at most SIZE weights, whatever it has read.
    """
    spark = labelled.sparkSession
    dealt = materialize(labelled.repartition(shards, F.xxhash64("key")), "quality-sample")
    weights = np.zeros(SIZE + 1)
    for _ in range(rounds):
        start = spark.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            learner, n = Learner(start.value), 0
            for batch in batches:
                for text, label in zip(batch.column("text"), batch.column("label")):
                    learner.learn(*features(text.as_py()), label.as_py())
                    n += 1
            w = learner.weights()
            index = np.flatnonzero(w)
            yield pa.RecordBatch.from_pydict({"n": [n], "index": [index], "weight": [w[index]]})

        weights, seen = np.zeros(SIZE + 1), 0
        for n, index, weight in dealt.mapInArrow(learn, "n long, index array<long>, weight array<double>").collect():
            weights[index] += n * np.asarray(weight)
            seen += n
        weights /= max(seen, 1)
    return weights


def training_rows(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``key, text, label`` of about ``max_rows`` labelled documents, chosen by a hash of the id.

    Ids labelled both ways, null ids and null labels are left out.  The chosen
    labels are small by that bound, so they are broadcast to the documents.
    """
    agreed = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("label"), F.max("quality").alias("most")).where("label = most"))
    share = min(1.0, max_rows / max(agreed.count(), 1))
    chosen = agreed.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.join(F.broadcast(chosen.select(F.col("doc_id").alias("key"), "label")),
                     F.col("doc_id") == F.col("key")).select("key", "text", "label")


def scorer(weights: Broadcast) -> Callable[[Column], Column]:
    """The score of a text as a column function."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([probability(weights.value, *features(t.as_py())) for t in texts], pa.float64())

    return score


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Callable[[Column], Column]:
    """Learn from the labels that aren't held out; returns the score of a text column.

    Scores lie between 0 and 1, higher for better text.  Null text scores as
    empty text; with no labels to learn from, every score is 0.5.
    """
    rows = training_rows(docs.select("doc_id", "text"), labels.where(~held_out(F.col("doc_id"))), max_rows)
    return scorer(docs.sparkSession.sparkContext.broadcast(train(rows)))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least 0.5, with all their columns."""
    return docs.where(quality_model(docs, labels)(F.col("text")) >= 0.5)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, over the whole table."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    score = quality_model(docs, table(spark, root, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0)))
