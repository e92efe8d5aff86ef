"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

The model is trained by FTRL-proximal: every weight has its own learning rate, and the L1 term keeps weights
at exactly zero until the evidence for them is strong, so that what is sent to the executors stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censuskit.llm.decontaminate import plain_words
from censuskit.llm.words import hash_words, mix, slices

FEATURE_BITS = 22
#: Labelled documents that the model is fitted on at most, taken by a hash of their ids.
TRAINING_DOCUMENTS = 20_000
#: Passes over the training documents.
EPOCHS = 3


class Model(NamedTuple):
    """Features with a weight other than zero, in order, and their weights; the last weight is the intercept."""

    features: np.ndarray
    weights: np.ndarray


def word_features(hashes: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Feature numbers of words, pairs of neighbours and pairs with one word between, each with its length in words."""
    shift, factor = np.uint64(64 - FEATURE_BITS), np.uint64(0x9E3779B97F4A7C15)
    n = len(hashes)
    pair = lambda gap: mix(hashes[: max(0, n - gap)] * factor + hashes[gap:] + np.uint64(gap)) >> shift
    return [(hashes >> shift, 1), (pair(1), 2), (pair(2), 3)]


class FtrlProximal:
    """Logistic regression with per-coordinate rates and L1 sparsity, fed one document at a time."""

    def __init__(self, alpha: float = 5.0, beta: float = 1.0, l1: float = 8.0, l2: float = 1.0, toxic_weight: float = 2.0) -> None:
        """``toxic_weight``: how much more a toxic document counts than another, since they are rare."""
        self.alpha, self.beta, self.l1, self.l2, self.toxic_weight = alpha, beta, l1, l2, toxic_weight
        size = (1 << FEATURE_BITS) + 1
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray) -> np.ndarray:
        """Current weights of some features, zero wherever the L1 term holds them."""
        z = self.z[at]
        l1 = np.where(at == len(self.z) - 1, 0.0, self.l1)
        rate = (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / rate)

    def learn(self, at: np.ndarray, label: int) -> None:
        """One step on a document with the features ``at``, each present once."""
        w = self.weights(at)
        error = (1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label) * (self.toxic_weight if label else 1.0)
        step = (np.sqrt(self.n[at] + error * error) - np.sqrt(self.n[at])) / self.alpha
        self.z[at] += error - step * w
        self.n[at] += error * error

    def model(self) -> Model:
        used = np.flatnonzero(np.abs(self.z[:-1]) > self.l1)
        at = np.concatenate([used, [len(self.z) - 1]])
        return Model(used, self.weights(at))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fits the model on labelled documents: rows of ``docs`` (doc_id, text) with a label 0 or 1 in ``labels.toxic``.

    At most about TRAINING_DOCUMENTS documents are used, chosen by a hash of their ids; they are read by one task,
    in the order of that hash. Null labels and null ids are left out. Without any labels the model gives every
    text the same score, below one half.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, TRAINING_DOCUMENTS / max(1, known.count()))
    order = F.xxhash64(F.col("doc_id").cast("long"), F.lit("training order"))
    chosen = known.where(F.pmod(order, F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic", order.alias("place"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner, examples = FtrlProximal(), []
        for part in slices(batches):
            words = plain_words(part.column("text"))
            hashes = hash_words(words)
            for k, label in enumerate(part.column("toxic").to_pylist()):
                found = word_features(hashes[words.first[k] : words.first[k + 1]])
                at = np.unique(np.concatenate([f for f, _ in found])).astype(np.int32)
                examples.append((np.append(at, np.int32(1 << FEATURE_BITS)), label))
        for _ in range(EPOCHS):
            for at, label in examples:
                learner.learn(at, label)
        model = learner.model()
        yield pa.RecordBatch.from_arrays([pa.array(np.append(model.features, -1)), pa.array(model.weights)], ["feature", "weight"])

    fitted = rows.repartition(1).sortWithinPartitions("place").select("text", "toxic").mapInArrow(fit, "feature long, weight double").toPandas()
    if not len(fitted):
        return Model(np.zeros(0, np.int64), np.array([-2.0]))
    return Model(fitted.feature.to_numpy()[:-1], fitted.weight.to_numpy())


def score(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """Adds a column with a score (0 to 1, higher: more likely toxic) to every row of ``docs``, from its whole ``text`` alone.

    Null and empty texts get the score of the intercept. A feature counts once however often it occurs. A column
    of that name that is there already is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, weights = shared.value
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[features] = weights[:-1]
        for part in slices(batches):
            words = plain_words(part.column("text"))
            hits = []
            for found, length in word_features(hash_words(words)):
                at = np.flatnonzero(table[found])
                doc = np.searchsorted(words.first, at, "right") - 1
                within = at + length <= words.first[doc + 1]  # others reach into the next document
                at, doc = at[within], doc[within]
                hits.append((doc << FEATURE_BITS) | found[at].astype(np.int64))
            hits = np.unique(np.concatenate(hits))
            total = np.bincount(hits >> FEATURE_BITS, table[hits & ((1 << FEATURE_BITS) - 1)], part.num_rows) + weights[-1]
            column = pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))
            at = part.schema.get_field_index("text")
            part = part.set_column(at, "text", part.column(at).cast(pa.string()))
            yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, name])

    return kept.mapInArrow(run, kept.withColumn(name, F.lit(0.0)).schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: one in five, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def drop_toxic(docs: DataFrame, corpus: DataFrame, labels: DataFrame) -> DataFrame:
    """Keeps the documents that score below one half under a model trained on the labelled part of ``corpus``, with all their columns."""
    name = "toxicity"
    while name in map(str.lower, docs.columns):
        name += "_"
    return score(docs, train(corpus.where(~held_out()), labels), name).where(F.col(name) < 0.5).drop(name)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document in the table ``documents``, learned from four fifths of the table ``labels``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = train(docs.where(~held_out()), spark.read.parquet(f"{root}/labels.parquet"))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
