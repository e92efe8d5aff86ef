"""Language identification by interpolated Kneser-Ney models of characters, one per language.

A model is a sorted array of hashed n-grams for each length, with the log-probability of the last character; n-grams that
the language hasn't shown fall back to shorter ones. Its size doesn't depend on the number of languages. The language with
the lowest cross-entropy per character wins. A text further from it than almost all texts that the models were calibrated
on is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censuskit.llm.toxicity import held_out
from censuskit.llm.words import slices

ORDER = 4
DISCOUNT = 0.75
#: Documents per language that the models are fitted on at most, by a hash of their ids. A tenth of them calibrates.
TRAINING_DOCUMENTS = 1_000
ACCEPTED_SHARE = 0.995
_UNKNOWN = 1e-6
_SPACE = 32


class Level(NamedTuple):
    """One length of n-grams of a language: sorted hashes with log-probabilities, and sorted contexts with log-weights of falling back."""

    grams: np.ndarray
    log_probability: np.ndarray
    contexts: np.ndarray
    log_weight: np.ndarray


class Model(NamedTuple):
    """A language with its levels, shortest n-grams first, and the highest cross-entropy that is accepted."""

    language: str
    levels: list[Level]
    highest: float


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts, runs of anything else as one space, and the text that each belongs to.

    ORDER - 1 spaces stand before each text and belong to text -1, so that no text is judged by the one before it.
    """
    lower = pc.utf8_lower(texts)
    points = np.frombuffer("".join(lower.to_pylist()).encode("utf-32-le"), np.uint32)
    sizes = pc.utf8_length(lower).to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    letters = _letters()[points]
    keep = letters.copy()
    keep[1:] |= letters[:-1] & (text[1:] == text[:-1])
    points, text = np.where(letters, np.minimum(points, 0xFFFF), _SPACE)[keep], text[keep]
    starts = np.repeat(np.searchsorted(text, np.arange(len(texts))), ORDER - 1)
    return np.insert(points, starts, _SPACE).astype(np.uint64), np.insert(text, starts, -1)


def ngrams(points: np.ndarray, order: int) -> np.ndarray:
    """Hash of the last ``order`` characters at every place from ORDER - 1 on: 16 bits for each."""
    n = max(0, len(points) - ORDER + 1)
    total = np.zeros(n, np.uint64)
    for i in range(ORDER - order, ORDER):
        total = total << np.uint64(16) | points[i : i + n]
    return total


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums ``values`` by key; keys in order."""
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, values, len(found))


def fit(grams: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Kneser-Ney estimates of one language from its distinct longest n-grams, in order, and their counts."""
    seen = [(grams, counts)]
    for order in range(ORDER - 1, 0, -1):  # a shorter n-gram counts the different characters seen before it
        longer = seen[0][0]
        seen.insert(0, _summed(longer & np.uint64((1 << 16 * order) - 1), np.ones(len(longer))))
    levels: list[Level] = []
    for order, (keys, n) in enumerate(seen, 1):
        contexts, total = _summed(keys >> np.uint64(16), n)
        weight = DISCOUNT * _summed(keys >> np.uint64(16), np.ones(len(keys)))[1] / total
        at = np.searchsorted(contexts, keys >> np.uint64(16))
        shorter = below[np.searchsorted(levels[-1].grams, keys & np.uint64((1 << 16 * (order - 1)) - 1))] if levels else _UNKNOWN
        below = (n - DISCOUNT) / total[at] + weight[at] * shorter
        levels.append(Level(keys, np.log(below).astype(np.float32), contexts, np.log(weight).astype(np.float32)))
    return levels


def log_probabilities(grams: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Log-probability in one language of the last character of each of the longest n-grams."""
    result = np.zeros(len(grams), np.float32)
    left, keys = np.arange(len(grams)), grams
    for order in range(ORDER, 0, -1):
        level, keys = levels[order - 1], keys & np.uint64((1 << 16 * order) - 1)
        at = np.minimum(np.searchsorted(level.grams, keys), len(level.grams) - 1)
        known = level.grams[at] == keys
        result[left[known]] += level.log_probability[at[known]]
        left, keys = left[~known], keys[~known]
        at = np.minimum(np.searchsorted(level.contexts, keys >> np.uint64(16)), len(level.contexts) - 1)
        known = level.contexts[at] == keys >> np.uint64(16)
        result[left[known]] += level.log_weight[at[known]]
    result[left] += np.log(_UNKNOWN)
    return result


def train(docs: DataFrame) -> list[Model]:
    """Fits a model for every language in ``docs`` (doc_id, text, lang), on a bounded number of documents each.

    Rows with a null text or language are left out. Without any rows there are no languages.
    """
    known = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    share = known.groupBy("lang").agg((F.lit(TRAINING_DOCUMENTS) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000))
    # A row per language: sent to the texts, which would otherwise all be dealt out by their language.
    chosen = known.join(F.broadcast(share), "lang").where(place < F.col("share") * 1_000_000).select("doc_id", "text", "lang", (place % 10 == 0).alias("calibrates"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            points, text = characters(part.column("text"))
            languages, at = np.unique(np.array(part.column("lang").to_pylist(), object), return_inverse=True)
            grams, text = ngrams(points, ORDER), text[ORDER - 1 :]
            for k, language in enumerate(languages):
                found, n = np.unique(grams[(text >= 0) & (at[text] == k)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    counted = chosen.where("not calibrates").select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
    table = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    models = []
    for language, rows in table.groupby("lang"):
        grams = rows.gram.to_numpy().view(np.uint64)
        order = grams.argsort()
        models.append(Model(language, fit(grams[order], rows.n.to_numpy()[order]), np.inf))
    if not models:
        return []
    own = identify(chosen.where("calibrates"), models).where("lang_pred <> 'und'").groupBy("lang_pred")
    highest = {row[0]: row[1] for row in own.agg(F.percentile("cross_entropy", F.lit(ACCEPTED_SHARE))).collect()}
    return [m._replace(highest=highest.get(m.language, np.inf)) for m in models]


def identify(docs: DataFrame, models: list[Model]) -> DataFrame:
    """(doc_id, lang_pred, score, cross_entropy, accepted) of every document, from its whole text alone.

    ``score`` is the probability of the language for a text of ten such characters. Null texts, texts without a letter,
    and all texts if there are no models get ``und`` with score 0. Repeated documents each get a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    schema = "doc_id long, lang_pred string, score double, cross_entropy double, accepted boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        languages = np.array([m.language for m in models] or ["und"], object)
        highest = np.array([m.highest for m in models] or [0.0])
        for part in slices(batches):
            n = part.num_rows
            points, text = characters(part.column("text"))
            own = text >= 0
            length = np.bincount(text[own], minlength=n)
            found = (np.bincount(text[own], points[own] != _SPACE, minlength=n) > 0) & bool(models)
            here = own[ORDER - 1 :]
            # Every different n-gram is looked up once in each language.
            grams, at = np.unique(ngrams(points, ORDER)[here], return_inverse=True)
            text, entropy = text[ORDER - 1 :][here], np.zeros((n, len(languages)))
            for k, model in enumerate(models):
                entropy[:, k] = -np.bincount(text, log_probabilities(grams, model.levels)[at], minlength=n) / np.maximum(length, 1)
            best = entropy.argmin(1)
            lowest = entropy[np.arange(n), best]
            score = 1 / np.exp(10 * (lowest[:, None] - entropy)).sum(1)
            columns = [np.where(found, languages[best], "und"), np.where(found, score, 0.0), np.where(found, lowest, 0.0), found & (lowest <= highest[best])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, columns)], ["doc_id", "lang_pred", "score", "cross_entropy", "accepted"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document in the table ``documents``, learned from four fifths of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    return identify(docs, train(docs.where(~held_out()))).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
