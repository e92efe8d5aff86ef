"""Exact removal of word sequences that occur earlier in a corpus, by super-k-mers.

Every window of WINDOW words has a minimiser: the smallest hash among its runs of SEED words. Consecutive windows mostly
share it, so they travel together, as one string, to the bucket of that minimiser, where all copies of any of them
meet. Sorting the windows of a bucket finds the first occurrence of each. Minimisers that occur once in the corpus
can't belong to a repeated window; their text never leaves its document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censuskit.llm.landing import landed
from censuskit.llm.words import hash_words, mix, slices, split_words

WINDOW = 20
SEED = 6
#: Longest run of windows in one string, so that monotonous texts travel in parts too.
LONGEST_RUN = 64
#: Buckets with more strings than this are dealt out by window instead of by minimiser.
CROWDED = 20_000
#: What tells documents apart: the id, and a hash of the text where ids repeat.
_DOCUMENT = ["doc_id", "version"]


def runs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cuts texts into runs of windows with one minimiser: (text, first window, number of windows, minimiser, whether it is there twice).

    ``hashes``: of the words of all texts; text i has the words from first[i] to first[i + 1].
    """
    n = len(hashes) - WINDOW + 1
    if n <= 0:
        return (*(np.zeros(0, np.int64),) * 3, np.zeros(0, np.uint64), np.zeros(0, bool))
    seeds = np.zeros(len(hashes) - SEED + 1, np.uint64)
    for i in range(SEED):
        seeds = seeds * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(seeds)]
    seeds = mix(seeds)
    least, width = seeds, 1
    while 2 * width <= WINDOW - SEED + 1:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:n], least[WINDOW - SEED + 1 - width :][:n])
    at = np.arange(n)
    text = np.searchsorted(first, at, "right") - 1
    at, text = at[inside := at + WINDOW <= first[text + 1]], text[inside]
    least = least[at]
    change = np.ones(len(at), bool)
    change[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    since = np.arange(len(at)) - np.maximum.accumulate(np.where(change, np.arange(len(at)), 0))
    begin = np.flatnonzero(since % LONGEST_RUN == 0)
    size = np.diff(np.append(begin, len(at)))
    offsets = np.arange(WINDOW - SEED + 1)
    left = at[begin] + (seeds[at[begin][:, None] + offsets] == least[begin][:, None]).argmax(1)
    end = at[begin + size - 1] + offsets[-1]
    right = end - (seeds[end[:, None] - offsets] == least[begin][:, None]).argmax(1)
    return text[begin], at[begin] - first[text[begin]], size, least[begin], left != right


def _minimisers(docs: DataFrame) -> DataFrame:
    """(bucket, doc_id, version, start, n, twice) of every run of windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part.column("text"))
            text, start, n, least, twice = runs(hash_words(words), words.first)
            columns = [pa.array(least.view(np.int64)), *(part.column(c).take(pa.array(text)) for c in _DOCUMENT), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(twice)]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", *_DOCUMENT, "start", "n", "twice"])

    return docs.mapInArrow(run, "bucket long, doc_id long, version long, start int, n int, twice boolean")


def _strings(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """(bucket, words, doc_id, version, start) of the chosen runs; those of crowded buckets as single windows, by their own hash."""
    spans = chosen.groupBy(*_DOCUMENT).agg(F.collect_list(F.struct("start", "n", "bucket", "crowded")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, starts, ends, first = split_words(part.column("text"))
            raw, rows = data.tobytes(), ([], [], [], [], [])
            for k, (*doc, found) in enumerate(zip(*(part.column(c).to_pylist() for c in _DOCUMENT), part.column("spans"))):
                fields = [found.values.field(i).to_numpy(zero_copy_only=False) for i in range(4)]
                start, n, bucket, crowded = fields
                single = np.repeat(np.flatnonzero(crowded), n[crowded])
                place = np.arange(len(single)) - np.searchsorted(single, single)
                start = np.concatenate([start[~crowded], start[single] + place]).astype(np.int64)
                size = np.concatenate([n[~crowded], np.ones(len(single), np.int64)]).astype(np.int64)
                low, high = starts[first[k] + start], ends[first[k] + start + size + WINDOW - 2]
                texts = [b" ".join(raw[a:b].split()) for a, b in zip(low.tolist(), high.tolist())]
                alone = [int(xxhash.xxh64_intdigest(x)) for x in texts[len(texts) - len(single) :]]
                rows[0].append(np.concatenate([bucket[~crowded], np.array(alone, np.uint64).view(np.int64)]))
                rows[1].extend(texts)
                rows[2].append(np.full(len(texts), doc[0]))
                rows[3].append(np.full(len(texts), doc[1]))
                rows[4].append(start)
            columns = [pa.array(np.concatenate(rows[0])), pa.array(rows[1], pa.binary()), *(pa.array(np.concatenate(r)) for r in rows[2:])]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "words", *_DOCUMENT, "start"])

    return docs.join(spans, _DOCUMENT).select(*_DOCUMENT, "text", "spans").mapInArrow(run, "bucket long, words binary, doc_id long, version long, start long")


def _first_windows(strings: list[tuple[bytes, int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """(doc_id, version, start) of the first occurrence of each distinct window in a bucket's strings (words, doc_id, version, start)."""
    windows = []
    for text, doc, version, start in strings:
        ends = np.flatnonzero(np.frombuffer(text + b" ", np.uint8) == 32).tolist()
        begins = [0, *(e + 1 for e in ends)]
        windows += [(text[begins[i] : ends[i + WINDOW - 1]], doc, version, start + i) for i in range(len(ends) - WINDOW + 1)]
    windows.sort()
    last = None
    for text, *place in windows:
        if text != last:
            yield tuple(place)
            last = text


def _firsts(strings: DataFrame) -> DataFrame:
    """(doc_id, version, start, n): runs of windows that occur nowhere earlier, among the windows of all strings."""
    distinct = strings.groupBy("bucket", "words").agg(F.min(F.struct(*_DOCUMENT, "start")).alias("first"))
    buckets = distinct.select("bucket", "words", "first.*").repartition("bucket").sortWithinPartitions("bucket")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, open_, found = None, [], []

        def ready() -> pa.RecordBatch:
            rows = np.array(sorted(found), np.int64).reshape(-1, 3)
            found.clear()
            begin = np.flatnonzero(np.concatenate([[True], (np.diff(rows, axis=0) != [0, 0, 1]).any(1)])[: len(rows)])
            n = np.diff(np.append(begin, len(rows)))
            return pa.RecordBatch.from_arrays([*(pa.array(rows[begin, i], t) for i, t in enumerate((pa.int64(), pa.int64()))), pa.array(rows[begin, 2].astype(np.int32)), pa.array(n.astype(np.int32))], [*_DOCUMENT, "start", "n"])

        for batch in batches:
            for key, *string in zip(*(c.to_pylist() for c in batch.columns)):
                if key != bucket:
                    found += _first_windows(open_)
                    bucket, open_ = key, []
                open_.append(tuple(string))
            yield ready()
        found += _first_windows(open_)
        yield ready()

    return buckets.mapInArrow(run, "doc_id long, version long, start int, n int")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Removes every word that lies in a window of WINDOW words which also starts earlier: (doc_id, n_words, n_removed, kept).

    Earlier means in a document with a smaller id, or further left in the same one. Windows are judged on the texts as
    they come in. ``kept`` joins the other words by single spaces. Null texts have no words; rows without an id are left out.
    Different texts under one id are documents of their own, in the order of a hash, and equal rows get equal results. Other columns are not used; an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).where("doc_id is not null").withColumn("version", F.xxhash64("text"))
    every = landed(_minimisers(texts), "minimisers")
    repeated = every.groupBy("bucket").agg(F.count("*").alias("strings"), F.max("twice").alias("within")).where("strings > 1 or within")
    chosen = landed(every.join(repeated, "bucket").withColumn("crowded", F.col("strings") > CROWDED).drop("strings", "within", "twice"), "repeated-minimisers")
    firsts = landed(_firsts(landed(_strings(texts, chosen), "super-k-mers")), "first-windows")
    marks = chosen.select(*_DOCUMENT, "start", "n", F.lit(False).alias("first")).unionByName(firsts.withColumn("first", F.lit(True)))
    spans = marks.groupBy(*_DOCUMENT).agg(F.collect_list(F.struct("start", "n", "first")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for text, found in zip(part.column("text").cast(pa.large_binary()).to_pylist(), part.column("spans")):
                words = text.split()
                total = len(words)
                if found.is_valid:
                    start, n, first = (found.values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                    change = np.zeros((2, total + 1), np.int64)
                    np.add.at(change, (first.astype(int), start), 1)
                    np.add.at(change, (first.astype(int), start + n), -1)
                    candidate, earliest = np.cumsum(change, axis=1) > 0
                    covered = np.cumsum(candidate & ~earliest)
                    covered[WINDOW:] -= covered[:-WINDOW].copy()
                    words = [w for w, c in zip(words, covered.tolist()) if not c]
                rows.append((total, total - len(words), b" ".join(words)))
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary()))]
            columns[2] = columns[2].cast(pa.string())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept"])

    return texts.join(spans, _DOCUMENT, "left").mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and digest of every document in the table ``documents`` after the removal of repeated passages."""
    found = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
