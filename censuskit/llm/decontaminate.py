"""Benchmark passages in training documents, found by spaced seeds.

A seed hashes the words at fixed places of a short window and skips the others, so it still matches when
skipped words were replaced. Seeds of the benchmark are joined with those of the documents; around every
hit the benchmark item is laid over the document and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censuskit.llm.words import Words, hash_words, mix, slices, split_words

#: Windows of up to nine words; 1: the word counts, 0: any word may stand there. Any three replaced words in
#: sixteen leave a window that one of them still matches.
MASKS = ("11111", "1101011", "11001011", "101100011")
MIN_WORDS = 13
MIN_SHARE = 0.8
#: Benchmark words that are broadcast at once; a larger benchmark takes more passes over the documents.
BLOCK_WORDS = 1_000_000
_FILTER_BITS = 22

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def plain_words(texts: pa.Array) -> Words:
    """Lower-case words without ASCII punctuation around them; words of punctuation only are left out."""
    data, starts, ends, first = split_words(pc.utf8_lower(texts))
    starts, ends = starts.copy(), ends.copy()
    while len(cut := np.flatnonzero((starts < ends) & _PUNCTUATION[data[np.minimum(starts, len(data) - 1)]])):
        starts[cut] += 1
    while len(cut := np.flatnonzero((starts < ends) & _PUNCTUATION[data[ends - 1]])):
        ends[cut] -= 1
    keep = starts < ends
    return Words(data, starts[keep], ends[keep], np.concatenate([[0], np.cumsum(keep)])[first])


def seeds(hashes: np.ndarray, mask: int) -> np.ndarray:
    """Hash of the words that count, for the window at each word; the last windows may reach over the end."""
    places = [i for i, c in enumerate(MASKS[mask]) if c == "1"]
    n = max(0, len(hashes) - len(MASKS[mask]) + 1)
    total = np.full(n, mask + 1, np.uint64)
    for i in places:
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    return mix(total)


class SeedIndex:
    """The seeds of a block of benchmark items in one sorted array, with a bit table in front of it."""

    def __init__(self, items: list[np.ndarray]) -> None:
        """``items``: the word hashes of each item."""
        self.items = items
        found = [(seeds(x, m), k) for k, x in enumerate(items) for m in range(len(MASKS))]
        keys = np.concatenate([s for s, _ in found]) if found else np.zeros(0, np.uint64)
        place = np.concatenate([np.arange(len(s)) for s, _ in found]) if found else np.zeros(0, np.int64)
        item = np.repeat([k for _, k in found], [len(s) for s, _ in found]).astype(np.int64) if found else place
        order = np.argsort(keys, kind="stable")
        self.keys, self.item, self.place = keys[order], item[order], place[order]
        self.bits = np.zeros(1 << _FILTER_BITS, bool)
        self.bits[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, word at which the item would begin) of every seed that a run of words shares with an item."""
        if not len(self.keys):
            return
        for m in range(len(MASKS)):
            found = seeds(hashes, m)
            at = np.flatnonzero(self.bits[found >> np.uint64(64 - _FILTER_BITS)])
            low, high = (np.searchsorted(self.keys, found[at], side) for side in ("left", "right"))
            for i in np.flatnonzero(low < high):
                for k in range(low[i], high[i]):
                    yield int(self.item[k]), int(at[i] - self.place[k])


def overlap(item: np.ndarray, words: np.ndarray, begin: int) -> tuple[int, int, int] | None:
    """The longest stretch of an item laid over a document at word ``begin`` of which enough words agree.

    Returns (first word in the document, length, equal words), or None if no stretch is long enough. Short
    items must be there whole.
    """
    low, high = max(0, -begin), min(len(item), len(words) - begin)
    need = min(MIN_WORDS, len(item))
    if high - low < need:
        return None
    same = item[low:high] == words[begin + low : begin + high]
    total = np.concatenate([[0], np.cumsum(same)])
    # A stretch from a to b is good if equal words make up the share: total[b] - s b >= total[a] - s a.
    level = total - MIN_SHARE * np.arange(len(total)) + 1e-9
    lowest = np.minimum.accumulate(level)
    first = np.searchsorted(-lowest, -level, "left")  # the earliest a whose level is no higher than that of b
    length = np.arange(len(total)) - first
    best = int(np.argmax(length))
    if length[best] < need:
        return None
    return begin + low + int(first[best]), int(length[best]), int(total[best] - total[first[best]])


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[int], SeedIndex]]:
    """Benchmark items in blocks of bounded size; all texts of one id are in the same block."""
    ids: list[int] = []
    items: list[np.ndarray] = []
    size = 0
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null and text is not null")
    for row in rows.distinct().orderBy("item_id").toLocalIterator():
        if size >= BLOCK_WORDS and row.item_id != ids[-1]:
            yield ids, SeedIndex(items)
            ids, items, size = [], [], 0
        words = plain_words(pa.array([row.text], pa.large_string()))
        ids.append(row.item_id)
        items.append(hash_words(words))
        size += len(items[-1])
    yield ids, SeedIndex(items)


def _overlaps(part: pa.RecordBatch, ids: list[int], index: SeedIndex) -> dict[tuple[int, int], tuple[int, int, int]]:
    """The longest overlap of each (row, item_id) of a slice of texts that has any."""
    words = plain_words(part.column("text"))
    hashes = hash_words(words)
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    seen = set()
    for item, begin in index.hits(hashes):
        # Words of one slice stand in one row, so an item may be laid over the end of a document.
        size = len(index.items[item])
        low, high = (np.searchsorted(words.first, max(0, w), "right") - 1 for w in (begin, begin + size - 1))
        for doc in range(low, min(high, part.num_rows - 1) + 1):
            if (doc, item, begin) in seen:
                continue
            seen.add((doc, item, begin))
            first, end = words.first[doc], words.first[doc + 1]
            found = overlap(index.items[item], hashes[first:end], begin - int(first))
            if found and found[1:] > best.get((doc, ids[item]), (0, 0, 0))[1:]:
                best[doc, ids[item]] = found
    return best


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Finds benchmark items in documents: (doc_id, item_id, first_word, n_words, n_equal), a row per document and item.

    An item counts as found where at least MIN_WORDS consecutive words of it (all of a shorter item) lie in the
    document with at least the share MIN_SHARE unchanged, upper case and punctuation aside. The longest
    stretch is reported, over all texts of an item if its id repeats. Items of fewer words than the shortest seed, null and
    empty texts have no overlaps; repeated documents each get their rows; other columns of either table play no part.
    An empty table on either side gives an empty result.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, first_word long, n_words long, n_equal long"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    result = None
    for block in _blocks(benchmark):
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for part in slices(batches):
                best = _overlaps(part, *shared.value)
                columns = [part.column("doc_id").take(pa.array([d for d, _ in best], pa.int64())), pa.array([item for _, item in best], pa.int64())]
                columns += [pa.array([x[i] for x in best.values()], pa.int64()) for i in range(3)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "first_word", "n_words", "n_equal"])

        found = texts.mapInArrow(run, schema)
        result = found if result is None else result.unionByName(found)
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keeps the rows whose ``text`` holds no benchmark passage, with all their columns; see :func:`benchmark_overlaps`.

    Rows are judged where they are read, so nothing is shuffled. Null texts stay.
    """
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean, at = np.ones(batch.num_rows, bool), 0
                for part in slices(iter([batch.select(["text"])])):
                    clean[[at + row for row, _ in _overlaps(part, *shared.value)]] = False
                    at += part.num_rows
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of the table ``benchmark`` in the table ``documents``."""
    return benchmark_overlaps(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
