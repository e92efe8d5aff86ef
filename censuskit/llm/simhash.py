"""Near-duplicate documents by SimHash fingerprints, with candidates pruned by chains of fingerprint segments.

Two 64-bit fingerprints that differ in at most d bits, cut into m segments on a ring, have a segment from
which every run of consecutive segments stays within its share of the budget: the first l of them differ in
at most l * d / m bits. The first segments of such a chain are therefore equal, and the next few differ in
one bit at most, so one half of those is equal too. Both facts make join keys of 40 bits (for d = 2, m = 8);
the other shares prune candidates before the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censuskit.llm.components import connected_components
from censuskit.llm.landing import landed
from censuskit.llm.words import slices

BITS = 64
SEGMENTS = 8
_BLOCK = 100_000
#: Groups above this size look up every fingerprint within reach instead of comparing all pairs.
_PAIRWISE = 256


def fingerprint(text: bytes, width: int) -> int:
    """SimHash of a text: bit i is set if it is set in over half of the hashes of its ``width``-word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - width + 1)
    last = ends[width - 1 :] if len(words) >= width else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), last.tolist())]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, _BLOCK):
        block = np.array(hashes[i : i + _BLOCK], "<u8")
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every document; the 64 bits are kept in a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column("text").cast(pa.large_binary())
            found = np.array([fingerprint(x.as_py(), width) for x in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fingerprint long")


def _run_mask(start: int, length: int) -> int:
    """Bits of ``length`` consecutive segments on the ring."""
    size = BITS // SEGMENTS
    return sum(((1 << size) - 1) << (size * ((start + k) % SEGMENTS)) for k in range(length))


def chain_keys(distance: int) -> list[tuple[int, int]]:
    """(start of the chain, mask of the bits that are equal) for every join key; see the module's description."""
    if not distance:
        return [(0, (1 << BITS) - 1)]
    equal = max(n for n in range(SEGMENTS) if n * distance < SEGMENTS)
    single = max(n for n in range(SEGMENTS + 1) if n * distance < 2 * SEGMENTS)
    half = (single - equal) // 2
    keys = []
    for start in range(SEGMENTS):
        first = _run_mask(start, equal)
        if half:
            keys += [(start, first | _run_mask(start + equal, half)), (start, first | _run_mask(start + equal + half, single - equal - half))]
        else:
            keys.append((start, first))
    return keys


def _within(difference: np.ndarray, start: int, distance: int) -> np.ndarray:
    """Whether differences stay within the share of each run of segments from ``start``, the whole ring last."""
    keep = np.ones(len(difference), bool)
    for length in range(1, SEGMENTS + 1):
        keep[keep] = np.bitwise_count(difference[keep] & np.uint64(_run_mask(start, length))) <= length * distance // SEGMENTS
    return keep


def linked(values: np.ndarray, start: int, mask: int, distance: int) -> np.ndarray:
    """Indexes, for sorted distinct fingerprints that agree in the bits of ``mask``, of the first one each is linked to.

    Links are followed within the group, so the result has one entry per fingerprint and not one per pair.
    """
    n = len(values)
    if n <= _PAIRWISE:
        left, right = np.triu_indices(n, 1)
        ok = _within(values[left] ^ values[right], start, distance)
        left, right = left[ok], right[ok]
    else:
        free = [1 << i for i in range(BITS) if not mask >> i & 1]
        found = []
        for flips in range(1, distance + 1):
            for bits in combinations(free, flips):
                other = values ^ np.uint64(sum(bits))
                at = np.minimum(np.searchsorted(values, other), n - 1)
                here = np.flatnonzero((values[at] == other) & (at > np.arange(n)))
                found.append((here, at[here]))
        left, right = (np.concatenate(x) for x in zip(*found))
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def fingerprint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links between distinct fingerprints at most ``distance`` bits apart, enough of them to connect every such pair.

    A group shares the equal bits of one key, so it holds at most two to the power of the free bits
    (24 for distance 2) fingerprints, whatever the size of the table.
    """
    if not distance:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    keys = chain_keys(distance)
    signed = np.array([m for _, m in keys], np.uint64).view(np.int64).tolist()
    rows = distinct.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(signed)])).alias("key"))
    groups = rows.groupBy("key").agg(F.collect_list("fingerprint").alias("near")).where(F.size("near") > 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [np.zeros((0, 2), np.int64)]
            for k, near in zip(batch.column("k").to_pylist(), batch.column("near")):
                values = np.sort(near.values.to_numpy(zero_copy_only=False).view(np.uint64))
                if len(values) == 2 and int(values[0] ^ values[1]).bit_count() > distance:
                    continue
                root = linked(values, *keys[k], distance)
                here = np.flatnonzero(root != np.arange(len(values)))
                out.append(np.stack([values[here], values[root[here]]], 1).view(np.int64))
            pairs = np.concatenate(out)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])

    return groups.select(F.col("key.k").alias("k"), "near").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 2) -> DataFrame:
    """Returns (doc_id, fingerprint, component_id) for every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; ``component_id`` is the
    smallest document id reachable by links. Copies share a fingerprint and are compared once. Null and
    empty texts have fingerprint zero and are linked like any others; texts shorter than a shingle count
    as one shingle. Rows with the same id each get a row. An empty table gives an empty result.
    """
    marks = landed(fingerprints(docs, width), "fingerprints")
    first = landed(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    nodes = connected_components(fingerprint_links(first, distance))
    joined = first.join(nodes, first.fingerprint == nodes.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    least = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = joined.join(least, "component").select("fingerprint", "component_id")
    return marks.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 3, distance: int = 2) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates; all columns stay as they are.

    Documents with a null id can't be told apart and stay. Of rows that repeat an id, one stays if its texts are equal.
    """
    found = near_duplicates(docs.where("doc_id is not null"), width, distance)
    extra = found.where("doc_id <> component_id").select(F.col("doc_id").alias("_extra")).distinct()
    return docs.join(extra, docs["doc_id"] == extra["_extra"], "left_anti")


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document in the table ``documents``."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
