"""Packing of tokenised documents into training sequences of one length by best-two-fit.

A sequence is filled greedily with the longest pieces that fit. Then its shortest piece gives way to two
pieces that use its place and the gap more tightly, if there are such two. Sequences with the same lengths in
them are laid out in one step, so the work depends on the capacity and hardly on the number of documents.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from censuskit.llm.bytemap import byte_letters
from censuskit.llm.words import slices

CAPACITY = 2048
END_OF_TEXT = 0
#: Documents that are packed together at most; a group ends with one or two sequences that are not full.
GROUP_DOCUMENTS = 100_000
#: Bytes of text that are packed together at most, without and with the token ids in the rows. A group of rows is
#: in one task's memory, so long documents make smaller groups.
GROUP_BYTES, GROUP_BYTES_WITH_IDS = 1 << 30, 8 << 20
_CACHED_WORDS = 400_000
#: Letters that lower-casing and normalisation leave one letter, then punctuation: one or two units for the tokenizer.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-/:-@\[-`{-~]*)")


class WordEncoder(dict):
    """Token ids of words, as little-endian 32-bit ids, for a byte-level tokenizer that never joins words across white space.

    A word is encoded when it is first asked for and remembered; a full dictionary starts anew.
    """

    def __init__(self, file: str) -> None:
        self.library = Tokenizer.from_file(file)
        self.model = self.library.model
        self.letters = dict(enumerate(byte_letters()))
        self.units: dict[str, bytes] = {"": b""}

    def _unit(self, unit: str) -> bytes:
        """A run of letters or of punctuation, which the tokenizer's model takes as it is."""
        found = self.units.get(unit)
        if found is None:
            if len(self.units) >= _CACHED_WORDS:
                self.units = {"": b""}
            sequence = unit if unit.isascii() else unit.encode().decode("latin-1").translate(self.letters)
            found = b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(sequence)])
            self.units[unit] = found
        return found

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        text = word.decode("utf-8", "replace")
        plain = _PLAIN.fullmatch(text)
        if plain:
            found = self._unit(plain[1].lower()) + self._unit(plain[2])
        else:
            found = np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = found
        return found

    def encode(self, text: bytes) -> bytes:
        """The ids of a text."""
        return b"".join(map(self.__getitem__, text.split()))


def pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Tokenises documents and cuts those longer than ``capacity``: (doc_id, piece, start, length, ids_crc32[, ids]).

    Every document ends with END_OF_TEXT; null and empty texts consist of it alone. ``ids_crc32`` is the checksum of
    the ids as little-endian 32-bit numbers.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        for part in slices(batches):
            texts = part.column("text").cast(pa.large_binary()).to_pylist()
            rows, ids = [], []
            for doc, text in zip(part.column("doc_id").to_pylist(), texts):
                raw = memoryview(encoder.encode(text) + end)
                for k, at in enumerate(range(0, len(raw), 4 * capacity)):
                    cut = raw[at : at + 4 * capacity]
                    rows.append((doc, k, at // 4, len(cut) // 4, zlib.crc32(cut)))
                    if keep_ids:
                        ids.append(np.frombuffer(cut, "<i4"))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*columns, *([pa.array(ids, pa.list_(pa.int32()))] * keep_ids)], [x.split()[0] for x in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def _tighter_pair(left: np.ndarray, room: int, than: int) -> tuple[int, int] | None:
    """The two available lengths with the largest sum above ``than`` that fit ``room``; left: how many there are of each."""
    sizes = np.flatnonzero(left[: room + 1])
    if not len(sizes):
        return None
    other = np.searchsorted(sizes, room - sizes, "right") - 1
    twice = (other == np.arange(len(sizes))) & (left[sizes] < 2)
    other = np.where(twice, other - 1, other)
    total = np.where(other >= 0, sizes + sizes[other], 0)
    best = int(np.argmax(total))
    return (int(sizes[best]), int(sizes[other[best]])) if total[best] > than else None


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each of the lengths, which are between 1 and ``capacity``."""
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1)
    taken = np.cumsum(left) - left  # where the unpacked lengths of each size begin in ``order``
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened, longest = 0, capacity
    while True:
        while longest and not left[longest]:
            longest -= 1
        if not longest:
            return sequence, offset
        bin_, gap = [], capacity
        while gap and len(fits := np.flatnonzero(left[1 : gap + 1])):
            bin_.append(int(fits[-1]) + 1)
            left[bin_[-1]] -= 1
            gap -= bin_[-1]
        if gap and len(bin_) > 1 and (pair := _tighter_pair(left, gap + bin_[-1], bin_[-1])):
            left[bin_.pop()] += 1
            bin_ += pair
            left[list(pair)] -= [1, 1] if pair[0] != pair[1] else [2, 2]
        sizes, each = np.unique(bin_, return_counts=True)
        left[sizes] += each
        repeats = int((left[sizes] // each).min())  # the same choice is made until one of these sizes runs short
        left[sizes] -= each * repeats
        at = 0
        for size in bin_:
            chosen = order[taken[size] : taken[size] + repeats]
            taken[size] += repeats
            sequence[chosen], offset[chosen] = np.arange(opened, opened + repeats), at
            at += size
        opened += repeats


def pack(cut: DataFrame, groups: int, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of documents (see :func:`pieces`).

    Pieces are dealt at random into so many groups, each packed by one task from its lengths. Offsets of a sequence
    leave no gaps.
    """
    schema = cut.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def run(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        sequence, offset = best_two_fit(rows["length"].to_numpy(), capacity)
        return rows.select(schema.names[:-2]).append_column("sequence_id", pa.array(sequence * groups + key[0].as_py())).append_column("offset", pa.array(offset))

    return cut.groupBy(F.pmod(F.hash("doc_id", "piece", "ids_crc32"), F.lit(groups)).alias("part")).applyInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Packs all documents into sequences of at most ``capacity`` tokens; a row per piece, see :func:`pieces` and :func:`pack`.

    Other columns of ``docs`` are not used; repeated documents are packed as often as they occur; an empty table
    gives an empty result.
    """
    whole = docs.agg(F.count("*").alias("documents"), F.coalesce(F.sum(F.octet_length(F.col("text").cast("string"))), F.lit(0)).alias("bytes")).first()
    groups = math.ceil(whole.documents / GROUP_DOCUMENTS + whole.bytes / (GROUP_BYTES_WITH_IDS if keep_ids else GROUP_BYTES))
    return pack(pieces(docs, tokenizer_file, capacity, keep_ids), max(1, groups), capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Packs the table ``documents`` with the word tokenizer in the folder that TOKENIZER_DIR names."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
