"""Fill-in-the-middle examples from texts that are stored as independently compressed frames.

A text is kept as zstandard frames with running counts of bytes, lines and characters. Only the frames that hold a cut are
decompressed to find it; output and digests are streamed frame by frame in order. So a very long text is never whole
in memory again once it is stored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censuskit.llm.landing import landed
from censuskit.llm.words import slices

FRAME_BYTES = 1 << 18
PREFIX, SUFFIX, MIDDLE = MARKERS = (b"<P>", b"<S>", b"<M>")
#: Order of the parts of an example; each stands behind its marker.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
_FRAMES = "frames array<binary>, bytes array<long>, lines array<long>, characters array<long>"
_COLUMNS = [pa.list_(pa.binary()), *[pa.list_(pa.int64())] * 3]


class Frames(NamedTuple):
    """Compressed frames of a text, and how many bytes, line feeds and characters there are up to the end of each."""

    frames: list[bytes]
    bytes: list[int]
    lines: list[int]
    characters: list[int]

    def span(self, start: int = 0, end: int | None = None) -> Iterator[bytes]:
        """The bytes from ``start`` to ``end``, in pieces; other frames stay compressed."""
        end = self.size if end is None else end
        k = int(np.searchsorted(self.bytes, start, "right"))
        while start < end:
            before = self.bytes[k - 1] if k else 0
            yield zstandard.decompress(self.frames[k])[start - before : end - before]
            start, k = self.bytes[k], k + 1

    @property
    def size(self) -> int:
        return self.bytes[-1] if self.bytes else 0

    def unit_count(self) -> int:
        """Number of lines; the last one may lack its line feed."""
        return self.lines[-1] + (zstandard.decompress(self.frames[-1])[-1:] != b"\n") if self.frames else 0

    def after_line(self, n: int) -> tuple[int, int]:
        """Bytes and characters of the first ``n`` lines."""
        if not n:
            return 0, 0
        k = int(np.searchsorted(self.lines, n))
        if k == len(self.frames):  # the last line has no line feed
            return self.bytes[-1], self.characters[-1]
        before = (self.bytes[k - 1], self.lines[k - 1], self.characters[k - 1]) if k else (0, 0, 0)
        data = zstandard.decompress(self.frames[k])
        cut = int(np.flatnonzero(np.frombuffer(data, np.uint8) == 10)[n - before[1] - 1]) + 1
        return before[0] + cut, before[2] + _characters(data[:cut])


def _characters(data: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(data, np.int8) >= -64))  # all bytes but those that continue a character


def store(pieces: Iterable[bytes], compressor: zstandard.ZstdCompressor) -> Frames:
    """Compresses bytes that arrive in pieces as frames of about FRAME_BYTES; a frame may end within a character."""
    found, rest = Frames([], [], [], []), bytearray()

    def close(data: bytes) -> None:
        found.frames.append(compressor.compress(data))
        for total, n in zip(found[1:], (len(data), data.count(b"\n"), _characters(data))):
            total.append((total[-1] if total else 0) + n)

    for piece in pieces:
        rest += piece
        while len(rest) >= FRAME_BYTES:
            close(bytes(rest[:FRAME_BYTES]))
            del rest[:FRAME_BYTES]
    if rest:
        close(bytes(rest))
    return found


def find(pieces: Iterable[bytes], markers: Iterable[bytes] = MARKERS) -> dict[bytes, int]:
    """Where each marker starts first, for those that occur."""
    found, tail, at = {}, b"", 0
    for piece in pieces:
        data = tail + piece
        for marker in markers:
            if marker not in found and (here := data.find(marker)) >= 0:
                found[marker] = at - len(tail) + here
        at, tail = at + len(piece), data[-2:]
    return found


def draws(identifier: int | None, seed: int) -> list[int]:
    """Four numbers below 2^32 that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if identifier is None else identifier}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def restored(example: Frames, form: str) -> Iterator[bytes]:
    """The bytes of the text that an example was made from, in pieces."""
    if form == "plain":
        return example.span()
    starts = find(example.span())
    bounds = sorted(starts.values()) + [example.size]
    parts = {marker: (at + len(marker), bounds[bounds.index(at) + 1]) for marker, at in starts.items()}
    return (piece for marker in (PREFIX, MIDDLE, SUFFIX) for piece in example.span(*parts[marker]))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, Frames]]:
    """Rows one at a time, since each may hold a very long text."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            yield row, Frames(*(row.pop(name) for name in Frames._fields))


def _batches(rows: Iterable[tuple], types: list[pa.DataType], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Collects rows into batches of at most 1,000 rows and about 16 MB of frames."""
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += sum(len(frame) for frame in row[-4]) if "frames" in names else 0
        if len(waiting) >= 1000 or size > 16 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*waiting), types)], names)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*waiting), types)], names)


def stored_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, frames, bytes, lines, characters) of every document in ``docs`` (doc_id, text); null texts count as empty.

    The arrays have an entry per frame, see :class:`Frames`. Joined in order, the frames are a zstandard stream of the text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        for part in slices(batches):
            texts = part.column("text").cast(pa.large_binary())
            rows = ((doc, *store([text.as_buffer()], compressor)) for doc, text in zip(part.column("doc_id").to_pylist(), texts))
            yield from _batches(rows, [pa.int64(), *_COLUMNS], ["doc_id", *Frames._fields])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, f"doc_id long, {_FRAMES}")


def fill_in_middle(stored: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Turns stored texts into examples: (doc_id, n, form, prefix_chars, middle_chars, frames, bytes, lines, characters).

    A text of ``n`` lines is cut twice between lines, or at its ends. ``psm`` examples have the order prefix, suffix, middle
    and ``spm`` ones suffix, prefix, middle, each part behind its marker. Texts stay ``plain`` if they are empty, hold a marker
    or are among those that ``percent`` leaves out. All choices follow from the seed and doc_id, so repeated ids
    are treated alike; a null id is a value of its own. Examples are stored like texts, see :func:`stored_texts`.
    """

    def example(row: dict, text: Frames, compressor: zstandard.ZstdCompressor) -> tuple:
        n = text.unit_count()
        one, other, chosen, order = draws(row["doc_id"], seed)
        if not n or chosen % 100 >= percent or find(text.span()):
            return row["doc_id"], n, "plain", None, None, *text
        form = "spm" if order % 100 < suffix_first_percent else "psm"
        (start, before), (end, until) = (text.after_line(x) for x in sorted((one % (n + 1), other % (n + 1))))
        parts = {PREFIX: (0, start), MIDDLE: (start, end), SUFFIX: (end, text.size)}
        pieces = (piece for marker in FORMS[form] for piece in (marker, *text.span(*parts[marker])))
        return row["doc_id"], n, form, before, until - before, *store(pieces, compressor)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        rows = (example(row, text, compressor) for row, text in _rows(batches))
        yield from _batches(rows, [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), *_COLUMNS], ["doc_id", "n", "form", "prefix_chars", "middle_chars", *Frames._fields])

    return stored.select("doc_id", *Frames._fields).mapInArrow(run, f"doc_id long, n long, form string, prefix_chars long, middle_chars long, {_FRAMES}")


def example_digests(examples: DataFrame) -> DataFrame:
    """Replaces the frames of examples by the SHA-256 of their text and of the text restored from them."""
    kept = [c for c in examples.columns if c not in Frames._fields]
    schema = examples.select(*kept, F.lit("").alias("output_sha256"), F.lit("").alias("restored_sha256")).schema

    def digest(pieces: Iterable[bytes]) -> str:
        total = hashlib.sha256()
        for piece in pieces:
            total.update(piece)
        return total.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(digest(frames.span()), digest(restored(frames, row["form"]))) for row, frames in _rows([batch])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(x, pa.string()) for x in zip(*found))], schema.names)

    return examples.mapInArrow(run, schema)


def example_texts(examples: DataFrame) -> DataFrame:
    """Replaces the frames of examples by their ``text``, for training; a row then holds its whole text."""
    kept = [c for c in examples.columns if c not in Frames._fields]
    schema = examples.select(*kept, F.lit("").alias("text")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                text = b"".join(next(_rows([row]))[1].span()).decode()
                yield pa.RecordBatch.from_arrays([*(row.column(c) for c in kept), pa.array([text])], schema.names)

    return examples.mapInArrow(run, schema)


def document_examples(spark: SparkSession, root: str) -> DataFrame:
    """Stores the table ``documents`` in frames, makes an example of every text and proves that it can be undone."""
    stored = landed(stored_texts(spark.read.parquet(f"{root}/documents.parquet")), "stored-texts")
    return example_digests(fill_in_middle(stored))
