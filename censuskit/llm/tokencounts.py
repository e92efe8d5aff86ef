"""Exact token counts of every prefix of a text, for byte-level BPE tokenizers.

The encoding of a prefix ends with a token t, and what precedes t is the encoding of a shorter prefix. Which t it
is follows from its neighbour alone: the pair must stay as it is when the two are encoded together. So one pass
over a text gives the last token, and with it the count, for every prefix. The counts answer how long a text is
after truncation, and where to cut it for a budget, without encoding it again.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import accumulate
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censuskit.llm.bytemap import byte_letters
from censuskit.llm.words import slices

LIMIT = 1024
_CACHED_WORDS = 400_000
#: Bytes at the beginning of a unit whose prefixes are remembered.
_HEAD = 6
#: The units that byte-level BPE encodes on their own.
_UNITS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SPACES = regex.compile(r"\s{2,}(?=\S)")


class PrefixCounter(dict):
    """For each unit, by how much the token count changes with every character, as signed bytes."""

    def __init__(self, file: str) -> None:
        with open(file, encoding="utf-8") as f:
            stored = json.load(f)
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        self.special = [t["content"] for t in stored["added_tokens"]]
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))
        self.endings = ahocorasick.Automaton()  # finds the tokens that end at each byte of a unit
        for letters in stored["model"]["vocab"]:
            if letters not in self.special:
                token = bytes(byte[c] for c in letters)
                self.endings.add_word(token.decode("latin-1"), token)
        self.endings.make_automaton()
        pairs = (m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"])
        self.rank = {(bytes(byte[c] for c in a), bytes(byte[c] for c in b)): i for i, (a, b) in enumerate(pairs)}
        self.halves = {a + b: (a, b) for a, b in self.rank}
        self.edges: tuple[dict, dict] = ({}, {})
        self.heads: dict[bytes, tuple[list[bytes], list[int]]] = {}
        self.stays: dict[tuple[bytes, bytes], bool] = {}

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts at one end of a token (0: begin, 1: end), each with the merge that swallows it; the whole token has none."""
        found = self.edges[side].get(token)
        if found is None:
            found, part, merge = [], token, len(self.rank)
            while True:
                found.append((part, merge))
                if part not in self.halves:
                    break
                halves = self.halves[part]
                part, merge = halves[side], self.rank[halves]
            self.edges[side][token] = found
        return found

    def _neighbours(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens stay as they are when they are encoded together.

        They don't if the end of the one and the beginning of the other merge before either is swallowed by its own
        token; of equal merges the left one comes first.
        """
        if len(self.stays) >= _CACHED_WORDS:
            self.stays.clear()
        never = len(self.rank)
        found = self.stays[left, right] = not left or not any(
            (merge := self.rank.get((a, b), never)) < until and merge <= before and merge < never
            for a, until in self._edge(left, 1) for b, before in self._edge(right, 0))
        return found

    def _extend(self, unit: bytes, last: list[bytes], count: list[int]) -> None:
        """Adds the last token and the count of each longer prefix of a unit."""
        known, end = self.stays, len(count)
        for at, token in self.endings.iter(unit.decode("latin-1")):
            if at + 1 == end:  # else the last token up to here is known
                begin = end - len(token)
                stay = known.get((last[begin], token))
                if stay or stay is None and self._neighbours(last[begin], token):
                    last.append(token)
                    count.append(count[begin] + 1)
                    end += 1

    def counts(self, unit: bytes) -> list[int]:
        """The number of tokens of each prefix of a unit, the empty one first; beginnings are shared between units."""
        head = unit[:_HEAD]
        if head not in self.heads:
            if len(self.heads) >= _CACHED_WORDS:
                self.heads.clear()
            last, count = [b""], [0]
            self._extend(head, last, count)
            self.heads[head] = last, count
        last, count = map(list.copy, self.heads[head])
        self._extend(unit, last, count)
        return count

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        count = self.counts(unit.encode())
        if not unit.isascii():
            count = [0, *(count[i] for i in accumulate(len(c.encode()) for c in unit))]
        if unit in ("'re", "'ve", "'ll"):
            count[2] = 2  # without its last letter this is no unit: the quote and the letter stand alone
        found = self[unit] = bytes([x & 255 for x in map(sub, count[1:], count)])
        return found

    def _plain(self, text: str) -> np.ndarray:
        """Changes of the count in a text without special tokens."""
        change = np.frombuffer(b"".join(map(self.__getitem__, _UNITS.findall(text))), np.int8)
        if "  " in text or _SPACES.search(text):
            change = change.copy()
            for run in _SPACES.finditer(text):
                # Up to its last character white space is one unit; only then does the next word take that character.
                more = self._total(run[0]) - self._total(run[0][:-1]) - self._total(run[0][-1])
                change[run.end() - 1] += more
                change[run.end()] -= more
        return change

    def _total(self, unit: str) -> int:
        return int(np.frombuffer(self[unit], np.int8).sum(dtype=np.int64))

    def changes(self, text: str) -> np.ndarray:
        """By how much the number of tokens changes with each character; its running sum counts every prefix."""
        parts, done = [], 0
        for found in self.specials.finditer(text) if self.special else ():
            begin = text[done : found.start()]
            cut = self._plain(begin + found[0][:-1])  # a special token that is cut short is ordinary text
            whole = int(self._plain(begin).sum(dtype=np.int64)) + 1
            parts += [cut, [whole - int(cut.sum(dtype=np.int64))]]
            done = found.end()
        return np.concatenate([*parts, self._plain(text[done:])]).astype(np.int8) if parts else self._plain(text)


def longest_prefix(changes: bytes, budget: int) -> int:
    """How many characters of a text fit a budget of tokens, from its stored ``prefix_changes``."""
    counts = np.cumsum(np.frombuffer(changes, np.int8), dtype=np.int64)
    fits = np.flatnonzero(counts <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def tokens_after(changes: bytes, characters: int) -> int:
    """The token count of the first so many characters of a text, from its stored ``prefix_changes``."""
    return int(np.frombuffer(changes, np.int8)[:characters].sum(dtype=np.int64))


def prefix_counts(docs: DataFrame, tokenizer_file: str, keep_prefixes: bool = True) -> DataFrame:
    """(doc_id, n_bytes, n_tokens[, prefix_changes]) of every document.

    ``prefix_changes`` has a signed byte per character: by how much the token count changes with it. See
    :func:`longest_prefix` and :func:`tokens_after`. Special tokens written out in a text count as such. Null texts
    count as empty; repeated documents each get a row; other columns are not used; an empty table gives an empty result.
    """
    schema = "doc_id long, n_bytes long, n_tokens long" + ", prefix_changes binary" * keep_prefixes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(tokenizer_file)
        for part in slices(batches):
            texts = part.column("text")
            changes = [counter.changes(text) for text in texts.to_pylist()]
            totals = pa.array([int(x.sum(dtype=np.int64)) for x in changes], pa.int64())
            kept = [pa.array([x.tobytes() for x in changes], pa.binary())] * keep_prefixes
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pc.binary_length(texts), totals, *kept], [x.split()[0] for x in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of the table ``documents`` for the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = prefix_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep_prefixes=False)
    return found.withColumn("over_limit", F.col("n_tokens") > LIMIT)
