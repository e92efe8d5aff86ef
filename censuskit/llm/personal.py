"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for what they miss.

The patterns find well-formed e-mail and IP addresses, card and telephone numbers. The model is trained on these
matches, partly rewritten the way people write them otherwise, and scores whole candidate spans: dynamic programming
over the words near digits and @ signs picks the best cut into spans, their borders and kinds together. It looks back over
the last few words only, so a long text full of numbers takes no more memory than its spans.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from censuskit.llm.landing import landed
from censuskit.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
#: Words and characters in the longest span that the model considers; telephone numbers are written in up to seven groups.
MAX_WORDS, MAX_LENGTH = 7, 256
#: The model is fitted on the surroundings of at most so many matches, shared evenly between the kinds as far as there are any.
TRAINING_SPANS = 600
EPOCHS = 4
_KNOWN_SCORES = 100_000

Span = tuple[int, int, str]
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"\S+")
_NUMBER = re.compile(r"[0-9]+(?:[.,-][0-9]+)*")
_TRIGGER = re.compile(r"[0-9@]")
_EDGES = "\"'`.,;:!?#$%&*=<>[]{}|/\\"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Looks left and right of every @, so that long words without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and (found := _LOCAL.search(text, max(done, begin - 256), begin)).start() < begin:
            begin = found.start()
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            yield begin, domain.end(), "email"
            done = domain.end()
        at = text.find("@", at + 1)


def patterns(text: str) -> list[Span]:
    """Well-formed personal data in a text as (start, end, kind), in order."""
    found = list(_emails(text))
    if _TRIGGER.search(text):
        found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def listed(spans: list[Span]) -> str:
    """Spans as kind:start:end, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _features(span: str, n_words: int) -> tuple[str, ...]:
    """What the model knows about a whole span."""
    digits = re.sub(r"\D", "", span)
    parts = span.split(".")
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"\d+", "9", span))
    return ("any", f"words {n_words}", f"shape {shape[:24]}", f"digits {min(len(digits), 20)}", f"signs {min(span.count('@'), 2)}",
            f"letters {'a' in shape}", f"plus {span[:1] == '+'}", f"card {14 <= len(digits) <= 19 and luhn(digits)}",
            f"address {len(parts) == 4 and all(p.isdecimal() and len(p) < 4 and int(p) < 256 for p in parts)}")


def _without_edges(text: str, first: tuple[int, int], last: tuple[int, int]) -> tuple[int, int] | None:
    """The span from one word to another without punctuation around it; None if a word is punctuation alone or it is too long."""
    start, end = first[0], last[1]
    while start < end and text[start] in _EDGES:
        start += 1
    while start < end and text[end - 1] in _EDGES:
        end -= 1
    return (start, end) if start < first[1] and end > last[0] and end - start <= MAX_LENGTH else None


class SpanModel:
    """Scores of whole spans by kind; words outside of them have score zero."""

    def __init__(self) -> None:
        self.weights: dict[tuple[str, str], float] = defaultdict(float)
        self._known: dict[tuple[str, ...], tuple[float, str]] = {}

    def candidates(self, words: list[tuple[int, int]], text: str) -> list[tuple[int, int, int, int, tuple[str, ...]]]:
        """(first word, word after, start, end, features) of every span of up to MAX_WORDS words that holds a digit or @."""
        found = []
        marked = [j for j, word in enumerate(words) if _TRIGGER.search(text, *word)]
        for i in range(len(words)):
            first = bisect_left(marked, i)
            for j in range(marked[first] + 1 if first < len(marked) else len(words) + 1, min(i + MAX_WORDS, len(words)) + 1):
                if inner := _without_edges(text, words[i], words[j - 1]):
                    found.append((i, j, *inner, _features(text[slice(*inner)], j - i)))
        return found

    def _score(self, features: tuple[str, ...], kind: str) -> float:
        return sum(self.weights.get((kind, f), 0.0) for f in features)

    def learn(self, text: str, gold: list[Span], rate: float) -> None:
        """One step uphill on the log-likelihood of the right spans of a short text."""
        self._known = {}
        words = [m.span() for m in _WORD.finditer(text)]
        edges = [(c, kind, self._score(c[4], kind)) for c in self.candidates(words, text) for kind in KINDS]
        into, out = defaultdict(list), defaultdict(list)
        for edge in edges:
            into[edge[0][1]].append(edge)
            out[edge[0][0]].append(edge)
        add = lambda xs: max(xs) + math.log(sum(math.exp(x - max(xs)) for x in xs))
        before, after = [0.0], [0.0] * (len(words) + 1)
        for j in range(1, len(words) + 1):
            before.append(add([before[j - 1], *(before[c[0]] + s for c, _, s in into[j])]))
        for i in range(len(words) - 1, -1, -1):
            after[i] = add([after[i + 1], *(after[c[1]] + s for c, _, s in out[i])])
        for c, kind, s in edges:
            step = ((c[2], c[3], kind) in gold) - math.exp(before[c[0]] + s + after[c[1]] - before[-1])
            if abs(step) > 1e-4:
                for f in c[4]:
                    self.weights[kind, f] += rate * step

    def _best_kind(self, features: tuple[str, ...]) -> tuple[float, str]:
        """The highest score of a span and its kind; remembered, since numbers in long tables look alike."""
        found = self._known.get(features)
        if found is None:
            if len(self._known) >= _KNOWN_SCORES:
                self._known = {}
            found = self._known[features] = max((self._score(features, kind), kind) for kind in KINDS)
        return found

    def best(self, text: str) -> list[Span]:
        """The best cut of a whole text into spans and single words outside of them."""
        found: list[Span] = []
        for begin, end in _islands(text):
            # For the place before each of the last words: the best score up to there, and the spans that it takes,
            # each with those before it. The newest place is the last entry.
            places: deque[tuple[float, tuple | None]] = deque([(0.0, None)], MAX_WORDS)
            words: deque[tuple[int, int]] = deque(maxlen=MAX_WORDS)
            marked = MAX_WORDS  # words since the last one with a digit or @
            for match in _WORD.finditer(text, begin, end):
                words.append(match.span())
                marked = 0 if _TRIGGER.search(match[0]) else marked + 1
                best = places[-1]
                for i in range(len(words) - marked):
                    if inner := _without_edges(text, words[i], words[-1]):
                        score, kind = self._best_kind(_features(text[slice(*inner)], len(words) - i))
                        if score > 0 and places[i][0] + score > best[0]:
                            best = places[i][0] + score, (places[i][1], (*inner, kind))
                places.append(best)
            cut, chain = [], places[-1][1]
            while chain:
                chain, span = chain
                cut.append(span)
            found += cut[::-1]
        return found


def _islands(text: str) -> list[tuple[int, int]]:
    """Stretches of text that spans can lie in: words with a digit or @ and their neighbours.

    A span without a digit or @ can't be chosen, so the words between the stretches are outside of all spans.
    """
    found: list[tuple[int, int]] = []
    position = 0
    while trigger := _TRIGGER.search(text, position):
        begin, end = trigger.start(), trigger.end()
        while begin and not text[begin - 1].isspace():
            begin -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        position = end
        low, high = max(0, begin - MAX_LENGTH), min(len(text), end + MAX_LENGTH)
        before = [m.start() for m in _WORD.finditer(text, low, begin) if m.start() > low or not low or text[low - 1].isspace()]
        after = [m.end() for m in islice(_WORD.finditer(text, end, high), MAX_WORDS - 1) if m.end() < high or high == len(text) or text[high].isspace()]
        begin, end = [*before, begin][-MAX_WORDS:][0], [end, *after][-1]
        if found and begin < found[-1][1]:
            found[-1] = found[-1][0], end
        else:
            found.append((begin, end))
    return found


def _otherwise(kind: str, span: str) -> str:
    """A match as people also write it, which the patterns don't find."""
    if kind == "phone":
        return re.sub(r"^\+\d+ ?", "", span)
    if kind == "card":
        return re.sub(r"(\d{4})(?=\d)", r"\1.", re.sub(r"\D", "", span))
    return span.replace("@", " @ ") if kind == "email" else span


def _quotas(available: list[int], total: int) -> list[int]:
    """Deals ``total`` places evenly; what one can't fill goes to the others."""
    quotas = [0] * len(available)
    for left, i in zip(range(len(available), 0, -1), sorted(range(len(available)), key=available.__getitem__)):
        quotas[i] = min(available[i], (total - sum(quotas)) // left)
    return quotas


def _examples(docs: DataFrame) -> list[Row]:
    """(before, span, after, kind, place) of up to TRAINING_SPANS different matches from all documents, and of some other numbers.

    They are chosen by a hash, ``place``, and come in its order.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for text in part.column("text").to_pylist():
                spans = patterns(text)
                starts, ends = [s[0] for s in spans], [0, *accumulate((s[1] for s in spans), max)]
                plain = ((*m.span(), "") for m in _NUMBER.finditer(text) if ends[bisect_left(starts, m.end())] <= m.start())
                for start, end, kind in [*spans, *islice(plain, 2)]:
                    before, after = " ".join(text[max(0, start - 40) : start].split(" ")[1:]), " ".join(text[end : end + 40].split(" ")[:-1])
                    rows.append((before, text[start:end], after, kind))
            names = ["before", "span", "after", "kind"]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in range(4)], names)

    texts = docs.select(F.col("text").cast("string")).where(F.col("text").rlike("[0-9@]"))
    rows = texts.mapInArrow(examples, "before string, span string, after string, kind string").distinct()
    found = landed(rows.withColumn("place", F.xxhash64("before", "span", "after", "kind")), "matches")
    first = {kind: found.where(F.col("kind") == kind).orderBy("place").limit(TRAINING_SPANS).collect() for kind in (*KINDS, "")}
    quotas = _quotas([len(first[kind]) for kind in KINDS], TRAINING_SPANS)
    chosen = [row for kind, quota in zip(KINDS, quotas) for row in first[kind][:quota]]
    return sorted(chosen + first[""][: TRAINING_SPANS // len(KINDS)], key=lambda row: row.place)


def train(docs: DataFrame) -> SpanModel:
    """Fits a model on the surroundings of a bounded number of matches in documents with a ``text``.

    Every match is shown as it is, as :func:`_otherwise` writes it, and with a short number in its place; numbers that
    are no match show what to leave alone. Without matches the model finds nothing.
    """
    chosen = _examples(docs)
    model = SpanModel()
    for epoch in range(EPOCHS):
        for row in chosen:
            number = re.sub(r"\D", "", row.span)[: 1 + len(row.before) % 8]
            for span, kind in {(row.span, row.kind), (_otherwise(row.kind, row.span), row.kind), (number, "")}:
                start = len(row.before)
                text = row.before + span + row.after
                gold = [s for s in patterns(text) if s[1] <= start or s[0] >= start + len(span)]
                model.learn(text, [*gold, *([(start, start + len(span), kind)] if kind else [])], 0.3 / (1 + epoch))
    return model


def find_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """Pattern matches in a text, and these with the model's other spans added where nothing was found."""
    base = patterns(text)
    starts, ends = [s[0] for s in base], [0, *accumulate((s[1] for s in base), max)]
    more = [s for s in model.best(text) if ends[bisect_left(starts, s[1])] <= s[0]]
    return base, sorted(base + more, key=lambda s: (s[0], KINDS.index(s[2])))


def personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """(doc_id, base, spans) of every document: pattern matches and all spans, each as kind:start:end joined by commas.

    Offsets count characters, the end is exclusive. Null texts count as empty and have no spans; repeated documents
    each get a row; other columns are not used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [find_spans(text, shared.value) for text in part.column("text").to_pylist()]
            columns = [pa.array([listed(spans[i]) for spans in found], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "base", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, base string, spans string")


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replaces personal data in ``text`` by its kind in angle brackets; other columns and null texts stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(text: str) -> str:
        out, done = [], 0
        for start, end, kind in find_spans(text, shared.value)[1]:
            if end > done:  # kinds may overlap
                out += [text[done : max(done, start)], f"<{kind}>" if start >= done else ""]
                done = end
        return "".join([*out, text[done:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([None if x is None else clean(x) for x in batch.column(at).to_pylist()], pa.string())
            yield batch.set_column(at, "text", texts)

    return docs.mapInArrow(run, docs.schema)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document of the table ``documents``: counts and digest of the pattern matches, and all spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = personal_data(docs, train(docs))
    counts = [F.when(F.col("base") == "", 0).otherwise(F.size(F.split("base", f"{kind}:")) - 1).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")
