"""Source mixtures, conversation prefixes and fill-in-the-middle examples against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest

from censuskit.llm import infill, mixture, prefixes

CONVERSATION = "conv_id long, turn long, role string, text string, depth int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The expected rows, from the members of every prefix."""
    members, children = defaultdict(list), defaultdict(int)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for prefix in members:
        if prefix:
            children[prefix[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for prefix, convs in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += not children[prefix]
            saved[prefix[:depth]] += (len(convs) - 1) * len(prefix[-1][1]) if prefix else 0
    return {(min(convs), len(p), min(members[p[:-1]]) if p else None, len(convs), children[p], leaves[p], saved[p],
             sha(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(p)))) for p, convs in members.items()}


@pytest.mark.parametrize(("stretch", "counters"), [(4096, 1 << 26), (3, 1 << 15)])
def test_trie_matches_brute_force(spark, monkeypatch, stretch, counters):
    monkeypatch.setattr(prefixes, "STRETCH", stretch)  # short stretches cut most conversations into several
    monkeypatch.setattr(prefixes, "MOST_COUNTERS", counters)
    rng = random.Random(3)
    known = {c: [(rng.choice(["user", "assistant"]), rng.choice(["", "a", "é b", "long text"])) for _ in range(rng.randrange(12))] for c in range(400)}
    known |= {c: known[7] for c in range(400, 600)} | {70_000: known[7], 140_000: known[7], 900: [], 901: [("", "")]}
    rows = [(c, t * 2 - 1, role or None, text or None, 5) for c, turns in known.items() for t, (role, text) in enumerate(turns)]
    rows = [(c, None if t == -1 and c % 3 else t, *rest) for c, t, *rest in rows] + [(None, 1, "user", "no conversation", 5)]
    rng.shuffle(rows)
    found = prefixes.prefix_trie(spark.createDataFrame(rows, CONVERSATION), spark.createDataFrame([(c,) for c in [*known, 900, None]], "conv_id long"))
    rows = list(map(tuple, found.collect()))
    assert len(rows) == len(set(rows)) and set(rows) == trie(known)


def test_full_sketch_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "_counters", lambda a, b, width: [prefixes.F.pmod(a, prefixes.F.lit(2)) + row * width + 1 for row in range(2)])
    known = {c: [("user", str(c % 9)), ("assistant", str(c))] for c in range(50)}
    rows = [(c, t, *turn, 0) for c, turns in known.items() for t, turn in enumerate(turns)]
    assert set(map(tuple, prefixes.prefix_trie(spark.createDataFrame(rows, CONVERSATION)).collect())) == trie(known)


def test_trie_of_nothing_and_of_repeated_turns(spark):
    assert prefixes.prefix_trie(spark.createDataFrame([], CONVERSATION)).count() == 0
    twice = [(1, 0, "user", "b", 0), (1, 0, "user", "a", 0), (1, 0, "user", "a", 0), (2, 5, "user", "a", 0), (2, 5, "user", "b", 0), (2, 5, "user", "a", 0)]
    found = prefixes.prefix_trie(spark.createDataFrame(twice, CONVERSATION)).collect()
    assert {(r.depth, r.n_convs) for r in found} == {(d, 2) for d in range(4)}


def examples(doc: int | None, text: str) -> tuple:
    """The expected form, cuts, example and text of a document."""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = [int(sha(f"7:{'' if doc is None else doc}")[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, sha(text), sha(text)
    start, end = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = "".join(units[:start]), "".join(units[start:end]), "".join(units[end:])
    form, out = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 50 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return len(units), form, len(p), len(m), sha(out), sha(text)


@pytest.mark.parametrize("frame", [5, 1 << 18])
def test_examples_match_plain_strings_and_can_be_undone(spark, monkeypatch, frame):
    monkeypatch.setattr(infill, "FRAME_BYTES", frame)  # frames of 5 bytes end within lines, characters and markers
    rng = random.Random(4)
    texts = ["", "\n", "a", "a\n", "\n\nb", "x <S> y", "one\r\ntwo\x0bthree", "<", "<P", "é" * 50 + "\n日本語\n😀", "ends with <\n<S\n>"]
    texts += ["".join(rng.choice(["a", "é", "\n", "😀", "<", "P"]) for _ in range(rng.randrange(60))) for _ in range(80)]
    docs = [(i, t, 1) for i, t in enumerate(texts)] + [(3, "again\nand again\n", 1), (None, "no id\nhere", 1)]
    stored = infill.stored_texts(spark.createDataFrame([*docs, (500, None, 1)], "doc_id long, text string, lines int"))
    made = infill.fill_in_middle(stored)
    found = [tuple(r)[:1] + tuple(r)[1:] for r in infill.example_digests(made).collect()]
    assert sorted(found, key=repr) == sorted([(d, *examples(d, t)) for d, t, _ in [*docs, (500, "", 1)]], key=repr)
    assert {sha(r.text) for r in infill.example_texts(made).collect()} == {r[5] for r in found}


def test_share_of_examples_and_empty_table(spark):
    stored = infill.stored_texts(spark.createDataFrame([(i, f"line {i}\nnext") for i in range(200)], "doc_id long, text string"))
    forms = [r.form for r in infill.fill_in_middle(stored, seed=1, percent=50, suffix_first_percent=0).collect()]
    assert 70 < forms.count("plain") < 130 and forms.count("plain") + forms.count("psm") == 200
    assert infill.example_digests(infill.fill_in_middle(stored.limit(0))).count() == 0


def targets(sizes: dict, weights: dict) -> dict:
    """Shares by weight, with sources taken out one after the other while any exceeds twice its size."""
    full: set = set()
    while True:
        level = (1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)) / (sum(w for s, w in weights.items() if s not in full) or 1)
        more = {s for s in sizes if s not in full and level * weights[s] > 2 * sizes[s]}
        if not more:
            return {s: 2 * sizes[s] if s in full else level * weights[s] for s in sizes}
        full |= more


def test_targets_of_many_sources(spark):
    rng = random.Random(8)
    for n in (1, 2, 9, 60):
        sizes = {f"s{i:02}": rng.choice([0, 1, 10, rng.randrange(1, 5000)]) for i in range(n)}
        weights = {s: float((5, 2, 1)[i % 3]) for i, s in enumerate(sizes)}
        table = spark.createDataFrame([(s, weights[s], sizes[s]) for s in sizes], "source string, weight double, source_size long")
        want = targets(sizes, weights)
        assert all(math.isclose(r.target, want[r.source], rel_tol=1e-9, abs_tol=1e-6) for r in mixture.source_targets(table).collect())


@pytest.mark.parametrize("block", [7, 100_000])
def test_mix_meets_its_targets(spark, monkeypatch, block):
    monkeypatch.setattr(mixture, "BLOCK_ROWS", block)
    rng = random.Random(5)
    rows = [(i, " \t".join(["w"] * rng.randrange(9)), rng.choice(["a", "a", "a", "b", "c", "ä", None]), 1) for i in range(900)]
    rows += [(900, None, "a", 1), (901, "the\nsame", "b", 1), (901, "the\nsame", "b", 1), (902, "", "only empty texts", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    weights = {"a": 1.0, "b": 5.0, "c": 2.0, "ä": 1.0, None: 2.0, "only empty texts": 1.0}
    known = spark.createDataFrame(list(weights.items()), "source string, weight double")
    found = mixture.mix(docs, known).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        assert r.size * int(r.target / max(r.source_size, 1)) <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    want = targets(sizes, weights)
    assert sorted(r.size for r in found) == sorted(len((t or "").split()) for _, t, _, _ in rows)
    assert all(math.isclose(r.target, want[r.source], abs_tol=1e-6) and r.source_size == sizes[r.source] for r in found)
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in want)
    again = mixture.mix(docs.repartition(5), known).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))
    assert mixture.mix(docs.limit(0), known).count() == 0


def test_better_documents_are_taken_more_often(spark):
    docs = spark.createDataFrame([(i, "two words", "s" if i < 4000 else "t") for i in range(8000)], "doc_id long, text string, source string")
    quality = spark.createDataFrame([(i, 3.0 if i % 2 else None) for i in range(8000)] + [(1, 1.0)], "doc_id long, quality double")
    weights = spark.createDataFrame([("s", 1.0), ("t", 1.0)], "source string, weight double")
    found = mixture.mix(docs, weights, quality, share=0.3).collect()
    good = sum(r.taken for r in found if r.doc_id % 2) / sum(r.taken for r in found)
    # Of 1,200 draws from 2,000 documents that weigh 3 and 2,000 that weigh 1, 71 % are of the first kind.
    assert 0.67 < good < 0.75
