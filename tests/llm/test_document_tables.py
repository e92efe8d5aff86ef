"""Whole tables of made-up documents through the jobs that read them, every column against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from censuskit.llm import language, packing, personal, sharding, toxicity

ODD_TEXTS = [None, "", " \n ", "🙂 né\u0000x", "a"]


def stored(spark, folder: str, texts: list, langs: list | None = None, toxic: dict | None = None) -> str:
    """Writes the tables ``documents`` and ``labels`` to ``folder`` and returns it."""
    rows = [(i, t, langs[i] if langs else None, "web") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    if toxic:
        spark.createDataFrame([(i, 1, t) for i, t in toxic.items()], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def held_out(doc: int) -> bool:
    return zlib.crc32(str(doc).encode()) % 5 == 0


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, place of the kind in the list, and name of every match of the four patterns."""
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda s, d: True),
        "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda s, d: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9](?:[ -]?[0-9])+", lambda s, d: 14 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s, d: 10 <= len(d) <= 15),
    }
    found = []
    for place, (kind, (pattern, right)) in enumerate(patterns.items()):
        for m in re.finditer(pattern, text):
            if right(m[0], re.sub(r"[^0-9]", "", m[0])):
                found.append((m.start(), place, f"{kind}:{m.start()}:{m.end()}"))
    return sorted(found)


def test_personal_data_of_a_table(spark, scratch):
    # Made-up addresses and numbers: none belongs to anybody.
    rng = random.Random(11)
    parts = ["jo.doe@mail.example.com", "a@b", "x@y.z", "10.0.0.255", "10.0.0.256", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+49 (30) 1234-5678", "+1 23", "+", "@", "7", "42", "é", "🙂", "word", "call", "."]
    texts = ODD_TEXTS + ["".join(rng.choice(parts) + rng.choice(["", " ", " ", ", "]) for _ in range(rng.randint(1, 25))) for _ in range(400)]
    rows = personal.document_personal_data(spark, stored(spark, scratch, texts)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        expected = [s for *_, s in plain_spans(texts[r.doc_id] or "")]
        counts = tuple(sum(s.startswith(k) for s in expected) for k in ("email", "ip", "card", "phone"))
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == counts, texts[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(r.spans.split(","))


def test_toxicity_is_learned_from_the_other_labels_only(spark, scratch):
    rng = random.Random(5)
    mild, harsh = ["garden", "river", "paper", "music", "window", "bread"], ["blarg", "snerk", "grumf"]  # invented insults
    toxic = {i: int(i % 4 == 0) for i in range(600)}
    texts = [" ".join(rng.choice(mild + harsh * 2 * toxic[i]) for _ in range(30)) for i in toxic] + ODD_TEXTS
    flipped = {i: 1 - t if held_out(i) else t for i, t in toxic.items()}
    results = []
    for name, labels in (("right", toxic), ("flipped", flipped)):
        rows = toxicity.document_toxicity(spark, stored(spark, f"{scratch}/{name}", texts, toxic=labels)).collect()
        results.append({r.doc_id: r for r in rows})
    right, other = results
    assert sorted(right) == list(range(len(texts)))
    assert {i: r.score for i, r in right.items()} == {i: r.score for i, r in other.items()}
    assert all(r.held_out == held_out(i) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for i, r in right.items())
    assert np.mean([right[i].predicted == toxic[i] for i in toxic if held_out(i)]) > 0.95


def test_language_is_learned_from_the_other_documents_only(spark, scratch):
    rng = random.Random(6)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ter"], "cc": ["eau", "oi", "que"]}
    langs = [rng.choice(list(sounds)) for _ in range(600)]
    texts = [" ".join("".join(rng.choice(sounds[g]) for _ in range(3)) for _ in range(25)) for g in langs] + ODD_TEXTS + ["12 34 !?"]
    langs += [None] * (len(texts) - len(langs))
    wrong = ["aa" if held_out(i) and g else g for i, g in enumerate(langs)]
    results = []
    for name, given in (("right", langs), ("wrong", wrong)):
        rows = language.document_languages(spark, stored(spark, f"{scratch}/{name}", texts, langs=given)).collect()
        results.append({r.doc_id: (r.held_out, r.lang_pred, r.score) for r in rows})
    assert results[0] == results[1] and len(results[0]) == len(texts)
    assert all(out == held_out(i) and 0 <= score <= 1 for i, (out, _, score) in results[0].items())
    assert np.mean([results[0][i][1] == langs[i] for i in range(600) if held_out(i)]) > 0.95
    assert all(results[0][i][1] == "und" for i in (600, 601, 602, len(texts) - 1))


@pytest.fixture()
def vocabulary():
    tokenizers = pytest.importorskip("tokenizers")
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_packed_pieces_of_a_table(spark, scratch, vocabulary):
    rng = random.Random(7)
    texts = ODD_TEXTS + [" ".join(rng.choice(["red", "house", "Unusual", "seven7", "né"]) for _ in range(rng.choice([3, 90, 700, 5_000]))) for _ in range(80)]
    expected = {}
    for i, text in enumerate(texts):
        ids = [*vocabulary.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[start : start + 2048], "<u4")
            expected[i, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    rows = packing.packed_documents(spark, stored(spark, scratch, texts)).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected and len(rows) == len(expected)
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= -(-sum(length for _, length, _ in expected.values()) // 2048) + 2


def test_shards_of_a_table(spark, scratch, vocabulary):
    rng = random.Random(8)
    texts = ODD_TEXTS + ["one short text"] * 40 + [" ".join(rng.choice(["tree", "né", "stone"]) for _ in range(rng.randint(1, 200))) for _ in range(800)]
    rows = sharding.document_shards(spark, stored(spark, scratch, texts)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    size, slots = [0] * 8, [[] for _ in range(8)]
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert max(size) - min(size) <= 0.02 * sum(size) / 8
    assert len({r.shard for r in rows if texts[r.doc_id] == "one short text"}) == 1
