"""Small made-up corpora for the operators that filter, mark or redact documents."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import pytest

from censuskit.llm import decontaminate, language, personal, repeats, simhash, toxicity

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "ran", "sol", "tir") for b in ("den", "fo", "gal", "hin", "je", "kor")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, nulls, empty and long texts, and columns whose names the operators use themselves."""
    rng = random.Random(3)
    rows = [(i, sentence(rng, rng.randint(30, 90)), "x", 0.5, 7) for i in range(60)]
    rows += [(60 + i, rows[0][1], "x", None, None) for i in range(20)]
    rows += [(80 + i, rows[1][1] + " " + rng.choice(WORDS), None, 1.0, 1) for i in range(5)]
    rows += [(90, None, "x", 0.0, 1), (91, "", "x", 0.0, 1), (92, " \n ", "x", 0.0, 1), (93, sentence(rng, 30_000), "x", 0.0, 1), (94, "ab cd " * 50, "x", 0.0, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, start int")


def test_simhash_groups_match_all_pairs(docs):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert all(simhash.fingerprint(texts[i].encode(), 3) == r.fingerprint % 2**64 for i, r in found.items())
    root = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            if (found[i].fingerprint % 2**64 ^ found[j].fingerprint % 2**64).bit_count() <= 2:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    assert {i: r.component_id for i, r in found.items()} == root
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(root.values())


def test_large_groups_of_fingerprints_agree_with_pairs():
    import numpy as np

    rng = np.random.default_rng(5)
    start, mask = simhash.chain_keys(2)[3]
    free = [i for i in range(64) if not mask >> i & 1]
    values = np.unique(np.array([sum(1 << int(b) for b in rng.choice(free, rng.integers(0, 5), replace=False)) for _ in range(900)], np.uint64))
    assert len(values) > simhash._PAIRWISE
    root = simhash.linked(values, start, mask, 2)
    near = np.bitwise_count(values[:, None] ^ values) <= 2
    label = np.arange(len(values))
    for _ in range(len(values)):
        label, before = np.where(near, label, len(values)).min(1), label
        if (label == before).all():
            break
    assert (root == label).all()


@pytest.mark.parametrize("crowded", [20_000, 2])
def test_repeats_match_a_plain_search(docs, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    seen, expected = set(), {}
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        gone = set()
        for i in range(len(words) - repeats.WINDOW + 1):
            window = tuple(words[i : i + repeats.WINDOW])
            gone.update(range(i, i + repeats.WINDOW) if window in seen else ())
            seen.add(window)
        expected[row.doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    assert {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(docs).collect()} == expected


def test_texts_that_share_an_id_are_documents_of_their_own(spark):
    passage = " ".join(f"word{i}" for i in range(25))
    rows = [(1, passage + " and more"), (1, "short"), (1, None), (2, "so " + passage), (2, "so " + passage), (3, passage), (None, passage)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(1, 27, 0, rows[0][1]), (1, 1, 0, "short"), (1, 0, 0, ""), (2, 26, 25, "so"), (2, 26, 25, "so"), (3, 25, 25, "")]
    assert sorted(map(tuple, found)) == sorted(want)


def test_long_tables_of_numbers_are_searched_in_little_memory():
    model = personal.SpanModel()
    for _ in range(20):
        model.learn("call 06 12 34 56 78 now", [(5, 19, "phone")], 0.3)
    text = " ".join(str(i * 7919 % 10**6) for i in range(20_000))  # invented numbers
    tracemalloc.start()
    spans = personal.find_spans(text, model)[1]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 * len(text) and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_benchmark_passages_are_found_in_spite_of_replaced_words(spark, docs):
    rng = random.Random(9)
    item = [f"{w}{i}" for i, w in enumerate(sentence(rng, 30).split())]
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    texts = {200: "so " + " ".join(changed).upper() + "! end", 201: " ".join(item[:8]), 202: " ".join(item[:15]) + " and more", 203: None}
    more = spark.createDataFrame([(i, t, "x", 0.0, 1) for i, t in texts.items()], docs.schema)
    benchmark = spark.createDataFrame([(1, " ".join(item), 5), (2, None, 5), (3, "", 5), (1, " ".join(item), 5)], "item_id long, text string, doc_id long")
    found = decontaminate.benchmark_overlaps(docs.unionByName(more), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(200, 1), (202, 1)}
    assert {r.doc_id for r in decontaminate.drop_contaminated(more, benchmark).collect()} == {201, 203}
    assert decontaminate.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_items_and_documents_that_share_an_id(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 1)  # every item is in a block of its own
    rng = random.Random(9)
    long, short, other = sentence(rng, 40), sentence(rng, 15), sentence(rng, 20)
    items = spark.createDataFrame([(1, short), (1, long), (1, None), (2, other), (None, other)], "item_id long, text string")
    rows = [(1, f"x {short} y {long} z", "a"), (1, "clean", "b"), (None, other, "c"), (3, None, "d"), (4, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    found = sorted(map(tuple, decontaminate.benchmark_overlaps(docs, items).collect()), key=repr)
    assert found == [(1, 1, 17, 40, 40), (None, 2, 0, 20, 20)]
    kept = decontaminate.drop_contaminated(docs, items)
    assert sorted(r.item_id for r in kept.collect()) == ["b", "d", "e"] and kept.columns == docs.columns
    assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()


def test_patterns_match_their_plain_definition():
    rng = random.Random(1)
    for _ in range(5_000):
        text = "".join(rng.choice("ab12345@@.-+ ()%") for _ in range(rng.randint(1, 40)))
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [s[:2] for s in personal.patterns(text) if s[2] == "email"] == emails


def test_personal_data_is_found_and_redacted(spark):
    # Invented addresses and numbers.
    texts = ["mail jo.doe@mail.example.com or call +1 (415) 555-2671 now", "host 10.20.30.40, not 300.1.1.1", "card 4111 1111 1111 1111.", None, "", "version 2.0 of 1999"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] * 2, "doc_id long, text string, spans int")
    model = personal.train(docs)
    found = {r.doc_id: r.base for r in personal.personal_data(docs, model).collect()}
    assert found == {0: "email:5:28,phone:37:54", 1: "ip:5:16", 2: "card:5:24", 3: "", 4: "", 5: ""}
    clean = {r.doc_id: r for r in personal.redact(docs, model).collect()}
    assert clean[0].text == "mail <email> or call <phone> now" and clean[3].text is None and clean[5].text == texts[5] and clean[2].spans == 2


def test_span_model_learns_other_spellings():
    model = personal.SpanModel()
    for _ in range(30):
        model.learn("call (415) 555-2671 today", [(5, 19, "phone")], 0.3)
        model.learn("in 1999 we had 12", [], 0.3)
    assert model.best("please ring (212) 555-1234 or not") == [(12, 26, "phone")] and not model.best("since 1984 some 77")


def test_span_model_sees_the_words_around_a_sign():
    # Invented addresses.
    model = personal.SpanModel()
    for _ in range(30):
        model.learn("mail ann.lee @ post.example.org now", [(5, 31, "email")], 0.3)
        model.learn("we met @ noon", [], 0.3)
    assert model.best("write to jo.doe @ mail.example.com today") == [(9, 34, "email")]


def test_span_model_learns_from_few_documents(spark, monkeypatch):
    # Invented addresses and numbers.
    rng = random.Random(8)
    texts = [f"{sentence(rng, 9)} +1 (415) 555-{1000 + i} {sentence(rng, 9)}" for i in range(40)] + [f"{sentence(rng, 9)} a{i}@mail.example.com {sentence(rng, 9)}" for i in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert personal.find_spans("please ring (212) 555-1234 or not", personal.train(docs))[1] == [(12, 26, "phone")]
    monkeypatch.setattr(personal, "TRAINING_SPANS", 20)
    kinds = [row.kind for row in personal._examples(docs.unionByName(docs))]
    assert kinds.count("email") == 5 and kinds.count("phone") == 15


def test_numbers_in_five_groups_are_redacted_whole(spark):
    # Invented numbers.
    rng = random.Random(10)
    number = lambda: " ".join(str(rng.randint(10, 99)) for _ in range(4))
    docs = spark.createDataFrame([(i, f"{sentence(rng, 9)} +33 6 {number()} {sentence(rng, 9)}") for i in range(40)], "doc_id long, text string")
    new = spark.createDataFrame([(1, "please ring 06 12 34 56 78 or not")], docs.schema)
    assert personal.redact(new, personal.train(docs)).first().text == "please ring <phone> or not"


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 40) + (" vile wretch " if i % 4 == 0 else " ") + sentence(rng, 20), int(i % 4 == 0)) for i in range(600)]
    labelled = spark.createDataFrame([r for r in rows if r[0] < 500], "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.drop("toxic"), labelled.select("doc_id", "toxic"))
    rest = spark.createDataFrame([r for r in rows if r[0] >= 500] + [(900, None, 0), (901, "", 0)], labelled.schema).withColumnRenamed("toxic", "score0")
    scored = toxicity.score(rest, model).collect()
    assert len(scored) == 102 and all((r.score >= 0.5) == (r.score0 == 1) for r in scored)
    nothing = toxicity.train(labelled.drop("toxic"), labelled.select("doc_id", "toxic").limit(0))
    assert all(r.score < 0.5 for r in toxicity.score(rest, nothing).collect())


def test_toxicity_does_not_depend_on_the_next_text(spark):
    import numpy as np
    import pyarrow as pa

    words = toxicity.hash_words(toxicity.plain_words(pa.array(["vile wretch"])))
    pair = toxicity.word_features(words)[1][0].astype(np.int64)
    model = toxicity.Model(pair, np.array([5.0, -2.0]))
    texts = ["so vile", "wretch he", "", "a vile wretch"]
    rows = toxicity.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), model).collect()
    assert [r.score >= 0.5 for r in sorted(rows)] == [False, False, False, True]


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    speak = {"north": "kjørstvegnåd", "south": "amoliperuza"}
    talk = lambda k, n: " ".join("".join(rng.choice(speak[k]) for _ in range(rng.randint(2, 7))) for _ in range(n))
    docs = spark.createDataFrame([(i, talk(k, 60), k) for i in range(120) for k in [("north", "south")[i % 2]]] + [(500, None, "north"), (501, "abc", None)], "doc_id long, text string, lang string")
    models = language.train(docs)
    new = [(i, talk(("north", "south")[i % 2], 8)) for i in range(40)] + [(90, None), (91, "12 34 !"), (92, "")]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(new, "doc_id long, text string"), models).collect()}
    assert all(found[i].lang_pred == ("north", "south")[i % 2] and 0 <= found[i].score <= 1 for i in range(40))
    assert all(found[i].lang_pred == "und" for i in (90, 91, 92))
    assert {r.lang_pred for r in language.identify(docs, language.train(docs.limit(0))).collect()} == {"und"}


def test_empty_tables(docs):
    none = docs.limit(0)
    assert simhash.near_duplicates(none).count() == repeats.remove_repeats(none).count() == 0


def test_kept_text_digest(docs):
    row = repeats.remove_repeats(docs.where("doc_id = 5")).first()
    text = docs.where("doc_id = 5").first().text
    assert hashlib.sha256(row.kept.encode()).digest() == hashlib.sha256(text.encode()).digest()
