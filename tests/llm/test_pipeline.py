"""Every stage of the corpus pipeline, and the whole of it, on a small made-up corpus with odd rows."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

WORDS = [a + b + c for a in ("ba", "do", "ki", "lu", "me") for b in ("den", "fo", "gal", "hin") for c in ("s", "rt", "m")]
# Invented addresses and numbers.
CONTACT = "write to jo.doe@mail.example.com or call +1 (415) 555-2671 today"


def words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables: toxic documents, copies, a benchmark passage, contacts, nulls, empty and long texts."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(6)
    item = words(rng, 30)
    rows = [(i, words(rng, 40) + (" vile wretch " if i % 4 == 0 else " ") + words(rng, 20)) for i in range(400)]
    rows += [(500 + i, rows[1][1]) for i in range(30)]
    rows += [(600, f"{words(rng, 20)} {item} {words(rng, 20)}"), (601, f"{words(rng, 20)} {CONTACT}"), (602, None), (603, ""), (604, " \n "), (605, words(rng, 20_000)), (606, "0" * 6_000 + "1.2.3.4")]
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, None if i % 7 == 0 else "x", None, 0.5, 1) for i, t in rows], "doc_id long, text string, lang string, source string, score double, component_id int")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(601, None)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_takes_its_documents_away_and_no_others(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").cache()
    every = {r.doc_id for r in docs.collect()}
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, corpus)
        assert kept.schema.names == docs.schema.names
        gone[name] = every - {r.doc_id for r in kept.select("doc_id").collect()}
    assert gone["toxicity"] == set(range(0, 400, 4))
    assert gone["near_duplicates"] == {*range(500, 530), 603, 604}  # without words: like the null text
    assert gone["decontamination"] == {600} and not gone["personal_data"]


def test_the_whole_pipeline_packs_what_is_left(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).collect()
    assert {r.doc_id for r in rows} == {i for i in range(400) if i % 4} | {601, 602, 605, 606}
    assert all(r.length <= 2048 and len(r.ids) == r.length for r in rows)
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    redacted = next(r for r in rows if r.doc_id == 601)
    text = spark.read.parquet(f"{corpus}/documents.parquet").where("doc_id = 601").first().text
    clean = text.replace("jo.doe@mail.example.com", "<email>").replace("+1 (415) 555-2671", "<phone>")
    assert redacted.ids == [*library.encode(clean, add_special_tokens=False).ids, 0]


def test_stages_accept_empty_tables(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    assert all(stage(spark, docs, corpus).count() == 0 for _, stage in corpus_pipeline.STAGES)
