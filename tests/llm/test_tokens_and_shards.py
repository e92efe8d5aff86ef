"""Tokenised output, shards and vectors against the libraries and brute force, on small made-up rows."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from censuskit.llm import embeddings, packing, sharding, tokencounts

# Invented texts with unusual characters, contractions, special tokens written out, and runs of white space.
ODD = ["", "  ", "don't STOP  it's   \n\n <|endoftext|> x<|startoftext|>y é É", "we'really ''re  'll<|endoftext|><|endoftext|>",
       "İstanbul ΣΑΣ áb x y \x0bz\x0c tab\tnl\n日本語 １２３ 12ab 😀👍🏽 ﬁ ẞß Ünï'll", "a" * 600 + "-" * 300, "x​y\u0085z w\r\n\r\n  q"]


def tokenizer(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_every_prefix_has_its_exact_count():
    file = tokenizer("byte_bpe_50k.json")
    counter, library = tokencounts.PrefixCounter(file), Tokenizer.from_file(file)
    for text in ODD:
        counts = np.cumsum(counter.changes(text), dtype=int).tolist()
        assert counts == [len(library.encode(text[: i + 1]).ids) for i in range(len(text))]


def test_special_tokens_may_be_written_out_very_often():
    file = tokenizer("byte_bpe_50k.json")
    text = "some words<|endoftext|>" * 3_000  # an invented dump of training data
    assert tokencounts.PrefixCounter(file).changes(text).sum(dtype=int) == len(Tokenizer.from_file(file).encode(text).ids)


def test_stored_counts_answer_budget_questions(spark):
    file = tokenizer("byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, "some words that are counted once", 3), (2, None, 3), (1, "", 3)], "doc_id long, text string, n_tokens int")
    rows = tokencounts.prefix_counts(docs, file).orderBy("n_bytes").collect()
    library, text, changes = Tokenizer.from_file(file), "some words that are counted once", bytes(rows[2].prefix_changes)
    assert [r.n_tokens for r in rows] == [0, 0, len(library.encode(text).ids)]
    cut = tokencounts.longest_prefix(changes, 3)
    assert len(library.encode(text[:cut]).ids) <= 3 < len(library.encode(text[: cut + 1]).ids) and tokencounts.tokens_after(changes, cut) == 3


def test_packed_ids_give_the_texts_back(spark):
    file = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    texts = [*ODD, None, *(f"some text number {i} " * (i % 9) for i in range(60))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packing.pack_documents(docs, file, 64, keep_ids=True).collect()
    ids = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids.setdefault(r.doc_id, [])) and len(r.ids) == r.length <= 64
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        ids[r.doc_id] += r.ids
    assert ids == {i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    place = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == place.get(r.sequence_id, 0)
        place[r.sequence_id] = r.offset + r.length
    assert max(place.values()) <= 64 and len(place) <= 1.1 * sum(map(len, ids.values())) / 64 + 1
    assert packing.pack_documents(docs.limit(0), file).count() == 0


def test_two_pieces_replace_the_shortest():
    sequence, offset = packing.best_two_fit(np.array([50, 30, 24, 25]), 100)
    # 50 + 30 leaves 20; 24 and 25 use the room of 30 and the gap more tightly.
    assert sequence[0] == sequence[2] == sequence[3] != sequence[1] and offset[0] == 0


def test_shards_are_balanced_and_numbered(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "w " * int(rng.integers(1, 60)) + str(i), "a") for i in range(900)] + [(900, None, "c"), (901, "", "c"), (5, "twice the same id", "d")]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, shard string"), tokenizer("word_bpe_49k.json")).toPandas()
    assert sorted(found.doc_id) == sorted(r[0] for r in rows)
    by = found.groupby("shard")
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in by)
    assert by["size"].sum().max() < 1.02 * by["size"].sum().mean() and by.size().max() - by.size().min() <= 3
    assert dict(zip(found.doc_id, found["size"]))[900] == 1


def test_equal_texts_share_a_shard_while_they_fit(spark):
    rng = np.random.default_rng(1)
    texts = ["w " * int(rng.integers(20, 60)) + str(i) for i in range(700)] + ["the same text"] * 300
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sharding.shard_documents(docs, tokenizer("word_bpe_49k.json")).toPandas()
    assert found[found.doc_id >= 700].shard.nunique() == 1
    size = found.groupby("shard")["size"].sum()
    assert len(size) == 8 and size.max() < 1.02 * size.mean() and size.min() > 0.98 * size.mean()
    # A third of all bytes fits no shard and is dealt out.
    docs = spark.createDataFrame(list(enumerate(texts[:700] + ["many words " * 4] * 350)), "doc_id long, text string")
    size = sharding.shard_documents(docs, tokenizer("word_bpe_49k.json")).toPandas().groupby("shard")["size"].sum()
    assert len(size) == 8 and size.max() < 1.05 * size.mean()
    assert sharding.shard_documents(docs.limit(0), tokenizer("word_bpe_49k.json")).count() == 0


def test_every_vector_row_gives_one_row(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.01]), (2, None), (None, [1.0, 0.0]), (3, [0.0, 2.0])]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, found), key=repr) == sorted([(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (2, 0, 2, True), (None, 0, None, None), (3, 1, 1, False)], key=repr)


def test_links_of_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((300, 16))
    x[100:160] = x[0] + 0.05 * rng.standard_normal((60, 16))
    x[160:200] = x[1]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] * 16, 1), (403, [], 1)]
    found = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, component int")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    assert [found[i].n_links for i in range(300)] == (near.sum(1) - 1).tolist()
    assert found[130].component_id == 0 and found[170].component_id == 1 and found[401].component_id == 401 and found[401].n_links == 0


def beside(rng, v, cosine):
    """Unit vectors with a given cosine to those in the rows of v."""
    side = rng.standard_normal(v.shape)
    side -= (side * v).sum(1, keepdims=True) * v
    return cosine * v + np.sqrt(1 - cosine**2) * side / np.linalg.norm(side, axis=1, keepdims=True)


def test_tight_groups_of_vectors_are_linked_to_each_other(spark):
    rng = np.random.default_rng(6)
    one = beside(rng, np.eye(1, 32), 0.5)
    other = beside(rng, one, 0.93)
    x = np.concatenate([beside(rng, np.repeat(c, 150, 0), 0.9999) for c in (one, other)])
    near = x @ x.T >= 0.9
    assert near.all()
    found = embeddings.near_duplicates(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")).collect()
    assert {(r.component_id, r.n_links) for r in found} == {(0, 299)}


def test_a_large_group_does_not_hide_missed_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BUCKET", 4)  # as many random planes as a large table has
    rng = np.random.default_rng(7)
    single = beside(rng, np.repeat(np.eye(1, 32), 300, 0), 0.0)
    x = np.concatenate([beside(rng, np.repeat(np.eye(1, 32), 300, 0), 0.999), single, beside(rng, single, 0.91)])
    found = embeddings.near_duplicates(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")).collect()
    links = {r.vec_id: r.n_links for r in found}
    assert all(links[i] == 299 for i in range(300)) and sum(links[i] > 0 for i in range(300, 900)) >= 0.97 * 600
