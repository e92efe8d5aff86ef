"""The trie of all conversation prefixes, with what each node has in common.

Every prefix of a conversation has a 128-bit digest. A count-min sketch of all digests proves most prefixes to occur
once: an estimate of one can't be too low. Such tails are written out where they are; only prefixes that may be shared
are shuffled and grouped exactly. The size of the sketch is bounded, so on a very large table it screens out fewer
prefixes, and the result is the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from censuskit.llm.landing import landed

#: Counters in each of the two rows of the sketch at most; one bit of each is sent to the executors (16 MB in all).
MOST_COUNTERS = 1 << 26
#: Turns of a conversation that one task puts in order; longer conversations are cut by turn number.
STRETCH = 4096
#: Nodes with more than this share of all children are sent to the children instead of the other way round.
_HOT_SHARE = 1 / 4096
_NODE = ["depth", "a", "b"]


def _running(turns: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Replaces ``values`` by their running totals over each conversation, and adds the totals of whole conversations as ``all_<name>``.

    A value is an aggregate: a sum or an exclusive or. Every stretch is added up by itself; what comes before it follows from
    the totals of the stretches, so no task needs a whole conversation.
    """
    own = Window.partitionBy("conv_id", "stretch").orderBy("turn", "x", "y").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    combine = {name: F.bit_xor if name in ("a", "b") else F.sum for name in values}
    totals = turns.groupBy("conv_id", "stretch").agg(*[value.alias(name) for name, value in values.items()])
    totals = totals.select("conv_id", "stretch", *[f(name).over(whole).alias(f"all_{name}") for name, f in combine.items()],
                           *[F.coalesce(f(name).over(before), F.lit(0)).alias(f"before_{name}") for name, f in combine.items()])
    here = turns.withColumns({f"own_{name}": value.over(own) for name, value in values.items()})
    joined = here.join(totals, (here.conv_id == totals.conv_id) & here.stretch.eqNullSafe(totals.stretch)).drop(totals.conv_id, totals.stretch)
    return joined.withColumns({name: F.col(f"own_{name}").bitwiseXOR(F.col(f"before_{name}")) if name in ("a", "b") else F.col(f"own_{name}") + F.col(f"before_{name}")
                               for name in values}).drop(*[f"{p}_{name}" for name in values for p in ("own", "before")])


def prefixes(turns: DataFrame) -> DataFrame:
    """A row per turn: (conv_id, depth, a, b, parent_a, parent_b, before, ends, n_turns, characters).

    (depth, a, b) identifies the prefix that ends with the turn; ``before`` counts the characters ahead of the turn and
    ``characters`` those of the whole conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.length(text).cast("long").alias("size"),
        F.xxhash64(role, text).alias("x"), F.xxhash64(text, role, F.lit(1)).alias("y")).withColumn("stretch", F.floor(F.col("turn") / STRETCH))
    placed = _running(rows, {"depth": F.count("*"), "characters": F.sum("size")})
    marked = placed.withColumns({"own_mark_a": F.xxhash64("x", "y", "depth"), "own_mark_b": F.xxhash64("y", "x", "depth", F.lit(1))})
    marked = _running(marked.withColumnRenamed("all_depth", "n_turns"), {"a": F.bit_xor("own_mark_a"), "b": F.bit_xor("own_mark_b")})
    return marked.select(
        "conv_id", "depth", "a", "b", F.expr("a ^ own_mark_a").alias("parent_a"), F.expr("b ^ own_mark_b").alias("parent_b"),
        (F.col("characters") - F.col("size")).alias("before"), (F.col("depth") == F.col("n_turns")).alias("ends"), "n_turns", F.col("all_characters").alias("characters"))


def _counters(a: str, b: str, width: int) -> list[Column]:
    """The counter of a prefix in each row of the sketch, numbered on from 1."""
    return [F.pmod(F.xxhash64(a, b, F.lit(row)), F.lit(width)) + (row * width + 1) for row in range(2)]


def screened(rows: DataFrame) -> DataFrame:
    """Adds ``single`` and ``parent_single``: whether the sketch proves that only one conversation has the prefix, or the one before it."""
    n = rows.count()
    width = min(MOST_COUNTERS, 1 << max(15, (8 * n).bit_length()))
    counters = rows.select(F.explode(F.array(*_counters("a", "b", width))).alias("counter")).groupBy("counter").count().where("count > 1")
    bits = counters.groupBy(F.bitmap_bucket_number("counter").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("counter")).alias("bits"))
    several = np.zeros(2 * width // 8, np.uint8)
    for row in bits.toLocalIterator():
        several[(row.bucket - 1) * 4096 : row.bucket * 4096] = np.frombuffer(row.bits, np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(several)

    @F.pandas_udf("boolean")
    def once(first: pd.Series, second: pd.Series) -> pd.Series:
        places = np.stack([first, second]) - 1
        return pd.Series((shared.value[places >> 3] >> (places & 7) & 1 == 0).any(0))

    return rows.withColumns({"single": once(*_counters("a", "b", width)), "parent_single": once(*_counters("parent_a", "parent_b", width))})


def id_digests(rows: DataFrame, group: list[str], identifier: str) -> DataFrame:
    """The SHA-256 of the ascending, comma-joined ids of each group, as ``ids_sha256``.

    Ids travel as strings of up to 65,536 neighbouring ones, which one task reads in order; it never holds a group.
    """
    stretch = F.shiftright(identifier, 16).alias("stretch")
    lists = rows.groupBy(*group, stretch).agg(F.array_join(F.array_sort(F.collect_list(identifier)), ",").alias("ids"))
    ordered = lists.repartition(*group).sortWithinPartitions(*group, "stretch")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in lists.select(*group).schema) + ", ids_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in [*group, "ids"])):
                if key == last:
                    digest.update(b"," + ids.encode())
                    continue
                if last:
                    done.append([*last, digest.hexdigest()])
                last, digest = key, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], [*group, "ids_sha256"])
        if last:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in [*last, digest.hexdigest()]], [*group, "ids_sha256"])

    return ordered.select(*group, "ids").mapInArrow(run, schema)


def _with_parents(tree: DataFrame, nodes: DataFrame) -> DataFrame:
    """Adds ``parent_conv_id``: the smallest conversation of the node above, which is in ``nodes`` unless only one conversation has it."""
    least = max(1, int(tree.count() * _HOT_SHARE))
    parents = nodes.select((F.col("depth") + 1).alias("p_depth"), F.col("a").alias("p_a"), F.col("b").alias("p_b"), F.col("conv_id").alias("p_conv"), "n_children")
    # At most one node in 4096 can have that many children, whatever the number of nodes.
    hot = parents.where(F.col("n_children") > least).drop("n_children")
    rows = tree.join(F.broadcast(hot), (tree.depth == hot.p_depth) & (tree.parent_a == hot.p_a) & (tree.parent_b == hot.p_b), "left").drop("p_depth", "p_a", "p_b").withColumnRenamed("p_conv", "hot_conv")
    known = F.col("hot_conv").isNotNull() | F.col("parent_single")
    rest = parents.where(F.col("n_children") <= least).drop("n_children")
    # Rows that need no parent get a key of their own, which spreads them and matches nothing.
    keyed = rows.withColumns({"k_depth": F.when(known, -1).otherwise(F.col("depth")), "k_a": F.when(known, F.col("conv_id")).otherwise(F.col("parent_a")),
                              "k_b": F.when(known, F.col("depth")).otherwise(F.col("parent_b"))})
    joined = keyed.join(rest, (keyed.k_depth == rest.p_depth) & (keyed.k_a == rest.p_a) & (keyed.k_b == rest.p_b), "left")
    return joined.withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("hot_conv", "p_conv", "conv_id")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conv_id`` is the smallest conversation that starts with the prefix and ``depth`` its number of turns, from 0 for the
    root; ``parent_conv_id`` is the ``conv_id`` of the prefix without its last turn. ``n_convs`` conversations start with
    it, it has ``n_children`` continuations, and ``n_leaves`` different whole conversations without a continuation lie
    at or below it. ``saved_characters`` is what storing each node's last text once saves at and below it.
    ``ends_sha256`` is the digest of the ascending, comma-joined ids of the conversations that end there.

    Turns are ordered by ``turn``, null first, and where it repeats by a hash of role and text. Null roles and texts count as
    empty; rows without ``conv_id`` are left out, and other columns not used. ``conversations`` may name further conv_ids
    that count even if they have no turn. Without any conversation there is no node, not even a root.
    """
    rows = landed(prefixes(turns), "prefixes")
    convs = rows.where("ends").select("conv_id", "n_turns", "characters")
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        convs = convs.unionByName(named.join(convs, "conv_id", "left_anti").select("conv_id", F.lit(0).cast("long").alias("n_turns"), F.lit(0).cast("long").alias("characters")))
    convs = landed(convs, "conversations")
    zero = F.lit(0).cast("long")
    roots = convs.select("conv_id", *[zero.alias(c) for c in ("depth", "a", "b", "parent_a", "parent_b", "before")], (F.col("n_turns") == 0).alias("ends"))
    marked = landed(screened(rows.drop("n_turns", "characters").unionByName(roots)), "screened-prefixes")
    single, shared = marked.where("single"), marked.where("not single")

    found = landed(shared.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends"),
        *[F.min(c).alias(c) for c in ("parent_a", "parent_b", "before", "parent_single")]), "shared-prefixes")
    # A conversation that is the smallest at one depth is so at all greater ones. Up to there its texts are stored with another's.
    firsts = found.select("conv_id", "before", (F.col("n_convs") == F.col("n_ends")).alias("leaf")).unionByName(single.select("conv_id", "before", F.lit(True).alias("leaf")))
    firsts = firsts.groupBy("conv_id").agg(F.min("before").alias("elsewhere"), F.max("leaf").alias("leaf"))
    facts = convs.join(firsts, "conv_id", "left").select(
        "conv_id", F.explode(F.sequence(zero, F.floor(F.col("n_turns") / STRETCH))).alias("stretch"),
        F.coalesce("elsewhere", "characters").alias("elsewhere"), F.coalesce("leaf", F.lit(False)).alias("leaf"))
    sums = shared.withColumn("stretch", F.floor(F.col("depth") / STRETCH)).join(facts, ["conv_id", "stretch"]).groupBy(*_NODE).agg(
        F.sum(F.greatest(F.col("elsewhere") - F.col("before"), zero)).alias("saved_characters"), F.count_if("leaf").alias("n_leaves"))
    below = found.unionByName(single, allowMissingColumns=True).where("depth > 0 and not parent_single")
    children = below.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    ends = id_digests(shared.where("ends"), _NODE, "conv_id")
    nodes = landed(found.join(sums, _NODE).join(children, _NODE, "left").join(ends, _NODE, "left").withColumn("n_children", F.coalesce("n_children", zero)), "nodes")

    alone = single.withColumns({
        "n_convs": F.lit(1).cast("long"), "n_children": F.when(F.col("ends"), zero).otherwise(1), "n_leaves": F.lit(1).cast("long"), "saved_characters": zero,
        "ids_sha256": F.when(F.col("ends"), F.sha2(F.col("conv_id").cast("string"), 256))}).drop("single", "ends")
    tree = nodes.drop("n_ends").unionByName(alone)
    return _with_parents(tree, nodes).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_characters",
        F.coalesce("ids_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
