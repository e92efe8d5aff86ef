"""Near-duplicate vectors by NN-descent.

Every vector keeps a list of its nearest neighbours. Lists start from random projections and improve by comparing the
neighbours of each vector with one another; a list that is full of links grows. Links of the refined graph give groups
of near duplicates. Since the members of a tight group can fill one another's lists, further rounds of projections look
only for links between groups, until a round joins nothing and an audit of some vectors against all others is content.
At last every pair within a group is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censuskit.llm.components import connected_components
from censuskit.llm.landing import landed

#: Length of a new neighbour list, and the longest one; larger groups are completed pair by pair afterwards.
NEIGHBOURS, MOST_NEIGHBOURS = 8, 32
#: Random projections per round, and vectors that one of their buckets holds on average.
TABLES, BUCKET = 6, 150
DESCENTS = 2
#: Vectors that the audit compares with all others, the share of their links that must be found on average, and how
#: many rounds may join nothing before the search gives up.
AUDITED, RECALL, ROUNDS = 1_000, 0.97, 40
#: Vectors of one side of a comparison within a group.
BLOCK = 1_000


def _matrix(column: pa.ListArray) -> np.ndarray:
    """Rows of equally long lists."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(vectors: DataFrame) -> DataFrame:
    """(vec_id, unit) of every row, in double precision; null, empty, zero and non-finite vectors have no direction: null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for x in batch.column(1):
                v = x.values.to_numpy(zero_copy_only=False).astype(float) if x.is_valid else np.zeros(0)
                largest = np.abs(v).max(initial=0.0)
                units.append(v / largest / np.linalg.norm(v / largest) if 0 < largest < np.inf else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(units, pa.list_(pa.float64()))], ["vec_id", "unit"])

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.mapInArrow(run, "vec_id long, unit array<double>")


def _closest(groups: DataFrame, keep: int) -> DataFrame:
    """(id, other, cosine): the ``keep`` closest members for every member of groups, given as (ids, units)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            for ids, units in zip(batch.column("ids"), batch.column("units")):
                ids, x = ids.values.to_numpy(), _matrix(units.values)
                for i in range(0, len(ids), BLOCK):
                    cosine = x[i : i + BLOCK] @ x.T
                    cosine[np.arange(len(cosine)), np.arange(i, i + len(cosine))] = -2
                    best = np.argpartition(-cosine, min(keep, len(ids) - 1) - 1, 1)[:, : min(keep, len(ids) - 1)]
                    out.append((np.repeat(ids[i : i + BLOCK], best.shape[1]), ids[best].ravel(), np.take_along_axis(cosine, best, 1).ravel()))
            columns = [np.concatenate(c) for c in zip(*out)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "other", "cosine"])

    return groups.where(F.size("ids") > 1).mapInArrow(run, "id long, other long, cosine double").withColumn("cosine", F.round("cosine", 9))


def _joins(groups: DataFrame, threshold: float) -> DataFrame:
    """(component, other): components joined by the closest link that a member of groups has to another component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [np.zeros((0, 2), np.int64)]
            for components, units in zip(batch.column("components"), batch.column("units")):
                own, x = components.values.to_numpy(), _matrix(units.values)
                for i in range(0, len(own), BLOCK):
                    cosine = x[i : i + BLOCK] @ x.T
                    cosine[own[i : i + BLOCK, None] == own] = -2
                    best = cosine.argmax(1)
                    near = np.flatnonzero(cosine[np.arange(len(best)), best] >= threshold)
                    out.append(np.unique(np.column_stack([own[i + near], own[best[near]]]), axis=0))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out).T.copy()], ["component", "other"])

    return groups.where(F.size("ids") > 1).mapInArrow(run, "component long, other long").distinct()


def _projected(members: DataFrame, n: int, seed: int) -> DataFrame:
    """Groups of vectors on the same side of several random planes, in TABLES ways; a crowded side is dealt out at random.

    ``members`` has (id, unit, component), the groups have a list of each.
    """
    bits = max(0, round(np.log2(max(1, n / BUCKET))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            sides = []
            for x in batch.column("unit"):
                v = x.values.to_numpy()
                if len(v) not in planes:
                    planes[len(v)] = np.random.default_rng([seed, len(v)]).standard_normal((TABLES * bits, len(v)))
                above = (planes[len(v)] @ v > 0).reshape(TABLES, bits)
                sides.append(above @ (1 << np.arange(bits)) * TABLES + np.arange(TABLES))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sides, pa.list_(pa.int64()))], ["id", "unit", "component", "sides"])

    sided = members.select("id", "unit", "component").mapInArrow(run, "id long, unit array<double>, component long, sides array<long>")
    rows = sided.select("id", "unit", "component", F.size("unit").alias("size"), F.explode("sides").alias("side"))
    crowds = rows.groupBy("size", "side").agg(F.ceil(F.count("*") / (4 * BUCKET)).alias("parts"))
    part = F.pmod(F.xxhash64("id", F.lit(seed)), F.col("parts"))
    dealt = rows.join(crowds, ["size", "side"]).groupBy("size", "side", part.alias("part"))
    return dealt.agg(F.collect_list(F.struct("id", "unit", "component")).alias("m")).select(
        F.col("m.id").alias("ids"), F.col("m.unit").alias("units"), F.col("m.component").alias("components"))


def _lists(found: DataFrame, threshold: float) -> DataFrame:
    """(id, near): the closest others of each vector, once each; a list full of links is allowed to grow."""
    near = F.sort_array(F.collect_set(F.struct("cosine", "other")), asc=False)
    full = F.element_at("near", NEIGHBOURS)["cosine"] >= threshold
    return found.groupBy("id").agg(near.alias("near")).select("id", F.when(F.size("near") < NEIGHBOURS, F.col("near")).otherwise(
        F.when(full, F.slice("near", 1, MOST_NEIGHBOURS)).otherwise(F.slice("near", 1, NEIGHBOURS))).alias("near"))


def _pairs(lists: DataFrame) -> DataFrame:
    return lists.select("id", F.explode("near").alias("n")).select("id", F.col("n.other").alias("other"), F.col("n.cosine").alias("cosine"))


def _descend(lists: DataFrame, units: DataFrame, threshold: float) -> DataFrame:
    """One refinement: every vector and its neighbours are compared with one another, and both ends learn of a close pair."""
    pairs = _pairs(lists)
    around = pairs.select("id", "other").unionByName(lists.select("id", F.col("id").alias("other")))
    members = around.join(units.withColumnRenamed("id", "other"), "other")
    groups = members.groupBy("id").agg(F.collect_list(F.struct("other", "unit")).alias("m")).select(F.col("m.other").alias("ids"), F.col("m.unit").alias("units"))
    closer = _closest(groups, 4)
    both = closer.unionByName(closer.select(F.col("other").alias("id"), F.col("id").alias("other"), "cosine"))
    return landed(_lists(pairs.unionByName(both), threshold), "neighbours")


def _linked(members: DataFrame, threshold: float) -> DataFrame:
    """(id, n_linked): copies of all vectors of the same group within reach of each, its own included.

    ``members`` has (component, id, unit, copies). Large groups are compared in pairs of blocks, so no task holds one.
    """
    size = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts"))
    rows = members.join(size, "component").select("component", F.struct("id", "unit", "copies").alias("m"), own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    left = rows.groupBy("component", F.col("own").alias("a"), F.col("other").alias("b")).agg(F.collect_list("m").alias("l"))
    right = rows.groupBy("component", F.col("other").alias("a"), F.col("own").alias("b")).agg(F.collect_list("m").alias("r"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for l, r in zip(batch.column("l"), batch.column("r")):
                near = _matrix(l.values.field("unit")) @ _matrix(r.values.field("unit")).T >= threshold
                ids.append(l.values.field("id").to_numpy())
                counts.append(near @ r.values.field("copies").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(counts))], ["id", "n_linked"])

    return left.join(right, ["component", "a", "b"]).select("l", "r").mapInArrow(run, "id long, n_linked long").groupBy("id").agg(F.sum("n_linked").alias("n_linked"))


def _recall(members: DataFrame, threshold: float) -> float:
    """The share of its links that a vector has within its component, on average over one vector of each of some components.

    ``members`` has (component, id, unit), equal vectors once. A component counts once whatever its size, so that a
    large one doesn't hide that small ones fell apart.
    """
    chosen = members.where("id = component").select("id", "unit").orderBy(F.xxhash64("id")).limit(AUDITED).collect()
    queries: dict[int, tuple[list[int], list[list[float]]]] = {}
    for row in chosen:
        queries.setdefault(len(row.unit), ([], []))
        queries[len(row.unit)][0].append(row.id)
        queries[len(row.unit)][1].append(row.unit)
    sides = {n: (np.array(ids), np.array(units)) for n, (ids, units) in queries.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [np.zeros((3, 0), np.int64)]
            sizes = pc.list_value_length(batch.column("unit")).to_numpy(zero_copy_only=False)
            for n, (query, units) in sides.items():
                rows = batch.take(pa.array(np.flatnonzero(sizes == n)))
                if rows.num_rows:
                    near = units @ _matrix(rows.column("unit")).T >= threshold
                    near &= query[:, None] != rows.column("id").to_numpy()
                    within = near & (query[:, None] == rows.column("component").to_numpy())
                    out.append(np.array([query, near.sum(1), within.sum(1)]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out, 1)], ["id", "n", "within"])

    counts = members.select("id", "unit", "component").mapInArrow(run, "id long, n long, within long").groupBy("id").agg(F.sum("n").alias("n"), F.sum("within").alias("within"))
    found = counts.where("n > 0").agg(F.avg(F.col("within") / F.col("n"))).first()[0]
    return 1.0 if found is None else found


def _components(classes: DataFrame, n: int, threshold: float) -> DataFrame:
    """Adds ``component``, the smallest id reachable by links, and ``alone`` to different vectors (id, unit, copies)."""
    part = classes.select("id", "unit")
    fresh = _closest(_projected(part.withColumn("component", F.col("id")), n, 0), NEIGHBOURS)
    lists = landed(_lists(fresh, threshold), "neighbours")
    for _ in range(DESCENTS):
        lists = _descend(lists, part, threshold)
    links, seed, idle = _pairs(lists).where(F.col("cosine") >= threshold).select("id", "other"), 0, 0
    while True:
        groups = connected_components(links).withColumnRenamed("node", "id")
        known = classes.join(groups, "id", "left").withColumn("alone", F.col("component").isNull())
        members = landed(known.withColumn("component", F.coalesce("component", "id")), "components")
        while True:
            seed += 1
            joins = landed(_joins(_projected(members, n, seed), threshold), "joins")
            if not joins.isEmpty():
                break
            recall = _recall(members, threshold)
            if recall >= RECALL:
                return members
            idle += 1
            if idle == ROUNDS:
                raise RuntimeError(f"the search for near duplicates finds only {recall:.1%} of the links of a sample")
        links = groups.select("id", F.col("component").alias("other")).unionByName(joins.withColumnRenamed("component", "id"))


def _rows_apart(vectors: DataFrame, threshold: float) -> DataFrame:
    """The result for vectors of which some share an id: found under a number for each row, then given in terms of the ids."""
    rows = landed(vectors.select(F.col("vec_id").cast("long"), "embedding", F.monotonically_increasing_id().alias("row")).where("vec_id is not null"), "numbered-vectors")
    found = near_duplicates(rows.select(F.col("row").alias("vec_id"), "embedding"), threshold).withColumnRenamed("vec_id", "row")
    named = landed(found.join(rows.select("row", F.col("vec_id")), "row").select("vec_id", "n_links", "component_id"), "named-vectors")
    least = named.groupBy("component_id").agg(F.min("vec_id").alias("least"))
    every = named.join(least, "component_id").select("vec_id", "n_links", F.col("least").alias("component_id"))
    nameless = vectors.where("vec_id is null").select(*[F.lit(None).cast("long").alias(c) if c != "n_links" else F.lit(0).cast("long").alias(c) for c in every.columns])
    return every.unionByName(nameless).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicates(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector, linked to those with a cosine of ``threshold`` or more.

    ``component_id`` is the smallest id reachable by links, ``kept`` marks the vector with that id. The search is
    approximate: it ends when a round joins nothing more and the vectors of a sample have on average at least the share
    RECALL of their links; if that isn't reached, an error tells the share. No link is below the threshold. Equal vectors are compared once. Vectors that are null, zero, or hold null or
    non-finite numbers, and vectors of different length, have no links. Every row gives one row: a repeated id has as many as it
    has vectors, each with its own links, and a null id has none. An empty table gives an empty result.
    """
    units = landed(_unit(vectors), "unit-vectors")
    known = units.where("vec_id is not null and unit is not null")
    if not known.groupBy("vec_id").count().where("count > 1").isEmpty():
        return _rows_apart(vectors, threshold)
    classes = landed(known.groupBy("unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    members = _components(classes, classes.count(), threshold)
    linked = _linked(members.where("not alone").drop("alone"), threshold)
    found = members.join(linked, "id", "left").select("unit", F.col("component").alias("component_id"), (F.coalesce("n_linked", "copies") - 1).cast("long").alias("n_links"))
    apart = units.where("vec_id is null or unit is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    every = known.join(found, "unit").select("vec_id", "n_links", "component_id").unionByName(apart)
    return every.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates in the table ``embeddings``."""
    return near_duplicates(spark.read.parquet(f"{root}/embeddings.parquet"))
