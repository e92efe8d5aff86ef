"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censuskit.llm.landing import landed


def _links(df: DataFrame, a, b) -> DataFrame:
    """Undirected links, larger end first, without repeats and loops."""
    return df.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Returns (node, component) for every node with a link to another; ``component`` is its smallest reachable node.

    ``links`` has two columns of type long. Each round links every node's larger neighbours to its
    smallest neighbour, then its smaller ones, which at least halves long chains and ends with a star
    around each smallest node. A round is two aggregations and joins over the links; no component is
    ever held in one task. Null ends are ignored; an empty table gives an empty result.
    """
    a, b = links.columns[:2]
    edges = landed(_links(links.where(F.col(a).isNotNull() & F.col(b).isNotNull()), F.col(a), F.col(b)), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = _links(both.where("b > a").join(least, "a"), F.col("b"), F.least("a", "m"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        pairs = small.select("b", "m").unionByName(least.select(F.col("a").alias("b"), "m"))
        edges = landed(_links(pairs, F.col("b"), F.col("m")), "links")
