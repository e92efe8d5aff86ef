"""Mixing of document sources to target weights, by weighted sampling without replacement.

Every source has a budget of words. What exceeds its size is met by complete epochs; the rest by a sample: each document
draws an exponential key, divided by its quality weight, and the smallest keys whose sizes add up to the budget
are taken. Keys are sorted and added up in blocks, so that no task holds a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from censuskit.llm.landing import landed

#: Documents that are sorted by one task, about.
BLOCK_ROWS = 10_000
#: Weights of documents by the label ``quality``; those without a label weigh 1.
_QUALITY = {0: 0.5, 1: 1.5}


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.length(F.translate(F.regexp_replace(text, "[^\\x20\\x09-\\x0D]+", "x"), " \t\n\x0b\f\r", "")).cast("long")


def source_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Adds ``target`` to (source, weight, source_size): ``share`` of all sizes, dealt out by weight.

    A source gets at most ``most`` times its size; what it can't take goes to the others by weight. Weights are above zero. There is
    one row per source, so a single task orders them.
    """
    limit, weight = F.col("source_size") * most, F.col("weight")
    by_limit = Window.orderBy(limit / weight, F.col("source").asc_nulls_last())
    earlier, whole = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    # Words for each unit of weight, if the sources before this one are at their limits and no other is.
    left = F.sum("source_size").over(whole) * share - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    level = left / (F.sum(weight).over(whole) - F.coalesce(F.sum(weight).over(earlier), F.lit(0.0)))
    levels = sources.withColumns({"limit": limit, "level": level})
    final = F.max(F.when(F.col("limit") > F.col("level") * weight, F.col("level"))).over(whole)
    return levels.withColumn("target", F.least("limit", F.coalesce(final * weight, "limit"))).drop("limit", "level")


def mix(docs: DataFrame, weights: DataFrame, quality: DataFrame | None = None, share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """Returns (doc_id, size, source, source_size, target, taken) for every document in ``docs`` (doc_id, text, source).

    ``size`` counts words and ``taken`` those that the mix takes, repeats counted. ``weights`` has one row (source, weight) per source;
    see :func:`source_targets` for ``share`` and ``most``. ``quality`` has weights of documents (doc_id, quality): those that weigh more are likelier
    to be in the part of a source that is taken once more than the rest. The last such document is cut to fit the budget.

    Null texts have size 0; a null source is a source; documents without a quality above zero weigh 1, and of several the highest counts.
    Repeated documents each get a row.
    The same seed gives the same mix, however the rows are stored. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed), text), 11) + 0.5) / float(1 << 53)
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(text).alias("size"), (-F.log(uniform)).alias("key"))
    if quality is not None:
        best = quality.where("quality > 0").groupBy(F.col("doc_id").cast("long").alias("_doc")).agg(F.max("quality").alias("_quality"))
        sized = sized.join(best, F.col("doc_id") == F.col("_doc"), "left").withColumn("key", F.col("key") / F.coalesce("_quality", F.lit(1.0))).drop("_doc", "_quality")
    sized = landed(sized, "sized")
    blocks = 1 + sized.count() // BLOCK_ROWS
    # Undoing the logarithm spreads the keys evenly over the blocks again, in the same order.
    dealt = sized.withColumn("block", F.floor((1 - F.exp(-F.col("key"))) * blocks))

    sums = dealt.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumns({"start": F.coalesce(F.sum("block_size").over(before), F.lit(0)), "source_size": F.sum("block_size").over(Window.partitionBy("source"))})
    totals = weights.join(sums.groupBy("source").agg(F.sum("block_size").alias("source_size")), weights["source"].eqNullSafe(sums["source"])).select(weights["source"], "weight", "source_size")
    targets = source_targets(totals, share, most).select(F.col("source").alias("_source"), "target")
    starts = starts.join(targets, starts.source.eqNullSafe(targets["_source"])).select(
        F.col("source").alias("_source"), F.col("block").alias("_block"), "start", "source_size", "target",
        F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))).alias("epochs"))

    within = Window.partitionBy("source", "block").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(starts, placed.source.eqNullSafe(starts["_source"]) & (placed.block == starts["_block"]))
    budget = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    sampled = F.greatest(F.lit(0), F.least(F.col("size"), budget - F.col("start") - F.col("ahead")))
    return placed.select("doc_id", "size", "source", "source_size", "target", (F.col("epochs") * F.col("size") + sampled).alias("taken"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Mixes the sources of the table ``documents`` 5 to 2 to 1, repeating in their order, with labelled quality as weight."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    quality = labels.select("doc_id", F.when(F.col("quality") == 0, _QUALITY[0]).when(F.col("quality") == 1, _QUALITY[1]).alias("quality"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = docs.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, (5.0, 2.0, 1.0))), (place - 1) % 3 + 1).alias("weight"))
    return mix(docs, weights, quality).select("doc_id", "size", "source_size", "target", "taken")
