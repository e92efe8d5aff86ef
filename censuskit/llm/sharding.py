"""Balanced shards by vector bin packing: bytes, tokens and rows of each shard are balanced together, bytes strictly.

Documents with the same text form a group, which stays together. The units that are placed are groups with a
noticeable share of the whole, and lots of many small groups. A unit goes to the shard where the dot product of its
sizes with the remaining capacities is highest, among those that still have room for its bytes. So very many copies of a short text
leave a shard with more rows than the others, but not with more bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from censuskit.llm.landing import landed
from censuskit.llm.packing import WordEncoder
from censuskit.llm.words import slices

#: Lots of small groups; also the inverse of the share that makes a group a unit of its own. Bounds what is placed
#: on the driver: at most this many lots and three times as many groups.
LOTS = 8192
#: Rows that are numbered by one task.
NUMBERED_ROWS = 250_000
_SIZES = ("bytes", "tokens", "rows")


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unit; ``sizes`` has a row per unit and a column per resource, as shares of the whole.

    Units are placed from the largest down. The first resource is never exceeded, unless no shard has room; the others
    count in the dot product, and those that a shard has used up no longer speak for it.
    """
    free = np.full((shards, sizes.shape[1]), 1 / shards)
    found = np.zeros(len(sizes), np.int64)
    for unit in np.argsort(-sizes.max(1), kind="stable"):
        fits = free[:, 0] >= sizes[unit, 0] - 1e-12
        score = free @ sizes[unit]
        found[unit] = np.argmax(np.where(fits, score, -np.inf)) if fits.any() else np.argmax(free[:, 0])
        free[found[unit]] -= sizes[unit]
    return found


def _measured(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, size, text_crc32, text_hash, tokens) of every document; tokens as the word tokenizer in the file counts them."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text, F.length(text)).alias("text_hash"), text.alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        for part in slices(batches):
            texts = part.column("text").cast(pa.large_binary())
            tokens = [sum(map(len, map(encoder.__getitem__, text.as_py().split()))) // 4 for text in texts]
            yield pa.RecordBatch.from_arrays([*part.columns[:4], pa.array(tokens, pa.int64())], [*part.schema.names[:4], "tokens"])

    return rows.mapInArrow(run, "doc_id long, size long, text_crc32 long, text_hash long, tokens long")


def shard_documents(docs: DataFrame, tokenizer_file: str, shards: int = 8) -> DataFrame:
    """Returns (doc_id, size, text_crc32, shard, slot) for every document.

    ``size`` is the length of the text in bytes plus one; ``slot`` numbers the rows of a shard from 0 without gaps.
    Equal texts share a shard, unless their bytes are more than one holds: then they are dealt out in parts of an eighth of a
    shard. Null texts count as empty; repeated documents each get a row; other columns are not used; an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    measured = landed(_measured(docs, tokenizer_file), "measured")
    sums = [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    whole = measured.agg(*sums).first()
    if not whole.rows:
        return measured.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    totals = {c: whole[c] or 1 for c in _SIZES}  # texts of white space have no tokens
    share, held = F.greatest(*[F.col(c) / F.lit(totals[c]) for c in _SIZES]), F.col("bytes") / F.lit(totals["bytes"]) * shards
    groups = measured.groupBy("text_hash").agg(*sums).where(share > 1 / LOTS)
    large = landed(groups.select("text_hash", F.when(held > 1, F.ceil(held * 8)).otherwise(1).alias("parts")), "large-groups")
    unit = F.when(F.col("parts").isNull(), F.struct(F.pmod("text_hash", F.lit(LOTS)).alias("lot"), F.lit(-1).cast("long").alias("part"))).otherwise(
        F.struct(F.col("text_hash").alias("lot"), F.pmod(F.xxhash64("doc_id"), F.col("parts")).alias("part")))
    # The large groups are few by definition, whatever the number of documents.
    dealt = measured.join(F.broadcast(large), "text_hash", "left").select("doc_id", "size", "text_crc32", "tokens", unit.alias("unit"))
    units = dealt.groupBy("unit").agg(*sums).orderBy("unit").toPandas()
    chosen = place(units[list(_SIZES)].to_numpy(float) / [totals[c] for c in _SIZES], shards)
    plan = spark.createDataFrame([(u["lot"], u["part"], int(s)) for u, s in zip(units["unit"], chosen)], "lot long, part long, shard int")
    placed = dealt.join(F.broadcast(plan), (F.col("unit.lot") == F.col("lot")) & (F.col("unit.part") == F.col("part")))
    return numbered(placed.select("doc_id", "size", "text_crc32", "shard"), "shard", whole.rows)


def numbered(rows: DataFrame, group: str, n_rows: int) -> DataFrame:
    """Adds ``slot``, which numbers the rows of each group from 0 without gaps.

    Rows are dealt at random into blocks of about NUMBERED_ROWS, numbered within their block, and moved up by the
    sizes of the blocks before it; so no task sorts a whole group.
    """
    blocks = -(-n_rows // NUMBERED_ROWS) * 8
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit("block")), F.lit(blocks)))
    before = Window.partitionBy(group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, "block").count().withColumn("start", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    within = F.row_number().over(Window.partitionBy(group, "block").orderBy("doc_id")) - 1
    return rows.withColumn("within", within).join(starts, [group, "block"]).withColumn("slot", F.col("start") + F.col("within")).drop("block", "within", "start")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deals the table ``documents`` into eight shards of nearly equal bytes."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = shard_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
