"""Continuous landing of raw 2010/2020 lines, each line once, restartable.

Raw lines arrive as files in a source folder. Every micro-batch is reduced to one row per ``(path, line_no)``, the
earliest by ``loaded_at``; lines that earlier batches landed are left out by an anti-join with the landing table, which
reads only the states that the batch touches. What remains is written to a folder named for the batch, so a batch that
is repeated after a stop replaces its own rows: no line is lost or landed twice. The landing table itself remembers what
was landed; no state grows on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from censuskit.sources.raw import file_kind, strip_cr

RAW_LINE_SCHEMA = "path string, line_no long, line string, loaded_at timestamp"
LANDED_COLUMNS = ["path", "line_no", "vintage", "state", "file_kind", "line", "first_loaded_at"]
_STORED_SCHEMA = (
    "path string, line_no long, file_kind string, line string, first_loaded_at timestamp, batch long, vintage int, state string"
)


def describe_stream(lines: DataFrame) -> DataFrame:
    """Adds the landing columns to raw lines (works on a stream or a table)."""
    parts = F.split(F.col("path"), "/")
    return lines.select(
        "path",
        "line_no",
        F.get(parts, 0).try_cast("int").alias("vintage"),
        F.upper(F.get(parts, 1)).alias("state"),
        file_kind(F.element_at(parts, -1)).alias("file_kind"),
        strip_cr(F.col("line")).alias("line"),
        F.col("loaded_at"),
    )


def batch_first_arrivals(lines: DataFrame) -> DataFrame:
    """One row per ``(path, line_no)`` of a set of raw lines: its earliest text and time."""
    first = lines.groupBy("path", "line_no").agg(
        F.min_by("line", F.struct("loaded_at", "line")).alias("line"), F.min("loaded_at").alias("loaded_at")
    )
    return describe_stream(first).withColumnRenamed("loaded_at", "first_loaded_at").select(*LANDED_COLUMNS)


def _stored(spark: SparkSession, landing_dir: str) -> DataFrame:
    return spark.read.schema(_STORED_SCHEMA).option("basePath", landing_dir).parquet(landing_dir)


def land_batch(lines: DataFrame, batch: int, landing_dir: str) -> None:
    """Lands the lines of micro-batch number ``batch`` that no earlier batch landed."""
    new = batch_first_arrivals(lines)
    if batch > 0:
        # One folder name per vintage and state: a few hundred at most.
        states = [r.state for r in describe_stream(lines).select("state").distinct().collect()]
        earlier = _stored(lines.sparkSession, landing_dir).where(F.col("batch") < batch)
        earlier = earlier.where(F.col("state").isin([s for s in states if s]) | F.col("state").isNull())
        new = new.join(earlier.select("path", "line_no"), ["path", "line_no"], "left_anti")
    new.hint("rebalance", "vintage", "state").write.mode("overwrite").partitionBy("vintage", "state").parquet(
        f"{landing_dir}/batch={batch}"
    )


def start_landing(
    spark: SparkSession,
    source_dir: str,
    landing_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the landing stream from ``source_dir`` (parquet files of raw lines) into ``landing_dir``.

    ``checkpoint_dir`` must be on storage every executor and a restarted driver can reach (the cluster's shared folder)
    and belongs to this landing table alone. With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running.
    """
    reader = spark.readStream.schema(RAW_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(lambda lines, batch: land_batch(lines, batch, landing_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def landed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landing table as committed by the stream."""
    return _stored(spark, landing_dir).select(*LANDED_COLUMNS)
