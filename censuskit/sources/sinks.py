"""Generic readers and writers for the formats the census workflow exchanges: CSV, ORC, parquet and SQL views.

Many files are read in one scan (a list of paths or a glob), never one
DataFrame per file stacked with unions, and writes run in parallel; a single
output file is only requested for small reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


#: Quotes are doubled inside quoted text and outer spaces kept, so that text comes back as it was written.
CSV_TEXT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: An empty field is null and a quoted one an empty text; that takes a mark for null that no text has.
READ_CSV_TEXT = CSV_TEXT | {"nullValue": "\0", "multiLine": True}


def read_csv(spark: SparkSession, paths: str | Sequence[str], infer: bool = False) -> DataFrame:
    """CSV files with a header row, from one path, a list or a glob; all text unless ``infer``."""
    return spark.read.options(**READ_CSV_TEXT).option("inferSchema", infer).csv(
        paths if isinstance(paths, str) else list(paths)
    )


def read_orc(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """ORC files from one path or many (local, HDFS or object storage URIs)."""
    return spark.read.orc(*([paths] if isinstance(paths, str) else list(paths)))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """CSV with a header. ``single_file`` coalesces to one part file: only for small reports."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**CSV_TEXT).csv(path)


def write_table(
    df: DataFrame, path: str, fmt: str = "orc", partition_by: Sequence[str] = (), mode: str = "overwrite"
) -> None:
    """ORC or parquet, overwriting by default, optionally partitioned (e.g. by level and year)."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def convert_format(
    spark: SparkSession,
    src: str | Sequence[str],
    dst: str,
    from_fmt: str = "csv",
    to_fmt: str = "orc",
    partition_by: Sequence[str] = (),
) -> None:
    """Compacts many files of one format into another (e.g. per-state CSVs into ORC) in one scan.

    The rebalance hint evens out file sizes without a keyed shuffle.
    """
    if from_fmt == "csv":
        df = read_csv(spark, src)
    else:
        df = spark.read.format(from_fmt).load(src if isinstance(src, str) else list(src))
    write_table(df.hint("rebalance"), dst, to_fmt, partition_by)


def sql_view(df: DataFrame, name: str, query: str) -> DataFrame:
    """Registers ``df`` as a temporary view called ``name`` and runs ``query`` against it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)


def catalog_table(
    df: DataFrame,
    name: str,
    path: str,
    fmt: str = "orc",
    partition_by: Sequence[str] = (),
    bucket_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    buckets: int = 16,
) -> DataFrame:
    """Saves ``df`` as an external catalog table stored at ``path`` and returns it from the catalog.

    Rows with the same values of ``bucket_by`` share one of ``buckets`` files in each partition. So grouping or joining by
    columns that include them needs no shuffle, and a filter on them reads one file.
    """
    if bucket_by:
        df = df.repartition(buckets, *bucket_by)  # a task then writes one file for each partition, not one for each bucket too
    writer = df.write.mode("overwrite").format(fmt).option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(buckets, *bucket_by).sortBy(*(sort_by or bucket_by))
    writer.saveAsTable(name)
    return df.sparkSession.table(name)
