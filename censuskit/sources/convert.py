"""Conversion of folders of CSV files into few ORC files, planned by size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from censuskit.sources.sinks import READ_CSV_TEXT

FILE_BYTES = 128 << 20
#: Bytes of ORC for a byte of CSV, about.
_SHRINKS_TO = 0.25


def _folder(path: str) -> F.Column:
    """The name of the folder that a file lies in."""
    return F.element_at(F.split(path, "/"), -2)


def read_csv_folders(spark: SparkSession, source: str, schema: T.StructType) -> DataFrame:
    """Rows of all CSV files in the folders of ``source``, with the folder's name as ``folder``.

    Columns are matched by each file's header, whatever their order; one that a file lacks is null. Types are
    those of ``schema`` and don't depend on the values. An empty field is null, and a quoted one an empty text.
    """
    names = F.array(*[F.lit(f.name) for f in schema])
    lines = spark.read.text(f"{source}/*/*.csv").select(F.translate("value", '"\r', "").alias("header"), F.col("_metadata.file_path").alias("path"))
    # A line that consists of column names is a header. There are few different ones.
    headers = lines.where(F.forall(F.split("header", ","), lambda field: F.array_contains(names, field))).distinct()
    files: dict[str, list[str]] = {}
    for header, path in headers.toLocalIterator():
        files.setdefault(header, []).append(path)
    found = spark.createDataFrame([], schema).withColumn("folder", F.lit(""))
    for header, paths in files.items():
        own = T.StructType([schema[name] for name in header.split(",")])
        rows = spark.read.schema(own).options(**READ_CSV_TEXT).csv(paths if len(files) > 1 else f"{source}/*/*.csv")
        found = found.unionByName(rows.withColumn("folder", _folder("_metadata.file_path")), allowMissingColumns=True)
    return found


def convert_folders(spark: SparkSession, source: str, target: str, schema: T.StructType, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Writes the CSV files of each folder in ``source`` as ORC files of about ``file_bytes``; returns the rows read back.

    Every folder gets one of its own in ``target``, ``folder=<name>``. Converting a folder again replaces its files and leaves
    other folders alone. The number of files follows from the sizes of the CSV files, and each file is written by one task.
    """
    listed = spark.read.format("binaryFile").load(f"{source}/*/*.csv").select(_folder("path").alias("folder"), "length")
    sizes = listed.groupBy("folder").agg(F.sum("length").alias("bytes")).orderBy("folder").collect()
    plan, files = [], 0
    for row in sizes:
        own = max(1, math.ceil(row.bytes * _SHRINKS_TO / file_bytes))
        plan.append((row.folder, files, own))
        files += own
    rows = read_csv_folders(spark, source, schema)
    if plan:
        planned = rows.join(F.broadcast(spark.createDataFrame(plan, "folder string, first int, own int")), "folder")  # a row per folder
        share = F.pmod(F.xxhash64(*schema.names), F.col("own"))
        rows = planned.repartitionById(files, (F.col("first") + share).cast("int")).drop("first", "own")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("folder").orc(target)
    return spark.read.schema(schema).orc(target).select(*schema.names)
