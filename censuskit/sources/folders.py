"""Delivered files in a folder: ZIP archives of 2000, plain text files of 2010 and 2020.

The folder keeps the census layout ``<vintage>/<st>/<file>`` at any depth below it. Spark lists and reads the files, so
the folder may lie on any storage that the executors reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVES, TEXT_FILES = "*.zip", "*.pl"


def _delivery_path(path: str) -> Column:
    """The last three parts of a file's path: vintage, state folder and file name.

    Counted from the end, since this runs for every line and a pattern would be tried at every character of the path.
    """
    return F.substring_index(path, "/", -3)


def _files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern).load(folder)


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, length, content)`` of every ZIP archive in the folder."""
    return _files(spark, folder, ARCHIVES).select(_delivery_path("path").alias("path"), "length", "content")


def empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, problem)`` of the archives and text files that hold nothing.

    Spark lists such files but reads no rows from them, so they are the ones listed and not read. No contents are read.
    """
    files = _files(spark, folder, "*.{zip,pl}")
    listed = spark.createDataFrame([(name,) for name in files.inputFiles()], "name string").select(_delivery_path("name").alias("path"))
    held = files.select(_delivery_path("_metadata.file_path").alias("path"))
    return listed.join(held, "path", "left_anti").withColumn("problem", F.lit("empty"))


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, line_no, line)`` of every line of the text files in the folder.

    A file may be read by many tasks, none of which knows how many lines come before its own, so ``line_no`` is a hash
    of the line: it tells lines of a file apart, but not their order.
    """
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", TEXT_FILES).option("lineSep", "\n").text(folder)
    return lines.select(
        _delivery_path("_metadata.file_path").alias("path"), F.xxhash64("value").alias("line_no"), F.col("value").alias("line")
    )
