"""Written intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame

from censuskit.session import scratch_dir

#: Folders written while :func:`landed_alone` builds a table.
_WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def landed(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet under ``spark.checkpoint.dir`` and returns the written table.

    The copy cuts the lineage, so a lost executor costs one task of the next step and not the whole
    history. Shuffle files of the finished write are released at once instead of when the driver
    happens to collect its garbage.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    if (written := _WRITTEN.get()) is not None:
        written.append(path)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def landed_alone(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Writes the table that ``build`` returns, then removes the tables that were landed on the way to it.

    They are all its own: each was written into a new folder during this call. If anything fails, they stay.
    """
    on_the_way: list[str] = []
    outer = _WRITTEN.set(on_the_way)
    try:
        df = build()
    finally:
        _WRITTEN.reset(outer)
    result = landed(df, name)
    context = df.sparkSession.sparkContext
    for folder in on_the_way:
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    return result
