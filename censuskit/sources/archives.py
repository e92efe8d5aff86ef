"""ZIP deliveries: expanding every member of every archive into text lines on the executors.

A ZIP file cannot be split, so one archive is one unit of work; archives are
dealt to tasks by their bytes, and each task streams its members line by line,
handing Spark bounded batches. No content passes through the driver.
"""

from __future__ import annotations

import io
import math
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_SCHEMA = "path string, member string, line_no long, line string"
BATCH_LINES = 20_000
#: Archives of at least this size get a task each; smaller ones share tasks that have about as much to read.
TASK_BYTES = 64 << 20
_DAMAGED = (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError, NotImplementedError, ValueError)


def _member_lines(archive: zipfile.ZipFile, member: str) -> Iterator[tuple[int, str]]:
    """Lines of one member: Latin-1, split at LF, a trailing CR removed; a final empty piece is dropped."""
    with archive.open(member) as fh:
        n = 0
        for raw in fh:
            ended = raw.endswith(b"\n")
            body = raw[:-1] if ended else raw
            if not ended and not body:
                continue
            if body.endswith(b"\r"):
                body = body[:-1]
            n += 1
            yield n, body.decode("latin-1")


def _damage(content: bytes | None) -> str | None:
    """What is wrong with an archive, found by reading every member to its end; None if it is sound."""
    if not content:
        return "empty"
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except _DAMAGED:
        return "not a zip archive"
    with archive:
        for info in archive.infolist():
            try:
                with archive.open(info) as fh:
                    while fh.read(1 << 20):
                        pass
            except _DAMAGED:
                return f"corrupt member {info.filename}"
    return None


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["path", "member", "line_no", "line", "problem"]
    rows: list[tuple] = []
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            problem = _damage(content)
            if problem:
                rows.append((path, None, None, None, problem))
                continue
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for info in archive.infolist():
                    if info.is_dir():
                        continue
                    for n, text in _member_lines(archive, info.filename):
                        rows.append((path, info.filename, n, text, None))
                        if len(rows) >= BATCH_LINES:
                            yield pd.DataFrame(rows, columns=names).astype({"line_no": "Int64"})
                            rows = []
    if rows:
        yield pd.DataFrame(rows, columns=names).astype({"line_no": "Int64"})


def spread_by_size(archives: DataFrame) -> DataFrame:
    """``(path, content)`` of archives, dealt to tasks by bytes; their sizes are taken from ``length`` if there is one.

    The driver learns the paths of large archives only: at most one for every TASK_BYTES of all.
    """
    size = F.col("length") if "length" in archives.columns else F.octet_length("content")
    sizes = archives.select("path", F.coalesce(size, F.lit(0)).alias("bytes"))
    large = [row.path for row in sizes.where(F.col("bytes") >= TASK_BYTES).select("path").distinct().orderBy("path").collect()]
    rest = sizes.where(F.col("bytes") < TASK_BYTES).agg(F.sum("bytes")).first()[0] or 0
    lots = max(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(rest / TASK_BYTES))
    lot = F.pmod(F.hash("path"), F.lit(lots))
    rows = archives.select("path", "content")
    if large:
        own = archives.sparkSession.createDataFrame([(path, lots + i) for i, path in enumerate(large)], "path string, own int")
        rows, lot = rows.join(F.broadcast(own), "path", "left"), F.coalesce("own", lot)
    return rows.repartitionById(lots + len(large), lot.cast("int")).select("path", "content")


def read_archives_once(archives: DataFrame) -> DataFrame:
    """Lines and problems of all archives from one pass: ``(path, member, line_no, line, problem)``.

    An archive is read to its end before any of its lines are given out. One that is empty, not a ZIP file or
    damaged anywhere gives a single row with its ``problem`` and no lines.
    """
    return spread_by_size(archives).mapInPandas(_expand, f"{LINE_SCHEMA}, problem string")


def expand_archives(archives: DataFrame) -> DataFrame:
    """``(path, member, line_no, line)`` for every line of every member of every sound archive.

    Lines are decoded as Latin-1 (one character per byte, so fixed-width offsets
    hold), split at LF with a trailing CR removed. Other archives give no rows;
    see :func:`archive_problems`.
    """
    return read_archives_once(archives).where("problem is null").drop("problem")


def archive_problems(archives: DataFrame) -> DataFrame:
    """``(path, problem)`` for archives that are empty, not ZIP files or damaged."""
    return read_archives_once(archives).where("problem is not null").select("path", "problem")
