"""Raw delivered lines of the 2010 and 2020 files, and the members of the 2000 archives.

Paths look like ``<vintage>/<st>/<file>``; the file name tells its kind:
``<st>geo<vintage>.pl`` (or ``<st>geo.upl``) is geography, ``<st>00001...`` is
count segment 1 and ``<st>00002...`` segment 2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censuskit.sources.records import GEO, SEGMENT1, SEGMENT2

NATIONAL_FOLDER = "0US_Summary"


def strip_cr(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.rtrim(line, F.lit("\r"))


def with_load_time(lines: DataFrame) -> DataFrame:
    """Raw lines with ``loaded_at``, null where the delivery doesn't tell."""
    return lines if "loaded_at" in lines.columns else lines.withColumn("loaded_at", F.lit(None).cast("timestamp"))


def file_kind(file_name: Column) -> Column:
    """``geo``, ``segment1`` or ``segment2`` from a delivery file name; null otherwise."""
    mark = F.regexp_extract(F.lower(file_name), r"^[a-z]{2}(geo|00001|00002)[0-9]*\.u?pl$", 1)
    kinds = {"geo": GEO, "00001": SEGMENT1, "00002": SEGMENT2}
    return F.element_at(F.create_map(*[F.lit(text) for pair in kinds.items() for text in pair]), mark)


def file_state(file_name: Column) -> Column:
    """Lower-case state prefix of a delivery file name (``ca`` from ``ca000012010.pl``)."""
    return F.lower(F.substring(file_name, 1, 2))


def describe_lines(lines: DataFrame) -> DataFrame:
    """Adds ``vintage``, ``folder`` (the state folder), ``file_name``, ``file_kind`` and ``state`` to raw lines."""
    name = F.substring_index("path", "/", -1)
    return lines.withColumns(
        {
            "vintage": F.substring_index("path", "/", 1).try_cast("int"),
            "folder": F.get(F.split("path", "/"), 1),
            "file_name": name,
            "file_kind": file_kind(name),
            "state": file_state(name),
        }
    )

