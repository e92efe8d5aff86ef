"""Late lines applied to stored wide records, on the hand-made deliveries of the ingestion tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from censuskit.plans import ingest, refresh
from censuskit.sources.records import load_layouts
from censuskit.sources.tables import read_layouts
from tests.conftest import data_root
from tests.test_ingest import T0, deliveries_2010

LATE = T0 + dt.timedelta(days=9)


@pytest.fixture(scope="module")
def layouts(spark):
    return load_layouts(read_layouts(spark, os.path.join(data_root(), "sf0.001")))


def renumbered(lines, old, new):
    return lines.where(F.col("line").contains(old)).withColumns({"line": F.regexp_replace("line", old, new), "loaded_at": F.lit(LATE)})


def applied(spark, layouts, geo, counts, scratch):
    """What the refresh reports, after checking its table against a full rebuild."""
    cut = refresh.cut_after(geo, counts, 2010, 4)
    ingest.ingest_2010_wide(geo.where(F.col("loaded_at") <= cut), counts.where(F.col("loaded_at") <= cut), layouts).write.parquet(f"{scratch}/stored")
    changes = refresh.apply_late_lines(spark.read.parquet(f"{scratch}/stored"), geo, counts, layouts, 2010, cut, f"{scratch}/refreshed")
    full, got = ingest.ingest_2010_wide(geo, counts, layouts), spark.read.parquet(f"{scratch}/refreshed")
    assert full.exceptAll(got).isEmpty() and got.exceptAll(full).isEmpty()
    return sorted(tuple(r)[1:] for r in changes.collect())


def test_late_lines_change_only_the_records_they_touch(spark, layouts, scratch):
    geo, counts = deliveries_2010(spark, layouts)
    vermont = counts.where("path like '%vt00001%'")  # made-up second segment, which completes the state
    late_counts = vermont.withColumns({"path": F.regexp_replace("path", "vt00001", "vt00002"), "loaded_at": F.lit(LATE)})
    again = geo.where(F.col("line").contains("Alaska")).withColumn("loaded_at", F.lit(LATE))
    renamed = geo.where(F.col("line").contains("District 1")).withColumns({"line": F.regexp_replace("line", "District 1", "District 7"), "loaded_at": F.lit(LATE)})
    geo = geo.union(renumbered(geo, "0000003", "0000009")).union(again).union(renamed)
    counts = counts.union(renumbered(counts, "0000003", "0000009")).union(late_counts)
    assert applied(spark, layouts, geo, counts, scratch) == [
        ("AL", 2, "changed", 40, 40), ("AL", 3, "removed", 10, None), ("AL", 9, "added", None, 10), ("VT", 1, "added", None, 20),
    ]


def test_nothing_late_changes_nothing(spark, layouts, scratch):
    assert applied(spark, layouts, *deliveries_2010(spark, layouts), scratch) == []


def test_records_without_a_number_are_compared_by_their_fields(spark, layouts, scratch):
    geo, counts = deliveries_2010(spark, layouts)
    blank = geo.where(F.col("line").contains("Block 1")).withColumns({"line": F.regexp_replace("line", "0000004", "       "), "line_no": F.lit(90).cast("long")})
    late = blank.withColumns({"line_no": F.lit(91).cast("long"), "loaded_at": F.lit(LATE)})
    assert applied(spark, layouts, geo.union(blank).union(late), counts, scratch) == [("AL", None, "added", None, None)]
