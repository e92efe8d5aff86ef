"""From files to written tables and reports, and the landing stream. All lines and times are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest

from censuskit.plans import ingest, jobs
from censuskit.sources.records import load_layouts
from censuskit.sources.tables import read_layouts
from censuskit.streaming.landing import RAW_LINE_SCHEMA, land_batch, landed_lines, start_landing
from tests.conftest import data_root
from tests.test_ingest import deliveries_2010


@pytest.fixture()
def tables():
    return os.path.join(data_root(), "sf0.001")


def test_text_files_give_the_records_of_the_line_tables(spark, tables, scratch, caplog):
    layouts = load_layouts(read_layouts(spark, tables))
    geo, counts = deliveries_2010(spark, layouts)
    files: dict[str, dict[int, str]] = {}
    for row in geo.unionByName(counts).collect():
        files.setdefault(row.path, {})[row.line_no] = row.line
    for path, lines in files.items():
        file = Path(scratch, "arrived", path)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("".join(f"{lines[n]}\n" for n in sorted(lines)), encoding="utf-8", newline="")
    Path(scratch, "arrived/2010/ak/ak000032010.pl").touch()
    Path(scratch, "arrived/2000/al").mkdir(parents=True)
    Path(scratch, "arrived/2000/al/al2000.upl.zip").write_bytes(b"PK damaged")
    Path(scratch, "arrived/2000/al/al2000_2.upl.zip").touch()
    with caplog.at_level("WARNING"):
        got = jobs.ingest_delivery_folder(spark, f"{scratch}/arrived", tables).collect()
    wide = ingest.ingest_2010_wide(geo, counts, layouts).collect()
    assert {(r.state_abbr, r.logrecno, r.summary_level, r.name, r.total_population, r.total_adult_pop) for r in got} == {
        (r.STUSAB, int(r.LOGRECNO), int(r.SUMLEV), r.NAME, r.P0010001, r.P0030001) for r in wide}
    assert len(got) == len(wide) and "3 files skipped" in caplog.text and "incomplete delivery 2010 vt" in caplog.text


def test_wide_tables_are_whole_ordered_and_replaced(spark, tables, scratch):
    for _ in range(2):
        account = jobs.write_wide_tables(spark, tables, scratch).collect()
    for vintage, fields in ((2000, 368), (2010, 392), (2020, 388)):
        written = spark.read.parquet(f"{scratch}/wide_{vintage}")
        assert len(written.columns) == fields
        assert written.count() == sum(r.records for r in account if r.vintage == vintage)
    files = sorted(Path(scratch, "wide_2010").glob("part-*"))
    rows = [(r.STUSAB, int(r.LOGRECNO)) for f in files for r in spark.read.parquet(str(f)).select("STUSAB", "LOGRECNO").collect()]
    assert rows == sorted(rows)


def test_reports_are_published_from_the_panel_that_was_built(spark, tables, scratch):
    for _ in range(2):
        rows = jobs.publish_population_reports(spark, tables, scratch).collect()
    panel = jobs.build_clean_panel(spark, tables).where("summary_level = 40").collect()
    assert sum(r.report == "state_population" for r in rows) == len(panel)
    totals = {r.year: r.total_population for r in rows if r.report == "national_population"}
    assert totals == {y: sum(r.total_population or 0 for r in panel if r.year == y) for y in totals}
    stored = spark.read.option("header", True).csv(f"{scratch}/region_population.csv")
    assert stored.columns == ["year", "region", "total_population"] and stored.count() == sum(r.report == "region_population" for r in rows)


T0 = dt.datetime(2011, 2, 3)


def arrived(spark, *rows):
    return spark.createDataFrame([(f"2010/{p}", n, line, T0 + dt.timedelta(days=d)) for p, n, line, d in rows], RAW_LINE_SCHEMA)


def test_a_late_copy_changes_nothing_and_a_repeated_batch_replaces_itself(spark, scratch):
    first = arrived(spark, ("al/algeo2010.pl", 1, "a\r", 1), ("al/algeo2010.pl", 1, "a\r", 0), ("ak/akgeo2010.pl", 1, "b", 0))
    later = arrived(spark, ("al/algeo2010.pl", 1, "a\r", 90), ("al/algeo2010.pl", 2, "c", 90))
    for batch, lines in ((0, first), (1, later), (1, later)):
        land_batch(lines, batch, f"{scratch}/landed")
    rows = sorted((r.path, r.line_no, r.state, r.line, r.first_loaded_at) for r in landed_lines(spark, f"{scratch}/landed").collect())
    assert rows == [("2010/ak/akgeo2010.pl", 1, "AK", "b", T0), ("2010/al/algeo2010.pl", 1, "AL", "a", T0),
                    ("2010/al/algeo2010.pl", 2, "AL", "c", T0 + dt.timedelta(days=90))]


def test_the_stream_resumes_after_a_stop(spark, scratch):
    for n in (1, 2):
        arrived(spark, ("al/algeo2010.pl", n, "x", n), ("al/algeo2010.pl", 1, "x", 1)).write.mode("append").parquet(f"{scratch}/in")
        start_landing(spark, f"{scratch}/in", f"{scratch}/landed", f"{scratch}/progress").awaitTermination()
    assert sorted(r.line_no for r in landed_lines(spark, f"{scratch}/landed").collect()) == [1, 2]
