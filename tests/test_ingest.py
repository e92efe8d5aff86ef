"""Raw deliveries -> wide records -> panel rows, on small hand-written deliveries.

All lines, names and counts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from censuskit.plans import deliveries, ingest
from censuskit.plans.panel import build_clean_panel
from censuskit.sources import archives as archive_files
from censuskit.sources.archives import archive_problems, expand_archives
from censuskit.sources.records import load_layouts
from censuskit.sources.tables import read_layouts
from tests.conftest import data_root

T0 = dt.datetime(2011, 2, 3, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def layouts(spark):
    return load_layouts(read_layouts(spark, os.path.join(data_root(), "sf0.001")))


def fixed_line(fields, values, width):
    buf = [" "] * width
    for f in fields:
        if f.name in values:
            text = str(values[f.name])[: f.width].ljust(f.width)
            buf[f.start - 1 : f.start - 1 + f.width] = list(text)
    return "".join(buf)


def piped_line(fields, values):
    return "|".join(str(values.get(f.name, "")) for f in fields)


def segment_line(fields, link, cells, sep):
    out = []
    for f in fields:
        out.append(str(link[f.name]) if f.name in link else str(cells.get(f.name, 0)))
    return sep.join(out)


def counts(total, races, adult):
    cells = {"P0010001": total, "P0010002": sum(races[:6]), "P0020001": total, "P0030001": adult}
    for i, v in enumerate(races):
        cells[f"P001000{i + 3}"] = v
    return cells


def test_fixed_width_offsets_are_the_published_ones(layouts):
    geo = {f.name: f for f in layouts[(2010, "geo")]}
    assert (geo["STUSAB"].start, geo["SUMLEV"].start, geo["LOGRECNO"].start, geo["NAME"].start) == (7, 9, 19, 227)
    assert (geo["CD"].start, geo["CBSAPCI"].start, geo["REGION"].start) == (154, 143, 26)
    old = {f.name: f for f in layouts[(2000, "geo")]}
    assert (old["NAME"].start, old["CD106"].start, old["MACCI"].start) == (201, 137, 115)


def deliveries_2010(spark, layouts):
    geo_f, s1_f, s2_f = (layouts[(2010, k)] for k in ("geo", "segment1", "segment2"))
    rows_geo, rows_cnt = [], []

    def add(st, rec, sumlev, name, extra, total, races, adult, cr=False, line_no=None, segments=(1, 2)):
        n = line_no or rec
        values = {"FILEID": "PLST", "STUSAB": st.upper(), "SUMLEV": sumlev, "LOGRECNO": f"{rec:07d}", "NAME": name}
        values.update(extra)
        end = "\r" if cr else ""
        rows_geo.append((f"2010/{st}/{st}geo2010.pl", n, fixed_line(geo_f, values, 500) + end, T0))
        link = {"FILEID": "PLST", "STUSAB": st.upper(), "CHARITER": "000", "CIFSN": "01", "LOGRECNO": f"{rec:07d}"}
        cells = counts(total, races, adult)
        if 1 in segments:
            rows_cnt.append((f"2010/{st}/{st}000012010.pl", n, segment_line(s1_f, link, cells, ",") + end, T0))
        if 2 in segments:
            rows_cnt.append((f"2010/{st}/{st}000022010.pl", n, segment_line(s2_f, {**link, "CIFSN": "02"}, cells, ",") + end, T0))

    add("al", 1, "040", "Alabama", {"REGION": "3"}, 100, [60, 30, 1, 2, 0, 3, 4], 70, cr=True)
    add("al", 2, "500", "Congressional District 1", {"REGION": "3", "CD": "01"}, 40, [20, 10, 1, 2, 0, 3, 4], 30)
    add("al", 3, "160", "Españita city", {"REGION": "3", "CBSAPCI": "Y"}, 10, [10, 0, 0, 0, 0, 0, 0], 8)
    add("al", 4, "750", "Block 1", {}, 0, [0] * 7, 0)
    add("al", 5, "050", "Orphan County", {"REGION": "3", "COUNTY": "001"}, 5, [5, 0, 0, 0, 0, 0, 0], 4, segments=())
    add("ak", 1, "040", "Alaska", {"REGION": "4"}, 50, [30, 10, 5, 2, 1, 1, 1], 40)
    add("vt", 1, "040", "Vermont", {"REGION": "1"}, 20, [20, 0, 0, 0, 0, 0, 0], 15, segments=(1,))
    # the same Alabama state line delivered again two days later
    rows_geo.append((rows_geo[0][0], rows_geo[0][1], rows_geo[0][2], T0 + dt.timedelta(days=2)))
    schema = "path string, line_no long, line string, loaded_at timestamp"
    return spark.createDataFrame(rows_geo, schema), spark.createDataFrame(rows_cnt, schema)


def test_wide_records_2010(spark, layouts):
    geo, cnt = deliveries_2010(spark, layouts)
    wide = ingest.ingest_2010_wide(geo, cnt, layouts)
    rows = {(r.STUSAB, r.LOGRECNO): r for r in wide.collect()}
    # VT lacks segment 2 and is skipped; AL record 1 is delivered twice but kept once
    assert sorted(rows) == [("AK", "0000001"), ("AL", "0000001"), ("AL", "0000002"), ("AL", "0000003"),
                            ("AL", "0000004"), ("AL", "0000005")]
    assert rows[("AL", "0000001")].P0010001 == 100 and rows[("AK", "0000001")].P0010001 == 50
    assert rows[("AL", "0000003")].NAME == "Españita city"
    assert rows[("AL", "0000005")].P0010001 is None and rows[("AL", "0000005")].NAME == "Orphan County"
    assert rows[("AL", "0000001")].P0030001 == 70


def test_corrected_record_number_leaves_no_old_record(spark, layouts):
    geo, cnt = deliveries_2010(spark, layouts)
    later = F.col("loaded_at") + F.expr("INTERVAL 3 DAYS")
    number = F.col("line").contains("0000003")
    # The city's lines come again under record 9; the geography of record 2 moves there too, but is taken back a day later.
    geo_moved = geo.where(number).select("path", "line_no", F.regexp_replace("line", "0000003", "0000009").alias("line"), later.alias("loaded_at"))
    cnt_moved = cnt.where(number).select("path", "line_no", F.regexp_replace("line", "0000003", "0000009").alias("line"), later.alias("loaded_at"))
    second = geo.where(F.col("line").contains("0000002"))
    astray = second.withColumn("line", F.regexp_replace("line", "0000002", "0000009")).withColumn("loaded_at", later)
    back = second.withColumn("loaded_at", later + F.expr("INTERVAL 1 DAY"))
    wide = ingest.ingest_2010_wide(geo.union(geo_moved).union(astray).union(back), cnt.union(cnt_moved), layouts, presence=True)
    rows = {(r.STUSAB, r.LOGRECNO): r for r in wide.collect()}
    assert sorted(n for st, n in rows if st == "AL") == ["0000001", "0000002", "0000004", "0000005", "0000009"]
    moved = rows["AL", "0000009"]
    assert (moved.NAME, moved.P0010001, moved.P0030001) == ("Españita city", 10, 8) and moved.in_geo and moved.in_segment2
    assert rows["AL", "0000002"].NAME == "Congressional District 1"


def test_text_of_each_line_table_is_read_once(spark, layouts, scratch):
    tables = []
    for name, lines in zip(("geo", "counts"), deliveries_2010(spark, layouts)):
        lines.write.parquet(f"{scratch}/{name}")
        tables.append(spark.read.parquet(f"{scratch}/{name}"))
    wide = ingest.ingest_2010_wide(*tables, layouts)
    plan = wide._jdf.queryExecution().executedPlan().toString()
    scans = [x for x in plan.splitlines() if "FileScan" in x and "line#" in x]
    assert len(scans) == 2 and len(set(x.partition("Location")[2] for x in scans)) == 2


def test_record_selection_variants(spark, layouts):
    geo, cnt = deliveries_2010(spark, layouts)
    lines = ingest.complete_lines(ingest.delivered_lines(geo, cnt))
    keys = {}
    for how in ("full", "segment1", "segments"):
        wide = ingest.wide_records(lines, layouts, 2010, keep=("SUMLEV",), how=how)
        keys[how] = sorted((r.STUSAB, r.LOGRECNO) for r in wide.collect())
    assert ("AL", "0000005") in keys["full"]
    assert keys["segment1"] == keys["segments"] == [k for k in keys["full"] if k != ("AL", "0000005")]


def test_panel_from_2010(spark, layouts):
    geo, cnt = deliveries_2010(spark, layouts)
    panel = build_clean_panel({2010: ingest.ingest_2010_wide(geo, cnt, layouts)})
    rows = {r.unique_key: r for r in panel.collect()}
    assert sorted(rows) == ["2010-AK-1", "2010-AL-1", "2010-AL-2", "2010-AL-3", "2010-AL-5"]
    al = rows["2010-AL-1"]
    assert (al.summary_level, al.region, al.total_population, al.white_population, al.total_adult_pop) == (
        40, "South", 100, 60, 70)
    assert rows["2010-AL-2"].district == 1 and rows["2010-AL-2"].summary_level == 500
    assert rows["2010-AL-3"].metro_status == "Metropolitan" and rows["2010-AL-1"].metro_status is None
    assert rows["2010-AL-5"].county == 1 and rows["2010-AL-5"].total_population is None


def test_orphans_and_manifest(spark, layouts):
    geo, cnt = deliveries_2010(spark, layouts)
    orphans = deliveries.orphan_records(geo, cnt, layouts).collect()
    assert [(r.state_abbr, r.logrecno, r.in_geo, r.in_segment1, r.in_segment2) for r in orphans] == [
        ("AL", 5, True, False, False)]
    wide = ingest.ingest_2010_wide(geo, cnt, layouts, keep=("SUMLEV",), presence=True)
    from_wide = deliveries.orphans_from_wide({2010: wide}).collect()
    assert sorted(map(tuple, from_wide)) == sorted(map(tuple, orphans))
    manifest = {r.state: r for r in ingest.delivery_manifest(ingest.delivered_lines(geo, cnt)).collect()}
    assert manifest["vt"].complete is False and manifest["vt"].has_segment2 is False
    assert manifest["al"].complete is True


def test_piped_2020_and_quarantine(spark, layouts):
    geo_f, s1_f, s2_f = (layouts[(2020, k)] for k in ("geo", "segment1", "segment2"))
    values = {"FILEID": "PLST", "STUSAB": "CA", "SUMLEV": "500", "LOGRECNO": "0000007", "NAME": "District 7",
              "CD116": "07", "REGION": "4", "CBSAPCI": ""}
    link = {"FILEID": "PLST", "STUSAB": "CA", "CHARITER": "000", "CIFSN": "01", "LOGRECNO": "0000007"}
    cells = counts(900, [500, 200, 50, 50, 0, 50, 50], 700)
    good_geo = piped_line(geo_f, values)
    s1 = segment_line(s1_f, link, cells, "|")
    s2 = segment_line(s2_f, link, cells, "|")
    bad = [
        ("2020/ca/cageo2020.pl", 2, good_geo.rsplit("|", 3)[0], T0),
        ("2020/ca/cageo2020.pl", 3, good_geo + "|extra", T0),
        ("2020/ca/ca000012020.pl", 4, s1.replace("|CA|", "|NV|", 1), T0),
        ("2020/ca/ca000012020.pl", 5, s1.replace("|900|", "|-9|", 1), T0),
        ("2020/ca/ca000022020.pl", 6, s2.replace("0000007", "7", 1), T0),
    ]
    schema = "path string, line_no long, line string, loaded_at timestamp"
    geo = spark.createDataFrame([("2020/ca/cageo2020.pl", 1, good_geo + "\r", T0)] + bad[:2], schema)
    cnt = spark.createDataFrame(
        [("2020/ca/ca000012020.pl", 1, s1, T0), ("2020/ca/ca000022020.pl", 1, s2, T0)] + bad[2:], schema
    )
    checked = deliveries.line_problems(geo.unionByName(cnt), layouts)
    reasons = {r.line_no: r.reason for r in checked.where("reason is not null").collect()}
    assert reasons == {2: "short", 3: "long", 4: "bad_key", 5: "bad_cell", 6: "bad_key"}
    good = checked.where("reason is null").select("path", "line_no", "line")
    assert good.count() == 3
    geo_ok, cnt_ok = good.where(F.col("path").contains("geo")), good.where(~F.col("path").contains("geo"))
    panel = build_clean_panel({2020: ingest.ingest_2020_wide(geo_ok, cnt_ok, layouts)}).collect()
    assert len(panel) == 1
    row = panel[0]
    assert (row.unique_key, row.name, row.district, row.region, row.total_population, row.total_adult_pop) == (
        "2020-CA-7", "District 7", 7, "West", 900, 700)
    assert row.metro_status is None


def make_zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def test_expand_archives(spark):
    latin = "PLST  AL040 Pe\xf1a".encode("latin-1")
    archives = spark.createDataFrame(
        [
            ("2000/al/al2000_000.upl.zip", make_zip({"algeo.upl": latin + b"\r\nsecond\r\n", "al00001.upl": b"a\nb"})),
            ("2000/al/al2000_001.upl.zip", make_zip({"algeo.upl": b"other\r\n"})),
            ("2000/wy/wy2000_retry.upl.zip", b""),
            ("2000/xx/broken.upl.zip", b"not a zip file at all"),
        ],
        "path string, content binary",
    )
    lines = sorted(tuple(r) for r in expand_archives(archives).collect())
    assert lines == [
        ("2000/al/al2000_000.upl.zip", "al00001.upl", 1, "a"),
        ("2000/al/al2000_000.upl.zip", "al00001.upl", 2, "b"),
        ("2000/al/al2000_000.upl.zip", "algeo.upl", 1, "PLST  AL040 Peña"),
        ("2000/al/al2000_000.upl.zip", "algeo.upl", 2, "second"),
        ("2000/al/al2000_001.upl.zip", "algeo.upl", 1, "other"),
    ]
    problems = {r.path: r.problem for r in archive_problems(archives).collect()}
    assert problems == {"2000/wy/wy2000_retry.upl.zip": "empty", "2000/xx/broken.upl.zip": "not a zip archive"}


def test_damaged_archives_give_a_problem_and_no_lines(spark):
    # Made-up lines; one archive gets a broken compressed stream, one a wrong checksum.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("algeo.upl", b"".join(b"line %d of the file\r\n" % (i * 7919 % 10007) for i in range(5000)))
    sound = buf.getvalue()
    stream = bytearray(sound)
    stream[len(sound) // 2 : len(sound) // 2 + 40] = b"\xff" * 40
    checksum = bytearray(make_zip({"algeo.upl": b"a\nb\n"}))
    checksum[checksum.index(b"a\nb\n")] ^= 1
    archives = spark.createDataFrame(
        [("sound", bytearray(sound)), ("stream", stream), ("checksum", checksum)], "path string, content binary")
    assert {(r.path, r["count"]) for r in expand_archives(archives).groupBy("path").count().collect()} == {("sound", 5000)}
    assert sorted(r.path for r in archive_problems(archives).collect()) == ["checksum", "stream"]


def test_duplicate_line_audit(spark):
    schema = "path string, line_no long, line string, loaded_at timestamp"
    later = T0 + dt.timedelta(days=30)
    lines = spark.createDataFrame(
        [("f", 1, "x", T0), ("f", 1, "x", T0), ("f", 1, "x", later), ("f", 2, "y", T0), ("g", 1, "z", later)], schema
    )
    got = {r.path: tuple(r)[1:] for r in deliveries.duplicate_line_audit(lines).collect()}
    assert got == {"f": (4, 2, 2, 1), "g": (1, 1, 0, 0)}


def test_a_large_archive_shares_its_task_with_no_other(spark, monkeypatch):
    monkeypatch.setattr(archive_files, "TASK_BYTES", 1000)
    rows = [(f"{i}.zip", bytes(2000 if i % 10 == 0 else 50)) for i in range(60)] + [("none.zip", None)]
    dealt = archive_files.spread_by_size(spark.createDataFrame(rows, "path string, content binary"))
    tasks: dict[int, list[str]] = {}
    for row in dealt.select("path", F.spark_partition_id().alias("task")).collect():
        tasks.setdefault(row.task, []).append(row.path)
    assert sorted(p for paths in tasks.values() for p in paths) == sorted(r[0] for r in rows)
    assert all(len(paths) == 1 for paths in tasks.values() if any(p[:-5].isdigit() and p.endswith("0.zip") or p == "0.zip" for p in paths))


def test_line_audit_shuffles_no_text(spark, layouts):
    geo, cnt = deliveries_2010(spark, layouts)
    audit = deliveries.duplicate_line_audit(geo.unionByName(cnt))
    found = {r.path: (r.rows, r.distinct_lines, r.extra_copies, r.late_copies) for r in audit.collect()}
    assert found["2010/al/algeo2010.pl"] == (6, 5, 1, 1) and found["2010/ak/akgeo2010.pl"] == (1, 1, 0, 0)


def test_cells_of_short_and_odd_lines(spark):
    # Made-up line: a missing, a blank and an unreadable cell, and places past its end.
    lines = spark.createDataFrame([("a,1,,x, 4 ,2.5",)], "line string").selectExpr("split(line, ',', -1) AS _parts")
    for places, cells in (([1, 2, 3, 4, 5, 6], [1, None, None, 4, None, None]), ([4, 1, 9], [4, 1, None]), ([], [])):
        found = lines.selectExpr(f"{ingest._cells_sql(places)} AS cells").selectExpr(*[f"get(cells, {i})" for i in range(len(places))] or ["size(cells)"])
        assert list(found.first()) == (cells or [0])
