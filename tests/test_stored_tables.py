"""SQL questions, the stored panel's layout, published reports and converted files."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from censuskit.functions import codes, ratios
from censuskit.functions.sql import register_functions
from censuskit.operators.compare import year_values
from censuskit.operators.select import slice_panel
from censuskit.plans import jobs
from censuskit.plans.panel import store_panel
from censuskit.sources.convert import convert_folders
from censuskit.sources.sinks import READ_CSV_TEXT, read_csv, write_csv
from censuskit.sources.tables import read_panel
from tests.conftest import data_root, rows_equal


def test_sql_functions_equal_the_column_functions(spark):
    register_functions(spark)
    texts = spark.createDataFrame([(x,) for x in ("1", " 4 ", "9", "", None, "Y", "AL17", "040", "x")], "t string")
    pairs = {"decode_region": codes.decode_region, "decode_metro": codes.decode_metro, "record_number": codes.record_number, "level_number": codes.level_number}
    for name, column in pairs.items():
        found = texts.select(F.expr(f"{name}(t)").alias("sql"), column("t").alias("own")).collect()
        assert [r.sql for r in found] == [r.own for r in found], name
    numbers = [(a, b) for a in (0, 1, -1, 3, 125, -125, 1005, 7 * 10**12, None) for b in (1, 3, -8, 1000, 800, 0, None)]
    both = spark.createDataFrame(numbers, "a long, b long").select(F.expr("round_ratio(a, b)").alias("sql"), ratios.round_ratio("a", "b").alias("own"))
    assert all(r.sql == r.own for r in both.collect())
    assert spark.sql("SELECT round_ratio(100, 800), round_ratio(1, 3, 4)").first()[:] == (0.12, 0.3333)


def test_questions_in_sql(spark):
    root = os.path.join(data_root(), "sf0.001")
    found = {(r.vintage, r.region): r for r in jobs.ask_in_sql(spark, root).collect()}
    level = codes.level_number("SUMLEV")
    for vintage, wide in jobs._wides(spark, root).items():
        for r in wide.where(level == 40).groupBy(codes.decode_region("REGION").alias("region")).agg(F.sum("P0010001").alias("people"), F.sum("P0030001").alias("adults")).collect():
            answer = found.pop((vintage, r.region))
            assert (answer.population, answer.adults) == (r.people, r.adults)
            assert abs(answer.adult_percent - 100 * r.adults / r.people) <= 0.005001
    assert not found
    # A field that no report uses, and a question on the panel alone.
    assert jobs.ask_in_sql(spark, root, "SELECT max(P0020073) AS most, count(*) AS n FROM wide_2010").first().n > 0
    assert "P0020073" in jobs.ask_in_sql(spark, root, "SELECT * FROM wide_2010").columns
    want = read_panel(spark, root).where("year = 2010 and summary_level = 40").count()
    assert jobs.ask_in_sql(spark, root, "SELECT * FROM panel WHERE year = 2010 AND summary_level = 40").count() == want


def share_of_files(df) -> float:
    """Share of a bucketed table's files that a query without a shuffle reads: of those in its partitions, the chosen buckets."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    chosen = re.search(r"SelectedBucketsCount: (\d+) out of (\d+)", plan.toString())
    return plan.collectLeaves().head().metrics().apply("numFiles").value() * int(chosen[1]) / int(chosen[2])


def test_slices_read_fewer_files_and_years_meet_without_a_shuffle(spark, scratch):
    # Plans tell which buckets they read only while this is off; the others are skipped either way.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    panel = read_panel(spark, os.path.join(data_root(), "sf0.01"))
    stored = store_panel(panel, "panel_layout_test", f"{scratch}/panel")
    every = share_of_files(stored)
    for conditions, share in (({"years": [2010]}, 0.34), ({"states": ["CA"]}, 0.07), ({"years": [2000], "states": ["CA", "TX"]}, 0.05)):
        part = slice_panel(stored, **conditions)
        assert share_of_files(part) <= share * every
        rows_equal(part.select(*panel.columns).collect(), slice_panel(panel, **conditions).collect())
    spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    aligned = year_values(stored, ["state_abbr", "name"], {"people": "total_population"})
    assert "Exchange" not in aligned._jdf.queryExecution().executedPlan().toString()
    rows_equal(aligned.collect(), year_values(panel, ["state_abbr", "name"], {"people": "total_population"}).collect())


def test_reports_from_an_orc_panel_come_back_from_csv(spark, scratch):
    root = os.path.join(data_root(), "sf0.001")
    names = ("national_forecast", "place_growth", "majority_shifts", "region_race_totals")
    for _ in range(2):  # the second run replaces the files of the first
        account = {r.report: (r.rows, r.columns) for r in jobs.publish_analysis_reports(spark, root, scratch, names).collect()}
    assert set(account) == set(names) and not os.path.exists(f"{scratch}/census_panel.parquet")
    for name in names:
        want = getattr(jobs, name)(spark, root)
        found = spark.read.schema(want.schema).options(**READ_CSV_TEXT).csv(f"{scratch}/{name}.csv")
        assert account[name] == (want.count(), len(want.columns))
        rows_equal(found.collect(), want.collect())


# Invented names with everything that a CSV file has to protect.
ODD_NAMES = ['a "quoted", name', " outer spaces ", "line\nbreak", "Cañón", "", None, "007", "NULL", "\\", 'end"', ","]


def test_text_survives_csv(spark, scratch):
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(ODD_NAMES)], "n int, name string")
    write_csv(rows, f"{scratch}/odd")
    assert {int(r.n): r.name for r in read_csv(spark, f"{scratch}/odd").collect()} == dict(enumerate(ODD_NAMES))
    write_csv(rows.limit(0), f"{scratch}/empty")
    assert read_csv(spark, f"{scratch}/empty").columns == ["n", "name"]


@pytest.mark.parametrize("file_bytes", [100, 1 << 20])
def test_small_csv_files_become_few_orc_files(spark, scratch, file_bytes):
    schema = T._parse_datatype_string("n int, name string, code string, missing double")
    for state in ("al", "ca"):
        os.makedirs(f"{scratch}/csv/{state}")
    want = []
    for i in range(30):
        state, name = ("al", "ca", "ca")[i % 3], ODD_NAMES[i % len(ODD_NAMES)]
        text = "" if name is None else '"' + name.replace('"', '""') + '"'
        header, row = ("name,n", f"{text},{i}") if i % 2 else ("n,code,name", f"{i},0{i},{text}")
        with open(f"{scratch}/csv/{state}/{i}.csv", "w", newline="") as out:
            out.write(f"{header}\n{row}\n")
        want.append((i, name, None if i % 2 else f"0{i}", None))
    for _ in range(2):  # converting again replaces the files
        found = convert_folders(spark, f"{scratch}/csv", f"{scratch}/orc", schema, file_bytes)
        rows_equal(found.collect(), want)
    files = {state: len([f for f in os.listdir(f"{scratch}/orc/folder={state}") if f.endswith(".orc")]) for state in ("al", "ca")}
    assert files == {"al": 1, "ca": 1} if file_bytes > 100 else 1 <= files["al"] <= files["ca"] <= 4
