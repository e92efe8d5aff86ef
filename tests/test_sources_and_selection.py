"""Readers, writers, SQL views and row-selection helpers, on small made-up tables."""

from __future__ import annotations

import os

from censuskit.operators.select import drop_missing, duplicate_audit, slice_panel, sort_in_partitions
from censuskit.plans import reports
from censuskit.sources.sinks import catalog_table, convert_format, read_csv, read_orc, sql_view, write_csv, write_table
from censuskit.sources.tables import read_panel
from tests.conftest import data_root


def test_csv_orc_round_trip(spark, scratch):
    df = spark.createDataFrame([("AL", "Alabama", 1), ("AK", None, 2)], "st string, name string, n int")
    write_csv(df.where("st = 'AL'"), f"{scratch}/a")
    write_csv(df.where("st = 'AK'"), f"{scratch}/b")
    both = read_csv(spark, [f"{scratch}/a", f"{scratch}/b"])
    assert sorted(tuple(r) for r in both.collect()) == [("AK", None, "2"), ("AL", "Alabama", "1")]
    convert_format(spark, [f"{scratch}/a", f"{scratch}/b"], f"{scratch}/orc", "csv", "orc")
    assert read_orc(spark, f"{scratch}/orc").count() == 2
    write_table(df, f"{scratch}/parts", "orc", partition_by=["st"])
    assert os.path.isdir(f"{scratch}/parts/st=AL") and os.path.isdir(f"{scratch}/parts/st=AK")


def test_sql_view_answers_like_the_dataframe_report(spark, scratch):
    panel = read_panel(spark, os.path.join(data_root(), "sf0.01"))
    by_sql = sql_view(
        panel,
        "census_panel_view",
        "SELECT year, region, sum(total_population) AS total_population FROM census_panel_view "
        "WHERE summary_level = 40 GROUP BY year, region",
    )
    assert sorted(map(tuple, by_sql.collect()), key=repr) == sorted(
        map(tuple, reports.region_population(panel).collect()), key=repr)
    table = catalog_table(reports.national_population(panel), "national_population_table", f"{scratch}/national")
    assert table.count() == 3


def test_selection_helpers(spark):
    df = spark.createDataFrame(
        [(2000, "AL", "South", "A"), (2010, "AL", None, " "), (2000, "AK", "West", "B"), (2000, "AK", "West", "B")],
        "year int, state_abbr string, region string, name string",
    )
    assert slice_panel(df, years=[2000], states=["AK"]).count() == 2
    assert drop_missing(df, ["region", "name"]).count() == 3
    assert drop_missing(spark.createDataFrame([("x", " ")], "a string, b string"), ["b"]).count() == 0
    assert tuple(duplicate_audit(df).collect()[0]) == (4, 3)
    nulls = spark.createDataFrame([(None, 1), (None, 1), (1, None)], "a int, b int")
    assert tuple(duplicate_audit(nulls).collect()[0]) == (3, 2)
    assert sort_in_partitions(df, ["year"]).count() == 4
