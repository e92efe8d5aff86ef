"""Plan checks: filters and column pruning reach the scan, no Python in report plans, one shuffle per wide table."""

from __future__ import annotations

import os

import pytest

from censuskit.plans import ingest, reports
from censuskit.sources.folders import read_text_lines
from censuskit.sources.records import load_layouts
from censuskit.sources.tables import read_count_lines, read_geo_lines, read_layouts, read_panel
from tests.conftest import data_root

PANEL_REPORTS = [
    "region_population", "national_forecast", "state_growth", "county_youth_share", "district_age_growth",
    "district_growth", "district_stagnation", "top_districts_by_year", "majority_shifts", "place_growth",
    "diversity_and_growth", "describe_panel", "unit_linear_forecast", "district_race_shares",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def panel(spark):
    return read_panel(spark, os.path.join(data_root(), "sf0.01"))


def test_level_filter_and_pruning_reach_the_scan(panel):
    plan = reports.region_population(panel)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(summary_level), EqualTo(summary_level,40)]" in plan
    assert "ReadSchema: struct<year:int,summary_level:int,total_population:bigint,region:string>" in plan


@pytest.mark.parametrize("name", PANEL_REPORTS)
def test_panel_reports_run_without_python(panel, name):
    plan = plan_text(getattr(reports, name)(panel))
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_wide_records_need_one_shuffle_and_no_join(spark):
    root = os.path.join(data_root(), "sf0.01")
    layouts = load_layouts(read_layouts(spark, root))
    wide = ingest.ingest_2010_wide(read_geo_lines(spark, root), read_count_lines(spark, root), layouts)
    plan = wide._jdf.queryExecution().sparkPlan().toString()
    # The three files meet in one aggregation, not in joins; the only join is the
    # broadcast semi-join that keeps complete states.
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan and "FullOuter" not in plan
    assert plan.count("BroadcastHashJoin") == plan.count("LeftSemi")
    assert "EvalPython" not in plan


def test_count_cells_are_cast_in_generated_code(spark):
    root = os.path.join(data_root(), "sf0.001")
    layouts = load_layouts(read_layouts(spark, root))
    wide = ingest.ingest_2010_wide(read_geo_lines(spark, root), read_count_lines(spark, root), layouts, ("P0010001", "P0010003"))
    # A function over the array of cells would run outside generated code and copy every line between the steps.
    assert "lambdafunction" not in wide._jdf.queryExecution().sparkPlan().toString()


def test_file_names_of_text_lines_are_cut_without_a_pattern(spark, scratch):
    folder = os.path.join(scratch, "2010", "al")
    os.makedirs(folder)
    with open(os.path.join(folder, "algeo2010.pl"), "w", encoding="utf-8") as file:
        file.write("made-up line\n")
    lines = read_text_lines(spark, scratch)
    # The path is looked at once for every line, and a pattern would be tried at each of its characters.
    assert "regexp" not in plan_text(lines)
    assert [(r.path, r.line) for r in lines.collect()] == [("2010/al/algeo2010.pl", "made-up line")]
