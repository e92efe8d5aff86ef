"""Panel reports on a few rows written out by hand, with the results worked out on paper."""

from __future__ import annotations

import pytest

from censuskit.functions.races import RACE_COLUMNS
from censuskit.plans import reports
from tests.panels import panel, unit

YEARS = (2000, 2010, 2020)


def races(*counts):
    return dict(zip(RACE_COLUMNS, counts))


def series(st, level, name, totals, number, **kw):
    """One row per census year with the given totals; ``...`` leaves a year out."""
    return [unit(f"{y}-{st}-{number}", y, st, level, name, t, **kw) for y, t in zip(YEARS, totals) if t is not ...]


def values(df, *columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


def test_national_forecast_of_the_published_totals(spark):
    rows = series("US", 40, "all states", (285_230_516, 312_471_327, 334_735_155), 1)
    rows += [unit("2010-AL-9", 2010, "AL", 50, "a county", 10**9), unit("2020-AL-2", 2020, "AL", 40, "uncounted", None)]
    got = [tuple(r) for r in reports.national_forecast(panel(spark, rows)).collect()]
    assert got == [
        (2000, 285_230_516, None, None),
        (2010, 312_471_327, 285_230_516, 9.55),
        (2020, 334_735_155, 312_471_327, 7.13),
        (2030, 360_316_972, 334_735_155, 7.64),
    ]
    assert values(reports.national_population(panel(spark, rows)), "total_population") == [(285_230_516,), (312_471_327,), (334_735_155,)]


def test_region_growth_forecast_of_the_published_midwest(spark):
    rows = series("XX", 40, "states", (64_392_776, 66_927_001, 68_985_454), 1, region="Midwest")
    rows += series("YY", 40, "new state", (0, 5, 6), 2, region="West") + series("ZZ", 40, "nowhere", (1, 2, 3), 3)
    got = {r.region: r for r in reports.region_growth_forecast(panel(spark, rows)).collect()}
    assert set(got) == {"Midwest", "West"}
    assert round(got["Midwest"].avg_growth_rate, 4) == 0.0351
    assert round(got["Midwest"].prediction_2030, 1) == 71_403_822.7
    assert (got["West"].population_2020, got["West"].avg_growth_rate, got["West"].prediction_2030) == (6, None, None)


def test_region_and_state_totals(spark):
    rows = [
        unit("2000-AL-1", 2000, "AL", 40, "Alabama", 10, region="South", **races(1, 2, 3, 4, 0, 0, 0)),
        unit("2000-TX-1", 2000, "TX", 40, "Texas", None, region="South", **races(5, None, 0, 0, 0, 0, 1)),
        unit("2010-TX-1", 2010, "TX", 40, "Texas", 7, region="South", **races(7, None, 0, 0, 0, 0, 0)),
        unit("2000-ZZ-1", 2000, "ZZ", 40, "Unknown", 4),
        unit("2000-TX-2", 2000, "TX", 500, "District 1", 99, region="South"),
    ]
    df = panel(spark, rows)
    assert values(reports.region_population(df), "region", "year", "total_population") == [(None, 2000, 4), ("South", 2000, 10), ("South", 2010, 7)]
    totals = {(r.region, r.year): tuple(r[c] for c in RACE_COLUMNS) for r in reports.region_race_totals(df).collect()}
    assert totals == {("South", 2000): (6, 2, 3, 4, 0, 0, 1), ("South", 2010): (7, None, 0, 0, 0, 0, 0), (None, 2000): (None,) * 7}
    assert sorted(values(reports.state_race_trends(df), "state_abbr", "year", "white_population", "black_population")) == [
        ("TX", 2000, 5, None), ("TX", 2010, 7, None)]
    assert sorted(values(reports.state_population(df), "state", "year", "total_population"), key=str) == [
        ("Alabama", 2000, 10), ("Texas", 2000, None), ("Texas", 2010, 7), ("Unknown", 2000, 4)]


def test_national_race_forecast_rounds_half_to_even_and_needs_two_years(spark):
    rows = [
        unit("2000-AL-1", 2000, "AL", 40, "Alabama", 10, **races(10, 1, None, 0, 0, 0, 0)),
        unit("2020-AL-1", 2020, "AL", 40, "Alabama", 10, **races(20, 2, 5, 0, 0, 0, 0)),
    ]
    forecast = {r.year: r for r in reports.national_race_forecast(panel(spark, rows)).collect()}[2030]
    # white: 25; black: 2.5, which rounds to 2; American Indian: one year only
    assert tuple(forecast[c] for c in RACE_COLUMNS[:4]) == (25, 2, None, 0)


@pytest.fixture(scope="module")
def districts(spark):
    rows = series("AL", 500, "District 1", (10_000, 10_199, 10_199), 1, district=1)
    rows += series("AL", 500, "District 2", (10_000, 10_200, 10_200), 2, district=2)
    rows += series("AL", 500, "District 3", (10_000, 9_800, 9_800), 3, district=3)
    rows += series("AL", 500, "District 4", (10_000, None, 9_999), 4, district=4)
    rows += series("AL", 500, "District 5", (10_000, ..., 10_000), 5, district=5)
    rows += series("AL", 500, "District 6", (1, 1, 1), 6, district=6) + [unit("2020-AL-7", 2020, "AL", 500, "District 6", 1, district=6)]
    return panel(spark, rows).persist()


def test_stagnation_is_strictly_below_the_threshold(districts):
    got = {r.distinct_id: r for r in reports.district_stagnation(districts).collect()}
    flags = {k: (r.pop_stgn_00_10, r.pop_stgn_10_20, r.pop_stgn_overall) for k, r in got.items()}
    assert flags == {
        "AL-District 1": (True, True, True),
        "AL-District 2": (False, True, False),
        "AL-District 3": (False, True, False),
        "AL-District 4": (False, False, True),
    }
    assert got["AL-District 1"].pop_chg_00_10 == pytest.approx(1.99)
    assert got["AL-District 4"].pop_chg_00_10 is None
    assert sorted(tuple(r) for r in reports.stagnation_share(districts).collect()) == [
        ("2000-2010", 4, 1, 25.0), ("2000-2020", 4, 2, 50.0), ("2010-2020", 4, 3, 75.0)]


def test_district_growth_keeps_districts_present_in_2000(districts):
    got = {r.district: r for r in reports.district_growth(districts).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert (got[5].total_population_2010, got[5].total_population_2020, got[5].growth_rate_2000_2010) == (None, 10_000, None)
    assert got[3].growth_rate_2000_2010 == pytest.approx(-2.0) and got[3].growth_rate_2010_2020 == 0.0


def test_top_districts_overall_needs_three_rows_and_breaks_ties_by_district(districts):
    got = values(reports.top_districts_overall(districts, k=3), "district", "average_population", "n")
    assert [g[0] for g in got] == [2, 1, 4]
    assert got[2][1:] == (9_999.5, 3)


def test_district_age_growth_rounds_half_away_from_zero(spark):
    rows = [unit(f"{y}-AL-1", y, "AL", 500, "District 1", adults + youth, district=1, total_adult_pop=adults)
            for y, adults, youth in ((2000, 800, 0), (2010, 801, 10), (2020, 799, 5))]
    got = reports.district_age_growth(panel(spark, rows)).collect()[0]
    assert (got.adult_growth_2000_2010, got.adult_growth_2000_2020) == (0.13, -0.13)
    assert (got.youth_growth_2000_2010, got.youth_growth_2010_2020) == (None, -50.0)


def test_race_extremes_counts_and_shifts(spark):
    def row(year, number, district, total, *counts):
        return unit(f"{year}-AL-{number}", year, "AL", 500, f"District {district}", total, district=district, **races(*counts))

    df = panel(spark, [
        row(2000, 1, 1, 10, 6, 4, 0, 0, 0, 0, 0), row(2020, 1, 1, 10, 4, 6, 1, 1, 1, 1, 1),
        row(2000, 2, 2, 10, 5, 5, 1, 1, 1, 1, 1), row(2020, 2, 2, 10, 6, 5, 2, 2, 2, 2, 1),  # a tie counts as white, so no shift
        row(2000, 3, 3, 10, *[None] * 7), row(2020, 3, 3, 10, 0, 9, 1, 1, 1, 1, 1),
        row(2000, 4, 4, 10, 9, 1, 1, 1, 1, 1, 1), row(2020, 4, 4, 20, 1, 1, 1, 9, 1, 1, 1), row(2020, 5, 4, 30, 1, 1, 1, 1, 1, 1, 9),
    ])
    shifts = values(reports.majority_shifts(df), "unique_key_2000", "unique_key_2020", "majority_race_2000", "majority_race_2020")
    assert shifts == [
        ("2000-AL-4", "2020-AL-5", "white", "two_or_more_races"),
        ("2000-AL-4", "2020-AL-4", "white", "asian"),
        ("2000-AL-1", "2020-AL-1", "white", "black"),
    ]
    extremes = {r.unique_key: (r.majority_count, r.majority_race, r.minority_count, r.minority_race) for r in reports.district_race_extremes(df).collect()}
    assert extremes["2000-AL-1"] == (6, "white", 0, "american_indian")
    assert extremes["2000-AL-3"] == (None, None, None, None)
    majority = {(r.year, r.majority_race): r.n for r in reports.majority_counts(df).collect()}
    assert majority == {(2000, "white"): 3, (2000, None): 1, (2020, "white"): 1, (2020, "black"): 2, (2020, "asian"): 1, (2020, "two_or_more_races"): 1}
    minority = {(r.year, r.minority_race): r.n for r in reports.minority_counts(df).collect()}
    assert minority == {(2000, "american_indian"): 2, (2000, "black"): 1, (2000, None): 1,
                        (2020, "american_indian"): 1, (2020, "two_or_more_races"): 1, (2020, "white"): 3}


def test_place_growth_and_its_summaries(spark):
    rows = series("AL", 160, "Grown", (100, 120, 150), 1, metro_status="Metropolitan")
    rows += series("AL", 160, "From nothing", (0, ..., 5), 2)
    rows += series("AL", 160, "New", (..., 5, 5), 3) + series("TX", 160, "Grown", (1, ..., ...), 4)
    rows += series("AL", 160, "Twice", (1, 1, 1), 5) + [unit("2020-AL-6", 2020, "AL", 160, "Twice", 2)]
    df = panel(spark, rows)
    got = sorted(values(reports.place_growth(df), "unique_key", "total_population_2000", "total_population_2020", "growth_rate"))
    assert got == [("2000-AL-1", 100, 150, 50.0), ("2000-AL-2", 0, 5, None), ("2010-AL-1", 100, 150, 50.0),
                   ("2020-AL-1", 100, 150, 50.0), ("2020-AL-2", 0, 5, None)]
    assert {r.metro_status: r.n for r in reports.metro_status_profile(df).collect()} == {"Metropolitan": 3, None: 2}
    summary = {r.measure: r for r in reports.metro_growth_summary(df).collect()}
    people = summary["total_population"]  # 0, 5, 100, 120, 150
    assert (people["count"], people["mean"], people["min"], people["p25"], people["p50"], people["p75"], people["max"]) == (5, 75.0, 0, 5, 100, 120, 150)
    assert (summary["growth_rate"]["count"], summary["growth_rate"]["stddev"]) == (3, 0.0)


def test_diversity_index_and_growth(spark):
    def rows(level, name, number, totals, counts, **kw):
        return [unit(f"{y}-AL-{number}", y, "AL", level, name, t, **races(*c), **kw) for y, t, c in zip(YEARS, totals, counts)]

    equal, single = [1] * 7, [7, 0, 0, 0, 0, 0, 0]
    data = rows(40, "Alabama", 1, (7, 7, 200), (equal, single, equal))  # the races of 2020 do not add up
    data += rows(500, "District 1", 2, (200, 201, 199), ([100, 100, 0, 0, 0, 0, 0], [201, 0, 0, 0, 0, 0, 0], [199, 0, 0, 0, 0, 0, None]))
    data += rows(500, "District 2", 3, (7, 7, 7), (equal,) * 3) + [unit("2020-AL-9", 2020, "AL", 50, "District 2", 1)]
    data += [unit("2000-AL-8", 2000, "AL", 40, "Alabama", 9, **races(9, 0, 0, 0, 0, 0, 0))]  # a later record of the same year
    unnumbered = unit("2000-TX-1", 2000, "TX", 40, "Texas", 7, **races(*equal)) | {"logrecno": None}
    df = panel(spark, [*data, unnumbered])
    assert [tuple(r) for r in reports.diversity_and_growth(df).collect()] == [
        ("AL", 40, "Alabama", 1.95, 0.0, None, 0.0, 27.57),
        ("AL", 500, "District 1", 0.69, 0.0, None, 0.01, -0.01),
        ("TX", 40, "Texas", 1.95, None, None, None, None),
    ]
    off = {r.unique_key: (r.races_sum, r.difference) for r in reports.race_sum_check(df).collect()}
    assert off == {"2020-AL-1": (7, 193), "2020-AL-2": (None, None), "2020-AL-9": (None, None)}


def test_line_through_each_unit(spark):
    df = panel(spark, series("AL", 50, "Autauga", (10, 20, 30), 1) + series("AL", 50, "Baldwin", (10, None, 20), 2))
    got = {r.name: (r.points, r.forecast) for r in reports.unit_linear_forecast(df).collect()}
    assert got == {"Autauga": (3, 40), "Baldwin": (2, 25)}
