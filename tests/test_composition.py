"""Composition and metropolitan reports on hand-made panel rows."""

from __future__ import annotations

import pytest

from censuskit.plans import reports
from censuskit.sources.tables import PANEL_SCHEMA, conform_panel


def panel(spark, rows):
    names = PANEL_SCHEMA.fieldNames()
    return conform_panel(spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], PANEL_SCHEMA))


def district(state, year, total, white, asian, **more):
    races = dict.fromkeys(("black_population", "american_indian_population", "native_hawaiian_population", "other_race_population", "two_or_more_races_population"), 0)
    return {"year": year, "state_abbr": state, "district": 1, "summary_level": 500, "total_population": total, "white_population": white, "asian_population": asian, **races, **more}


def test_composition_shift_and_growth_classes(spark):
    rows = [district("AL", 2000, 100, 60, 10), district("AL", 2020, 200, 100, 40), district("CA", 2000, 10_000, 1, 1), district("CA", 2020, 10_199, 1, 1),
            district("NY", 2000, 100, 50, 50), district("NY", 2020, 98, 49, None), district("TX", 2000, 5, 1, 1), district("TX", 2020, 5, 1, 1), district("TX", 2020, 5, 1, 1)]
    found = reports.district_composition_shift(panel(spark, rows)).collect()
    assert [r.state_abbr for r in found] == ["AL", "CA", "NY"]
    assert found[0].composition_shift == pytest.approx(20) and found[0].white_change == pytest.approx(-10) and found[2].composition_shift is None
    classes = {r.growth_class: r for r in reports.composition_by_growth(panel(spark, rows)).collect()}
    assert {k: r.districts for k, r in classes.items()} == {"growth": 1, "stagnation": 1, "decline": 1}
    assert classes["decline"].asian_change is None and classes["growth"].mean_shift == pytest.approx(20)


def test_metropolitan_shares_and_reconciliation(spark):
    place = lambda status, n: {"year": 2010, "summary_level": 160, "state_abbr": "AL", "metro_status": status, "total_population": n}
    both = panel(spark, [place("Metropolitan", 60), place("Metropolitan", None), place(None, 40), place("Non-Metropolitan", None)])
    found = {r.metro_status: (r.places, r.population, r.share) for r in reports.urban_rural_distribution(both).collect()}
    assert found == {"Metropolitan": (2, 60, 60.0), None: (1, 40, 40.0), "Non-Metropolitan": (1, None, None)}
    row = reports.panel_reconciliation(both, panel(spark, [place(None, 7)])).first()
    assert (row.raw_rows, row.stored_rows, row.row_gap, row.population_gap) == (4, 1, 3, 93)
    alone = reports.panel_reconciliation(both, both.limit(0)).first()
    assert (alone.stored_rows, alone.stored_population, alone.population_gap) == (0, None, None)
