"""Reports from wide records, on a few hand-made ones. All places and counts are made up for the tests."""

from __future__ import annotations

import math

import pytest

from censuskit.plans import geography

LOCATED = "STUSAB string, LOGRECNO string, SUMLEV string, CD string, P0010001 long, INTPTLAT string, INTPTLON string"


def test_districts_are_compared_with_an_equal_share(spark):
    rows = [("AL", "1", "750", "01", 30), ("AL", "2", "750", "01", None), ("AL", "3", "750", "02", 10), ("AL", "4", "750", None, 99),
            ("AL", "5", "500", "01", 99), ("AK", "1", "750", "00", 7), ("VT", "1", "750", "00", 0)]
    wide = spark.createDataFrame([(*r, None, None) for r in rows], LOCATED)
    got = {(r.state_abbr, r.district): tuple(r)[3:] for r in geography.district_block_balance({2010: wide}).collect()}
    assert got == {("AL", 1): (2, 30, 20.0, 50.0), ("AL", 2): (1, 10, 20.0, -50.0), ("AK", 0): (1, 7, 7.0, 0.0), ("VT", 0): (1, 0, 0.0, None)}


def test_centres_weigh_blocks_by_population(spark):
    rows = [("AL", 1, "+30.0", "-90.0"), ("AL", 3, " 60 ", "-80."), ("AL", 0, "1", "1"), ("AL", 5, None, "1"), ("AL", 5, "n/a", "1"), ("AL", 5, "NaN", "1"), ("AK", 4, "+60.0", "-150")]
    wide = spark.createDataFrame([(s, "1", "750", None, w, lat, lon) for s, w, lat, lon in rows], LOCATED)
    got = {r.state_abbr: r for r in geography.population_center({2010: wide}).collect()}
    near, far = math.cos(math.radians(30)), 3 * math.cos(math.radians(60))
    assert set(got) == {"AL", "AK", "US"} and (got["AL"].population, got["US"].population) == (4, 8)
    assert got["AL"].latitude == pytest.approx(52.5) and got["AL"].longitude == pytest.approx((-90 * near - 80 * far) / (near + far))
    assert got["US"].latitude == pytest.approx((30 + 180 + 240) / 8) and got["AK"].longitude == pytest.approx(-150)


def test_a_majority_is_more_than_half(spark):
    cells = list(geography.VOTING_AGE_CELLS.values())
    counts = [(100, 51, 49), (100, 50, 50), (100, None, 60), (None, 5, 1), (0, 0, 0)]
    rows = [("AL", f"000000{i}", "500", "01", total, a, b, *[None] * 6) for i, (total, a, b) in enumerate(counts)]
    schema = "STUSAB string, LOGRECNO string, SUMLEV string, CD116 string, P0040001 long, " + ", ".join(f"{c} long" for c in cells)
    got = {r.logrecno: r.majority_group for r in geography.voting_age_majorities({2020: spark.createDataFrame(rows, schema)}).collect()}
    assert got == {0: "hispanic", 1: None, 2: "white", 3: None, 4: None}


def test_segregation_compares_the_blocks_of_a_district(spark):
    cells = list(geography.RACE_CELLS.values())
    # District 1: white and black people in separate blocks. District 2: evenly mixed. District 3: one race only.
    people = [("01", 10, None), ("01", 0, 30), ("01", None, None), ("02", 5, 10), ("02", 1, 2), ("03", 4, 0), (None, 1, 1)]
    rows = [("AL", "1", "750", cd, white, black, *[None] * 5) for cd, white, black in people]
    wide = spark.createDataFrame(rows, "STUSAB string, LOGRECNO string, SUMLEV string, CD string, " + ", ".join(f"{c} long" for c in cells))
    got = {r.district: (r.blocks, r.white, r.black, r.asian) for r in geography.district_segregation({2010: wide}).collect()}
    assert got == {1: (3, 1.0, 1.0, None), 2: (2, pytest.approx(0), pytest.approx(0), None), 3: (1, None, None, None)}


def test_areas_are_followed_by_code(spark):
    schema = "STUSAB string, SUMLEV string, COUNTY string, PLACE string, NAME string, {} string"
    old = [("SD", "050", "113", None, "Shannon County", None), ("SD", "160", "113", "00100", "Aberdeen city", None), ("SD", "050", " ", None, "Nowhere", None), ("SD", "160", "1", "7", "x" * 90, None)]
    new = [("SD", "050", "113", None, "Oglala Lakota County", None), ("SD", "160", "113", "00100", "Aberdeen city", None), ("SD", "160", None, "00200", None, None), ("SD", "160", "1", "7", "x" * 95, None)]
    wides = {2000: spark.createDataFrame(old, schema.format("CD106")), 2020: spark.createDataFrame(new, schema.format("CD116"))}
    got = {(r.summary_level, r.code): tuple(r)[3:] for r in geography.renamed_areas(wides).collect()}
    assert got == {
        (50, "113"): (["Shannon County"], ["Oglala Lakota County"], True), (160, "00100"): (["Aberdeen city"], ["Aberdeen city"], False),
        (160, "00200"): (None, None, False), (160, "7"): (["x" * 90], ["x" * 90], False),
    }


def test_account_of_a_wide_table(spark):
    table = spark.createDataFrame([("AL", 1, 2), ("AL", None, 4), ("AK", None, None)], "STUSAB string, a long, b long")
    rows = sorted(tuple(r) for r in geography.wide_table_account(table, 2010, ["a", "b"]).collect())
    assert rows == [(2010, "AK", 1, 0, None), (2010, "AL", 2, 3, 7)]
