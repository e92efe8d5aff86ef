"""Reports over wide records, on small made-up wide tables, against hand counts and brute force."""

from __future__ import annotations

import random

from censuskit.plans import deliveries

WIDE = (
    "vintage int, file_state string, STUSAB string, SUMLEV string, LOGRECNO string, GEOCOMP string, UR string, "
    "P0010001 long, P0010002 long, P0010003 long, P0010004 long, P0010005 long, P0010006 long, P0010007 long, "
    "P0010008 long, P0010009 long, P0020001 long, P0030001 long, H0010001 long, H0010002 long, H0010003 long"
)


def wide_row(vintage, st, sumlev, rec, total, races=None, adult=None, hisp=None, housing=(None, None, None)):
    races = races if races is not None else [total, 0, 0, 0, 0, 0, 0]
    one = sum(races[:6]) if all(r is not None for r in races[:6]) else None
    return (vintage, st.lower(), st, sumlev, f"{rec:07d}", "00", None, total, one, *races,
            hisp if hisp is not None else total, adult if adult is not None else total, *housing)


def test_counts_reconciliation_and_cells(spark):
    rows_2010 = [
        wide_row(2010, "AL", "040", 1, 100, [60, 30, 1, 2, 0, 3, 4], 70, housing=(10, 7, 3)),
        wide_row(2010, "AL", "050", 2, 60, [40, 10, 1, 2, 0, 3, 4], 40, housing=(5, 4, 1)),
        wide_row(2010, "AL", "750", 3, 0, [0] * 7, 0),
        wide_row(2010, "AL", "750", 4, 7, [7, 0, 0, 0, 0, 0, 0], 9, housing=(3, 1, 1)),
        wide_row(2010, "AK", "160", 1, 5, [5, 0, 0, 0, 0, 0, 0], 4, hisp=6),
        wide_row(2010, "AK", None, 2, None),
    ]
    rows_2000 = [wide_row(2000, "AL", "040", 1, 90), wide_row(2000, "AL", "500", 2, 45)]
    wides = {2000: spark.createDataFrame(rows_2000, WIDE), 2010: spark.createDataFrame(rows_2010, WIDE)}

    stages = {(r.stage, r.vintage): r.rows for r in deliveries.stage_counts(wides).collect()}
    assert stages == {("wide", 2000): 2, ("panel", 2000): 2, ("wide", 2010): 6, ("panel", 2010): 3,
                      ("wide", None): 8, ("panel", None): 5}

    levels = {(r.vintage, r.state_abbr, r.summary_level): (r.records, r.population, r.zero_population)
              for r in deliveries.raw_level_counts(wides).collect()}
    assert levels[(2010, "AL", 750)] == (2, 7, 1)
    assert levels[(2010, "AK", None)] == (1, None, 0)

    recon = {(r.vintage, r.state_abbr): tuple(r)[2:] for r in deliveries.state_total_reconciliation(wides).collect()}
    assert recon[(2010, "AL")] == (100, 60, 7, 40, 93)
    assert recon[(2000, "AL")] == (90, None, None, None, None)
    assert (2010, "AK") not in recon

    broken = sorted((r.vintage, r.state_abbr, r.logrecno, r.rule) for r in deliveries.cell_consistency_check(wides).collect())
    assert broken == [(2010, "AK", 1, "hispanic_total"), (2010, "AL", 4, "adult_le_total"),
                      (2010, "AL", 4, "housing")]


def test_national_reconciliation(spark):
    nation = spark.createDataFrame([wide_row(2000, "US", "010", 1, 150), wide_row(2000, "US", "020", 2, 80)], WIDE)
    states = spark.createDataFrame(
        [wide_row(2000, "AL", "040", 1, 90), wide_row(2000, "AK", "040", 1, 50), wide_row(2000, "AK", "050", 2, 7)],
        WIDE,
    )
    row = deliveries.national_summary_reconciliation(nation, states).collect()[0]
    assert tuple(row) == (150, 140, 2, 10)


def test_block_quantiles_are_within_rank_error(spark):
    rnd = random.Random(7)
    values = [rnd.randint(0, 500) for _ in range(3000)]
    rows = [wide_row(2020, "TX", "750", i + 1, v) for i, v in enumerate(values)]
    rows.append(wide_row(2020, "TX", "750", 9999, None))
    wides = {2020: spark.createDataFrame(rows, WIDE)}
    got = {r.q: r.value for r in deliveries.approx_block_population_quantiles(wides).collect()}
    ordered = sorted(values)
    n = len(ordered)
    for q, v in got.items():
        assert v in values
        lo = sum(1 for x in ordered if x < v)
        hi = sum(1 for x in ordered if x <= v)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_sample_per_level_takes_smallest_keys(spark):
    geo = spark.createDataFrame(
        [(2010, "750", "AL", f"{i:07d}", "00", "U") for i in range(30, 0, -1)]
        + [(2010, "040", "AK", "0000009", "00", None), (2010, None, "AL", "0000031", None, None)],
        "vintage int, SUMLEV string, STUSAB string, LOGRECNO string, GEOCOMP string, UR string",
    )
    rows = deliveries.sample_per_level(geo, n=3).collect()
    blocks = sorted((r.STUSAB, r.LOGRECNO) for r in rows if r.SUMLEV == "750")
    assert blocks == [("AL", 1), ("AL", 2), ("AL", 3)]
    assert len([r for r in rows if r.SUMLEV is None]) == 1 and len(rows) == 5
