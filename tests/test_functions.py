"""Edge cases of the column functions."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from censuskit.functions import (
    decode_metro,
    decode_region,
    growth_rate,
    is_stagnant,
    largest_group,
    normalize_code,
    record_number,
    round_ratio,
    shannon_index,
    smallest_group,
    youth_share,
)
from censuskit.functions.formatting import format_report


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_code(spark):
    got = one_col(spark, ["1.0", "01", "10", "00", "0.0", "", "  ", "ZZ", None, "1.5"], normalize_code)
    assert got == [1, 1, 10, 0, 0, None, None, None, None, None]


def test_record_number(spark):
    assert one_col(spark, ["AL17", "0000017", "AL", None], record_number) == [17, 17, None, None]


def test_decode_region_and_metro(spark):
    assert one_col(spark, ["1", "2", "3", "4", "9", None], decode_region) == [
        "Northeast", "Midwest", "South", "West", "Other", None,
    ]
    assert one_col(spark, ["Y", "N", "9", None], decode_metro) == [
        "Metropolitan", "Non-Metropolitan", "Non-Metropolitan", None,
    ]


def test_exact_rounding_half_up_and_half_even(spark):
    df = spark.createDataFrame([(800, 801), (800, 799), (3, 3), (0, 5), (5, 0), (None, 4)], "a long, b long")
    rows = df.select(
        growth_rate("a", "b", scale=2, mode="half_up").alias("up"),
        growth_rate("a", "b", scale=2, mode="half_even").alias("even"),
        growth_rate("a", "b").alias("raw"),
    ).collect()
    assert [r.up for r in rows] == [0.13, -0.13, 0.0, None, -100.0, None]
    assert [r.even for r in rows] == [0.12, -0.12, 0.0, None, -100.0, None]
    assert rows[3].raw is None and rows[4].raw == -100.0


def test_round_ratio_whole_numbers(spark):
    df = spark.createDataFrame([(5, 2), (7, 2), (-5, 2), (1, 3), (2, 0)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d", 0)).collect()]
    assert got == [2, 4, -2, 0, None]


def test_stagnation_flag(spark):
    assert one_col(spark, [1.99, 2.0, -2.0, None, -1.5], is_stagnant, "double") == [True, False, False, False, True]


def test_youth_share_zero_total(spark):
    df = spark.createDataFrame([(100, 75), (0, 0), (None, 3)], "t long, a long")
    assert [r[0] for r in df.select(youth_share("t", "a")).collect()] == [25.0, None, None]


RACES = "w long, b long, ai long, a long, nh long, o long, t long"


def test_largest_and_smallest_group_ties_and_nulls(spark):
    df = spark.createDataFrame([(5, 5, 1, 0, 0, 2, 3), (None,) * 7, (1, None, 7, 7, 0, 0, 2)], RACES)
    cols = df.columns
    labels = ["white", "black", "american_indian", "asian", "native_hawaiian", "other_race", "two_or_more_races"]
    top, top_label = largest_group(cols, labels)
    low, low_label = smallest_group(cols, labels)
    rows = df.select(top, top_label, low, low_label).collect()
    assert tuple(rows[0]) == (5, "white", 0, "asian")
    assert tuple(rows[1]) == (None, None, None, None)
    assert tuple(rows[2]) == (7, "american_indian", 0, "native_hawaiian")


def test_shannon_index(spark):
    df = spark.createDataFrame(
        [(70, 10, 10, 10, 10, 10, 10, 10), (5, 5, 0, 0, 0, 0, 0, 0), (9, 1, 1, 1, 1, 1, 1, 1), (0, 0, 0, 0, 0, 0, 0, 0),
         (7, 1, 1, 1, 1, 1, 1, None)],
        "total long, " + RACES,
    )
    cols = df.columns[1:]
    got = [r[0] for r in df.select(shannon_index("total", cols)).collect()]
    assert round(got[0], 2) == 1.95 and math.isclose(got[0], math.log(7))
    assert got[1] == 0.0 and math.copysign(1.0, got[1]) == 1.0
    assert got[2] is None and got[3] is None and got[4] is None


def test_format_report(spark):
    df = spark.createDataFrame([(64392776, 71403822.7, 0.03505, -1234.5, None)], "a long, b double, c double, d double, e double")
    row = format_report(df, {"a": 0, "b": 0, "c": 4, "d": 0, "e": 0}).collect()[0]
    assert tuple(row) == ("64,392,776", "71,403,823", "0.0350", "-1,234", None)


def test_layout_repair_fills_missing_slices():
    from censuskit.sources.records import Field, repair_slices

    fields = [Field(1, "A", 1, 6), Field(2, "B", None, 2), Field(3, "C", 9, None), Field(4, "D", 12, 3)]
    assert [(f.start, f.width) for f in repair_slices(fields)] == [(1, 6), (7, 2), (9, 3), (12, 3)]
    piped = [Field(1, "A"), Field(2, "B")]
    assert repair_slices(piped) == piped
