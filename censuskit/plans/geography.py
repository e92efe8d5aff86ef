"""Reports straight from the wide records: district balance and segregation, centres of population, voting-age majorities, renamed areas.

Each takes ``{vintage: wide table}`` and reads only the levels and fields it needs; all vintages share one aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from censuskit.functions.codes import blank_to_null, level_number, normalize_code, record_number
from censuskit.functions.races import RACE_COLUMNS, RACE_LABELS
from censuskit.plans.panel import DISTRICT_FIELD, MEASURE_CELLS

BLOCK, DISTRICT, COUNTY, PLACE = 750, 500, 50, 160
#: The older layouts cut names after this many characters.
NAME_LENGTH = 90
# Cells of table P4, population aged 18 and over: Hispanic, then the races of those who are not.
VOTING_AGE_TOTAL = "P0040001"
VOTING_AGE_CELLS = {
    "hispanic": "P0040002",
    "white": "P0040005",
    "black": "P0040006",
    "american_indian": "P0040007",
    "asian": "P0040008",
    "native_hawaiian": "P0040009",
    "other_race": "P0040010",
    "two_or_more_races": "P0040011",
}
RACE_CELLS = {label: MEASURE_CELLS[column] for label, column in zip(RACE_LABELS, RACE_COLUMNS)}
LOCATION_FIELDS = ("INTPTLAT", "INTPTLON")
# Every raw field that this module reads beyond those of the clean panel.
EXTRA_FIELDS = (*LOCATION_FIELDS, VOTING_AGE_TOTAL, *VOTING_AGE_CELLS.values(), "PLACE")


def _at_level(wides: Mapping[int, DataFrame], level: int | list[int], columns: Mapping[str, Column | str]) -> DataFrame:
    """Records of one or more summary levels of all vintages, with ``vintage``, ``state_abbr``, ``district`` and ``columns``."""
    frames = [
        wide.where(level_number(F.col("SUMLEV")).isin(level)).select(
            F.lit(vintage).cast("int").alias("vintage"),
            F.col("STUSAB").alias("state_abbr"),
            normalize_code(F.col(DISTRICT_FIELD[vintage])).alias("district"),
            *[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()],
        )
        for vintage, wide in sorted(wides.items())
    ]
    return reduce(DataFrame.unionByName, frames)


def district_block_balance(wides: Mapping[int, DataFrame]) -> DataFrame:
    """Population of each congressional district from its blocks, and its distance from an equal share of the state.

    Blocks without a numeric district are left out. ``deviation`` is in percent of the equal share, null if nobody
    lives in the state's districts.
    """
    blocks = _at_level(wides, BLOCK, {"population": "P0010001"}).where("district is not null")
    districts = blocks.groupBy("vintage", "state_abbr", "district").agg(
        F.count(F.lit(1)).alias("blocks"), F.coalesce(F.sum("population"), F.lit(0)).alias("population")
    )
    share = F.avg("population").over(Window.partitionBy("vintage", "state_abbr"))  # over districts, a few per state
    return districts.withColumn("equal_share", share).withColumn(
        "deviation", F.when(F.col("equal_share") != 0, (F.col("population") - F.col("equal_share")) / F.col("equal_share") * 100)
    )


def _degrees(field: str) -> Column:
    """Signed decimal degrees as a double; null if blank or not a number."""
    text = F.trim(F.col(field))
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), text.try_cast("double"))


def population_center(wides: Mapping[int, DataFrame]) -> DataFrame:
    """Centre of population of every state and of the nation (``US``) in each vintage, weighted by block population.

    Longitudes are weighted by the cosine of the latitude as well, since meridians draw together towards the poles.
    """
    lat, lon = (_degrees(f) for f in LOCATION_FIELDS)
    blocks = _at_level(wides, BLOCK, {"w": "P0010001", "lat": lat, "lon": lon}).where("w > 0 and lat is not null and lon is not null")
    width = F.col("w") * F.cos(F.radians("lat"))
    sums = {"population": F.col("w"), "_lat": F.col("w") * F.col("lat"), "_lon": width * F.col("lon"), "_width": width}
    states = blocks.groupBy("vintage", "state_abbr").agg(*[F.sum(v).alias(k) for k, v in sums.items()])
    areas = states.withColumn("state_abbr", F.explode(F.array("state_abbr", F.lit("US"))))
    return areas.groupBy("vintage", "state_abbr").agg(
        F.sum("population").alias("population"),
        (F.sum("_lat") / F.sum("population")).alias("latitude"),
        (F.sum("_lon") / F.sum("_width")).alias("longitude"),
    )


def voting_age_majorities(wides: Mapping[int, DataFrame]) -> DataFrame:
    """Voting-age population of each congressional district by origin and race, and the group with more than half of it."""
    cells = {"logrecno": record_number(F.col("LOGRECNO")), "voting_age_population": VOTING_AGE_TOTAL, **VOTING_AGE_CELLS}
    rows = _at_level(wides, DISTRICT, cells)
    largest = F.greatest(*VOTING_AGE_CELLS)
    first = F.coalesce(*[F.when(F.col(g) == largest, F.lit(g)) for g in VOTING_AGE_CELLS])
    return rows.select(
        "vintage", "state_abbr", "logrecno", "district", "voting_age_population", *VOTING_AGE_CELLS,
        F.when(largest * 2 > F.col("voting_age_population"), first).alias("majority_group"),
    )


def district_segregation(wides: Mapping[int, DataFrame]) -> DataFrame:
    """How far each race lives apart from all others within a congressional district: the index of dissimilarity over its blocks.

    0 means evenly mixed and 1 wholly apart; the index is null if the district has nobody of the race, or nobody else.
    Missing counts are 0, and blocks without a numeric district are left out.
    """
    cells = {race: F.coalesce(F.col(cell), F.lit(0)) for race, cell in RACE_CELLS.items()}
    key = ["vintage", "state_abbr", "district"]
    blocks = _at_level(wides, BLOCK, cells).where("district is not null").withColumn("everyone", sum(F.col(r) for r in RACE_CELLS))
    district = Window.partitionBy(*key)  # the aggregation below needs the same partitioning, so blocks are shuffled once
    shares = {}
    for race in RACE_CELLS:
        others = F.col("everyone") - F.col(race)
        of_race, of_others = (F.nullif(F.sum(n).over(district), F.lit(0)) for n in (F.col(race), others))
        shares[race] = F.abs(F.col(race) / of_race - others / of_others)
    return blocks.select(*key, *[share.alias(race) for race, share in shares.items()]).groupBy(*key).agg(
        F.count(F.lit(1)).alias("blocks"), *[(F.sum(race) / 2).alias(race) for race in RACE_CELLS])


def renamed_areas(wides: Mapping[int, DataFrame]) -> DataFrame:
    """Counties and places by their census codes, with the names that each had in every vintage; ``renamed`` if those differ.

    Matching areas by name loses the renamed ones. Names are compared as far as the older layouts hold them, exactly.
    """
    level = level_number(F.col("SUMLEV"))
    columns = {
        "summary_level": level,
        "code": blank_to_null(F.when(level == COUNTY, F.col("COUNTY")).otherwise(F.col("PLACE"))),
        "name": blank_to_null(F.substring("NAME", 1, NAME_LENGTH)),
    }
    names = {v: F.sort_array(F.collect_set(F.when(F.col("vintage") == v, F.col("name")))) for v in sorted(wides)}
    areas = _at_level(wides, [COUNTY, PLACE], columns).where("code is not null").groupBy("state_abbr", "summary_level", "code").agg(
        *[n.alias(f"names_{v}") for v, n in names.items()])
    lists = [f"names_{v}" for v in names]
    known = areas.withColumns({n: F.when(F.size(n) > 0, F.col(n)) for n in lists})
    return known.withColumn("renamed", F.size(F.array_distinct(F.array_compact(F.array(*lists)))) > 1)


def wide_table_account(table: DataFrame, vintage: int, cells: list[str]) -> DataFrame:
    """Per state of a wide table: its records, how many count cells are filled and what they add up to."""
    filled = F.array_compact(F.array(*cells))
    total = F.when(F.size("_filled") > 0, F.aggregate("_filled", F.lit(0).cast("long"), lambda a, x: a + x))
    return (
        table.select(F.col("STUSAB").alias("state_abbr"), filled.alias("_filled"))
        .select("state_abbr", F.size("_filled").alias("_n"), total.alias("_sum"))
        .groupBy("state_abbr")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("_n").alias("cells"), F.sum("_sum").alias("cell_sum"))
        .select(F.lit(vintage).cast("int").alias("vintage"), "state_abbr", "records", "cells", "cell_sum")
    )
