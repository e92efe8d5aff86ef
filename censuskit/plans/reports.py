"""Analytical reports over the clean panel.

Each function takes the panel (see ``censuskit.sources.tables.PANEL_SCHEMA``)
and returns a lazy DataFrame. Levels overlap (a person is counted in a state,
a county, a place and a district), so every report fixes one summary level
before it sums: 40 state, 50 county, 160 place, 500 congressional district.
Units are followed across years by ``(state_abbr, name)`` or, for districts,
by ``(state_abbr, district)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from censuskit.functions.formatting import format_report
from censuskit.functions.races import (
    COUNT_COLUMNS,
    RACE_COLUMNS,
    RACE_LABELS,
    largest_group,
    races_sum,
    shannon_index,
    smallest_group,
)
from censuskit.functions.ratios import (
    HALF_EVEN,
    HALF_UP,
    growth_rate,
    is_stagnant,
    round_ratio,
    unit_label,
    youth_count,
    youth_share,
)
from censuskit.operators.compare import (
    at_levels,
    complete_units,
    previous_in_unit,
    rank_within,
    top_k,
    year_values,
)
from censuskit.operators.profile import (
    category_profile as _category_profile,
    describe_columns,
    describe_numeric,
    equal_width_histogram,
    percentiles,
)
from censuskit.operators.trend import line_sums, line_value_at_zero, linear_forecast
from censuskit.sources.tables import PANEL_COLUMNS

STATE, COUNTY, PLACE, DISTRICT = 40, 50, 160, 500
NAMED_REGIONS = ("Northeast", "Midwest", "South", "West")
SPANS = ((2000, 2010), (2010, 2020), (2000, 2020))


def _sum(c: str) -> Column:
    return F.sum(F.col(c)).alias(c)


# --------------------------------------------------------------------------- totals


def region_population(panel: DataFrame) -> DataFrame:
    """Total population per region and year from state rows (Puerto Rico is region Other)."""
    return (
        at_levels(panel, [STATE])
        .groupBy("year", "region")
        .agg(_sum("total_population"))
        .select("year", "region", "total_population")
        .orderBy(F.col("region").asc_nulls_first(), "year")
    )


def national_population(panel: DataFrame) -> DataFrame:
    """National total per year from state rows; DC and Puerto Rico included."""
    return at_levels(panel, [STATE]).groupBy("year").agg(_sum("total_population")).orderBy("year")


def region_race_totals(panel: DataFrame) -> DataFrame:
    """Total and per-race population per region and year, from state rows."""
    cols = ["total_population", *RACE_COLUMNS]
    return (
        at_levels(panel, [STATE])
        .groupBy("year", "region")
        .agg(*[_sum(c) for c in cols])
        .select("year", "region", *cols)
    )


def write_region_extracts(totals: DataFrame, out_dir: str, regions: Sequence[str] = NAMED_REGIONS) -> None:
    """Writes one CSV extract per named region (``region=<name>/`` folders) under ``out_dir``."""
    (
        totals.where(F.col("region").isin(list(regions)))
        .repartition("region")
        .write.mode("overwrite")
        .partitionBy("region")
        .option("header", True)
        .csv(out_dir)
    )


def state_race_trends(panel: DataFrame, states: Sequence[str] = ("CA", "NY", "TX")) -> DataFrame:
    """Per-race population of the chosen states in each year, from state rows."""
    return (
        at_levels(panel, [STATE])
        .where(F.col("state_abbr").isin(list(states)))
        .groupBy("state_abbr", "year")
        .agg(*[_sum(c) for c in RACE_COLUMNS])
    )


def national_race_forecast(panel: DataFrame, target: int = 2030) -> DataFrame:
    """National sum of each race per year, plus a least-squares row for ``target``.

    Each race's line runs through the years whose sum is non-null and is rounded
    half to even; it is null with fewer than two such years.
    """
    yearly = at_levels(panel, [STATE]).groupBy("year").agg(*[_sum(c) for c in RACE_COLUMNS])
    x = F.col("year").cast("long") - F.lit(target)
    sums = yearly.agg(*[s for c in RACE_COLUMNS for s in line_sums(x, F.col(c), prefix=f"{c}__")])
    forecast = sums.select(
        F.lit(target).cast("int").alias("year"),
        *[line_value_at_zero(prefix=f"{c}__").alias(c) for c in RACE_COLUMNS],
    )
    return yearly.unionByName(forecast)


def national_forecast(panel: DataFrame, target: int = 2030) -> DataFrame:
    """National totals, a least-squares row for ``target`` and percent growth from the previous row.

    ``percent_growth`` is rounded half to even to 2 decimals from the integers;
    null on the first row or after a zero. The window runs over the few
    aggregated rows only.
    """
    yearly = national_population(panel)
    x = F.col("year").cast("long") - F.lit(target)
    forecast = yearly.agg(*line_sums(x, F.col("total_population"))).select(
        F.lit(target).cast("int").alias("year"), line_value_at_zero().alias("total_population")
    )
    series = yearly.unionByName(forecast)
    w = Window.orderBy("year")
    return (
        series.withColumn("prev_population", F.lag("total_population").over(w))
        .withColumn(
            "percent_growth",
            round_ratio((F.col("total_population") - F.col("prev_population")) * 100, F.col("prev_population"), 2),
        )
        .select("year", "total_population", "prev_population", "percent_growth")
        .orderBy("year")
    )


def state_population(panel: DataFrame) -> DataFrame:
    """One row per state row: its name, population and year."""
    return at_levels(panel, [STATE]).select(F.col("name").alias("state"), "total_population", "year")


def state_growth(panel: DataFrame, spans: Sequence[tuple[int, int]] = SPANS) -> DataFrame:
    """Percent growth of each state (by name) over each span, half-even to 2 decimals.

    Only states with a 2000 row count. A name with two rows in a year has no value
    that year; a span is left out when either value is missing, null or 0.
    """
    years = sorted({y for s in spans for y in s})
    wide = year_values(at_levels(panel, [STATE]), ["name"], {"p": "total_population"}, years)
    rows = F.array(
        *[
            F.struct(
                F.lit(a).alias("from_year"),
                F.lit(b).alias("to_year"),
                F.when((F.col(f"_rows_{a}") == 1) & (F.col(f"_rows_{b}") == 1), F.col(f"p_{a}")).alias("p_from"),
                F.when((F.col(f"_rows_{a}") == 1) & (F.col(f"_rows_{b}") == 1), F.col(f"p_{b}")).alias("p_to"),
            )
            for a, b in spans
        ]
    )
    return (
        wide.where(F.col("_rows_2000") > 0)
        .select(F.col("name").alias("state"), F.inline(rows))
        .where((F.col("p_from") != 0) & (F.col("p_to") != 0))
        .select(
            "state",
            F.col("from_year").cast("int"),
            F.col("to_year").cast("int"),
            round_ratio((F.col("p_to") - F.col("p_from")) * 100, F.col("p_from"), 2, HALF_EVEN).alias("growth_rate"),
        )
    )


# --------------------------------------------------------------------------- age


def county_youth_share(panel: DataFrame) -> DataFrame:
    """Under-18 share of each county row and its change since the county's previous row.

    A county is ``(state_abbr, name)``; rows are ordered by year, then record number.
    """
    counties = at_levels(panel, [COUNTY]).withColumn(
        "youth_percentage", youth_share("total_population", "total_adult_pop")
    )
    with_prev = previous_in_unit(counties, ["state_abbr", "name"], ["year", "logrecno"], {"_prev": "youth_percentage"})
    return with_prev.select(
        "year",
        "state_abbr",
        "name",
        "total_population",
        "total_adult_pop",
        "youth_percentage",
        (F.col("youth_percentage") - F.col("_prev")).alias("change_in_percentage"),
    )


def district_age_panel(panel: DataFrame) -> DataFrame:
    """Adult and under-18 counts of districts (by name) present once in each census year."""
    districts = complete_units(at_levels(panel, [DISTRICT]), ["state_abbr", "name"])
    return districts.select(
        "year",
        "name",
        "state_abbr",
        "district",
        "total_population",
        "total_adult_pop",
        youth_count("total_population", "total_adult_pop").alias("total_youth_population"),
    )


def district_age_growth(panel: DataFrame) -> DataFrame:
    """Adult and youth counts per year of each ``(state_abbr, district)`` and their growth.

    Growth is percent over each span, rounded half away from zero to 2 decimals.
    Keys with a null district or a repeated year are left out.
    """
    ages = district_age_panel(panel).where(F.col("district").isNotNull())
    wide = year_values(
        ages, ["state_abbr", "district"], {"adult": "total_adult_pop", "youth": "total_youth_population"}
    ).where((F.col("_rows_2000") == 1) & (F.col("_rows_2010") == 1) & (F.col("_rows_2020") == 1))
    out: list[Column] = [F.col("state_abbr"), F.col("district")]
    for m in ("adult", "youth"):
        out += [F.col(f"{m}_{y}") for y in (2000, 2010, 2020)]
        out += [
            growth_rate(f"{m}_{a}", f"{m}_{b}", percent=True, scale=2, mode=HALF_UP).alias(f"{m}_growth_{a}_{b}")
            for a, b in SPANS
        ]
    return wide.select(*out)


# --------------------------------------------------------------------------- district growth


def district_growth(panel: DataFrame) -> DataFrame:
    """Population of each district present in 2000, per year, with unrounded decade growth.

    A unit is ``(state_abbr, name, district)``; units repeated within a year are left out.
    """
    districts = at_levels(panel, [DISTRICT]).where(F.col("district").isNotNull())
    wide = year_values(districts, ["state_abbr", "name", "district"], {"total_population": "total_population"})
    ok = (F.col("_rows_2000") == 1) & (F.col("_rows_2010") <= 1) & (F.col("_rows_2020") <= 1)
    return wide.where(ok).select(
        "state_abbr",
        "name",
        "district",
        "total_population_2000",
        "total_population_2010",
        "total_population_2020",
        growth_rate("total_population_2000", "total_population_2010", positive_base=True).alias(
            "growth_rate_2000_2010"
        ),
        growth_rate("total_population_2010", "total_population_2020", positive_base=True).alias(
            "growth_rate_2010_2020"
        ),
    )


def district_stagnation(panel: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Districts (by name) in all three years, with their changes and stagnation flags.

    A flag is true when the absolute percent change is strictly below ``threshold``.
    """
    wide = year_values(
        at_levels(panel, [DISTRICT]), ["state_abbr", "name"], {"total_population": "total_population"}
    ).where((F.col("_rows_2000") == 1) & (F.col("_rows_2010") == 1) & (F.col("_rows_2020") == 1))
    changes = {
        "pop_chg_00_10": growth_rate("total_population_2000", "total_population_2010"),
        "pop_chg_10_20": growth_rate("total_population_2010", "total_population_2020"),
        "pop_chg_overall": growth_rate("total_population_2000", "total_population_2020"),
    }
    return wide.select(
        "state_abbr",
        "name",
        "total_population_2000",
        "total_population_2010",
        "total_population_2020",
        unit_label("state_abbr", "name").alias("distinct_id"),
        *[c.alias(n) for n, c in changes.items()],
    ).select(
        "*",
        is_stagnant("pop_chg_00_10", threshold).alias("pop_stgn_00_10"),
        is_stagnant("pop_chg_10_20", threshold).alias("pop_stgn_10_20"),
        is_stagnant("pop_chg_overall", threshold).alias("pop_stgn_overall"),
    )


def stagnation_share(panel: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Number and share of stagnant districts for each span (always three rows)."""
    flags = district_stagnation(panel, threshold)
    spans = [("2000-2010", "pop_stgn_00_10"), ("2010-2020", "pop_stgn_10_20"), ("2000-2020", "pop_stgn_overall")]
    one = flags.agg(
        F.count(F.lit(1)).alias("districts"), *[F.count_if(F.col(c)).alias(c) for _, c in spans]
    )
    rows = F.array(
        *[
            F.struct(F.lit(s).alias("span"), F.col("districts").alias("districts"), F.col(c).alias("stagnant"))
            for s, c in spans
        ]
    )
    return one.select(F.inline(rows)).select(
        "span",
        F.col("districts").cast("long"),
        F.col("stagnant").cast("long"),
        round_ratio(F.col("stagnant") * 100, F.col("districts"), 2, HALF_EVEN).alias("percent"),
    )


def house_apportionment(panel: DataFrame, house: int = 435) -> DataFrame:
    """Seats of the House for every state and census by the method of equal proportions, and the change from ten years before.

    Every state has one seat; each further one goes to the largest population / sqrt(n (n + 1)), n being the seats held by then.
    The District of Columbia and Puerto Rico take no part. Equal values go to the first state in alphabetical order.
    """
    states = at_levels(panel, [STATE]).where("state_abbr not in ('DC', 'PR')").groupBy("year", "state_abbr").agg(
        F.coalesce(F.sum("total_population"), F.lit(0)).alias("population"))
    # Squares compare alike and are exact: two different ones lie further apart than the decimal places kept.
    square = F.col("population").cast("decimal(10,0)") * F.col("population").cast("decimal(10,0)")
    held = F.col("n").cast("decimal(8,0)") * (F.col("n") + 1).cast("decimal(8,0)")
    claims = states.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(house)))).withColumn("claim", square / held)
    order = Window.partitionBy("year").orderBy(F.desc("claim"), "state_abbr", "n")  # states times seats: a bounded number of rows
    free = house - F.size(F.collect_set("state_abbr").over(Window.partitionBy("year")))
    won = claims.withColumns({"place": F.row_number().over(order), "free": free}).groupBy("year", "state_abbr", "population").agg(
        (F.count_if(F.col("place") <= F.col("free")) + 1).cast("int").alias("seats"))
    before = F.max("seats").over(Window.partitionBy("state_abbr").orderBy("year").rangeBetween(-10, -10))
    return won.select(
        "year", "state_abbr", "population", "seats", (F.col("population") / F.col("seats")).alias("people_per_seat"),
        (F.col("seats") - before).alias("seats_change"),
    )


def district_growth_extremes(panel: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` districts with the largest and the ``k`` with the smallest 2000-2020 change."""
    changes = district_stagnation(panel).where(F.col("pop_chg_overall").isNotNull())
    changes = changes.select("state_abbr", "name", "pop_chg_overall")
    ties = [F.col("state_abbr").asc(), F.col("name").asc()]
    parts = []
    for direction, order in (("growth", F.col("pop_chg_overall").desc()), ("decline", F.col("pop_chg_overall").asc())):
        best = top_k(changes, [order, *ties], k)
        parts.append(
            best.select(
                F.lit(direction).alias("direction"),
                F.row_number().over(Window.orderBy(order, *ties)).cast("int").alias("rank"),
                "state_abbr",
                "name",
                "pop_chg_overall",
            )
        )
    return parts[0].unionByName(parts[1])


# --------------------------------------------------------------------------- rankings


def top_districts_overall(panel: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` districts with the largest mean population over three district rows."""
    groups = (
        at_levels(panel, [DISTRICT])
        .groupBy("state_abbr", "district", "name")
        .agg(F.avg("total_population").alias("average_population"), F.count("district").alias("n"))
        .where(F.col("n") == 3)
    )
    order = [
        F.col("average_population").desc_nulls_last(),
        F.col("state_abbr").asc(),
        F.col("district").asc(),
        F.col("name").asc(),
    ]
    return top_k(groups, order, k).select("state_abbr", "district", "name", "average_population", "n")


def top_districts_by_year(panel: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most populous districts of each year; repeated rows collapse to their maximum."""
    groups = (
        at_levels(panel, [DISTRICT])
        .groupBy("state_abbr", "name", "district", "year")
        .agg(F.max("total_population").alias("total_population"))
    )
    order = [
        F.col("total_population").desc_nulls_last(),
        F.col("state_abbr").asc(),
        F.col("district").asc_nulls_last(),
        F.col("name").asc(),
    ]
    return rank_within(groups, ["year"], order, k).select("state_abbr", "year", "name", "district", "total_population")


def top_places_per_state(panel: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most populous places of each state and year, numbered from 1."""
    order = [F.col("total_population").desc_nulls_last(), F.col("name").asc(), F.col("logrecno").asc()]
    ranked = rank_within(at_levels(panel, [PLACE]), ["state_abbr", "year"], order, k, rank_col="rank")
    return ranked.select(
        "state_abbr", "year", F.col("rank").cast("int"), "name", "logrecno", "total_population"
    )


# --------------------------------------------------------------------------- race composition


def district_race_extremes(panel: DataFrame) -> DataFrame:
    """District rows with their largest and smallest race group and its label."""
    top, top_label = largest_group()
    low, low_label = smallest_group()
    return (
        at_levels(panel, [DISTRICT])
        .where(F.col("district").isNotNull())
        .select(
            *PANEL_COLUMNS,
            top.alias("majority_count"),
            top_label.alias("majority_race"),
            low.alias("minority_count"),
            low_label.alias("minority_race"),
        )
    )


def majority_counts(panel: DataFrame) -> DataFrame:
    """District rows per year by largest race group."""
    return district_race_extremes(panel).groupBy("year", "majority_race").agg(F.count(F.lit(1)).alias("n"))


def minority_counts(panel: DataFrame) -> DataFrame:
    """District rows per year by smallest race group."""
    return district_race_extremes(panel).groupBy("year", "minority_race").agg(F.count(F.lit(1)).alias("n"))


def majority_shifts(panel: DataFrame, y0: int = 2000, y1: int = 2020) -> DataFrame:
    """Districts whose largest race group differs between ``y0`` and ``y1``, rows side by side.

    Rows are paired on ``(state_abbr, district)``; every pair of a repeated key counts.
    """
    rows = district_race_extremes(panel)
    keys = ["district", "state_abbr"]
    others = [c for c in rows.columns if c not in keys]
    left = rows.where(F.col("year") == y0).select(*keys, *[F.col(c).alias(f"{c}_{y0}") for c in others])
    right = rows.where(F.col("year") == y1).select(*keys, *[F.col(c).alias(f"{c}_{y1}") for c in others])
    pairs = left.join(right, keys, "inner").where(
        F.col(f"majority_race_{y0}").isNotNull()
        & F.col(f"majority_race_{y1}").isNotNull()
        & (F.col(f"majority_race_{y0}") != F.col(f"majority_race_{y1}"))
    )
    return pairs.select(
        *keys, *[f"{c}_{y0}" for c in others], *[f"{c}_{y1}" for c in others]
    ).orderBy(
        F.col(f"total_population_{y1}").desc_nulls_last(),
        F.col(f"unique_key_{y0}").asc_nulls_last(),
        F.col(f"unique_key_{y1}").asc_nulls_last(),
    )


def district_race_shares(panel: DataFrame) -> DataFrame:
    """Count and percent share of each race for every district and year.

    A district is ``(state_abbr, district)``; a year in which it has two rows is left out.
    """
    districts = at_levels(panel, [DISTRICT]).where(F.col("district").isNotNull())
    keys = ["state_abbr", "district", "year"]
    once = districts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1).select(*keys)
    single = districts.join(once, keys, "left_semi")
    races = F.array(
        *[F.struct(F.lit(label).alias("race"), F.col(c).alias("population")) for c, label in zip(RACE_COLUMNS, RACE_LABELS)]
    )
    return single.select("state_abbr", "district", "year", "total_population", F.inline(races)).select(
        "state_abbr",
        "district",
        "year",
        "race",
        "population",
        F.when(
            F.col("total_population") != 0,
            F.col("population").cast("double") / F.col("total_population").cast("double") * F.lit(100.0),
        ).alias("share"),
    )


def fastest_growing_race(panel: DataFrame) -> DataFrame:
    """For each district with one row in 2000 and in 2020, the race with the largest gain."""
    districts = at_levels(panel, [DISTRICT]).where(F.col("district").isNotNull())
    wide = year_values(
        districts, ["state_abbr", "district"], {c: c for c in RACE_COLUMNS}, years=(2000, 2020)
    ).where((F.col("_rows_2000") == 1) & (F.col("_rows_2020") == 1))
    gains = [(F.col(f"{c}_2020") - F.col(f"{c}_2000")) for c in RACE_COLUMNS]
    gain, race = largest_group(gains, RACE_LABELS)
    return wide.select("state_abbr", "district", race.alias("race"), gain.alias("gain"))


def race_sum_check(panel: DataFrame) -> DataFrame:
    """Panel rows whose seven race counts do not add up to the total (null-safe)."""
    s = races_sum()
    return panel.where(~s.eqNullSafe(F.col("total_population"))).select(
        "unique_key",
        "year",
        "state_abbr",
        "summary_level",
        "name",
        "total_population",
        s.alias("races_sum"),
        (F.col("total_population") - s).alias("difference"),
    )


# --------------------------------------------------------------------------- places


def place_growth(panel: DataFrame) -> DataFrame:
    """Every row of places present once in 2000 and once in 2020, with 2000-2020 growth.

    The per-place totals are one pre-aggregated row per place, joined back to the
    place's yearly rows.
    """
    places = at_levels(panel, [PLACE])
    totals = places.groupBy("state_abbr", "name").agg(
        F.count_if(F.col("year") == 2000).alias("_n2000"),
        F.count_if(F.col("year") == 2020).alias("_n2020"),
        F.max(F.when(F.col("year") == 2000, F.col("total_population"))).alias("total_population_2000"),
        F.max(F.when(F.col("year") == 2020, F.col("total_population"))).alias("total_population_2020"),
    ).where((F.col("_n2000") == 1) & (F.col("_n2020") == 1))
    return places.join(totals, ["state_abbr", "name"], "inner").select(
        *PANEL_COLUMNS,
        "total_population_2000",
        "total_population_2020",
        growth_rate("total_population_2000", "total_population_2020", positive_base=True).alias("growth_rate"),
    )


def metro_growth_summary(panel: DataFrame) -> DataFrame:
    """Summary statistics of population and growth rate over the place growth rows."""
    return describe_columns(place_growth(panel), ["total_population", "growth_rate"])


def metro_status_profile(panel: DataFrame) -> DataFrame:
    """Rows of each metro status among the place growth rows; null counted apart."""
    return place_growth(panel).groupBy("metro_status").agg(F.count(F.lit(1)).alias("n"))


def metro_growth_histogram(panel: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width histogram of the growth rate of metropolitan place rows."""
    metro = place_growth(panel).where(F.col("metro_status") == "Metropolitan")
    return equal_width_histogram(metro, "growth_rate", bins)


def metro_growth_comparison(panel: DataFrame) -> DataFrame:
    """2000-2020 growth of metropolitan against non-metropolitan places (2020 rows, one per place)."""
    rows = place_growth(panel).where(F.col("year") == 2020)
    has = F.col("growth_rate").isNotNull()
    p0 = F.sum(F.when(has, F.col("total_population_2000")))
    p1 = F.sum(F.when(has, F.col("total_population_2020")))
    stats = rows.groupBy("metro_status").agg(
        F.count(F.lit(1)).alias("places"),
        F.avg("growth_rate").alias("mean_growth"),
        F.when(p0 != 0, (p1 - p0).cast("double") / p0.cast("double") * F.lit(100.0)).alias("aggregate_growth"),
    )
    medians = percentiles(rows, ["metro_status"], "growth_rate", [0.5]).withColumnRenamed("metro_status", "_status")
    return stats.join(medians, F.col("metro_status").eqNullSafe(F.col("_status")), "left").select(
        "metro_status", "places", "mean_growth", F.col("percentiles")[0].alias("median_growth"), "aggregate_growth"
    )


def place_population_change(panel: DataFrame) -> DataFrame:
    """Change of every place row since the place's previous row (by year, then record number)."""
    places = at_levels(panel, [PLACE])
    with_prev = previous_in_unit(
        places, ["state_abbr", "name"], ["year", "logrecno"], {"previous_year": "year", "_prev": "total_population"}
    )
    return with_prev.select(
        "unique_key",
        "year",
        "state_abbr",
        "name",
        "total_population",
        "previous_year",
        (F.col("total_population") - F.col("_prev")).alias("change"),
    )


# --------------------------------------------------------------------------- diversity


def diversity_and_growth(panel: DataFrame) -> DataFrame:
    """Shannon index per year and decade growth for states and for districts seen three times.

    Districts qualify when their ``(state_abbr, name)`` has exactly three rows over
    all levels. A unit is ``(state_abbr, summary_level, name)``; each year uses the
    unit's row with the smallest record number. The index is rounded half-even to
    2 decimals; growth is a fraction rounded half away from zero to 2 decimals.
    """
    names = panel.groupBy("state_abbr", "name").agg(F.count(F.lit(1)).alias("_rows_all"))
    districts = (
        at_levels(panel, [DISTRICT])
        .join(names.where(F.col("_rows_all") == 3).select("state_abbr", "name"), ["state_abbr", "name"], "left_semi")
    )
    units = at_levels(panel, [STATE]).unionByName(districts)
    index = F.bround(shannon_index("total_population"), 2)
    picked = F.struct(index.alias("d"), F.col("total_population").alias("t"))
    number = F.struct(F.col("logrecno").isNull(), F.col("logrecno"))  # rows without a number come last
    in_year = {y: F.col("year") == y for y in (2000, 2010, 2020)}
    # One aggregation per unit: for each year, the row with the smallest record number.
    wide = units.groupBy("state_abbr", "summary_level", "name").agg(
        *[F.min_by(F.when(c, picked), F.when(c, number)).alias(f"_p{y}") for y, c in in_year.items()]
    ).select(
        "state_abbr",
        "summary_level",
        "name",
        *[F.col(f"_p{y}.d").alias(f"d_index_{y}") for y in in_year],
        *[F.col(f"_p{y}.t").alias(f"_t{y}") for y in in_year],
    )
    return wide.select(
        "state_abbr",
        "summary_level",
        "name",
        "d_index_2000",
        "d_index_2010",
        "d_index_2020",
        growth_rate("_t2000", "_t2010", percent=False, scale=2, mode=HALF_UP).alias("growth_00_10"),
        growth_rate("_t2010", "_t2020", percent=False, scale=2, mode=HALF_UP).alias("growth_10_20"),
    ).orderBy("state_abbr", "name", "summary_level")


def diversity_growth_correlation(panel: DataFrame) -> DataFrame:
    """Pearson correlation across districts of the 2000-2020 change in diversity and in population."""
    districts = at_levels(panel, [DISTRICT]).withColumn(
        "_h", shannon_index("total_population", require_sum=False)
    )
    wide = year_values(
        districts, ["state_abbr", "name"], {"h": "_h", "t": "total_population"}, years=(2000, 2020)
    ).where((F.col("_rows_2000") == 1) & (F.col("_rows_2020") == 1))
    xy = wide.select(
        (F.col("h_2020") - F.col("h_2000")).alias("x"),
        growth_rate("t_2000", "t_2020", percent=False).alias("y"),
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = xy.agg(
        F.count(F.lit(1)).alias("units"),
        F.corr("x", "y").alias("_r"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
    )
    return stats.select(
        F.col("units").cast("long"),
        F.when((F.col("units") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_r")).alias("r"),
    )


def _region_year_sums(panel: DataFrame, cols: Sequence[str]) -> DataFrame:
    return (
        at_levels(panel, [STATE])
        .where(F.col("region").isNotNull())
        .groupBy("region", "year")
        .agg(*[_sum(c) for c in cols])
    )


def region_diversity_change(panel: DataFrame) -> DataFrame:
    """Diversity of each region's summed race counts in 2000 and 2020, and its change."""
    sums = _region_year_sums(panel, RACE_COLUMNS)
    total = F.lit(0).cast("long")
    for c in RACE_COLUMNS:
        total = total + F.coalesce(F.col(c), F.lit(0))
    td = total.cast("double")
    h = F.lit(0.0)
    for c in RACE_COLUMNS:
        p = F.col(c).cast("double") / td
        h = h + F.when(F.col(c) > 0, -p * F.log(p)).otherwise(F.lit(0.0))
    indexed = sums.select("region", "year", F.when(total != 0, h).alias("d"))
    wide = indexed.groupBy("region").agg(
        F.max(F.when(F.col("year") == 2000, F.col("d"))).alias("d_index_2000"),
        F.max(F.when(F.col("year") == 2020, F.col("d"))).alias("d_index_2020"),
    )
    return wide.select("region", "d_index_2000", "d_index_2020", (F.col("d_index_2020") - F.col("d_index_2000")).alias("change"))


def minority_share_change(panel: DataFrame) -> DataFrame:
    """Percent of each region's population outside the White group in 2000 and 2020, and the change."""
    sums = _region_year_sums(panel, ["white_population", "total_population"])
    share = sums.select(
        "region",
        "year",
        F.when(
            F.col("total_population") != 0,
            (F.lit(1.0) - F.col("white_population").cast("double") / F.col("total_population").cast("double"))
            * F.lit(100.0),
        ).alias("s"),
    )
    wide = share.groupBy("region").agg(
        F.max(F.when(F.col("year") == 2000, F.col("s"))).alias("share_2000"),
        F.max(F.when(F.col("year") == 2020, F.col("s"))).alias("share_2020"),
    )
    return wide.select("region", "share_2000", "share_2020", (F.col("share_2020") - F.col("share_2000")).alias("change"))


# --------------------------------------------------------------------------- projections


def region_growth_forecast(panel: DataFrame) -> DataFrame:
    """Regional totals per census year, their mean decade growth and a 2030 projection.

    ``avg_growth_rate`` is the mean of the two decade growth fractions and
    ``prediction_2030 = population_2020 * (1 + avg_growth_rate)``; unrounded.
    """
    rows = at_levels(panel, [STATE]).where(
        F.col("year").isNotNull() & F.col("region").isNotNull() & F.col("total_population").isNotNull()
    )
    wide = rows.groupBy("region").agg(
        *[
            F.sum(F.when(F.col("year") == y, F.col("total_population"))).alias(f"population_{y}")
            for y in (2000, 2010, 2020)
        ]
    )
    g1 = growth_rate("population_2000", "population_2010", percent=False)
    g2 = growth_rate("population_2010", "population_2020", percent=False)
    avg = (g1 + g2) / F.lit(2.0)
    return wide.select(
        "region",
        "population_2000",
        "population_2010",
        "population_2020",
        (F.col("population_2020").cast("double") * (F.lit(1.0) + avg)).alias("prediction_2030"),
        avg.alias("avg_growth_rate"),
    )


def region_growth_report_text(panel: DataFrame) -> DataFrame:
    """The regional projection as text: counts with 0 decimals, growth with 4, thousands separated."""
    return format_report(
        region_growth_forecast(panel),
        {
            "population_2000": 0,
            "population_2010": 0,
            "population_2020": 0,
            "prediction_2030": 0,
            "avg_growth_rate": 4,
        },
    )


def unit_linear_forecast(panel: DataFrame, target: int = 2030) -> DataFrame:
    """Least-squares projection at ``target`` for every ``(state_abbr, summary_level, name)`` unit."""
    return linear_forecast(panel, ["state_abbr", "summary_level", "name"], "total_population", target)


# --------------------------------------------------------------------------- coverage and profiles


def unit_coverage(panel: DataFrame) -> DataFrame:
    """Units of each level by the number of census years they appear in."""
    # The set of a unit's years is bounded by the number of census years, so collecting it
    # keeps this to one shuffle (a distinct count would plan two).
    units = panel.groupBy("state_abbr", "summary_level", "name").agg(
        F.size(F.collect_set("year")).alias("years_present"), F.count(F.lit(1)).alias("_rows")
    )
    return units.groupBy("summary_level", F.col("years_present").cast("int").alias("years_present")).agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(F.col("_rows") > F.col("years_present")).alias("repeated_rows"),
    )


def panel_name_collisions(panel: DataFrame) -> DataFrame:
    """Names held by more than one row within a year, state and level, with their record numbers."""
    return (
        panel.groupBy("year", "state_abbr", "summary_level", "name")
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("logrecno")).alias("logrecnos"))
        .where(F.col("n") > 1)
    )


def describe_panel(panel: DataFrame) -> DataFrame:
    """Numeric profile of each count column per summary level."""
    return describe_numeric(panel, COUNT_COLUMNS, by=["summary_level"])


def category_profile(panel: DataFrame) -> DataFrame:
    """Frequencies of the region and metro status values, nulls counted apart."""
    return _category_profile(panel, ["region", "metro_status"])


def county_population_histogram(panel: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width histogram of county population for each year."""
    counties = at_levels(panel, [COUNTY]).where(F.col("total_population").isNotNull())
    return equal_width_histogram(counties, "total_population", bins, by=["year"])


def _composition_changes(panel: DataFrame) -> DataFrame:
    """Per district with one row in 2000 and in 2020: change of each race's percent share, their sum, and both totals."""
    districts = at_levels(panel, [DISTRICT]).where(F.col("district").isNotNull())
    columns = {c: c for c in (*RACE_COLUMNS, "total_population")}
    wide = year_values(districts, ["state_abbr", "district"], columns, years=(2000, 2020)).where("_rows_2000 = 1 and _rows_2020 = 1")

    def share(race: str, year: int):
        total = F.col(f"total_population_{year}")
        return F.when(total != 0, F.col(f"{race}_{year}").cast("double") / total * 100)

    names = [c.replace("_population", "_change") for c in RACE_COLUMNS]
    changed = wide.select("state_abbr", "district", "total_population_2000", "total_population_2020",
                          *[(share(c, 2020) - share(c, 2000)).alias(n) for c, n in zip(RACE_COLUMNS, names)])
    return changed.withColumn("composition_shift", sum((F.abs(n) for n in names[1:]), F.abs(names[0])))


def district_composition_shift(panel: DataFrame) -> DataFrame:
    """Districts by how much their racial composition moved from 2000 to 2020, the largest shift first."""
    ordered = _composition_changes(panel).orderBy(F.desc_nulls_last("composition_shift"), "state_abbr", "district")
    return ordered.drop("total_population_2000", "total_population_2020")


def composition_by_growth(panel: DataFrame, threshold: float = 2) -> DataFrame:
    """Mean change of composition in growing, stagnant and declining districts; stagnant: by less than ``threshold`` percent."""
    before, after = F.col("total_population_2000"), F.col("total_population_2020")
    growth = F.when(before != 0, (after - before) / before * 100)
    kind = F.when(F.abs("growth") < threshold, "stagnation").when(F.col("growth") > 0, "growth").otherwise("decline")
    rows = _composition_changes(panel).withColumn("growth", growth).where("growth is not null").withColumnRenamed("composition_shift", "mean_shift")
    means = [c for c in rows.columns if c.endswith("_change") or c == "mean_shift"]
    return rows.groupBy(kind.alias("growth_class")).agg(F.count("*").alias("districts"), *[F.avg(c).alias(c) for c in means])


def urban_rural_distribution(panel: DataFrame) -> DataFrame:
    """Places and their population by year and metropolitan status, with the status's share of the year's population."""
    groups = at_levels(panel, [PLACE]).groupBy("year", "metro_status").agg(F.count("*").alias("places"), F.sum("total_population").alias("population"))
    whole = F.sum("population").over(Window.partitionBy("year"))  # a few rows per year
    return groups.withColumn("share", F.when(whole != 0, F.col("population").cast("double") / whole * 100))


def panel_reconciliation(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows and population of two panels by year, level and state, and how far they are apart."""
    sides = [df.select("year", "summary_level", "state_abbr", "total_population", F.lit(name).alias("side")) for name, df in (("raw", raw), ("stored", stored))]
    here = lambda side: F.when(F.col("side") == side, F.col("total_population"))
    counts = [F.count_if(F.col("side") == side).alias(f"{side}_rows") for side in ("raw", "stored")]
    sums = [F.sum(here(side)).alias(f"{side}_population") for side in ("raw", "stored")]
    both = sides[0].unionByName(sides[1]).groupBy("year", "summary_level", "state_abbr").agg(*counts, *sums)
    return both.selectExpr("year", "summary_level", "state_abbr", "raw_rows", "stored_rows", "raw_rows - stored_rows AS row_gap",
                           "raw_population", "stored_population", "raw_population - stored_population AS population_gap")
