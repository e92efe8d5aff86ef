"""Following units across census years: completeness, year alignment, ranking and lags.

All of these shuffle on the unit key only. Per-unit counts are aggregated
(partially, on every task) and joined back rather than computed in a window,
so a unit that is repeated unusually often is reduced before the shuffle and
its join partition can be split by adaptive execution. Only "previous row"
lags need a window; it streams each unit's rows and spills if one is large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CENSUS_YEARS = (2000, 2010, 2020)


def at_levels(df: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Rows whose summary level is one of ``levels``."""
    return df.where(F.col("summary_level").isin(list(levels)))


def unit_year_counts(df: DataFrame, keys: Sequence[str], years: Sequence[int]) -> DataFrame:
    """Per unit: ``_rows_all`` and ``_rows_<year>`` for each of ``years`` (one pre-aggregated row per unit)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows_all"),
        *[F.count_if(F.col("year") == y).alias(f"_rows_{y}") for y in years],
    )


def complete_units(df: DataFrame, keys: Sequence[str], years: Sequence[int] = CENSUS_YEARS) -> DataFrame:
    """Rows of units that have exactly one row in each of ``years`` and no other row.

    "Present in all years" means ``len(years)`` rows **and** one per year, so a
    unit seen twice in 2000 and once in 2020 is not complete. The counts are a
    pre-aggregated table of one row per unit, semi-joined back to the rows; a
    unit with very many rows is counted on every task before the shuffle, and
    adaptive execution splits its share of the join if it is skewed.
    """
    counts = unit_year_counts(df, keys, years)
    ok = F.col("_rows_all") == len(years)
    for y in years:
        ok = ok & (F.col(f"_rows_{y}") == 1)
    return df.join(counts.where(ok).select(*keys), list(keys), "left_semi")


def year_values(
    df: DataFrame,
    keys: Sequence[str],
    measures: dict[str, str],
    years: Sequence[int] = CENSUS_YEARS,
) -> DataFrame:
    """One row per unit with its value of each measure in each year.

    ``measures`` maps an output prefix to a column: ``{"total_population": "total_population"}``
    gives ``total_population_2000`` ... Each year also gets ``_rows_<year>``, the
    number of rows the unit has in that year, so callers can leave out units whose
    key repeats within a year (the value is then that of an arbitrary row).
    A single ``groupBy`` with conditional aggregates replaces one self-join per year.
    """
    aggs: list[Column] = []
    for y in years:
        aggs.append(F.count_if(F.col("year") == y).alias(f"_rows_{y}"))
    for prefix, col in measures.items():
        for y in years:
            aggs.append(F.max(F.when(F.col("year") == y, F.col(col))).alias(f"{prefix}_{y}"))
    return df.groupBy(*keys).agg(*aggs)


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``; optionally numbered 1..k.

    Planned as a window group limit, so each task keeps only ``k`` rows per group
    before the full sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (a take-ordered plan, no full sort)."""
    return df.orderBy(*order).limit(k)


def previous_in_unit(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: dict[str, str]) -> DataFrame:
    """Adds the value of each column on the unit's previous row (null on its first row).

    ``cols`` maps an output name to the column whose previous value it holds.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns({out: F.lag(F.col(src)).over(w) for out, src in cols.items()})
