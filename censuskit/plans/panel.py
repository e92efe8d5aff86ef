"""Wide tables of three vintages -> the 19-column clean panel.

Each vintage names its district and metro fields differently; one projection
per vintage maps them onto the panel's columns, then the vintages are stacked
with ``unionByName``. The level filter sits on a plain int expression, so it
is pushed below the union into every vintage's scan and join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from censuskit.functions.codes import decode_metro, decode_region, level_number, normalize_code, record_number
from censuskit.sources.sinks import catalog_table
from censuskit.sources.tables import PANEL_SCHEMA, conform_panel

PANEL_LEVELS = (40, 50, 160, 500)
# Field names that differ between vintages: congressional district and central-city flag.
DISTRICT_FIELD = {2000: "CD106", 2010: "CD", 2020: "CD116"}
METRO_FIELD = {2000: "MACCI", 2010: "CBSAPCI", 2020: "CBSAPCI"}
# Panel count columns and the cells they come from (P1 total and races, P3 total aged 18+).
MEASURE_CELLS = {
    "total_population": "P0010001",
    "white_population": "P0010003",
    "black_population": "P0010004",
    "american_indian_population": "P0010005",
    "asian_population": "P0010006",
    "native_hawaiian_population": "P0010007",
    "other_race_population": "P0010008",
    "two_or_more_races_population": "P0010009",
    "total_adult_pop": "P0030001",
}

# Every raw field the panel reads, over all vintages.
PANEL_FIELDS = (
    "STUSAB", "LOGRECNO", "SUMLEV", "COUNTY", "NAME", "REGION",
    *DISTRICT_FIELD.values(), *METRO_FIELD.values(), *MEASURE_CELLS.values(),
)


def panel_rows(wide: DataFrame, year: int) -> DataFrame:
    """All wide rows of one vintage as panel rows (no level filter)."""
    state = F.col("STUSAB")
    logrecno = record_number(F.col("LOGRECNO"))
    year_col = F.lit(year).cast("int")
    rows = wide.select(
        F.concat(year_col.cast("string"), F.lit("-"), state, F.lit("-"), logrecno.cast("string")).alias("unique_key"),
        year_col.alias("year"),
        state.alias("state_abbr"),
        logrecno.alias("logrecno"),
        level_number(F.col("SUMLEV")).alias("summary_level"),
        normalize_code(F.col("COUNTY")).alias("county"),
        F.col("NAME").alias("name"),
        normalize_code(F.col(DISTRICT_FIELD[year])).alias("district"),
        *[F.col(cell).cast("long").alias(name) for name, cell in MEASURE_CELLS.items()],
        decode_region(F.col("REGION")).alias("region"),
        decode_metro(F.col(METRO_FIELD[year])).alias("metro_status"),
    )
    return conform_panel(rows)


def build_clean_panel(wides: Mapping[int, DataFrame], levels: Sequence[int] = PANEL_LEVELS) -> DataFrame:
    """The clean panel from ``{year: wide table}``: state, county, place and district rows."""
    frames = [panel_rows(df, year) for year, df in sorted(wides.items())]
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f)
    return stacked.where(F.col("summary_level").isin(list(levels)))


def observed_panel_rows(wides: Mapping[int, DataFrame], levels: Sequence[int] = PANEL_LEVELS) -> tuple[DataFrame, Observation]:
    """All wide rows as panel rows (before the level filter), observed for stage counts.

    The observation fills in when an action runs on the returned rows: per vintage
    ``wide_<year>`` (rows after the union) and ``panel_<year>`` (rows the level filter keeps).
    """
    frames = [panel_rows(df, year) for year, df in sorted(wides.items())]
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f)
    kept = F.col("summary_level").isin(list(levels))
    metrics = []
    for year in sorted(wides):
        metrics.append(F.count_if(F.col("year") == year).alias(f"wide_{year}"))
        metrics.append(F.count_if((F.col("year") == year) & kept).alias(f"panel_{year}"))
    observation = Observation("panel_stage_counts")
    return stacked.observe(observation, *metrics), observation


def store_panel(panel: DataFrame, name: str, path: str) -> DataFrame:
    """Keeps the panel as the catalog table ``name``, laid out for the questions that are asked of it.

    A question on one level, year or state reads only files that hold it. All years of a unit lie together, so that
    following units over the years needs no shuffle.
    """
    return catalog_table(
        panel, name, path, "parquet", partition_by=("summary_level", "year"), bucket_by=("state_abbr",), sort_by=("state_abbr", "name")
    )


def panel_schema_names() -> list[str]:
    return [f.name for f in PANEL_SCHEMA.fields]
