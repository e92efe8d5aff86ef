"""Runnable jobs: each takes a session and the folder holding the stored tables.

These are the entry points a scheduler calls. Each reads only the tables it
needs from ``root`` and returns the result as a lazy DataFrame; jobs with a
write step write under ``out_dir`` (a new folder under the cluster's shared
``spark.checkpoint.dir`` when not given) and return what they wrote.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censuskit.functions.codes import blank_to_null, level_number, record_number
from censuskit.functions.sql import register_functions
from censuskit.plans import deliveries, geography, ingest, models, refresh, reports
from censuskit.plans import panel as panel_plan
from censuskit.session import scratch_dir
from censuskit.sources import convert, folders
from censuskit.sources.archives import read_archives_once
from censuskit.sources.raw import file_kind
from censuskit.sources.records import GEO, SEGMENT1, SEGMENT2, Layouts, count_cells, load_layouts
from censuskit.sources.sinks import read_csv, write_csv, write_table
from censuskit.sources.tables import (
    INPUT_TABLES,
    PANEL_SCHEMA,
    read_archives,
    read_count_lines,
    read_geo_lines,
    read_layouts,
    read_panel,
    read_table,
    table_path,
)

log = logging.getLogger(__name__)


def _panel(spark: SparkSession, root: str) -> DataFrame:
    return read_panel(spark, root)


def region_population(spark: SparkSession, root: str) -> DataFrame:
    return reports.region_population(_panel(spark, root))


def national_population(spark: SparkSession, root: str) -> DataFrame:
    return reports.national_population(_panel(spark, root))


def region_race_totals(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Regional race totals; also writes one CSV extract per named region."""
    totals = reports.region_race_totals(_panel(spark, root))
    target = out_dir or scratch_dir(spark, "region_extracts")
    reports.write_region_extracts(totals, target)
    log.info("region extracts written to %s", target)
    return totals


def state_race_trends(spark: SparkSession, root: str) -> DataFrame:
    return reports.state_race_trends(_panel(spark, root))


def national_race_forecast(spark: SparkSession, root: str) -> DataFrame:
    return reports.national_race_forecast(_panel(spark, root))


def national_forecast(spark: SparkSession, root: str) -> DataFrame:
    return reports.national_forecast(_panel(spark, root))


def state_population(spark: SparkSession, root: str) -> DataFrame:
    return reports.state_population(_panel(spark, root))


def state_growth(spark: SparkSession, root: str) -> DataFrame:
    return reports.state_growth(_panel(spark, root))


def county_youth_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.county_youth_share(_panel(spark, root))


def district_age_panel(spark: SparkSession, root: str) -> DataFrame:
    return reports.district_age_panel(_panel(spark, root))


def district_age_growth(spark: SparkSession, root: str) -> DataFrame:
    return reports.district_age_growth(_panel(spark, root))


def district_growth(spark: SparkSession, root: str) -> DataFrame:
    return reports.district_growth(_panel(spark, root))


def district_stagnation(spark: SparkSession, root: str) -> DataFrame:
    return reports.district_stagnation(_panel(spark, root))


def stagnation_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.stagnation_share(_panel(spark, root))


def house_apportionment(spark: SparkSession, root: str) -> DataFrame:
    return reports.house_apportionment(_panel(spark, root))


def district_growth_extremes(spark: SparkSession, root: str) -> DataFrame:
    return reports.district_growth_extremes(_panel(spark, root))


def top_districts_overall(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_districts_overall(_panel(spark, root))


def top_districts_by_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_districts_by_year(_panel(spark, root))


def top_places_per_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_places_per_state(_panel(spark, root))


def district_race_extremes(spark: SparkSession, root: str) -> DataFrame:
    return reports.district_race_extremes(_panel(spark, root))


def majority_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.majority_counts(_panel(spark, root))


def minority_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.minority_counts(_panel(spark, root))


def majority_shifts(spark: SparkSession, root: str) -> DataFrame:
    return reports.majority_shifts(_panel(spark, root))


def district_race_shares(spark: SparkSession, root: str) -> DataFrame:
    return reports.district_race_shares(_panel(spark, root))


def fastest_growing_race(spark: SparkSession, root: str) -> DataFrame:
    return reports.fastest_growing_race(_panel(spark, root))


def race_sum_check(spark: SparkSession, root: str) -> DataFrame:
    return reports.race_sum_check(_panel(spark, root))


def place_growth(spark: SparkSession, root: str) -> DataFrame:
    return reports.place_growth(_panel(spark, root))


def metro_growth_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.metro_growth_summary(_panel(spark, root))


def metro_status_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.metro_status_profile(_panel(spark, root))


def metro_growth_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.metro_growth_histogram(_panel(spark, root))


def metro_growth_comparison(spark: SparkSession, root: str) -> DataFrame:
    return reports.metro_growth_comparison(_panel(spark, root))


def place_population_change(spark: SparkSession, root: str) -> DataFrame:
    return reports.place_population_change(_panel(spark, root))


def diversity_and_growth(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Diversity and growth. Input rows whose races do not add up are written to ``out_dir``; the log tells how many and where."""
    panel = _panel(spark, root)
    result = reports.diversity_and_growth(panel)
    target = out_dir or scratch_dir(spark, "race_sums")
    reports.race_sum_check(reports.at_levels(panel, [reports.STATE, reports.DISTRICT])).write.mode("overwrite").parquet(target)
    if found := spark.read.parquet(target).count():
        log.warning("%d state or district rows have race counts that do not add up, so their index is null; see %s", found, target)
    return result


def diversity_growth_correlation(spark: SparkSession, root: str) -> DataFrame:
    return reports.diversity_growth_correlation(_panel(spark, root))


def region_diversity_change(spark: SparkSession, root: str) -> DataFrame:
    return reports.region_diversity_change(_panel(spark, root))


def minority_share_change(spark: SparkSession, root: str) -> DataFrame:
    return reports.minority_share_change(_panel(spark, root))


def region_growth_forecast(spark: SparkSession, root: str) -> DataFrame:
    return reports.region_growth_forecast(_panel(spark, root))


def region_growth_report_text(spark: SparkSession, root: str) -> DataFrame:
    return reports.region_growth_report_text(_panel(spark, root))


def unit_linear_forecast(spark: SparkSession, root: str) -> DataFrame:
    return reports.unit_linear_forecast(_panel(spark, root))


def unit_coverage(spark: SparkSession, root: str) -> DataFrame:
    return reports.unit_coverage(_panel(spark, root))


def panel_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    return reports.panel_name_collisions(_panel(spark, root))


def describe_panel(spark: SparkSession, root: str) -> DataFrame:
    return reports.describe_panel(_panel(spark, root))


def category_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_profile(_panel(spark, root))


def county_population_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.county_population_histogram(_panel(spark, root))


def district_composition_shift(spark: SparkSession, root: str) -> DataFrame:
    return reports.district_composition_shift(_panel(spark, root))


def composition_by_growth(spark: SparkSession, root: str) -> DataFrame:
    return reports.composition_by_growth(_panel(spark, root))


def urban_rural_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.urban_rural_distribution(_panel(spark, root))


def panel_raw_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """How far the panel built from the raw deliveries and the stored one differ."""
    return reports.panel_reconciliation(build_clean_panel(spark, root), _panel(spark, root))


# --------------------------------------------------------------------------- raw deliveries


def _version(spark: SparkSession, root: str, *tables: str) -> tuple:
    """Identifies the present files of some tables by name, size and modification time."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(root, t) for t in tables])
    marks = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return (spark.sparkContext.applicationId, root, *files.agg(F.count("*"), F.sum(marks)).first())


_LAYOUTS: dict[tuple, Layouts] = {}


def _layouts(spark: SparkSession, root: str) -> Layouts:
    """Record layouts of ``root``, read again only when the table's files change."""
    key = _version(spark, root, "layouts")
    if key not in _LAYOUTS:
        _LAYOUTS[key] = load_layouts(read_layouts(spark, root))
    return _LAYOUTS[key]


_LANDED: dict[tuple, str] = {}


def _write_archive_lines(archives: DataFrame, target: str) -> None:
    """Expands archives into a table stored by kind of file, so that each kind is read by itself."""
    lines = read_archives_once(archives).withColumn("file_kind", file_kind(F.col("member")))
    lines.write.partitionBy("file_kind").parquet(target)


def _read_archives_once(spark: SparkSession, root: str) -> DataFrame:
    """Lines and problems of the 2000 archives, expanded once as long as the table's files stay the same.

    Expanding ZIP members is the one Python step of ingestion; its output is
    written once as a table under the shared folder and read back, so the
    manifest, the three file kinds and the national summary all parse the same
    landed lines instead of re-running the expansion.
    """
    key = _version(spark, root, "pl_archives")
    if key not in _LANDED:
        target = scratch_dir(spark, "archive_lines")
        _write_archive_lines(read_archives(spark, root), target)
        _LANDED[key] = target
    return spark.read.parquet(_LANDED[key])


def _archive_lines(spark: SparkSession, root: str) -> DataFrame:
    """Described lines of the sound 2000 archives."""
    return ingest.describe_archive_lines(_read_archives_once(spark, root).where("problem is null"))


_WIDE: dict[tuple, str] = {}
# Every field a report or the panel reads from the wide tables: the landed copy holds only these.
REPORT_FIELDS = tuple(
    dict.fromkeys(
        (
            *panel_plan.PANEL_FIELDS, *geography.EXTRA_FIELDS, "P0010002", "P0020001", "H0010001", "H0010002", "H0010003",
        )
    )
)


def _landed_wide(spark: SparkSession, root: str, vintage: int) -> DataFrame:
    """The wide table of ``vintage`` with the report fields, built once as long as its source files stay the same.

    Ingesting is the expensive part of every raw-delivery report (three parses
    and a shuffle per vintage), so the fields the reports need are written once
    as a parquet table under the shared folder; reports then read the columns
    they need from it, and the written table cuts the lineage back to the raw lines.
    """
    sources = ("pl_archives",) if vintage == 2000 else ("geo_lines", "count_lines")
    key = (vintage, *_version(spark, root, "layouts", *sources))
    if key not in _WIDE:
        layouts = _layouts(spark, root)
        if vintage == 2000:
            wide = ingest.ingest_2000_wide(_archive_lines(spark, root), layouts, REPORT_FIELDS, presence=True)
        else:
            build = ingest.ingest_2010_wide if vintage == 2010 else ingest.ingest_2020_wide
            wide = build(read_geo_lines(spark, root), read_count_lines(spark, root), layouts, REPORT_FIELDS, presence=True)
        target = scratch_dir(spark, f"wide_{vintage}")
        wide.write.mode("overwrite").parquet(target)
        _WIDE[key] = target
    return spark.read.parquet(_WIDE[key])


def _wides(spark: SparkSession, root: str) -> dict[int, DataFrame]:
    return {v: _landed_wide(spark, root, v) for v in (2000, 2010, 2020)}


def expand_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every sound 2000 archive; logs how many archives are empty or damaged, and where they are listed."""
    lines = _read_archives_once(spark, root)
    problems = lines.where("problem is not null").select("path", "problem")
    if found := problems.count():
        target = scratch_dir(spark, "archive_problems")
        problems.write.parquet(target)
        log.warning("%d archives skipped as empty or damaged, listed in %s", found, target)
    return lines.where("problem is null").drop("problem", "file_kind")


def delivery_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Which delivery files arrived per vintage and state; logs the incomplete states."""
    lines_2000 = _archive_lines(spark, root).select("vintage", "state", "file_kind", "national")
    lines_new = ingest.delivered_files(read_geo_lines(spark, root), read_count_lines(spark, root)).select(
        "vintage", "state", "file_kind", "national"
    )
    manifest = ingest.delivery_manifest(lines_2000.unionByName(lines_new))
    _log_incomplete(manifest)
    return manifest


def _log_incomplete(manifest: DataFrame) -> None:
    """Names the states that lack a file (one row per vintage and state at most)."""
    for row in manifest.where(~F.col("complete")).collect():
        log.warning("incomplete delivery %s %s: geo=%s segment1=%s segment2=%s; skipped by ingestion",
                    row.vintage, row.state, row.has_geo, row.has_segment1, row.has_segment2)


def ingest_2000_wide(spark: SparkSession, root: str) -> DataFrame:
    """All fields of the 2000 wide records."""
    return ingest.ingest_2000_wide(_archive_lines(spark, root), _layouts(spark, root))


def ingest_2010_wide(spark: SparkSession, root: str) -> DataFrame:
    """All fields of the 2010 wide records."""
    return ingest.ingest_2010_wide(read_geo_lines(spark, root), read_count_lines(spark, root), _layouts(spark, root))


def ingest_2020_wide(spark: SparkSession, root: str) -> DataFrame:
    """All fields of the 2020 wide records."""
    return ingest.ingest_2020_wide(read_geo_lines(spark, root), read_count_lines(spark, root), _layouts(spark, root))


def us_summary_2000(spark: SparkSession, root: str) -> DataFrame:
    return ingest.us_summary_2000(_archive_lines(spark, root), _layouts(spark, root))


def build_clean_panel(spark: SparkSession, root: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Builds the clean panel from the raw deliveries and writes it partitioned by level and year.

    Row counts per vintage, after the union and after the level filter, are
    observed while the panel is written (no extra pass over the data) and logged.
    Returns the written panel.
    """
    wides = _wides(spark, root)
    stacked, observation = panel_plan.observed_panel_rows(wides)
    built = stacked.where(F.col("summary_level").isin(list(panel_plan.PANEL_LEVELS)))
    target = out_dir or scratch_dir(spark, "clean_panel")
    built.write.mode("overwrite").partitionBy("summary_level", "year").format(fmt).save(target)
    for name, value in sorted(observation.get.items()):
        log.info("panel stage count %s: %d rows", name, value)
    written = spark.read.format(fmt).load(target)
    return written.select(*panel_plan.panel_schema_names())


def publish_population_reports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """From raw deliveries to published reports: national, regional and state population.

    The clean panel is written to ``out_dir`` as the table ``census_panel``, so that any other panel report runs on that
    folder too. Each report is computed from the written panel and written next to it as CSV; a second run replaces
    both. Returns the rows of all three reports.
    """
    target = out_dir or scratch_dir(spark, "population_reports")
    build_clean_panel(spark, root, out_dir=table_path(target, "census_panel"))
    rows = []
    for name, job, area in (
        ("national_population", national_population, F.lit(None).cast("string")),
        ("region_population", region_population, F.col("region")),
        ("state_population", state_population, F.col("state")),
    ):
        path = f"{target}/{name}.csv"
        write_csv(job(spark, target), path, mode="overwrite", single_file=True)
        log.info("report written to %s", path)
        rows.append(job(spark, target).select(F.lit(name).alias("report"), area.alias("area"), "year", "total_population"))
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


#: The analysts' reports, each a job on the stored panel.
ANALYSIS_REPORTS = {
    job.__name__: job
    for job in (
        national_forecast, region_population, region_race_totals, state_population, state_growth, county_youth_share, district_age_growth,
        district_growth, district_stagnation, top_districts_overall, majority_shifts, place_growth, diversity_and_growth, region_growth_forecast,
    )
}


def publish_analysis_reports(
    spark: SparkSession, root: str, out_dir: str | None = None, reports: Sequence[str] = tuple(ANALYSIS_REPORTS)
) -> DataFrame:
    """Stores the panel as ORC in ``out_dir`` and publishes the named reports, computed from that copy, as CSV next to it.

    A second run replaces the files. Returns an account of the written files: (report, rows, columns).
    """
    target = out_dir or scratch_dir(spark, "analysis_reports")
    write_table(_panel(spark, root), table_path(target, "census_panel", "orc"))
    account = []
    for name in reports:
        path = f"{target}/{name}.csv"
        write_csv(ANALYSIS_REPORTS[name](spark, target), path, mode="overwrite")
        written = read_csv(spark, path)
        account.append((name, written.count(), len(written.columns)))
    log.info("%d reports written under %s", len(account), target)
    return spark.createDataFrame(account, "report string, rows long, columns int")


#: People and adults of each region and census, from the records of the states.
ADULTS_BY_REGION = """
WITH states AS (
  SELECT vintage, decode_region(REGION) AS region, P0010001, P0030001 FROM wide_2000 WHERE level_number(SUMLEV) = 40
  UNION ALL SELECT vintage, decode_region(REGION), P0010001, P0030001 FROM wide_2010 WHERE level_number(SUMLEV) = 40
  UNION ALL SELECT vintage, decode_region(REGION), P0010001, P0030001 FROM wide_2020 WHERE level_number(SUMLEV) = 40
), sums AS (SELECT vintage, region, sum(P0010001) AS population, sum(P0030001) AS adults FROM states GROUP BY vintage, region)
SELECT vintage, region, population, adults, round_ratio(100 * adults, population, 2) AS adult_percent FROM sums
"""


def _wide_for(spark: SparkSession, root: str, vintage: int, sql: str) -> DataFrame:
    """Wide records with the fields that an SQL text names; all of them if it selects ``*`` or ``table.*`` anywhere."""
    layouts = _layouts(spark, root)
    fields = {f.name for kind in (GEO, SEGMENT1, SEGMENT2) for f in layouts[(vintage, kind)]}
    words = {word.upper() for word in re.findall(r"\w+", sql)}
    every = re.search(r"(\bselect|\bdistinct|\ball|,|\.)\s*\*", sql, re.IGNORECASE)
    keep = None if every else {f for f in fields if f.upper() in words} | {"STUSAB", "LOGRECNO"}
    if keep is not None and keep <= {*REPORT_FIELDS}:
        return _landed_wide(spark, root, vintage).drop("in_geo", "in_segment1", "in_segment2")
    if vintage == 2000:
        return ingest.ingest_2000_wide(_archive_lines(spark, root), layouts, keep)
    build = ingest.ingest_2010_wide if vintage == 2010 else ingest.ingest_2020_wide
    return build(read_geo_lines(spark, root), read_count_lines(spark, root), layouts, keep)


_STORED_PANELS: set[str] = set()


def ask_in_sql(spark: SparkSession, root: str, sql: str = ADULTS_BY_REGION) -> DataFrame:
    """Answers a question written in SQL, by default what share of each region's people are adults.

    The text may read the tables ``panel``, ``wide_2000``, ``wide_2010`` and ``wide_2020``, and call the functions of
    :mod:`censuskit.functions.sql`. The panel is kept as a catalog table laid out by level, year and state, and stored anew
    only when its source changes; ``panel`` and the wide tables are temporary views of this session. Wide tables that the
    text doesn't name are not built.
    """
    register_functions(spark)
    name = "census_panel_" + format(hash(_version(spark, root, "census_panel")) % (1 << 64), "016x")
    if name not in _STORED_PANELS:
        panel_plan.store_panel(_panel(spark, root), name, scratch_dir(spark, name))
        _STORED_PANELS.add(name)
    spark.table(name).createOrReplaceTempView("panel")
    for vintage in (2000, 2010, 2020):
        if f"wide_{vintage}" in sql.lower():
            _wide_for(spark, root, vintage, sql).createOrReplaceTempView(f"wide_{vintage}")
    return spark.sql(sql)


def convert_state_files(spark: SparkSession, source: str, out_dir: str | None = None, file_bytes: int = convert.FILE_BYTES) -> DataFrame:
    """Turns a folder of state folders full of CSV files of panel rows into few ORC files per state; returns the rows written."""
    target = out_dir or scratch_dir(spark, "state_files")
    rows = convert.convert_folders(spark, source, target, PANEL_SCHEMA, file_bytes)
    log.info("converted files written under %s", target)
    return rows


def write_wide_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes the full wide table of every vintage under ``out_dir`` and gives an account of the written tables.

    ``wide_<vintage>`` has every field of the vintage's layouts. It is ordered by state and record number over all its
    files, so a large state spreads over several of them. A second run replaces the tables.
    """
    layouts = _layouts(spark, root)
    target = out_dir or scratch_dir(spark, "wide_tables")
    accounts = []
    for vintage, build in ((2000, ingest_2000_wide), (2010, ingest_2010_wide), (2020, ingest_2020_wide)):
        path = f"{target}/wide_{vintage}"
        wide = build(spark, root).drop("vintage", "file_state")
        wide.orderBy("STUSAB", record_number(F.col("LOGRECNO"))).write.mode("overwrite").parquet(path)
        cells = [f.name for kind in (SEGMENT1, SEGMENT2) for f in count_cells(layouts[(vintage, kind)])]
        accounts.append(geography.wide_table_account(spark.read.parquet(path), vintage, cells))
    log.info("wide tables written under %s", target)
    return accounts[0].unionByName(accounts[1]).unionByName(accounts[2])


def refresh_wide_tables(spark: SparkSession, root: str, days: int = 4, out_dir: str | None = None) -> DataFrame:
    """Brings stored wide records of 2010 and 2020 up to date with late lines, and lists every record that changed.

    Lines count as late if they came more than ``days`` after the first of their vintage. ``out_dir`` must be new; it gets
    ``stored_<vintage>``, the records without late lines, and ``wide_<vintage>``, the same table with them applied.
    """
    target = out_dir or scratch_dir(spark, "refreshed_tables")
    geo, counts, layouts = read_geo_lines(spark, root), read_count_lines(spark, root), _layouts(spark, root)
    changes = []
    for vintage, build in ((2010, ingest.ingest_2010_wide), (2020, ingest.ingest_2020_wide)):
        cut = refresh.cut_after(geo, counts, vintage, days)
        on_time = [t.where(F.col("loaded_at") <= cut) for t in (geo, counts)]
        build(*on_time, layouts).write.parquet(f"{target}/stored_{vintage}")
        stored = spark.read.parquet(f"{target}/stored_{vintage}")
        changes.append(refresh.apply_late_lines(stored, geo, counts, layouts, vintage, cut, f"{target}/wide_{vintage}"))
    log.info("refreshed tables written under %s", target)
    return changes[0].unionByName(changes[1])


def ingest_delivery_folder(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Wide records of the delivered files in ``folder``, ZIP archives and plain text; record layouts come from ``root``.

    States that lack a file are logged and left out. Empty and damaged files are logged, with the table that lists them.
    """
    layouts = _layouts(spark, root)
    run = scratch_dir(spark, "delivered_files")
    _write_archive_lines(folders.read_archive_files(spark, folder), f"{run}/archive_lines")
    archives = spark.read.parquet(f"{run}/archive_lines")
    problems = archives.where("problem is not null").select("path", "problem").unionByName(folders.empty_files(spark, folder))
    problems.write.parquet(f"{run}/problems")
    if found := spark.read.parquet(f"{run}/problems").count():
        log.warning("%d files skipped as empty or damaged, listed in %s/problems", found, run)
    old = ingest.describe_archive_lines(archives.where("problem is null"))
    new = folders.read_text_lines(spark, folder)
    name = F.element_at(F.split("path", "/"), -1)
    geo, counts = new.where(file_kind(name) == GEO), new.where(file_kind(name) != GEO)
    described = ["vintage", "state", "file_kind", "national"]
    _log_incomplete(ingest.delivery_manifest(old.select(*described).unionByName(ingest.delivered_files(new).select(*described))))
    keep = ("STUSAB", "LOGRECNO", "SUMLEV", "NAME", "P0010001", "P0030001")
    wides = (
        ingest.ingest_2000_wide(old, layouts, keep),
        ingest.ingest_2010_wide(geo, counts, layouts, keep),
        ingest.ingest_2020_wide(geo, counts, layouts, keep),
    )
    rows = [
        wide.select(
            "vintage",
            F.col("STUSAB").alias("state_abbr"),
            record_number(F.col("LOGRECNO")).alias("logrecno"),
            level_number(F.col("SUMLEV")).alias("summary_level"),
            blank_to_null("NAME").alias("name"),
            F.col("P0010001").alias("total_population"),
            F.col("P0030001").alias("total_adult_pop"),
        )
        for wide in wides
    ]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def district_block_balance(spark: SparkSession, root: str) -> DataFrame:
    return geography.district_block_balance(_wides(spark, root))


def population_center(spark: SparkSession, root: str) -> DataFrame:
    return geography.population_center(_wides(spark, root))


def voting_age_majorities(spark: SparkSession, root: str) -> DataFrame:
    return geography.voting_age_majorities(_wides(spark, root))


def district_segregation(spark: SparkSession, root: str) -> DataFrame:
    return geography.district_segregation(_wides(spark, root))


def renamed_areas(spark: SparkSession, root: str) -> DataFrame:
    return geography.renamed_areas(_wides(spark, root))


def quarantine_bad_lines(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Sets aside raw 2010/2020 lines that cannot be parsed and ingests the rest.

    Lines are judged by their text, so a line that was cut short and sent again whole is accepted in its whole form.
    Writes ``quarantine`` (path, line_no, reason, line) and the wide records of the accepted lines, ``wide_2010`` and
    ``wide_2020``, under ``out_dir``. Returns the quarantine table.
    """
    layouts = _layouts(spark, root)
    target = out_dir or scratch_dir(spark, "quarantine")
    lines = read_geo_lines(spark, root).unionByName(read_count_lines(spark, root))
    checked = deliveries.line_problems(lines, layouts).withColumn("bad", F.col("reason").isNotNull())
    checked.write.mode("overwrite").partitionBy("bad").parquet(f"{target}/checked_lines")
    checked = spark.read.schema(checked.schema).parquet(f"{target}/checked_lines")
    checked.where("bad").select("path", "line_no", "reason", "line").write.mode("overwrite").parquet(f"{target}/quarantine")
    good = checked.where("not bad").select("path", "line_no", "line", "loaded_at", "file_kind")
    geo, counts = good.where("file_kind = 'geo'"), good.where("file_kind <> 'geo'")
    for vintage, build in ((2010, ingest.ingest_2010_wide), (2020, ingest.ingest_2020_wide)):
        build(geo, counts, layouts, REPORT_FIELDS).write.mode("overwrite").parquet(f"{target}/wide_{vintage}")
    log.info("bad lines and wide records written under %s", target)
    return spark.read.parquet(f"{target}/quarantine").select("path", "line_no", "reason")


def orphan_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of complete 2010/2020 states missing from some of their files, from the landed wide tables."""
    return deliveries.orphans_from_wide({v: _landed_wide(spark, root, v) for v in (2010, 2020)})


def duplicate_line_audit(spark: SparkSession, root: str) -> DataFrame:
    lines = read_geo_lines(spark, root).unionByName(read_count_lines(spark, root))
    return deliveries.duplicate_line_audit(lines)


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.stage_counts(_wides(spark, root))


def raw_level_counts(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.raw_level_counts(_wides(spark, root))


def state_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.state_total_reconciliation(_wides(spark, root))


def approx_block_population_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.approx_block_population_quantiles(_wides(spark, root))


def national_summary_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    layouts = _layouts(spark, root)
    return deliveries.national_summary_reconciliation(
        ingest.us_summary_2000(_archive_lines(spark, root), layouts, keep=("P0010001",)), _landed_wide(spark, root, 2000)
    )


def cell_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.cell_consistency_check(_wides(spark, root))


def sample_per_level(spark: SparkSession, root: str) -> DataFrame:
    layouts = _layouts(spark, root)
    old = _archive_lines(spark, root).where(~F.col("national"))
    new = ingest.described_lines(read_geo_lines(spark, root))
    geography = deliveries.geography_records(old, layouts, [2000]).unionByName(
        deliveries.geography_records(new, layouts, [2010, 2020])
    )
    return deliveries.sample_per_level(geography)


def dataset_shapes(spark: SparkSession, root: str) -> DataFrame:
    names = [t for t in INPUT_TABLES]
    return deliveries.dataset_shapes({t: read_table(spark, root, t) for t in names})


def layout_consistency(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.layout_consistency(read_layouts(spark, root))


# --------------------------------------------------------------------------- models


def region_ridge_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.region_ridge_forecast(_panel(spark, root))


def region_model_summary(spark: SparkSession, root: str) -> DataFrame:
    return models.region_model_summary(_panel(spark, root))


def district_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.district_forecast(_panel(spark, root))


def district_model_evaluation(spark: SparkSession, root: str) -> DataFrame:
    return models.district_model_evaluation(_panel(spark, root))
