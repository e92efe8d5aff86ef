"""Checks and counts over the raw deliveries and the wide tables built from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from censuskit.functions.codes import blank_to_null, level_number, record_number
from censuskit.operators.compare import rank_within
from censuskit.plans.ingest import FORMATS, complete_lines, delivered_lines, parse_file_kind
from censuskit.plans.panel import PANEL_LEVELS
from censuskit.sources.raw import describe_lines, strip_cr, with_load_time
from censuskit.sources.records import GEO, SEGMENT1, SEGMENT2, Layouts, count_cells

# --------------------------------------------------------------------------- line-level checks


def _cases(branches: list[tuple[Column, Column]], default: Column | None = None) -> Column:
    """One flat CASE WHEN over ``(condition, value)`` pairs (not nested, so generated code stays shallow)."""
    expr = F.when(branches[0][0], branches[0][1])
    for cond, value in branches[1:]:
        expr = expr.when(cond, value)
    return expr.otherwise(default) if default is not None else expr


def duplicate_line_audit(lines: DataFrame) -> DataFrame:
    """Per file: rows, distinct ``(line_no, line)``, extra copies and copies that arrived later.

    Three aggregations, each on far fewer rows than the last: copies of one
    delivery instant, then of one line, then per file. Lines are told apart by
    their SHA-256, so no text is shuffled, and every aggregation starts before
    its shuffle; no task gets a whole file until it is down to a row per line.
    """
    marked = lines.select("path", "line_no", F.unhex(F.sha2("line", 256)).alias("digest"), "loaded_at")
    per_instant = marked.groupBy("path", "line_no", "digest", "loaded_at").agg(F.count(F.lit(1)).alias("c"))
    per_line = per_instant.groupBy("path", "line_no", "digest").agg(
        F.sum("c").alias("rows"), F.min_by("c", "loaded_at").alias("first")
    )
    return per_line.groupBy("path").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        (F.sum("rows") - F.count(F.lit(1))).cast("long").alias("extra_copies"),
        F.sum(F.col("rows") - F.col("first")).cast("long").alias("late_copies"),
    )


def _field_position(layouts: Layouts, vintage: int, kind: str, name: str) -> int | None:
    for f in layouts.get((vintage, kind), []):
        if f.name == name:
            return f.position
    return None


def _field_slice(layouts: Layouts, vintage: int, kind: str, name: str) -> tuple[int, int] | None:
    for f in layouts.get((vintage, kind), []):
        if f.name == name and f.start is not None and f.width is not None:
            return f.start, f.width
    return None


def split_fields(described: DataFrame) -> DataFrame:
    """Adds ``_parts``, the line split at its file's separator (null for fixed-width files).

    Each line is split once; every later field, count and cell check reads the
    array. Spark keeps this projection separate from the ones that use it
    because the split is referenced more than once and is not cheap.
    """
    fixed = [v for v, fmt in FORMATS.items() if fmt["geo"] == "fixed"]
    branches = []
    for v, fmt in FORMATS.items():
        if fmt["geo"] != "fixed":
            geo = "\\|" if fmt["geo"] == "|" else fmt["geo"]
            branches.append(((F.col("vintage") == v) & (F.col("file_kind") == GEO), F.lit(geo)))
        seg = "\\|" if fmt["sep"] == "|" else fmt["sep"]
        branches.append(((F.col("vintage") == v) & (F.col("file_kind") != GEO), F.lit(seg)))
    sep = _cases(branches)
    delimited = ~(F.col("vintage").isin(fixed) & (F.col("file_kind") == GEO))
    return described.withColumn("_parts", F.when(delimited & sep.isNotNull(), F.split(F.col("line"), sep, -1)))


def line_problems(lines: DataFrame, layouts: Layouts) -> DataFrame:
    """Each distinct raw 2010/2020 line with the first problem found, or null when it parses.

    ``short``: a fixed-width geography line under its layout width, or a delimited
    line with fewer fields than its layout; ``long``: more fields; ``bad_key``:
    STUSAB differs from the state folder (ignoring case) or LOGRECNO is not seven
    digits; ``bad_cell``: a count cell that is not a non-negative integer.
    """
    stripped = with_load_time(lines).select("path", "line_no", strip_cr(F.col("line")).alias("line"), "loaded_at")
    distinct = split_fields(describe_lines(stripped.groupBy("path", "line_no", "line").agg(F.max("loaded_at").alias("loaded_at"))))
    line, parts = F.col("line"), F.col("_parts")
    n_parts = F.size(parts)
    short_b, long_b, stusab_b, logrec_b, cell_b = [], [], [], [], []
    for vintage in sorted({v for v, _ in layouts}):
        fmt = FORMATS.get(vintage)
        if fmt is None or vintage == 2000:
            continue
        for kind in (GEO, SEGMENT1, SEGMENT2):
            fields = layouts.get((vintage, kind))
            if not fields:
                continue
            here = (F.col("vintage") == vintage) & (F.col("file_kind") == kind)
            if kind == GEO and fmt["geo"] == "fixed":
                width = max((f.start or 0) + (f.width or 0) - 1 for f in fields)
                st = _field_slice(layouts, vintage, kind, "STUSAB")
                lg = _field_slice(layouts, vintage, kind, "LOGRECNO")
                short_b.append((here, F.length(line) < width))
                long_b.append((here, F.lit(False)))
                stusab_b.append((here, F.substring(line, *st) if st else F.lit(None).cast("string")))
                logrec_b.append((here, F.substring(line, *lg) if lg else F.lit(None).cast("string")))
            else:
                n = len(fields)
                short_b.append((here, n_parts < n))
                long_b.append((here, n_parts > n))
                stusab_b.append((here, F.get(parts, _field_position(layouts, vintage, kind, "STUSAB") - 1)))
                logrec_b.append((here, F.get(parts, _field_position(layouts, vintage, kind, "LOGRECNO") - 1)))
                if kind != GEO:
                    first = min(f.position for f in count_cells(fields))
                    cells = F.slice(parts, first, n - first + 1)
                    cell_b.append((here, F.exists(cells, lambda c: ~c.rlike("^[0-9]+$"))))
    short, long_ = _cases(short_b), _cases(long_b)
    stusab, logrec = _cases(stusab_b), _cases(logrec_b)
    bad_cell = _cases(cell_b, F.lit(False)) if cell_b else F.lit(False)
    checked = distinct.select(
        "path", "line_no", "line", "loaded_at", "vintage", "folder", "file_kind",
        short.alias("_short"), long_.alias("_long"), F.trim(stusab).alias("_stusab"), logrec.alias("_logrec"),
        bad_cell.alias("_bad_cell"),
    )
    bad_key = (
        F.col("_stusab").isNull()
        | (F.col("_stusab") == "")
        | (F.lower(F.col("_stusab")) != F.lower(F.col("folder")))
        | ~F.coalesce(F.col("_logrec").rlike("^[0-9]{7}$"), F.lit(False))
    )
    known = F.col("_short").isNotNull()
    reason = F.when(known, F.when(F.col("_short"), "short").when(F.col("_long"), "long").when(bad_key, "bad_key")
                    .when(F.col("_bad_cell"), "bad_cell"))
    return checked.select("path", "line_no", "line", "loaded_at", "vintage", "folder", "file_kind", reason.alias("reason"))


def record_key_fields(layouts: Layouts, vintages: Sequence[int] = (2010, 2020)) -> tuple[Column, Column]:
    """STUSAB and LOGRECNO of a raw line with ``_parts`` (see :func:`split_fields`), any vintage and kind.

    One conditional expression per field picks the slice or delimited position
    from that file's layout; the split itself is done once per line.
    """
    line, parts = F.col("line"), F.col("_parts")
    stusab_b, logrec_b = [], []
    for vintage in vintages:
        fmt = FORMATS[vintage]
        for kind in (GEO, SEGMENT1, SEGMENT2):
            if (vintage, kind) not in layouts:
                continue
            here = (F.col("vintage") == vintage) & (F.col("file_kind") == kind)
            if kind == GEO and fmt["geo"] == "fixed":
                st = _field_slice(layouts, vintage, kind, "STUSAB")
                lg = _field_slice(layouts, vintage, kind, "LOGRECNO")
                stusab_b.append((here, F.substring(line, *st) if st else F.lit(None).cast("string")))
                logrec_b.append((here, F.substring(line, *lg) if lg else F.lit(None).cast("string")))
            else:
                stusab_b.append((here, F.get(parts, _field_position(layouts, vintage, kind, "STUSAB") - 1)))
                logrec_b.append((here, F.get(parts, _field_position(layouts, vintage, kind, "LOGRECNO") - 1)))
    stusab, logrec = _cases(stusab_b), _cases(logrec_b)
    return stusab, logrec


def orphan_records(geo_lines: DataFrame, count_lines: DataFrame, layouts: Layouts) -> DataFrame:
    """Records of complete 2010/2020 states missing from at least one of their three files.

    Each line is read once for its record key; one aggregation per record then
    tells in which files it was found.
    """
    lines = split_fields(complete_lines(delivered_lines(geo_lines, count_lines)))
    stusab, logrec = record_key_fields(layouts)
    keys = lines.where(F.col("file_kind").isNotNull()).select(
        "vintage", "file_kind", blank_to_null(stusab).alias("state_abbr"), record_number(logrec).alias("logrecno")
    )
    found = keys.groupBy("vintage", "state_abbr", "logrecno").agg(
        F.max(F.col("file_kind") == GEO).alias("in_geo"),
        F.max(F.col("file_kind") == SEGMENT1).alias("in_segment1"),
        F.max(F.col("file_kind") == SEGMENT2).alias("in_segment2"),
        F.count(F.lit(1)).alias("_lines"),
    )
    # Blank keys are dropped after grouping, in a condition that reads an aggregate, so
    # the optimizer does not copy the key expressions into a filter below the aggregation.
    found = found.where(
        F.when(F.col("_lines") > 0, F.col("state_abbr").isNotNull() & F.col("logrecno").isNotNull())
    )
    return found.where(~(F.col("in_geo") & F.col("in_segment1") & F.col("in_segment2"))).select(
        F.col("vintage").cast("int"), "state_abbr", "logrecno", "in_geo", "in_segment1", "in_segment2"
    )


def orphans_from_wide(wides: Mapping[int, DataFrame]) -> DataFrame:
    """Records missing from at least one of their files, read from wide tables built with presence flags.

    The wide tables hold complete states only and one row per record; rows
    whose STUSAB or record number is blank are left out.
    """
    frames = []
    for _, df in sorted(wides.items()):
        frames.append(
            df.select(
                F.col("vintage").cast("int").alias("vintage"),
                F.col("STUSAB").alias("state_abbr"),
                record_number(F.col("LOGRECNO")).alias("logrecno"),
                "in_geo",
                "in_segment1",
                "in_segment2",
            )
        )
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    return rows.where(
        F.col("state_abbr").isNotNull()
        & F.col("logrecno").isNotNull()
        & ~(F.col("in_geo") & F.col("in_segment1") & F.col("in_segment2"))
    )


# --------------------------------------------------------------------------- wide-table reports


def _stack(wides: Mapping[int, DataFrame], cols: Sequence[str]) -> DataFrame:
    frames = []
    for _, df in sorted(wides.items()):
        frames.append(df.select(*[(F.col(c) if c in df.columns else F.lit(None)).alias(c) for c in cols]))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stage_counts(wides: Mapping[int, DataFrame], levels: Sequence[int] = PANEL_LEVELS) -> DataFrame:
    """Rows per vintage of the wide tables and of the panel built from them, plus totals.

    One pass: a rollup over the vintage counts wide rows and the rows the level
    filter keeps; the rollup's grand-total row carries a null vintage.
    """
    rows = _stack(wides, ["vintage", "SUMLEV"]).select(
        "vintage", level_number(F.col("SUMLEV")).isin(list(levels)).alias("kept")
    )
    counts = rows.rollup("vintage").agg(
        F.count(F.lit(1)).alias("wide"), F.count_if(F.coalesce(F.col("kept"), F.lit(False))).alias("panel")
    )
    stages = F.array(
        F.struct(F.lit("wide").alias("stage"), F.col("wide").alias("rows")),
        F.struct(F.lit("panel").alias("stage"), F.col("panel").alias("rows")),
    )
    return counts.select(F.col("vintage").cast("int"), F.inline(stages)).select(
        "stage", "vintage", F.col("rows").cast("long")
    )


def raw_level_counts(wides: Mapping[int, DataFrame]) -> DataFrame:
    """Records, population and zero-population records per vintage, state and summary level."""
    rows = _stack(wides, ["vintage", "STUSAB", "SUMLEV", "P0010001"])
    return rows.groupBy(
        F.col("vintage").cast("int").alias("vintage"),
        F.col("STUSAB").alias("state_abbr"),
        level_number(F.col("SUMLEV")).alias("summary_level"),
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("P0010001").cast("long").alias("population"),
        F.count_if(F.col("P0010001") == 0).alias("zero_population"),
    )


def state_total_reconciliation(wides: Mapping[int, DataFrame]) -> DataFrame:
    """Each state's own total against the sums of its county and of its block records."""
    rows = _stack(wides, ["vintage", "STUSAB", "SUMLEV", "P0010001"]).withColumn(
        "_lvl", level_number(F.col("SUMLEV"))
    )
    rows = rows.where(F.col("_lvl").isin(40, 50, 750))

    def level_sum(level: int) -> Column:
        return F.sum(F.when(F.col("_lvl") == level, F.col("P0010001"))).cast("long")

    sums = rows.groupBy(F.col("vintage").cast("int").alias("vintage"), F.col("STUSAB").alias("state_abbr")).agg(
        level_sum(40).alias("state_total"), level_sum(50).alias("county_sum"), level_sum(750).alias("block_sum")
    )
    return sums.select(
        "*",
        (F.col("state_total") - F.col("county_sum")).alias("county_gap"),
        (F.col("state_total") - F.col("block_sum")).alias("block_gap"),
    )


def approx_block_population_quantiles(
    wides: Mapping[int, DataFrame], quantiles: Sequence[float] = (0.25, 0.5, 0.75, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of block population per vintage (a mergeable sketch, bounded memory).

    With ``accuracy`` a, the returned value's rank is within ``n / a`` of the exact rank.
    """
    rows = _stack(wides, ["vintage", "SUMLEV", "P0010001"]).where(
        (level_number(F.col("SUMLEV")) == 750) & F.col("P0010001").isNotNull()
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per = rows.groupBy(F.col("vintage").cast("int").alias("vintage")).agg(
        F.percentile_approx("P0010001", qs, accuracy).alias("_v")
    )
    return per.select("vintage", F.posexplode("_v").alias("_i", "value")).select(
        "vintage", F.element_at(qs, F.col("_i") + 1).alias("q"), F.col("value").cast("long")
    )


def national_summary_reconciliation(us_summary: DataFrame, wide_2000: DataFrame) -> DataFrame:
    """The 2000 national record's population against the sum of the 2000 state records (one row).

    Both sides are stacked and reduced in one global aggregation, so no join is needed.
    """
    nation = us_summary.where(record_number(F.col("LOGRECNO")) == 1).select(
        F.col("P0010001").alias("_nation"), F.lit(None).cast("long").alias("_state"), F.lit(None).cast("string").alias("_st")
    )
    states = wide_2000.where(level_number(F.col("SUMLEV")) == 40).select(
        F.lit(None).cast("long").alias("_nation"), F.col("P0010001").alias("_state"), F.col("STUSAB").alias("_st")
    )
    one = nation.unionByName(states).agg(
        F.max("_nation").cast("long").alias("nation_total"),
        F.sum("_state").cast("long").alias("states_sum"),
        F.count_distinct("_st").alias("states"),
    )
    return one.select("*", (F.col("nation_total") - F.col("states_sum")).alias("gap"))


CELL_RULES = ("hispanic_total", "one_race", "race_total", "adult_le_total", "housing")


def cell_consistency_check(wides: Mapping[int, DataFrame]) -> DataFrame:
    """One row per raw record and broken arithmetic rule of tables P1-P3 and H1.

    A rule with a null operand is not checked.
    """
    cells = ["P0010001", "P0010002", *[f"P001000{i}" for i in range(3, 10)], "P0020001", "P0030001"]
    cells += ["H0010001", "H0010002", "H0010003"]
    rows = _stack(wides, ["vintage", "STUSAB", "LOGRECNO", *cells])
    c = F.col
    one_race = c("P0010003")
    for i in range(4, 9):
        one_race = one_race + c(f"P001000{i}")
    broken = {
        "hispanic_total": c("P0020001") != c("P0010001"),
        "one_race": c("P0010002") != one_race,
        "race_total": c("P0010001") != c("P0010002") + c("P0010009"),
        "adult_le_total": c("P0030001") > c("P0010001"),
        "housing": (c("vintage") != 2000) & (c("H0010001") != c("H0010002") + c("H0010003")),
    }
    flags = F.array(*[F.when(cond, F.lit(rule)) for rule, cond in broken.items()])
    return (
        rows.select(
            c("vintage").cast("int").alias("vintage"),
            c("STUSAB").alias("state_abbr"),
            record_number(c("LOGRECNO")).alias("logrecno"),
            F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("rule"),
        )
    )


def sample_per_level(geography: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` geography records with the smallest (STUSAB, record number) per vintage and level."""
    rows = geography.select(
        F.col("vintage").cast("int"),
        F.col("SUMLEV"),
        F.col("STUSAB"),
        record_number(F.col("LOGRECNO")).alias("LOGRECNO"),
        blank_to_null(F.col("GEOCOMP")).alias("GEOCOMP"),
        blank_to_null(F.col("UR")).alias("UR"),
    )
    order = [F.col("STUSAB").asc_nulls_last(), F.col("LOGRECNO").asc_nulls_last()]
    return rank_within(rows, ["vintage", "SUMLEV"], order, n)


def geography_records(lines: DataFrame, layouts: Layouts, vintages: Sequence[int]) -> DataFrame:
    """Parsed geography lines of the given vintages, each once: of versions that differ, the one loaded last."""
    names = ["SUMLEV", "STUSAB", "LOGRECNO", "GEOCOMP", "UR"]
    frames = []
    for v in vintages:
        parsed, found = parse_file_kind(lines.where(F.col("vintage") == v), layouts, v, GEO, keep=names)
        fields = F.struct(*[(F.col(x) if x in found else F.lit(None).cast("string")).alias(x) for x in names])
        latest = parsed.groupBy("path", "line_no").agg(F.max_by(fields, "_version").alias("record"))
        frames.append(latest.select(F.lit(v).alias("vintage"), "record.*"))
    return reduce(DataFrame.unionByName, frames)


# --------------------------------------------------------------------------- tables and layouts


def dataset_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and top-level columns of each table (one small aggregation per table, stacked)."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.col("rows").cast("long"), F.lit(len(df.columns)).cast("int").alias("columns")
        )
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def layout_consistency(layouts: DataFrame) -> DataFrame:
    """Checks each record layout: duplicate field names and, for fixed width, gaps between slices."""
    w = Window.partitionBy("vintage", "file_kind").orderBy("position")
    ends = layouts.select(
        "vintage",
        "file_kind",
        "field",
        "start",
        "width",
        F.lag(F.col("start") + F.col("width")).over(w).alias("_expected"),
        F.row_number().over(w).alias("_i"),
    )
    expected = F.when(F.col("_i") == 1, F.lit(1)).otherwise(F.col("_expected"))
    marked = ends.select(
        "*",
        (~F.col("start").eqNullSafe(expected)).alias("_gap"),
        F.count(F.lit(1)).over(Window.partitionBy("vintage", "file_kind", "field")).alias("_same"),
    )
    per = marked.groupBy("vintage", "file_kind").agg(
        F.count(F.lit(1)).alias("fields"),
        F.count_distinct(F.when(F.col("_same") > 1, F.col("field"))).alias("duplicate_names"),
        F.max(F.col("start") + F.col("width") - 1).alias("_width"),
        F.count_if(F.col("_gap")).alias("_gaps"),
        F.count(F.col("start")).alias("_starts"),
    )
    sliced = F.col("_starts") > 0
    return per.select(
        F.col("vintage").cast("int"),
        "file_kind",
        F.col("fields").cast("long"),
        F.col("duplicate_names").cast("long"),
        F.when(sliced, F.col("_width")).cast("int").alias("total_width"),
        F.when(sliced, F.col("_gaps")).cast("long").alias("gaps"),
        ((F.col("duplicate_names") == 0) & F.coalesce(F.when(sliced, F.col("_gaps")) == 0, F.lit(True))).alias("ok"),
    )
