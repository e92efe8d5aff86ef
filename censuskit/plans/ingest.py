"""Raw deliveries -> one wide record per (vintage, STUSAB, LOGRECNO).

The three files of a state (geography, count segments 1 and 2) share the
record number, so the wide table is a three-way full outer join on
``(vintage, STUSAB, record number)``. LOGRECNO repeats across states, hence
the state in the key. All states of a vintage are joined at once.

A line that was delivered again counts in its latest form only, whatever records
the forms belong to: a corrected record number leaves no record under the old one.

Scans: geography lines are parsed once and count lines once, for both segments.
Two further passes parse nothing: one reads paths, to tell which states are
complete, and one compares hashes of lines, to tell which were superseded.

Shuffle plan: each file is parsed where it is read (only the fields a caller
keeps are extracted), the three files are stacked and grouped once by the
record key. That one shuffle both joins the files and drops repeated
deliveries. The key is close to unique, so a large state such as CA spreads
over every partition instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censuskit.functions.codes import record_number
from censuskit.session import scratch_dir
from censuskit.sources.archives import expand_archives
from censuskit.sources.raw import NATIONAL_FOLDER, describe_lines, file_kind, file_state, strip_cr, with_load_time
from censuskit.sources.records import (
    GEO,
    LINK_FIELDS,
    SEGMENT1,
    SEGMENT2,
    Layouts,
    delimited_parts,
    delimited_sql,
    fixed_width_sql,
)

# How each vintage ships its files: geography fixed width or piped, segment separator.
FORMATS = {
    2000: {"geo": "fixed", "sep": ","},
    2010: {"geo": "fixed", "sep": ","},
    2020: {"geo": "|", "sep": "|"},
}


# --------------------------------------------------------------------------- line sources


def archive_lines(archives: DataFrame) -> DataFrame:
    """Lines of the 2000 archives with ``vintage``, ``folder``, ``file_kind``, ``state`` and ``national``."""
    return describe_archive_lines(expand_archives(archives))


def describe_archive_lines(lines: DataFrame) -> DataFrame:
    """Adds the path- and member-derived columns to expanded archive lines (see :func:`archive_lines`).

    Lines that are stored by ``file_kind`` keep it, so that a filter on it skips the files of the other kinds.
    """
    folder = F.get(F.split(F.col("path"), "/"), 1)
    return lines.select(
        "path",
        "member",
        "line_no",
        "line",
        F.lit(2000).alias("vintage"),
        folder.alias("folder"),
        (F.col("file_kind") if "file_kind" in lines.columns else file_kind(F.col("member"))).alias("file_kind"),
        file_state(F.col("member")).alias("state"),
        (folder == NATIONAL_FOLDER).alias("national"),
        F.lit(None).cast("timestamp").alias("loaded_at"),
    )


def described_lines(lines: DataFrame) -> DataFrame:
    """Raw 2010/2020 lines with CRs removed and path-derived columns (repeats still present)."""
    stripped = with_load_time(lines).select("path", "line_no", strip_cr(F.col("line")).alias("line"), "loaded_at")
    return describe_lines(stripped).withColumn("member", F.col("file_name")).withColumn("national", F.lit(False))


def delivered_lines(geo_lines: DataFrame, count_lines: DataFrame) -> DataFrame:
    """Geography and count lines of 2010 and 2020 together, described (see :func:`described_lines`)."""
    columns = ["path", "line_no", "line", "loaded_at"]
    return described_lines(with_load_time(geo_lines).select(*columns).unionByName(with_load_time(count_lines).select(*columns)))


def delivered_files(*tables: DataFrame) -> DataFrame:
    """The files that raw lines came from, one row each, described like their lines: enough for :func:`delivery_manifest`."""
    paths = reduce(DataFrame.unionByName, [t.select("path") for t in tables]).groupBy("path").agg(F.count("*").alias("lines"))
    return describe_lines(paths.where("lines > 0")).withColumn("national", F.lit(False))


# --------------------------------------------------------------------------- parsing


def parse_file_kind(
    lines: DataFrame, layouts: Layouts, vintage: int, kind: str, keep: Collection[str] | None = None
) -> tuple[DataFrame, list[str]]:
    """Fields of the ``kind`` lines of ``vintage``; only ``keep`` (plus the record key) when given.

    A delimited line is split once into an array column that every field reads.
    """
    fields = [
        f for f in layouts[(vintage, kind)]
        if keep is None or f.name in keep or f.name in ("STUSAB", "LOGRECNO")
    ]
    fmt = FORMATS[vintage]
    base = lines.where(F.col("file_kind") == kind).select(
        "vintage", F.col("state").alias("_file_state"), "path", "line_no", "line",
        F.struct("loaded_at", F.xxhash64("line")).alias("_version"),
    )
    if kind == GEO and fmt["geo"] == "fixed":
        exprs = fixed_width_sql(fields)
    else:
        sep = fmt["geo"] if kind == GEO else fmt["sep"]
        base = base.withColumn("_parts", delimited_parts(F.col("line"), sep))
        exprs = delimited_sql(fields, cells_as_long=kind != GEO)
    names = [f.name for f in fields]
    parsed = base.selectExpr("vintage", "_file_state", "path", "line_no", "_version", *exprs)
    return parsed, names


def _cells_sql(places: list[int]) -> str:
    """The count cells at some places of a split line, as longs; places next to each other are taken in one slice."""
    if places and places == list(range(places[0], places[0] + len(places))):
        found = f"slice(_parts, {places[0] + 1}, {len(places)})"
    else:
        found = "array(" + ", ".join(f"get(_parts, {p})" for p in places) + ")"
    return f"try_cast({found} AS array<bigint>)"


def _parse_counts(
    lines: DataFrame, layouts: Layouts, vintage: int, keep: Collection[str] | None
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Record key and kept count cells of both segments' lines, and the names of the cells of each.

    Both kinds are parsed by one expression over the split line, which takes the
    positions from the line's own layout; so the lines are read once.
    """
    kinds = (SEGMENT1, SEGMENT2)
    places = {kind: {f.name: f.position - 1 for f in layouts[(vintage, kind)]} for kind in kinds}
    names = {kind: [n for n in places[kind] if n not in LINK_FIELDS and (keep is None or n in keep)] for kind in kinds}

    def own(first: object, second: object) -> str:
        return str(first) if first == second else f"if(file_kind = '{SEGMENT1}', {first}, {second})"

    stusab, record = (own(*(places[kind][n] for kind in kinds)) for n in ("STUSAB", "LOGRECNO"))
    cells = own(*(_cells_sql([places[kind][n] for n in names[kind]]) for kind in kinds))
    split = lines.where(F.col("file_kind").isin(*kinds)).withColumn("_parts", delimited_parts(F.col("line"), FORMATS[vintage]["sep"]))
    return split.selectExpr(
        "vintage", "state AS _file_state", "file_kind", "path", "line_no", "struct(loaded_at, xxhash64(line)) AS _version",
        f"nullif(trim(get(_parts, {stusab})), '') AS STUSAB", f"nullif(trim(get(_parts, {record})), '') AS LOGRECNO",
        f"{cells} AS cells",
    ), names


def wide_records(
    lines: DataFrame,
    layouts: Layouts,
    vintage: int,
    keep: Collection[str] | None = None,
    how: str = "full",
    presence: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Geography and both count segments of ``vintage``, one row per ``(STUSAB, record number)``.

    ``lines`` are described lines; those of the segments may lie apart in ``counts``.

    Columns: ``vintage``, ``file_state`` (the lower-case file prefix), the
    geography fields as text, then the count cells of segments 1 and 2 as longs;
    ``keep`` limits them to the named fields. A record missing from a file has
    nulls for that file's fields (a full outer join). Repeated lines count once; of
    lines that differ, the one loaded last counts, whatever the order of the input.

    Instead of chained joins, the parsed files are stacked, each line's fields
    packed in one column, and grouped once by the record key: a single shuffle,
    which also drops repeated deliveries. Lines whose key is blank stay separate
    records, as they would in a join.

    ``how`` picks the records kept: ``full`` (any file), ``segment1`` (records
    with a segment 1 line, as left joins driven by segment 1 would) or
    ``segments`` (records in both count segments, as an inner join of the two).
    With ``presence`` the rows also tell in which files the record was found
    (``in_geo``, ``in_segment1``, ``in_segment2``).
    """
    if how not in ("full", "segment1", "segments"):
        raise ValueError(f"unknown record selection {how!r}")
    geography, geo_names = parse_file_kind(lines, layouts, vintage, GEO, keep)
    segments, cell_names = _parse_counts(lines if counts is None else counts, layouts, vintage, keep)
    # Each line's fields travel together, with its state folder and raw record number,
    # so the merged record takes them from geography first, then segment 1, then segment 2.
    inner = [n for n in geo_names if n not in ("STUSAB", "LOGRECNO")]
    geo_sql = "struct(_file_state AS _fs, LOGRECNO AS _lr" + "".join(f", `{n}`" for n in inner) + ")"
    sides = (
        geography.withColumn("file_kind", F.lit(GEO)).withColumn("_fields", F.expr(geo_sql)),
        segments.withColumn("_cells", F.expr("struct(_file_state AS _fs, LOGRECNO AS _lr, cells)")),
    )
    lone = F.when(
        F.col("STUSAB").isNull() | F.col("_record").isNull(), F.concat_ws(":", "file_kind", "path", F.col("line_no").cast("string"))
    )
    keyed = [
        side.withColumn("_record", record_number(F.col("LOGRECNO"))).select(
            F.col("vintage").cast("int").alias("vintage"), F.col("STUSAB").alias("_stusab"), "_record",
            lone.alias("_lone"), F.col("file_kind").alias("_kind"), "_version", packed,
        )
        for side, packed in zip(sides, ("_fields", "_cells"))
    ]
    # Dealing the rows out first leaves one sort, after the shuffle, instead of one on either side of it.
    key = ["vintage", "_stusab", "_record", "_lone"]
    stacked = keyed[0].unionByName(keyed[1], allowMissingColumns=True).repartition(*key)
    grouped = stacked.groupBy(*key).agg(*[
        F.max_by("_fields" if kind == GEO else "_cells", F.when(F.col("_kind") == kind, F.col("_version"))).alias(f"_{kind}")
        for kind in (GEO, SEGMENT1, SEGMENT2)
    ])
    out = ["vintage", f"coalesce(_{GEO}._fs, _{SEGMENT1}._fs, _{SEGMENT2}._fs) AS file_state"]
    own = {"STUSAB": "_stusab AS STUSAB", "LOGRECNO": f"coalesce(_{GEO}._lr, _{SEGMENT1}._lr, _{SEGMENT2}._lr) AS LOGRECNO"}
    out += [own.get(n, f"_{GEO}.`{n}` AS `{n}`") for n in geo_names]
    for kind, names in cell_names.items():
        out += [f"get(_{kind}.cells, {i}) AS `{n}`" for i, n in enumerate(names)]
    if presence:
        out += [f"_{kind} IS NOT NULL AS in_{kind}" for kind in (GEO, SEGMENT1, SEGMENT2)]
    if how == "segment1":
        grouped = grouped.where(F.col(f"_{SEGMENT1}").isNotNull())
    elif how == "segments":
        grouped = grouped.where(F.col(f"_{SEGMENT1}").isNotNull() & F.col(f"_{SEGMENT2}").isNotNull())
    return grouped.selectExpr(*out)


def superseded_lines(lines: DataFrame) -> DataFrame | None:
    """``(path, line_no, latest)`` of raw lines that were loaded again with another text, with the time of the last load.

    Copies of one text belong to one record, which takes them once anyway. None if no text was replaced. Otherwise written
    as a table, so that its size is known where it is joined: a small one is sent to the lines. A missing time counts as
    the earliest.
    """
    at = F.coalesce("loaded_at", F.lit("0001-01-01").cast("timestamp"))
    text = F.xxhash64("line")
    loads = lines.groupBy("path", "line_no").agg(
        F.min(at).alias("first"), F.max(at).alias("latest"), F.min(text).alias("one"), F.max(text).alias("other"))
    replaced = loads.where("first < latest and one <> other").select("path", "line_no", "latest")
    target = scratch_dir(lines.sparkSession, "superseded_lines")
    replaced.write.parquet(target)
    written = lines.sparkSession.read.schema(replaced.schema).parquet(target)
    return None if written.isEmpty() else written


def latest_lines(lines: DataFrame, superseded: DataFrame | None) -> DataFrame:
    """Raw lines without those whose text was replaced later (see :func:`superseded_lines`)."""
    if superseded is None:
        return lines
    later = superseded.select(F.col("path").alias("_path"), F.col("line_no").alias("_line_no"), "latest")
    older = F.coalesce(F.col("loaded_at") < F.col("latest"), F.lit(True))
    return lines.join(later, (F.col("path") == F.col("_path")) & (F.col("line_no") == F.col("_line_no")) & older, "left_anti")


# --------------------------------------------------------------------------- completeness


def delivery_manifest(lines: DataFrame) -> DataFrame:
    """Per vintage and state: which of the three files delivered at least one line.

    ``lines`` are described lines (``vintage``, ``state``, ``file_kind``,
    ``national``) of any vintage; the national summary is left out. One
    aggregation over the lines, partially combined on every task.
    """
    kinds = lines.where(~F.col("national") & F.col("file_kind").isNotNull() & F.col("state").isNotNull())
    return (
        kinds.groupBy("vintage", "state")
        .agg(
            F.max(F.col("file_kind") == GEO).alias("has_geo"),
            F.max(F.col("file_kind") == SEGMENT1).alias("has_segment1"),
            F.max(F.col("file_kind") == SEGMENT2).alias("has_segment2"),
        )
        .select(
            F.col("vintage").cast("int"),
            "state",
            "has_geo",
            "has_segment1",
            "has_segment2",
            (F.col("has_geo") & F.col("has_segment1") & F.col("has_segment2")).alias("complete"),
        )
    )


def complete_lines(lines: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """Lines of states that delivered all three files for their vintage, by their own manifest or the one given.

    The manifest has one row per vintage and state (a few hundred at most), so
    it is broadcast to the lines.
    """
    found = delivery_manifest(lines) if manifest is None else manifest
    ok = found.where("complete").select("vintage", "state")
    return lines.join(F.broadcast(ok), ["vintage", "state"], "left_semi")


# --------------------------------------------------------------------------- the three vintages


def ingest_2000_wide(
    lines: DataFrame, layouts: Layouts, keep: Collection[str] | None = None, presence: bool = False
) -> DataFrame:
    """Wide records of the 2000 state archives (national summary excluded, incomplete states skipped).

    ``lines`` are described archive lines (:func:`archive_lines`).
    """
    states = complete_lines(lines.where(~F.col("national")))
    return wide_records(states, layouts, 2000, keep, presence=presence)


def us_summary_2000(
    lines: DataFrame, layouts: Layouts, max_record: int | None = 14, keep: Collection[str] | None = None
) -> DataFrame:
    """Wide records of the 2000 national summary: nation, regions and divisions (record <= ``max_record``).

    ``lines`` are described archive lines (:func:`archive_lines`).
    """
    wide = wide_records(lines.where(F.col("national")), layouts, 2000, keep)
    if max_record is not None:
        wide = wide.where(record_number(F.col("LOGRECNO")) <= max_record)
    return wide


def _ingest_text(
    vintage: int, geo_lines: DataFrame, count_lines: DataFrame, layouts: Layouts, keep: Collection[str] | None, presence: bool
) -> DataFrame:
    """Wide records of a vintage that is delivered as lines of text."""
    ours = F.col("path").startswith(f"{vintage}/")  # on the stored column, so that it reaches the scan
    tables = [geo_lines.where(ours), count_lines.where(ours)]
    manifest = delivery_manifest(delivered_files(*tables).where(F.col("vintage") == vintage))
    if all("loaded_at" in t.columns for t in tables):
        keys = ["path", "line_no", "line", "loaded_at"]
        superseded = superseded_lines(tables[0].select(*keys).unionByName(tables[1].select(*keys)))
        tables = [latest_lines(t, superseded) for t in tables]
    geography, counts = (complete_lines(described_lines(t).where(F.col("vintage") == vintage), manifest) for t in tables)
    return wide_records(geography, layouts, vintage, keep, presence=presence, counts=counts)


def ingest_2010_wide(
    geo_lines: DataFrame,
    count_lines: DataFrame,
    layouts: Layouts,
    keep: Collection[str] | None = None,
    presence: bool = False,
) -> DataFrame:
    """Wide records of the 2010 deliveries (incomplete states skipped)."""
    return _ingest_text(2010, geo_lines, count_lines, layouts, keep, presence)


def ingest_2020_wide(
    geo_lines: DataFrame,
    count_lines: DataFrame,
    layouts: Layouts,
    keep: Collection[str] | None = None,
    presence: bool = False,
) -> DataFrame:
    """Wide records of the 2020 deliveries (incomplete states skipped)."""
    return _ingest_text(2020, geo_lines, count_lines, layouts, keep, presence)
