"""Stored wide records brought up to date with lines that were delivered later.

Only records that late lines can change are built again: those that a late line names, those that its former text named,
and all records of a state whose last missing file has come. Everything else is copied from the stored table without
being parsed or shuffled. The result is a new table; readers of the stored one aren't disturbed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censuskit.functions.codes import record_number
from censuskit.plans import ingest
from censuskit.session import scratch_dir
from censuskit.sources.records import GEO, SEGMENT1, SEGMENT2, Layouts, delimited_parts, delimited_sql, fixed_width_sql


def cut_after(geo_lines: DataFrame, count_lines: DataFrame, vintage: int, days: int) -> Column:
    """The moment ``days`` times 24 hours after the first line of ``vintage`` was loaded; null without lines."""
    loads = geo_lines.select("path", "loaded_at").unionByName(count_lines.select("path", "loaded_at"))
    first = loads.where(F.col("path").startswith(f"{vintage}/")).agg(F.unix_micros(F.min("loaded_at"))).first()[0]
    return F.timestamp_micros(F.lit(None if first is None else first + days * 86_400_000_000).cast("long"))


def _with_record(lines: DataFrame, layouts: Layouts, vintage: int) -> DataFrame:
    """Adds ``_state`` and ``_number`` to described lines: the record that each belongs to, as the line itself says."""
    fmt = ingest.FORMATS[vintage]

    def text(name: str) -> Column:
        found = F.lit(None).cast("string")
        for kind in (GEO, SEGMENT1, SEGMENT2):
            field = [f for f in layouts[(vintage, kind)] if f.name == name]
            sql = fixed_width_sql(field) if kind == GEO and fmt["geo"] == "fixed" else delimited_sql(field)
            found = F.when(F.col("file_kind") == kind, F.expr(sql[0])).otherwise(found)
        return found

    split = lines.withColumn("_parts", delimited_parts(F.col("line"), fmt["sep"]))
    return split.withColumns({"_state": text("STUSAB"), "_number": record_number(text("LOGRECNO"))}).drop("_parts")


def _of_records(rows: DataFrame, state: Column, number: Column, records: DataFrame, how: str) -> DataFrame:
    """The rows that belong to one of ``records`` (left_semi) or to none (left_anti); blank keys equal one another."""
    keys = records.select(F.col("_state").alias("_s"), F.col("_number").alias("_n"))
    return rows.join(keys, state.eqNullSafe(F.col("_s")) & number.eqNullSafe(F.col("_n")), how)


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table of known size, which Spark sends to the other side of a join if it is small."""
    target = scratch_dir(df.sparkSession, name)
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def _states(lines: DataFrame, late: Column) -> DataFrame:
    """Per complete state (vintage, state, complete): ``fresh`` if only late lines made it complete."""
    now = ingest.delivery_manifest(lines).where("complete").select("vintage", "state", "complete")
    then = ingest.delivery_manifest(lines.where(~late)).where("complete").select("vintage", "state", F.lit(False).alias("fresh"))
    return now.join(then, ["vintage", "state"], "left").withColumn("fresh", F.coalesce("fresh", F.lit(True)))


def apply_late_lines(
    stored: DataFrame, geo_lines: DataFrame, count_lines: DataFrame, layouts: Layouts, vintage: int, cut: Column, target: str
) -> DataFrame:
    """Writes ``stored`` with all lines loaded after ``cut`` applied to ``target``, and returns what changed.

    ``stored`` has the wide records of the lines loaded up to ``cut``, with every field; ``target`` is a new folder, which
    then holds what :func:`ingest.ingest_2010_wide` or :func:`ingest.ingest_2020_wide` give for all lines. See
    :func:`record_changes` for the result.
    """
    tables = [t.where(F.col("path").startswith(f"{vintage}/")) for t in (geo_lines, count_lines)]
    late = F.coalesce(F.col("loaded_at") > cut, F.lit(False))
    lines = ingest.delivered_lines(*tables).where(F.col("vintage") == vintage)
    states = _written(_states(lines, late), "complete_states")
    sent_late = _written(lines.where(late).select("path", "line_no").distinct().withColumn("_late", F.lit(True)), "late_lines")
    touched = lines.join(F.broadcast(states), ["vintage", "state"]).join(sent_late, ["path", "line_no"], "left").where("fresh or _late")
    records = _written(_with_record(touched, layouts, vintage).select("_state", "_number").distinct(), "touched_records")

    loads = [t.select("path", "line_no", "line", "loaded_at") for t in tables]
    superseded = ingest.superseded_lines(loads[0].unionByName(loads[1]))
    geography, counts = (
        _of_records(
            _with_record(ingest.complete_lines(ingest.described_lines(ingest.latest_lines(t, superseded)), states), layouts, vintage),
            F.col("_state"), F.col("_number"), records, "left_semi",
        )
        for t in tables
    )
    rebuilt = _written(ingest.wide_records(geography, layouts, vintage, counts=counts), "rebuilt_records")
    key = (F.col("STUSAB"), record_number(F.col("LOGRECNO")))
    _of_records(stored, *key, records, "left_anti").unionByName(rebuilt).write.parquet(target)
    return record_changes(_of_records(stored, *key, records, "left_semi"), rebuilt)


def record_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(vintage, state_abbr, logrecno, change, population_before, population_after) of wide records that differ in any field.

    ``change`` is ``added``, ``removed`` or ``changed``. Records without a state or number can't be told apart by their
    key, so a different one counts as removed and added.
    """
    sides = [
        side.select(
            "vintage", F.col("STUSAB").alias("state_abbr"), record_number(F.col("LOGRECNO")).alias("logrecno"),
            F.col("P0010001").alias("population"), F.struct(*[F.col(f"`{c}`") for c in before.columns]).alias("record"), F.lit(n).alias("n"),
        )
        for side, n in ((before, -1), (after, 1))
    ]
    key = ["vintage", "state_abbr", "logrecno"]
    different = sides[0].unionByName(sides[1]).groupBy(*key, "population", "record").agg(F.sum("n").alias("n")).where("n <> 0")
    nameless = F.when(F.col("state_abbr").isNull() | F.col("logrecno").isNull(), F.col("record"))
    changes = different.groupBy(*key, nameless.alias("nameless")).agg(
        F.when(F.min("n") > 0, "added").when(F.max("n") < 0, "removed").otherwise("changed").alias("change"),
        F.max(F.when(F.col("n") < 0, F.col("population"))).alias("population_before"),
        F.max(F.when(F.col("n") > 0, F.col("population"))).alias("population_after"),
        F.max(F.abs("n")).cast("int").alias("times"),
    )
    return changes.withColumn("_", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select(
        *key, "change", "population_before", "population_after")
