"""Record layouts and field extraction from raw text lines.

A layout is a list of fields per (vintage, file kind): fixed-width files give a
1-based ``start`` and ``width``, delimited files only a position. The layouts
table is small, fixed metadata (about 1,200 rows); it is read once on the
driver to build column expressions, exactly like a schema. All parsing then
runs as ``substring`` / ``split`` expressions inside Spark's generated code,
and columns nobody selects are pruned before anything is computed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


GEO, SEGMENT1, SEGMENT2 = "geo", "segment1", "segment2"
LINK_FIELDS = ("FILEID", "STUSAB", "CHARITER", "CIFSN", "LOGRECNO")


@dataclass(frozen=True)
class Field:
    position: int
    name: str
    start: int | None = None
    width: int | None = None


Layouts = dict[tuple[int, str], list[Field]]


def load_layouts(layouts: DataFrame) -> Layouts:
    """Field lists per ``(vintage, file_kind)``, in position order; repeated rows count once."""
    rows = (
        layouts.dropDuplicates(["vintage", "file_kind", "position"])
        .select("vintage", "file_kind", "position", "field", "start", "width")
        .collect()
    )
    out: Layouts = {}
    for r in rows:
        out.setdefault((int(r.vintage), r.file_kind), []).append(
            Field(int(r.position), r.field, r.start, r.width)
        )
    for key, fields in out.items():
        fields.sort(key=lambda f: f.position)
        out[key] = repair_slices(fields)
    return out


def repair_slices(fields: list[Field]) -> list[Field]:
    """Fills a missing start or width of a fixed-width layout from its neighbours.

    Fixed-width slices are contiguous, so a field starts where the previous one
    ends and ends where the next one starts. Layouts without slices (delimited
    files) are returned unchanged.
    """
    if not any(f.start is not None for f in fields):
        return fields
    fixed = list(fields)
    for i, f in enumerate(fixed):
        start, width = f.start, f.width
        if start is None and i > 0 and fixed[i - 1].start is not None and fixed[i - 1].width is not None:
            start = fixed[i - 1].start + fixed[i - 1].width
        if width is None and start is not None and i + 1 < len(fixed) and fixed[i + 1].start is not None:
            width = fixed[i + 1].start - start
        fixed[i] = Field(f.position, f.name, start, width)
    return fixed


def delimited_parts(line: Column, sep: str) -> Column:
    """The line split at every ``sep``, empty trailing fields kept."""
    return F.split(line, "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep, -1)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def fixed_width_sql(fields: list[Field], line: str = "line") -> list[str]:
    """SQL expressions for the trimmed slices of a fixed-width line, for one ``selectExpr``.

    Blank slices and slices past a short line's end are null.
    """
    out = []
    for f in fields:
        if f.start is None or f.width is None:
            out.append(f"CAST(NULL AS STRING) AS {_quoted(f.name)}")
        else:
            out.append(f"nullif(trim(substring({line}, {int(f.start)}, {int(f.width)})), '') AS {_quoted(f.name)}")
    return out


def delimited_sql(fields: list[Field], parts: str = "_parts", cells_as_long: bool = False) -> list[str]:
    """SQL expressions reading fields of a split line by position; count cells as longs when asked."""
    out = []
    for f in fields:
        item = f"get({parts}, {int(f.position) - 1})"
        if cells_as_long and f.name not in LINK_FIELDS:
            out.append(f"try_cast({item} AS BIGINT) AS {_quoted(f.name)}")
        else:
            out.append(f"nullif(trim({item}), '') AS {_quoted(f.name)}")
    return out


def count_cells(fields: list[Field]) -> list[Field]:
    """The count cells of a segment layout (everything after the link fields)."""
    return [f for f in fields if f.name not in LINK_FIELDS]
