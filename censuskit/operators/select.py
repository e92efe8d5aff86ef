"""Row selection helpers: slicing the panel, dropping incomplete rows, auditing repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def slice_panel(
    df: DataFrame,
    years: Sequence[int] | None = None,
    states: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Rows matching every given list (values compared exactly); a list left out does not filter."""
    cond = F.lit(True)
    for col, values in (("year", years), ("state_abbr", states), ("region", regions), ("name", names)):
        if values is not None:
            cond = cond & F.col(col).isin(list(values))
    return df.where(cond)


def drop_missing(df: DataFrame, cols: Sequence[str], blanks: bool = True) -> DataFrame:
    """Drops rows with a null in any of ``cols``; with ``blanks`` also an empty text value."""
    out = df.dropna(subset=list(cols))
    if blanks:
        text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
        for c in cols:
            if c in text:
                out = out.where(F.trim(F.col(c)) != "")
    return out


def duplicate_audit(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row: ``rows`` and ``distinct_rows`` of the projection on ``cols`` (all columns by default).

    Rows holding nulls count like any other (the distinct count runs on a struct
    of the columns, which is never null itself).
    """
    cols = list(cols or df.columns)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias("distinct_rows"),
    )


def sort_in_partitions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Orders rows within each partition only (``SORT BY``): no global sort, no shuffle."""
    return df.sortWithinPartitions(*keys)
