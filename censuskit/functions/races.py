"""Measures over the seven race groups of table P1."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from censuskit.functions.codes import ColumnOrName, _col

# The seven single-race and multi-race count columns of the panel, in table order
# (P0010003 .. P0010009). Labels drop the "_population" suffix.
RACE_COLUMNS = [
    "white_population",
    "black_population",
    "american_indian_population",
    "asian_population",
    "native_hawaiian_population",
    "other_race_population",
    "two_or_more_races_population",
]
RACE_LABELS = [c[: -len("_population")] for c in RACE_COLUMNS]

# All nine count columns of the panel.
COUNT_COLUMNS = ["total_population", *RACE_COLUMNS, "total_adult_pop"]


def _first_equal(target: Column, cols: list[Column], labels: list[str]) -> Column:
    expr = F.lit(None).cast("string")
    for c, label in reversed(list(zip(cols, labels))):
        expr = F.when(c == target, F.lit(label)).otherwise(expr)
    return F.when(target.isNotNull(), expr)


def largest_group(cols: list[ColumnOrName] | None = None, labels: list[str] | None = None) -> tuple[Column, Column]:
    """(count, label) of the largest group; nulls ignored, the first column wins ties."""
    cs = [_col(c) for c in (cols or RACE_COLUMNS)]
    top = F.greatest(*cs)
    return top, _first_equal(top, cs, labels or RACE_LABELS)


def smallest_group(cols: list[ColumnOrName] | None = None, labels: list[str] | None = None) -> tuple[Column, Column]:
    """(count, label) of the smallest group; zeros count, the first column wins ties."""
    cs = [_col(c) for c in (cols or RACE_COLUMNS)]
    low = F.least(*cs)
    return low, _first_equal(low, cs, labels or RACE_LABELS)


def races_sum(cols: list[ColumnOrName] | None = None) -> Column:
    """Sum of the race columns; null if any is null."""
    cs = [_col(c) for c in (cols or RACE_COLUMNS)]
    total = cs[0]
    for c in cs[1:]:
        total = total + c
    return total


def shannon_index(
    total: ColumnOrName,
    cols: list[ColumnOrName] | None = None,
    require_sum: bool = True,
) -> Column:
    """Shannon diversity ``-sum(p ln p)`` over the groups with a positive count.

    ``p = count / total``. Null when the total is null or 0 or a group is null;
    with ``require_sum`` also when the groups do not add up to the total. A single
    group gives 0.0 (never -0.0). Unrounded.
    """
    t = _col(total)
    cs = [_col(c) for c in (cols or RACE_COLUMNS)]
    td = t.cast("double")
    terms = [F.when(c > 0, -(c.cast("double") / td) * F.log(c.cast("double") / td)).otherwise(F.lit(0.0)) for c in cs]
    h = terms[0]
    for term in terms[1:]:
        h = h + term
    h = h + F.lit(0.0)
    ok = t.isNotNull() & (t != 0)
    for c in cs:
        ok = ok & c.isNotNull()
    if require_sum:
        ok = ok & (races_sum(cs) == t)
    return F.when(ok, h)
