"""Ratios of counts: growth, shares and exact rounding.

Rounding a ratio of two integers is done in integer arithmetic, so a value that
lies exactly half-way (800 -> 801 is 0.125 %) rounds the same on every engine;
rounding the double ``0.125`` would depend on its binary expansion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from censuskit.functions.codes import ColumnOrName, _col

HALF_EVEN = "half_even"
HALF_UP = "half_up"


def safe_divide(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double; null when either is null or ``den`` is 0."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def round_ratio(
    num: ColumnOrName,
    den: ColumnOrName,
    scale: int = 2,
    mode: str = HALF_EVEN,
) -> Column:
    """``num / den`` rounded to ``scale`` decimals, computed exactly from integers.

    ``mode`` is ``half_even`` (banker's) or ``half_up`` (half away from zero).
    Null when either input is null or ``den`` is 0. Returns a long for
    ``scale == 0`` and a double otherwise.
    """
    if mode not in (HALF_EVEN, HALF_UP):
        raise ValueError(f"unknown rounding mode {mode!r}")
    n = _col(num).cast("decimal(38,0)") * F.lit(10**scale).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    sign = F.signum(n) * F.signum(d)
    a, b = F.abs(n), F.abs(d)
    q = _div(a, b).cast("decimal(38,0)")
    r = a - q * b
    twice = r * 2
    if mode == HALF_UP:
        bump = F.when(twice >= b, 1).otherwise(0)
    else:
        bump = F.when(twice > b, 1).when((twice == b) & (q % 2 == 1), 1).otherwise(0)
    rounded = (q + bump) * sign.cast("decimal(38,0)")
    value = rounded.cast("long") if scale == 0 else rounded.cast("double") / F.lit(float(10**scale))
    return F.when(d != 0, value)


def growth_rate(
    old: ColumnOrName,
    new: ColumnOrName,
    percent: bool = True,
    scale: int | None = None,
    mode: str = HALF_EVEN,
    positive_base: bool = False,
) -> Column:
    """Relative change from ``old`` to ``new``.

    As a percentage (``percent=True``) or a fraction. ``scale=None`` leaves it
    unrounded (double arithmetic); a scale rounds exactly with ``mode``. Null when
    either value is null or the base is 0 (or not positive, with ``positive_base``).
    """
    o, n = _col(old), _col(new)
    guard = (o > 0) if positive_base else (o != 0)
    if scale is None:
        value = (n - o).cast("double") / o.cast("double")
        if percent:
            value = value * F.lit(100.0)
        return F.when(guard & n.isNotNull(), value)
    factor = 100 if percent else 1
    return F.when(guard, round_ratio((n - o) * F.lit(factor), o, scale, mode))


def youth_count(total: ColumnOrName, adult: ColumnOrName) -> Column:
    """People under 18: ``total - adult``."""
    return _col(total) - _col(adult)


def youth_share(total: ColumnOrName, adult: ColumnOrName) -> Column:
    """Percent of people under 18: ``(1 - adult / total) * 100``; null on a zero total."""
    t, a = _col(total), _col(adult)
    return F.when(t != 0, (F.lit(1.0) - a.cast("double") / t.cast("double")) * F.lit(100.0))


def is_stagnant(pct: ColumnOrName, threshold: float = 2.0) -> Column:
    """True when ``abs(pct) < threshold``, strictly; a null change is false."""
    return F.coalesce(F.abs(_col(pct)) < F.lit(float(threshold)), F.lit(False))


def unit_label(state: ColumnOrName, name: ColumnOrName) -> Column:
    """``state-name``; null when either part is null."""
    return F.concat(_col(state), F.lit("-"), _col(name))
