"""Least-squares trends of counts over census years.

The fit is an ordinary aggregation: each group only needs ``n``, ``sum x``,
``sum y``, ``sum x^2`` and ``sum xy``, which Spark combines partially on every
task. With ``x = year - target`` the line's value at ``target`` is its
intercept, ``(Sy*Sxx - Sx*Sxy) / (n*Sxx - Sx^2)``; both terms are integers, so
the forecast is rounded exactly (half to even) instead of from a double.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censuskit.functions.ratios import HALF_EVEN, round_ratio


def line_sums(x: Column, y: Column, prefix: str = "") -> list[Column]:
    """Aggregates needed for a least-squares line through the points with non-null x and y."""
    ok = x.isNotNull() & y.isNotNull()
    xd = F.when(ok, x.cast("decimal(38,0)"))
    yd = F.when(ok, y.cast("decimal(38,0)"))
    return [
        F.count(F.when(ok, F.lit(1))).alias(f"{prefix}n"),
        F.coalesce(F.sum(xd), F.lit(0).cast("decimal(38,0)")).alias(f"{prefix}sx"),
        F.sum(yd).alias(f"{prefix}sy"),
        F.coalesce(F.sum(xd * xd), F.lit(0).cast("decimal(38,0)")).alias(f"{prefix}sxx"),
        F.sum(xd * yd).alias(f"{prefix}sxy"),
        F.min(F.when(ok, x)).alias(f"{prefix}xmin"),
        F.max(F.when(ok, x)).alias(f"{prefix}xmax"),
    ]


def line_value_at_zero(prefix: str = "") -> Column:
    """Rounded (half-even) value at x = 0 of the line fitted from :func:`line_sums`.

    Null with fewer than two distinct x values.
    """
    n, sx, sy, sxx, sxy = (F.col(f"{prefix}{c}").cast("decimal(38,0)") for c in ("n", "sx", "sy", "sxx", "sxy"))
    num = sy * sxx - sx * sxy
    den = n * sxx - sx * sx
    distinct = F.col(f"{prefix}xmin") < F.col(f"{prefix}xmax")
    return F.when(distinct, round_ratio(num, den, 0, HALF_EVEN))


def linear_forecast(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    target: int,
    x: str = "year",
) -> DataFrame:
    """Per group of ``keys``: ``points`` (rows with a non-null value) and the rounded forecast at ``target``.

    Repeated x values all count as points; groups with fewer than two distinct x
    values get a null forecast.
    """
    xc = F.col(x).cast("long") - F.lit(target)
    sums = df.groupBy(*keys).agg(*line_sums(xc, F.col(value)))
    return sums.select(*keys, F.col("n").cast("long").alias("points"), line_value_at_zero().alias("forecast"))
