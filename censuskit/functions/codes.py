"""Decoders for the coded geography fields of the redistricting files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: ColumnOrName) -> Column:
    """Trimmed text, with an empty or all-blank value turned into null."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def record_number(c: ColumnOrName) -> Column:
    """First run of digits as a long (``AL17`` -> 17, ``0000017`` -> 17); null when none."""
    digits = F.regexp_extract(_col(c), r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("long"))


def normalize_code(c: ColumnOrName) -> Column:
    """District or county code as an int.

    Any decimal spelling counts: ``01``, ``1.0`` and ``1`` are 1; ``00`` and ``0.0``
    are 0 (an at-large district). Blank or non-numeric text is null.
    """
    t = F.trim(_col(c).cast("string"))
    d = t.try_cast("decimal(38,6)")
    whole = F.when(d == F.floor(d), d)
    return whole.try_cast("int")


def level_number(c: ColumnOrName) -> Column:
    """Summary level as an int (``040`` -> 40); blank or non-numeric is null."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))


def decode_region(c: ColumnOrName) -> Column:
    """Census region code to name: 1 Northeast, 2 Midwest, 3 South, 4 West.

    Null stays null; any other value (9 is Puerto Rico) is ``Other``.
    """
    t = F.trim(_col(c).cast("string"))
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t == "1", "Northeast")
        .when(t == "2", "Midwest")
        .when(t == "3", "South")
        .when(t == "4", "West")
        .otherwise("Other")
    )


def decode_metro(c: ColumnOrName) -> Column:
    """Central-city flag to metro status: ``Y`` Metropolitan, null stays null, else Non-Metropolitan."""
    t = _col(c)
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t == "Y", "Metropolitan")
        .otherwise("Non-Metropolitan")
    )
