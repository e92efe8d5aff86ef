"""Text rendering of report numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def format_report(df: DataFrame, decimals: dict[str, int]) -> DataFrame:
    """Render the named numeric columns as text with thousands separators.

    ``decimals`` maps a column to its number of decimals. Rounding is half-even
    (``format_number``); a negative value keeps its leading minus; null stays null.
    """
    return df.select(
        *[
            F.format_number(F.col(c), decimals[c]).alias(c) if c in decimals else F.col(c)
            for c in df.columns
        ]
    )
