"""Column expressions: every helper here returns a ``Column`` and runs JVM-side."""

from censuskit.functions.codes import (
    decode_metro,
    decode_region,
    normalize_code,
    record_number,
    level_number,
    blank_to_null,
)
from censuskit.functions.ratios import (
    growth_rate,
    is_stagnant,
    round_ratio,
    unit_label,
    youth_count,
    youth_share,
    safe_divide,
)
from censuskit.functions.races import (
    RACE_COLUMNS,
    RACE_LABELS,
    COUNT_COLUMNS,
    largest_group,
    smallest_group,
    shannon_index,
    races_sum,
)
from censuskit.functions.formatting import format_report

__all__ = [
    "decode_metro",
    "decode_region",
    "normalize_code",
    "record_number",
    "level_number",
    "blank_to_null",
    "growth_rate",
    "is_stagnant",
    "round_ratio",
    "unit_label",
    "youth_count",
    "youth_share",
    "safe_divide",
    "RACE_COLUMNS",
    "RACE_LABELS",
    "COUNT_COLUMNS",
    "largest_group",
    "smallest_group",
    "shannon_index",
    "races_sum",
    "format_report",
]
