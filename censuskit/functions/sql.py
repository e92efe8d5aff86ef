"""The library's decoders and exact ratios as functions of Spark SQL, for questions written as text.

They are SQL functions: Spark puts their bodies in place of the call, so nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_SCALED = "abs(num) * CAST(power(10, digits) AS DECIMAL(38,0))"
_WHOLE = f"({_SCALED} DIV abs(den))"
_TWICE_REST = f"2 * ({_SCALED} - {_WHOLE} * abs(den))"

#: Name and parameters, result type and body of each function.
FUNCTIONS = (
    ("decode_region(code STRING)", "STRING",
     "CASE trim(code) WHEN '1' THEN 'Northeast' WHEN '2' THEN 'Midwest' WHEN '3' THEN 'South' WHEN '4' THEN 'West' ELSE nvl2(code, 'Other', NULL) END"),
    ("decode_metro(flag STRING)", "STRING", "CASE WHEN flag = 'Y' THEN 'Metropolitan' WHEN flag IS NOT NULL THEN 'Non-Metropolitan' END"),
    ("record_number(code STRING)", "BIGINT", "try_cast(nullif(regexp_extract(code, '([0-9]+)', 1), '') AS BIGINT)"),
    ("level_number(code STRING)", "INT", "CASE WHEN trim(code) RLIKE '^[0-9]+$' THEN try_cast(trim(code) AS INT) END"),
    # num / den to so many decimals, half to even, exactly from the integers
    ("round_ratio(num DECIMAL(38,0), den DECIMAL(38,0), digits INT DEFAULT 2)", "DOUBLE",
     f"CASE WHEN den <> 0 THEN sign(num) * sign(den) * ({_WHOLE} + CASE WHEN {_TWICE_REST} > abs(den) OR {_TWICE_REST} = abs(den) AND {_WHOLE} % 2 = 1"
     " THEN 1 ELSE 0 END) / power(10, digits) END"),
)


def register_functions(spark: SparkSession) -> None:
    """Makes the functions known to SQL texts of this session."""
    for name, kind, body in FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name} RETURNS {kind} RETURN {body}")
