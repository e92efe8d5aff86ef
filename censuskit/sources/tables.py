"""Reading the stored tables: raw deliveries, layouts and the clean panel.

Every table is one parquet dataset ``<root>/<name>.parquet``. Readers select
columns with explicit types, so a query reads only what it needs (the scan's
``ReadSchema`` is pruned by Catalyst) and filters reach the parquet reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("unique_key", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("state_abbr", T.StringType()),
        T.StructField("logrecno", T.LongType()),
        T.StructField("summary_level", T.IntegerType()),
        T.StructField("county", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("district", T.IntegerType()),
        T.StructField("total_population", T.LongType()),
        T.StructField("white_population", T.LongType()),
        T.StructField("black_population", T.LongType()),
        T.StructField("american_indian_population", T.LongType()),
        T.StructField("asian_population", T.LongType()),
        T.StructField("native_hawaiian_population", T.LongType()),
        T.StructField("other_race_population", T.LongType()),
        T.StructField("two_or_more_races_population", T.LongType()),
        T.StructField("total_adult_pop", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("metro_status", T.StringType()),
    ]
)
PANEL_COLUMNS = [f.name for f in PANEL_SCHEMA.fields]

RAW_LINE_SCHEMA = "path string, line_no long, line string, loaded_at timestamp"
ARCHIVE_COLUMNS = ["path", "modified_at", "length", "content"]
LAYOUT_COLUMNS = ["vintage", "file_kind", "position", "field", "start", "width"]

INPUT_TABLES = ("pl_archives", "geo_lines", "count_lines", "layouts", "census_panel")


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``root``, as written."""
    return spark.read.parquet(table_path(root, name))


def conform_panel(df: DataFrame) -> DataFrame:
    """The 19 panel columns, in order, with the panel's types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PANEL_SCHEMA.fields])


def read_panel(spark: SparkSession, root: str) -> DataFrame:
    """The clean panel stored at ``<root>/census_panel.parquet``, or as ORC at ``<root>/census_panel.orc``."""
    try:
        return conform_panel(read_table(spark, root, "census_panel"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return conform_panel(spark.read.orc(table_path(root, "census_panel", "orc")))


def read_geo_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(RAW_LINE_SCHEMA).parquet(table_path(root, "geo_lines"))


def read_count_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(RAW_LINE_SCHEMA).parquet(table_path(root, "count_lines"))


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pl_archives").select(*ARCHIVE_COLUMNS)


def read_layouts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "layouts").select(*LAYOUT_COLUMNS)
