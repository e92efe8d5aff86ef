"""Jobs on stored raw deliveries: changed tables, corrected deliveries, lines sent again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from censuskit.plans import jobs
from tests.conftest import data_root


@pytest.fixture()
def root(spark, scratch):
    """One state of the small tables, in a folder of its own."""
    source = f"{data_root()}/sf0.001"
    for name in ("layouts", "pl_archives"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    for name in ("geo_lines", "count_lines"):
        spark.read.parquet(f"{source}/{name}.parquet").where("path like '2010/ca/%'").write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def counted(spark, root) -> int:
    return jobs.raw_level_counts(spark, root).where("vintage = 2010").agg(F.sum("records")).first()[0] or 0


def test_reports_follow_a_change_of_the_tables(spark, root):
    before = counted(spark, root)
    geo = spark.read.parquet(f"{root}/geo_lines.parquet")
    extra = geo.where("line like '%'").limit(1).select("path", F.lit(10**9).alias("line_no"), F.concat(F.substring("line", 1, 18), F.lit("9999999"), F.expr("substring(line, 26)")).alias("line"), "loaded_at")
    extra.write.mode("append").parquet(f"{root}/geo_lines.parquet")
    assert before and counted(spark, root) == before + 1


def test_a_corrected_delivery_wins_in_any_order(spark, root):
    lines = spark.read.parquet(f"{root}/geo_lines.parquet")
    layouts = jobs._layouts(spark, root)
    later = lines.limit(1).select("path", "line_no", F.regexp_replace("line", "^PLST  ", "PLNEW ").alias("line"), (F.col("loaded_at") + F.expr("interval 99 days")).alias("loaded_at"))
    later = spark.createDataFrame(later.collect(), lines.schema)
    counts = spark.read.parquet(f"{root}/count_lines.parquet")
    for both in (lines.unionByName(later), later.unionByName(lines)):
        wide = jobs.ingest.ingest_2010_wide(both.coalesce(1), counts, layouts, ("FILEID", "STUSAB", "LOGRECNO"))
        assert wide.where("FILEID like 'PLNEW%'").count() == 1


def test_geography_samples_take_the_version_loaded_last(spark, root):
    lines = spark.read.parquet(f"{root}/geo_lines.parquet")
    layouts = jobs._layouts(spark, root)
    later = lines.limit(1).select("path", "line_no", F.expr("concat(substring(line, 1, 8), '999', substring(line, 12))").alias("line"), (F.col("loaded_at") + F.expr("interval 99 days")).alias("loaded_at"))
    later = spark.createDataFrame(later.collect(), lines.schema)
    for both in (lines.unionByName(later), later.unionByName(lines)):
        found = jobs.deliveries.geography_records(jobs.ingest.described_lines(both.coalesce(1)), layouts, [2010])
        assert found.where("SUMLEV = '999'").count() == 1
        assert found.count() == lines.select("path", "line_no").distinct().count()


def test_a_short_line_sent_again_whole_is_ingested(spark, root, scratch):
    lines = spark.read.parquet(f"{root}/geo_lines.parquet").where("length(line) >= 500")
    first = lines.orderBy("line_no").first()
    again = spark.createDataFrame([(first.path, first.line_no, first.line[:100], first.loaded_at)], lines.schema)
    spark.createDataFrame([*lines.collect(), *again.collect()], lines.schema).write.mode("overwrite").parquet(f"{root}/other/geo_lines.parquet")
    for name in ("layouts", "count_lines"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{root}/other/{name}.parquet")
    bad = jobs.quarantine_bad_lines(spark, f"{root}/other", f"{root}/out")
    assert bad.where(F.col("path") == first.path).where(F.col("line_no") == first.line_no).collect()[0].reason == "short"
    record = int(first.line[18:25])
    assert spark.read.parquet(f"{root}/out/wide_2010").where(F.col("LOGRECNO").cast("int") == record).where("SUMLEV is not null").count() == 1
