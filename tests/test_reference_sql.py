"""Every report with reference SQL returns the same rows as that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from censuskit.plans import jobs, reference_sql, reference_sql_names
from censuskit.sources.tables import INPUT_TABLES, table_path
from tests.conftest import data_root, rows_equal

SCALES = ["sf0.01", "odd"]


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        p = table_path(root, t)
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, name, scale):
    root = os.path.join(data_root(), scale)
    df = getattr(jobs, name)(spark, root)
    got = [tuple(r) for r in df.collect()]
    names, want = duck_rows(root, reference_sql(name))
    assert df.columns == names
    sql = reference_sql(name).upper()
    ordered = "ORDER BY" in sql.rsplit(")", 1)[-1] and "LIMIT" not in sql
    rows_equal(got, want, ordered=ordered)
