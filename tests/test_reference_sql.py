"""Every job that has reference SQL returns the same multiset of rows as DuckDB."""

from __future__ import annotations

import pytest

from retail_spark.plans import jobs

from .compare import diff, duckdb_rows, normalise_rows, spark_rows
from .conftest import data_dir

WITH_SQL = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(jobs)
    if name.endswith("_SQL") and not name.startswith("_") and callable(getattr(jobs, name[: -len("_SQL")].lower(), None))
)


def test_reference_sql_covers_core_jobs():
    for name in ("sales_lines", "daily_sales", "integrity_checks", "rule_violation_report"):
        assert name in WITH_SQL


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, scale):
    tables = data_dir(scale)
    df = getattr(jobs, name)(spark, tables)
    got = normalise_rows(spark_rows(df))
    want = normalise_rows(duckdb_rows(tables, getattr(jobs, name.upper() + "_SQL")))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", ["integrity_report"])
def test_report_order_matches(spark, name):
    tables = data_dir("sf0.01")
    got = [tuple(r) for r in getattr(jobs, name)(spark, tables).collect()]
    want = duckdb_rows(tables, getattr(jobs, name.upper() + "_SQL"))
    assert got == [tuple(w) for w in want]
