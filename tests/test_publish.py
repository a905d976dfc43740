"""A failed gate names dataset and rules and leaves the previous version readable."""

from __future__ import annotations

import os

import pytest

from retail_spark.functions.rules import Rule
from retail_spark.plans import jobs
from retail_spark.plans import publish as P
from pyspark.sql import functions as F

from .conftest import data_dir


def _rules():
    return [Rule("positive", F.col("x") > 0), Rule("named", F.col("name").isNotNull())]


def test_failed_gate_keeps_previous_version(spark, scratch_dir):
    root = os.path.join(scratch_dir, "t")
    name = "`spark_catalog`.`gate_test_silver`.`t`"
    good = spark.createDataFrame([(1, "a"), (2, "b")], "x int, name string")
    staged = P.publish(spark, good, "t", root, _rules(), name, "test table", "silver")
    assert staged.row_count == 2
    bad = spark.createDataFrame([(1, "a"), (-1, None), (None, "c")], "x int, name string")
    with pytest.raises(P.QualityGateError) as err:
        P.publish(spark, bad, "t", root, _rules(), name, "test table", "silver")
    assert err.value.dataset == "t"
    assert err.value.failed_rules == ["named", "positive"]
    assert err.value.counts == {"positive": 2, "named": 1}
    assert sorted(r.x for r in spark.table(name).collect()) == [1, 2]
    assert P.published_version(spark, root) == staged.path
    props = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    assert props["quality"] == "silver"


def test_single_jobs_publish_their_tables(spark, caplog):
    tables = data_dir("sf0.01")
    rows = jobs.daily_sales(spark, tables).count()
    assert spark.table("spark_catalog.jobs_gold.gold_daily_sales").count() == rows > 0
    # These orders break rules: all rows are returned, and the published table stays as it was.
    before = spark.table("spark_catalog.jobs_silver.silver_orders").count() if spark.catalog.tableExists(
        "spark_catalog.jobs_silver.silver_orders") else 0
    assert jobs.clean_orders(spark, tables).count() > 0
    assert "silver_orders not published" in caplog.text and "valid_status" in caplog.text
    assert spark.table("spark_catalog.jobs_silver.silver_orders").count() == before
