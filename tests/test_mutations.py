"""Changes to the input that must, or must not, change the results."""

from __future__ import annotations

from retail_spark.operators import clean
from retail_spark.plans.jobs import REPORT_NAME
from retail_spark.session import configure

from .fixtures import all_bronze


def test_sales_need_one_shuffle_of_orders_and_one_of_lines(spark):
    configure(spark)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    a, b = clean.clean_all(all_bronze(spark)), clean.clean_for_sales(all_bronze(spark))
    assert all(sorted(a[e].collect(), key=str) == sorted(b[e].collect(), key=str) for e in a)
    spark.conf.set(limit, "-1")
    try:
        joined = b["order_items"].join(b["orders"].select("order_id", "customer_id"), "order_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 2
