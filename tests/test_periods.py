"""Estimates for periods against exact figures, additive order sets, and keys one typing error apart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from retail_spark.operators import analytics, periods, suggestions
from retail_spark.plans import jobs
from retail_spark.session import materialize

from .conftest import data_dir


def test_period_estimates_are_near(spark):
    tables = data_dir("sf0.01")
    facts = materialize(jobs._facts(spark, tables))
    buyers = [(r.order_date, r.customer_id) for r in facts.where("order_date IS NOT NULL").select("order_date", "customer_id").distinct().collect()]
    totals = analytics.order_net_totals(facts).where("currency = 'EUR' AND net_sales_amount IS NOT NULL AND order_date IS NOT NULL")
    amounts = [(r.order_date, r.net_sales_amount) for r in totals.collect()]
    found = jobs.period_estimates(spark, tables).collect()
    assert len(found) == 171
    close = 0
    for row in found:
        inside = lambda day: row.first_day <= day <= row.last_day
        exact = len({customer for day, customer in buyers if inside(day)})
        values = sorted(amount for day, amount in amounts if inside(day))
        assert row.orders == len(values)
        assert abs(row.customers - exact) <= max(1, 0.15 * exact)
        close += abs(row.customers - exact) <= 0.05 * exact
        for share, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            below, upto = sum(v < value for v in values) / len(values), sum(v <= value for v in values) / len(values)
            assert values[0] <= value <= values[-1] and below - 0.01 <= share <= upto + 0.01
    assert close >= 0.95 * len(found)


def test_periods_without_sales(spark):
    spans = [("1990-01-01", "1990-01-31"), ("2025-01-01", "2026-06-30"), ("2025-01-01", "2026-06-30")]
    rows = {r.first_day: r for r in jobs.period_estimates(spark, data_dir("sf0.001"), spans).collect()}
    assert tuple(rows[dt.date(1990, 1, 1)])[2:] == (0.0, 0, None, None, None)
    assert rows[dt.date(2025, 1, 1)].orders > 0 and len(rows) == 2


def test_order_sets_add_up_without_counting_twice(spark):
    """An order with two products, on two days, counts once in each total."""
    day = lambda n: dt.date(2026, 1, n)
    rows = [("O1", day(1), "P1"), ("O1", day(1), "P2"), ("O2", day(2), "P1"), ("O2", day(3), "P1"), ("O3", None, "P2"), ("O3", None, "P2")]
    facts = spark.createDataFrame(rows, "order_id string, order_date date, product_id string").withColumn("currency", F.lit("EUR"))
    sets = materialize(periods.order_sets(facts))
    counts = {(r.level, r.product_id, r.month): r.order_count for r in periods.orders_by_product_and_month(sets).collect()}
    assert counts == {
        ("product and month", "P1", day(1)): 2, ("product and month", "P2", day(1)): 1, ("product and month", "P2", None): 1,
        ("product", "P1", None): 2, ("product", "P2", None): 2, ("month", None, day(1)): 2, ("month", None, None): 1,
    }
    assert sorted(r.number for r in periods.number_orders(facts).collect()) == [1, 2, 3]


def test_order_sets_stay_small_and_exact(spark):
    """Each of 300 orders has two of seven products; a set of few orders is one number, not a large bitmap."""
    rows = [(f"O{i}", dt.date(2026, 1 + i % 2, 1 + i % 9), f"P{(i + step) % 7}") for i in range(300) for step in (0, 3)]
    facts = spark.createDataFrame(rows, "order_id string, order_date date, product_id string").withColumn("currency", F.lit("EUR"))
    sets = materialize(periods.order_sets(facts))
    assert dict(sets.dtypes)["orders"] == "bigint"
    counts = {(r.product_id, r.month): r.order_count for r in periods.orders_by_product_and_month(sets).collect()}
    levels = {(product, day and day.replace(day=1)) for _, date, name in rows for product, day in ((name, date), (name, None), (None, date))}
    inside = lambda row, key: key[0] in (None, row[2]) and (key[1] is None or key[1].month == row[1].month)
    assert counts == {key: len({row[0] for row in rows if inside(row, key)}) for key in levels}


def test_one_typing_error(spark):
    """Made-up pairs of keys; characters are code points."""
    pairs = {("C12", "C21"): True, ("C12", "C1"): True, ("C1", "C12"): True, ("C12", "C13"): True, ("C12", "C12"): False, ("C123", "C321"): False,
             ("aé", "éa"): True, ("é1", "è1"): True, ("a", "b"): True, ("ab", "cd"): False, ("C123", "C1"): False, ("x y", "xy"): True, ("a", "A"): True}
    df = spark.createDataFrame([(a, b) for a, b in pairs], "a string, b string")
    forms = F.arrays_overlap(suggestions.shortened(F.col("a")), suggestions.shortened(F.col("b")))
    near = suggestions.one_error_apart(F.col("a"), F.col("b"))
    found = df.select("a", "b", near.alias("near"), forms.alias("meet")).collect()
    assert {(r.a, r.b): r.near for r in found} == pairs
    assert all(r.meet for r in found if r.near)
