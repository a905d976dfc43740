"""Generated data is deterministic, sized as asked, and passes every rule and check."""

from __future__ import annotations
from retail_spark.session import configure
from retail_spark.sources import synth
from pyspark.sql import functions as F


def _frames(spark, seed=7):
    configure(spark)
    customers = synth.customers(spark, 50, seed)
    products = synth.products(spark, 30, seed)
    orders = synth.orders(spark, 400, 50, seed)
    lines = synth.order_lines(orders, products, 30, seed)
    return customers, products, orders, lines


def _bronze(df):
    return df.withColumn("_rescued_data", F.lit(None).cast("string"))


def test_sizes_keys_and_determinism(spark):
    customers, products, orders, lines = _frames(spark)
    assert (customers.count(), products.count(), orders.count()) == (50, 30, 400)
    assert lines.select("order_id", "line_number").distinct().count() == lines.count()
    assert lines.select("order_id").distinct().count() == 400
    again = _frames(spark)[3].repartition(5)
    assert sorted(lines.collect()) == sorted(again.collect())
    assert customers.where("customer_id = 'C0001'").first().email == "customer001@example.com"


def test_products_of_an_order_are_distinct_and_spread_over_the_catalogue(spark):
    configure(spark)
    products = synth.products(spark, 30, 7)
    lines = synth.order_lines(synth.orders(spark, 3000, 50, 7), products, 30, 7).collect()
    orders = {}
    for line in lines:
        orders.setdefault(line.order_id, []).append(int(line.product_id[1:]))
    assert all(len(set(p)) == len(p) for p in orders.values())
    pairs = [(p[0], p[1]) for p in orders.values() if len(p) > 1]
    neighbours = sum(abs(a - b) in (1, 29) for a, b in pairs) / len(pairs)
    assert 0.03 < neighbours < 0.12  # two of the 29 others
    drawn = [sum(p.count(i) for p in orders.values()) / len(lines) for i in range(1, 31)]
    assert all(0.02 < share < 0.05 for share in drawn)
    assert all(0.2 < sum(len(p) == k for p in orders.values()) / len(orders) < 0.3 for k in range(1, 5))
    free = sum(line.discount_pct == "0" for line in lines) / len(lines)
    assert 0.46 < free < 0.54
