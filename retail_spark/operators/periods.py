"""Customers and orders over any period, without reading the sales fact for each period again.

* **Active customers**: a customer's days are turned into spans in which the
  customer counts, and a running sum over the spans' ends gives every day's number.
* **Sets of orders**: orders are numbered and each day, product and currency keeps
  the numbers of its orders as bitmaps of 64 orders each, as most products have few
  orders a day.  Unlike counts, sets add up without counting an order twice, to
  exact numbers for months, products or both.
* **Sketches**: each day keeps a sketch of its buyers and one of its order values,
  of bounded size.  Merged over days, they answer any period with a small error.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import session

#: Pieces in which a day's orders are numbered side by side.
PIECES = 64
#: Sizes of the sketches: about 1.6 % error for buyers (2 ** 12 registers), 0.4 % of ranks for values.
BUYER_BITS, VALUE_ITEMS = 12, 1000


def active_customers(facts: DataFrame) -> DataFrame:
    """Customers with a purchase in the last 1, 7, 28 and 91 days, and those won and lost, for each day with sales.

    ``new_28`` bought in the last 28 days and never before, ``lost_28`` in the 28
    days before but not since.
    """
    days = facts.where("order_date IS NOT NULL AND customer_id IS NOT NULL").select("customer_id", F.unix_date("order_date").alias("day")).distinct()
    order = Window.partitionBy("customer_id").orderBy("day")
    days = days.select("day", F.lead("day").over(order).alias("next"), F.lag("day").over(order).isNull().alias("first"))
    day, following = F.col("day"), F.coalesce("next", F.lit(2**31 - 1))

    def span(name: str, start: Column, end: Column, counts: Column = F.lit(True)) -> Column:
        """A customer counts for ``name`` from ``start`` up to the day before ``end``."""
        some = counts & (start < end)
        return F.when(some, F.array(F.struct(F.lit(name).alias("name"), start.alias("day"), F.lit(1).alias("change")),
                                    F.struct(F.lit(name).alias("name"), end.alias("day"), F.lit(-1).alias("change"))))

    spans = [span(f"active_{n}", day, F.least(day + n, following)) for n in (1, 7, 28, 91)]
    spans += [span("new_28", day, day + 28, F.col("first")), span("lost_28", day + 28, F.least(day + 56, following))]
    names = ["active_1", "active_7", "active_28", "active_91", "new_28", "lost_28"]
    ends = days.select(F.inline(F.flatten(F.filter(F.array(*spans), lambda s: s.isNotNull()))))
    changes = ends.groupBy("day").agg(*[F.sum(F.when(F.col("name") == n, F.col("change")).otherwise(0)).alias(n) for n in names])
    # From here on there is one row per calendar day.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.select("day", *[F.sum(n).over(so_far).alias(n) for n in names])
    present = days.select("day").distinct()
    return running.join(present, "day", "left_semi").select(F.date_from_unix_date(F.col("day").cast("int")).alias("activity_date"), *names)


def number_orders(facts: DataFrame) -> DataFrame:
    """A number from 1 on for every order (``order_id``, ``number``), so that orders of one day lie close together."""
    orders = facts.groupBy("order_id").agg(F.min("order_date").alias("day")).withColumn("piece", F.pmod(F.xxhash64("order_id"), F.lit(PIECES)))
    orders = session.materialize(orders)
    sizes = orders.groupBy("day", "piece").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("day", "piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col("day").alias("of"), F.col("piece").alias("at"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("day", "piece").orderBy("order_id"))
    numbered = orders.withColumn("within", within)
    return numbered.join(starts, F.col("day").eqNullSafe(F.col("of")) & (F.col("piece") == F.col("at"))).select(
        "order_id", (F.col("start") + F.col("within")).alias("number")
    )


def order_sets(facts: DataFrame) -> DataFrame:
    """The orders of every day, product and currency as bitmaps: a row for each range of order numbers in use."""
    numbered = facts.select("order_date", "product_id", "currency", "order_id").join(number_orders(facts), "order_id")
    return numbered.groupBy("order_date", "product_id", "currency", F.shiftright("number", 6).alias("range")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(number % 64 as int))")).alias("orders")
    )


def count_orders(sets: DataFrame, **keys: Column) -> DataFrame:
    """Exact number of distinct orders for each combination of the named keys, from :func:`order_sets`."""
    merged = sets.groupBy(*[value.alias(name) for name, value in keys.items()], "range").agg(F.bit_or("orders").alias("orders"))
    return merged.groupBy(*keys).agg(F.sum(F.bit_count("orders")).alias("order_count"))


def orders_by_product_and_month(sets: DataFrame) -> DataFrame:
    """Distinct orders of each product and month, of each product and of each month, all from the same sets.

    ``level`` says which; the columns that a level adds up over are null.
    """
    month, product, currency = F.trunc("order_date", "month"), F.col("product_id"), F.col("currency")
    levels = {"product and month": {"product_id": product, "month": month}, "product": {"product_id": product}, "month": {"month": month}}
    parts = [
        count_orders(sets, **keys, currency=currency).withColumn("level", F.lit(level))
        for level, keys in levels.items()
    ]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return both.select("level", "product_id", "month", "currency", "order_count")


def daily_estimates(facts: DataFrame, totals: DataFrame) -> DataFrame:
    """A row for each day with sales: a sketch of its buyers, the number of its orders and a sketch of their values.

    ``totals`` holds one row per order.  Orders in other currencies than EUR or without amount are left out.
    """
    buyers = facts.where("order_date IS NOT NULL").groupBy("order_date").agg(F.hll_sketch_agg("customer_id", BUYER_BITS).alias("buyers"))
    valued = totals.where("order_date IS NOT NULL AND currency = 'EUR' AND net_sales_amount IS NOT NULL")
    values = valued.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.kll_sketch_agg_double(F.col("net_sales_amount").cast("double"), VALUE_ITEMS).alias("order_values")
    )
    return buyers.join(values, "order_date", "left")


def period_estimates(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated buyers and order values of each period (``first_day``, ``last_day``), from :func:`daily_estimates` alone."""
    days = periods.distinct().select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("order_date"))
    merged = days.join(daily, "order_date").groupBy("first_day", "last_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("customers"),
        F.sum("orders").alias("orders"),
        F.kll_merge_agg_double("order_values", VALUE_ITEMS).alias("order_values"),
    )
    shares = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    value = lambda share: F.when(F.col("orders") > 0, F.kll_sketch_get_quantile_double("order_values", F.lit(share))).cast(T.DecimalType(28, 2))
    found = merged.select("first_day", "last_day", "customers", "orders", *[value(share).alias(name) for name, share in shares.items()])
    return periods.distinct().join(found, ["first_day", "last_day"], "left").fillna({"customers": 0.0, "orders": 0})
