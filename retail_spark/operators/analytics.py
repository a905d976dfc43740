"""Sales analytics over the completed-sales fact and the cleaned tables.

Every report is a grouped aggregate or a join of aggregates.  Where a report
needs a per-key value first (a customer's first month, a product's revenue),
that value is aggregated by key and joined back, rather than computed with a
window over an unbounded key, so a hot customer or product never lands in a
single task.  Totals used as denominators are scalar subqueries, so no row
reaches the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import session
from ..functions.money import exact_net_amount, gross_amount, net_amount
from ..functions.parse import month_start, parse_instant, trim_spaces, utc_date

SUM_MONEY = T.DecimalType(28, 2)
WIDE_MONEY = T.DecimalType(38, 2)


def _units(col: str = "quantity"):
    return F.sum(col).cast(T.LongType())


def country_sales(facts: DataFrame) -> DataFrame:
    """Completed sales per customer country, month and currency, with active customers."""
    return (
        facts.withColumn("month", month_start(F.col("order_date")))
        .groupBy("country_code", "month", "currency")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("net_sales_amount").alias("net_sales_amount"),
        )
    )


def category_daily_sales(facts: DataFrame) -> DataFrame:
    """Completed sales per day, product category (as cleaned) and currency."""
    return facts.groupBy("order_date", "category", "currency").agg(
        F.count_distinct("order_id").alias("order_count"),
        _units().alias("units_sold"),
        F.sum("net_sales_amount").alias("net_sales_amount"),
    )


def monthly_channel_sales(facts: DataFrame) -> DataFrame:
    """Completed sales per calendar month, channel and currency."""
    return (
        facts.withColumn("month", month_start(F.col("order_date")))
        .groupBy("month", "sales_channel", "currency")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            _units().alias("units_sold"),
            F.sum("net_sales_amount").alias("net_sales_amount"),
        )
    )


def discount_band_sales(facts: DataFrame) -> DataFrame:
    """Gross value, net value and the discount given away, per discount level."""
    agg = facts.groupBy("discount_pct").agg(
        F.count(F.lit(1)).alias("line_rows"),
        _units().alias("units_sold"),
        F.sum(gross_amount(F.col("quantity"), F.col("unit_price"))).alias("gross_amount"),
        F.sum("net_sales_amount").alias("net_sales_amount"),
    )
    return agg.withColumn(
        "discount_amount", (F.col("gross_amount") - F.col("net_sales_amount")).cast(SUM_MONEY)
    )


def price_deviation_by_product(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Transaction prices of completed sales against each cleaned list price of the product."""
    pairs = facts.select("product_id", "unit_price").join(
        products.select("product_id", "list_price"), "product_id"
    )
    return pairs.groupBy("product_id", "list_price").agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        F.count_if(F.col("unit_price") < F.col("list_price")).alias("below_list"),
        F.count_if(F.col("unit_price") > F.col("list_price")).alias("above_list"),
    )


def customer_cohorts(facts: DataFrame) -> DataFrame:
    """Customers by month of first completed order, with activity in later months."""
    rows = facts.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    cohorts = rows.groupBy("customer_id").agg(month_start(F.min("order_date")).alias("cohort_month"))
    return (
        rows.join(cohorts, "customer_id")
        .withColumn("activity_month", month_start(F.col("order_date")))
        .groupBy("cohort_month", "activity_month", "currency")
        .agg(
            F.count_distinct("customer_id").alias("active_customers"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("net_sales_amount").alias("net_sales_amount"),
        )
    )


def basket_size_distribution(facts: DataFrame) -> DataFrame:
    """How many completed orders have one, two, three or more lines."""
    baskets = (
        facts.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count_distinct("line_number").cast(T.LongType()).alias("basket_size"))
    )
    total = baskets.agg(F.count(F.lit(1))).scalar()
    return (
        baskets.groupBy("basket_size")
        .agg(F.count(F.lit(1)).alias("orders"))
        .withColumn("share", (F.col("orders") / total).cast(T.DoubleType()))
    )


def top_products_by_category(facts: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by net revenue within each category and currency.

    Revenue is aggregated per product first, so the ranking window sees one
    row per product of a category - bounded by the catalogue, not the sales.
    """
    revenue = (
        facts.where(F.col("product_id").isNotNull() & F.col("net_sales_amount").isNotNull())
        .groupBy("category", "currency", "product_id")
        .agg(F.sum("net_sales_amount").alias("net_sales_amount"))
    )
    order = Window.partitionBy("category", "currency").orderBy(
        F.col("net_sales_amount").desc(), F.col("product_id").asc()
    )
    return (
        revenue.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("category", "currency", "rank", "product_id", "net_sales_amount")
    )


def products_never_sold(products: DataFrame, facts: DataFrame) -> DataFrame:
    """Catalogue rows whose product appears in no completed sale."""
    sold = facts.select("product_id").distinct()
    return (
        products.where(F.col("product_id").isNotNull())
        .join(sold, "product_id", "left_anti")
        .select("product_id", "product_name", "category", "list_price")
        .distinct()
    )


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers with no order of any status."""
    ordering = orders.select("customer_id").distinct()
    return (
        customers.where(F.col("customer_id").isNotNull())
        .join(ordering, "customer_id", "left_anti")
        .select("customer_id", "customer_name", "country_code", "created_at")
        .distinct()
    )


def repeat_customer_share(facts: DataFrame) -> DataFrame:
    """Per country, buyers and the share that came back for a second completed order."""
    per_buyer = (
        facts.where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull())
        .groupBy("country_code", "customer_id")
        .agg(F.count_distinct("order_id").alias("_orders"))
    )
    return (
        per_buyer.groupBy("country_code")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count_if(F.col("_orders") >= 2).alias("repeat_buyers"),
        )
        .withColumn("repeat_share", (F.col("repeat_buyers") / F.col("buyers")).cast(T.DoubleType()))
    )


def line_amount_audit(facts: DataFrame) -> DataFrame:
    """Check every line amount against an independent exact calculation.

    Also shows the error that rounding once after summing would make instead
    of rounding each line.
    """
    q, p, d = F.col("quantity"), F.col("unit_price"), F.col("discount_pct")
    recomputed = net_amount(q, p, d)
    agg = facts.agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.count_if(~F.col("net_sales_amount").eqNullSafe(recomputed)).alias("mismatched_rows"),
        F.sum("net_sales_amount").cast(WIDE_MONEY).alias("per_line_total"),
        F.round(F.sum(exact_net_amount(q, p, d)), 2).cast(WIDE_MONEY).alias("after_sum_total"),
    )
    return agg.withColumn(
        "rounding_gap", (F.col("per_line_total") - F.col("after_sum_total")).cast(WIDE_MONEY)
    )


def order_status_summary(orders: DataFrame) -> DataFrame:
    """Cleaned orders per day, status and channel, every status kept."""
    return (
        orders.withColumn("order_date", utc_date(F.col("order_timestamp")))
        .groupBy("order_date", "order_status", "sales_channel")
        .agg(F.count_distinct("order_id").alias("order_count"))
    )


def order_net_totals(facts: DataFrame) -> DataFrame:
    """Each completed order's total as the sum of its rounded line amounts."""
    return facts.groupBy("order_id", "order_date", "customer_id", "currency").agg(
        F.count(F.lit(1)).alias("line_rows"),
        _units().alias("units"),
        F.sum("net_sales_amount").alias("net_sales_amount"),
    )


def cancellation_rate_by_product(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of each product's orders that were cancelled.

    Pairs are first reduced to one row per (product, order), keyed on both,
    so a bestseller product is spread over many tasks before the per-product
    count.
    """
    statuses = orders.where(F.col("order_status").isin("COMPLETED", "CANCELLED", "PENDING")).select(
        "order_id", (F.col("order_status") == "CANCELLED").alias("_cancelled")
    )
    per_order = (
        order_lines.where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .join(statuses, "order_id")
        .groupBy("product_id", "order_id")
        .agg(F.bool_or("_cancelled").alias("_cancelled"))
    )
    return (
        per_order.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if("_cancelled").alias("cancelled_orders"),
        )
        .withColumn("cancel_rate", (F.col("cancelled_orders") / F.col("orders")).cast(T.DoubleType()))
    )


def late_arrivals(raw_orders: DataFrame) -> DataFrame:
    """How many days after the order instant its records arrive."""
    instant = parse_instant(F.col("order_timestamp"))
    rows = raw_orders.select(
        F.datediff(utc_date(F.col("file_time")), utc_date(instant)).alias("delay_days"),
        trim_spaces(F.col("order_id")).alias("order_id"),
        "source_file",
    ).where(F.col("delay_days").isNotNull())
    return rows.groupBy("delay_days").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.count_distinct("source_file").alias("files"),
    )


def volume_by_day(files: DataFrame) -> DataFrame:
    """Files and their rows per feed and UTC arrival day, from one row per file."""
    return files.groupBy("entity", utc_date(F.col("file_time")).alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows")
    )


def arrival_volume(raw: dict[str, DataFrame]) -> DataFrame:
    """Delivered files and records per feed and UTC arrival day.

    A file arrives whole, at the latest ``file_time`` of its rows.
    """
    files = [
        df.groupBy(F.lit(name).alias("entity"), "source_file").agg(F.max("file_time").alias("file_time"), F.count(F.lit(1)).alias("rows"))
        for name, df in raw.items()
    ]
    return volume_by_day(reduce(DataFrame.unionByName, files))


def approx_distinct_customers_daily(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per day (HyperLogLog++), with exact line counts."""
    return (
        facts.where(F.col("customer_id").isNotNull())
        .groupBy("order_date")
        .agg(
            F.approx_count_distinct("customer_id", rsd).cast(T.DoubleType()).alias("approx_customers"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def approx_order_value_quantiles(order_totals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed order value per currency."""
    rows = order_totals.where(F.col("net_sales_amount").isNotNull())
    q = F.percentile_approx("net_sales_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("currency")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "currency",
            "orders",
            F.col("_q")[0].cast(SUM_MONEY).alias("p50"),
            F.col("_q")[1].cast(SUM_MONEY).alias("p90"),
            F.col("_q")[2].cast(SUM_MONEY).alias("p99"),
        )
    )


def approx_top_products(facts: DataFrame, support: float = 0.0075) -> DataFrame:
    """Heavy-hitter products of completed sales.

    Counts per product are exact (partial aggregation keeps one counter per
    product and task, so the bestseller costs one row per task); products
    holding at least ``support`` of the lines are returned.  The threshold sits
    between 0.5% and 1% of the lines.
    """
    rows = facts.where(F.col("product_id").isNotNull())
    total = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= F.lit(support) * total)


def discount_leakage_by_channel(facts: DataFrame) -> DataFrame:
    """Discount given away per month, channel and currency, from the prices really charged."""
    gross, net = F.col("gross_amount"), F.col("net")
    return (
        facts.where(F.col("net_sales_amount").isNotNull())
        .groupBy(month_start(F.col("order_date")).alias("month"), "sales_channel", "currency")
        .agg(
            F.sum(F.col("quantity") * F.col("unit_price")).cast(SUM_MONEY).alias("gross_amount"),
            F.sum("net_sales_amount").alias("net"),
        )
        .withColumn("discount_amount", (gross - net).cast(SUM_MONEY))
        .withColumn("discount_share", F.col("discount_amount").cast("double") / F.nullif(gross.cast("double"), F.lit(0.0)))
        .drop("net")
    )


def products_bought_together(facts: DataFrame) -> DataFrame:
    """Pairs of products that occur in the same orders, and how much more often than by chance.

    Each order's products are made distinct first; the join pairs products
    only within an order.
    """
    baskets = session.materialize(facts.select("order_id", "product_id").distinct())
    orders = baskets.agg(F.count_distinct("order_id")).scalar()
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    first = baskets.select("order_id", F.col("product_id").alias("product_a"))
    second = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        first.join(second, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        pairs.join(sold.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
        .join(sold.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
        .select(
            "product_a", "product_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together").cast("double") * orders / by_chance).alias("lift"),
        )
    )


def store_vs_web_basket(facts: DataFrame) -> DataFrame:
    """Basket size and value per sales channel and currency.

    Lines and then orders are aggregated by key first, which makes the
    distinct counts plain counts and spreads a large channel over all tasks.
    """
    channel = ["sales_channel", "currency"]
    return (
        facts.groupBy(*channel, "order_id", "line_number")
        .agg(F.sum("net_sales_amount").alias("amount"))
        .groupBy(*channel, "order_id")
        .agg(F.count("line_number").alias("lines"), F.sum("amount").alias("amount"))
        .groupBy(*channel)
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("lines").alias("order_lines"),
            F.sum("amount").cast(SUM_MONEY).alias("net_sales_amount"),
        )
        .withColumn("lines_per_order", F.col("order_lines") / F.col("orders"))
        .withColumn("value_per_order", F.col("net_sales_amount").cast("double") / F.col("orders"))
    )
