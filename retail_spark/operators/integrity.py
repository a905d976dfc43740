"""Cross-table integrity checks over the cleaned tables.

Nine checks, each one ``(check_name, violation_count)`` row that is present
even when the count is 0.  Keys compare exactly after cleaning; a NULL key is
one value for the duplicate checks and never matches a parent.

The combined job shares work between checks instead of running nine
independent queries:

* lines and orders are each pre-aggregated by ``order_id`` (map-side partial
  counts, so a hot key costs nothing extra) and one full outer join of the two
  aggregates yields ``duplicate_order_keys``, ``lines_without_orders`` and
  ``orders_without_lines``;
* one left join of orders to customers yields ``orders_without_customers`` and
  ``orders_before_customer_creation``;
* lines are pre-aggregated by ``product_id`` before the anti join with the
  catalogue, so the bestseller product is a single row by then.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECK_NAMES = (
    "duplicate_customer_keys",
    "duplicate_product_keys",
    "duplicate_order_keys",
    "duplicate_order_line_keys",
    "orders_without_customers",
    "lines_without_orders",
    "lines_without_products",
    "orders_without_lines",
    "orders_before_customer_creation",
)


def _rows(agg: DataFrame, names: list[str]) -> DataFrame:
    """Unpivot a one-row aggregate whose columns are check names into check rows."""
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("check_name"),
                        F.coalesce(F.col(name), F.lit(0)).cast(T.LongType()).alias("violation_count"),
                    )
                    for name in names
                ]
            )
        )
    )


def duplicate_keys(df: DataFrame, keys: list[str], check_name: str) -> DataFrame:
    """Number of key values (not rows) held by more than one row; NULL is one value."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return _rows(counts.agg(F.count_if(F.col("_n") > 1).alias(check_name)), [check_name])


def duplicate_customer_keys(customers: DataFrame) -> DataFrame:
    return duplicate_keys(customers, ["customer_id"], "duplicate_customer_keys")


def duplicate_product_keys(products: DataFrame) -> DataFrame:
    return duplicate_keys(products, ["product_id"], "duplicate_product_keys")


def duplicate_order_keys(orders: DataFrame) -> DataFrame:
    return duplicate_keys(orders, ["order_id"], "duplicate_order_keys")


def duplicate_order_line_keys(order_lines: DataFrame) -> DataFrame:
    return duplicate_keys(order_lines, ["order_id", "line_number"], "duplicate_order_line_keys")


def _orders_vs_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One-row aggregate: orders_without_customers, orders_before_customer_creation."""
    o = orders.select("customer_id", "order_timestamp")
    c = customers.select("customer_id", "created_at", F.lit(True).alias("_matched"))
    pairs = o.join(c, "customer_id", "left")
    return pairs.agg(
        F.count_if(F.col("_matched").isNull()).alias("orders_without_customers"),
        F.count_if(F.col("order_timestamp") < F.col("created_at")).alias(
            "orders_before_customer_creation"
        ),
    )


def _orders_vs_lines(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """One-row aggregate: duplicate_order_keys, lines_without_orders, orders_without_lines."""
    per_order = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("_orders"))
    per_line_order = order_lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"))
    both = per_line_order.join(per_order, "order_id", "full")
    return both.agg(
        F.count_if(F.col("_orders") > 1).alias("duplicate_order_keys"),
        F.sum(F.when(F.col("_orders").isNull(), F.col("_lines"))).alias("lines_without_orders"),
        F.sum(F.when(F.col("_lines").isNull(), F.col("_orders"))).alias("orders_without_lines"),
    )


def _lines_vs_products(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """One-row aggregate: lines_without_products."""
    per_product = order_lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"))
    known = products.select("product_id").distinct()
    orphans = per_product.join(known, "product_id", "left_anti")
    return orphans.agg(F.sum("_lines").alias("lines_without_products"))


def orders_without_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order rows whose customer_id matches no customer; a NULL id counts."""
    return _rows(_orders_vs_customers(orders, customers), ["orders_without_customers"])


def orders_before_customer_creation(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(order, customer) row pairs with equal id where the order is strictly earlier."""
    return _rows(_orders_vs_customers(orders, customers), ["orders_before_customer_creation"])


def lines_without_orders(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    return _rows(_orders_vs_lines(orders, order_lines), ["lines_without_orders"])


def orders_without_lines(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    return _rows(_orders_vs_lines(orders, order_lines), ["orders_without_lines"])


def lines_without_products(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    return _rows(_lines_vs_products(order_lines, products), ["lines_without_products"])


def integrity_checks(
    customers: DataFrame, products: DataFrame, orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """silver_integrity_checks: the nine checks as nine rows, zeros included."""
    parts = [
        duplicate_customer_keys(customers),
        duplicate_product_keys(products),
        duplicate_order_line_keys(order_lines),
        _rows(
            _orders_vs_lines(orders, order_lines),
            ["duplicate_order_keys", "lines_without_orders", "orders_without_lines"],
        ),
        _rows(
            _orders_vs_customers(orders, customers),
            ["orders_without_customers", "orders_before_customer_creation"],
        ),
        _rows(_lines_vs_products(order_lines, products), ["lines_without_products"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def reference_violation_rows(
    customers: DataFrame, products: DataFrame, orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """The cleaned rows behind the reference and time checks, for data owners to fix.

    One row per offending row (per offending pair for the time check):
    ``(check_name, child_id, line_number, missing_id)``.
    """
    null_int = F.lit(None).cast(T.IntegerType())
    customer_ids = customers.select("customer_id").distinct()
    order_ids = orders.select("order_id").distinct()
    line_order_ids = order_lines.select("order_id").distinct()
    product_ids = products.select("product_id").distinct()

    no_customer = orders.join(customer_ids, "customer_id", "left_anti").select(
        F.lit("orders_without_customers").alias("check_name"),
        F.col("order_id").alias("child_id"),
        null_int.alias("line_number"),
        F.col("customer_id").alias("missing_id"),
    )
    no_lines = orders.join(line_order_ids, "order_id", "left_anti").select(
        F.lit("orders_without_lines").alias("check_name"),
        F.col("order_id").alias("child_id"),
        null_int.alias("line_number"),
        F.col("order_id").alias("missing_id"),
    )
    no_order = order_lines.join(order_ids, "order_id", "left_anti").select(
        F.lit("lines_without_orders").alias("check_name"),
        F.col("order_id").alias("child_id"),
        F.col("line_number"),
        F.col("order_id").alias("missing_id"),
    )
    no_product = order_lines.join(product_ids, "product_id", "left_anti").select(
        F.lit("lines_without_products").alias("check_name"),
        F.col("order_id").alias("child_id"),
        F.col("line_number"),
        F.col("product_id").alias("missing_id"),
    )
    early = (
        orders.select("order_id", "customer_id", "order_timestamp")
        .join(customers.select("customer_id", "created_at"), "customer_id")
        .where(F.col("order_timestamp") < F.col("created_at"))
        .select(
            F.lit("orders_before_customer_creation").alias("check_name"),
            F.col("order_id").alias("child_id"),
            null_int.alias("line_number"),
            F.col("customer_id").alias("missing_id"),
        )
    )
    return reduce(DataFrame.unionByName, [no_customer, no_order, no_product, no_lines, early])


def integrity_report(checks: DataFrame) -> DataFrame:
    """The check rows sorted by name, for review after an update."""
    return checks.select("check_name", "violation_count").orderBy("check_name")


# The nine checks in SQL over cleaned tables, as a comparison for tests.
INTEGRITY_CHECKS_SQL = """
SELECT * FROM (
WITH keys AS (
    SELECT 'duplicate_customer_keys' AS check_name, coalesce(customer_id, '') || '|' AS key, customer_id IS NULL AS none FROM {customers}
    UNION ALL BY NAME SELECT 'duplicate_product_keys' AS check_name, coalesce(product_id, '') || '|' AS key, product_id IS NULL AS none FROM {products}
    UNION ALL BY NAME SELECT 'duplicate_order_keys' AS check_name, coalesce(order_id, '') || '|' AS key, order_id IS NULL AS none FROM {orders}
    UNION ALL BY NAME SELECT 'duplicate_order_line_keys' AS check_name,
        coalesce(order_id, chr(1)) || '|' || coalesce(CAST(line_number AS VARCHAR), '') AS key, false AS none FROM {order_lines}
), repeated AS (
    SELECT check_name, count(*) FILTER (n > 1) AS violation_count
    FROM (SELECT check_name, key, none, count(*) AS n FROM keys GROUP BY ALL) GROUP BY check_name
), early AS (
    SELECT sum((SELECT count(*) FROM {customers} c WHERE c.customer_id = o.customer_id AND c.created_at > o.order_timestamp)) AS n
    FROM {orders} o
)
SELECT n.check_name, coalesce(r.violation_count, 0) AS violation_count
FROM (VALUES ('duplicate_customer_keys'), ('duplicate_product_keys'), ('duplicate_order_keys'), ('duplicate_order_line_keys')) n(check_name)
LEFT JOIN repeated r USING (check_name)
UNION ALL SELECT 'orders_without_customers', count(*) FROM {orders} o
    WHERE NOT EXISTS (FROM {customers} c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'lines_without_orders', count(*) FROM {order_lines} l
    WHERE NOT EXISTS (FROM {orders} o WHERE o.order_id = l.order_id)
UNION ALL SELECT 'lines_without_products', count(*) FROM {order_lines} l
    WHERE NOT EXISTS (FROM {products} p WHERE p.product_id = l.product_id)
UNION ALL SELECT 'orders_without_lines', count(*) FROM {orders} o
    WHERE NOT EXISTS (FROM {order_lines} l WHERE l.order_id = o.order_id)
UNION ALL SELECT 'orders_before_customer_creation', CAST(coalesce(n, 0) AS BIGINT) FROM early
)
"""
