"""Silver cleaning: normalise, type and deduplicate bronze records.

Each function takes a bronze-shaped DataFrame (declared text fields plus
``_rescued_data``) and returns one row per distinct normalised row.  Copies
re-sent in any file collapse; rows that differ in any column all stay, so a
changed record under an old key shows up as a key conflict, never as an
update.  No row is dropped for breaking a rule: the rules gate publication.

Deduplication is a whole-row ``distinct`` - one hash aggregate with a partial
(map-side) step, so repeated copies collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parse import parse_decimal, parse_instant, parse_int, trim_spaces
from ..schemas import RESCUED

CUSTOMER_COLUMNS = ("customer_id", "customer_name", "email", "country_code", "city", "created_at")
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "list_price", "currency")
ORDER_COLUMNS = ("order_id", "customer_id", "order_timestamp", "order_status", "sales_channel", "currency")
ORDER_LINE_COLUMNS = ("order_id", "line_number", "product_id", "quantity", "unit_price", "discount_pct")


def normalise_customers(bronze: DataFrame, keep: tuple = ()) -> DataFrame:
    """Typed customer rows, one per input row (no dedup).

    ``keep`` names extra input columns (such as file lineage) passed through.
    """
    c = F.col
    return bronze.select(
        trim_spaces(c("customer_id")).alias("customer_id"),
        trim_spaces(c("customer_name")).alias("customer_name"),
        F.lower(trim_spaces(c("email"))).alias("email"),
        F.upper(trim_spaces(c("country_code"))).alias("country_code"),
        trim_spaces(c("city")).alias("city"),
        parse_instant(c("created_at")).alias("created_at"),
        c(RESCUED),
        *[c(k) for k in keep],
    )


def normalise_products(bronze: DataFrame, keep: tuple = ()) -> DataFrame:
    c = F.col
    return bronze.select(
        trim_spaces(c("product_id")).alias("product_id"),
        trim_spaces(c("product_name")).alias("product_name"),
        trim_spaces(c("category")).alias("category"),
        parse_decimal(c("list_price"), 10).alias("list_price"),
        F.upper(trim_spaces(c("currency"))).alias("currency"),
        c(RESCUED),
        *[c(k) for k in keep],
    )


def normalise_orders(bronze: DataFrame, keep: tuple = ()) -> DataFrame:
    c = F.col
    return bronze.select(
        trim_spaces(c("order_id")).alias("order_id"),
        trim_spaces(c("customer_id")).alias("customer_id"),
        parse_instant(c("order_timestamp")).alias("order_timestamp"),
        F.upper(trim_spaces(c("order_status"))).alias("order_status"),
        F.upper(trim_spaces(c("sales_channel"))).alias("sales_channel"),
        F.upper(trim_spaces(c("currency"))).alias("currency"),
        c(RESCUED),
        *[c(k) for k in keep],
    )


def normalise_order_lines(bronze: DataFrame, keep: tuple = ()) -> DataFrame:
    c = F.col
    return bronze.select(
        trim_spaces(c("order_id")).alias("order_id"),
        parse_int(c("line_number")).alias("line_number"),
        trim_spaces(c("product_id")).alias("product_id"),
        parse_int(c("quantity")).alias("quantity"),
        parse_decimal(c("unit_price"), 10).alias("unit_price"),
        parse_decimal(c("discount_pct"), 5).alias("discount_pct"),
        c(RESCUED),
        *[c(k) for k in keep],
    )


def clean_customers(bronze: DataFrame) -> DataFrame:
    """silver_customers: distinct normalised customer rows with ``_rescued_data``."""
    return normalise_customers(bronze).distinct()


def clean_products(bronze: DataFrame) -> DataFrame:
    """silver_products: distinct normalised catalogue rows with ``_rescued_data``."""
    return normalise_products(bronze).distinct()


def clean_orders(bronze: DataFrame) -> DataFrame:
    """silver_orders: distinct normalised orders of every status with ``_rescued_data``."""
    return normalise_orders(bronze).distinct()


def clean_order_lines(bronze: DataFrame) -> DataFrame:
    """silver_order_items: distinct normalised order lines with ``_rescued_data``."""
    return normalise_order_lines(bronze).distinct()


# Bronze entity -> (normaliser, cleaner, silver columns without _rescued_data).
NORMALISERS = {
    "customers": normalise_customers,
    "products": normalise_products,
    "orders": normalise_orders,
    "order_items": normalise_order_lines,
}
CLEANERS = {
    "customers": clean_customers,
    "products": clean_products,
    "orders": clean_orders,
    "order_items": clean_order_lines,
}
SILVER_COLUMNS = {
    "customers": CUSTOMER_COLUMNS,
    "products": PRODUCT_COLUMNS,
    "orders": ORDER_COLUMNS,
    "order_items": ORDER_LINE_COLUMNS,
}


def clean_all(bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean the four bronze feeds; keys are the entity names."""
    return {entity: CLEANERS[entity](df) for entity, df in bronze.items()}


def clean_for_sales(bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Like :func:`clean_all`, for joins of lines to their orders.

    Equal rows have equal orders, so dealing rows by order serves both the
    removal of copies and the join, which needs no shuffle of its own.  One task
    then does both, so the rows are dealt over twice the usual number of tasks.
    """

    def dealt(rows: DataFrame) -> DataFrame:
        if "order_id" not in rows.columns:
            return rows
        return rows.repartition(2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "order_id")

    return {entity: dealt(NORMALISERS[entity](df)).distinct() for entity, df in bronze.items()}


# Reference SQL (DuckDB) for the cleaned tables over the raw record tables.
# DuckDB casts text more loosely than Spark ('2.0' becomes 2), so integers are
# guarded by a pattern, and offsets are converted through TIMESTAMPTZ.
CLEAN_CUSTOMERS_SQL = """
SELECT DISTINCT
  trim(customer_id, ' ') AS customer_id,
  trim(customer_name, ' ') AS customer_name,
  lower(trim(email, ' ')) AS email,
  upper(trim(country_code, ' ')) AS country_code,
  trim(city, ' ') AS city,
  CASE WHEN regexp_matches(created_at, '^\\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ]|\\s*$)')
       THEN timezone('UTC', try_cast(trim(created_at) AS TIMESTAMPTZ)) END AS created_at
FROM raw_customers
"""

CLEAN_PRODUCTS_SQL = """
SELECT DISTINCT
  trim(product_id, ' ') AS product_id,
  trim(product_name, ' ') AS product_name,
  trim(category, ' ') AS category,
  CASE WHEN regexp_matches(list_price, '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*$')
       THEN try_cast(trim(list_price) AS DECIMAL(10,2)) END AS list_price,
  upper(trim(currency, ' ')) AS currency
FROM raw_products
"""

CLEAN_ORDERS_SQL = """
SELECT DISTINCT
  trim(order_id, ' ') AS order_id,
  trim(customer_id, ' ') AS customer_id,
  CASE WHEN regexp_matches(order_timestamp, '^\\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ]|\\s*$)')
       THEN timezone('UTC', try_cast(trim(order_timestamp) AS TIMESTAMPTZ)) END AS order_timestamp,
  upper(trim(order_status, ' ')) AS order_status,
  upper(trim(sales_channel, ' ')) AS sales_channel,
  upper(trim(currency, ' ')) AS currency
FROM raw_orders
"""

CLEAN_ORDER_LINES_SQL = """
SELECT DISTINCT
  trim(order_id, ' ') AS order_id,
  CASE WHEN regexp_matches(line_number, '^\\s*[+-]?[0-9]+\\s*$')
       THEN try_cast(trim(line_number) AS INTEGER) END AS line_number,
  trim(product_id, ' ') AS product_id,
  CASE WHEN regexp_matches(quantity, '^\\s*[+-]?[0-9]+\\s*$')
       THEN try_cast(trim(quantity) AS INTEGER) END AS quantity,
  CASE WHEN regexp_matches(unit_price, '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*$')
       THEN try_cast(trim(unit_price) AS DECIMAL(10,2)) END AS unit_price,
  CASE WHEN regexp_matches(discount_pct, '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*$')
       THEN try_cast(trim(discount_pct) AS DECIMAL(5,2)) END AS discount_pct
FROM raw_order_lines
"""
