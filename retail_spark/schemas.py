"""Declared raw schemas and dataset names.

Every raw field is declared as text so that leading zeros, padding and junk
survive the load; typing happens in the silver layer.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Declared CSV fields of each feed, in file order.
CUSTOMER_FIELDS = ("customer_id", "customer_name", "email", "country_code", "city", "created_at")
PRODUCT_FIELDS = ("product_id", "product_name", "category", "list_price", "currency")
ORDER_FIELDS = ("order_id", "customer_id", "order_timestamp", "order_status", "sales_channel", "currency")
ORDER_LINE_FIELDS = ("order_id", "line_number", "product_id", "quantity", "unit_price", "discount_pct")

# Entity name -> declared fields.  The entity name is also the folder name in
# the landing area and the suffix of the bronze and silver tables.
FIELDS = {
    "customers": CUSTOMER_FIELDS,
    "products": PRODUCT_FIELDS,
    "orders": ORDER_FIELDS,
    "order_items": ORDER_LINE_FIELDS,
}

# Natural key of each entity.
KEYS = {
    "customers": ("customer_id",),
    "products": ("product_id",),
    "orders": ("order_id",),
    "order_items": ("order_id", "line_number"),
}

RESCUED = "_rescued_data"
LINEAGE_COLUMNS = (RESCUED, "source_file", "ingested_at")


def raw_schema(entity: str) -> T.StructType:
    """All-text schema of one feed's declared fields."""
    return T.StructType([T.StructField(name, T.StringType(), True) for name in FIELDS[entity]])


def bronze_schema(entity: str) -> T.StructType:
    """Schema of a bronze table: declared fields plus rescue and lineage columns."""
    return T.StructType(
        raw_schema(entity).fields
        + [
            T.StructField(RESCUED, T.StringType(), True),
            T.StructField("source_file", T.StringType(), True),
            T.StructField("ingested_at", T.TimestampType(), True),
        ]
    )


# The 13 published datasets, their layer and description.
BRONZE = ("bronze_customers", "bronze_products", "bronze_orders", "bronze_order_items")
SILVER = ("silver_customers", "silver_products", "silver_orders", "silver_order_items")
CHECKS = "silver_integrity_checks"
QUARANTINE = "silver_quarantine"
GOLD = ("gold_sales_lines", "gold_daily_sales", "gold_product_sales", "gold_customer_sales")

DATASETS = (
    [(name, "bronze") for name in BRONZE]
    + [(name, "silver") for name in SILVER]
    + [(CHECKS, "silver")]
    + [(name, "gold") for name in GOLD]
)

COMMENTS = {
    "bronze_customers": "Raw customer records as delivered, with file lineage and rescued data",
    "bronze_products": "Raw product catalogue records as delivered, with file lineage and rescued data",
    "bronze_orders": "Raw order records as delivered, with file lineage and rescued data",
    "bronze_order_items": "Raw order line records as delivered, with file lineage and rescued data",
    "silver_customers": "Customers after cleaning, one row per distinct record",
    "silver_products": "Catalogue products after cleaning, prices as exact decimals",
    "silver_orders": "Orders of every status after cleaning, with UTC order times",
    "silver_order_items": "Order lines after cleaning, with typed quantities, prices and discounts",
    "silver_integrity_checks": "Violation count of each cross-table check on the cleaned data",
    "silver_quarantine": "Cleaned records set aside by the quarantine refresh, with the reasons",
    "gold_daily_estimates": "Sketches of buyers and order values for each day, to estimate any period",
    "gold_order_sets": "Orders of each day, product and currency as bitmaps that add up to exact counts",
    "gold_sales_lines": "Sales fact: lines of completed orders with customer, product and net amount",
    "gold_daily_sales": "Orders, units and revenue for each day, channel and currency",
    "gold_product_sales": "Orders, units and revenue for each product and currency",
    "gold_customer_sales": "Orders, revenue and first and last purchase of each customer and currency",
}
