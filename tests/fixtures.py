"""Small hand-made bronze inputs.

All names, ids and addresses here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_spark.schemas import FIELDS, RESCUED

CUSTOMERS = [
    ("C1", "Test One", "one@example.com", "NL", "Utrecht", "2025-01-01T00:00:00Z"),
    (" C1 ", "Test One", "ONE@EXAMPLE.COM", "nl", "Utrecht", "2025-01-01T00:00:00Z"),
    ("C2", "Test Two", "two@example.com", "DE", None, "2025-01-01T00:00:00Z"),
]
PRODUCTS = [
    ("P1", "Clip", "Office", "0.10", "EUR"),
    ("P2", "Lamp", "Home", "25.00", "eur"),
]
ORDERS = [
    ("O1", "C1", "2026-01-01T23:30:00Z", "COMPLETED", "WEB", "EUR"),
    ("O2", "C1", "2026-01-02T00:30:00+02:00", "completed", "web", "EUR"),
    ("O3", "C2", "2026-01-03T10:00:00Z", "CANCELLED", "STORE", "EUR"),
    ("O4", "C2", "2026-01-04T10:00:00Z", "COMPLETED", "MOBILE", "EUR"),
]
ORDER_LINES = [
    ("O1", "1", "P1", "1", "0.05", "50"),
    ("O1", "2", "P2", "3", "19.99", "15"),
    ("O2", "1", "P1", "1", "0.05", "50"),
    ("O2", "1", "P1", "01", "0.050", "50.0"),
    ("O3", "1", "P2", "2", "25.00", "0"),
    ("O4", "1", "P2", "1", "25.00", "100"),
]

ROWS = {"customers": CUSTOMERS, "products": PRODUCTS, "orders": ORDERS, "order_items": ORDER_LINES}


def bronze(spark: SparkSession, entity: str, rows, rescued=None) -> DataFrame:
    """Bronze-shaped rows: declared text fields plus ``_rescued_data`` and lineage."""
    fields = FIELDS[entity]
    schema = ", ".join(f"{f} string" for f in fields) + f", {RESCUED} string, source_file string"
    data = [tuple(r) + (rescued, f"landing/{entity}/f{i // 2}.csv") for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schema)


def all_bronze(spark: SparkSession, rows: dict | None = None) -> dict[str, DataFrame]:
    rows = rows or ROWS
    return {e: bronze(spark, e, rows[e]) for e in ROWS}
