"""Unsound records are set aside with reasons; what is left passes every rule and check."""

from __future__ import annotations
from retail_spark.functions.rules import ROW_RULES
from retail_spark.operators import clean, quarantine
from .fixtures import ROWS, all_bronze


def test_reasons_follow_references(spark):
    # Made-up rows: a repeated customer key takes its order along, and the order its line.
    rows = dict(ROWS)
    rows["customers"] = ROWS["customers"] + [("C2", "Test Other", "two@example.com", "DE", None, "2025-01-01T00:00:00Z")]
    rows["order_items"] = ROWS["order_items"] + [("O9", "1", "P9", "0", "1.00", "0"), (None, "1", "P1", "1", "1.00", "0")]
    judged = quarantine.judge(clean.clean_all(all_bronze(spark, rows)))
    got = {(r.dataset, r.key_id, r.line_number, tuple(r.reasons)) for r in quarantine.quarantined(judged).collect()}
    assert got == {
        ("customers", "C2", None, ("duplicate_customer_keys",)),
        ("orders", "O3", None, ("orders_without_customers",)),
        ("orders", "O4", None, ("orders_without_customers",)),
        ("order_lines", "O3", 1, ("lines_without_orders",)),
        ("order_lines", "O4", 1, ("lines_without_orders",)),
        ("order_lines", "O9", 1, ("lines_without_orders", "lines_without_products", "valid_quantity")),
        ("order_lines", None, 1, ("lines_without_orders", "valid_order_id")),
    }
