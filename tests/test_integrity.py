"""Each integrity check counts what it should, and only that.

The extra rows (orphans, conflicting versions) are made up for the test.
"""

from __future__ import annotations

from retail_spark.operators import clean, integrity
from retail_spark.session import configure

from .fixtures import ROWS, all_bronze


def _checks(spark, rows):
    configure(spark)
    c = clean.clean_all(all_bronze(spark, rows))
    df = integrity.integrity_checks(c["customers"], c["products"], c["orders"], c["order_items"])
    result = {r.check_name: r.violation_count for r in df.collect()}
    assert len(result) == 9
    return result


def _with(**changes):
    rows = {k: list(v) for k, v in ROWS.items()}
    for entity, extra in changes.items():
        rows[entity] = extra(rows[entity])
    return rows


def _nonzero(result):
    return {k: v for k, v in result.items() if v}


def test_clean_fixture_has_no_violations(spark):
    assert _nonzero(_checks(spark, ROWS)) == {}


def test_three_versions_of_one_key_count_once(spark):
    rows = _with(customers=lambda r: r + [("C2", "Other", "x@y.z", "DE", None, "2025-01-01T00:00:00Z"),
                                          ("C2", "Third", "x@y.z", "DE", None, "2025-01-01T00:00:00Z")])
    assert _nonzero(_checks(spark, rows)) == {"duplicate_customer_keys": 1}


def test_conflicting_product_and_order_versions(spark):
    rows = _with(
        products=lambda r: r + [("P1", "Other clip", "Office", "0.10", "EUR")],
        orders=lambda r: r + [("O3", "C2", "2026-01-03T10:00:00Z", "COMPLETED", "STORE", "EUR")],
        order_items=lambda r: r + [("O1", "2", "P2", "4", "19.99", "15")],
    )
    got = _nonzero(_checks(spark, rows))
    assert got == {"duplicate_product_keys": 1, "duplicate_order_keys": 1, "duplicate_order_line_keys": 1}


def test_orphans_count_rows_and_null_keys(spark):
    rows = _with(
        orders=lambda r: r + [("O5", "C404", "2026-01-05T10:00:00Z", "PENDING", "WEB", "EUR"),
                              ("O6", None, "2026-01-05T10:00:00Z", "PENDING", "WEB", "EUR")],
        order_items=lambda r: r + [("O5", "1", "P1", "1", "1.00", "0"), ("O6", "1", "P404", "1", "1.00", "0"),
                                   ("O404", "1", "P1", "1", "1.00", "0"), (None, "1", "P1", "1", "1.00", "0")],
    )
    got = _nonzero(_checks(spark, rows))
    assert got == {"orders_without_customers": 2, "lines_without_orders": 2, "lines_without_products": 1}


def test_orders_without_lines_any_status(spark):
    rows = _with(orders=lambda r: r + [("O7", "C1", "2026-01-05T10:00:00Z", "CANCELLED", "WEB", "EUR")])
    assert _nonzero(_checks(spark, rows)) == {"orders_without_lines": 1}


def test_order_before_creation_counts_pairs_and_equal_instants_pass(spark):
    rows = _with(
        customers=lambda r: r + [("C3", "Late", "l@x.y", "FR", "Paris", "2026-01-10T00:00:00Z")],
        orders=lambda r: r + [("O8", "C3", "2026-01-09T23:59:59Z", "COMPLETED", "WEB", "EUR"),
                              ("O9", "C3", "2026-01-10T00:00:00Z", "COMPLETED", "WEB", "EUR")],
        order_items=lambda r: r + [("O8", "1", "P1", "1", "1.00", "0"), ("O9", "1", "P1", "1", "1.00", "0")],
    )
    assert _nonzero(_checks(spark, rows)) == {"orders_before_customer_creation": 1}


def test_empty_inputs_give_nine_zeros(spark):
    empty = {k: [] for k in ROWS}
    assert _checks(spark, empty) == {name: 0 for name in integrity.CHECK_NAMES}


def test_reference_rows_match_counts(spark):
    rows = _with(
        orders=lambda r: r + [("O5", "C404", "2026-01-05T10:00:00Z", "PENDING", "WEB", "EUR")],
        order_items=lambda r: r + [("O404", "1", "P404", "1", "1.00", "0")],
    )
    configure(spark)
    c = clean.clean_all(all_bronze(spark, rows))
    counts = {r.check_name: r.violation_count for r in integrity.integrity_checks(
        c["customers"], c["products"], c["orders"], c["order_items"]).collect()}
    detail = integrity.reference_violation_rows(c["customers"], c["products"], c["orders"], c["order_items"])
    per_check = {r.check_name: r["count"] for r in detail.groupBy("check_name").count().collect()}
    for name, n in per_check.items():
        assert counts[name] == n
    assert per_check == {"orders_without_customers": 1, "orders_without_lines": 1,
                         "lines_without_orders": 1, "lines_without_products": 1}
