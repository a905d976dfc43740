"""The hand-made fixture: normalising, dedup after casting, offsets and half-cent rounding."""

from __future__ import annotations

from retail_spark.operators import clean
from retail_spark.plans.jobs import REPORT_NAME
from retail_spark.session import configure

from .fixtures import all_bronze


def _cleaned(spark):
    configure(spark)
    return clean.clean_all(all_bronze(spark))


def test_silver_row_counts(spark):
    c = _cleaned(spark)
    assert {e: df.count() for e, df in c.items()} == {
        "customers": 2,
        "products": 2,
        "orders": 4,
        "order_items": 5,
    }


def test_offset_converts_to_utc_day(spark):
    c = _cleaned(spark)
    o2 = c["orders"].where("order_id = 'O2'").first()
    assert str(o2.order_timestamp) == "2026-01-01 22:30:00"
