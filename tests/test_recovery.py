"""Recovered fields against loading the same lines with the columns declared from the start."""

from __future__ import annotations

import os

from retail_spark.sources import delivery, recovery
from retail_spark.sources.raw_tables import read_delivery_lines
from retail_spark.streaming import ingest

from .conftest import data_dir

NEW = {"orders": ("store_code",), "order_items": ("coupon_code",)}


def rows_of(df):
    return sorted(map(str, df.drop("ingested_at", "file_time").collect()))


def test_recovery_equals_a_full_reload(spark):
    lines = read_delivery_lines(spark, data_dir("sf0.01"))
    for entity, names in NEW.items():
        reloaded = delivery.bind_records(lines, entity, names)
        assert reloaded.where(f"{names[0]} IS NOT NULL").count() > 0
        assert rows_of(recovery.recover_fields(delivery.bind_records(lines, entity), names)) == rows_of(reloaded)


def test_odd_lines_and_later_loads(spark, scratch_dir):
    """Made-up store files with quotes, short and long lines, and another undeclared column."""
    path = "landing/store/orders/{}.csv"
    files = {
        1: ["order_id,store_code,note", 'O1,"S,1",', "O2,S2,late", "O3,,", "O4,S4", "O5,S5,,x", 'O6,"say ""hi""",'],
        2: ["store_code,order_id", "S7,O7", ",O8"],
    }
    lines_dir, checkpoint = os.path.join(scratch_dir, "lines"), os.path.join(scratch_dir, "checkpoint")

    def arrive(day):
        rows = [(path.format(day), i, line) for i, line in enumerate(files[day], 1)]
        df = spark.createDataFrame(rows, "source_file string, line_no long, line string")
        df.selectExpr("*", "timestamp_seconds(0) file_time").coalesce(1).write.mode("append").parquet(lines_dir)

    old, new = os.path.join(scratch_dir, "old"), os.path.join(scratch_dir, "new")
    arrive(1)
    ingest.ingest_store_deliveries(spark, lines_dir, "orders", old, checkpoint)
    recovery.declare_columns(ingest.read_bronze(spark, old, "orders"), ("store_code",), new)
    arrive(2)
    assert ingest.ingest_store_deliveries(spark, lines_dir, "orders", new, checkpoint, extra=("store_code",)).rows_added == 2
    table = ingest.read_bronze(spark, new, "orders", ("store_code",))
    found = {r.order_id: (r.store_code, r._rescued_data is not None) for r in table.collect()}
    assert found == {
        "O1": ("S,1", False), "O2": ("S2", True), "O3": (None, False), "O4": ("S4", True), "O5": ("S5", True), "O6": ('say "hi"', False),
        "O7": ("S7", False), "O8": (None, False),
    }
    everything = delivery.bind_records(spark.read.parquet(lines_dir), "orders", ("store_code",))
    assert rows_of(table) == rows_of(everything)
