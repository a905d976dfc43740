"""Store delivery lines: binding by header name and rescue of what does not fit.

Every file path, id and value below is made up for the test.
"""

from __future__ import annotations

import json

from retail_spark.sources import delivery

ORDER_HEADER = "order_id,customer_id,order_timestamp,order_status,sales_channel,currency"
ITEM_HEADER = "order_id,line_number,product_id,quantity,unit_price,discount_pct"


def _lines(spark, files):
    rows = []
    for path, lines in files.items():
        for n, line in enumerate(lines, 1):
            rows.append((path, n, line, None))
    return spark.createDataFrame(rows, "source_file string, line_no long, line string, file_time timestamp")


def test_reordered_header_binds_by_name(spark):
    lines = _lines(spark, {
        "landing/store/order_items/d1/a.csv": [
            "order_id,product_id,line_number,quantity,discount_pct,unit_price",
            "O1,P7,2,4,10,46.50\r",
        ]
    })
    row = delivery.bind_records(lines, "order_items").first()
    assert (row.order_id, row.line_number, row.product_id, row.quantity, row.unit_price, row.discount_pct) == (
        "O1", "2", "P7", "4", "46.50", "10")
    assert row._rescued_data is None


def test_extra_column_with_value_is_rescued(spark):
    lines = _lines(spark, {
        "landing/store/order_items/d1/b.csv": [ITEM_HEADER + ",coupon_code", "O1,1,P1,1,2.00,0,CP1", "O1,2,P2,1,2.00,0,"],
    })
    rows = sorted(delivery.bind_records(lines, "order_items").collect(), key=lambda r: r.line_number)
    assert json.loads(rows[0]._rescued_data)["fields"] == [{"column": "coupon_code", "value": "CP1"}]
    assert rows[1]._rescued_data is None


def test_short_long_and_empty_lines(spark):
    lines = _lines(spark, {
        "landing/store/orders/d1/c.csv": [
            ORDER_HEADER,
            "O1,C1,2025-01-01T00:00:00Z,COMPLETED,STORE",
            "",
            "O2,C2,2025-01-01T00:00:00Z,COMPLETED,STORE,EUR,extra",
            "O3,,2025-01-01T00:00:00Z,COMPLETED,STORE,EUR\r",
        ],
    })
    rows = {r.order_id: r for r in delivery.bind_records(lines, "orders").collect()}
    assert set(rows) == {"O1", "O2", "O3"}
    assert rows["O1"].currency is None and rows["O1"]._rescued_data is not None
    assert rows["O2"].currency == "EUR" and "extra" in rows["O2"]._rescued_data
    assert rows["O3"].customer_id is None and rows["O3"]._rescued_data is None
    assert rows["O3"].currency == "EUR"


def test_quoted_comma_stays_in_field(spark):
    lines = _lines(spark, {
        "landing/store/order_items/d2/e.csv": [ITEM_HEADER, 'O1,1,P1,2,"1,50",0'],
    })
    row = delivery.bind_records(lines, "order_items").first()
    assert row.unit_price == "1,50" and row.discount_pct == "0" and row._rescued_data is None


def test_header_drift_report(spark):
    lines = _lines(spark, {
        "landing/store/orders/d3/f.csv": [
            "customer_id,order_id,order_timestamp,order_status,sales_channel,store_code",
            "C1,O1,2025-01-01T00:00:00Z,COMPLETED,STORE,S1",
            "",
        ],
    })
    row = delivery.header_drift(lines).first()
    assert row.entity == "orders"
    assert row.missing_columns == ["currency"]
    assert row.extra_columns == ["store_code"]
    assert row.reordered is True
    assert (row.data_lines, row.rescued_rows) == (1, 1)


def test_streamed_store_load_binds_and_loads_once(spark, scratch_dir):
    import os

    from retail_spark.streaming import ingest

    lines = _lines(spark, {
        "landing/store/order_items/d4/g.csv": [
            "product_id,order_id,line_number,quantity,unit_price,discount_pct",
            "P1,O1,1,2,3.00,0\r",
            "P2,O1,2,1,4.00,5\r",
        ],
        "landing/store/orders/d4/h.csv": [ORDER_HEADER, "O1,C1,2025-01-01T00:00:00Z,COMPLETED,STORE,EUR"],
    })
    landing = os.path.join(scratch_dir, "lines")
    lines.coalesce(1).write.parquet(landing)
    table, checkpoint = os.path.join(scratch_dir, "bronze"), os.path.join(scratch_dir, "checkpoint")
    first = ingest.ingest_store_deliveries(spark, landing, "order_items", table, checkpoint)
    again = ingest.ingest_store_deliveries(spark, landing, "order_items", table, checkpoint)
    assert again.rows_added == 0 and first.batches == 1
    rows = sorted(ingest.read_bronze(spark, table, "order_items").collect(), key=lambda r: r.line_number)
    assert [(r.order_id, r.line_number, r.product_id, r.unit_price) for r in rows] == [
        ("O1", "1", "P1", "3.00"), ("O1", "2", "P2", "4.00")]
    assert all(r._rescued_data is None for r in rows)
