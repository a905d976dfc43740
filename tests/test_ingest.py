"""Incremental CSV ingest: load once, restart safely, keep empty text and rescue bad lines.

The delivered files below are made up for the test.
"""

from __future__ import annotations

import json
import os

from retail_spark.sources import csv_files
from retail_spark.streaming import ingest

HEADER = "order_id,line_number,product_id,quantity,unit_price,discount_pct\n"


def _write(path, body):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(HEADER + body)


def _load(spark, root):
    return ingest.ingest_csv(
        spark,
        os.path.join(root, "landing", "order_items"),
        "order_items",
        os.path.join(root, "bronze"),
        os.path.join(root, "checkpoint"),
        source_root=root,
    )


def _rows(spark, root):
    return ingest.read_bronze(spark, os.path.join(root, "bronze"), "order_items").collect()


def test_rerun_new_file_and_edited_file(spark, scratch_dir):
    first = os.path.join(scratch_dir, "landing", "order_items", "d1", "a.csv")
    _write(first, 'O1,1,P1,1,"1,50",0\nO1,1,P1,1,"1,50",0\n')
    assert _load(spark, scratch_dir).rows_added == 2
    assert len(_rows(spark, scratch_dir)) == 2
    assert _load(spark, scratch_dir).rows_added == 0
    _write(first, "O9,9,P9,9,9.00,0\n")
    _write(os.path.join(scratch_dir, "landing", "order_items", "d2", "b.csv"), "O2,1,P2,2,3.00,5\n")
    _load(spark, scratch_dir)
    rows = _rows(spark, scratch_dir)
    assert sorted(r.order_id for r in rows) == ["O1", "O1", "O2"]
    assert {r.source_file for r in rows} == {"landing/order_items/d1/a.csv", "landing/order_items/d2/b.csv"}
    assert all(r.unit_price in ("1,50", "3.00") for r in rows)


def test_empty_text_null_and_rescue(spark, scratch_dir):
    _write(os.path.join(scratch_dir, "landing", "order_items", "d1", "a.csv"),
           'O1,"",P1,,2.00,0\nO2,1,P1\nO3,1,P1,1,2.00,0,extra\n')
    _load(spark, scratch_dir)
    rows = {r.order_id: r for r in _rows(spark, scratch_dir)}
    assert rows["O1"].line_number == "" and rows["O1"].quantity is None
    assert rows["O1"]._rescued_data is None
    assert rows["O2"]._rescued_data is not None and rows["O2"].quantity is None
    assert rows["O3"]._rescued_data is not None


def test_batch_load_matches_stream(spark, scratch_dir):
    _write(os.path.join(scratch_dir, "landing", "order_items", "d1", "a.csv"), "O1,1,P1,1,1.00,0\nO1,1,P1,1,1.00,0\n")
    _load(spark, scratch_dir)
    batch = csv_files.read_csv_batch(spark, os.path.join(scratch_dir, "landing", "order_items"), "order_items", scratch_dir)
    drop = ["ingested_at"]
    assert sorted(batch.drop(*drop).collect()) == sorted(
        ingest.read_bronze(spark, os.path.join(scratch_dir, "bronze"), "order_items").drop(*drop).collect())


def test_reordered_header_binds_by_name(spark, scratch_dir):
    path = os.path.join(scratch_dir, "landing", "order_items", "d1", "r.csv")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write("product_id,order_id,line_number,quantity,discount_pct,unit_price,note\r\n")
        handle.write("P1,O1,1,2,5,3.50,\r\nP2,O1,2,1,0,1.00,gift\r\n\r\n")
    _load(spark, scratch_dir)
    rows = {r.line_number: r for r in _rows(spark, scratch_dir)}
    assert (rows["1"].order_id, rows["1"].product_id, rows["1"].unit_price, rows["1"].discount_pct) == (
        "O1", "P1", "3.50", "5")
    assert rows["1"]._rescued_data is None
    assert "gift" in rows["2"]._rescued_data
    assert len(rows) == 2


def test_line_breaks_inside_quotes_survive(spark, scratch_dir):
    """Also in short and over-long records, in files with two headers and odd names, loaded as a stream and at once."""
    folder = os.path.join(scratch_dir, "landing", "order_items", "day [1] 50%")
    _write(os.path.join(folder, "a b.csv"), 'O1,1,"P\n1",1,"1,50",0\nO2,"x\ny"\nO3,1,"P\r\n""3""",1,2.00,0,"one\ntwo"\n')
    with open(os.path.join(folder, "c.csv"), "w", encoding="utf-8", newline="") as handle:
        handle.write('note,order_id,product_id\r\n"a\nb",O4,P4\r\n,O5,"P\n5"\r\n')
    open(os.path.join(folder, "empty.csv"), "w", encoding="utf-8").close()
    _load(spark, scratch_dir)
    batch = csv_files.read_csv_batch(spark, os.path.join(scratch_dir, "landing", "order_items"), "order_items", scratch_dir).collect()
    streamed = _rows(spark, scratch_dir)
    assert len(batch) == len(streamed) == 5
    for rows in ({r.order_id: r for r in found} for found in (batch, streamed)):
        assert rows["O1"].product_id == "P\n1" and rows["O1"].unit_price == "1,50" and rows["O1"]._rescued_data is None
        assert rows["O2"].line_number == "x\ny" and json.loads(rows["O2"]._rescued_data)["line"] == 'O2,"x\ny"'
        assert rows["O3"].product_id == 'P\r\n"3"' and json.loads(rows["O3"]._rescued_data)["fields"] == [{"column": "_c7", "value": "one\ntwo"}]
        assert rows["O4"].quantity is None and json.loads(rows["O4"]._rescued_data) == {"fields": [{"column": "note", "value": "a\nb"}]}
        assert rows["O5"].product_id == "P\n5" and rows["O5"]._rescued_data is None


def test_many_folders_are_listed_by_few_tasks(spark, scratch_dir):
    """Forty deliveries in folders of their own don't take forty tasks to find."""
    landing = os.path.join(scratch_dir, "landing", "order_items")
    for i in range(40):
        _write(os.path.join(landing, f"d{i}", "a.csv"), f"O{i},1,P1,1,2.00,0\n")
    context, group = spark.sparkContext, f"listing {scratch_dir}"
    context.setJobGroup(group, "list deliveries")
    try:
        rows = csv_files.read_csv_batch(spark, landing, "order_items", scratch_dir)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup(group) for s in status.getJobInfo(job).stageIds]
    assert max(stage.numTasks for stage in stages if stage) <= 2 * context.defaultParallelism
    assert rows.count() == 40
