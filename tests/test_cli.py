"""The command line runs a batch job and writes its result."""

from __future__ import annotations

import os

from retail_spark.__main__ import main

from .conftest import data_dir


def test_job_command_writes_parquet(spark, scratch_dir):
    out = os.path.join(scratch_dir, "daily")
    assert main(["job", "daily_sales", "--tables", data_dir("sf0.001"), "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["order_date", "sales_channel", "currency", "order_count", "units_sold", "net_sales_amount"]
    assert written.count() == 1024
