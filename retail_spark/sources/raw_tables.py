"""Raw record tables: delivered CSV records already captured as Parquet.

Each row is one CSV record with every field kept as text, plus the file it
came from (``source_file``) and when that file arrived (``file_time``).  Read
with their declared all-text schema they have the shape of a bronze table, so
the batch jobs can run straight on them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import FIELDS, RESCUED

# Entity -> name of its raw record table in a tables folder.
RAW_TABLES = {
    "customers": "raw_customers",
    "products": "raw_products",
    "orders": "raw_orders",
    "order_items": "raw_order_lines",
}

DELIVERY_LINES = "delivery_lines"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """One feed's raw records in bronze shape.

    Columns: the declared fields as text, ``_rescued_data`` (NULL: a captured
    record already fits its schema), ``source_file`` and ``file_time``.
    Only the declared columns are read, so the scan prunes the rest.
    """
    return bronze_shape(spark.read.parquet(table_path(tables_dir, RAW_TABLES[entity])), entity)


def bronze_shape(df: DataFrame, entity: str) -> DataFrame:
    """Captured records with the columns of :func:`read_raw`."""
    return df.select(
        *[F.col(name).cast(T.StringType()).alias(name) for name in FIELDS[entity]],
        F.lit(None).cast(T.StringType()).alias(RESCUED),
        F.col("source_file"),
        F.col("file_time").cast(T.TimestampType()).alias("file_time"),
    )


def read_all_raw(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {entity: read_raw(spark, tables_dir, entity) for entity in RAW_TABLES}


def read_delivery_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text lines of store delivery files: (source_file, line_no, line, file_time)."""
    df = spark.read.parquet(table_path(tables_dir, DELIVERY_LINES))
    return df.select(
        "source_file",
        F.col("line_no").cast(T.LongType()).alias("line_no"),
        "line",
        F.col("file_time").cast(T.TimestampType()).alias("file_time"),
    )
