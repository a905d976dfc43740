"""Shared helpers: intermediate tables, and columns with a defined value for nulls."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Whitespace that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def shared_folder(spark: SparkSession) -> str:
    """Folder that every executor can reach: ``spark.checkpoint.dir``, or the warehouse where it is unset."""
    named = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return named or f"{spark.conf.get('spark.sql.warehouse.dir')}/intermediate"


def stored(df: DataFrame, **options) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return the written table.

    ``options`` are those of Spark's Parquet writer.

    Later steps read the files, so the work is done once and a lost executor
    costs no more than reading them again.
    """
    path = f"{shared_folder(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(df: DataFrame, column: str = "text") -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(df[column], F.lit(""))


def word_count(text: Column) -> Column:
    """Number of whitespace-separated words (long)."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def bucket_count(rows: int, rows_each: int) -> int:
    """Number of equal hash buckets so that each holds about ``rows_each`` rows."""
    return max(1, -(-rows // rows_each))
