"""Session settings the jobs rely on.

Instants are UTC everywhere: text without a zone is read as UTC and order
dates are UTC calendar days, so every job pins the session time zone.
Adaptive execution re-plans joins from runtime sizes (a broadcast only when the
measured side is under the threshold) and splits skewed shuffle partitions.
Captured records pack into about ten bytes each, so a task that reads the usual
128 MB holds many millions of rows when it groups them; smaller reads bound its memory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "32m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs; returns the same session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def materialize(df: DataFrame) -> DataFrame:
    """Write a result that several later steps read, and return the written table.

    It goes to the warehouse folder, which every session has and every executor
    reaches, so a lost executor does not force a recomputation from the raw input.
    """
    spark = df.sparkSession
    path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/intermediate/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
