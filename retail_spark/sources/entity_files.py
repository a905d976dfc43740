"""CSV folders of entity rows, in the layout the ingest jobs load.

One folder per entity (``customers``, ``products``, ``orders``,
``order_items``) under a target folder, each holding UTF-8 CSV files with a
header line.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import FIELDS
from .csv_files import CSV_OPTIONS, write_entity_csv

ENTITY_FOLDERS = ("customers", "products", "orders", "order_items")


def write_entities(frames: dict[str, DataFrame], target_dir: str) -> None:
    """Write each entity's rows (columns in declared order) to ``target_dir/<entity>``."""
    for entity, df in frames.items():
        write_entity_csv(df.select(*FIELDS[entity]), os.path.join(target_dir, entity))


def read_entities(spark: SparkSession, target_dir: str) -> DataFrame:
    """All rows read back as text: ``entity`` plus value columns ``c1``..``c6`` by position."""
    parts = []
    options = {k: v for k, v in CSV_OPTIONS.items() if k not in ("columnNameOfCorruptRecord", "mode")}
    for entity in ENTITY_FOLDERS:
        fields = FIELDS[entity]
        schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
        df = spark.read.schema(schema).options(**options).csv(os.path.join(target_dir, entity))
        cols = [F.col(f).alias(f"c{i + 1}") for i, f in enumerate(fields)]
        cols += [F.lit(None).cast(T.StringType()).alias(f"c{i + 1}") for i in range(len(fields), 6)]
        parts.append(df.select(F.lit(entity).alias("entity"), *cols))
    return reduce(DataFrame.unionByName, parts)
