"""Where the pipeline reads its feeds and keeps its tables."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class PipelineConfig:
    """Locations and names for one sales pipeline.

    ``source_path`` holds one folder per feed (``customers``, ``products``,
    ``orders``, ``order_items``) of delivered CSV files.  ``store_path`` is a
    shared folder for tables and checkpoints.  Tables are registered as
    ``catalog.schema.dataset`` with one schema per layer; names that start
    with a digit are back-quoted.  ``source_root``, when set, is stripped
    from file paths recorded as lineage.
    """

    source_path: str
    store_path: str
    catalog: str = "spark_catalog"
    bronze_schema: str = "10_bronze"
    silver_schema: str = "20_silver"
    gold_schema: str = "30_gold"
    source_root: str | None = None
    max_files_per_trigger: int = 1000

    @classmethod
    def in_warehouse(cls, spark: SparkSession, source_path: str) -> PipelineConfig:
        """Tables kept in the session's warehouse folder, which every executor reaches."""
        return cls(source_path, os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "sales"))

    @classmethod
    def for_single_jobs(cls, spark: SparkSession, source_path: str) -> PipelineConfig:
        """Names and folders of tables that single jobs write, apart from those that the refresh guards."""
        store = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "sales-jobs")
        return cls(source_path, store, bronze_schema="jobs_bronze", silver_schema="jobs_silver", gold_schema="jobs_gold")

    def schema_of(self, layer: str) -> str:
        return {"bronze": self.bronze_schema, "silver": self.silver_schema, "gold": self.gold_schema}[layer]

    def qualified_name(self, dataset: str, layer: str) -> str:
        return ".".join(f"`{part}`" for part in (self.catalog, self.schema_of(layer), dataset))

    def feed_dir(self, entity: str) -> str:
        return os.path.join(self.source_path, entity)

    def table_root(self, dataset: str) -> str:
        return os.path.join(self.store_path, "tables", dataset)
