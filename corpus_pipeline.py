"""From raw documents to packed training batches, as a fixed order of stages.

Each stage takes the session, the documents that the stage before kept, and the
folder with the other tables, and returns a DataFrame.  All but the last
return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_spark.llm import mixing, near_duplicates, packing, private_data, quality
from retail_spark.llm.jobs import fold, table
from retail_spark.llm.tables import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, table(spark, folder, "labels"), fold(5) == 0)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def mask_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return private_data.mask_private_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares."""
    return mixing.apply_mix(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign the documents to padded batches."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("private data", mask_private_data),
    ("mix", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
