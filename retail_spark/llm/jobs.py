"""One job per corpus operator, each over the whole tables in a folder.

Every job takes a session and the folder that holds the Parquet tables
(``documents``, ``labels``, ``conversations``) and returns a lazy DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import fingerprints, language_model, mixing, near_duplicates, packing, private_data, quality, search, token_files, vector_codes


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int) -> Column:
    """A stable part of the documents, from 0 to ``parts - 1``, by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable a model of the corpus finds each document; a seventh of them is held out."""
    return language_model.score_texts(table(spark, folder, "documents"), fold(7) == 2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix in which sources weigh 1, 2, 3 and so on in turn."""
    mix = mixing.plan_mix(table(spark, folder, "documents"))
    return mix.select("doc_id", "source", "size", "source_size", "target", "copies", "taken")


def top_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match best by words, for every fiftieth document."""
    docs = table(spark, folder, "documents")
    return search.search(docs, docs.where(F.col("doc_id") % 50 == 0))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document as the labels see it; labels of a fifth of them are held out."""
    held_out = fold(5) == 0
    scored = quality.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"), held_out)
    good = (F.col("quality_score") >= quality.KEEP_FROM).cast("int")
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("quality_score").alias("score"), good.alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document is in."""
    return near_duplicates.find_groups(table(spark, folder, "documents"))


def padded_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The padded batch and place of each piece of each document."""
    return packing.pack(table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how alike they are."""
    return fingerprints.compare_with_edits(table(spark, folder, "documents"))


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, with counts and a digest of the strict matches."""
    found = private_data.find_private_data(table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, private_data.KINDS),
        F.sha2(private_data.as_text(F.col("strict")).cast("binary"), 256).alias("base_sha256"),
        private_data.as_text(F.col("spans")).alias("spans"),
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of each embedding, how far it is from it, and a digest of the codebooks."""
    return vector_codes.compress(table(spark, folder, "embeddings"))


def token_id_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Writes all documents as files of token ids, and returns what the files hold for each document.

    ``tokenizers`` is the folder of the vocabulary (``TOKENIZER_DIR`` by default).
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    files = token_files.write_files(table(spark, folder, "documents"), vocabulary, end_id=2)
    return token_files.read_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
