"""Incremental bronze loads with Structured Streaming.

A triggered run loads the files that are new since the last run and then
stops (``availableNow``).  The file source's checkpoint remembers which files
were loaded, so a rerun without new files adds nothing, a restart after a stop
neither loses nor repeats rows, and a file edited after it was loaded is not
read again.  Each micro-batch is written to its own folder with
overwrite, so a batch retried after a failure replaces its first attempt.

``max_files_per_trigger`` bounds the work of one micro-batch, which also
bounds the per-file header table of the store delivery load.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import FIELDS, RESCUED
from ..sources import csv_files, delivery

DELIVERY_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("file_time", T.TimestampType(), True),
    ]
)


@dataclass(frozen=True)
class LoadResult:
    entity: str
    table_dir: str
    batches: int
    rows_added: int


class BatchWriter:
    """Writes each update of a stream to its own folder of a table, and counts the rows.

    A retried update replaces its earlier attempt.  Folder names hold no "=",
    so that readers don't take them for a partition column.
    """

    def __init__(self, table_dir: str, records: Callable[[DataFrame], DataFrame]):
        self.table_dir, self.records = table_dir.rstrip("/"), records
        self.rows: dict[int, int] = {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        written = Observation(f"rows_{uuid.uuid4().hex}")
        rows = self.records(batch).observe(written, F.count(F.lit(1)).alias("n"))
        rows.write.mode("overwrite").parquet(f"{self.table_dir}/update-{batch_id}")
        self.rows[batch_id] = int(written.get["n"])


def _run(query, writer: BatchWriter) -> tuple[int, int]:
    """Wait for a load; the number of its updates and of the rows that it wrote."""
    query.awaitTermination()
    return len(writer.rows), sum(writer.rows.values())


def ingest_csv(
    spark: SparkSession,
    source_dir: str,
    entity: str,
    table_dir: str,
    checkpoint_dir: str,
    source_root: str | None = None,
    max_files_per_trigger: int = 1000,
    by_header: bool = True,
) -> LoadResult:
    """Append the not-yet-loaded CSV files of one feed to its bronze table.

    ``source_dir`` holds the feed's delivered files (any folder depth);
    ``table_dir`` is the bronze Parquet table; ``checkpoint_dir`` keeps the
    log of loaded files and must be reused by every later run.  Fields are
    bound by header name (see :mod:`retail_spark.sources.csv_files`); each
    update is written to its own folder with overwrite, so a
    retried update replaces its earlier attempt.
    """
    batches, rows = _run(
        *start_csv_ingest(spark, source_dir, entity, table_dir, checkpoint_dir, source_root, max_files_per_trigger, by_header)
    )
    return LoadResult(entity, table_dir, batches, rows)


def ingest_feeds(spark: SparkSession, loads: list[dict]) -> list[LoadResult]:
    """Run several feeds' triggered loads at the same time and wait for all.

    Each item holds the keyword arguments of :func:`ingest_csv`.  The loads
    are independent streaming queries, so their small-file reads and commits
    overlap instead of running one after another.
    """
    started = [(load, start_csv_ingest(spark, **load)) for load in loads]
    results = []
    for load, running in started:
        batches, rows = _run(*running)
        results.append(LoadResult(load["entity"], load["table_dir"], batches, rows))
    return results


def start_csv_ingest(
    spark: SparkSession,
    source_dir: str,
    entity: str,
    table_dir: str,
    checkpoint_dir: str,
    source_root: str | None = None,
    max_files_per_trigger: int = 1000,
    by_header: bool = True,
):
    """Start the triggered load of :func:`ingest_csv`; the running query and what writes its updates."""
    csv_files.prepare_session(spark)
    if by_header:
        stream = csv_files.scan_lines(
            spark.readStream.options(**csv_files.TEXT_OPTIONS)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .text(source_dir)
        )

        def records(batch: DataFrame) -> DataFrame:
            return csv_files.bind_by_header(batch, entity, source_root)

    else:
        stream = (
            spark.readStream.schema(csv_files.read_schema(entity))
            .options(**csv_files.CSV_OPTIONS)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .csv(source_dir)
        )
        stream = csv_files.to_bronze(stream, entity, source_root)

        def records(batch: DataFrame) -> DataFrame:
            return batch

    writer = BatchWriter(table_dir, records)
    return _start(stream, writer, checkpoint_dir), writer


def _start(stream: DataFrame, writer: BatchWriter, checkpoint_dir: str):
    return (
        stream.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_bronze(spark: SparkSession, table_dir: str, entity: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The bronze table as loaded so far (committed batches only); ``extra`` names further declared columns."""
    cols = [*FIELDS[entity], *extra] + [RESCUED, "source_file", "ingested_at"]
    try:
        return spark.read.option("recursiveFileLookup", "true").parquet(table_dir).select(*cols)
    except Exception as err:  # nothing loaded yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            from ..schemas import bronze_schema

            none = spark.createDataFrame([], bronze_schema(entity))
            return none.withColumns({n: F.lit(None).cast("string") for n in extra}).select(*cols)
        raise


def ingest_store_deliveries(
    spark: SparkSession,
    lines_dir: str,
    entity: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 100,
    extra: tuple[str, ...] = (),
) -> LoadResult:
    """Append store delivery files whose headers drift to a bronze table.

    ``lines_dir`` receives Parquet files of raw delivery lines
    ``(source_file, line_no, line, file_time)``, each holding whole delivery
    files.  Every micro-batch binds fields by header name and rescues what
    does not fit; it is written to its own folder with overwrite,
    so a retried batch replaces its earlier attempt instead of duplicating it.
    ``extra`` names further declared columns (see :mod:`retail_spark.sources.recovery`).
    """
    stream = (
        spark.readStream.schema(DELIVERY_LINE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(lines_dir)
    )

    def records(batch: DataFrame) -> DataFrame:
        return delivery.bind_records(batch, entity, extra).select(
            *FIELDS[entity], *extra, RESCUED, "source_file", F.current_timestamp().alias("ingested_at")
        )

    writer = BatchWriter(table_dir, records)
    batches, rows = _run(_start(stream, writer, checkpoint_dir), writer)
    return LoadResult(entity, table_dir, batches, rows)
