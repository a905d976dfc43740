"""Delivered CSV files read with the raw contract.

Every declared field is text; nothing is inferred.  A quoted empty field
(``""``) stays an empty string while an empty unquoted field is NULL, so the
load keeps the difference between "sent empty" and "not sent".  Each row
records the file it came from.

Two ways to bind fields to the declared columns:

* **by header name** (the default): files are grouped by their header, and each
  group is read with its own header as schema.  A reordered header still lands
  every value in its column; extra columns, short and over-long records are kept
  and rescued into ``_rescued_data``.  Records may hold line breaks inside quotes.
* **by position**: Spark's CSV reader with the declared schema; lines with
  fewer or more fields than declared are kept and their text rescued, but a
  reordered header is not detected.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import FIELDS, RESCUED, bronze_schema, raw_schema
from . import delivery

CORRUPT = "_corrupt_record"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# A sentinel that never occurs in delivered text: only an empty *unquoted*
# field becomes NULL, a quoted empty field stays "".
_NULL_SENTINEL = "\u0000"

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "nullValue": _NULL_SENTINEL,
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.csv",
}


def read_schema(entity: str) -> T.StructType:
    """Declared all-text fields plus the column that catches malformed lines."""
    return T.StructType(raw_schema(entity).fields + [T.StructField(CORRUPT, T.StringType(), True)])


def prepare_session(spark: SparkSession) -> None:
    """Settings for reads of many delivered files.

    Malformed lines are only reported when the CSV parser sees every column.
    Spark lists folders side by side, by default with a task for each; a few
    tasks per core list the same folders in a fraction of the time.
    """
    spark.conf.set("spark.sql.csv.parser.columnPruning.enabled", "false")
    spark.conf.set(LISTING_TASKS, 2 * spark.sparkContext.defaultParallelism)


# Spark keeps the name of a file in a folder of this form when it writes rows partitioned by source_file.
_NAMED_FOLDER = "/source_file=([^/]+)/[^/]*$"


def delivered_name(path: Column, source_root: str | None) -> Column:
    """Name under which a file was delivered.

    That is the name in its ``source_file=...`` folder, if it lies in one, else
    its path relative to ``source_root`` (the full path when no root is given).
    """
    named = F.regexp_extract(path, _NAMED_FOLDER, 1)
    name = path
    if source_root:
        root = source_root.rstrip("/") + "/"
        at = F.instr(path, root)
        name = F.when(at > 0, path.substr(at + F.lit(len(root)), F.lit(1 << 30))).otherwise(path)
    # Escaped once as a folder name and once more as a path.
    return F.when(named != "", F.url_decode(F.url_decode(named))).otherwise(name)


def to_bronze(df: DataFrame, entity: str, source_root: str | None = None) -> DataFrame:
    """Bronze projection of a CSV read: declared fields, rescue and lineage columns."""
    rescued = F.when(F.col(CORRUPT).isNotNull(), F.to_json(F.struct(F.col(CORRUPT).alias("line"))))
    return df.select(
        *[F.col(name) for name in FIELDS[entity]],
        rescued.alias(RESCUED),
        delivered_name(F.col("_metadata.file_path"), source_root).alias("source_file"),
        F.current_timestamp().alias("ingested_at"),
    )


TEXT_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}


def scan_lines(df: DataFrame) -> DataFrame:
    """Lines of a text scan (batch or stream) with their file and split offset."""
    return df.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("_line"),
    )


def files_by_header(lines: DataFrame) -> dict[tuple[str, ...], list[str]]:
    """Files of a text scan, grouped by the column names in their first line.

    A scan returns the lines of a split in order, so the first line is the
    earliest in the split that starts the file.  Empty files have no header and are
    left out.  Like Spark's own list of the files, the result fits the driver.
    """
    read = lines.where(F.col("_block") == 0).withColumn("_at", F.monotonically_increasing_id())
    first = read.groupBy("_path").agg(F.min_by("_line", "_at").alias("_line"))
    header = delivery.split_fields(delivery.strip_cr(F.col("_line"))).alias("header")
    found = first.select(header, "_path").groupBy("header").agg(F.sort_array(F.collect_list("_path")).alias("paths"))
    return {tuple(row["header"]): row["paths"] for row in found.collect()}


def as_location(path: str) -> str:
    """A file's address as a path to read, in which no sign stands for others."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(path))


def read_with_header(
    spark: SparkSession, header: tuple[str, ...], paths: list[str], entity: str, source_root: str | None = None
) -> DataFrame:
    """Bronze rows of files that share a header."""
    prepare_session(spark)
    names = [f"_field{i}" for i in range(len(header))]
    schema = T.StructType([T.StructField(name, T.StringType()) for name in [*names, CORRUPT]])
    rows = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true").csv([as_location(p) for p in paths])
    sound, text = F.col(CORRUPT).isNull(), delivery.strip_cr(F.col(CORRUPT))
    place = {name: F.col(field) for name, field in reversed(list(zip(header, names, strict=True)))}
    extras = [(name, F.col(field)) for name, field in zip(header, names, strict=True) if name not in FIELDS[entity]]
    rescued = F.lit(None).cast("string")
    if extras:
        filled = F.filter(
            F.array(*[F.struct(F.lit(name).alias("column"), value.alias("value")) for name, value in extras]),
            lambda e: e["value"].isNotNull() & (e["value"] != ""),
        )
        rescued = F.when(F.size(filled) > 0, F.to_json(F.struct(filled.alias("fields"))))
    # Only records with too few or too many fields are taken apart once more, from their text.
    literal = F.array(*[F.lit(name) for name in header])
    bound = delivery.bind_fields(delivery.split_raw(text), literal, text, FIELDS[entity], keep_quoted_empty=True)
    own = [place.get(name, F.lit(None).cast("string")) for name in FIELDS[entity]] + [rescued]
    return rows.select(
        *[F.when(sound, a).otherwise(b).alias(name) for a, b, name in zip(own, bound, [*FIELDS[entity], RESCUED], strict=True)],
        delivered_name(F.col("_metadata.file_path"), source_root).alias("source_file"),
        F.current_timestamp().alias("ingested_at"),
    )


def bind_by_header(lines: DataFrame, entity: str, source_root: str | None = None) -> DataFrame:
    """Bronze rows of all files in a text scan, with fields bound by each file's header."""
    spark = lines.sparkSession
    parts = [read_with_header(spark, header, paths, entity, source_root) for header, paths in files_by_header(lines).items()]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], bronze_schema(entity))


def read_csv_batch(
    spark: SparkSession,
    source_dir: str,
    entity: str,
    source_root: str | None = None,
    by_header: bool = True,
) -> DataFrame:
    """Load every CSV file under ``source_dir`` at once, in bronze shape."""
    prepare_session(spark)
    if by_header:
        return bind_by_header(scan_lines(spark.read.options(**TEXT_OPTIONS).text(source_dir)), entity, source_root)
    df = spark.read.schema(read_schema(entity)).options(**CSV_OPTIONS).csv(source_dir)
    return to_bronze(df, entity, source_root)


# Text is written as is, without trimming, and quoted only when needed.
WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_entity_csv(df: DataFrame, target_dir: str) -> None:
    """Write rows as UTF-8 CSV with a header line, comma separators and LF ends.

    Text is written as is and quoted only when needed; an empty string is
    written as ``""`` and NULL as an empty field, so a reload keeps both.
    """
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(target_dir)
