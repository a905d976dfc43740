"""Rule-gated, versioned publishing of a dataset.

A dataset is written to a new version folder while an ``Observation`` counts
its rows and each rule's violations in the same pass - the gate costs no extra
scan.  Only when no rule fails is the catalog table repointed to the new
version and the version recorded as published on disk.  A failed gate leaves
the previous version in place and readable, and raises an error naming the
dataset and its failing rules.
"""

from __future__ import annotations

import logging
import os
import time
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.rules import Rule
from ..schemas import COMMENTS

PUBLISHED_MARKER = "_published"

log = logging.getLogger(__name__)


def latest_entry(spark: SparkSession, journal: str) -> tuple[int, str] | None:
    """Number and text of the last entry of a journal folder, or None where there is no journal.

    Spark looks for the folder, so a path without a scheme means the same file
    system as everywhere else.
    """
    try:
        entries = spark.read.schema("number long, entry string").json(journal)
        row = entries.agg(F.max(F.struct("number", "entry")).alias("last")).first()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return tuple(row["last"]) if row["last"] else None


def append_entry(spark: SparkSession, journal: str, entry: str) -> None:
    """Add an entry after the last one; its order does not depend on any clock."""
    last = latest_entry(spark, journal)
    number = last[0] + 1 if last else 1
    spark.createDataFrame([(number, entry)], "number long, entry string").coalesce(1).write.mode("append").json(journal)


@dataclass(frozen=True)
class Buckets:
    """Rows of a table dealt over ``count`` sorted buckets by a hash of ``column``.

    Tables with equal buckets are joined on the column without a shuffle.
    """

    column: str
    count: int

    @property
    def clause(self) -> str:
        return f"CLUSTERED BY ({self.column}) SORTED BY ({self.column}) INTO {self.count} BUCKETS"


class QualityGateError(RuntimeError):
    """A dataset broke one or more of its rules and was not published."""

    def __init__(self, dataset: str, failed_rules: list[str], counts: dict[str, int], staged=None):
        self.dataset = dataset
        self.staged = staged
        self.failed_rules = failed_rules
        self.counts = counts
        detail = ", ".join(f"{r} ({counts[r]} rows)" for r in failed_rules)
        super().__init__(f"{dataset} not published: rules failed: {detail}")


@dataclass
class StagedVersion:
    dataset: str
    path: str
    row_count: int
    violations: dict[str, int] = field(default_factory=dict)

    @property
    def failed_rules(self) -> list[str]:
        return sorted(name for name, n in self.violations.items() if n > 0)


def new_version_path(table_root: str) -> str:
    return os.path.join(table_root, f"v-{uuid.uuid4().hex}")


def stage(df: DataFrame, dataset: str, table_root: str, rules: list[Rule], buckets: Buckets | None = None) -> StagedVersion:
    """Write ``df`` as a new, not yet published version and count rule violations.

    For a bucketed version, ``df`` should be partitioned like its buckets, so
    that each becomes one file.
    """
    obs = Observation(f"gate_{dataset}_{time.time_ns()}")
    observed = df.observe(
        obs,
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(rule.violated()).alias(rule.name) for rule in rules],
    )
    path = new_version_path(table_root)
    if buckets is None:
        observed.write.mode("errorifexists").parquet(path)
    else:
        _write_buckets(observed, path, buckets)
    metrics = obs.get
    violations = {rule.name: int(metrics.get(rule.name, 0) or 0) for rule in rules}
    return StagedVersion(dataset, path, int(metrics.get("_rows", 0) or 0), violations)


def _write_buckets(df: DataFrame, path: str, buckets: Buckets) -> None:
    """Write a bucketed version; Spark does so only through a table, which is dropped again and leaves its files."""
    name = f"staged_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").option("path", path)
    writer.bucketBy(buckets.count, buckets.column).sortBy(buckets.column).saveAsTable(name)
    df.sparkSession.sql(f"DROP TABLE {name}")


def published_version(spark: SparkSession, table_root: str) -> str | None:
    """The version folder last published for a dataset, if any."""
    last = latest_entry(spark, os.path.join(table_root, PUBLISHED_MARKER))
    return last[1] if last else None


def _create(
    spark: SparkSession,
    qualified_name: str,
    location: str,
    comment: str,
    layer: str,
    schema: T.StructType | None = None,
    buckets: Buckets | None = None,
) -> None:
    """Create a table over a folder; with a schema, over all files in it and the folders below."""
    catalog_schema = qualified_name.rsplit(".", 1)[0]
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {catalog_schema}")
    escaped = comment.replace("'", "\\'")
    columns = "USING parquet"
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema or [])
    if buckets is not None:
        columns = f"({names}) USING parquet {buckets.clause}"
    elif schema is not None:
        columns = f"({names}) USING parquet OPTIONS (recursiveFileLookup 'true')"
    spark.sql(
        f"CREATE TABLE {qualified_name} {columns} LOCATION '{location}' "
        f"COMMENT '{escaped}' TBLPROPERTIES ('quality' = '{layer}')"
    )


def declare(
    spark: SparkSession,
    qualified_name: str,
    schema: T.StructType,
    table_root: str,
    comment: str,
    layer: str,
) -> None:
    """Make sure the table exists, with its description and layer tag.

    A dataset that has never passed its gate is registered over an empty
    version, so readers see "no data yet" rather than a missing table.
    """
    if spark.catalog.tableExists(qualified_name):
        return
    empty = os.path.join(table_root, "v-00000000-empty")
    spark.createDataFrame([], schema).write.mode("ignore").parquet(empty)
    _create(spark, qualified_name, empty, comment, layer)


def _bucket_count(spark: SparkSession, qualified_name: str) -> int | None:
    found = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name}").where("col_name = 'Num Buckets'").first()
    return int(found["data_type"]) if found else None


def register(
    spark: SparkSession,
    qualified_name: str,
    location: str,
    comment: str,
    layer: str,
    schema: T.StructType | None = None,
    buckets: Buckets | None = None,
) -> None:
    """Create the catalog table or repoint it to a new published version.

    A table whose number of buckets changes is declared anew; its files stay.
    """
    if spark.catalog.tableExists(qualified_name):
        if _bucket_count(spark, qualified_name) == (buckets.count if buckets else None):
            spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION '{location}'")
            spark.sql(f"REFRESH TABLE {qualified_name}")
            return
        spark.sql(f"DROP TABLE {qualified_name}")
    _create(spark, qualified_name, location, comment, layer, schema, buckets)


def mark_published(spark: SparkSession, table_root: str, version_path: str) -> None:
    """Record the accepted version on disk so a new session finds it."""
    append_entry(spark, os.path.join(table_root, PUBLISHED_MARKER), version_path)


def publish(
    spark: SparkSession,
    df: DataFrame,
    dataset: str,
    table_root: str,
    rules: list[Rule],
    qualified_name: str,
    comment: str,
    layer: str,
    require: bool = True,
) -> StagedVersion:
    """Stage ``df``, gate it on ``rules`` and publish it when every rule passes.

    ``require=False`` withholds publication even when the rules pass (an
    upstream gate failed).  Raises :class:`QualityGateError` when a rule fails.
    """
    staged = stage(df, dataset, table_root, rules)
    if staged.failed_rules:
        raise QualityGateError(dataset, staged.failed_rules, staged.violations, staged)
    if require:
        register(spark, qualified_name, staged.path, comment, layer)
        mark_published(spark, table_root, staged.path)
    return staged


def publish_and_read(spark: SparkSession, df: DataFrame, dataset: str, rules: list[Rule], config, layer: str) -> DataFrame:
    """Publish a dataset when it passes its rules, and return the written rows either way.

    A failed gate is logged with the dataset and its rules; the version
    published before stays readable by name.
    """
    name, root = config.qualified_name(dataset, layer), config.table_root(dataset)
    try:
        staged = publish(spark, df, dataset, root, rules, name, COMMENTS[dataset], layer)
    except QualityGateError as err:
        log.error("%s", err)
        declare(spark, name, df.schema, root, COMMENTS[dataset], layer)
        staged = err.staged
    return spark.read.schema(df.schema).parquet(staged.path)
