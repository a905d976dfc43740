"""Command line: run a pipeline update or one batch job.

    python -m retail_spark refresh --source LANDING --store STORE [--full]
    python -m retail_spark accept [--expect FIGURE=VALUE ...]
    python -m retail_spark job NAME --tables TABLES_DIR --output OUT_DIR

``refresh`` and ``accept`` take the names of the catalog and its schemas.
``accept`` compares the published tables with expected figures, and returns 1
when one is not met.  A job's result is written as Parquet to OUT_DIR.  The session comes from
``spark-submit`` (or a local session when run directly); set
``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .config import PipelineConfig
from .plans import jobs, refresh, validation


def _names() -> argparse.ArgumentParser:
    """Options for the catalog and schema names, shared by the commands that use published tables."""
    names = argparse.ArgumentParser(add_help=False)
    for name in ("catalog", "bronze_schema", "silver_schema", "gold_schema"):
        names.add_argument(f"--{name.replace('_', '-')}", default=getattr(PipelineConfig, name))
    return names


def _config(args: argparse.Namespace, source: str = "", store: str = "", root: str | None = None) -> PipelineConfig:
    return PipelineConfig(
        source_path=source,
        store_path=store,
        source_root=root,
        catalog=args.catalog,
        bronze_schema=args.bronze_schema,
        silver_schema=args.silver_schema,
        gold_schema=args.gold_schema,
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="retail_spark")
    sub = parser.add_subparsers(dest="command", required=True)
    up = sub.add_parser("refresh", parents=[_names()], help="load new files and refresh every layer")
    up.add_argument("--source", required=True, help="landing folder with one folder per feed")
    up.add_argument("--store", required=True, help="shared folder for tables and checkpoints")
    up.add_argument("--source-root", default=None, help="prefix stripped from recorded file paths")
    up.add_argument("--full", action="store_true", help="reset bronze and checkpoints, reload all files")
    accept = sub.add_parser("accept", parents=[_names()], help="compare published figures with expected ones")
    accept.add_argument("--expect", action="append", metavar="FIGURE=VALUE", help="replaces the sample data's figures")
    job = sub.add_parser("job", help="run one batch job over raw record tables")
    job.add_argument("name")
    job.add_argument("--tables", required=True)
    job.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("retail_spark").getOrCreate()
    if args.command == "refresh":
        result = refresh.refresh(spark, _config(args, args.source, args.store, args.source_root), full=args.full)
        result.report(spark).show(truncate=False)
        result.raise_for_failures()
    elif args.command == "accept":
        expected = dict(pair.split("=", 1) for pair in args.expect) if args.expect else validation.SAMPLE_FIGURES
        figures = validation.acceptance_check(validation.published_tables(spark, _config(args)), expected)
        figures.show(30, truncate=False)
        return int(figures.where("NOT met").count() > 0)
    else:
        getattr(jobs, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
