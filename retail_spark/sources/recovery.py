"""Fields that become declared after files with them were loaded.

A loaded record keeps undeclared fields in ``_rescued_data``.  When a column
is declared later, its past values are taken from there, so no delivered file
is read again, and the result equals a full reload with the new declaration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import RESCUED

PAYLOAD = "fields array<struct<column string, value string>>, line string"


def recover_fields(bronze: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Add the columns ``names``, filled from the rescued data, before ``_rescued_data``.

    Recovered fields leave the rescued data, which becomes null when nothing
    else is left in it.  Lines with more or fewer fields than their header
    stay rescued.  All other columns keep their values.
    """
    payload = F.from_json(RESCUED, PAYLOAD)
    known = F.array(*map(F.lit, names))
    rows = bronze.withColumn("_payload", payload)
    field = lambda name: F.get(F.filter("_payload.fields", lambda f: f["column"] == name), F.lit(0))["value"].alias(name)
    left = F.filter("_payload.fields", lambda f: ~F.array_contains(known, f["column"]))
    line = F.col("_payload.line")
    rescued = F.when(line.isNotNull() | (F.size(left) > 0), F.to_json(F.struct(left.alias("fields"), line.alias("line"))))
    at = bronze.columns.index(RESCUED)
    return rows.select(*bronze.columns[:at], *map(field, names), rescued.alias(RESCUED), *bronze.columns[at + 1 :])


def declare_columns(bronze: DataFrame, names: tuple[str, ...], table_dir: str) -> None:
    """Write a loaded table anew with the columns ``names``, recovered from its rescued data.

    Later loads with the same checkpoint and these columns declared can append
    to ``table_dir``.  The former table stays as it is; a repeated run replaces
    what an interrupted one wrote.
    """
    recover_fields(bronze, names).write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/recovered")
