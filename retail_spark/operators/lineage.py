"""Where records come from and how replays and conflicts behave.

Reports over the raw feeds (with their file lineage) and the cleaned tables:
per-file record counts, how many re-sent copies collapse when cleaned, which
keys carry conflicting versions, and which daily figures late files restated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import FIELDS

# Report entity name -> bronze entity name.
REPORT_ENTITIES = {
    "customers": "customers",
    "products": "products",
    "orders": "orders",
    "order_lines": "order_items",
}

# Report entity -> key columns and the non-key columns of its cleaned rows.
ENTITY_KEYS = {
    "customers": ["customer_id"],
    "products": ["product_id"],
    "orders": ["order_id"],
    "order_lines": ["order_id", "line_number"],
}
ENTITY_VALUES = {
    "customers": ["city", "country_code", "created_at", "customer_name", "email"],
    "products": ["category", "currency", "list_price", "product_name"],
    "orders": ["currency", "customer_id", "order_status", "order_timestamp", "sales_channel"],
    "order_lines": ["discount_pct", "product_id", "quantity", "unit_price"],
}


def file_lineage_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Records per delivered file: rows, distinct rows and repeated copies.

    ``raw`` maps report entity names to raw feeds with ``source_file`` and
    ``file_time``.  Distinct rows are counted by grouping on the file and all
    declared fields (NULL equals NULL), then summing per file.
    """
    parts = []
    for name, df in raw.items():
        fields = list(FIELDS[REPORT_ENTITIES[name]])
        per_row = df.groupBy("source_file", *fields).agg(
            F.count(F.lit(1)).alias("_copies"), F.max("file_time").alias("_time")
        )
        per_file = per_row.groupBy("source_file").agg(
            F.max("_time").alias("file_time"),
            F.sum("_copies").cast(T.LongType()).alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        parts.append(
            per_file.select(
                F.lit(name).alias("entity"),
                "source_file",
                "file_time",
                "row_count",
                "distinct_rows",
                (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def replay_collapse_counts(normalised: dict[str, DataFrame]) -> DataFrame:
    """Per entity: raw rows, cleaned rows, copies that collapse and conflicting keys.

    ``normalised`` maps report entity names to normalised but not
    deduplicated rows.  Grouping on the whole normalised row is the silver
    dedup itself, with the number of copies kept; grouping that by key counts
    versions.  Both levels aggregate map-side first.
    """
    parts = []
    for name, df in normalised.items():
        cols = [c for c in df.columns if c not in ("source_file", "file_time")]
        distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = distinct_rows.groupBy(*ENTITY_KEYS[name]).agg(
            F.sum("_copies").alias("_raw"), F.count(F.lit(1)).alias("_versions")
        )
        summary = per_key.agg(
            F.coalesce(F.sum("_raw"), F.lit(0)).cast(T.LongType()).alias("raw_rows"),
            F.coalesce(F.sum("_versions"), F.lit(0)).cast(T.LongType()).alias("clean_rows"),
            F.count_if(F.col("_versions") > 1).alias("conflicting_keys"),
        )
        parts.append(
            summary.select(
                F.lit(name).alias("entity"),
                "raw_rows",
                "clean_rows",
                (F.col("raw_rows") - F.col("clean_rows")).alias("collapsed_rows"),
                "conflicting_keys",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _differs(col: str) -> F.Column:
    """Aggregate: the group's values of ``col`` are not all equal (NULL differs from a value)."""
    c = F.col(col)
    n_values = F.count(c)
    return (n_values > 0) & ((n_values < F.count(F.lit(1))) | (F.min(c) != F.max(c)))


def key_conflicts(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Keys held by more than one cleaned row, with the columns that disagree.

    Versions are compared with min/max/count aggregates, which combine
    map-side, so even a key with very many versions is never collected into
    one task.  No latest-wins choice is made.
    """
    parts = []
    for name, df in cleaned.items():
        keys = ENTITY_KEYS[name]
        values = ENTITY_VALUES[name]
        agg = df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("versions"),
            *[_differs(c).alias(f"_d_{c}") for c in values],
        )
        differing = F.filter(
            F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in values]),
            lambda x: x.isNotNull(),
        )
        key_id = F.col(keys[0])
        line = F.col("line_number") if "line_number" in keys else F.lit(None).cast(T.IntegerType())
        parts.append(
            agg.where(F.col("versions") > 1).select(
                F.lit(name).alias("entity"),
                key_id.alias("key_id"),
                line.alias("line_number"),
                F.col("versions").cast(T.LongType()).alias("versions"),
                differing.alias("differing_columns"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Daily figures that differ between two versions of daily sales.

    A day missing on one side counts as 0 orders and a NULL amount.  Group
    values compare null-safely, since NULL days or channels form groups too.
    """
    keys = ["order_date", "sales_channel", "currency"]
    b = before.select(
        *[F.col(k).alias(f"b_{k}") for k in keys],
        F.col("order_count").alias("before_orders"),
        F.col("net_sales_amount").alias("before_amount"),
    )
    a = after.select(
        *[F.col(k).alias(f"a_{k}") for k in keys],
        F.col("order_count").alias("after_orders"),
        F.col("net_sales_amount").alias("after_amount"),
    )
    cond = [F.col(f"b_{k}").eqNullSafe(F.col(f"a_{k}")) for k in keys]
    joined = b.join(a, reduce(lambda x, y: x & y, cond), "full")
    out = joined.select(
        *[F.coalesce(F.col(f"a_{k}"), F.col(f"b_{k}")).alias(k) for k in keys],
        F.coalesce(F.col("before_orders"), F.lit(0)).cast(T.LongType()).alias("before_orders"),
        F.coalesce(F.col("after_orders"), F.lit(0)).cast(T.LongType()).alias("after_orders"),
        "before_amount",
        "after_amount",
    )
    changed = (F.col("before_orders") != F.col("after_orders")) | ~F.col("before_amount").eqNullSafe(
        F.col("after_amount")
    )
    return out.where(changed)
