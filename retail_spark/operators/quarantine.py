"""Set unsound records aside with reasons, so that the sound ones can be published.

A record is quarantined when it breaks a row rule, shares its key with another
record, or refers to a record that is itself quarantined or missing.  What is
left breaks no rule and passes all nine integrity checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import session
from ..functions.rules import ROW_RULES
from ..schemas import KEYS

# Entity -> (name in reports, check that its keys are unique).
NAMES = {
    "customers": ("customers", "duplicate_customer_keys"),
    "products": ("products", "duplicate_product_keys"),
    "orders": ("orders", "duplicate_order_keys"),
    "order_items": ("order_lines", "duplicate_order_line_keys"),
}

REASONS = "reasons"


def _add(reasons: dict[str, Column]) -> Column:
    """The row's reasons and the names of those conditions that hold."""
    found = [F.when(holds, F.lit(name)) for name, holds in reasons.items()]
    return F.array_compact(F.concat(F.col(REASONS), F.array(*found)))


def _own_reasons(rows: DataFrame, entity: str) -> DataFrame:
    """Rows with the row rules that they break and whether they share their key (NULL equals NULL)."""
    report_name, check = NAMES[entity]
    keys = KEYS[entity]
    shared = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    broken = {rule.name: rule.violated() for rule in ROW_RULES[report_name]()}
    return (
        rows.withColumn(REASONS, F.array().cast("array<string>"))
        .join(shared, same, "left")
        .withColumn(REASONS, _add(broken | {check: F.col("_n").isNotNull()}))
        .select(*rows.columns, REASONS)
    )


def _sound(rows: DataFrame) -> DataFrame:
    return rows.where(F.size(REASONS) == 0)


def _without(rows: DataFrame, parents: DataFrame, key: str, check: str) -> DataFrame:
    """Add ``check`` to the reasons of rows whose key no sound parent has."""
    known = _sound(parents).select(F.col(key).alias("_known")).distinct()
    return (
        rows.join(known, F.col(key) == F.col("_known"), "left")
        .withColumn(REASONS, _add({check: F.col("_known").isNull()}))
        .drop("_known")
    )


def judge(cleaned: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The cleaned tables (entity -> rows) with the sorted ``reasons`` of each row, empty for sound rows."""
    rows = {entity: session.materialize(_own_reasons(df, entity)) for entity, df in cleaned.items()}

    # Sound customers have one row for each id, so these joins add no rows.
    created = _sound(rows["customers"]).select(F.col("customer_id").alias("_id"), F.col("created_at").alias("_created"))
    orders = (
        rows["orders"]
        .join(created, F.col("customer_id") == F.col("_id"), "left")
        .withColumn(
            REASONS,
            _add(
                {
                    "orders_without_customers": F.col("_id").isNull(),
                    "orders_before_customer_creation": F.col("order_timestamp") < F.col("_created"),
                }
            ),
        )
        .drop("_id", "_created")
    )
    orders = session.materialize(orders)
    lines = session.materialize(_without(rows["order_items"], rows["products"], "product_id", "lines_without_products"))

    rows["orders"] = _without(orders, lines, "order_id", "orders_without_lines")
    rows["order_items"] = _without(lines, orders, "order_id", "lines_without_orders")
    return {entity: session.materialize(df.withColumn(REASONS, F.array_sort(REASONS))) for entity, df in rows.items()}


def accepted(judged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The sound rows of each table."""
    return {entity: _sound(df).drop(REASONS) for entity, df in judged.items()}


def quarantined(judged: dict[str, DataFrame]) -> DataFrame:
    """``(dataset, key_id, line_number, reasons)`` for each row set aside."""
    parts = [
        df.where(F.size(REASONS) > 0).select(
            F.lit(NAMES[entity][0]).alias("dataset"),
            F.col(KEYS[entity][0]).alias("key_id"),
            (F.col("line_number") if entity == "order_items" else F.lit(None)).cast("int").alias("line_number"),
            REASONS,
        )
        for entity, df in judged.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
