"""Existing keys that a reference without a match was probably meant to be.

Two texts that are one typing error apart share a text once one character is
left out of either.  So every key is looked up under itself and all its
shortened forms, and only the pairs that meet are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import session


def shortened(key: Column) -> Column:
    """The text and all its forms with one character left out."""
    size = F.char_length(key)
    without = F.transform(
        F.sequence(F.lit(1), size), lambda i: F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, size))
    )
    return F.array_distinct(F.concat(F.array(key), without))


def one_error_apart(a: Column, b: Column) -> Column:
    """Whether one inserted, removed or replaced character, or two swapped neighbours, turn ``a`` into ``b``."""
    size = F.char_length(a)
    swapped = F.exists(
        F.sequence(F.lit(1), F.greatest(size - 1, F.lit(1))),
        lambda i: F.concat(
            F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, size)
        ) == b,
    )
    distance = F.levenshtein(a, b)
    return (distance == 1) | ((distance == 2) & (size == F.char_length(b)) & swapped)


def similar_keys(orphans: DataFrame, existing: DataFrame, key: str, check_name: str) -> DataFrame:
    """Every existing key one typing error away from each reference without a match.

    ``orphans`` holds the references, repeats included; ``existing`` the rows referred to.
    """
    filled = lambda df: df.where((F.col(key) != "") & F.col(key).isNotNull())
    missing = filled(orphans).groupBy(key).agg(F.count(F.lit(1)).alias("orphan_rows")).join(existing.select(key), key, "left_anti")
    # Written, so that its size is known: few orphans are broadcast, and no form of the existing keys is moved.
    forms = session.materialize(missing.select(F.col(key).alias("orphan_id"), "orphan_rows", F.explode(shortened(F.col(key))).alias("form")))
    known = filled(existing).select(F.col(key).alias("candidate_id"), F.explode(shortened(F.col(key))).alias("form"))
    pairs = known.join(forms, "form").where(one_error_apart(F.col("orphan_id"), F.col("candidate_id")))
    return pairs.select(F.lit(check_name).alias("check_name"), "orphan_id", "candidate_id", "orphan_rows").distinct()


def orphan_key_suggestions(customers: DataFrame, products: DataFrame, orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Suggestions for the ids without a match in the three reference checks; ``candidates`` is their number per id."""
    found = reduce(DataFrame.unionByName, [
        similar_keys(orders, customers, "customer_id", "orders_without_customers"),
        similar_keys(order_lines, orders, "order_id", "lines_without_orders"),
        similar_keys(order_lines, products, "product_id", "lines_without_products"),
    ])
    counts = session.materialize(found)
    number = counts.groupBy("check_name", "orphan_id").agg(F.count(F.lit(1)).alias("candidates"))
    return counts.join(number, ["check_name", "orphan_id"])
