"""Named row rules of the silver datasets.

A rule is a boolean expression over a cleaned, typed row.  A row breaks the
rule when the expression is false *or* NULL, so every rule spells out its own
null guard.  Rule names repeat across datasets; report them as
(dataset, rule).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import RESCUED


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: Column

    def violated(self) -> Column:
        """True when the row breaks the rule (false or NULL)."""
        return ~F.coalesce(self.predicate, F.lit(False))


def _non_empty(name: str) -> Column:
    c = F.col(name)
    return c.isNotNull() & (c != "")


def _positive(name: str) -> Column:
    c = F.col(name)
    return c.isNotNull() & (c > 0)


def _one_of(name: str, values: tuple) -> Column:
    c = F.col(name)
    return c.isNotNull() & c.isin(*values)


def _no_rescued_data() -> Column:
    return F.col(RESCUED).isNull()


# Allowed values of the coded columns.
COUNTRIES = ("NL", "DE", "BE", "FR")
STATUSES = ("COMPLETED", "CANCELLED", "PENDING")
CHANNELS = ("WEB", "MOBILE", "STORE")
CURRENCY = "EUR"


def customer_rules() -> list[Rule]:
    return [
        Rule("valid_customer_id", _non_empty("customer_id")),
        Rule("valid_customer_name", _non_empty("customer_name")),
        Rule("valid_email", F.col("email").isNotNull() & F.col("email").like("%_@_%._%")),
        Rule("valid_country", _one_of("country_code", COUNTRIES)),
        Rule("valid_created_at", F.col("created_at").isNotNull()),
        Rule("valid_source_schema", _no_rescued_data()),
    ]


def product_rules() -> list[Rule]:
    return [
        Rule("valid_product_id", _non_empty("product_id")),
        Rule("valid_product_name", _non_empty("product_name")),
        Rule("valid_category", _non_empty("category")),
        Rule("valid_price", _positive("list_price")),
        Rule("valid_currency", F.col("currency").isNotNull() & (F.col("currency") == CURRENCY)),
        Rule("valid_source_schema", _no_rescued_data()),
    ]


def order_rules() -> list[Rule]:
    return [
        Rule("valid_order_id", _non_empty("order_id")),
        Rule("valid_customer_id", _non_empty("customer_id")),
        Rule("valid_order_time", F.col("order_timestamp").isNotNull()),
        Rule("valid_status", _one_of("order_status", STATUSES)),
        Rule("valid_channel", _one_of("sales_channel", CHANNELS)),
        Rule("valid_currency", F.col("currency").isNotNull() & (F.col("currency") == CURRENCY)),
        Rule("valid_source_schema", _no_rescued_data()),
    ]


def order_line_rules() -> list[Rule]:
    discount = F.col("discount_pct")
    return [
        Rule("valid_order_id", _non_empty("order_id")),
        Rule("valid_line_number", _positive("line_number")),
        Rule("valid_product_id", _non_empty("product_id")),
        Rule("valid_quantity", _positive("quantity")),
        Rule("valid_unit_price", _positive("unit_price")),
        Rule("valid_discount", discount.isNotNull() & discount.between(0, 100)),
        Rule("valid_source_schema", _no_rescued_data()),
    ]


def integrity_rules() -> list[Rule]:
    """The one rule of the integrity check table: every count is zero."""
    return [Rule("no_integrity_violations", F.col("violation_count") == 0)]


# Short dataset name used in reports -> its rules.
ROW_RULES = {
    "customers": customer_rules,
    "products": product_rules,
    "orders": order_rules,
    "order_lines": order_line_rules,
}
