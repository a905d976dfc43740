"""Exact money arithmetic.

Amounts are DECIMAL throughout.  A line's net amount is computed exactly and
rounded half-up to cents on its own, before any summing, so that totals equal
the sum of what each customer was charged.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
ONE_PERCENT = Decimal("0.01")


def exact_net_amount(quantity: Column, unit_price: Column, discount_pct: Column) -> Column:
    """quantity x unit_price x (1 - discount_pct / 100), unrounded DECIMAL."""
    return quantity * unit_price * (F.lit(1) - discount_pct * F.lit(ONE_PERCENT))


def net_amount(quantity: Column, unit_price: Column, discount_pct: Column) -> Column:
    """Per-line net amount rounded half-up to cents as DECIMAL(18,2).

    1 x 0.05 at 50% off gives 0.03.  NULL when any input is NULL.
    """
    return F.round(exact_net_amount(quantity, unit_price, discount_pct), 2).cast(MONEY)


def gross_amount(quantity: Column, unit_price: Column) -> Column:
    """Per-line amount before discount, rounded half-up to cents."""
    return F.round(quantity * unit_price, 2).cast(MONEY)
