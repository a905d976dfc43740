"""Scalable synthetic sales data for load and scale tests.

Every value is derived from a hash of (seed, field, row index), so the same
parameters give the same rows however Spark splits the work, and every value
passes the cleaning rules.  Rows are generated with ``spark.range`` on the
executors; nothing is built on the driver.  All columns are text, as they
would arrive in the delivered CSV files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Where customers live: (country code, city).
PLACES = [("NL", "Utrecht"), ("NL", "Groningen"), ("DE", "Leipzig"), ("DE", "Bremen"), ("BE", "Ghent"), ("FR", "Nantes")]

# Item kinds by category; a colour in front makes a product name.
ITEMS = {
    "Electronics": ["Speaker", "Charger", "Router"],
    "Office": ["Stapler", "Binder", "Whiteboard"],
    "Home": ["Kettle", "Blanket", "Vase"],
    "Sports": ["Football", "Kneepad", "Dumbbell"],
    "Accessories": ["Scarf", "Belt", "Keyring"],
}
COLOURS = ["Amber", "Blue", "Coral", "Green", "Grey", "Ivory", "Red", "Teal"]
LOWEST_CENTS, HIGHEST_CENTS = 500, 15000

# Order status weights in percent, sales channels, and the discount draw.
STATUS_WEIGHTS = [("COMPLETED", 85), ("CANCELLED", 10), ("PENDING", 5)]
CHANNELS = ["WEB", "MOBILE", "STORE"]
DISCOUNTS = [0, 0, 0, 5, 10, 15]

CUSTOMER_CREATED_AT = "2025-12-01T00:00:00Z"
ORDER_START_EPOCH = 1767225600  # 2026-01-01T00:00:00Z in seconds
ORDER_DAYS = 181


def _draw(seed: int, field: str, *keys: Column, modulus: int) -> Column:
    """Uniform integer in [0, modulus) from a hash of (seed, field, keys)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), *keys), F.lit(modulus))


def _pick(values: list, index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast(T.IntegerType()))


def distinct_ids(df: DataFrame, column: str) -> int:
    """Number of distinct trimmed, non-empty ids (the default size of a generated table)."""
    ids = F.trim(F.col(column))
    return df.where(ids != "").agg(F.count_distinct(ids)).first()[0]


def customers(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """``n`` fictional customers ``C0001``..; locations drawn uniformly from six."""
    i = F.col("id")
    place = _draw(seed, "location", i, modulus=len(PLACES))
    return spark.range(1, n + 1).select(
        F.format_string("C%04d", i).alias("customer_id"),
        F.format_string("Test Buyer %d", i).alias("customer_name"),
        F.format_string("customer%03d@example.com", i).alias("email"),
        _pick([country for country, _ in PLACES], place).alias("country_code"),
        _pick([city for _, city in PLACES], place).alias("city"),
        F.lit(CUSTOMER_CREATED_AT).alias("created_at"),
    )


def _money(cents: Column) -> Column:
    return F.format_string("%d.%02d", (cents / 100).cast(T.LongType()), F.pmod(cents, F.lit(100)))


def products(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """``n`` catalogue products ``P0001``..; the categories take turns.

    Colour, kind of item and price (whole cents) follow from a hash of the index.
    """
    i = F.col("id")
    turn = F.pmod(i - 1, F.lit(len(ITEMS)))
    kinds = F.element_at(F.array(*[F.array(*map(F.lit, kinds)) for kinds in ITEMS.values()]), (turn + 1).cast("int"))
    kind = F.element_at(kinds, (_draw(seed, "kind", i, modulus=3) + 1).cast("int"))
    cents = LOWEST_CENTS + _draw(seed, "price", i, modulus=HIGHEST_CENTS - LOWEST_CENTS)
    return spark.range(1, n + 1).select(
        F.format_string("P%04d", i).alias("product_id"),
        F.concat_ws(" ", _pick(COLOURS, _draw(seed, "colour", i, modulus=len(COLOURS))), kind).alias("product_name"),
        _pick(list(ITEMS), turn).alias("category"),
        _money(cents).alias("list_price"),
        F.lit("EUR").alias("currency"),
    )


def orders(spark: SparkSession, n: int, n_customers: int, seed: int = 42) -> DataFrame:
    """``n`` orders ``O000001``.. over customers ``1..n_customers``.

    Customer, channel and a whole-second instant in the 181 days from
    2026-01-01 are uniform; status follows the 85/10/5 weights.
    """
    i = F.col("id")
    status_draw = _draw(seed, "status", i, modulus=100)
    status, bound = None, 0
    for name, weight in STATUS_WEIGHTS:
        bound += weight
        status = (F.when if status is None else status.when)(status_draw < bound, F.lit(name))
    seconds = _draw(seed, "time", i, modulus=ORDER_DAYS * 86400)
    instant = F.timestamp_seconds(F.lit(ORDER_START_EPOCH) + seconds)
    customer = _draw(seed, "customer", i, modulus=n_customers) + 1
    return spark.range(1, n + 1).select(
        F.format_string("O%06d", i).alias("order_id"),
        F.format_string("C%04d", customer).alias("customer_id"),
        F.date_format(instant, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("order_timestamp"),  # session zone is UTC
        status.alias("order_status"),
        _pick(CHANNELS, _draw(seed, "channel", i, modulus=len(CHANNELS))).alias("sales_channel"),
        F.lit("EUR").alias("currency"),
    )


def order_lines(order_rows: DataFrame, product_rows: DataFrame, n_products: int, seed: int = 42) -> DataFrame:
    """1 to 4 lines per order with distinct products, quantities 1-5 and the discount mix.

    The line count is drawn per order (at most the number of products), and
    its products are drawn one after the other from those still free.  The
    unit price is the product's list price text.
    """
    oid = F.col("order_id")
    count = F.least(_draw(seed, "lines", oid, modulus=4) + 1, F.lit(n_products))

    def draw_next(taken: Column, line: Column) -> Column:
        free = F.pmod(F.xxhash64(F.lit(seed), F.lit("product"), oid, line), F.lit(n_products) - line + 1)
        # The n-th free position lies one further for each taken position at or before it.
        slot = F.aggregate(F.sort_array(taken), free, lambda at, other: at + (at >= other).cast("long"))
        return F.concat(taken, F.array(slot))

    slots = F.aggregate(F.sequence(F.lit(1).cast("long"), count.cast("long")), F.array().cast("array<bigint>"), draw_next)
    lines = order_rows.select(oid, F.posexplode(slots).alias("at", "slot")).select(
        oid, (F.col("at") + 1).alias("line"), (F.col("slot") + 1).alias("slot")
    )
    lines = lines.select(
        oid,
        F.col("line"),
        F.format_string("P%04d", F.col("slot")).alias("product_id"),
        (_draw(seed, "quantity", oid, F.col("line"), modulus=5) + 1).alias("_qty"),
        _pick(DISCOUNTS, _draw(seed, "discount", oid, F.col("line"), modulus=len(DISCOUNTS))).alias("_disc"),
    )
    prices = product_rows.select("product_id", F.col("list_price").alias("unit_price"))
    return lines.join(prices, "product_id").select(
        "order_id",
        F.col("line").cast(T.StringType()).alias("line_number"),
        "product_id",
        F.col("_qty").cast(T.StringType()).alias("quantity"),
        "unit_price",
        F.col("_disc").cast(T.StringType()).alias("discount_pct"),
    )
