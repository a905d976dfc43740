"""Deliveries whose values are spread differently from all earlier ones.

Each file's values are compared with those of all files that arrived before it
by the largest difference between their cumulative shares (the
Kolmogorov-Smirnov distance).  The distance is exact: values are numbered in
order, and counts are kept for blocks of 1, 2, 4, ... neighbouring numbers and
each arrival, so that any "how many earlier values are below this one" is the
sum of a few blocks.  No step compares files pairwise, and a block holds one
count per arrival however many rows were delivered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from . import clean

#: Compared columns of each feed; numbers compare as numbers, text by code point.
COMPARED = {
    "customers": ("country_code",),
    "products": ("category", "list_price"),
    "orders": ("order_status", "sales_channel", "currency"),
    "order_items": ("quantity", "unit_price", "discount_pct"),
}
NUMBERS = ("list_price", "quantity", "unit_price", "discount_pct")
#: A distance above this many times sqrt((n + m) / (n * m)) is no accident (about 1 in 1,000).
LIMIT = 1.95

FEATURE = ["entity", "column_name"]
BLOCK = [*FEATURE, "level", "block"]


def value_counts(bronze: dict[str, DataFrame], names: dict[str, str]) -> DataFrame:
    """How often each value occurs in each file: one histogram per file and compared column.

    ``names`` gives the name that the result uses for each feed.  ``arrival``
    is when the file arrived, the latest ``file_time`` of its rows.
    """
    parts = []
    for entity, columns in COMPARED.items():
        cells = F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col(name if name in NUMBERS else "none").cast("decimal(12,2)").alias("number"),
                    F.col("none" if name in NUMBERS else name).cast("string").alias("text"),
                )
                for name in columns
            ]
        )
        rows = clean.NORMALISERS[entity](bronze[entity], keep=("source_file",)).withColumn("none", F.lit(None))
        found = rows.select("source_file", F.explode(cells).alias("cell")).select("source_file", "cell.*")
        found = found.where("number IS NOT NULL OR text IS NOT NULL")
        counts = found.groupBy("source_file", "column_name", "number", "text").agg(F.count(F.lit(1)).alias("n"))
        arrivals = bronze[entity].groupBy("source_file").agg(F.max("file_time").alias("arrival"))
        parts.append(counts.join(arrivals, "source_file").withColumn("entity", F.lit(names[entity])))
    return reduce(DataFrame.unionByName, parts)


def delivery_shifts(counts: DataFrame) -> DataFrame:
    """Each file's distance from all earlier files, per column, from :func:`value_counts`.

    Files that arrive at the same instant are not compared with each other, and
    the first ones have nothing to be compared with, so they give no row.
    """
    values = counts.select(*FEATURE, "number", "text").distinct()
    # The values of a column are codes or prices, so their number doesn't follow the rows.
    place = F.row_number().over(Window.partitionBy(*FEATURE).orderBy("number", "text")).cast("long") - 1
    same = [F.col(f"c.{c}").eqNullSafe(F.col(f"v.{c}")) for c in (*FEATURE, "number", "text")]
    ranked = counts.alias("c").join(values.withColumn("place", place).alias("v"), reduce(lambda a, b: a & b, same))
    ranked = materialize(ranked.select("c.entity", "c.column_name", "c.source_file", "c.arrival", "c.n", "v.place"))

    file = Window.partitionBy(*FEATURE, "source_file")
    upto = F.sum("n").over(file.orderBy("place"))
    # The difference is largest just below or at one of the file's own values.
    ends = F.array(
        F.struct(F.col("place").alias("point"), (F.col("upto") - F.col("n")).alias("below")),
        F.struct((F.col("place") + 1).alias("point"), F.col("upto").alias("below")),
    )
    points = ranked.withColumn("upto", upto).withColumn("file_values", F.sum("n").over(file))
    points = points.select(*FEATURE, "source_file", "arrival", "file_values", F.explode(ends).alias("end"))
    points = points.select(*FEATURE, "source_file", "arrival", "file_values", "end.*").distinct()

    # Numbers below a point fill one whole block for each of its binary digits that is 1.
    levels = F.sequence(F.lit(0), F.floor(F.log2(F.greatest(F.col("places"), F.lit(1)))).cast("int"))
    sizes = values.groupBy(*FEATURE).agg(F.count(F.lit(1)).alias("places"))
    spread = lambda df: df.join(F.broadcast(sizes), FEATURE).withColumn("level", F.explode(levels))  # a row per column
    asked = spread(points).withColumn("block", F.expr("shiftright(point, level)")).where("block % 2 = 1")
    asked = asked.withColumn("block", F.col("block") - 1)
    held = spread(ranked).withColumn("block", F.expr("shiftright(place, level)")).where("block % 2 = 0")
    cells = held.select(*BLOCK, "arrival", "n").unionByName(asked.select(*BLOCK, "arrival", F.lit(0).cast("long").alias("n")))
    before = lambda keys: F.sum("n").over(Window.partitionBy(*keys).orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1))
    known = cells.groupBy(*BLOCK, "arrival").agg(F.sum("n").alias("n")).withColumn("earlier", before(BLOCK)).drop("n")
    totals = ranked.groupBy(*FEATURE, "arrival").agg(F.sum("n").alias("n")).withColumn("earlier_values", before(FEATURE)).drop("n")

    point = [*FEATURE, "source_file", "arrival", "file_values", "point", "below"]
    # Both sides grow with the deliveries and pack into few bytes, so neither may be sent whole to every task.
    asked = asked.select(*point, "level", "block").join(known.hint("merge"), [*BLOCK, "arrival"])
    sums = asked.groupBy(*point).agg(F.sum("earlier").alias("earlier"))
    # Nothing lies below the first value, so point 0 has no block.
    sums = sums.unionByName(points.where("point = 0").withColumn("earlier", F.lit(0).cast("long")))
    apart = F.abs(F.col("below") / F.col("file_values") - F.coalesce("earlier", F.lit(0)) / F.col("earlier_values"))
    found = sums.join(totals.where("earlier_values > 0"), [*FEATURE, "arrival"])
    found = found.groupBy(*FEATURE, "source_file", "file_values", "earlier_values").agg(F.max(apart).alias("distance"))
    n, m = F.col("file_values").cast("double"), F.col("earlier_values").cast("double")
    return found.select(
        "entity", "source_file", "column_name", "file_values", "earlier_values", "distance",
        (F.col("distance") > LIMIT * F.sqrt((n + m) / (n * m))).alias("shifted"),
    )
