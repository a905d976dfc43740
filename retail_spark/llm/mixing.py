"""Mixing sources to target weights by whole documents, with pivotal rounding.

Each source should contribute a given number of words.  The target over the
source's size is the expected number of copies of each of its documents; its
fraction must be rounded so that the source's total still comes out.  Pivotal
rounding lets two documents play for their fractions: one ends with a whole
copy or none, the other carries what is left.  Groups of documents of similar
size play first, then what they left over meets in ever larger groups, up a
tree, until one document per source remains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored, text_of, word_count

#: Documents or left-over fractions that meet in one group.
FAN = 64
#: Size classes to a doubling of the size.
CLASSES = 8


def source_targets(sizes: DataFrame, weights: Sequence[int], limit: int) -> DataFrame:
    """Target words of each source: shares by weight, none above ``limit`` times its size.

    ``sizes`` has one row per source with its ``source_size``.  Weights repeat
    over the sources in code point order, null last.  The sources that reach
    their limit first are those with the least room per weight, so the common
    share per weight follows from running sums in that order.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    by_room = Window.orderBy(F.col("room"), F.col("place"))
    whole = Window.partitionBy()
    ranked = (
        sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("most", F.col("source_size") * F.lit(float(limit)))
        .withColumn("room", F.col("most") / F.col("weight"))
    )
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    left = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    # The common share per weight is that of the first source that it leaves below its limit.
    first_below = F.when(F.col("each") <= F.col("room"), F.struct("room", "place"))
    share = F.min_by("each", first_below).over(whole)
    return (
        ranked.withColumn("each", rest / left)
        .withColumn("target", F.least(F.col("most"), F.coalesce(share, F.col("room")) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def play(state: Column, other: Column, seed: int) -> Column:
    """Let the open document and the next one play; one of them is decided.

    Words move from one to the other until either has a whole copy or none.
    Chance picks the direction such that each fraction is right on average,
    and the words that both are expected to bring stay the same.
    """
    mine, its = state["open"], other
    up = F.least(mine["size"] * (1 - mine["part"]), its["size"] * its["part"])
    down = F.least(mine["size"] * mine["part"], its["size"] * (1 - its["part"]))
    draw = F.pmod(F.xxhash64(mine["unit"], its["unit"], F.lit(seed)), F.lit(1 << 50)) / F.lit(float(1 << 50))

    def after(moved: Column, mine_decided: Column, taken_if_mine: int) -> Column:
        """State once ``moved`` words have gone to the open document."""
        goes_on = F.when(
            mine_decided, F.struct(its["size"].alias("size"), its["unit"].alias("unit"), (its["part"] - moved / its["size"]).alias("part"))
        ).otherwise(F.struct(mine["size"].alias("size"), mine["unit"].alias("unit"), (mine["part"] + moved / mine["size"]).alias("part")))
        decided = F.struct(
            F.when(mine_decided, mine["unit"]).otherwise(its["unit"]).alias("unit"),
            F.when(mine_decided, F.lit(taken_if_mine)).otherwise(F.lit(1 - taken_if_mine)).alias("extra"),
        )
        return F.struct(goes_on.alias("open"), F.concat(state["done"], F.array(decided)).alias("done"))

    gains = after(up, mine["size"] * (1 - mine["part"]) <= its["size"] * its["part"], 1)
    gives = after(-down, mine["size"] * mine["part"] <= its["size"] * (1 - its["part"]), 0)
    return F.when(draw * (up + down) < down, gains).otherwise(gives)


def settle(parts: DataFrame, seed: int) -> DataFrame:
    """One level of the tree: play within each group; one document per group stays open."""
    entry = F.struct(F.greatest(F.col("size").cast("double"), F.lit(1.0)).alias("size"), "unit", "part")
    # Large documents play first, so what stays open at the end is small.
    rows = F.sort_array(F.collect_list(entry), asc=False)
    start = F.struct(F.col("rows")[0].alias("open"), F.array().cast("array<struct<unit:bigint,extra:int>>").alias("done"))
    result = F.aggregate(F.slice("rows", 2, F.size("rows")), start, lambda state, other: play(state, other, seed))
    return parts.groupBy("source", "slot").agg(rows.alias("rows")).select("source", "slot", result.alias("result"))


def round_parts(units: DataFrame, seed: int) -> DataFrame:
    """Round each unit's fraction ``part`` to ``extra`` (0 or 1) so that each source keeps its sum.

    ``units`` has ``source``, ``unit``, ``size`` and ``part``, a number from 0 to 1.
    """
    classed = units.withColumn("class", F.floor(F.log2(F.col("size") + 1) * CLASSES))
    counts = classed.groupBy("source", "class").agg(F.count("*").alias("n"))
    most = counts.agg(F.max("n").alias("n"), F.max("class").alias("last")).first()
    slots_each = 1
    while slots_each * FAN < 2 * (most["n"] or 0):
        slots_each *= FAN
    its = counts.select(F.col("source").alias("its_source"), F.col("class").alias("its_class"), "n")
    groups = F.ceil(F.col("n") * 2 / FAN)
    salt = F.pmod(F.xxhash64("unit", F.lit(seed)), groups) * slots_each / groups
    level = classed.join(its, F.col("source").eqNullSafe(F.col("its_source")) & (F.col("class") == F.col("its_class"))).select(
        "source", (F.col("class") * slots_each + F.floor(salt)).alias("slot"), "size", "unit", "part"
    )
    decided, slots = [], slots_each * ((most["last"] or 0) + 1)
    while True:
        settled = stored(settle(level, seed))
        decided.append(settled.select(F.explode("result.done").alias("d")).select("d.unit", "d.extra"))
        level = settled.select("source", F.floor(F.col("slot") / FAN).alias("slot"), "result.open.*")
        if slots <= 1:
            break
        slots = -(-slots // FAN)
    draw = F.pmod(F.xxhash64("unit", F.lit(seed)), F.lit(1 << 50)) / F.lit(float(1 << 50))
    rounded = level.select("unit", (draw < F.col("part")).cast("int").alias("extra"))
    for done in decided:
        rounded = rounded.unionByName(done)
    return rounded


def unit_of(docs: DataFrame) -> Column:
    """Key of a row; rows that are equal in id, source and text share it and its copies."""
    return F.xxhash64(F.col("doc_id"), F.col("source"), text_of(docs))


def plan_mix(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), limit: int = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document, and the words that this makes.

    Returns a row for every row of ``docs``: ``doc_id``, ``source``, ``unit``
    (see ``unit_of``), ``size`` in words, ``source_size``, ``target`` of the
    source, ``copies`` and ``taken`` (copies times size).  No document is taken
    more than ``limit`` times.  A null text has size 0, a null source is a
    source of its own (the last), and sources without words have target 0.
    The same rows and seed always give the same mix.
    """
    rows = stored(docs.select("doc_id", "source", unit_of(docs).alias("unit"), word_count(text_of(docs)).alias("size")))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, limit)
    targets = stored(targets.withColumnRenamed("source", "of"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rated = rows.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("rate", rate)
    whole = F.floor(F.col("rate") + 1e-12)
    part = F.greatest(F.col("rate") - whole, F.lit(0.0))
    units = rated.groupBy("source", "unit").agg(F.sum("size").alias("size"), F.first(part).alias("part"))
    extra = round_parts(units, seed).withColumnRenamed("unit", "its_unit")
    copies = whole + F.coalesce("extra", F.lit(0))
    return (
        rated.join(extra, F.col("unit") == F.col("its_unit"), "left")
        .withColumn("copies", copies.cast("int"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .drop("its_unit", "extra", "rate")
    )


def apply_mix(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), limit: int = 3, seed: int = 17) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as ``plan_mix`` takes it, with its own columns."""
    plan = plan_mix(docs, weights, limit, seed).where("copies > 0").groupBy("unit").agg(F.first("copies").alias("copies"))
    each = F.explode(F.sequence(F.lit(1), F.col("plan.copies")))
    keyed = docs.select(F.struct("*").alias("row"), unit_of(docs).alias("key")).alias("docs")
    joined = keyed.join(plan.alias("plan"), F.col("docs.key") == F.col("plan.unit"))
    return joined.select("docs.row", each.alias("copy")).select("row.*")
