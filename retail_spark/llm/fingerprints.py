"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is
the sum of its paragraphs' vectors modulo powers of two.  So the order of
paragraphs doesn't matter, and inserting or deleting a paragraph adds or
subtracts its vector, without the rest of the text.

A vector has two parts.  The *exact* lanes hold independent hashes of the whole
paragraph; they tell whether two documents have the same paragraphs.  The
*likeness* lanes count, for each of 40 hash bits, in how many of the
paragraph's three-word windows the bit is set.  For two documents these counts
differ by random steps, one for each window that only one of them has, so the
squared differences estimate how much text they don't share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import text_of

EXACT_LANES = 8  # of 32 bits each
WORDS = 8  # integers that hold the likeness lanes
FIELD_BITS = 12  # bits of one likeness lane
FIELDS = 5  # likeness lanes in one integer
FIELD_ONES = sum(1 << (FIELD_BITS * i) for i in range(FIELDS))
MODULUS_MASK = (1 << (FIELD_BITS * FIELDS)) - 1
#: Documents in the range of ids that one window sorts.
RANGE_BITS = 10


def windows(text: Column) -> Column:
    """Hashes of all three-word windows that begin in a paragraph (shorter at its end)."""
    paragraphs = F.transform(F.split(text, "\n"), lambda p: F.split(p, " "))
    return F.flatten(F.transform(
        paragraphs, lambda ws: F.transform(ws, lambda w, i: F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)))
    ))


def exact_lane(paragraphs: Column, lane: int) -> Column:
    """Sum of the paragraphs' hashes modulo 2**32."""
    low = F.lit((1 << 32) - 1)
    return F.aggregate(
        paragraphs, F.lit(0).cast("long"), lambda total, p: (total + F.xxhash64(p, F.lit(lane)).bitwiseAND(low)).bitwiseAND(low)
    )


def likeness_word(hashes: Column, word: int) -> Column:
    """Five counts of set hash bits, each modulo 2**12, in one integer."""
    return F.aggregate(
        hashes,
        F.lit(0).cast("long"),
        lambda total, h: (total + F.shiftright(h, word).bitwiseAND(F.lit(FIELD_ONES))).bitwiseAND(F.lit(MODULUS_MASK)),
    )


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column: window count, exact lanes, likeness lanes (all long)."""
    paragraphs = F.split(F.col(text), "\n")
    exact = [exact_lane(paragraphs, lane) for lane in range(EXACT_LANES)]
    counts = [likeness_word(F.col(f"{name}_windows"), word) for word in range(WORDS)]
    size = F.size(f"{name}_windows").cast("long")
    return df.withColumn(f"{name}_windows", windows(F.col(text))).withColumn(name, F.array(size, *exact, *counts)).drop(f"{name}_windows")


def as_text(print_: Column) -> Column:
    """A fingerprint as hexadecimal numbers joined by dots."""
    return F.array_join(F.transform(print_, lambda lane: F.lower(F.hex(lane))), ".")


def steps(print_: Column) -> Column:
    """For each hash bit, how many more windows have it set than not."""
    per_word = lambda word: F.array(*[
        # Counts are known modulo a power of two; the surplus lies around zero.
        F.pmod(F.shiftright(word, FIELD_BITS * i).bitwiseAND(F.lit((1 << FIELD_BITS) - 1)) * 2 - print_[0] + (1 << FIELD_BITS), F.lit(2 << FIELD_BITS)) - (1 << FIELD_BITS)
        for i in range(FIELDS)
    ])
    return F.flatten(F.transform(F.slice(print_, 2 + EXACT_LANES, WORDS), per_word))


def likeness(one: Column, other: Column) -> Column:
    """How much of their text two documents share, by their fingerprints: 0 (nothing) to 1 (all).

    An estimate of the shared part of all three-word windows, off by about 0.15.
    """
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda t, v: t + v)
    a, b = steps(one), steps(other)
    both = total(F.zip_with(a, b, lambda x, y: (x * y).cast("double")))
    squares = total(F.transform(F.concat(a, b), lambda x: (x * x).cast("double")))
    estimate = F.when(squares > 0, 2 * both / squares).otherwise(F.lit(0.0))
    return F.when(F.slice(one, 1, 1 + EXACT_LANES) == F.slice(other, 1, 1 + EXACT_LANES), F.lit(1.0)).otherwise(
        F.least(F.greatest(estimate, F.lit(0.0)), F.lit(1.0))
    )


def next_starts(starts: DataFrame, span: int) -> DataFrame:
    """For each range of ids, the first id of the next range that has any.

    ``starts`` has ``range`` and ``first``, and ranges span at most ``span``
    numbers.  Ranges are ordered in groups of bounded size, and the groups in turn.
    """
    if span < 1 << 2 * RANGE_BITS:
        return starts.withColumn("next", F.lead("first").over(Window.orderBy("range")))
    grouped = starts.withColumn("group", F.shiftright("range", RANGE_BITS))
    within = grouped.withColumn("next", F.lead("first").over(Window.partitionBy("group").orderBy("range")))
    groups = starts.groupBy(F.shiftright("range", RANGE_BITS).alias("range")).agg(F.min("first").alias("first"))
    after = next_starts(groups, span >> RANGE_BITS).select(F.col("range").alias("group"), F.col("next").alias("later"))
    return within.join(after, "group").select("range", "first", F.coalesce("next", "later").alias("next"))


def with_next(docs: DataFrame) -> DataFrame:
    """Each text with its fingerprint, and those of the document with the next id (after the last: the first).

    Documents are ordered by id, then text; null ids come last.  Rows are
    sorted within ranges of ids; only the last of a range looks further.
    """
    ends = docs.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    low, high = ends["low"] or 0, ends["high"] or 0
    place = F.coalesce(F.col("doc_id"), F.lit(high + 1).cast("long"))
    rows = docs.select("doc_id", text_of(docs).alias("text")).withColumn("place", place).withColumn("range", F.shiftright("place", RANGE_BITS))
    starts = next_starts(rows.groupBy("range").agg(F.min("place").alias("first")), (high + 1 - low >> RANGE_BITS) + 1)
    starts = starts.select("range", F.coalesce("next", F.lit(low if ends["low"] is not None else high + 1)).alias("next"))
    # The first text of each range, for the last document of the range before.
    heads = rows.groupBy("range").agg(F.min(F.struct("place", "text")).alias("first"))
    heads = heads.select(F.col("first.place").alias("next"), F.col("first.text").alias("head"))
    order = Window.partitionBy("range").orderBy("place", "text")
    return (
        with_fingerprint(rows, "text", "own")
        .withColumn("later", F.lead(F.struct("text", "own")).over(order))
        .withColumn("is_last", F.col("later").isNull())
        .join(starts.join(heads, "next").select(F.col("range").alias("of"), "head"), (F.col("range") == F.col("of")) & F.col("is_last"), "left")
        .select("doc_id", "text", "own", F.coalesce("later.text", "head").alias("next_text"), F.col("later.own").alias("next_own"))
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the same text with its second half overwritten from the next document.

    The last ``floor(n / 2)`` characters give way to the first as many (or all)
    of the next document's.  Returns ``doc_id``, ``n_chars``, the edited text's
    SHA-256, both fingerprints, and the likeness of the document's fingerprint
    to the edited text's and to the next document's.  A null text counts as
    empty, repeated rows follow each other, and a single document is its own next.
    """
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.left(F.col("text"), n - half), F.left(F.col("next_text"), half))
    rows = with_fingerprint(with_next(docs).withColumn("edited_text", edited), "edited_text", "edited")
    # Only the last document of a range has to hash the next text once more.
    unknown = F.when(F.col("next_own").isNull(), F.col("next_text")).otherwise("")
    rows = with_fingerprint(rows.withColumn("unknown", unknown), "unknown", "unknown_own")
    return rows.select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.coalesce("next_own", "unknown_own")).alias("near_next"),
    )
