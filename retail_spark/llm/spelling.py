"""Groups spelling variants: each rare word with the frequent word one edit away.

Words are compared in blocks, by how often they hold each letter.  One edit changes
these counts little: the squared distance of two words' counts is 1 for an inserted
or deleted letter and 2 for a replaced one.  The squared distances of two whole blocks
come from one matrix product (the Gram matrix), |a|^2 + |b|^2 - 2ab, and only pairs at a
distance of 1 or 2 are then compared letter by letter.

A block holds words of one length that also agree on how many of their letters come
from each of a few sets.  An edit moves one letter between two sets at most, so a block
is only compared with itself and few neighbours of the same or the next length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored, text_of

SHORTEST, FEWEST, TIMES = 6, 5, 5
BLOCK_WORDS = 2000
UPPER = "".join(map(chr, range(65, 91)))
#: Sets of letters that split words of equal length into blocks; all other letters are a further set.
LETTER_SETS = ("eodmk", "tnhuy", "airlc")
FIRST, LAST = ord("a"), 0xFF


def runs(text: Column) -> Column:
    """Maximal runs of Latin letters that are long enough to count, with A-Z in lower case."""
    found = F.regexp_extract_all(text, F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{SHORTEST},}}"), F.lit(0))
    return F.transform(found, lambda w: F.translate(w, UPPER, UPPER.lower()))


def count_words(words: DataFrame) -> DataFrame:
    """How often each word occurs: ``word``, ``n``; only words that are long and frequent enough."""
    long_enough = words.where(F.char_length("word") >= SHORTEST)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= FEWEST)


def words_of(docs: DataFrame) -> DataFrame:
    """One row for each long enough run of letters in the texts: ``doc_id``, ``word``."""
    return docs.select("doc_id", F.explode(runs(text_of(docs))).alias("word"))


def neighbours(length: Column, inside: list[Column]) -> Column:
    """The blocks whose words can be one edit from this block's, each pair of blocks from one side only."""
    moves = {tuple([0] * (len(inside) + 1))}
    sets = len(inside) + 1  # with that of all other letters
    for one in range(sets):
        moves.add((1, *[int(i == one) for i in range(sets - 1)]))
        for other in range(one):
            moves.add((0, *[int(i == one) - int(i == other) for i in range(sets - 1)]))
    return F.array(*[
        F.struct((length + grow).alias("length"), F.array(*[c + d for c, d in zip(inside, change, strict=True)]).alias("inside"))
        for grow, *change in sorted(moves)
    ])


def letter_counts(words: list[str]) -> np.ndarray:
    """A row for each word with the number of each of its letters."""
    codes = np.frombuffer("".join(words).encode("utf-16-le"), "<u2").astype(np.int64) - FIRST
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    width = LAST - FIRST + 1
    counts = np.bincount(row * width + codes, minlength=len(words) * width).reshape(len(words), width)
    # Single precision is exact up to 2 ** 24.
    return counts.astype(np.float32 if max(map(len, words)) < 2000 else np.float64)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of words that are one edit apart, from pairs of blocks."""
    for batch in batches:
        for one, other, same in zip(batch["words"], batch["other_words"], batch["same"].to_pylist(), strict=True):
            a, b = one.as_py(), other.as_py()
            x, y = letter_counts(a), letter_counts(b)
            distance = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)
            left, right = np.nonzero((distance >= 1) & (distance <= 2))
            pairs = [(a[i], b[j]) for i, j in zip(left.tolist(), right.tolist(), strict=True) if not same or i < j]
            pairs = [p for p in pairs if one_edit_apart(*p)]
            yield pa.RecordBatch.from_pydict({
                "word": pa.array([p[0] for p in pairs], pa.string()), "near": pa.array([p[1] for p in pairs], pa.string()),
            })


def near_pairs(words: DataFrame) -> DataFrame:
    """Every pair of different words that are one edit apart, in both directions: ``word``, ``near``."""
    length = F.char_length("word")
    inside = F.array(*[length - F.char_length(F.translate("word", letters, "")) for letters in LETTER_SETS])
    keyed = words.select("word", length.alias("length"), inside.alias("inside"))
    # A block with many words is cut into pieces of about the same size.
    sizes = keyed.groupBy("length", "inside").agg(F.ceil(F.count("*") / BLOCK_WORDS).alias("pieces"))
    piece = F.pmod(F.xxhash64("word"), "pieces").alias("piece")
    blocks = stored(
        keyed.join(sizes, ["length", "inside"]).groupBy("length", "inside", piece).agg(F.collect_list("word").alias("words"))
    )
    own = [F.col("inside")[i] for i in range(len(LETTER_SETS))]
    here = F.struct("length", "inside")
    one = blocks.select(here.alias("own"), "piece", "words", F.explode(neighbours(F.col("length"), own)).alias("block"))
    other = blocks.select(here.alias("block"), F.col("piece").alias("other_piece"), F.col("words").alias("other_words"))
    pairs = one.join(other, "block").where((F.col("own") != F.col("block")) | (F.col("piece") <= F.col("other_piece")))
    same = (F.col("own") == F.col("block")) & (F.col("piece") == F.col("other_piece"))
    found = stored(pairs.select("words", "other_words", same.alias("same")).mapInArrow(near_words, "word string, near string"))
    return found.union(found.select("near", "word"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Adds ``root``: the last word reached from ``word`` by following ``form``.

    Every step multiplies the frequency by ``TIMES`` at least, so chains are short
    and none returns to its start.  Each pass doubles the steps taken.
    """
    linked = stored(forms.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = linked.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(linked.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        linked = step.select("word", "root")
        if step.where("next is not null").isEmpty():
            break
    return forms.join(linked, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_variants(words: DataFrame) -> DataFrame:
    """Groups counted words (``word``, ``n``): adds ``form``, ``root``, ``n_near`` and ``form_n``.

    Two words are near if one edit turns one into the other.  ``form`` is the most
    frequent near word (of equals the first in code-point order) if it occurs at
    least five times as often, else null; ``root`` is the last form of the chain.
    Words hold letters up to U+00FF in lower case, each word once.  No words give no rows.
    """
    words = stored(words)
    pairs = near_pairs(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n"))
    enough = F.col("near_n") >= TIMES * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("near")).alias("form"), F.when(enough, F.col("near_n")).alias("form_n"),
    )
    return with_roots(stored(forms)).select("word", "form", "root", "n", "n_near", "form_n")


def group_spellings(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of all texts, as :func:`group_variants` returns them.

    Words are maximal runs of Latin letters, at least six letters long and found at
    least five times.  Null texts hold none; repeated rows count each time.
    """
    return group_variants(count_words(words_of(docs)))
