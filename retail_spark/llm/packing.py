"""Padded batches with the least padding: length buckets by dynamic programming.

Texts are cut into pieces of at most ``longest`` words.  Each piece is padded
to the upper bound of its length bucket, and the bounds are chosen to minimise
padding over the whole corpus.  The histogram that decides this has one entry
per length, so its size is bounded by ``longest``.  Within a bucket, pieces
fill batches of a fixed budget of padded words.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import bucket_count, stored, text_of, word_count

LONGEST = 2048
BUCKETS = 16
BATCH_WORDS = 65_536
#: Pieces of a bucket that one task puts in order.
SHARD_ROWS = 2_000


def best_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length ranges with the least total padding.

    ``lengths`` are distinct and rising.  Exact: the best split of the first j
    lengths into k ranges extends a best split of fewer lengths into k - 1.
    """
    n = len(lengths)
    if not n:
        return []
    below = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    # Words with padding if lengths i..j-1 share the bound lengths[j-1]; real words are the same for all splits.
    cost = np.full(n + 1, np.inf)
    cost[0], choices = 0.0, []
    for _ in range(min(buckets, n)):
        new, choice = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        for j in range(1, n + 1):
            total = cost[:j] + (below[j] - below[:j]) * lengths[j - 1]
            choice[j] = int(np.argmin(total))
            new[j] = total[choice[j]]
        new[0] = 0.0  # fewer ranges than allowed
        cost = new
        choices.append(choice)
    bounds, j = [], n
    for choice in reversed(choices):
        if j:
            bounds.append(int(lengths[j - 1]))
            j = int(choice[j])
    return sorted(bounds)


def pack(docs: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS, batch_words: int = BATCH_WORDS) -> DataFrame:
    """Assign every piece of every text to a padded batch.

    Returns ``doc_id``, ``piece`` (from 0), ``first_word``, ``n_words``,
    ``padded_to``, ``batch`` (numbered within its bucket) and ``place`` in the
    batch.  A batch holds as many pieces as its budget allows, at least one;
    only a bucket's last batch may be short.  Null and empty texts are one
    piece without words, repeated rows are packed each, and an empty table gives no batch.
    """
    pieces = F.greatest(F.ceil(F.col("size") / longest), F.lit(1))
    rows = stored(
        docs.select("doc_id", word_count(text_of(docs)).alias("size"))
        .select("doc_id", "size", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)).alias("piece"))
        .select("doc_id", "piece", (F.col("piece") * longest).alias("first_word"), F.least(F.col("size") - F.col("piece") * longest, F.lit(longest)).alias("n_words"))
    )
    histogram = sorted((r["n_words"], r["count"]) for r in rows.groupBy("n_words").count().collect())
    bounds = best_bounds(np.array([n for n, _ in histogram]), np.array([c for _, c in histogram]), buckets)
    if not bounds:
        bounds = [longest]
    padded = F.element_at(F.filter(F.array(*map(F.lit, bounds)), lambda b: b >= F.col("n_words")), 1)
    shards = bucket_count(sum(c for _, c in histogram), SHARD_ROWS)
    dealt = rows.withColumn("padded_to", padded).withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    # Shards are numbered one after the other, so that batches run on from one to the next.
    before = Window.partitionBy("padded_to").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("padded_to", "shard").agg(F.count("*").alias("n"))
    starts = starts.select("padded_to", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("padded_to", "shard").orderBy("doc_id", "piece", "n_words")
    number = F.col("start") + F.row_number().over(within) - 1
    each = F.greatest(F.floor(F.lit(batch_words) / F.greatest(F.col("padded_to"), F.lit(1))), F.lit(1))
    return (
        dealt.join(starts, ["padded_to", "shard"])
        .withColumn("number", number)
        .select(
            "doc_id", "piece", "first_word", "n_words", "padded_to",
            F.floor(F.col("number") / each).alias("batch"), (F.col("number") % each).cast("int").alias("place"),
        )
    )
