"""Near duplicates by weighted Jaccard likeness of five-word windows (BagMinHash).

A text is the bag of its five-word windows, with their numbers as weights.
Each window runs a Poisson process for every discretised level of its weight;
each point of a process has a time and falls on one of the signature's
registers, and a register keeps its earliest point.  Two texts agree on a
register with a chance equal to their weighted Jaccard likeness.  Since only
early points can win, a process ends at its first late point, which for most
windows of a long text is the very first.

Equal texts are joined first, so a text with many copies is compared once.
Texts that agree on a whole band of registers meet in a bucket, the bags decide
exactly, and linked texts form groups.  In a few rounds each text is compared with
a few pivots of its buckets, which joins large groups of copies with little
work.  Where a bucket still holds texts of different groups, these texts are compared
with all that share one of their rarest windows.  Two texts that are alike
always share one, so a passage that many texts hold hides no link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored, text_of

WINDOW_WORDS = 5
LIKENESS = 0.8
BANDS, BAND_ROWS = 25, 5
REGISTERS = BANDS * BAND_ROWS
ROUNDS = 3  # how often each text is compared with pivots
BAND_PIVOTS, WINDOW_PIVOTS = 4, 16  # and with how many each time
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
POINTS = 64  # points of a process that are drawn at once, at most
SLOTS = 1 << 20  # counters that tell rare windows from frequent ones


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def windows(text: str, known: dict[str, int]) -> np.ndarray:
    """A hash for every five-word window (one shorter window if there are fewer words).

    ``known`` remembers the words' hashes from text to text.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    for word in [w for w in set(words) if w not in known]:
        known[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
    codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(WINDOW_WORDS, len(codes))
    total = np.zeros(len(codes) - size + 1, np.uint64)
    for i in range(size):
        total = (total + codes[i : len(codes) - size + 1 + i]) * GOLDEN
        total ^= total >> np.uint64(29)
    return mix(total)


def uniform(bits: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from the upper 53 bits."""
    return ((bits >> np.uint64(11)).astype(np.float64) + 1.0) * 2.0**-53


def signature(hashes: np.ndarray) -> np.ndarray:
    """Earliest point of each register over the processes of all windows and weight levels."""
    keys, counts = np.unique(hashes, return_counts=True)
    # Weight levels 0-1, 1-2, 2-4, 4-8, ...: a process per level, as fast as the level is wide.
    levels = [(keys, np.ones(len(keys)), np.zeros(len(keys)), counts)]
    low = 1
    while (reached := counts > low).any():
        some = keys[reached]
        levels.append((mix(some + np.uint64(low)), np.full(len(some), float(low)), np.full(len(some), float(low)), counts[reached]))
        low *= 2
    seeds, widths, floors, weights = (np.concatenate(x) for x in zip(*levels, strict=True))
    horizon = (np.log(REGISTERS) + 3.0) / counts.sum()
    while True:
        best = np.full(REGISTERS, np.inf)
        state, waited, rate, floor, weight = seeds, np.zeros(len(seeds)), widths * REGISTERS, floors, weights
        drawn = 1  # first only one point each: most are late already
        step = 0
        while len(state):
            numbers = np.arange(step + 1, step + drawn + 1, dtype=np.uint64) * GOLDEN
            bits = mix(state[:, None] + numbers)
            # Summed one after the other, so that a point's time is the same however many are drawn at once.
            waits = np.cumsum(np.column_stack([waited, -np.log(uniform(bits))]), axis=1)[:, 1:]
            times = waits / rate[:, None]
            early = times <= horizon
            # A point lies at some height within its level, and counts only below the window's weight.
            point = mix(bits[early] + np.uint64(1))
            height = uniform(mix(point)) * np.repeat(rate / REGISTERS, early.sum(axis=1)) + np.repeat(floor, early.sum(axis=1))
            inside = height <= np.repeat(weight, early.sum(axis=1))
            np.minimum.at(best, (point[inside] % np.uint64(REGISTERS)).astype(np.int64), times[early][inside])
            on = early[:, -1]
            state, waited, rate, floor, weight = state[on], waits[on, -1], rate[on], floor[on], weight[on]
            step, drawn = step + drawn, min(POINTS, 2 + int(REGISTERS * horizon))
        if np.isfinite(best).all():
            return best
        horizon *= 2


def band_keys(best: np.ndarray) -> np.ndarray:
    """One integer for each band of registers."""
    rows = best.view(np.uint64).reshape(BANDS, BAND_ROWS)
    total = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        total = mix(total * GOLDEN + rows[:, i])
    return total


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Band keys of each text; none for texts without words."""
    for batch in batches:
        known, keys = {}, []
        for text in batch["text"].to_pylist():
            found = windows(text, known)
            keys.append(band_keys(signature(found)).view(np.int64) if len(found) else [])
        yield pa.RecordBatch.from_pydict({"node": batch["node"], "keys": pa.array(keys, pa.list_(pa.int64()))})


def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's windows as sorted 32-bit numbers; a repeated window has a number for each time."""
    for batch in batches:
        known, out = {}, []
        for text in batch["text"].to_pylist():
            keys, counts = np.unique(windows(text, known), return_counts=True)
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            every = mix(np.repeat(keys, counts) + nth.astype(np.uint64) * GOLDEN)
            out.append(np.sort((every >> np.uint64(32)).astype(np.uint32)).tobytes())
        yield pa.RecordBatch.from_pydict({"node": batch["node"], "bag": pa.array(out, pa.binary())})


def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose bags overlap enough."""
    for batch in batches:
        keep = []
        for one, other in zip(batch["bag"].to_pylist(), batch["other_bag"].to_pylist(), strict=True):
            a, b = np.frombuffer(one, np.uint32), np.frombuffer(other, np.uint32)
            if min(len(a), len(b)) < LIKENESS * max(len(a), len(b)):
                keep.append(False)
                continue
            both = np.sort(np.concatenate([a, b]))
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(shared >= LIKENESS * (len(both) - shared))
        yield batch.filter(pa.array(keep, pa.bool_())).select(["node", "other"])


def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many windows fall on each counter."""
    total = np.zeros(SLOTS, np.int64)
    for batch in batches:
        found = np.frombuffer(b"".join(batch["bag"].to_pylist()), np.uint32)
        total += np.bincount(found % SLOTS, minlength=SLOTS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"slot": used, "n": total[used]})


def rarest_windows(counts: np.ndarray):
    """A function that lists as many of each text's rarest windows as two texts that are alike need to share one.

    All texts order windows alike.  The shorter text of a pair needs fewer of
    them, which are marked as ``early``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes, places, early = [], [], [], []
            for bag in batch["bag"].to_pylist():
                every = np.frombuffer(bag, np.uint32)
                size = len(every)
                needed = size - math.ceil(LIKENESS * size - 1e-6) + 1
                needed_if_shorter = size - math.ceil(2 * LIKENESS / (1 + LIKENESS) * size - 1e-6) + 1
                found.append(every[np.argsort(counts[every % SLOTS], kind="stable")[:needed]])
                sizes.append(np.full(needed, size))
                places.append(np.arange(needed))
                early.append(np.arange(needed) < needed_if_shorter)
            if found:
                times = [len(x) for x in found]
                rows = np.repeat(np.arange(len(found)), times)
                yield pa.RecordBatch.from_pydict({
                    "node": batch["node"].take(pa.array(rows)), "group": batch["group"].take(pa.array(rows)),
                    "window": np.concatenate(found).astype(np.int64), "size": np.concatenate(sizes),
                    "place": np.concatenate(places), "early": np.concatenate(early),
                })

    return run


def verified(pairs: DataFrame, bag: DataFrame) -> DataFrame:
    """The pairs (``node``, ``other``) whose texts are alike by their bags."""
    links = (
        pairs.join(bag.select("node", "bag"), "node")
        .join(bag.select(F.col("node").alias("other"), F.col("bag").alias("other_bag")), "other")
        .mapInArrow(alike, "node long, other long")
    )
    return links.distinct()  # ids that repeat can bring a text twice


def in_order(pairs: DataFrame) -> DataFrame:
    """Each pair once, with the smaller node first."""
    return pairs.select(F.least("node", "other").alias("node"), F.greatest("node", "other").alias("other")).distinct()


def shared_windows(bag: DataFrame) -> DataFrame:
    """The rarest windows of each text (``node``, ``group``, ``bag``)."""
    counted = bag.mapInArrow(count_windows, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    return bag.mapInArrow(rarest_windows(counts), "node long, group long, window long, size long, place long, early boolean")


def with_groups(rows: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Adds each node's group so far, the node itself where it has none."""
    rows = rows.drop("group")
    if groups is None:
        return rows.withColumn("group", F.col("node"))
    return rows.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))


def few_pivots_each(rows: DataFrame, number: int, pivots: int, tried: DataFrame | None) -> DataFrame:
    """A few new pairs for each text, with the pivots of the smallest places that it shares with other groups.

    Texts that are much alike share small places, others only those of common passages.
    Each round (``number``) draws other pivots.
    """
    pivot = F.min(F.struct(F.xxhash64("node", "place_key", F.lit(number)).alias("order"), "node", "group")).alias("pivot")
    places = rows.groupBy("place_key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n"), pivot)
    met = rows.join(places.where("low < high").select("place_key", "n", "pivot"), "place_key").where(F.col("group") != F.col("pivot.group"))
    met = met.select(F.col("node").alias("text"), "n", "pivot.order", F.least("node", "pivot.node").alias("node"), F.greatest("node", "pivot.node").alias("other"))
    if tried is not None:
        met = met.join(tried, ["node", "other"], "left_anti")
    # A text has few places: one for each band, or for each of its rarest windows.
    ranked = met.groupBy("text", "node", "other").agg(F.min(F.struct("n", "order")).alias("rank"))
    best = ranked.groupBy("text").agg(F.slice(F.array_sort(F.collect_list(F.struct("rank", "node", "other"))), 1, pivots).alias("best"))
    return best.select(F.inline("best")).select("node", "other").distinct()


def link_in_rounds(
    rows: DataFrame, bag: DataFrame, pivots: int, links: DataFrame | None = None, groups: DataFrame | None = None
) -> tuple[DataFrame | None, DataFrame | None]:
    """Compare each text with a few pivots at a time, and join groups before the next round.

    ``rows`` holds the places where texts can meet (``node``, ``place_key``).  A large
    group of copies is joined after a few rounds, and takes no part in the next.
    """
    tried = None
    for number in range(ROUNDS):
        pairs = stored(few_pivots_each(with_groups(rows, groups), number, pivots, tried))
        tried = pairs if tried is None else tried.union(pairs)
        more = stored(verified(pairs, bag))
        if not more.isEmpty():
            links = more if links is None else links.union(more)
            groups = groups_of(links)
    return links, groups


def pairs_across(rows: DataFrame) -> DataFrame:
    """All pairs of texts in different groups that can be alike by their rarest windows."""
    # Of two groups that share a window, one isn't its largest: only texts outside the largest look for others.
    shares = rows.groupBy("window", "group").agg(F.count("*").alias("n"))
    mixed = shares.groupBy("window").agg(F.count("*").alias("groups"), F.max_by("group", F.struct("n", "group")).alias("largest"))
    rows = stored(rows.join(mixed.where("groups > 1").select("window", "largest"), "window"))
    one, other = rows.where("group != largest").alias("a"), rows.alias("b")
    col = F.col
    can_be_alike = (
        (col("a.window") == col("b.window"))
        & (col("a.group") != col("b.group"))
        & (((col("a.size") <= col("b.size")) & col("a.early")) | ((col("b.size") <= col("a.size")) & col("b.early")))
        & (F.least("a.size", "b.size") >= LIKENESS * F.greatest("a.size", "b.size") - 1e-6)
        # From the first window that they share on, enough must be left in both.
        & (F.least(col("a.size") - col("a.place"), col("b.size") - col("b.place")) >= LIKENESS / (1 + LIKENESS) * (col("a.size") + col("b.size")) - 1e-6)
    )
    return in_order(one.join(other, can_be_alike).select(col("a.node").alias("node"), col("b.node").alias("other")))


def linked_groups(texts: DataFrame) -> DataFrame:
    """The group (its smallest node) of every text (``doc_id``, ``node``, ``text``) that is like another."""
    sketches = stored(texts.select("node", "text").mapInArrow(sketch, "node long, keys array<long>"))
    rows = sketches.groupBy("node").agg(F.first("keys").alias("keys")).select("node", F.explode("keys").alias("place_key"))
    shared = rows.groupBy("place_key").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(rows.join(shared, "place_key", "left_semi"))
    # Each text is needed once, so only the row with its smallest id is read for its bag.
    wanted = met.select("node").distinct()
    first = texts.groupBy("node").agg(F.min("doc_id").alias("first_id")).join(wanted, "node").withColumnRenamed("node", "its_node")
    same = (F.col("node") == F.col("its_node")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    bag = stored(texts.join(first, same, "left_semi").select("node", "text").mapInArrow(bags, "node long, bag binary"))
    links, groups = link_in_rounds(met, bag, BAND_PIVOTS)
    # Texts whose buckets still hold other groups.
    others = stored(with_groups(met, groups))
    mixed = others.groupBy("place_key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    left = stored(others.join(mixed, "place_key", "left_semi").select("node", "group").distinct())
    if not left.isEmpty():
        rare = stored(shared_windows(bag.join(left, "node")))
        links, groups = link_in_rounds(rare.select("node", F.col("window").alias("place_key")), bag, WINDOW_PIVOTS, links, groups)
        more = stored(verified(pairs_across(with_groups(rare, groups)), bag))
        if not more.isEmpty():
            groups = groups_of(more if links is None else links.union(more))
    return groups if groups is not None else groups_of(bag.select("node", F.col("node").alias("other")).where("false"))


def groups_of(links: DataFrame) -> DataFrame:
    """The group (its smallest node) of every node that has a link.

    Every node takes the smallest of itself and its neighbours, and links move
    to the nodes taken, until no link joins two different nodes.
    """
    links, groups = stored(links), None
    while not links.isEmpty():
        both = links.union(links.select("other", "node"))
        taken = stored(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("taken")))
        if groups is None:
            groups = taken.withColumnRenamed("taken", "group")
        else:
            step = taken.withColumnRenamed("node", "group")
            groups = groups.join(step, "group", "left").select("node", F.coalesce("taken", "group").alias("group"))
        groups = stored(groups)
        other = taken.select(F.col("node").alias("other"), F.col("taken").alias("other_taken"))
        links = links.join(taken, "node").join(other, "other").where("taken != other_taken")
        links = stored(links.select(F.col("taken").alias("node"), F.col("other_taken").alias("other")).distinct())
    return groups if groups is not None else links.select("node", F.col("other").alias("group"))


def text_key(docs: DataFrame):
    """A number that stands for a text; a null text counts as empty."""
    return F.xxhash64(text_of(docs))


def find_groups(docs: DataFrame) -> DataFrame:
    """The group of near duplicates of every row: ``doc_id``, ``node``, ``group`` and ``group_id``.

    ``node`` is the same for equal texts, ``group`` for near duplicates, and
    ``group_id`` is the smallest id in the group (null only if all are null).
    Texts without words are alike only if equal.  Repeated rows each get a row.
    """
    texts = docs.select("doc_id", text_key(docs).alias("node"), text_of(docs).alias("text"))
    rows = stored(texts.select("doc_id", "node"))
    groups = linked_groups(texts)
    named = rows.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    ids = named.groupBy("group").agg(F.min("doc_id").alias("group_id"))
    return named.join(ids, "group").select("doc_id", "node", "group", "group_id")


def keep_one(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id, with its own columns."""
    groups = find_groups(docs)
    chosen = groups.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("first"))
    chosen = chosen.select("first.doc_id", F.col("first.node").alias("node")).alias("chosen")
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id"), text_key(docs).alias("node")).alias("docs")
    same = (F.col("docs.node") == F.col("chosen.node")) & F.col("docs.doc_id").eqNullSafe(F.col("chosen.doc_id"))
    # Equal rows with the same id are one document.
    return keyed.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "node"]).select("row.*")
