"""Language-model scores: how probable a context-tree model of the corpus finds each text.

Texts are dealt into blocks of about equal size.  A block asks for each
distinct byte gram and word that it holds, with its counts in the training
texts.  The requests are dealt by content to parts, where the counts of all
blocks meet, and each part answers every request in its own order.  So neither
the model nor the vocabulary has to fit into one task, and a gram or word
crosses the network once per block, however often the block repeats it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import context_tree as tree
from .tables import stored, text_of

#: Bytes of context of the longest context.
DEPTH = 5
#: Context depth whose subtrees are kept whole in one part; shorter contexts are mixed from their sums.
FLOOR = 2
#: Bytes of text in a block, and in one vectorised step within it.
BLOCK_BYTES = 32_000_000
STEP_BYTES = 2_000_000
END = np.uint64(1)  # the key of the end-of-text token
WORD_FLAG = np.uint64(1 << 63)

SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double, bits_per_byte double"
)
REQUESTS = "block int, part int, is_word boolean, keys binary, counts binary"
ANSWERS = "block int, part int, is_word boolean, keys binary, answers binary"


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_CODES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
RADIX = 0x9E3779B97F4A7C17  # odd, so it has an inverse modulo 2**64


def tidy(text: str | None) -> bytes:
    """Words in lower-case ASCII letters with single blanks between, closed by a line feed."""
    return b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split()) + b"\n"


def byte_grams(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The gram of every byte; each text begins as if after line feeds, whatever text lies before it."""
    grams = data.astype(np.uint64)
    for back in range(1, DEPTH + 1):
        context = np.full(len(data), 10, np.uint64)
        context[back:] = data[: max(0, len(data) - back)]
        for offset in range(back):
            context[(starts + offset)[starts + offset < len(data)]] = 10
        grams |= context << np.uint64(8 * (DEPTH + 1 - back))
    return grams


def word_keys(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 63-bit hash for every word, and the position of the byte after it."""
    powers = np.full(len(data), RADIX, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    inverse = np.full(len(data), pow(RADIX, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    inverse = np.cumprod(inverse, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * powers, dtype=np.uint64)])
    ends = np.flatnonzero((data == 32) | (data == 10))
    starts = np.concatenate([[0], ends[:-1] + 1])
    ends, starts = ends[ends > starts], starts[ends > starts]
    keys = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return keys | WORD_FLAG, ends


def steps(texts: list[str | None], held_out: list[bool]) -> Iterator[tuple[bool, list[int], np.ndarray, np.ndarray]]:
    """Group texts into vectorised steps: held out or not, the texts' rows, bytes and first positions."""
    for wanted in (False, True):
        rows, pieces, size = [], [], 0
        for row in range(len(texts) + 1):
            if row < len(texts) and held_out[row] == wanted:
                rows.append(row)
                pieces.append(tidy(texts[row]))
                size += len(pieces[-1])
            if rows and (size >= STEP_BYTES or row == len(texts)):
                starts = np.cumsum([0, *map(len, pieces[:-1])])
                yield wanted, rows, np.frombuffer(b"".join(pieces), np.uint8), starts
                rows, pieces, size = [], [], 0


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    if not keys:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    every, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(every, kind="stable")
    every, count = every[order], count[order]
    first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])[: len(every)])
    return every[first], np.add.reduceat(count, first) if len(first) else count


def ask(table: pa.Table, parts: int) -> pa.Table:
    """The requests of one block: its distinct grams and words with their training counts."""
    grams, words = ([], []), ([], [])
    for held, rows, data, starts in steps(table["text"].to_pylist(), table["held_out"].to_pylist()):
        ends = np.full(len(rows), END | WORD_FLAG)
        for into, keys in ((grams, byte_grams(data, starts)), (words, np.concatenate([word_keys(data)[0], ends]))):
            distinct, count = np.unique(keys, return_counts=True)
            into[0].append(distinct)
            into[1].append(count * (not held))
    block, out = table["block"][0].as_py(), []
    for is_word, (keys, counts) in ((False, summed(*grams)), (True, summed(*words))):
        subtree = keys if is_word else keys >> np.uint64(8 * (DEPTH + 1 - FLOOR))
        part = (mix(subtree + np.uint64(7)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")  # keys stay sorted within a part
        edges = np.searchsorted(part[order], np.arange(parts + 1))
        for p in np.flatnonzero(np.diff(edges)):
            mine = order[edges[p] : edges[p + 1]]
            out.append((block, int(p), is_word, packed(keys[mine]), counts[mine].astype(np.int64).tobytes()))
    return as_table(out, ("block", "part", "is_word", "keys", "counts"))


def packed(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, which compress well."""
    return np.diff(keys, prepend=np.uint64(0)).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint64), dtype=np.uint64)


def as_table(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    kinds = {"block": pa.int32(), "part": pa.int32(), "is_word": pa.bool_(), "train": pa.int64(), "distinct": pa.int64()}
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.table({n: pa.array(c, kinds.get(n, pa.binary())) for n, c in zip(names, columns, strict=True)})


def totals(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Counts of all blocks, summed by key."""
    return summed(
        [unpacked(x) for x in table["keys"].to_pylist()],
        [np.frombuffer(x, np.int64) for x in table["counts"].to_pylist()],
    )


def summarise(table: pa.Table) -> pa.Table:
    """What shorter contexts need to know of a part's subtrees, or the size of its vocabulary."""
    is_word, (keys, counts) = table["is_word"][0].as_py(), totals(table)
    names = ("is_word", "train", "distinct", "nodes")
    if is_word:
        return as_table([(True, int(counts.sum()), int((counts > 0).sum()), b"")], names)
    out = []
    for bit in range(tree.BITS):
        nodes = tree.climb(tree.deepest_nodes(keys, counts, bit)[0], bit, DEPTH - FLOOR)[0]
        rows = np.stack([nodes.key.astype(np.float64), nodes.zeros, nodes.ones, nodes.log_weighted])
        out.append((False, bit, 0, rows.tobytes()))
    return as_table(out, names)


def top_levels(rows: list) -> list[tuple[np.ndarray, ...]]:
    """For each bit, how every subtree's prediction is mixed with those of the shortest contexts."""
    found = []
    for bit in range(tree.BITS):
        nodes = [np.frombuffer(r.nodes, np.float64).reshape(4, -1) for r in rows if not r.is_word and r.train == bit]
        every = np.concatenate(nodes, axis=1) if nodes else np.empty((4, 0))
        every = every[:, np.argsort(every[0])]
        floor = tree.Nodes(every[0].astype(np.uint64), *every[1:])
        found.append((floor.key, *tree.climb(floor, bit, FLOOR)[2:]))
    return found


def gram_scores(grams: np.ndarray, counts: np.ndarray, top: list[tuple[np.ndarray, ...]]) -> np.ndarray:
    """Log10 probability of each gram's last byte, over contexts of every depth."""
    result = np.zeros(len(grams))
    for bit in range(tree.BITS):
        nodes, node_of = tree.deepest_nodes(grams, counts, bit)
        floor, ancestor, base, gain, unseen = tree.climb(nodes, bit, DEPTH - FLOOR)
        one = tree.mixed(nodes, base, gain, unseen)
        keys, base, gain, unseen = top[bit]
        at = np.searchsorted(keys, floor.key)[ancestor]
        seen = (floor.zeros + floor.ones > 0)[ancestor]
        one = np.where(seen, base[at] + gain[at] * one, unseen[at])[node_of]
        is_one = ((grams >> np.uint64(tree.BITS - 1 - bit)) & np.uint64(1)).astype(bool)
        result += np.log10(np.where(is_one, one, 1 - one))
    return result


def answer(table: pa.Table, top: list[tuple[np.ndarray, ...]]) -> pa.Table:
    """Answer each block's requests to this part: training counts of words, scores of grams."""
    is_word, (keys, counts) = table["is_word"][0].as_py(), totals(table)
    value = counts.astype(np.float64) if is_word else gram_scores(keys, counts, top).astype(np.float32)
    out = []
    for block, part, asked in zip(*(table[c].to_pylist() for c in ("block", "part", "keys")), strict=True):
        out.append((block, part, is_word, asked, value[np.searchsorted(keys, unpacked(asked))].tobytes()))
    return as_table(out, ("block", "part", "is_word", "keys", "answers"))


class Lookup:
    """Vectorised hash lookup of values by 64-bit key; every key that is looked up must be present."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values, self.levels = keys, values, []
        left = np.arange(len(keys), dtype=np.int32)
        while len(left):
            bits = max(4, int(np.ceil(np.log2(len(left)))) + 1)
            odd = mix(np.array([len(self.levels) + 1], np.uint64))[0] | np.uint64(1)
            slots = (keys[left] * odd) >> np.uint64(64 - bits)
            taken = np.zeros(1 << bits, np.int32)
            taken[slots] = left
            self.levels.append((odd, np.uint64(64 - bits), taken))
            left = left[taken[slots] != left]

    def __call__(self, wanted: np.ndarray) -> np.ndarray:
        at, open_ = np.zeros(len(wanted), np.int32), None
        for odd, shift, taken in self.levels:
            asked = wanted if open_ is None else wanted[open_]
            found = taken[(asked * odd) >> shift]
            missed = np.flatnonzero(self.keys[found] != asked)
            if open_ is None:
                at, open_ = found, missed
            else:
                at[open_] = found
                open_ = open_[missed]
            if not len(open_):
                return self.values[at]
        if len(open_):
            raise KeyError("a gram or word of the block was not answered")
        return self.values[at]


def score(texts: pa.Table, answers: pa.Table, train: int, distinct: int) -> pa.Table:
    """Score the texts of one block with the answers to its requests."""
    lookups = {}
    for is_word, kind in ((False, np.float32), (True, np.float64)):
        mine = [(unpacked(k), np.frombuffer(v, kind)) for w, k, v in zip(*(answers[c].to_pylist() for c in ("is_word", "keys", "answers")), strict=True) if w == is_word]
        if mine:
            lookups[is_word] = Lookup(*(np.concatenate(x) for x in zip(*mine, strict=True)))
    n = len(texts)
    tokens, known, size = (np.zeros(n, np.int64) for _ in range(3))
    base, total = np.zeros(n), np.zeros(n)
    for _, rows, data, starts in steps(texts["text"].to_pylist(), texts["held_out"].to_pylist()):
        total[rows] = np.add.reduceat(lookups[False](byte_grams(data, starts)).astype(np.float64), starts)
        size[rows] = np.diff(np.append(starts, len(data)))
        keys, ends = word_keys(data)
        owner = np.concatenate([np.searchsorted(starts, ends, side="right") - 1, np.arange(len(rows))])
        count = lookups[True](np.concatenate([keys, np.full(len(rows), END | WORD_FLAG)]))
        tokens[rows] = np.bincount(owner, minlength=len(rows))
        known[rows] = np.bincount(owner, count > 0, len(rows))
        base[rows] = np.bincount(owner, np.log10((count + 1) / (train + distinct + 1)), len(rows))
    return pa.table({
        "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": tokens, "n_known": known,
        "train_tokens": np.full(n, train), "base_score": base, "score": total,
        "bits_per_byte": -total / np.log10(2) / size,
    })


def score_texts(docs: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every text by context-tree weighting, learning from the rows that are not held out.

    Texts are read as words in lower-case ASCII letters, one separator after
    each word and an end mark.  ``score`` is the log10 probability of those
    bytes and ``bits_per_byte`` the same as a code length; ``base_score`` is a
    word-count model's log10 probability, for comparison.  A null text counts
    as empty (the end mark alone), a null ``held_out`` as false, repeated rows
    each get their row, and an empty table gives an empty result.  Columns
    other than ``doc_id`` and ``text`` play no part.
    """
    chosen = docs.select(
        F.col("doc_id").cast("long"), text_of(docs).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    volume = chosen.agg(F.sum(F.octet_length("text") + F.lit(1)).alias("n")).first()["n"] or 0
    blocks = max(1, -(-volume // block_bytes))
    dealt = chosen.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).cast("int"))

    def requests_of(table: pa.Table) -> pa.Table:
        return ask(table, blocks)

    requests = stored(dealt.groupBy("block").applyInArrow(requests_of, REQUESTS))
    by_part = requests.groupBy("is_word", "part")
    rows = by_part.applyInArrow(summarise, "is_word boolean, train long, distinct long, nodes binary").collect()
    train, distinct = (sum(getattr(r, c) for r in rows if r.is_word) for c in ("train", "distinct"))
    top = top_levels(rows)

    def answers_of(table: pa.Table) -> pa.Table:
        return answer(table, top)

    def scores_of(texts: pa.Table, answers: pa.Table) -> pa.Table:
        return score(texts, answers, train, distinct)

    answers = by_part.applyInArrow(answers_of, ANSWERS)
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(scores_of, SCORES)
