"""Exact top-k search by BM25 over stored inverted indexes with block-max pruning.

Every text is turned once into numbers: its distinct words and how often each
occurs.  Each task gathers a bounded number of such pairs into an inverted index
and stores it.  Queries are dealt into groups; a task takes one group and reads
all indexes past it, keeping each query's best hits so far.  So neither texts nor
queries are copied, and a query has no more hits than it asks for, however many
indexes there are.  Scores use word frequencies of the whole corpus.  For every
word an index knows its largest contribution in each block of documents.  The sum
of these bounds a block's best score, as in block-max WAND: blocks are scored from
the most promising on, and those that can't reach the k-th best score so far, in
this index or an earlier one, are skipped.  No hit is lost.
"""

from __future__ import annotations

import io
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import bucket_count, stored, text_of

TOP = 10
#: Distinct words, summed over its documents, that one stored index holds.
SHARD_POSTINGS = 1_000_000
#: Queries that one task answers at most, on average.
GROUP_QUERIES = 1000
BLOCK_DOCS = 64
FIRST_BLOCKS = 8
#: Distinct words that a task passes on at once.
SLICE = 250_000
SATURATION, LENGTH_SHARE = 1.2, 0.75
TERM = re.compile(r"\w+")
BAG = "id long, length long, main long, terms array<long>, times array<int>"
INDEX = "docs long, words long, terms array<long>, having array<int>, postings binary"
#: An index is one large value, so files are cut by size and not by a usual number of rows.
INDEX_FILES = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1}
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def terms_of(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").lower()))


@lru_cache(maxsize=200_000)
def code(term: str) -> int:
    """A signed 64-bit number for a word."""
    value = xxhash.xxh3_64_intdigest(term.encode("utf-8", "surrogatepass"))
    return value - (1 << 64) if value >> 63 else value


def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's number of words, most frequent word, distinct words, and how often they occur."""
    for batch in batches:
        rows, held = [], 0
        for doc, text in zip(batch["id"], batch["text"], strict=True):
            found = terms_of(text.as_py())
            terms = np.fromiter(map(code, found), np.int64, len(found))
            times = np.fromiter(found.values(), np.int32, len(found))
            rows.append((doc.as_py(), found.total(), int(terms[times.argmax()]) if len(terms) else 0, terms, times))
            held += len(terms)
            if held > SLICE:
                yield bagged(rows)
                rows, held = [], 0
        if rows:
            yield bagged(rows)


def bagged(rows: list[tuple]) -> pa.RecordBatch:
    ids, lengths, mains, terms, times = zip(*rows, strict=True)
    ends = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(c))) for c in (terms, times)]
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in (ids, lengths, mains)), *lists], ["id", "length", "main", "terms", "times"])


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())


def inverted(parts: list[pa.RecordBatch]) -> dict[str, np.ndarray]:
    """Documents sorted into blocks, and the places and counts of each of their words.

    Empties ``parts``, the documents' words, once it has read them.
    """
    column = lambda name: np.concatenate([p[name].to_numpy(zero_copy_only=False) for p in parts] or [np.empty(0, np.int64)])
    values = lambda name: np.concatenate([p[name].flatten().to_numpy() for p in parts] or [np.empty(0, np.int64)])
    sizes = np.concatenate([p["terms"].value_lengths().to_numpy() for p in parts] or [np.empty(0, np.int64)])
    # Texts with the same most frequent word share blocks, which makes the blocks' bounds tighter.
    order = np.lexsort((column("id"), sizes, column("main")))
    ids, lengths = column("id")[order], column("length")[order]
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    term, times, doc = values("terms"), values("times"), np.repeat(place, sizes)
    parts.clear()
    by_term = np.lexsort((doc, term))
    terms, having = np.unique(term, return_counts=True)
    small = lambda a: a.astype(np.min_scalar_type(a.max(initial=0)))
    return {"ids": ids, "lengths": lengths, "terms": terms, "having": having, "doc": small(doc[by_term]), "times": small(times[by_term])}


def write_indexes(shard_postings: int):
    """A function that gathers texts into inverted indexes of about so many distinct words."""

    def written(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        index, file = inverted(parts), io.BytesIO()
        np.savez(file, **index)
        row = (len(index["ids"]), int(index["lengths"].sum()), index["terms"], index["having"].astype(np.int32), file.getvalue())
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in row], ["docs", "words", "terms", "having", "postings"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for part in bags(batches):
            parts.append(part)
            held += len(part["terms"].flatten())
            if held >= shard_postings:
                yield written(parts)
                held = 0
        if parts:
            yield written(parts)

    return run


class Index:
    """Inverted index of some documents, with each word's largest contribution per block of documents.

    Takes the documents' words, or what :func:`inverted` made of them.
    """

    def __init__(self, words: list[pa.RecordBatch] | Mapping[str, np.ndarray], mean_length: float):
        held = inverted(words) if isinstance(words, list) else words
        self.ids, self.terms, self.doc, times = held["ids"], held["terms"], held["doc"].astype(np.int32), held["times"]
        damp = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * held["lengths"] / mean_length)
        self.gain = damp[self.doc]
        self.gain += times
        np.divide(times, self.gain, out=self.gain)
        self.gain *= SATURATION + 1
        # A segment holds one word's postings in one block.
        block, starts = self.doc // BLOCK_DOCS, np.cumsum(held["having"]) - held["having"]
        first = np.concatenate([[True], block[1:] != block[:-1]])[: len(block)]
        first[starts] = True
        new = np.flatnonzero(first).astype(np.int32)
        self.segment_starts, self.segment_ends = new, np.append(new[1:], np.int32(len(block)))[: len(new)]
        self.segment_block = block[new]
        self.bound = np.maximum.reduceat(self.gain, new) if len(new) else np.empty(0)
        self.first_segment = np.searchsorted(new, starts)
        self.last_segment = np.append(self.first_segment[1:], len(new))[: len(starts)]
        self.blocks = -(-len(self.ids) // BLOCK_DOCS)
        #: Blocks that searches scored so far; the others were skipped.
        self.scored = 0

    def search(self, terms: np.ndarray, weights: np.ndarray, top: int, least: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best documents that share a word with the query, best first.

        Documents that score below ``least`` may be left out.
        """
        at = np.searchsorted(self.terms, terms)
        here = at < len(self.terms)
        here[here] = self.terms[at[here]] == terms[here]
        at, weights = at[here], weights[here]
        if not len(at):
            return self.ids[:0], np.empty(0)
        starts, ends = self.first_segment[at], self.last_segment[at]
        segments, weight = ranges(starts, ends), np.repeat(weights, ends - starts)
        bounds = np.bincount(self.segment_block[segments], self.bound[segments] * weight, self.blocks)
        order = np.argsort(-bounds, kind="stable")
        scores = np.zeros(len(self.ids))
        done = np.zeros(self.blocks, bool)
        while True:
            ahead = order[~done[order] & (bounds[order] > 0) & (bounds[order] * (1 + 1e-9) >= least)]
            if not len(ahead):
                break
            chosen = np.zeros(self.blocks, bool)
            chosen[ahead[: max(FIRST_BLOCKS, 2 * int(done.sum()))]] = True
            done |= chosen
            mine = chosen[self.segment_block[segments]]
            some = segments[mine]
            first, last = self.segment_starts[some], self.segment_ends[some]
            postings = ranges(first, last)
            gains = self.gain[postings] * np.repeat(weight[mine], last - first)
            scores += np.bincount(self.doc[postings], gains, len(scores))
            if len(scores) > top:
                least = max(least, np.partition(scores, -top)[-top])
        self.scored += int(done.sum())
        found = np.flatnonzero(scores > 0 if least <= 0 else scores >= least)
        best = found[np.lexsort((self.ids[found], -scores[found]))][:top]
        return self.ids[best], scores[best]


def best_hits(mean_length: float, top: int):
    """A function for rows of an index and a group of queries: the best hits of each query in all indexes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for postings, group in zip(batch["postings"], batch["queries"], strict=True):
                index = Index(dict(np.load(io.BytesIO(postings.as_buffer()))), mean_length)
                asked, terms, weights = group.values.flatten()
                ends = np.cumsum(terms.value_lengths().to_numpy())[:-1]
                parts = (np.split(a.flatten().to_numpy(), ends) for a in (terms, weights))
                for query, term, weight in zip(asked.to_pylist(), *parts, strict=True):
                    ids, scores = best.get(query, (index.ids[:0], np.empty(0)))
                    more = index.search(term, weight, top, scores[-1] if len(scores) == top else 0.0)
                    ids, scores = np.append(ids, more[0]), np.append(scores, more[1])
                    order = np.lexsort((ids, -scores))[:top]
                    best[query] = ids[order], scores[order]
        if best:
            asked = np.repeat(list(best), [len(ids) for ids, _ in best.values()])
            columns = [asked, *(np.concatenate(c) for c in zip(*best.values(), strict=True))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "doc_id", "score"])

    return run


def search(docs: DataFrame, queries: DataFrame, top: int = TOP, shard_postings: int = SHARD_POSTINGS) -> DataFrame:
    """The ``top`` best documents for every query, by BM25 over whole texts.

    Both tables have ``doc_id`` and ``text``; a query is all words of its text,
    repeated words counting as often as they occur.  Returns ``query_id``,
    ``rank`` (from 1), ``doc_id`` and ``score``; equal scores rank by id.
    Documents without a common word are no hits, so null and empty texts have
    none.  Rows without an id are left out, as nothing could refer to them.
    """
    rows_of = lambda df: df.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), text_of(df).alias("text"))
    indexes = stored(rows_of(docs).mapInArrow(write_indexes(shard_postings), INDEX), **INDEX_FILES)
    held = indexes.select(F.explode(F.arrays_zip("terms", "having")).alias("word")).select("word.*")
    counts = held.groupBy(F.col("terms").alias("term")).agg(F.sum("having").alias("n"))
    total, words = indexes.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    rarity = F.log(1 + (F.lit(total) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    asked = rows_of(queries).distinct().mapInArrow(bags, BAG).select("id", F.explode(F.arrays_zip("terms", "times")).alias("pair"))
    weighed = asked.select("id", "pair.*").withColumnRenamed("terms", "term").join(counts, "term")
    pairs = F.sort_array(F.collect_list(F.struct("term", (rarity * F.col("times")).alias("weight"))))
    weighed = stored(weighed.groupBy("id").agg(pairs.alias("pairs")).select("id", F.col("pairs.term").alias("terms"), F.col("pairs.weight").alias("weights")))
    number, cores = weighed.count(), docs.sparkSession.sparkContext.defaultParallelism
    groups = max(bucket_count(number, GROUP_QUERIES), min(number, 2 * cores))
    group = F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group")
    posed = weighed.groupBy(group).agg(F.collect_list(F.struct("id", "terms", "weights")).alias("queries"))
    # A task holds few indexes at once, whatever number of rows a batch may have.
    docs.sparkSession.conf.set(BATCH_BYTES, 8 << 20)
    # Every task reads all indexes for its group; only a few queries are answered by several tasks each.
    read = indexes.select("postings").coalesce(bucket_count(cores, groups)).hint("shuffle_replicate_nl")
    tasks = read.crossJoin(posed.repartitionById(groups, F.col("group")).select("queries"))
    hits = tasks.mapInArrow(best_hits(max(words, 1) / max(total, 1), top), "query_id long, doc_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "doc_id", "score")
