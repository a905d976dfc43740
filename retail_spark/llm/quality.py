"""Text quality by naive Bayes support vectors.

A text is the set of its n-grams: words and pairs of words, and up to three
word shapes in a row ("Aa" for a capitalised word, "=" for a repeated one).
Each n-gram's indicator is scaled by its class log-count ratio, and a linear
classifier with hinge loss is fitted on top by dual coordinate descent.  The
classifier is fitted on a bounded sample of the labelled rows; every text is
scored whole, where it lies, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import text_of

BUCKETS = 1 << 18
#: Labelled rows that the classifier is fitted on, at most.
SAMPLE_ROWS = 8_000
KEEP_FROM = 0.3

#: Letters become "a" or "A" (bytes beyond ASCII count as letters), digits "0"; other signs stay.
SHAPES = bytes(
    48 if chr(b).isdigit() and b < 128 else 65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else b for b in range(256)
)
RUN = re.compile(rb"(.)\1+")


def ngrams(text: str | None) -> np.ndarray:
    """Hashed n-grams of a text, each once, in order."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.lower().split()
    shapes = RUN.sub(rb"\1", raw.translate(SHAPES)).split()
    shapes = [b"=" if i and w == words[i - 1] else s for i, (w, s) in enumerate(zip(words, shapes, strict=True))]
    codes = {w: crc32(w) for w in set(words)}
    found = set(codes.values())
    found.update(crc32(b, codes[a]) ^ 1 for a, b in set(zip(words, words[1:], strict=False)))
    found.update(crc32(s, 2) for s in set(shapes))
    found.update(crc32(b"%b %b" % pair, 3) for pair in set(zip(shapes, shapes[1:], strict=False)))
    found.update(crc32(b"%b %b %b" % three, 4) for three in set(zip(shapes, shapes[1:], shapes[2:], strict=False)))
    return np.unique(np.fromiter(found, np.int64, len(found)) % BUCKETS)


@dataclass
class Classifier:
    """Weights per n-gram, and the slope and offset that turn a margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, grams: np.ndarray) -> float:
        # Long texts have more n-grams; their root keeps margins comparable.
        return float(self.weights[grams].sum() / np.sqrt(max(1, len(grams))) + self.bias)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(ngrams(text)) + self.offset, -30, 30))))


def fit_margin(rows: list[np.ndarray], good: np.ndarray, cost: float, rounds: int, blend: float) -> Classifier:
    """Scale indicators by log-count ratios and minimise the hinge loss by dual coordinate descent."""
    counts = [np.ones(BUCKETS), np.ones(BUCKETS)]
    for grams, label in zip(rows, good, strict=True):
        counts[int(label)][grams] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    ratio[(counts[0] + counts[1]) < 4] = 0  # seen once: no evidence for new texts
    values = [ratio[g] / np.sqrt(max(1, len(g))) for g in rows]
    sign = np.where(good, 1.0, -1.0)
    # Both classes weigh the same in the loss.
    most = cost * np.where(good, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
    norm = np.array([v @ v + 1.0 for v in values])
    dual, weights, bias = np.zeros(len(rows)), np.zeros(BUCKETS), 0.0
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            slack = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slack / norm[i], 0.0), most[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[rows[i]] += step * values[i]
                bias += step
                dual[i] = new
    # Blending in the mean weight keeps the classifier close to naive Bayes where data is thin.
    used = ratio != 0
    mean = np.abs(weights[used]).mean() if used.any() else 0.0
    return Classifier((blend * weights + (1 - blend) * mean) * ratio, bias)


def fit(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, rounds: int = 12, blend: float = 0.75) -> Classifier:
    """Fit on four fifths of the rows, and the probabilities on the rest.

    With fewer than two classes, every text gets the share of good rows as score.
    """
    if not len(rows) or good.all() or not good.any():
        share = (good.sum() + 1) / (len(rows) + 2)
        return Classifier(np.zeros(BUCKETS), 0.0, 0.0, float(np.log(share / (1 - share))))
    rest = np.arange(len(rows)) % 5 == 4
    if len(set(good[~rest])) < 2 or not rest.any():
        rest[:] = False
    chosen = np.flatnonzero(~rest)
    model = fit_margin([rows[i] for i in chosen], good[chosen], cost, rounds, blend)
    held = np.flatnonzero(rest) if rest.any() else chosen
    margins, truth = np.array([model.margin(rows[i]) for i in held]), good[held].astype(float)
    # Logistic regression on one input, by Newton's method; a little prior weight keeps it finite.
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    at = np.array([1.0, 0.0])
    truth = truth * (1 - 2e-3) + 1e-3
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (p - truth) + 1e-2 * (at - [1.0, 0.0])
        at = at - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope)
    model.slope, model.offset = float(max(at[0], 1e-3)), float(at[1])
    return model


def sample_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams = [ngrams(t).astype(np.int32).tobytes() for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_pydict({"good": batch["good"], "grams": pa.array(grams, pa.binary())})


def learn(docs: DataFrame, labels: DataFrame, held_out: Column, sample_rows: int = SAMPLE_ROWS) -> Classifier:
    """Fit the classifier on at most ``sample_rows`` labelled texts, picked by a hash of their id."""
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).where(~F.coalesce(held_out, F.lit(False)))
    picked = known.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = docs.select("doc_id", text_of(docs).alias("text")).join(F.broadcast(picked), "doc_id")
    rows = texts.select((F.col("quality") > 0).alias("good"), "text").mapInArrow(sample_ngrams, "good boolean, grams binary").collect()
    rows.sort(key=lambda r: (r.grams, r.good))  # the order of arrival must not matter
    order = np.random.default_rng(1).permutation(len(rows))
    return fit([np.frombuffer(rows[i].grams, np.int32) for i in order], np.array([rows[i].good for i in order], bool))


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher is better) to every row, from the text alone.

    Labels of held-out rows are not learnt from.  A null or empty text gets the
    score of a text without n-grams.  A column of the same name is replaced.
    """
    model = learn(docs, labels, held_out)

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(model.score, na_action=None).astype("float64")

    return docs.withColumn("quality_score", score(text_of(docs)))


def keep_good(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """The rows whose text scores at least ``KEEP_FROM``, with their own columns."""
    row = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    return score_quality(row, labels, held_out).where(F.col("quality_score") >= KEEP_FROM).select("row.*")
