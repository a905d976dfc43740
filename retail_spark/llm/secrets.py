"""Secrets in texts, with a random forest that removes false findings.

Patterns find everything that could be a secret: long runs of signs, values of
any length after words such as password, and passwords in addresses.  Most of
it is none: file names, versions, commit numbers, identifiers.  The forest looks at a
finding's length, how unusual its letter pairs are, how much of it common
words cover, whether it reads like a path, and the words before it.  It is
trained on labelled findings.  Common words come from counts over all texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored, text_of

SIGNS = "A-Za-z0-9_+/=.~-"
#: Runs of at least 16 signs; quotes and blanks end them.
RUN = re.compile(rf"(?<![{SIGNS}])([{SIGNS}]{{16,}})")
#: Passwords in addresses such as scheme://user:password@host.
ADDRESS = re.compile(r"://[^\s/:@]*:([^\s/@]+)@")
#: What gives a value to a name, the names that secrets have, and values in quotes or up to the next blank.
GIVEN = re.compile(r"[:=]+|(?<=\s)is(?=\s)")
NAMES = ("password", "passwd", "passphrase", "passcode", "pwd", "secret", "token", "key", "credential", "credentials")
VALUE = re.compile(r"""\s*(?:"([^"\n]+)"|'([^'\n]+)'|["']?([^\s"']\S*))""")
WORD = re.compile(r"[^\W\d_]{3,12}")
NEAR = 40
#: Most frequent words that count as common, and labelled findings to train on, at most.
DICTIONARY_WORDS = 20_000
SAMPLE_FINDINGS = 20_000
TREES, DEPTH = 30, 6
FEATURES = ("length", "digits", "upper", "surprise", "covered", "others", "slashes", "dots", "assigned", "quoted", "before")


@dataclass
class Knowledge:
    """What features refer to: common words, letter pairs within them, and words before secrets."""

    words: frozenset[str]
    pairs: dict[str, float]
    before: dict[str, float] = field(default_factory=dict)

    @classmethod
    def of(cls, counts: dict[str, int]) -> Knowledge:
        pairs, firsts = Counter(), Counter()
        for word, n in counts.items():
            for a, b in zip(word, word[1:], strict=False):
                pairs[a + b] += n
                firsts[a] += n
        return cls(frozenset(counts), {p: -math.log(n / firsts[p[0]]) for p, n in pairs.items()})

    def covered(self, value: str) -> float:
        """Share of the signs inside common words, taking the longest word at each place."""
        low, at, inside = value.lower(), 0, 0
        while at < len(low):
            size = next((n for n in range(min(12, len(low) - at), 2, -1) if low[at : at + n] in self.words), 0)
            inside += size
            at += size or 1
        return inside / len(low)

    def features(self, value: str, before: str, after: str) -> list[float]:
        size, low = len(value), value.lower()
        steps = [self.pairs.get(a + b, 8.0) for a, b in zip(low, low[1:], strict=False)]
        last = last_words(before)
        return [
            float(size),
            sum(c.isdigit() for c in value) / size,
            sum(c.isupper() for c in value) / size,
            sum(steps) / max(1, len(steps)),
            self.covered(value),
            sum(not c.isalnum() for c in value) / size,
            float(value.count("/")),
            float(value.count(".")),
            float(bool(re.search(r"[=:]\s*[\"']?$", before))),
            float(before[-1:] in "\"'" and before != "" and after[:1] == before[-1:]),
            sum(self.before.get(w, 0.0) for w in last),
        ]


def named_values(text: str) -> Iterator[tuple[int, int]]:
    """Values of any length that follow a name for secrets, with a sign or "is" between them."""
    reached = 0
    for m in GIVEN.finditer(text):
        name = text[max(0, m.start() - NEAR) : m.start()].rstrip().rstrip("\"'").lower()
        if m.start() >= reached and name.endswith(NAMES) and (value := VALUE.match(text, m.end())):
            reached = value.end()
            yield value.span(value.lastindex)


def candidates(text: str) -> list[tuple[int, int]]:
    """Where candidates start and end; one that lies inside another is left out."""
    spans = [m.span(1) for p in (RUN, ADDRESS) for m in p.finditer(text)] + list(named_values(text))
    found, reached = [], 0
    for start, end in sorted(spans, key=lambda s: (s[0], -s[1])):
        if end > reached:
            found.append((start, end))
            reached = end
    return found


def last_words(before: str) -> list[str]:
    return [w.lower() for w in WORD.findall(before)[-2:]]


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: Counter = Counter()
    for batch in batches:
        for text in batch["text"].to_pylist():
            found.update(WORD.findall(text.lower()))
        if len(found) > 300_000:
            yield pa.RecordBatch.from_pydict({"word": list(found), "n": pa.array(found.values(), pa.int64())})
            found = Counter()
    yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})


def common_words(docs: DataFrame, size: int = DICTIONARY_WORDS) -> dict[str, int]:
    """The most frequent words over all texts, with their counts."""
    counts = docs.select(text_of(docs).alias("text")).mapInArrow(count_words, "word string, n long")
    counts = stored(counts.groupBy("word").agg(F.sum("n").alias("n")))
    # Only words from the level where enough are reached go to the driver, however many partitions there are.
    level, held, least = F.floor(F.log2("n")), 0, 0
    for row in sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).collect(), reverse=True):
        held, least = held + row.words, row.level
        if held >= size:
            break
    top = counts.where(level >= least).orderBy(F.desc("n"), "word").limit(size)
    return {r.word: r.n for r in top.collect()}


def find_candidates(knowledge: Knowledge):
    """A function that lists the candidates of each text with their features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                for start, end in candidates(text):
                    near = text[max(0, start - NEAR) : start], text[end : end + NEAR]
                    rows.append((doc, start, end, text[start:end], knowledge.features(text[start:end], *near)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "start", "end", "value", "signs"])

    return run


def train(findings: DataFrame, knowledge: Knowledge) -> RandomForestClassificationModel | None:
    """Fit the forest on labelled findings (``before``, ``value``, ``after``, ``is_secret``).

    At most ``SAMPLE_FINDINGS`` different ones are used, picked by a hash.  Also
    notes in ``knowledge`` how the words before secrets differ from those before
    others.  Returns None unless there are both secrets and others.
    """
    known = findings.where("is_secret is not null and length(value) > 0")
    picked = known.select(F.coalesce("before", F.lit("")).alias("before"), "value", F.coalesce("after", F.lit("")).alias("after"), F.col("is_secret").cast("double").alias("label"))
    picked = stored(picked.distinct())
    # About twice as many as needed pass the hash, so what reaches the driver doesn't grow with the findings.
    place = F.xxhash64("value", "before", "after")
    share = 2 * SAMPLE_FINDINGS / max(1, picked.count())
    near = picked.where(F.pmod(place, F.lit(10**9)) < share * 10**9)
    rows = near.orderBy(place, "value", "before", "after", "label").limit(SAMPLE_FINDINGS).collect()
    if len({r.label for r in rows}) < 2:
        return None
    counts = {1.0: Counter(), 0.0: Counter()}
    for r in rows:
        counts[r.label].update(last_words(r.before))
    total = {k: c.total() + len(counts[0.0] | counts[1.0]) + 1 for k, c in counts.items()}
    for word in counts[0.0].keys() | counts[1.0].keys():
        if counts[0.0][word] + counts[1.0][word] >= 5:
            knowledge.before[word] = math.log((counts[1.0][word] + 1) / total[1.0]) - math.log((counts[0.0][word] + 1) / total[0.0])
    data = [(r.label, knowledge.features(r.value, r.before[-NEAR:], r.after[:NEAR])) for r in rows]
    frame = findings.sparkSession.createDataFrame(data, "label double, signs array<double>").select("label", array_to_vector("signs").alias("features"))
    return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=5).fit(frame).copy()


def scan(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Every candidate in every text, with the forest's verdict.

    Returns ``doc_id``, ``start``, ``end`` (characters, end exclusive),
    ``value``, ``probability`` and ``is_secret`` (0.5 or more).  Null and empty
    texts have no candidates, and repeated rows each report theirs.  Unless
    ``findings`` hold both secrets and others, nothing can be judged, and the
    last two columns are null.
    """
    knowledge = Knowledge.of(common_words(docs))
    model = train(findings, knowledge)
    rows = docs.select(F.col("doc_id").cast("long"), text_of(docs).alias("text"))
    found = rows.mapInArrow(find_candidates(knowledge), "doc_id long, start int, end int, value string, signs array<double>")
    if model is None:
        return found.select("doc_id", "start", "end", "value", F.lit(None).cast("double").alias("probability"), F.lit(None).cast("boolean").alias("is_secret"))
    judged = model.transform(found.withColumn("features", array_to_vector("signs")))
    return judged.withColumn("probability", vector_to_array("probability")[1]).select(
        "doc_id", "start", "end", "value", "probability", (F.col("probability") >= 0.5).alias("is_secret")
    )
