"""Personal data in texts: strict patterns, and more spans found by weak supervision.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers.
Looser patterns propose further candidates, such as "name [at] host [dot]
org".  Three labelers vote on every span: its format, a gazetteer (top-level
domains, card issuers, dialling prefixes) and its surroundings.  Expectation-
maximisation over the counts of vote patterns estimates how reliable each
labeler is per kind, and with that how likely each span is real.  A naive
Bayes classifier of the span's form and neighbours then learns from these
soft labels and decides on the candidates.  Strict matches always stay.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import text_of

KINDS = ("email", "ip", "card", "phone")
#: Possessive repeats and looks behind keep matching linear in the text; they don't change what matches.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?=(?:[ -]?[0-9]){12})(?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Other ways to write the same things.
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+ ?[\[(]at[\])] ?[a-z0-9-]{1,63}(?: ?(?:[\[(]dot[\])]|\.) ?[a-z0-9-]{2,63}){1,5}",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9])[0-9]{4}(?:[./_][0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9+(])(?:00[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
}
#: Endings, issuers' first digits and dialling prefixes that real data mostly has.
GAZETTEER = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|nl|be|uk|eu|it)$",
    "ip": r"^(?!0|255)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^(?:\+|00)[1-9]|^\(0?[1-9]",
}
#: Words before a span that announce it.
CUES = {
    "email": r"(?i)(?:e-?mail|mail|contact|write|kontakt|correo|courriel)\W*$",
    "ip": r"(?i)(?:\bip|host|server|address|adresse)\W*$",
    "card": r"(?i)(?:card|visa|credit|karte|carte|tarjeta)\W*$",
    "phone": r"(?i)(?:phone|tel|call|fax|mobile|telefon|appel|llame)\W*$",
}
#: A span that is glued to other characters is likely part of something else.
GLUED_BEFORE = r"[\p{L}\p{N}_=/\"'-]$"
GLUED_AFTER = r"^[\p{L}\p{N}_=/\"'-]"
LABELERS = ("format", "gazetteer", "context")
#: Characters kept on either side of a span.
NEAR = 24
#: A candidate becomes a span from this probability on.
ACCEPT = 0.85


def located(text: Column, pattern: str, kind: str) -> Column:
    """All matches in order as (kind, start, end, value, before, after); positions in characters."""
    gaps = F.split(text, pattern, -1)
    rows = F.arrays_zip(
        gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), F.slice(gaps, 2, 1 << 30).alias("rest")
    )
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string,after:string>>")

    def add(state: Column, row: Column) -> Column:
        start = state["at"] + F.length(row["gap"])
        end = start + F.length(row["value"])
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), row["value"].alias("value"),
            F.right(row["gap"], F.lit(NEAR)).alias("before"), F.left(row["rest"], F.lit(NEAR)).alias("after"),
        )
        return F.when(row["value"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))
        )

    every = F.aggregate(rows, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(possible(text, kind) & F.regexp_like(text, F.lit(pattern)), every).otherwise(none)


def possible(text: Column, kind: str) -> Column:
    """A cheap test that every text with a match of this kind passes."""
    if kind == "email":
        return text.contains("@") | text.contains("at]") | text.contains("at)") | text.contains("AT")
    return F.regexp_like(text, F.lit(r"[0-9][0-9 ().:/_-]{6}")) | (F.lit(kind == "ip") & text.contains(":"))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits pass the check that card numbers carry."""
    doubled = F.transform(
        F.filter(F.split(F.reverse(digits(value)), ""), lambda d: d != ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def well_formed(span: Column, kind: str) -> Column:
    """The checks that a strict match must pass."""
    count = F.length(digits(span["value"]))
    return {
        "email": F.lit(True),
        "ip": F.forall(F.split(span["value"], r"\."), lambda part: part.cast("double") <= 255),
        "card": count.between(13, 19) & passes_luhn(span["value"]),
        "phone": count.between(9, 15),
    }[kind]


def strict_spans(text: Column) -> Column:
    """Spans of the strict patterns, by kind and then by start."""

    def passing(kind: str) -> Column:
        return F.filter(located(text, STRICT[kind], kind), lambda s: well_formed(s, kind))

    return F.concat(*map(passing, KINDS))


def apart(span: Column, others: Column) -> Column:
    """Whether a span shares no character with the others."""
    return ~F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def candidates(text: Column, strict: Column) -> Column:
    """Spans of the looser patterns that don't overlap a strict one."""
    return F.filter(F.concat(*[located(text, LOOSE[k], k) for k in KINDS]), lambda s: apart(s, strict))


def by_kind(kind: Column, values: dict[str, Column]) -> Column:
    return reduce(lambda rest, k: F.when(kind == k, values[k]).otherwise(rest), KINDS, F.lit(None))


def votes(span: Column, strict: Column) -> dict[str, Column]:
    """Each labeler's vote: 1 for real, 0 for not, 2 where it has no opinion."""
    glued = F.regexp_like(span["before"], F.lit(GLUED_BEFORE)) | F.regexp_like(span["after"], F.lit(GLUED_AFTER))
    cue = by_kind(span["kind"], {k: F.regexp_like(span["before"], F.lit(CUES[k])) for k in KINDS})
    listed = by_kind(span["kind"], {k: F.regexp_like(span["value"], F.lit(GAZETTEER[k])) for k in KINDS})
    return {
        "format": F.when(strict, 1).otherwise(F.when(span["kind"].isin("email", "ip"), 2).otherwise(0)),
        "gazetteer": listed.cast("int"),
        "context": F.when(cue, 1).when(glued, 0).otherwise(2),
    }


def features(span: Column) -> Column:
    """Form and neighbours of a span, as short labels that start with its kind."""
    edge = lambda side: F.when(side == "", "edge").when(F.regexp_like(side, F.lit(r"^\s$")), "blank").when(F.regexp_like(side, F.lit(r"^[\p{L}\p{N}]$")), "word").otherwise("mark")
    count = F.length(digits(span["value"]))
    parts = {
        "before": edge(F.right(span["before"], F.lit(1))),
        "after": edge(F.left(span["after"], F.lit(1))),
        "digits": F.least(count, F.lit(20)).cast("string"),
        "length": F.least(F.floor(F.length(span["value"]) / 4), F.lit(16)).cast("string"),
        "listed": by_kind(span["kind"], {k: F.regexp_like(span["value"], F.lit(GAZETTEER[k])) for k in KINDS}).cast("string"),
    }
    return F.array(*[F.concat_ws(":", span["kind"], F.lit(name), value) for name, value in parts.items()])


def reliabilities(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a span with each vote pattern is real, by expectation-maximisation.

    Every labeler has its own chance of each vote for real and for other spans.
    """
    real = {p: min(0.95, max(0.05, (sum(v == 1 for v in p) + 0.5) / (sum(v != 2 for v in p) + 1))) for p in patterns}
    every = sum(patterns.values())
    for _ in range(rounds):
        share = (sum(n * real[p] for p, n in patterns.items()) + 1) / (every + 2)
        chance = {}
        for side, at, vote in product((0, 1), range(len(LABELERS)), range(3)):
            weight = {p: n * (real[p] if side else 1 - real[p]) for p, n in patterns.items()}
            # A vote counts one span beforehand, two where it speaks for this side.
            prior = 2 if vote == side else 1
            chance[side, at, vote] = (sum(w for p, w in weight.items() if p[at] == vote) + prior) / (sum(weight.values()) + 4)
        for p in patterns:
            odds = log(share / (1 - share)) + sum(log(chance[1, i, v] / chance[0, i, v]) for i, v in enumerate(p))
            real[p] = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
    return real


def train(docs: DataFrame) -> dict[str, float]:
    """Learn the span classifier from all texts: log odds for each feature, and for each kind.

    What reaches the driver is one row per kind, vote pattern and combination
    of features, whose number has a fixed bound.
    """
    strict = docs.select(text_of(docs).alias("text")).withColumn("strict", strict_spans(F.col("text")))
    both = strict.select(
        F.explode(F.concat(
            F.transform("strict", lambda s: F.struct(s.alias("span"), F.lit(True).alias("is_strict"))),
            F.transform(candidates(F.col("text"), F.col("strict")), lambda s: F.struct(s.alias("span"), F.lit(False).alias("is_strict"))),
        )).alias("row")
    ).select("row.*")
    cast = votes(F.col("span"), F.col("is_strict"))
    rows = (
        both.select(F.col("span.kind").alias("kind"), F.array(*[cast[x] for x in LABELERS]).alias("votes"), features(F.col("span")).alias("features"), "is_strict")
        .groupBy("kind", "votes", "features", "is_strict")
        .agg(F.count("*").alias("n"))
        .collect()
    )
    model: dict[str, float] = {}
    for kind in KINDS:
        mine = [r for r in rows if r.kind == kind]
        patterns: dict[tuple[int, ...], int] = {}
        for r in mine:
            patterns[tuple(r.votes)] = patterns.get(tuple(r.votes), 0) + r.n
        real = reliabilities(patterns)
        total, loose, seen = [1.0, 1.0], [1.0, 1.0], {}
        for r in mine:
            p = real[tuple(r.votes)]
            total = [total[0] + r.n * (1 - p), total[1] + r.n * p]
            if not r.is_strict:
                loose = [loose[0] + r.n * (1 - p), loose[1] + r.n * p]
            for feature in r.features:
                was = seen.get(feature, (0.5, 0.5))
                seen[feature] = (was[0] + r.n * (1 - p), was[1] + r.n * p)
        model[kind] = log(loose[1] / loose[0])  # the classifier only decides on candidates
        for feature, (no, yes) in seen.items():
            model[feature] = log(yes / total[1]) - log(no / total[0])
    return model


def accepted(span: Column, model: dict[str, float]) -> Column:
    """Whether the classifier takes a candidate for real."""
    if not model:
        return F.lit(False)
    odds = F.create_map(*[F.lit(x) for pair in model.items() for x in pair])
    weigh = lambda total, label: total + F.coalesce(odds[label], F.lit(0.0))
    return F.aggregate(F.concat(F.array(span["kind"]), features(span)), F.lit(0.0), weigh) >= log(ACCEPT / (1 - ACCEPT))


def find_private_data(docs: DataFrame) -> DataFrame:
    """Add ``strict`` and ``spans`` to each row: personal data in its text.

    Both are arrays of (kind, start, end) by kind and start; ``spans`` holds the
    strict matches and the accepted candidates.  Positions count characters
    from 0, the end is exclusive.  A null text counts as empty.  Columns of the
    input that have one of these names are replaced.
    """
    model = train(docs)
    place = {k: i for i, k in enumerate(KINDS)}
    bare = lambda spans: F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    ordered = lambda spans: F.transform(
        F.sort_array(F.transform(spans, lambda s: F.struct(by_kind(s["kind"], {k: F.lit(i) for k, i in place.items()}), s["start"], s["end"], s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    found = docs.withColumn("strict", strict_spans(text_of(docs)))
    more = F.filter(candidates(text_of(found), F.col("strict")), lambda s: accepted(s, model))
    return found.withColumn("spans", ordered(F.concat(bare(F.col("strict")), bare(more)))).withColumn("strict", bare(F.col("strict")))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one mask."""
    by_start = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cut(state: Column, s: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        mask = F.concat(state["out"], kept, F.lit("<"), s["kind"], F.lit(">"))
        return F.when(s["start"] < state["at"], F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["out"].alias("out"))).otherwise(
            F.struct(s["end"].alias("at"), mask.alias("out"))
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(by_start, start, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def mask_private_data(docs: DataFrame) -> DataFrame:
    """The same rows and columns with all personal data in ``text`` masked; a null text stays null."""
    row = docs.select(F.struct("*").alias("row"), F.col("text"))
    found = find_private_data(row)
    text = F.when(F.size("spans") > 0, masked(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return found.select("row.*", text.alias("text_masked")).select(*[
        F.col("text_masked").alias("text") if name == "text" else F.col(name) for name in docs.columns
    ])
