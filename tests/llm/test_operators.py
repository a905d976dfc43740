"""Corpus operators against brute-force versions and on odd rows.

All texts, addresses, numbers and keys here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from retail_spark.llm import context_tree, fingerprints, language_model, mixing, near_duplicates, packing, private_data, quality, quotes, search, secrets

ODD = [
    (1, "the cat sat on the mat and looked at the dog", "a", 5),
    (1, "the cat sat on the mat and looked at the dog", "a", 5),
    (2, None, None, None),
    (3, "", "b", 0),
    (None, "a text without an id that has several words", "b", 1),
    (4, "word " * 3000, "b", 2),
    (5, "Ünïcode – ÄÖ\n\n\t x", "a", 3),
]
SCHEMA = "doc_id long, text string, source string, size long"  # the last name clashes with one in use


@pytest.fixture
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ta", "ki", "lo", "me", "su", "ra"]) for _ in range(draw.randint(1, 3))) for _ in range(n))


def test_context_tree_gives_probabilities_that_sum_to_one():
    data = np.frombuffer(b"abracadabra abracadabra\n", np.uint8)
    grams, counts = np.unique(language_model.byte_grams(data, np.array([0])), return_counts=True)
    context = grams[7] >> np.uint64(8) << np.uint64(8)
    every = np.union1d(grams, context | np.arange(256, dtype=np.uint64))
    known = np.zeros(len(every), np.int64)
    known[np.searchsorted(every, grams)] = counts
    chances = 10 ** context_tree.log10_probabilities(every, known, language_model.DEPTH)
    assert chances[(every >> np.uint64(8)) == (context >> np.uint64(8))].sum() == pytest.approx(1)


def test_language_model_counts_and_scores(spark):
    texts = {i: words(i % 40, 30) for i in range(200)}
    docs = spark.createDataFrame([(i, t.upper() if i % 3 else t) for i, t in texts.items()], "doc_id long, text string")
    rows = language_model.score_texts(docs, F.col("doc_id") % 5 == 0, block_bytes=9_000).collect()
    seen = Counter(w for i, t in texts.items() if i % 5 for w in [*t.split(), "\n"])
    total = seen.total()
    for r in rows:
        tokens = [*texts[r.doc_id].split(), "\n"]
        base = sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(seen[t] > 0 for t in tokens), total)
        assert r.base_score == pytest.approx(base)
    # One block or many: the same model.
    data = np.frombuffer(b"".join(language_model.tidy(t) for i, t in texts.items() if i % 5), np.uint8)
    starts = np.flatnonzero(np.r_[True, data[:-1] == 10])
    grams, counts = np.unique(language_model.byte_grams(data, starts), return_counts=True)
    expected = np.add.reduceat(context_tree.log10_probabilities(grams, counts, language_model.DEPTH)[np.searchsorted(grams, language_model.byte_grams(data, starts))], starts)
    known = {i for i in texts if i % 5}
    assert [r.score for r in sorted(rows) if r.doc_id in known] == pytest.approx(list(expected), rel=1e-4)


def test_quotes_link_replies_and_nested_levels(spark):
    mails = [
        ("a", 1, "Shall we meet?\nOn Friday perhaps"),
        ("b", 2, "Yes, gladly\n\nOn Monday A wrote:\n> Shall we MEET? On Friday\n> perhaps"),
        ("c", 3, "Fine\n\n> Yes, gladly\n>\n> On Monday A wrote:\n> > Shall we meet?\n> > On Friday perhaps"),
        ("d", 4, "Something else"),
        ("e", 5, "> a quotation of nothing known\nHm"),
        (None, 6, "lost"),
        ("f", None, None),
    ]
    rows = quotes.conversations(spark.createDataFrame(mails, "message_id string, sent long, text string")).collect()
    found = {r.message_id: (r.conversation_id, r.parent_id, r.depth, r.text) for r in rows}
    assert found["b"] == ("a", "a", 1, "Yes, gladly") and found["c"] == ("a", "b", 2, "Fine")
    assert found["d"][:3] == ("d", None, 0) and found["e"] == ("e", None, 0, "Hm") and found["f"][:3] == ("f", None, 0)
    assert len(rows) == 6


def test_search_equals_scoring_every_document(spark, odd, none):
    texts = {i: words(i, 20 + i % 30) for i in range(1, 300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = search.search(docs, docs.where("doc_id % 50 = 0"), top=5).collect()
    bags = {i: search.terms_of(t) for i, t in texts.items()}
    having = Counter(t for b in bags.values() for t in b)
    mean = sum(b.total() for b in bags.values()) / len(bags)
    for query in (50, 100, 150, 200, 250):
        scores = {
            i: sum(
                n * math.log(1 + (len(bags) - having[t] + 0.5) / (having[t] + 0.5)) * b[t] * 2.2 / (b[t] + 1.2 * (0.25 + 0.75 * b.total() / mean))
                for t, n in bags[query].items() if t in b
            )
            for i, b in bags.items()
        }
        mine = [r.score for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query]
        assert mine == pytest.approx(sorted(scores.values(), reverse=True)[:5])
    parted = search.search(docs, docs.where("doc_id % 50 = 0"), top=5, shard_postings=1500).collect()
    assert [(r.query_id, r["rank"], r.doc_id) for r in sorted(parted)] == [(r.query_id, r["rank"], r.doc_id) for r in sorted(got)]
    assert {r.query_id for r in search.search(odd, odd).collect()} == {1, 4, 5}
    assert search.search(none, none).count() == 0


def test_search_keeps_the_best_hits_of_all_indexes_only():
    texts = [words(i, 30) for i in range(400)]
    rows = pa.RecordBatch.from_pydict({"id": list(range(len(texts))), "text": texts})
    write = search.write_indexes(1)
    indexes = [row for start in range(0, 400, 50) for row in write(iter([rows.slice(start, 50)]))]
    asked = [
        {"id": i, "terms": [search.code(t) for t in search.terms_of(texts[i])], "weights": [1.0] * len(search.terms_of(texts[i]))}
        for i in (0, 130, 399)
    ]
    batches = [pa.RecordBatch.from_pydict({"postings": row["postings"], "queries": [asked]}) for row in indexes]
    hits = [hit for batch in search.best_hits(30.0, 5)(iter(batches)) for hit in batch.to_pylist()]
    whole = search.Index(list(search.bags(iter([rows]))), 30.0)
    assert len(indexes) == 8 and len(hits) == 3 * 5
    for query in asked:
        ids, scores = whole.search(np.array(query["terms"]), np.array(query["weights"]), 5)
        mine = [h for h in hits if h["query_id"] == query["id"]]
        assert [h["doc_id"] for h in mine] == ids.tolist() and [h["score"] for h in mine] == pytest.approx(scores.tolist())


def test_search_skips_blocks_without_losing_hits():
    texts = [f"{words(i // 64, 12)} topic{i // 64} {words(i, 12)} topic{i // 64} topic{i // 64}" for i in range(64 * 60)]
    rows = pa.RecordBatch.from_pydict({"id": list(range(len(texts))), "text": texts})
    parts = list(search.bags(iter([rows])))
    index = search.Index(parts, 27.0)
    for query in range(0, len(texts), 500):
        bag = search.terms_of(texts[query])
        terms = np.array([search.code(t) for t in bag])
        weights = np.array([5.0 if t.startswith("topic") else 0.1 for t in bag])
        before = index.scored
        hits, scores = index.search(terms, weights, 5)
        assert index.scored - before < index.blocks / 2
        expected = []
        for i, text in enumerate(texts):
            other = search.terms_of(text)
            damp = 1.2 * (0.25 + 0.75 * other.total() / 27)
            expected.append((-sum(w * other[t] * 2.2 / (other[t] + damp) for t, w in zip(bag, weights, strict=True)), i))
        assert scores == pytest.approx([-s for s, _ in sorted(expected)[:5]])


def test_quality_on_held_out_texts(spark, odd):
    clean = [(i, words(i, 60), 1) for i in range(300)]
    junk = [(i, words(i, 60).replace(" ", "$$$ "), 0) for i in range(300, 400)]
    rows = spark.createDataFrame(clean + junk, "doc_id long, text string, quality int")
    held = F.col("doc_id") % 4 == 0
    scored = quality.score_quality(rows.drop("quality"), rows.select("doc_id", "quality"), held).join(rows.select("doc_id", "quality"), "doc_id")
    wrong = scored.where(held).where((F.col("quality_score") >= quality.KEEP_FROM).cast("int") != F.col("quality"))
    assert wrong.count() == 0
    kept = quality.keep_good(odd, rows.select("doc_id", "quality"), held)
    assert kept.columns == odd.columns


def test_signatures_estimate_weighted_likeness():
    estimates, truths = [], []
    for seed in range(40):
        one = words(seed, 80).split()
        other = [*one[:60], *words(seed + 999, 20).split()] + one[:20]
        a, b = (near_duplicates.windows(" ".join(t), {}) for t in (one, other))
        x, y = Counter(a.tolist()), Counter(b.tolist())
        truths.append((x & y).total() / (x | y).total())
        estimates.append((near_duplicates.signature(a) == near_duplicates.signature(b)).mean())
    assert np.mean(estimates) == pytest.approx(np.mean(truths), abs=0.03)


def test_registers_do_not_depend_on_how_many_points_are_drawn_at_once(monkeypatch):
    text = near_duplicates.windows(" ".join([words(1, 12)] * 3), {})
    usual = near_duplicates.signature(text)
    monkeypatch.setattr(near_duplicates, "POINTS", 3)
    assert (near_duplicates.signature(text) == usual).all()


def test_near_duplicates_share_a_group(spark, odd, none):
    base = {i: words(i, 120) for i in range(30)}
    near = {100 + i: f"{t} one more" for i, t in base.items() if i % 2}
    copies = {200 + i: t for i, t in base.items() if i % 3 == 0}
    docs = spark.createDataFrame(list((base | near | copies).items()), "doc_id long, text string")
    found = {r.doc_id: r.group_id for r in near_duplicates.find_groups(docs).collect()}
    assert found == {i: i % 100 for i in base | near | copies}
    assert {r.doc_id for r in near_duplicates.keep_one(docs).collect()} == set(base)
    kept = near_duplicates.keep_one(odd)
    assert kept.columns == odd.columns and kept.count() == 5
    assert near_duplicates.find_groups(none).count() == 0


def test_near_duplicates_are_found_beside_a_passage_that_many_texts_hold(spark):
    numbers = random.Random(3)
    own = lambda n: " ".join(str(numbers.getrandbits(40)) for _ in range(n))
    passage = own(104)
    others = {i: f"{passage} {own(40)}" for i in range(3000)}
    alike = {5000 + i: f"{passage} {own(8)}" for i in range(4)}
    docs = spark.createDataFrame(list((others | alike).items()), "doc_id long, text string")
    found = {r.doc_id: r.group_id for r in near_duplicates.find_groups(docs).collect()}
    assert found == {i: i for i in others} | {i: 5000 for i in alike}


def test_mix_reaches_targets(spark, odd, none):
    rows = [(i, words(i, 5 + i % 90), f"s{i % 4}", 0) for i in range(1200)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, SCHEMA))
    first = plan.collect()
    assert sorted(map(str, first)) == sorted(map(str, plan.collect()))
    total = sum(r.size for r in first)
    for source, weight in zip(("s0", "s1", "s2", "s3"), (1, 2, 3, 1), strict=True):
        mine = [r for r in first if r.source == source]
        assert mine[0].target == pytest.approx(total * weight / 7)
        assert sum(r.taken for r in mine) == pytest.approx(mine[0].target, abs=90)
        assert all(r.taken <= 3 * r.size for r in mine)
    assert mixing.plan_mix(odd).count() == len(ODD) and mixing.apply_mix(odd).columns == odd.columns
    assert mixing.plan_mix(none).count() == 0


def test_bounds_have_the_least_padding(spark, odd, none):
    draw = random.Random(4)
    lengths, counts = np.array(sorted(draw.sample(range(1, 60), 9))), np.array([draw.randint(1, 20) for _ in range(9)])
    padded = lambda bounds: sum(n * min(b for b in bounds if b >= x) for x, n in zip(lengths, counts, strict=True))
    best = min(padded([a, b, lengths[-1]]) for a in lengths for b in lengths)
    assert padded(packing.best_bounds(lengths, counts, 3)) == best
    rows = packing.pack(odd, longest=1000, buckets=3, batch_words=2000).collect()
    assert sum(r.n_words for r in rows if r.doc_id == 4) == 3000 and len(rows) == len(ODD) + 2
    for (bound, _), size in Counter((r.padded_to, r.batch) for r in rows).items():
        assert bound * size <= 2000
    assert packing.pack(none).count() == 0


def test_fingerprints_add_up_and_compare(spark, odd, none):
    texts = {i * 700: "\n".join(words(i * 9 + k, 30) for k in range(4)) for i in range(12)}
    texts[1] = "\n".join(reversed(texts[0].split("\n")))
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    order = sorted(texts)
    for i, doc in enumerate(order):
        text, after = texts[doc], texts[order[(i + 1) % len(order)]]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert rows[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[0].fingerprint == rows[1].fingerprint and rows[0].near_next == 1.0
    others = [rows[d] for d in order[1:-1]]
    assert np.mean([r.near_edited for r in others]) > 0.3 > np.mean([r.near_next for r in others])
    assert fingerprints.compare_with_edits(odd).count() == len(ODD)
    assert fingerprints.compare_with_edits(none).count() == 0


def test_private_data_is_found_and_masked(spark, odd, none):
    plain = "write to jo.x@mail.example.com_b@c.de or +31 (20) 555-0199, host 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111 or 4111 1111 1111 1112"
    rows = [(i, plain) for i in range(40)] + [(50 + i, f"ask jo{i} [at] mail [dot] com please") for i in range(40)]
    docs = spark.createDataFrame([*rows, (99, None), (98, "1 " * 30_000)], "doc_id long, text string")
    found = {r.doc_id: r for r in private_data.find_private_data(docs).collect()}
    values = [(s.kind, plain[s.start : s.end]) for s in found[0].strict]
    assert values == [
        ("email", "jo.x@mail.example.com"), ("email", "_b@c.de"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+31 (20) 555-0199"),
    ]
    assert [s.kind for s in found[55].spans] == ["email"] and not found[55].strict
    masked = {r.doc_id: r.text for r in private_data.mask_private_data(docs).collect()}
    assert "@" not in masked[0] and "<card>" in masked[0] and masked[99] is None and masked[98] == "1 " * 30_000
    assert private_data.mask_private_data(odd).columns == odd.columns and private_data.mask_private_data(none).count() == 0


def test_forest_removes_false_findings(spark, odd):
    digest = lambda i: hashlib.sha256(str(i).encode()).hexdigest()[:40]
    real = [('api token = "', digest(i), '"', True) for i in range(200)]
    false = [("open the file ", f"src/{words(i, 1)}/{words(i + 1, 1)}-archive-{i}.tar.gz", " now", False) for i in range(200)]
    findings = spark.createDataFrame(real + false, "before string, value string, after string, is_secret boolean")
    docs = [(1, f'say token = "{digest(999)}" here'), (2, "open the file src/taki/lome-archive-77.tar.gz now"), (3, None)]
    rows = secrets.scan(spark.createDataFrame(docs, "doc_id long, text string"), findings).collect()
    assert {(r.doc_id, r.start, r.value, r.is_secret) for r in rows} == {
        (1, 13, digest(999), True), (2, 14, "src/taki/lome-archive-77.tar.gz", False),
    }
    assert secrets.scan(odd, findings).count() == 0
    assert secrets.scan(spark.createDataFrame(docs[:1], "doc_id long, text string"), findings.limit(0)).first().is_secret is None


def test_secrets_of_any_length_and_signs_are_candidates(none):
    """All passwords and keys are made up."""
    values = lambda text: [text[a:b] for a, b in secrets.candidates(text)]
    assert values('password = "Tr0ub4dor&3" and Secret: x7! end') == ["Tr0ub4dor&3", "x7!"]
    assert values("db://jo:p%ss@host/x, {'api_key': 'qwertyuiopasdfgh jk'}") == ["p%ss", "qwertyuiopasdfgh jk"]
    assert values("an abcdefghijklmnopqrst run, the key is under the mat") == ["abcdefghijklmnopqrst", "under"]
    assert values("") == [] and values("token = ") == []
    knowledge = secrets.Knowledge.of({"word": 3})
    long = knowledge.features("a" * 3000 + "9" * 3000, "", "")
    assert long[0] == 6000 and long[1] == 0.5
    empty = none.selectExpr("text before", "text value", "text after", "true is_secret")
    assert secrets.scan(none, empty).count() == 0


def test_pipeline_stages_keep_the_columns_of_documents(spark, odd):
    docs = odd
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == odd.columns
