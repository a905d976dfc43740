"""Vector codes against plain k-means on integers, and on odd rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from retail_spark.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"  # the last name clashes with one in use


def plain_codes(vectors: list[list[float]]):
    """Entries, chosen indexes and errors by direct distances; vectors in the order of their ids."""
    parts = np.split(np.floor(np.array(vectors, np.float64) * 1024).astype(np.int64), 4, axis=1)
    books, chosen = [p[:256].copy() for p in parts], []
    for turn in range(5):
        chosen = [((p[:, None] - b[None]) ** 2).sum(-1).argmin(1) for p, b in zip(parts, books, strict=True)]
        if turn < 4:
            for p, b, a in zip(parts, books, chosen, strict=True):
                for entry in set(a.tolist()):
                    b[entry] = p[a == entry].sum(0) // (a == entry).sum()
    errors = sum(((p - b[a]) ** 2).sum(1) for p, b, a in zip(parts, books, chosen, strict=True))
    digest = hashlib.sha256(",".join(str(x) for b in books for row in b.tolist() for x in row).encode()).hexdigest()
    return ["".join(f"{a[i]:02x}" for a in chosen) for i in range(len(vectors))], errors.tolist(), digest


def test_codes_equal_direct_distances(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(0, 0.3, (700, 8)).astype(np.float32).round(2).tolist()
    vectors[300:400] = [vectors[0]] * 100  # many equal vectors
    rows = [(i * 3 - 50, v, None if i % 4 == 0 else i % 3, "x") for i, v in enumerate(vectors)]
    spark_rows = spark.createDataFrame(rows, SCHEMA).repartition(5)
    codes, errors, digest = plain_codes([r[1] for r in rows])
    by_label = {}
    for row, error in zip(rows, errors, strict=True):
        by_label[row[2]] = by_label.get(row[2], 0) + error
    want = {(r[0], c, e, by_label[r[2]], digest) for r, c, e in zip(rows, codes, errors, strict=True)}
    assert {tuple(r) for r in vector_codes.compress(spark_rows).collect()} == want


def test_odd_vectors(spark):
    sound = [0.5] * 8
    rows = [
        (1, sound, 1, "x"), (1, sound, 1, "x"), (None, [0.25] * 8, None, None), (2, None, 1, None), (3, [None, *sound[1:]], 1, None),
        (4, [float("nan"), *sound[1:]], 1, None), (5, [float("-inf"), *sound[1:]], 1, None), (6, [], 2, None), (7, [0.5], 2, None),
        (8, [3e38, -3e38] * 4, 3, None), (9, [0.1] * 9, 3, None),
    ]
    found = vector_codes.compress(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id for r in found), key=lambda i: (i is None, i)) == [1, 1, 6, 7, 8, 9, None]
    assert {r.error for r in found} == {0}  # fewer vectors than entries: each has its own
    codes = {r.vec_id: r.code for r in found}
    assert len({codes[i] for i in (1, 6, 7, 8, 9, None)}) == 6


def test_no_vectors(spark):
    assert vector_codes.compress(spark.createDataFrame([], SCHEMA)).collect() == []
    assert vector_codes.compress(spark.createDataFrame([(1, None, 1, "x")], SCHEMA)).collect() == []


@pytest.mark.parametrize("scale", [1, 1 << 20])
def test_gathered_distances_are_exact(scale):
    """Small numbers are added up in 32 bits, large ones in 64."""
    draw = np.random.default_rng(2)
    numbers, entries = draw.integers(-50, 50, (2, 5000)) * scale, draw.integers(-50, 50, (9, 2)) * scale
    found = [np.unique(row, return_inverse=True) for row in numbers]
    chosen, distance = vector_codes.nearest([v for v, _ in found], np.stack([c for _, c in found]), entries)
    direct = ((numbers.T[:, None] - entries[None]) ** 2).sum(-1)
    assert (chosen == direct.argmin(1)).all() and (distance == direct.min(1)).all()
