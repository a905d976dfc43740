"""Compresses vectors to one code for each part, with dictionaries of the values in every dimension.

Components become integers and a vector is cut into equal parts.  Every part
has a codebook of typical parts (k-means), and a vector is stored as the indexes of
the nearest entries.

Vectors are first stored in blocks that hold, for each dimension, the distinct
integers and every vector's index among them.  To compare a block with a codebook,
the squared differences of every distinct integer to all entries are tabulated
once.  The distance of a part is then a sum of table rows gathered by its indexes,
without any multiplication per vector.  All sums are of integers, so results
don't depend on how the vectors are dealt over tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
ROWS_AT_ONCE = 2048  # gathered distances of so many vectors stay in the processor's cache


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (doubles) of the rows whose components are all finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    label = F.col("label") if "label" in vectors.columns else F.lit(None).cast("int").alias("label")
    rows = vectors.select("vec_id", label, F.col(column).cast("array<double>").alias("vector"))
    return rows.where(F.col("vector").isNotNull() & F.forall("vector", finite))


def as_integers(vectors: pa.Array, dims: int) -> np.ndarray:
    """A row of integers for each vector, with zeros after the end of shorter ones.

    Components are limited so that no sum of squared differences leaves 64 bits.
    """
    limit = math.isqrt((1 << 62) // dims) // 2
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), dims), np.int64)
    values = np.clip(np.floor(vectors.flatten().to_numpy(zero_copy_only=False) * SCALE), -limit, limit).astype(np.int64)
    out[np.arange(dims) < sizes[:, None]] = values
    return out


def in_blocks(dims: int):
    """Blocks of vectors: for each dimension its distinct integers, and all vectors' indexes among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            numbers = as_integers(batch["vector"], dims)
            found = [np.unique(column, return_inverse=True) for column in numbers.T]
            codes = np.stack([c.reshape(-1) for _, c in found]).astype("<u4")
            yield pa.RecordBatch.from_pydict({
                "vec_ids": pa.array([batch["vec_id"]], pa.list_(batch["vec_id"].type)),
                "labels": pa.array([batch["label"]], pa.list_(batch["label"].type)),
                "dictionaries": pa.array([[v for v, _ in found]], pa.list_(pa.list_(pa.int64()))),
                "codes": [codes.tobytes()],
            })

    return run


def nearest(dictionaries: list[np.ndarray], codes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of each part (the lower of equals), and its squared distance.

    ``codes`` has a row for each dimension of the part, ``entries`` a row for each entry.
    """
    low = min(min(int(d.min()) for d in dictionaries), int(entries.min()))
    high = max(max(int(d.max()) for d in dictionaries), int(entries.max()))
    kind = np.int32 if len(dictionaries) * (high - low) ** 2 < 1 << 31 else np.int64
    tables = [((d[:, None] - e) ** 2).astype(kind) for d, e in zip(dictionaries, entries.T, strict=True)]
    chosen, distance = [], []
    for at in range(0, codes.shape[1], ROWS_AT_ONCE):
        some = codes[:, at : at + ROWS_AT_ONCE]
        total = tables[0][some[0]]
        gathered = np.empty_like(total)
        for table, indexes in zip(tables[1:], some[1:], strict=True):
            np.take(table, indexes, axis=0, out=gathered, mode="clip")
            total += gathered
        best = total.argmin(axis=1)
        chosen.append(best)
        distance.append(total[np.arange(len(best)), best].astype(np.int64))
    return np.concatenate(chosen), np.concatenate(distance)


def assigned(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray):
    """Every block with, for each part, its dictionaries and indexes, and the chosen entries with their distances."""
    parts, _, width = codebooks.shape
    for batch in batches:
        for block in range(batch.num_rows):
            dictionaries = [d.values.to_numpy() for d in batch["dictionaries"][block]]
            codes = np.frombuffer(batch["codes"][block].as_py(), "<u4").reshape(parts * width, -1)
            found = []
            for part, entries in enumerate(codebooks):
                of_part = slice(part * width, (part + 1) * width)
                found.append((dictionaries[of_part], codes[of_part], *nearest(dictionaries[of_part], codes[of_part], entries)))
            yield batch, block, found


def totals(codebooks: np.ndarray):
    """Number and sum of the parts that choose each entry, for one task."""
    parts, size, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, size), np.int64), np.zeros((parts, size, width), np.int64)
        for _, _, found in assigned(batches, codebooks):
            for part, (dictionaries, codes, chosen, _) in enumerate(found):
                order = np.argsort(chosen, kind="stable")
                used, starts = np.unique(chosen[order], return_index=True)
                counts[part] += np.bincount(chosen, minlength=size)
                for i, (values, indexes) in enumerate(zip(dictionaries, codes, strict=True)):
                    sums[part, used, i] += np.add.reduceat(values[indexes[order]], starts)
        part, entry = np.nonzero(counts)
        columns = {f"s{i}": sums[part, entry, i] for i in range(width)}
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "n": counts[part, entry], **columns})

    return run


def encoded(codebooks: np.ndarray):
    """The code of every vector, two hex digits for each part, and its squared distance to the chosen entries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block, found in assigned(batches, codebooks):
            digits = np.stack([chosen for _, _, chosen, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            size = 2 * len(found)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_ids"][block].values, "label": batch["labels"][block].values,
                "code": [digits[i : i + size] for i in range(0, len(digits), size)],
                "error": sum(distance for _, _, _, distance in found),
            })

    return run


def first_entries(rows: DataFrame, dims: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids (nulls last, equal ids by value), as the first codebooks."""
    # Find the last of these ids first, so that whole vectors of other rows aren't moved.
    order = [F.col("vec_id").isNull(), F.col("vec_id")]
    ids = stored(rows.select("vec_id").orderBy(*order).limit(ENTRIES))
    if not ids.where("vec_id is null").isEmpty() or ids.count() < ENTRIES:
        few = rows
    else:
        few = rows.where(F.col("vec_id") <= ids.agg(F.max("vec_id")).first()[0])
    chosen = few.orderBy(*order, "vector").limit(ENTRIES).select("vector").toArrow()["vector"].combine_chunks()
    numbers = as_integers(chosen, dims)
    return np.stack(np.split(numbers, PARTS, axis=1))


def updated(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means (rounded down) of the parts that chose them."""
    width = codebooks.shape[2]
    sums = [f"s{i}" for i in range(width)]
    found = blocks.mapInArrow(totals(codebooks), ", ".join(f"{c} long" for c in ["part", "entry", "n", *sums]))
    # At most one row for each entry reaches the driver.
    found = found.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ["n", *sums]]).toArrow()
    out = codebooks.copy()
    means = np.stack([found[c].to_numpy() // found["n"].to_numpy() for c in sums], axis=1)
    out[found["part"].to_numpy(), found["entry"].to_numpy()] = means
    return out


def fit(vectors: DataFrame, column: str = "embedding") -> tuple[DataFrame, np.ndarray] | None:
    """Blocks of the usable vectors and their codebooks (part, entry, place in the part); None without any such vector."""
    rows = usable(vectors, column)
    longest = rows.agg(F.max(F.size("vector"))).first()[0]
    if longest is None:
        return None
    dims = PARTS * max(1, -(-longest // PARTS))
    types = f"vec_ids array<{vectors.schema['vec_id'].dataType.simpleString()}>, labels array<{rows.schema['label'].dataType.simpleString()}>"
    blocks = stored(rows.mapInArrow(in_blocks(dims), f"{types}, dictionaries array<array<long>>, codes binary"))
    codebooks = first_entries(rows, dims)
    for _ in range(ROUNDS):
        codebooks = updated(blocks, codebooks)
    return blocks, codebooks


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all numbers in the codebooks, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Code of every vector: ``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256``.

    ``error`` is the squared distance between the vector's integers and its code's,
    ``label_error`` the sum over all vectors with its label (nulls together; without a
    ``label`` column, over all).  Vectors that are null or hold a null, NaN or infinite
    component get no row.  Shorter vectors count as if zeros followed, and a length
    that the parts don't divide is filled up likewise.  Repeated rows each get a row.
    """
    fitted = fit(vectors, column)
    id_type, label_type = vectors.schema["vec_id"].dataType.simpleString(), usable(vectors, column).schema["label"].dataType.simpleString()
    if fitted is None:
        types = f"vec_id {id_type}, code string, error long, label_error long, codebooks_sha256 string"
        return vectors.sparkSession.createDataFrame([], types)
    blocks, codebooks = fitted
    codes = stored(blocks.mapInArrow(encoded(codebooks), f"vec_id {id_type}, label {label_type}, code string, error long"))
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "its_label")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("its_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256")
    )
