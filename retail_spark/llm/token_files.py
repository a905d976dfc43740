"""Binary files of token ids, in which blocks of ids are stored as compressed bit or byte planes.

Ids are cut into blocks of a fixed size.  A block is transposed into planes -
the lowest byte (or bit) of every id, then the next, and so on - and each plane
is compressed with zstandard by itself.  High planes hold few different values
and shrink to almost nothing; planes that are all zero are left out.

A file is written in one go and holds, in this order::

    MAGIC
    planes of block 0, planes of block 1, ...
    document table   Arrow stream: doc_id, n_tokens
    block index      Arrow stream: start (place in the file), n_ids, plane_bits, sizes (of its planes)
    two little-endian 64-bit integers: places of the document table and of the block index
    MAGIC

Documents are sorted by their id over all files.  Tasks write the files
themselves, under names that no other attempt uses, and report them as rows.
A task that runs again leaves an unused file behind and never a half-written
one in the result.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import shared_folder, stored, text_of

MAGIC = b"IDPLANES"
BLOCK_IDS = 1 << 16
ROWS_AT_ONCE = 256  # documents whose ids wait to be written
READ_IDS = 1 << 20  # ids that a reader hands on at once, unless one document holds more
KNOWN_PIECES = 1_600_000
LONGEST_KNOWN = 64  # characters of a piece worth remembering

BLANK_BEFORE_SPACE = re.compile(r"\s ")
ASCII_BLANKS_BEFORE_SPACE = [b + " " for b in " \n\t\r\x0b\x0c\x1c\x1d\x1e\x1f"]
SPACE_AFTER_WORD = re.compile(r"(?<=\S) ")
#: A word of Latin letters, and what follows it if that surely isn't a letter.
WORD_AND_TAIL = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([\x00-@\[-`{-\x7f].*)?", re.DOTALL)


def byte_signs() -> list[str]:
    """The visible character that stands for each byte in a byte-level vocabulary."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = (chr(256 + i) for i in range(256 - len(visible)))
    return [chr(b) if b in visible else next(rest) for b in range(256)]


class Pieces(dict):
    """Ids of pieces that follow a space, found when first asked for."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.tails = {None: b""}
        self.before: dict[str, bytes] = {}
        self.packed = [i.to_bytes(4, "little") for i in range(max(tokenizer.get_vocab().values()) + 1)]
        signs = byte_signs()
        self.space = signs[ord(" ")]
        self.letters = {c: "".join(signs[b] for b in chr(c).encode()) for c in range(0xC0, 0x100)}

    def encode(self, text: str) -> bytes:
        return b"".join([self.packed[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def __missing__(self, piece: str) -> bytes:
        found = None if piece in self.before else WORD_AND_TAIL.fullmatch(piece)
        if piece in self.before:
            ids = self.before[piece]
        elif found:
            # A word is one unit of the vocabulary's pattern, so only its merges are needed.
            word, tail = found.groups()
            if tail:
                if tail not in self.tails:
                    self.tails[tail] = self.encode(tail)
                ids = self[word] + self.tails[tail]
            else:
                signs = self.space + (word if word.isascii() else word.translate(self.letters))
                ids = b"".join([self.packed[t.id] for t in self.tokenizer.model.tokenize(signs)])
        else:
            ids = self.encode(" " + piece)
        if len(piece) <= LONGEST_KNOWN:
            self[piece] = ids
        return ids

    def forget(self) -> None:
        """Keep only the pieces of late when too many are known."""
        if len(self) + len(self.tails) > KNOWN_PIECES // 2:
            self.before = dict(self)
            self.clear()
            self.tails = {None: b""}


def has_blank_before_space(text: str) -> bool:
    if text.isascii():  # plain searches are faster than the pattern
        return any(blanks in text for blanks in ASCII_BLANKS_BEFORE_SPACE)
    return BLANK_BEFORE_SPACE.search(text) is not None


class Encoder:
    """Turns texts into ids, and remembers the ids of pieces between spaces.

    Byte-level vocabularies that split words with their built-in pattern always
    begin a new token at a space after a visible character.  Such pieces have
    the same ids in every text.  With any other vocabulary whole texts are
    encoded.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary)
        self.pieces = Pieces(tokenizer)
        parts = json.loads(vocabulary)
        splitter, model = parts.get("pre_tokenizer") or {}, parts["model"]
        self.by_piece = (
            model["type"] == "BPE"
            and not any(model.get(x) for x in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix"))
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space", True)
            and parts.get("normalizer") is None
            # Tokens that stand for themselves must not reach over a space or into a word.
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or WORD_AND_TAIL.match(t["content"]) or " " in t["content"] for t in parts["added_tokens"])
        )

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        if not self.by_piece:
            return self.pieces.encode(text)
        self.pieces.forget()
        first, *rest = SPACE_AFTER_WORD.split(text) if has_blank_before_space(text) else text.split(" ")
        return self.pieces.encode(first) + b"".join(map(self.pieces.__getitem__, rest))


_encoders: dict[int, Encoder] = {}


def encoder(vocabulary: str) -> Encoder:
    """The encoder of a vocabulary; a Python worker keeps it for its next tasks."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(vocabulary)
    return _encoders[key]


def to_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """The planes of a block, lowest first, without those that are zero from some height on."""
    rows = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    if plane_bits == 1:
        rows = np.packbits(np.unpackbits(rows, axis=1, bitorder="little").reshape(4, -1, 8).transpose(0, 2, 1).reshape(32, -1), axis=1)
    used = np.flatnonzero(rows.any(axis=1))
    return [row.tobytes() for row in rows[: used[-1] + 1 if len(used) else 0]]


def from_planes(planes: list[bytes], n_ids: int, plane_bits: int) -> np.ndarray:
    """The block that :func:`to_planes` has taken apart."""
    rows = np.zeros((32 // plane_bits, -(-n_ids * plane_bits // 8)), np.uint8)
    for row, plane in zip(rows, planes, strict=False):
        row[:] = np.frombuffer(plane, np.uint8)
    if plane_bits == 1:
        bits = np.unpackbits(rows, axis=1, count=n_ids)
        rows = np.packbits(bits.reshape(4, 8, n_ids).transpose(0, 2, 1), axis=2, bitorder="little").reshape(4, n_ids)
    return np.ascontiguousarray(rows.T).view("<u4").reshape(-1)


def as_stream(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


class FileWriter:
    """Writes one file of ids, holding no more than a block of them and the table of documents."""

    def __init__(self, out, plane_bits: int, block_ids: int):
        self.out, self.plane_bits, self.block_ids = out, plane_bits, block_ids
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.waiting, self.n_waiting = [], 0
        self.index = {"start": [], "n_ids": [], "plane_bits": [], "sizes": []}
        self.documents = []
        self.n_ids = self.n_docs = 0
        out.write(MAGIC)

    def add(self, doc_ids: pa.Array, ids: list[bytes]) -> None:
        """Append documents with their ids (little-endian 32-bit integers)."""
        sizes = [len(x) // 4 for x in ids]
        self.documents.append(pa.table({"doc_id": doc_ids, "n_tokens": pa.array(sizes, pa.int64())}))
        self.waiting += ids
        self.n_waiting += sum(sizes)
        self.n_ids += sum(sizes)
        self.n_docs += len(ids)
        if self.n_waiting >= self.block_ids:
            self.write_blocks(whole_only=True)

    def write_blocks(self, whole_only: bool) -> None:
        every = np.frombuffer(b"".join(self.waiting), "<u4")
        end = len(every) - len(every) % self.block_ids if whole_only else len(every)
        for at in range(0, end, self.block_ids):
            block = every[at : min(at + self.block_ids, end)]
            planes = [self.compressor.compress(p) for p in to_planes(block, self.plane_bits)]
            entry = {"start": self.out.tell(), "n_ids": len(block), "plane_bits": self.plane_bits, "sizes": [len(p) for p in planes]}
            for name, value in entry.items():
                self.index[name].append(value)
            for plane in planes:
                self.out.write(plane)
        self.waiting, self.n_waiting = [every[end:].tobytes()], len(every) - end

    def finish(self) -> None:
        self.write_blocks(whole_only=False)
        types = {"start": pa.int64(), "n_ids": pa.int64(), "plane_bits": pa.int8(), "sizes": pa.list_(pa.int64())}
        places = []
        for table in (pa.concat_tables(self.documents), pa.table({k: pa.array(v, types[k]) for k, v in self.index.items()})):
            places.append(self.out.tell())
            self.out.write(as_stream(table))
        self.out.write(struct.pack("<QQ", *places) + MAGIC)


class FileReader:
    """Reads a file of ids by its index."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        source.seek(size - 16 - len(MAGIC))
        footer = source.read(16 + len(MAGIC))
        if footer[16:] != MAGIC:
            raise ValueError("not a whole file of token ids")
        documents, index = struct.unpack("<QQ", footer[:16])
        self.documents = self.table(documents, index)
        self.index = self.table(index, size - len(footer)).to_pylist()

    def table(self, start: int, end: int) -> pa.Table:
        self.source.seek(start)
        return pa.ipc.open_stream(self.source.read(end - start)).read_all()

    def block(self, number: int) -> np.ndarray:
        """The ids of one block."""
        entry = self.index[number]
        self.source.seek(entry["start"])
        packed = self.source.read(sum(entry["sizes"]))
        places = np.cumsum([0, *entry["sizes"]]).tolist()
        planes = [zstandard.decompress(packed[a:b]) for a, b in zip(places[:-1], places[1:], strict=True)]
        return from_planes(planes, entry["n_ids"], entry["plane_bits"])

    def texts(self) -> Iterator[tuple[pa.Table, list[bytes]]]:
        """Documents in order, some at a time, with their ids."""
        held, next_block, at = b"", 0, 0
        sizes = self.documents["n_tokens"].to_numpy()
        while at < len(sizes):
            ends = np.cumsum(sizes[at:])
            count = max(1, int(np.searchsorted(ends, READ_IDS, side="right")))
            needed, parts, have = int(ends[count - 1]) * 4, [held], len(held)
            while have < needed:
                parts.append(self.block(next_block).tobytes())
                have += len(parts[-1])
                next_block += 1
            every = b"".join(parts)
            places = [0, *(ends[:count] * 4).tolist()]
            yield self.documents.slice(at, count), [every[a:b] for a, b in zip(places[:-1], places[1:], strict=True)]
            held, at = every[needed:], at + count


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_files(
    docs: DataFrame, vocabulary: str, end_id: int, folder: str | None = None, plane_bits: int = 8, block_ids: int = BLOCK_IDS
) -> DataFrame:
    """Encode every text and write the ids in ascending order of ``doc_id``; returns one row per file.

    ``vocabulary`` is the text of a ``tokenizers`` file, ``end_id`` follows each
    document, and ``folder`` defaults to a new one that all executors share.
    The rows hold ``file``, ``first_doc_id``, ``n_docs``, ``n_ids`` and ``start``, the
    number of ids in all files before.  Null texts count as empty, a null id comes
    first, and rows with equal ids follow each other by text.  A text is encoded
    as a whole, so a task needs memory for its longest one.  No rows give no files.
    """
    folder = folder or f"{shared_folder(docs.sparkSession).rstrip('/')}/ids-{uuid.uuid4().hex}"
    id_type = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        head = next(batches, None)
        if head is None:
            return
        system, root = opened(folder)
        system.create_dir(root)
        name = f"{uuid.uuid4().hex}.ids"
        with system.open_output_stream(f"{root}/{name}") as out:
            writer = FileWriter(out, plane_bits, block_ids)
            encode = encoder(vocabulary).encode
            for batch in chain([head], batches):
                for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                    some = batch.slice(at, ROWS_AT_ONCE)
                    writer.add(some["doc_id"], [encode(text.as_py()) + end for text in some["text"]])
            writer.finish()
        yield pa.RecordBatch.from_pydict({
            "file": [f"{folder}/{name}"], "first_doc_id": head["doc_id"].slice(0, 1), "n_docs": [writer.n_docs], "n_ids": [writer.n_ids],
        })

    texts = docs.select("doc_id", text_of(docs).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = stored(ordered.mapInArrow(write, f"file string, first_doc_id {id_type}, n_docs long, n_ids long"))
    # One row per file: few enough to number in one task.
    before = Window.orderBy("first_doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_files(files: DataFrame) -> DataFrame:
    """Every document in the files that :func:`write_files` lists: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of ids of all documents before it, and ``ids`` holds
    its ids with the end id, as little-endian 32-bit integers.
    """
    id_type = files.schema["first_doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
                system, path = opened(file)
                with system.open_input_file(path) as source:
                    for documents, ids in FileReader(source).texts():
                        sizes = documents["n_tokens"].to_numpy()
                        starts = start + np.cumsum(sizes) - sizes
                        start += int(sizes.sum())
                        yield from pa.table({
                            "doc_id": documents["doc_id"], "start": starts, "n_tokens": sizes, "ids": pa.array(ids, pa.binary()),
                        }).combine_chunks().to_batches()

    # A file is one row here and much work: deal the files over as many tasks.
    count = max(1, files.count())
    return files.select("file", "start").repartition(count, "file").mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids binary")
