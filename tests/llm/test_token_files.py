"""Files of token ids: exact round trips, order, and odd rows.  All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from retail_spark.llm import token_files

END = 2


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def whole(vocabulary: str, texts: list[str]) -> list[list[int]]:
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_str(vocabulary).encode_batch(texts, add_special_tokens=False)]


def as_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_pieces_have_the_ids_of_whole_texts(vocabulary):
    draw = random.Random(4)
    bits = [" ", "  ", "\n", "\t ", " ", "　 ", "\x1c", "\x85 ", "it's", "word", "Word", "42", "...", "été", "漢字", "<|endoftext|>", "\U0001f600", "Ġ"]
    texts = ["", " ", "a", " a", "a ", *["".join(draw.choices(bits, k=draw.randint(1, 30))) for _ in range(3000)]]
    encoder = token_files.Encoder(vocabulary)
    assert encoder.by_piece
    want = whole(vocabulary, texts)
    assert [as_ids(encoder.encode(x)) for x in texts] == want
    assert [as_ids(encoder.encode(x)) for x in texts] == want  # now with all pieces known


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_planes_are_exact(plane_bits):
    draw = np.random.default_rng(5)
    for top in (1, 2, 300, 50_257, 1 << 32):
        for size in (1, 7, 8, 1000):
            ids = draw.integers(0, top, size).astype("<u4")
            assert (token_files.from_planes(token_files.to_planes(ids, plane_bits), size, plane_bits) == ids).all()


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_documents_come_back_in_order(spark, vocabulary, plane_bits):
    draw = random.Random(6)
    texts = {i * 7 - 100: " ".join(draw.choices(["alpha", "beta", "gamma,", "delta\n"], k=draw.randint(0, 60))) for i in range(300)}
    texts[5] = "long text " * 20_000
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    files = token_files.write_files(docs, vocabulary, END, plane_bits=plane_bits, block_ids=1000)
    found = sorted(token_files.read_files(files).collect())
    at = 0
    for row, doc_id, ids in zip(found, sorted(texts), whole(vocabulary, [texts[i] for i in sorted(texts)]), strict=True):
        assert (row.doc_id, row.start, row.n_tokens, as_ids(row.ids)) == (doc_id, at, len(ids) + 1, [*ids, END])
        at += row.n_tokens
    totals = files.selectExpr("sum(n_ids)", "sum(n_docs)").first()
    assert tuple(totals) == (at, len(texts))


def test_one_block_can_be_read_alone(spark, vocabulary):
    docs = spark.createDataFrame([(1, "one two three " * 500)], "doc_id long, text string")
    file = token_files.write_files(docs, vocabulary, END, block_ids=100).first()
    system, path = token_files.opened(file.file)
    with system.open_input_file(path) as source:
        reader = token_files.FileReader(source)
        assert reader.block(3).tolist() == whole(vocabulary, ["one two three " * 500])[0][300:400]


def test_odd_rows(spark, vocabulary):
    rows = [(2, None, 1), (1, "b", 1), (1, "a", 1), (1, "a", 1), (None, "no id", 1), (3, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")  # the last name clashes with one in use
    found = sorted(token_files.read_files(token_files.write_files(docs, vocabulary, END)).collect(), key=lambda r: r.start)
    one = lambda text: [*whole(vocabulary, [text])[0], END]
    assert [(r.doc_id, as_ids(r.ids)) for r in found] == [(None, one("no id")), (1, one("a")), (1, one("a")), (1, one("b")), (2, [END]), (3, [END])]
    assert token_files.read_files(token_files.write_files(docs.where("false"), vocabulary, END)).collect() == []


def test_cut_files_are_refused(tmp_path):
    path = tmp_path / "cut.ids"
    path.write_bytes(token_files.MAGIC + b"\0" * 50)
    system, name = token_files.opened(str(path))
    with system.open_input_file(name) as source, pytest.raises(ValueError, match="not a whole file"):
        token_files.FileReader(source)
