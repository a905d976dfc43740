"""Spelling variants against a comparison of all words, and on odd rows.  All words are made up."""

from __future__ import annotations

import random

from retail_spark.llm import spelling


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain_groups(n: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in n if abs(len(v) - len(w)) < 2 and edits(v, w) == 1] for w in n}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-n[v], v), default=None)
        form[word] = best if best and n[best] >= 5 * n[word] else None
    out = {}
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, n[word], len(near[word]), n.get(form[word]))
    return out


def test_groups_equal_comparison_of_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 20)  # so that blocks are cut into pieces
    draw = random.Random(3)
    n = {}
    for _ in range(60):
        word = "".join(draw.choice("aeklmnorstéßÉ") for _ in range(draw.randint(6, 9)))
        n[word] = draw.choice([5, 25, 125, 700])
        for _ in range(8):
            at, new = draw.randrange(len(word)), draw.choice(["", "a", "n", "é"])
            word = word[:at] + new + word[at + draw.randint(0, 1) :]
            if len(word) >= 6:
                n[word] = draw.choice([5, 25, 125])
    found = spelling.group_variants(spark.createDataFrame(list(n.items()), "word string, n long")).collect()
    assert {r.word: tuple(r)[1:2] + tuple(r)[2:] for r in found} == plain_groups(n)
    assert any(r.form and r.form != r.root for r in found)


def test_words_of_odd_texts(spark):
    long_word = "lo" * 3000
    rows = [
        (1, "Havelock havelock, HAVELOCK; havelock-havelock 5havelock5 short", 1), (2, None, 1), (3, "", 1), (None, "Havelok " * 5, 1),
        (4, "havelok Ängström ängström", None), (5, f"{long_word} " * 25 + f"{long_word}x " * 5, 1), (6, "havelock " * 30, 1), (6, "havelock " * 30, 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")  # the last name clashes with one in use
    found = {r.word: tuple(r)[1:] for r in spelling.group_spellings(docs).collect()}
    assert found == {
        "havelock": (None, "havelock", 66, 1, None), "havelok": ("havelock", "havelock", 6, 1, 66),
        long_word: (None, long_word, 25, 1, None), long_word + "x": (long_word, long_word, 5, 1, 25),
    }
    assert spelling.group_spellings(docs.where("false")).collect() == []


def test_swapped_letters_are_two_edits():
    assert not spelling.one_edit_apart("letter", "lettre")
    assert not spelling.one_edit_apart("letter", "letter")
    assert spelling.one_edit_apart("letter", "leter") and spelling.one_edit_apart("leter", "letter")
    assert spelling.one_edit_apart("letter", "latter") and spelling.one_edit_apart("letter", "letters")
