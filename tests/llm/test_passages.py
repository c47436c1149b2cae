"""Repeated passages against a plain implementation."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from profilekit.llm.passages import remove_repeated_passages
from profilekit.llm.words import WHITE_SPACE, find_words


def plain(rows, width):
    """Ids must be unique and not null."""
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            if window in seen:
                gone.update(range(i, i + width))
            seen.add(window)
        out[doc] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    return out


@pytest.mark.parametrize(("width", "letters"), [(20, 500), (5, 3), (3, 2)])
def test_same_as_plain(spark, width, letters):
    rng = random.Random(width)
    word = lambda: rng.choice("äbcdefg h") * rng.randint(1, 12) + str(rng.randrange(letters))
    passage = [word() for _ in range(60)]
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "same " * 100), (4, "same " * 19), (5, "ab " * 50 + "x"), (6, " ".join(passage))]
    for i in range(7, 120):
        words = [word() for _ in range(rng.randint(0, 90))]
        if i % 3 == 0:
            a, n = rng.randrange(40), rng.randint(width - 1, 40)
            words[len(words) // 2 : len(words) // 2] = passage[a : a + n]
        rows.append((i, rng.choice([" ", "\n", " \x0b"]).join(words)))
    rows += [(i + 1000, text) for i, text in rows[::4]]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_words int").repartition(5)
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeated_passages(docs, width).collect()}
    assert got == plain(rows, width)


def test_null_ids_repeated_rows_and_no_rows(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, "a")], "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(docs).collect()))
    assert got == [(0, 0), (1, 30), (1, 30), (2, 0)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_word_names_tell_words_apart():
    words = [b"a", b"a\0", b"abcdefgh", b"abcdefgh\0", b"abcdefghi", b"b" * 300, b"b" * 301, "é".encode()]
    found = find_words([b" ".join(words), b"", b"\n" + words[2] + b"  " + words[5]], WHITE_SPACE)
    names = found.names()
    assert len(np.unique(names[: len(words)])) == len(words)
    assert list(found.first) == [0, 8, 8, 10]
    assert list(names[8:]) == [names[2], names[5]]
