"""Byte-level BPE against the tiktoken library, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from profilekit.llm.bpe import SPLIT_PATTERN, Encoder, decode, encode, read_ranks


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def made_up_texts():
    rng = random.Random(1)
    letters = "aaabeeehinorstt   ..,'é漢😀\n\t0179§ßsS"
    return [None, "", " ", "\n\n  x", "<|endoftext|> it's we'll", "a" * 5000, "ab" * 3000 + "!", "the " * 50, *("".join(rng.choices(letters, k=rng.randint(1, 400))) for _ in range(150))]


def test_same_ids_as_the_library_and_back(spark, ranks):
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, 3) for i, t in rows], "doc_id long, text string, token_ids int").repartition(3)
    tokens = encode(docs, ranks)
    assert tokens.columns == ["doc_id", "token_ids"]
    assert {r.doc_id: r.token_ids for r in tokens.collect()} == {i: library.encode_ordinary(t or "") for i, t in rows}
    assert {r.doc_id: bytes(r.text).decode() for r in decode(tokens, ranks).collect()} == {i: t or "" for i, t in rows}
    assert encode(docs.limit(0), ranks).count() == 0


def test_lower_ranks_that_appear_late_go_first():
    """With these ranks a merge can make a pair that ranks before the one it came from."""
    ranks = {bytes([c]): i for i, c in enumerate(range(97, 101))} | {b"cab": 4, b"ab": 5, b"bc": 6, b"abc": 7, b"ca": 8, b"aa": 9, b"aaa": 10}
    library = tiktoken.Encoding("test", pat_str=r"\w+", mergeable_ranks=ranks | {b"e": 11}, special_tokens={})
    rng = random.Random(2)
    for _ in range(500):
        text = "".join(rng.choices("abcd", k=rng.randint(1, 30)))
        assert list(Encoder(ranks).merge(text.encode())) == library.encode_ordinary(text)
