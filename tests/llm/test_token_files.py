"""Token files: what is read back equals what the tokenizers library gives."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from profilekit.llm.token_files import perfect_hash, write_token_files

FOLDER = Path(os.environ["TOKENIZER_DIR"])


def read_back(files, keys):
    return {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in files.read(keys).collect()}


def expected(name, docs):
    tokenizer, out, start = Tokenizer.from_file(str(FOLDER / name)), {}, 0
    tokenizer.encode_special_tokens = True
    for key, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        out[key] = (start, ids)
        start += len(ids)
    return out


def test_round_trip(spark):
    rng = random.Random(5)
    parts = ["The", "cat's", "don't", "42", "é", "é", "́x", "日本", "ΑΣ", "ǅ", "...", "a,b", "<|endoftext|>", " ", "​", "\x1f", "\x85", "naïve", "𝒳", "ﬁ"]
    text = lambda n: "".join(rng.choice(parts) + rng.choice(["", " ", "\n", "\t\x0b", "\r\n"]) for _ in range(n))
    docs = [(None, "no key"), *((i, text(rng.randint(0, 40))) for i in range(-50, 250)), (300, None), (301, ""), (302, text(60_000)), (303, "x" * 3000)]
    frame = spark.createDataFrame([(*d, "x") for d in rng.sample(docs, len(docs))], "doc_id long, text string, shard string").repartition(6)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        files = write_token_files(frame, (FOLDER / name).read_text(), bucket_keys=40)
        assert read_back(files, frame) == expected(name, docs)
        assert files.buckets.count() > 3
        some = spark.createDataFrame([(7,), (7,), (9999,), (None,)], "doc_id long")
        assert set(read_back(files, some)) == {7, None}


def test_repeated_keys_and_no_rows(spark):
    definition = (FOLDER / "word_bpe_49k.json").read_text()
    frame = spark.createDataFrame([(1, "same"), (1, "same"), (1, "other words"), (2, "end")], "doc_id long, text string")
    files = write_token_files(frame, definition)
    got = read_back(files, frame)
    assert set(got) == {1, 2} and got[1][0] == 0
    assert got[2][0] == 7
    assert read_back(write_token_files(frame.limit(0), definition), frame) == {}


def test_perfect_hash_has_no_gaps():
    keys = np.random.default_rng(1).integers(0, 2**64, (50_000, 2), dtype=np.uint64)
    levels, numbers = perfect_hash(keys)
    assert np.array_equal(np.sort(numbers), np.arange(len(keys)))
    assert sum(map(len, levels)) < 6 * len(keys)
