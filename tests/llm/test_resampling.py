"""Importance resampling against a plain computation of the same weights and draw."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from profilekit.llm.resampling import resample, run_hashes


def features(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain(docs, target, percent):
    found = {d: features(t) for d, t in docs}
    s, t = Counter(), Counter()
    for _, f in found.values():
        s.update(f)
    for x in target:
        t.update(features(x)[1])
    total_s, total_t = s.total(), t.total()
    out = {}
    for d, (n, f) in found.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (total_s + 10000) / ((s[b] + 1) * (total_t + 10000)))) for b in f)
        h = int(hashlib.sha256(f"42:{'' if d is None else d}".encode()).hexdigest()[:8], 16)
        out[d] = [n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((d for d in out if out[d][0] >= 20), key=lambda d: (-out[d][3], d is not None, d or 0))
    for rank, d in enumerate(able[: percent * len(able) // 100], 1):
        out[d][4] = rank
    return out


def test_run_hashes_of_any_length():
    rng = random.Random(1)
    words = [bytes(rng.choices(range(256), k=rng.choice([1, 3, 60, 127, 128, 129, 400, 5000]))) for _ in range(60)]
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    starts = np.cumsum([0, *(len(w) + 1 for w in words)])
    for n in (1, 2, 3):
        assert run_hashes(data, starts, n).tolist() == [zlib.crc32(b" ".join(words[i : i + n])) for i in range(len(words) - n + 1)]


def test_same_as_plain(spark):
    rng = random.Random(2)
    vocabulary = ["The", "été", "x1", "y" * 200, "日本", *(f"w{i}" for i in range(80))]
    text = lambda n: rng.choice([" ", ", ", "\n-"]).join(rng.choices(vocabulary, k=n))
    docs = [(i, text(rng.randint(0, 60))) for i in range(400)] + [(None, text(30)), (1000, None), (1001, ""), (1002, "?!"), (1003, text(40_000))]
    target = [text(rng.randint(0, 30)) for _ in range(20)] + [None, ""]
    frame = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, weight int").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.doc_id: list(r)[1:] for r in resample(frame, wanted, percent=30).collect()}
    assert got == plain(docs, target, 30)
    assert resample(frame.limit(0), wanted).count() == 0
    assert resample(frame, wanted.limit(0)).count() == len(docs)


def test_repeated_rows_are_ranked_each(spark):
    frame = spark.createDataFrame([(1, "word " * 30)] * 50, "doc_id long, text string")
    assert sorted(r.rank or 0 for r in resample(frame, frame, percent=20).collect()) == [0] * 40 + list(range(1, 11))
