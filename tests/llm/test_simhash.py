"""SimHash fingerprints and near-duplicate groups against plain implementations."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from profilekit.llm import simhash
from profilekit.llm.components import connected_components


def plain_fingerprint(text, k=4):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits):
    """prints: id -> fingerprint."""
    root = {i: i for i in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= bits:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in prints}


def test_documents_as_plain(spark):
    rng = random.Random(5)
    words = ["Straße", "the", "Fox", "ran", "ÄPFEL", "x", "over", "hills", "and", "far"]
    rows = [(1, None), (2, ""), (3, "one"), (4, "One  two\tthree"), (5, " \n")]
    rows += [(10 + i, " ".join(rng.choices(words, k=rng.randint(3, 200)))) for i in range(60)]
    for i, text in list(rows[5:40]):
        changed = text.split()
        changed[len(changed) // 2] = "other"
        rows += [(i + 100, text.upper() if text.isascii() else text), (i + 200, " ".join(changed))]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, component_id int").repartition(4)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    groups = plain_components(prints, 4)
    assert got == {i: (prints[i], groups[i]) for i in prints}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_no_pair_is_missed_at_the_anchors(spark, monkeypatch):
    """Planted neighbours at 0 to 6 bits, with groups so large that they are dealt out in blocks."""
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rng = np.random.default_rng(3)
    prints = {}
    for i in range(60):
        base = int(rng.integers(0, 2**63)) * 2 + 1
        for d in range(7):
            flipped = base
            for b in rng.choice(64, d, replace=False):
                flipped ^= 1 << int(b)
            prints[len(prints)] = flipped
    for _ in range(150):
        prints[len(prints)] = 5 ^ 1 << int(rng.integers(64)) ^ 1 << int(rng.integers(64))
    rows = [(i, p - 2**64 if p >= 2**63 else p) for i, p in prints.items()]
    frame = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    monkeypatch.setattr(simhash, "fingerprints", lambda *a: frame)
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(frame.withColumn("text", F.lit(""))).collect()}
    assert got == plain_components(prints, 4)


def test_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (4, "a b c d e"), (3, "A b c d e"), (None, "q"), (3, "q r")], "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {(None, 3), (4, 3), (3, 3), (None, None)}
    kept = simhash.keep_one_of_each(docs.withColumns({"own": F.lit(1), "n": F.lit(2)}))
    assert sorted(tuple(r) for r in kept.where("doc_id is not null").collect()) == [(3, "A b c d e", 1, 2)]
    assert {r.text for r in kept.where("doc_id is null").collect()} == {"a b c d e", "q"}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]}
