"""Benchmark phrases in documents against a plain search."""

from __future__ import annotations

import random
import re
import time

from profilekit.llm.contamination import contamination_report, find_contamination, without_contamination


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain(docs, items, width):
    phrases = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - width + 1) if w else 0):
            phrases.setdefault(tuple(w[i : i + width]), set()).add(str(item))
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(p) for p in phrases}:
            for i in range(len(w) - size + 1):
                if own := phrases.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= own
        out[doc] = (len(w), len(hit), sorted(found), bool(hit))
    return out


def test_same_as_plain(spark):
    rng = random.Random(4)
    vocabulary = ["the", "of", "Été", "x1", "an", "Über", "fox", *(f"w{i}" for i in range(60))]
    text = lambda n: rng.choice([" ", ", ", "-\n"]).join(rng.choices(vocabulary, k=n))
    items = [(i, text(rng.randint(0, 25))) for i in range(30)] + [(100, None), (101, ""), (102, "w1"), (103, "the THE"), (104, "the " * 12), (105, "missing fox"), (12, "fox an x1")]
    docs = [(0, None), (1, ""), (2, "!?"), (3, "the " * 40), (4, "The. The!")]
    for i in range(5, 90):
        item = (rng.choice(items)[1] or "").upper().replace("É", "é").replace("Ü", "ü")
        docs.append((i, " ".join([text(rng.randint(0, 60)), item, text(5)])))
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n_words int").repartition(4)
    tests = spark.createDataFrame(items, "item_id long, text string")
    expected = plain(docs, items, 10)
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in contamination_report(frame, tests).collect()}
    assert got == expected
    clean = without_contamination(frame, tests)
    assert clean.columns == frame.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, x in expected.items() if not x[3]}


def test_near_matches_null_ids_and_no_rows(spark):
    tests = spark.createDataFrame([(1, "a b c d e f g h i j")], "item_id long, text string")
    docs = spark.createDataFrame([(None, "a b c d e f g h i j"), (1, "a b c d x e f g h i j"), (2, "j i h g f e d c b a")], "doc_id long, text string")
    matches = find_contamination(docs, tests)
    assert {(r.doc_id, r.exact) for r in matches.collect()} == {(None, True), (1, False)}
    assert contamination_report(docs.limit(0), tests).count() == 0
    assert {r.contaminated for r in contamination_report(docs, tests.limit(0)).collect()} == {False}


def test_items_without_an_id(spark):
    tests = spark.createDataFrame([(None, "a b c d e f g h i j k"), (None, "two words"), (None, "one")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "x a b c d e f g h i j"), (2, "these two words"), (3, "one"), (4, "clean")], "doc_id long, text string")
    assert {r.doc_id: (r.n_hit, r.contaminated) for r in contamination_report(docs, tests).collect()} == {1: (10, True), 2: (2, True), 3: (1, True), 4: (0, False)}
    assert [r.doc_id for r in without_contamination(docs, tests).collect()] == [4]


def test_rows_that_share_an_id_are_judged_each(spark):
    tests = spark.createDataFrame([(1, "a b c d e f g h i j")], "item_id long, text string")
    part, whole = "a b c d e f and more", "x a b c d e f g h i j"
    docs = spark.createDataFrame([(1, part), (1, part), (2, part), (2, whole), (2, whole), (None, whole), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in contamination_report(docs, tests).collect())
    assert got == [(0, 0, 0), (0, 11, 10), (1, 8, 0), (1, 8, 0), (2, 8, 0), (2, 11, 10), (2, 11, 10)]
    assert sorted((r.doc_id or 0, r.text or "") for r in without_contamination(docs, tests).collect()) == [(0, ""), (1, part), (1, part), (2, part)]


def test_a_million_words_of_two_kinds(spark):
    tests = spark.createDataFrame([(1, "the of " * 6), (2, "of of the the of of the the of of the")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "the of " * 500_000)], "doc_id long, text string")
    contamination_report(docs.limit(0), tests).collect()
    begin = time.monotonic()
    found = contamination_report(docs, tests).first()
    assert (found.n_words, found.n_hit, found.item_ids) == (1_000_000, 1_000_000, ["1"])
    assert time.monotonic() - begin < 60
