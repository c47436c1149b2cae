"""Quality counts against plain ones, and outliers among made-up documents."""

from __future__ import annotations

import random
import re

from profilekit.llm.quality import judge_quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_and_outliers(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("aeiénrstlü", k=rng.randint(2, 9)))
    prose = lambda n: "".join(word() + rng.choice([" "] * 9 + ["\n"]) for _ in range(n))
    rows = [(i, prose(rng.randint(20, 400)), rng.choice(["en", None]), "a") for i in range(300)]
    junk = [(1000 + i, " ".join(word() + "$$$#" for _ in range(80)), "en", "a") for i in range(20)]
    odd = [(2000, None, "en", "a"), (2001, "", None, None), (2002, "one\none\n \n\none two", "en", "b"), (2003, "a b c d e f " * 9, "en", "a"), (2004, prose(50), "de", "few")]
    docs = spark.createDataFrame(rows + junk + odd, "doc_id long, text string, lang string, source string").repartition(4)
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert {i: tuple(r[1:6]) for i, r in got.items()} == {i: plain(t) for i, t, *_ in rows + junk + odd}
    assert all(got[i].kept for i, *_ in rows)
    assert not any(got[i].kept or got[i].base_failed for i, *_ in junk)
    assert [got[i].base_failed for i, *_ in odd] == [True, True, True, True, False]
    assert got[2004].kept
    assert judge_quality(docs.limit(0)).count() == 0


def test_small_groups_are_judged_by_wider_ones(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("aeinrstl", k=rng.randint(2, 9)))
    prose = lambda: " ".join(word() for _ in range(rng.randint(20, 400)))
    junk = lambda: " ".join(word() + "$$$#" for _ in range(80))
    rows = [(i, prose(), "en", f"s{i % 30}") for i in range(120)] + [(200 + i, prose(), f"l{i}", None) for i in range(10)]
    bad = [(1000 + i, junk(), "en", f"s{i}") for i in range(5)] + [(2000, junk(), "l1", None), (2001, junk(), None, "s1")]
    docs = spark.createDataFrame(rows + bad, "doc_id long, text string, lang string, source string")
    got = judge_quality(docs).collect()
    assert len(got) == len(rows + bad) and all(r.distance is not None for r in got)
    assert {r.doc_id for r in got if not r.kept} == {i for i, *_ in bad}
