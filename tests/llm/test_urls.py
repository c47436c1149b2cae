"""URL rules and the trees' verdicts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from profilekit.llm.urls import judge_urls


def test_rules_parts_and_learned_verdicts(spark):
    known = [(i, f"http://s{i}.net/a{i}?x={i}&y={i}") for i in range(60)] + [(100 + i, f"https://w.org/fr/page{i}") for i in range(60)]
    cases = {
        500: ("HTTP://A.Example.NET/en/x?q#f", "a.example.net", "/en/x", "example.net/en/", "allow"),
        501: ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        502: ("x://example.com/de/1", "example.com", "/de/1", "example.com/de/", "block"),
        503: ("http://notexample.com/de/", "notexample.com", "/de/", None, None),
        504: ("http://net", "net", "", None, None),
        505: (None, "", "", None, None),
        506: ("no scheme.net/", "", "", None, None),
        507: ("a://b.org?x=c://d.net/", "b.org", "", None, None),
    }
    pages = spark.createDataFrame([(*r, "h") for r in known + [(i, c[0]) for i, c in cases.items()]], "page_id long, url string, host string")
    got = {r.page_id: tuple(r[1:]) for r in judge_urls(pages).collect()}
    assert len(got) == len(known) + len(cases)
    for i, (_, *expected) in cases.items():
        assert list(got[i][:3]) == expected[:3]
        assert got[i][3] == expected[3] or expected[3] is None and got[i][3] in ("allow", "block")
    assert {r.verdict for r in judge_urls(pages.where("page_id > 502")).collect()} == {"allow"}
    assert judge_urls(pages.limit(0)).count() == 0


def test_a_repeated_url_does_not_fill_the_sample(spark):
    urls = [f"http://s{i}.net/a{i}" for i in range(40)] + [f"https://w{i}.org/fr/page{i}" for i in range(40)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    often = pages.orderBy(F.xxhash64("url")).first().url
    new = [(900, "http://net"), (901, "https://w99.org/en/page99")]
    more = spark.createDataFrame([(1000 + i, often) for i in range(200)] + new, "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages.union(more), sample=60).collect()}
    assert (got[900], got[901]) == ("block", "allow")


def test_lexical_features_decide_where_suffixes_say_nothing(spark):
    """Made-up hosts: blocked pages have long numbers and parameters in their URLs, allowed ones do not."""
    rng = random.Random(3)
    bad = lambda host: f"http://{host}/x{rng.randint(10**9, 10**10)}?a={rng.randint(10**7, 10**8)}&b={rng.randint(10**7, 10**8)}"
    good = lambda host: f"http://{host}/{rng.choice(['news', 'about', 'help'])}/{''.join(rng.choices('abcdef', k=rng.randint(5, 12)))}"
    rules = [("block", "spam.com", "/"), ("allow", "fine.org", "/")]
    known = [bad("spam.com") for _ in range(200)] + [good("fine.org") for _ in range(200)]
    others = [(bad("fair.com"), "block"), (good("fair.com"), "allow"), (bad("fair.org"), "block"), (good("fair.org"), "allow"), (good("new.info"), "allow")]
    pages = spark.createDataFrame(list(enumerate([*known, *(u for u, _ in others)])), "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, rules).collect()}
    assert [got[len(known) + i] for i in range(len(others))] == [v for _, v in others]
