"""Languages of made-up pages whose markup sometimes lies."""

from __future__ import annotations

import random

from profilekit.llm.language import identify_languages

WORDS = {"en": "the and of which there would people".split(), "de": "der und nicht über schön Straße eine".split(), "fr": "les très avec être où français nous".split()}


def test_pages_by_all_evidence(spark):
    rng = random.Random(3)
    text = lambda lang, n: " ".join(rng.choices(WORDS[lang], k=n))
    docs = spark.createDataFrame([(i, text(lang, 60), lang) for i in range(60) for lang in WORDS] + [(1, None, "en"), (2, "x", None)], "doc_id long, text string, lang string")
    rows, truth = [], {}
    for i in range(150):
        lang = list(WORDS)[i % 3]
        declared = lang if i % 10 else "en"
        rows.append((i, f"http://{lang}{i % 4}.example.{lang}/", f"<html lang='{declared}'><script>the and of</script><p>{text(lang, 30)}</p></html>", "x"))
        truth[i] = lang
    rows += [(900, "http://de1.example.de/x", None, "x"), (901, "http://new.example.fr/", "", None)]
    truth |= {900: "de", 901: "fr"}
    pages = spark.createDataFrame([*rows, (902, None, None, None)], "page_id long, url string, html string, text string")
    got = {r.page_id: r.language for r in identify_languages(pages, docs).collect()}
    assert got.pop(902) in WORDS
    assert got == truth
    unclosed = [(1, "<" * 1_000_000 + text("de", 30)), (2, text("fr", 30) + "<script>" * 100_000), (3, "<html " * 100_000), (4, "<!-- the <b> and -->" + text("de", 30))]
    pages = spark.createDataFrame(unclosed, "page_id long, html string").selectExpr("*", "null as url")
    got = {r.page_id: r.language for r in identify_languages(pages, docs).collect()}
    assert (got[1], got[2], got[4]) == ("de", "fr", "de")
    pages = spark.createDataFrame([*rows, (902, None, None, None)], "page_id long, url string, html string, text string")
    assert identify_languages(pages.limit(0), docs).count() == 0
    assert {r.language for r in identify_languages(pages, docs.limit(0)).collect()} == {None}
