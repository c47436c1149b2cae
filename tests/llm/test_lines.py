"""Template lines on small made-up documents."""

from __future__ import annotations

import random

import pytest

from profilekit.llm.lines import drop_template_lines


def test_recurring_templates_go_and_copies_stay(spark):
    rng = random.Random(6)
    prose = lambda: " ".join(f"{rng.choice('abcdefgh')}{''.join(rng.choices('aeioulnrst', k=6))}" for _ in range(rng.randint(5, 12)))
    names = ["anna", "ben", "carla", "dora"] + ["".join(rng.choices("xyzuvw", k=5)) for _ in range(40)]
    rows, expected = [], {}
    for i in range(40):
        lines = [prose() for _ in range(6)]
        expected[i] = "\n".join([*lines[:3], f"Page {i}", "", *lines[3:]])
        rows.append((i, "\n".join([f"Posted here by {names[i]} on page {i} of this site", *lines[:3], "Thanks.", f"Page {i}", "", *lines[3:], "Terms 2024", f"All rights reserved since {1990 + i}"]), "x"))
    copy = "\n".join(prose() for _ in range(5))
    rows += [(100 + i, copy, "x") for i in range(30)] + [(200, None, None), (201, "", ""), (None, "one line of its own", None)]
    expected |= {100 + i: copy for i in range(30)} | {200: None, 201: "", None: "one line of its own"}
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string").repartition(5)
    out = drop_template_lines(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == expected
    assert drop_template_lines(docs.limit(0)).count() == 0


def kept_lines(spark, rows):
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(4)
    return {r.doc_id: r.text for r in drop_template_lines(docs).collect()}


def test_copies_and_repeats_do_not_protect_a_line(spark):
    rng = random.Random(7)
    prose = lambda n=40: " ".join("".join(rng.choices("aeioulnrst", k=7)) for _ in range(n))
    shared, often = "Subscribe to our letter for more news", "Read the terms of use before you go on"
    copy = prose() + "\n" + prose()
    texts = [prose() for _ in range(30)]
    rows = [f"{shared}\n{x}" for x in texts] + [f"{shared}\n{copy}"] * 150
    rows += [f"{often}\n{x}\n{often}\n{often}" for x in texts]
    got = kept_lines(spark, rows)
    assert got == dict(enumerate(texts + [copy] * 150 + texts))


def test_a_line_that_is_most_of_each_text_goes(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("aeioulnrst", k=7)) for _ in range(n))
    shared, texts = prose(90), [prose(10) for _ in range(12)]
    edited = [prose(12) for _ in range(10)]
    near = ["\n".join([*edited[:i % 10], edited[i % 10] + " " + prose(1), *edited[i % 10 + 1:]]) for i in range(60)]
    assert kept_lines(spark, [f"{x}\n{shared}" for x in texts] + near) == dict(enumerate(texts + near))


@pytest.mark.parametrize("width", [8, 12, 20, 30, 60])
def test_pages_that_are_mostly_boilerplate(spark, width):
    rng = random.Random(width)
    prose = lambda n: " ".join("".join(rng.choices("aeioulnrst", k=7)) for _ in range(n))
    shared, texts = [prose(width) for _ in range(3)], [prose(25) for _ in range(60)]
    copy = [prose(30) for _ in range(4)]
    rows = ["\n".join([shared[0], text, *shared[1:]]) for text in texts] + ["\n".join([*copy, *shared])] * 40
    assert kept_lines(spark, rows) == dict(enumerate(texts + ["\n".join(copy)] * 40))


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choices("aeioulnrst", k=7)) for _ in range(n))
    shared, texts = prose(9), [prose(20) for _ in range(30)]
    rows = [(i // 2, f"{shared}\n{t}" if i % 2 else f"{t}\n{t[::-1]}", "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone_lines string")
    expected = sorted(t if i % 2 else f"{t}\n{t[::-1]}" for i, t in enumerate(texts))
    assert sorted(r.text for r in drop_template_lines(docs).collect()) == expected
