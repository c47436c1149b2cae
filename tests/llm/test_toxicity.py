"""The toxicity chain on made-up documents that it has not seen."""

from __future__ import annotations

import random

from profilekit.llm.toxicity import CONTEMPT, INSULTS, score_toxicity, train_toxicity, without_toxic


def made_up(rng, n, first):
    """Invented texts; toxic ones hold insults, and a few labels are wrong."""
    rows = []
    for i in range(first, first + n):
        words, toxic = [f"w{rng.randrange(80)}" for _ in range(rng.randint(5, 80))], i % 5 == 0
        if toxic:
            for w in rng.sample(INSULTS + CONTEMPT, 3):
                words.insert(rng.randrange(len(words)), rng.choice([w, w.upper(), w + "!"]))
        rows.append((i, " ".join(words), int(toxic != (rng.random() < 0.02)), int(toxic)))
    return rows


def test_held_out_documents(spark):
    rng = random.Random(8)
    schema = "doc_id long, text string, toxic int, truth int"
    seen, new = (spark.createDataFrame(made_up(rng, 600, k), schema) for k in (0, 1000))
    chain = train_toxicity(seen, seen.select("doc_id", "toxic"))
    truth = {r.doc_id: r.truth for r in new.collect()}
    assert {r.doc_id: int(r.toxic > 0.5) for r in score_toxicity(new, chain).collect()} == truth
    kept = without_toxic(new, new.select("doc_id", "toxic"))
    assert kept.columns == new.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, t in truth.items() if not t}


def test_rows_are_judged_one_by_one(spark):
    """Invented rows that share an id, or have none, go by their own texts."""
    rows = [(i, " ".join(["w", *INSULTS[:3]] if i % 4 == 0 else ["w", "x"]), i % 4 == 0) for i in range(400)]
    rows += [(None, "w x", False), (None, "w " + " ".join(INSULTS), True), (1, "w " + " ".join(INSULTS), True), (1, "w x " * 200_000, False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    labels = docs.where("doc_id > 9").select("doc_id", docs.toxic.cast("int").alias("toxic"))
    kept = without_toxic(docs, labels)
    assert kept.schema == docs.schema
    assert kept.count() == docs.where("not toxic").count() == kept.where("not toxic").count()


def test_nulls_no_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (None, "idiot"), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (2, 0)], "doc_id long, toxic int")
    assert without_toxic(docs, labels).count() == 3
    assert without_toxic(docs, labels.limit(0)).count() == 3
    assert without_toxic(docs.limit(0), labels).count() == 0
