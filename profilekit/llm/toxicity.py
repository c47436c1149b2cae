"""Toxicity by category, with a chain of linear classifiers.

The chain predicts one category after the other. Each model also sees the probabilities of the categories
before it; in training these come from models that have not seen the document, so that a later model
learns how far earlier ones can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilekit.llm.words import PLAIN, text_bytes

#: Words that tell two kinds of toxic text apart: insults to a person, and contempt for anything.
INSULTS = ("clown", "idiot", "loser", "moron", "scum", "stupid")
CONTEMPT = ("disgusting", "pathetic", "trash", "worthless")

#: Letters of a word's beginning, which is a term of its own: compounds and endings vary.
BEGINNING = 5
#: Standard errors by which a term's shares must differ.
SIGNIFICANT = 4


@dataclass
class Chain:
    """Weights of each category's model: the terms, the earlier categories, a constant."""

    terms: dict[str, int]
    weights: list[np.ndarray]

    def predict(self, held: np.ndarray) -> np.ndarray:
        """Probabilities (rows x categories) from which terms each text holds."""
        for w in self.weights:
            held = np.hstack([held, _probability(held, w)[:, None]])
        return held[:, len(self.terms) :]

    def held(self, texts: list[bytes]) -> np.ndarray:
        out = np.zeros((len(texts), len(self.terms)), np.float32)
        for row, text in enumerate(texts):
            words = set(text.translate(PLAIN).decode(errors="replace").split(" "))
            words |= {w[:BEGINNING] + "*" for w in words}
            for term in self.terms.keys() & words:
                out[row, self.terms[term]] = 1
        return out


def _probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 0.2) -> np.ndarray:
    """Logistic regression by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit_chain(held: np.ndarray, labels: np.ndarray, terms: dict[str, int], folds: int = 3) -> Chain:
    """Trains a model for each column of ``labels``, in their order."""
    weights, fold = [], np.arange(len(held)) % folds
    for y in labels.T:
        unseen = np.zeros(len(held))
        for k in range(folds):
            if (fold == k).any():
                unseen[fold == k] = _probability(held[fold == k], _fit(held[fold != k], y[fold != k]))
        weights.append(_fit(held, y))
        held = np.hstack([held, unseen[:, None]])
    return Chain(terms, weights)


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 8000, n_terms: int = 128, id_col: str = "doc_id", text_col: str = "text") -> Chain:
    """Trains the chain insult, contempt, toxic from ``labels`` (``id_col``, ``toxic`` 0 or 1).

    At most ``sample`` labelled documents are used, those with the least hash of their id. A toxic
    document is also an example of insult or contempt if it has such words. The terms, at most
    ``n_terms``, are those whose share among toxic documents differs most from that among the others,
    measured in standard errors. Of documents that share an id, the one whose text sorts first counts. Documents
    without a text or a label are left out; with no example left, the chain finds nothing toxic.
    """
    known = labels.where("toxic is not null").select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic"))
    own = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    chosen = known.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample)
    terms = F.array_distinct(F.split(F.trim(F.regexp_replace(F.lower("text"), "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", " ")), " "))
    own = own.join(chosen, "id").groupBy("id", "toxic").agg(F.min("text").alias("text")).select("id", "toxic", terms.alias("terms"))
    beginnings = F.transform("terms", lambda x: F.concat(F.substring(x, 1, BEGINNING), F.lit("*")))
    examples = own.withColumn("terms", F.array_union("terms", beginnings)).persist()
    size = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    toxic, clean = max(size[1], 1), max(size[0] - size[1], 1)
    gap = F.abs(F.sum("toxic") / toxic - F.sum(1 - F.col("toxic")) / clean)
    share = F.least(F.count("*") / (toxic + clean), F.lit(0.999))
    score = gap / F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))
    best = examples.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(score.alias("score"))
    best = best.where(F.col("score") > SIGNIFICANT).orderBy(F.desc("score"), "term").limit(n_terms)
    vocabulary = sorted({*(r.term for r in best.collect()), *INSULTS, *CONTEMPT} - {"", "*"})

    def has(words: Sequence[str]) -> Column:
        return F.arrays_overlap("terms", F.array(*map(F.lit, words))).cast("int")

    kept = F.array_intersect("terms", F.array(*map(F.lit, vocabulary)))
    rows = examples.select("id", "toxic", (F.col("toxic") * has(INSULTS)).alias("insult"), (F.col("toxic") * has(CONTEMPT)).alias("contempt"), kept.alias("terms")).orderBy("id").collect()
    examples.unpersist()
    number = {x: k for k, x in enumerate(vocabulary)}
    held = np.zeros((len(rows), len(number)))
    for k, r in enumerate(rows):
        held[k, [number[t] for t in r.terms]] = 1
    y = np.array([[r.insult, r.contempt, r.toxic] for r in rows], float).reshape(-1, 3)
    if not y[:, 2].any():
        nothing = [np.append(np.zeros(len(number) + k), -30.0) for k in range(3)]
        return Chain(number, nothing)
    return fit_chain(held, y, number)


def score_toxicity(docs: DataFrame, chain: Chain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the probabilities ``insult``, ``contempt`` and ``toxic`` for each row; null texts are empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = chain.predict(chain.held(text_bytes(batch.column("text"))))
            yield pa.record_batch([batch.column("id"), *map(pa.array, p.T.astype(np.float64))], ["id", "insult", "contempt", "toxic"])

    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    out = own.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, insult double, contempt double, toxic double")
    return out.withColumnRenamed("id", id_col)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` less likely than ``threshold`` to be toxic, each judged by its own text."""
    chain = train_toxicity(docs, labels, id_col=id_col, text_col=text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = chain.predict(chain.held(text_bytes(batch.column(text_col))))
            yield batch.filter(pa.array(p[:, -1] < threshold))

    return docs.mapInArrow(run, docs.schema)
