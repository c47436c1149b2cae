"""The language of web pages, from several kinds of evidence.

A page's letters say how likely each language is. To this come the language that its markup declares,
trusted as far as declarations agree with texts, and what is usual on its host. A host with few pages
leans on its address suffix, and that on all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilekit.llm.storage import stored
from profilekit.llm.urls import host_and_path
from profilekit.llm.words import PLAIN

SLOTS = 4096
#: Neighbouring letter triples are not independent; each counts for so much.
WEIGHT = 0.2
#: Scripts, styles, comments and tags. What is never closed goes on to the end, so no text is searched twice.
HIDDEN = re.compile(rb"(?is)<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^<>]*>")
DECLARED = r"(?is)<html\b[^<>]*?\blang\s*=\s*[\"']?([a-z]+)"


def _triples(text: bytes) -> np.ndarray:
    """How often each slot's letter triples occur."""
    a = np.frombuffer(b" ".join(text.translate(PLAIN).split()), np.uint8).astype(np.int64)
    return np.bincount((a[:-2] * 961 + a[1:-1] * 31 + a[2:]) % SLOTS, minlength=SLOTS) if len(a) > 2 else np.zeros(SLOTS, np.int64)


def train_letters(docs: DataFrame, sample: int = 5000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each slot in them, learned from whole texts.

    These are the rows with a text and a language that have the ``sample`` least hashes of their ids.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: dict[str, np.ndarray] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                total[lang] = total.get(lang, 0) + _triples(text.encode())
            for lang, counts in total.items():
                slots = np.flatnonzero(counts)
                yield pa.record_batch([pa.array([lang] * len(slots), pa.string()), pa.array(slots), pa.array(counts[slots])], ["lang", "slot", "n"])

    known = docs.select(F.xxhash64(id_col).alias("hash"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).dropna()
    last = known.select("hash").distinct().orderBy("hash").limit(sample).agg(F.max("hash")).first()[0]
    chosen = known.where(F.col("hash") <= F.lit(last)).select("lang", "text")
    rows = chosen.mapInArrow(run, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).collect()
    langs = sorted({r.lang for r in rows})
    counts = np.full((len(langs), SLOTS), 0.5)
    for r in rows:
        counts[langs.index(r.lang), r.slot] += r.n
    return langs, np.log(counts / counts.sum(1, keepdims=True))


def identify_languages(pages: DataFrame, docs: DataFrame, strength: float = 5.0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``language``, ``probability``, ``declared`` and ``host`` for every row of ``pages``.

    ``docs`` (``doc_id``, ``text``, ``lang``) teaches the letters of each language. ``strength`` is how many pages a
    group's wider group counts for. A page's own text does not count among its host's pages. Null or
    empty pages go by host and suffix alone; without any known language, ``language`` is null.
    """
    langs, letters = train_letters(docs)
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), host_and_path(url)[0].alias("host"), F.nullif(F.lower(F.regexp_extract(html, DECLARED, 1)), F.lit("")).alias("declared"), html.alias("html"))
    if not langs:
        return rows.select(F.col("id").alias(id_col), F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"), "declared", "host")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likely = [WEIGHT * (letters @ _triples(HIDDEN.sub(b" ", x.encode()))) for x in batch.column("html").to_pylist()]
            likely = [x - np.logaddexp.reduce(x) for x in likely]
            yield pa.record_batch([*(batch.column(c) for c in ("id", "host", "declared")), pa.array(likely, pa.list_(pa.float64()))], ["id", "host", "declared", "text"])

    scored = stored(rows.mapInArrow(run, f"id {pages.schema[id_col].dataType.simpleString()}, host string, declared string, text array<double>"), "page-languages")
    scored = scored.withColumn("suffix", F.substring_index("host", ".", -1))
    k = range(len(langs))

    def pages_of(name: str, *keys: str) -> DataFrame:
        """How many pages of each group are in each language, by their texts."""
        return scored.groupBy(*keys).agg(F.array(*(F.sum(F.exp(F.col("text")[i])) for i in k)).alias(name))

    def total(counts: Column) -> Column:
        return sum((counts[i] for i in k), F.lit(0.0))

    everywhere = pages_of("all_pages").first()
    all_pages = [x or 0.0 for x in everywhere.all_pages]
    joined = scored.join(pages_of("host_pages", "host"), "host").join(pages_of("suffix_pages", "suffix"), "suffix")
    joined = joined.join(pages_of("declared_pages", "declared"), "declared", "left")

    def belief(i: int) -> Column:
        own = [F.exp(F.col("text")[j]) for j in k]
        wide = F.lit((all_pages[i] + 1) / (sum(all_pages) + len(langs)))
        suffix = (F.col("suffix_pages")[i] - own[i] + strength * wide) / (total(F.col("suffix_pages")) - 1 + strength)
        host = (F.col("host_pages")[i] - own[i] + strength * suffix) / (total(F.col("host_pages")) - 1 + strength)
        declared = (F.col("declared_pages")[i] - own[i] + 1) / (all_pages[i] + len(langs))
        return F.col("text")[i] + F.log(F.greatest(host, F.lit(1e-9))) + F.coalesce(F.log(F.greatest(declared, F.lit(1e-9))), F.lit(0.0))

    out = joined.withColumn("beliefs", F.array(*map(belief, k)))
    best = F.array_max("beliefs")
    names = F.array(*map(F.lit, langs))
    probability = 1 / F.aggregate("beliefs", F.lit(0.0), lambda a, b: a + F.exp(b - best))
    return out.select(F.col("id").alias(id_col), F.element_at(names, F.array_position("beliefs", best).cast("int")).alias("language"), probability.alias("probability"), "declared", "host")
