"""Quality rules for documents: fixed limits, and outliers among the documents of a language and source.

An outlier's statistics lie far from the bulk of its group, by a distance that knows how they vary together.
Centre and covariance come from the half of the group that is most alike (minimum covariance
determinant), so junk cannot stretch them: estimate them, keep the rows nearest to the centre, repeat.
A group that is too small for its own estimate takes that of its language, or of all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilekit.llm.components import checkpointed
from profilekit.llm.storage import stored
from profilekit.llm.words import BASES, WHITE_SPACE, find_words, pieces, sequence_hash, window_starts

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
INSIDE = (np.arange(256) & 0xC0) == 0x80  # bytes that go on with a character

#: Least spread of each statistic, where most of a group has the same value.
SPREAD = (0.3, 0.5, 0.1, 0.1)
#: Median and 0.999999 quantile of the squared distance for as many normal variables.
MEDIAN, LIMIT = 3.357, 33.38


def _repeated(names: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in a window of ``width`` words that its text has twice or more."""
    starts = window_starts(first, width)
    text = np.searchsorted(first, starts, "right") - 1
    key = sequence_hash(names, starts, width, BASES[0])
    by = np.lexsort((key, text))
    same = (key[by][1:] == key[by][:-1]) & (text[by][1:] == text[by][:-1])
    again = np.zeros(len(by), bool)
    again[by[1:]] |= same
    again[by[:-1]] |= same
    change = np.zeros(len(names) + 1, np.int64)
    change[starts[again]] += 1
    change[starts[again] + width] -= 1
    return np.cumsum(change)[:-1] > 0


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in pieces(batches, "text"):
        words = find_words(texts, WHITE_SPACE)
        data = np.frombuffer(words.data, np.uint8)

        def total(each: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(each)])[at])

        lines = [[x for x in text.split(b"\n") if x.strip()] for text in texts]
        values = [
            np.diff(words.first),
            total(~(WHITE_SPACE[data] | INSIDE[data]), words.offsets),
            total(SYMBOL[data], words.offsets),
            np.array([len(x) - len(set(x)) for x in lines]),
            total(_repeated(words.names(), words.first, 5), words.first),
        ]
        yield pa.record_batch([batch.column("id"), batch.column("groups"), *(pa.array(x.astype(np.int64)) for x in values)], ["id", "groups", *COUNTS])


def _inverse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the inverse of each group's covariance, whose variances get a least size."""
    d = len(SPREAD)
    for batch in batches:
        cov = np.array(batch.column("cov").to_pylist(), float).reshape(-1, d, d) + np.diag(np.square(SPREAD))
        inverse = pa.array(list(np.linalg.inv(cov).reshape(-1, d * d)), pa.list_(pa.float64()))
        yield pa.record_batch([batch.column("level"), batch.column("group"), batch.column("centre"), inverse], ["level", "group", "centre", "inverse"])


def _distance() -> Column:
    d = len(SPREAD)
    gap = [F.col("x")[i] - F.col("centre")[i] for i in range(d)]
    return sum((F.col("inverse")[i * d + j] * gap[i] * gap[j] for i in range(d) for j in range(d)), F.lit(0.0))


def _placed(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Adds each group's row of ``table``. The wider groups are few and large, so theirs are sent to the rows."""
    key = ["level", "group"]
    wide = rows.where("level > 0").join(F.broadcast(table.where("level > 0")), key)
    return rows.where("level = 0").join(table.where("level = 0"), key).unionByName(wide)


def judge_quality(
    docs: DataFrame, steps: int = 4, core: float = 0.5, least_group: int = 50,
    id_col: str = "doc_id", text_col: str = "text", group_cols: tuple[str, ...] = ("lang", "source"),
) -> DataFrame:
    """Counts, ``base_failed``, ``distance`` and ``kept`` for every row of ``docs``.

    A row fails the fixed limits with fewer than 10 words, or with more than a fifth of its words in
    repeated windows of five. Of the others, those go whose transformed statistics (words, word length,
    symbols a word, repeated lines and words) are further from their group's centre than one in a million
    normal rows. A group with fewer than ``least_group`` of them is judged as part of the next wider one,
    which has one column of ``group_cols`` less; the widest has all rows, whatever their number. A null
    text has no words; null languages and sources are groups like others.
    """
    widths = range(len(group_cols), 0, -1)
    groups = F.array(*(F.to_json(F.struct(*group_cols[:k])) for k in widths), F.lit("all")).alias("groups")
    own = docs.select(F.col(id_col).alias("id"), groups, F.col(text_col).cast("string").alias("text"))
    counts = own.mapInArrow(_count, f"id {docs.schema[id_col].dataType.simpleString()}, groups array<string>, " + ", ".join(f"{c} long" for c in COUNTS))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    words = F.greatest("n_words", F.lit(1))
    x = F.array(F.log1p("n_words") / 2, F.log(F.greatest("word_chars", F.lit(1)) / words) * 4, F.sqrt(F.col("n_symbols") / words), F.sqrt((5 * F.col("n_dup_lines") + F.col("n_repeat_words")) / words))
    rows = stored(counts.select("*", failed.alias("base_failed"), x.alias("x")), "quality-counts")

    judged, d = rows.where("not base_failed").select(F.posexplode("groups").alias("level", "group"), "x"), len(SPREAD)
    centre = F.array(*(F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(d)))
    start = F.array(*(F.lit(1.0 if i == j else 0.0) for i in range(d) for j in range(d)))
    kinds = "level int, group string, centre array<double>, inverse array<double>"
    bulk = judged.groupBy("level", "group").agg(centre.alias("centre"), F.count("*").alias("n"))
    bulk = bulk.where((F.col("n") >= least_group) | (F.col("level") == len(group_cols)))
    shape = checkpointed(bulk.select("level", "group", "centre", start.alias("cov")).mapInArrow(_inverse, kinds))
    for _ in range(steps):
        near = _placed(judged, shape).groupBy("level", "group").agg(F.percentile_approx(_distance(), core, 1000).alias("most"))
        kept = _placed(judged, checkpointed(shape.join(near, ["level", "group"]))).where(_distance() <= F.col("most"))
        mean = F.array(*(F.avg(F.col("x")[i]) for i in range(d)))
        cov = F.array(*(F.covar_pop(F.col("x")[i], F.col("x")[j]) for i in range(d) for j in range(d)))
        shape = checkpointed(kept.groupBy("level", "group").agg(mean.alias("centre"), cov.alias("cov")).mapInArrow(_inverse, kinds))

    # The core's covariance is too small for the whole; the median distance tells by how much.
    scale = _placed(judged, shape).groupBy("level", "group").agg(F.greatest(F.percentile_approx(_distance(), 0.5, 1000) / MEDIAN, F.lit(1.0)).alias("scale"))
    shape = checkpointed(shape.join(scale, ["level", "group"]))
    out = rows
    for level in range(len(group_cols) + 1):
        own = shape.where(F.col("level") == level).select(F.col("group").alias(f"group{level}"), F.struct("centre", "inverse", "scale").alias(f"shape{level}"))
        out = out.join(F.broadcast(own) if level else own, F.col("groups")[level] == F.col(f"group{level}"), "left")
    out = out.withColumn("shape", F.coalesce(*(f"shape{level}" for level in range(len(group_cols) + 1)))).select("*", "shape.*")
    out = out.withColumn("distance", _distance() / F.col("scale"))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= LIMIT)
    return out.select(F.col("id").alias(id_col), *COUNTS, "base_failed", kept.alias("kept"), "distance")
