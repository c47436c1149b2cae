"""Importance resampling: draws documents that look like a target collection.

A document's features are its runs of one to three words, each hashed into one of a few thousand
buckets. Counting the buckets in the corpus and in the target tells how much more often the target
has each; the sum over a document's features is its weight. Noise of the right shape (Gumbel) turns
the highest sums into a weighted draw without replacement.

The hash is CRC-32. It is linear, so each byte adds a number that depends only on the byte and on its
distance from the run's end. These numbers come from a table, and one XOR over each run sums them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profilekit.llm.storage import stored
from profilekit.llm.words import LOWER, NOT_ALPHANUMERIC, Words, find_words, pieces

#: Distances that the table covers; longer runs are folded in blocks of this many bytes.
BLOCK = 128


def _position_table() -> np.ndarray:
    """Row d + 1: what each byte value adds with d bytes after it. Row 0, for the byte behind a run, is zero."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ 0xEDB88320, step >> 1).astype(np.uint32)
    rows = [np.zeros(256, np.uint32), step]
    while len(rows) <= BLOCK:
        rows.append(step[rows[-1] & 255] ^ (rows[-1] >> 8))
    return np.stack(rows)


TABLE = _position_table()
#: What a run's length alone adds.
OF_LENGTH = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)


def _folded(run: np.ndarray) -> int:
    """The CRC of one long run: each block's sum, moved on by a block's length for every later one."""
    padded = np.concatenate([np.zeros(-len(run) % BLOCK, np.uint8), run]).reshape(-1, BLOCK)
    blocks = np.bitwise_xor.reduce(TABLE[np.arange(BLOCK, 0, -1), padded], axis=1).tolist()
    moves = TABLE[BLOCK : BLOCK - 4 : -1].tolist()
    total = 0
    for block in blocks:
        total = moves[0][total & 255] ^ moves[1][total >> 8 & 255] ^ moves[2][total >> 16 & 255] ^ moves[3][total >> 24] ^ block
    return total ^ zlib.crc32(bytes(len(run)))


def run_hashes(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """CRC-32 of every run of ``size`` words. ``starts`` has each word's first byte and, last, the end of
    ``data``, where one byte follows every word. Runs that do not overlap are hashed in one go."""
    out = np.zeros(max(0, len(starts) - size), np.uint32)
    for offset in range(min(size, len(out))):
        bounds = starts[offset::size]
        length = np.diff(bounds) - 1
        distance = np.repeat(bounds[1:], length + 1) - np.arange(bounds[0] + 1, bounds[-1] + 1)
        added = TABLE.ravel()[np.minimum(distance, BLOCK) * 256 + data[bounds[0] : bounds[-1]]]
        crc = np.bitwise_xor.reduceat(added, bounds[:-1] - bounds[0]) ^ OF_LENGTH[np.minimum(length, BLOCK)]
        for i in np.flatnonzero(length > BLOCK):
            crc[i] = _folded(data[bounds[i] : bounds[i + 1] - 1])
        out[offset::size] = crc
    return out


def _features(words: Words, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of each length: the text that each run is in, and its bucket."""
    size = words.ends - words.starts
    starts = np.concatenate([[0], np.cumsum(size + 1)])
    kept = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(kept, words.starts, 1)
    np.add.at(kept, words.ends + 1, -1)
    data = np.frombuffer(words.data, np.uint8)[np.cumsum(kept)[:-1] > 0]
    data[starts[1:] - 1] = 0x20
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    for n in range(1, min(longest, len(size)) + 1):
        within = text[: len(text) - n + 1] == text[n - 1 :]
        yield text[: len(text) - n + 1][within], (run_hashes(data, starts, n) % buckets)[within]


def _found(texts: list[bytes]) -> Words:
    return find_words([x.translate(LOWER) for x in texts], NOT_ALPHANUMERIC)


def bucket_counts(docs: DataFrame, longest: int, buckets: int, text_col: str = "text") -> np.ndarray:
    """How many features of all texts each bucket holds."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, texts in pieces(batches, "text"):
            for _, found in _features(_found(texts), longest, buckets):
                total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    rows = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for r in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row for each bucket at most
        out[r.bucket] = r.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more often the target has each bucket, rounded down."""
    n = len(corpus)
    up, down = float(corpus.sum() + n), float(target.sum() + n)
    return np.array([math.floor(1000 * math.log((t + 1) * up / ((s + 1) * down))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def _weights(gains: np.ndarray, longest: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches, "text"):
            words = _found(texts)
            n, weight = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            for text, bucket in _features(words, longest, len(gains)):
                n += np.bincount(text, minlength=len(texts))
                weight += np.bincount(text, gains[bucket], len(texts)).astype(np.int64)
            yield pa.record_batch([batch.column("id"), *(pa.array(x.astype(np.int64)) for x in (np.diff(words.first), n, weight))], ["id", "n_words", "n_features", "weight"])

    return run


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with ``rank``: 1 for the highest score, ties by id. Each range of scores is numbered on its own."""
    ranges = stored(rows.repartitionByRange(F.desc("score"), F.asc("id")).withColumn("range", F.spark_partition_id()), "scores")
    sizes = ranges.groupBy("range").count().orderBy("range").collect()  # a row for each partition
    before, total = [], 0
    for r in sizes:
        before.append((r.range, total))
        total += r["count"]
    offsets = rows.sparkSession.createDataFrame(before, "range int, before long")
    place = F.row_number().over(Window.partitionBy("range").orderBy(F.desc("score"), F.asc("id")))
    return ranges.withColumn("place", place).join(F.broadcast(offsets), "range").withColumn("rank", F.col("place") + F.col("before")).drop("range", "place", "before")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, longest: int = 3, buckets: int = 10_000, seed: int = 42,
    id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
) -> DataFrame:
    """``id_col``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row of ``docs``.

    Words are runs of letters and digits, in lower case (A-Z only). Of the documents with at least
    ``least_words`` words, ``percent`` of a hundred are drawn and ranked, from the highest score on; the
    others' rank is null. The noise depends on ``seed`` and the id alone, so a draw can be repeated.

    A null or empty text has no features and weight 0; a null id counts as an empty string. Rows that share an
    id share their noise and are drawn each on its own. Texts of any length are read whole. Without
    documents there is no row; without target texts all weights follow from the corpus alone.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets, text_col), bucket_counts(target, longest, buckets, target_text_col))
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    weighed = own.mapInArrow(_weights(gains, longest), f"id {docs.schema[id_col].dataType.simpleString()}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "weights")

    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    ranked = _ranked(scored.where(able)).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long"))).withColumnRenamed("id", id_col)
