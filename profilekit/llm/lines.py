"""Boilerplate lines, found with a tree of line templates.

The tree has a fixed depth: a line goes down by its number of words and by its leading words, where a
word with a digit counts as a variable field. In a leaf that recurs across documents, the other words
are fields too unless the leaf has them again and again at the same place. What is left is the line's
template. Short lines have no fields: they must recur word for word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilekit.llm.storage import stored
from profilekit.llm.words import BASES, SMALL_PIECE_BYTES, U64, WHITE_SPACE, Words, find_words, mix, pieces

DIGIT = np.zeros(256, bool)
DIGIT[48:58] = True
FIELD = U64(1)
#: Factors that make several hashes from one, and a number above all of theirs.
HASHES = mix(np.arange(1, 8, dtype=U64)) | U64(1)
NOTHING = U64((1 << 31) - 1)


def _tokens(words: Words, first: np.ndarray, least_words: int) -> np.ndarray:
    """The words' names; in lines of ``least_words`` words or more, words with a digit have the same name."""
    digits = np.concatenate([[0], np.cumsum(DIGIT[np.frombuffer(words.data, np.uint8)])])
    size = np.diff(np.append(first, len(words.starts)))
    field = np.repeat(size >= least_words, size) & (digits[words.ends] > digits[words.starts])
    return np.where(field, FIELD, words.names())


def _line_starts(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every line with words: its text, its number in it and its first word."""
    breaks = np.flatnonzero(np.frombuffer(words.data, np.uint8) == 10)
    line = np.searchsorted(breaks, words.starts)
    first = np.flatnonzero(np.diff(line, prepend=-1))
    text = np.searchsorted(words.first, first, "right") - 1
    return text, line[first] - np.searchsorted(breaks, words.offsets[text]), first


def _leaf(tokens: np.ndarray, first: np.ndarray, size: np.ndarray, depth: int) -> np.ndarray:
    """The leaf that each line reaches."""
    leaf = mix(size.astype(U64))
    for k in range(depth):
        leaf = mix(leaf * BASES[0] + np.where(k < size, tokens[np.minimum(first + k, len(tokens) - 1)], U64(0)))
    return leaf


def _threes(tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the three words from each word on, within its line, whose ``ends`` are given."""
    at, padded = np.arange(len(tokens)), np.append(tokens, np.zeros(2, U64))
    second, third = (np.where(at + k < ends, padded[k : len(tokens) + k], U64(0)) for k in (1, 2))
    return mix(tokens * BASES[0] + second * BASES[1] + third)


def _leaves(depth: int, least_words: int):
    """Rows for lines: the leaf they reach, and a sketch: three least hashes of three words in a row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches, "text", SMALL_PIECE_BYTES):
            words = find_words(texts, WHITE_SPACE)
            if not len(words.starts):
                continue
            text, number, first = _line_starts(words)
            tokens = _tokens(words, first, least_words)
            ends = np.append(first[1:], len(tokens))
            leaf = _leaf(tokens, first, ends - first, depth)
            threes = _threes(tokens, np.repeat(ends, ends - first))
            sketch = np.stack([np.minimum.reduceat(threes * f, first) & ~U64(3) | U64(k) for k, f in enumerate(HASHES[:3])], axis=1)
            sketch = pa.ListArray.from_arrays(pa.array(np.arange(0, 3 * len(first) + 1, 3, dtype=np.int32)), pa.array(sketch.ravel().view(np.int64)))
            yield pa.record_batch([batch.column("id").take(pa.array(text)), pa.array(number.astype(np.int32)), pa.array(leaf.view(np.int64)), sketch], ["id", "line", "leaf", "sketch"])

    return run


def _outside(threes: np.ndarray, text: np.ndarray, first: np.ndarray, size: np.ndarray, leaf: np.ndarray, shared: np.ndarray, least_own: int) -> np.ndarray:
    """For every line, least hashes of three words in a row over the rest of its text; a few edits change few of them.

    The rest is what no line shared with other documents holds. Where that is fewer than ``least_own`` words, as in
    copies, it is all lines but those of the same leaf. A text that has nothing else gets the largest number.
    """
    begin = np.flatnonzero(np.diff(text, prepend=-1))
    own = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(text))))
    enough = np.add.reduceat(np.where(shared, 0, size), begin)[own] >= least_own
    out = np.empty((len(first), len(HASHES)), np.int32)
    for k, factor in enumerate(HASHES):
        least = np.minimum.reduceat((threes * factor) >> U64(33), first)
        unshared = np.minimum.reduceat(np.where(shared, NOTHING, least), begin)
        most = np.minimum.reduceat(least, begin)
        holds = np.flatnonzero(least == most[own])
        holder = np.zeros(len(begin), U64)
        holder[own[holds]] = leaf[holds]
        next_ = np.minimum.reduceat(np.where(leaf == holder[own], NOTHING, least), begin)
        out[:, k] = np.where(enough, unshared[own], np.where(leaf == holder[own], next_[own], most[own]))
    return out


def _fields(depth: int, least_words: int, least_own: int):
    """The chosen lines with the names of their words and the least hashes of the text around them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches, "text", SMALL_PIECE_BYTES):
            words = find_words(texts, WHITE_SPACE)
            if not len(words.starts):
                continue
            text, number, first = _line_starts(words)
            tokens = _tokens(words, first, least_words)
            ends = np.append(first, len(tokens))
            size = np.diff(ends)
            leaf = _leaf(tokens, first, size, depth)
            place = (text.astype(np.int64) << 32) + number

            def listed(column: str) -> np.ndarray:
                """Which lines the column's lists name."""
                lists = batch.column(column)
                row = np.repeat(np.arange(len(texts)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                return np.isin(place, (row << 32) + lists.flatten().to_numpy(zero_copy_only=False))

            chosen = listed("lines")
            outside = _outside(_threes(tokens, np.repeat(ends[1:], size)), text, first, size, leaf, chosen | listed("variants"), least_own)
            found = np.flatnonzero(chosen)
            own = [tokens[ends[i] : ends[i + 1]].view(np.int64) for i in found]
            yield pa.record_batch(
                [batch.column("id").take(pa.array(text[found])), pa.array(number[found].astype(np.int32)), pa.array(leaf[found].view(np.int64)), pa.array(list(outside[found]), pa.list_(pa.int32())), pa.array(own, pa.list_(pa.int64()))],
                ["id", "line", "leaf", "outside", "tokens"],
            )

    return run


def _recurring(lines: DataFrame, least_documents: int) -> DataFrame:
    """The templates that ``least_documents`` differing documents have.

    Documents are copies if most least hashes of their other text agree. Each counts as one part of
    its group of copies, so that a group counts as one document whatever its size.
    """
    each = lines.select("template", "outside").distinct()
    enough = each.groupBy("template").count().where(F.col("count") >= least_documents).select("template")
    values = each.join(enough, "template").select("template", "outside", F.posexplode("outside").alias("k", "value"))
    shared = values.groupBy("template", "k", "value").agg(F.count("*").alias("n")).where("n > 1")
    sizes = values.join(shared, ["template", "k", "value"], "left").groupBy("template", "outside").agg(F.sort_array(F.collect_list(F.coalesce("n", F.lit(1)))).alias("n"))
    documents = sizes.groupBy("template").agg(F.sum(1 / F.col("n")[len(HASHES) // 2]).alias("documents"))
    return documents.where(F.round("documents", 6) >= least_documents).select("template")


def drop_template_lines(
    docs: DataFrame, depth: int = 3, least_documents: int = 10, least_words: int = 4, constant: float = 0.7, least_own: int = 10,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``docs`` with the lines left out whose template recurs across documents.

    A template recurs if ``least_documents`` differing documents have it. Documents are told apart by the text that
    they share with no others, if it has ``least_own`` words, else by all their other lines; copies of a
    document count once, however many there are. ``constant`` is the share of a template's words that must not be
    variable fields; lines of fewer than ``least_words`` words must have none.

    Null and empty texts stay; texts of any length are read whole. Rows that share an id count each on its own, unless
    their texts are equal. Without documents there is no row.
    """
    # Rows are known by their id and a hash of their text.
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col).cast("string")).alias("version"))
    own = docs.select(key.alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = f"struct<id:{docs.schema[id_col].dataType.simpleString()},version:long>"

    lines = stored(own.mapInArrow(_leaves(depth, least_words), f"id {id_type}, line int, leaf long, sketch array<long>"), "lines")
    full = lines.groupBy("leaf").count().where(F.col("count") >= least_documents).select("leaf", F.lit(True).alias("chosen"))
    lines = stored(lines.join(full, "leaf", "left").select("id", "line", "sketch", F.col("chosen").isNotNull().alias("chosen")), "chosen-lines")
    # A line of another leaf may be a common line with a few edits: some of its sketch is then nearly always common too.
    common = lines.where("chosen").select(F.explode("sketch").alias("hash")).groupBy("hash").count().where(F.col("count") >= least_documents).select("hash")
    variants = lines.where("not chosen").select("id", "line", F.explode("sketch").alias("hash")).join(common, "hash")
    variants = variants.select("id", "line", F.lit(False).alias("chosen"))
    marked = lines.where("chosen").select("id", "line", "chosen").union(variants).groupBy(F.col("id").alias("own_id"))
    named = lambda chosen: F.array_distinct(F.collect_list(F.when(F.col("chosen") == chosen, F.col("line"))))
    marked = marked.agg(named(True).alias("lines"), named(False).alias("variants")).where(F.size("lines") > 0)

    with_text = own.join(marked, own["id"] == marked["own_id"]).select("id", "text", "lines", "variants")
    found = with_text.mapInArrow(_fields(depth, least_words, least_own), f"id {id_type}, line int, leaf long, outside array<int>, tokens array<long>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "line-fields")

    fields = found.select("row", "leaf", F.col("outside")[0].alias("document"), F.posexplode("tokens").alias("place", "token"))
    constants = fields.groupBy("leaf", "place", "token", "document").count().groupBy("leaf", "place", "token").count()
    constants = constants.where(F.col("count") >= least_documents).drop("count")
    template = F.sum(F.xxhash64("leaf", "place", "token").cast("decimal(38,0)")).cast("string").alias("template")
    named = fields.join(constants, ["leaf", "place", "token"]).groupBy("row").agg(template, F.count("*").alias("n"))
    size = F.size("tokens")
    templates = found.join(named, "row").where(F.col("n") >= F.when(size < least_words, size).otherwise(constant * size))
    templates = stored(templates.select("id", "line", "template", "outside"), "line-templates")
    gone = templates.join(_recurring(templates, least_documents), "template").groupBy(F.col("id").alias("gone_id")).agg(F.collect_set("line").alias("gone_lines"))

    numbers, text = gone["gone_lines"], docs[text_col]
    kept = F.array_join(F.filter(F.split(text, "\n", -1), lambda x, k: ~F.array_contains(numbers, k)), "\n")
    key = F.struct(docs[id_col].alias("id"), F.xxhash64(text.cast("string")).alias("version"))
    out = docs.join(gone, key == gone["gone_id"], "left")
    return out.select(*(F.when(numbers.isNull(), text).otherwise(kept).alias(c) if c == text_col else docs[c] for c in docs.columns))
