"""Benchmark text inside a corpus, found with a positional inverted index.

The index holds, for a term and a document, the places of the term. A phrase of a test item is looked
up from its rarest term: the places of that term, less its offset in the phrase, are where the phrase
may start. Documents where the next rarest term's places agree with none of them are out; for the others all
terms' lists are intersected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilekit.llm.storage import stored
from profilekit.llm.words import BASES, LOWER, NOT_ALPHANUMERIC, SMALL_PIECE_BYTES, U64, find_words, pieces, sequence_hash

#: Slots of the table that says which terms the test items hold; of a fixed size whatever their number.
SLOTS = 1 << 20


def _phrases(width: int):
    """Rows for the terms of each phrase, which is named by a hash: ``width`` words in a row, or all of an item that has fewer."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches, "text", SMALL_PIECE_BYTES):
            words = find_words([x.translate(LOWER) for x in texts], NOT_ALPHANUMERIC)
            n = np.diff(words.first)
            phrases = np.where(n > 0, np.maximum(n - width + 1, 1), 0)
            item = np.repeat(np.arange(len(texts)), phrases)
            at = np.arange(len(item)) - np.repeat(np.cumsum(phrases) - phrases, phrases)
            size = np.minimum(n[item], width)
            row = np.repeat(np.arange(len(item)), size)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            names, start = words.names(), words.first[item] + at
            term, phrase = names[start[row] + offset], sequence_hash(names, start, size, BASES[0])
            yield pa.record_batch(
                [batch.column("item").take(pa.array(item[row])), pa.array(phrase[row].view(np.int64)), pa.array(size[row]), pa.array(offset), pa.array(term.view(np.int64))],
                ["item", "phrase", "size", "offset", "term"],
            )

    return run


def _postings(wanted):
    """Rows for each document and term that the test items may hold: the term's places.

    Each document also has a row without a term, whose only place is its number of words.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = wanted.value
        for batch, texts in pieces(batches, "text", SMALL_PIECE_BYTES):
            words = find_words([x.translate(LOWER) for x in texts], NOT_ALPHANUMERIC)
            names = words.names()
            found = np.flatnonzero(slots[names & U64(SLOTS - 1)])
            text = np.searchsorted(words.first, found, "right") - 1
            by = np.lexsort((names[found], text))
            found, text = found[by], text[by]
            term, place = names[found], (found - words.first[text]).astype(np.int32)
            new = np.ones(len(found), bool)
            new[1:] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
            begin = np.flatnonzero(new)
            rows, n = batch.column("row"), np.diff(words.first).astype(np.int32)
            yield pa.record_batch([rows, pa.nulls(len(texts), pa.int64()), pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32)), pa.array(n))], ["row", "term", "places"])
            ends = pa.array(np.append(begin, len(found)).astype(np.int32))
            yield pa.record_batch([rows.take(pa.array(text[begin])), pa.array(term[begin].view(np.int64)), pa.ListArray.from_arrays(ends, pa.array(place))], ["row", "term", "places"])

    return run


def _intersect(slack: int):
    """Rows for phrases in documents: where the first term's places, less its offset, agree with those of every other
    term, and with its own at its further offsets.

    ``exact`` has the starts that all terms agree on, ``near`` those that each term has within ``slack``, and ``runs`` the
    words inside exact matches.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("lists")
            flat, edges_of = lists.flatten(), lambda column: np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            places, offsets = flat.field("places"), flat.field("offsets")
            ends, values = edges_of(places), places.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            # A term counts once for each of its offsets.
            uses = edges_of(offsets)[edges_of(lists)]
            begin, terms = uses[:-1], np.diff(uses)
            list_of = np.repeat(np.arange(len(flat)), np.diff(edges_of(offsets)))
            size, offset = np.diff(ends)[list_of], offsets.flatten().to_numpy(zero_copy_only=False)

            def starts(k: int) -> np.ndarray:
                """Starts by the k-th term, numbered so that each row has its own range; they ascend."""
                rows = np.flatnonzero(terms > k)
                at = begin[rows] + k
                each = size[at]
                own = np.repeat(ends[list_of[at]] - np.cumsum(each) + each, each) + np.arange(each.sum())
                return np.repeat((rows + 1) << 33, each) + values[own] - np.repeat(offset[at], each)

            kept = starts(0)
            row = np.repeat(np.arange(len(terms)), size[begin])
            exact = np.ones(len(kept), bool)
            for k in range(1, int(terms.max(initial=1))):
                there = np.append(starts(k), np.iinfo(np.int64).max)
                near = there[np.searchsorted(there, kept - slack)] <= kept + slack
                same = there[np.searchsorted(there, kept)] == kept
                held = near | (terms[row] <= k)
                exact = (exact & (same | (terms[row] <= k)))[held]
                kept, row = kept[held], row[held]
            start = (kept - ((row + 1) << 33)).astype(np.int32)

            def listed(chosen: np.ndarray) -> pa.Array:
                edges = np.searchsorted(row[chosen], np.arange(len(terms) + 1)).astype(np.int32)
                return pa.ListArray.from_arrays(pa.array(edges), pa.array(start[chosen]))

            # Words inside exact matches, as runs.
            width = np.asarray(batch.column("size"))[row[exact]]
            from_, at = start[exact], row[exact]
            opens = np.ones(len(at), bool)
            opens[1:] = (at[1:] != at[:-1]) | (from_[1:] > from_[:-1] + width[:-1])
            first, last = np.flatnonzero(opens), np.flatnonzero(np.append(opens[1:], True)[: len(at)])
            runs = pa.StructArray.from_arrays([pa.array(from_[first].astype(np.int64)), pa.array(from_[last] + width[last])], ["start", "end"])
            runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(at[first], np.arange(len(terms) + 1)).astype(np.int32)), runs)
            columns = [*(batch.column(c) for c in ("phrase", "size", "terms", "number")), listed(exact), listed(np.ones(len(kept), bool)), runs]
            yield pa.record_batch(columns, ["phrase", "size", "terms", "number", "exact", "near", "runs"])

    return run


def _identity(id_col: str, text_col: str) -> Column:
    """What a row of documents is known by: its id and a hash of its text, as rows that share an id may differ."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col).cast("string")).alias("version"))


def _phrase_places(docs: DataFrame, items: DataFrame, width: int, slack: int, id_col: str, text_col: str, item_col: str, item_text_col: str) -> tuple[DataFrame, DataFrame]:
    """For each document and phrase that occurs there: where it starts, ``exact`` and ``near``. And each document's number of words."""
    item_type, id_type = items.schema[item_col].dataType.simpleString(), docs.schema[id_col].dataType.simpleString()
    tests = items.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text"))
    phrases = stored(tests.mapInArrow(_phrases(width), f"item {item_type}, phrase long, size long, offset long, term long").distinct(), "phrases")

    slots = phrases.select(F.col("term").bitwiseAND(SLOTS - 1).alias("slot")).distinct()
    wanted = np.zeros(SLOTS, bool)
    wanted[[r.slot for r in slots.collect()]] = True  # at most SLOTS numbers
    # The number keeps repeated rows apart. It is stored with the index and never worked out again.
    row = F.struct(F.monotonically_increasing_id().alias("number"), _identity(id_col, text_col).alias("document"))
    own = docs.select(row.alias("row"), F.col(text_col).cast("string").alias("text"))
    kind = f"row struct<number:long,document:struct<id:{id_type},version:long>>"
    index = stored(own.mapInArrow(_postings(docs.sparkSession.sparkContext.broadcast(wanted)), f"{kind}, term long, places array<int>"), "postings")

    postings = index.where("term is not null").select(F.col("row.number").alias("number"), "term", "places")
    uses = postings.groupBy("term").agg(F.sum(F.size("places")).alias("uses"))
    phrase = Window.partitionBy("phrase")
    # A phrase's places are the same for all items that hold it.
    terms = phrases.drop("item").distinct().groupBy("phrase", "size", "term").agg(F.sort_array(F.collect_list(F.col("offset").cast("int"))).alias("offsets"))
    ranked = terms.join(uses, "term", "left").withColumns({"known": F.min(F.coalesce("uses", F.lit(0))).over(phrase), "terms": F.count("*").over(phrase)})
    ranked = ranked.where("known > 0").withColumn("rank", F.row_number().over(phrase.orderBy("uses", "offsets")))
    ranked = stored(ranked.select("phrase", "size", "terms", "offsets", "term", "rank"), "ranked-phrases")

    found = ranked.join(postings, "term").select("phrase", "size", "terms", "number", "rank", F.struct("rank", "offsets", "places").alias("list"))
    first, second = found.where("rank = 1"), found.where("rank = 2").select("phrase", "number", F.col("list").alias("other"))
    both = first.join(second, ["phrase", "number"]).select("phrase", "size", "terms", "number", F.array("list", "other").alias("lists"))
    places = "phrase long, size long, terms long, number long, exact array<int>, near array<int>, runs array<struct<start:long,end:long>>"
    agreed = stored(both.mapInArrow(_intersect(slack), places).where(F.size("near") > 0), "agreed-phrases")
    due = agreed.where("terms > 2").select("phrase", "number")

    # A phrase has at most ``width`` terms, so at most as many lists come together.
    lists = due.join(ranked, "phrase").join(postings, ["number", "term"]).groupBy("phrase", "size", "terms", "number")
    lists = lists.agg(F.sort_array(F.collect_list(F.struct("rank", "offsets", "places"))).alias("lists"))
    single = first.where("terms = 1").select("phrase", "size", "terms", "number", F.array("list").alias("lists"))
    whole = lists.where(F.size("lists") == F.col("terms")).union(single).mapInArrow(_intersect(slack), places)
    placed = whole.union(agreed.where("terms = 2")).where(F.size("near") > 0).drop("terms")

    words = index.where("term is null").select("row.number", "row.document", F.col("places")[0].cast("long").alias("n_words"))
    holders = phrases.select("item", "phrase").distinct()
    return placed.join(holders, "phrase").drop("phrase"), words


def find_contamination(
    docs: DataFrame, items: DataFrame, width: int = 10, slack: int = 2,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Where phrases of test items occur in documents: ``id_col``, ``item_col``, ``start`` (a word's number), ``size`` and ``exact``.

    Words are runs of letters and digits, in lower case (A-Z only). A phrase is ``width`` consecutive words
    of an item, or a shorter item as a whole. A match that is not exact has its rarest term in place and every
    other one within ``slack`` words of its place.

    A null or empty text has no words and matches nothing; a text's length adds to the time in proportion. Rows that
    share an id, which may be null, are matched each on its own. Without documents or items there is no match.
    """
    placed, words = _phrase_places(docs, items, width, slack, id_col, text_col, item_col, item_text_col)
    each = placed.select("*", F.explode("near").alias("start")).join(words, "number")
    exact = F.array_contains("exact", F.col("start"))
    return each.select(F.col("document.id").alias(id_col), F.col("item").alias(item_col), "start", "size", exact.alias("exact"))


def contamination_report(docs: DataFrame, items: DataFrame, width: int = 10, slack: int = 2) -> DataFrame:
    """A row for each of ``docs`` (``doc_id``, ``text``): its words, those inside exact matches, and the items.

    ``items`` has ``item_id`` and ``text``. ``item_ids`` is sorted as strings; ``n_near`` counts the items
    that only match nearly. See ``find_contamination`` for words, phrases, nulls and repeated ids.
    """
    placed, words = _phrase_places(docs, items, width, slack, "doc_id", "text", "item_id", "text")
    runs = placed.select("number", F.inline("runs")).distinct()
    before = F.max("end").over(Window.partitionBy("number").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0))
    hit = runs.select("number", fresh.alias("fresh")).groupBy("number").agg(F.sum("fresh").alias("n_hit"))
    by_item = placed.groupBy("number", "item").agg(F.max(F.size("exact") > 0).alias("exact"))
    held = by_item.groupBy("number").agg(
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item").cast("string")))).alias("item_ids"),
        F.sum((~F.col("exact")).cast("int")).alias("n_near"),
    )
    out = words.join(hit, "number", "left").join(held, "number", "left")
    n_hit, none = F.coalesce("n_hit", F.lit(0)), F.array().cast("array<string>")
    return out.select(
        F.col("document.id").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.coalesce("item_ids", none).alias("item_ids"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"), (n_hit > 0).alias("contaminated"),
    )


def without_contamination(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text``) that hold no phrase of any item."""
    placed, words = _phrase_places(docs, items, width, 0, "doc_id", "text", "item_id", "text")
    found = placed.select("number").distinct().join(words, "number").select(F.col("document").alias("found")).distinct()
    return docs.join(found, _identity("doc_id", "text") == F.col("found"), "left_anti")
