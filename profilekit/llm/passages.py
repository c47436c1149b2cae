"""Removal of passages that repeat across documents, found by recompression.

Every text is rewritten round by round: runs of one word get a name, then chosen pairs of neighbours
do, and so on. A name depends only on what it stands for, so equal passages get the same names
inside, in whatever document and task they are; only symbols at a passage's edges may differ. Each
window of ``width`` words is represented by the longest symbol that the window alone determines.
Symbols that occur once in the corpus rule out their windows; shared ones are then verified.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from profilekit.llm.words import BASES, U64, WHITE_SPACE, find_words, mix, pieces, sequence_hash, window_starts

ROUND = 0x9E3779B97F4A7C15


def _best_in_ranges(rank: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The index of the smallest rank in each range ``low:high``, none of them empty."""
    best = [np.arange(len(rank))]
    for k in range(int((high - low).max(initial=1)).bit_length() - 1):
        a, b = best[-1], np.minimum(best[-1], len(rank) - 1).copy()
        b[: -(2**k)] = a[2**k :]
        best.append(np.where(rank[b] < rank[a], b, a))
    level = np.frexp((high - low).astype(float))[1] - 1
    best = np.stack(best)
    a, b = best[level, low], best[level, high - 2**level]
    return np.where(rank[b] < rank[a], b, a)


def representatives(names: np.ndarray, first: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window start, the name and place of the symbol that represents the window.

    ``first`` holds where each text begins among the words (and the end). A window keeps the range of
    symbols that no word outside it can have changed; the range shrinks at its edges in every round.
    The longest symbol of the range after the last round represents the window (of equally long ones,
    one that neighbouring windows are likely to choose too), or the first one before the range got empty.
    """
    name, place = np.zeros(len(starts), U64), np.zeros(len(starts), np.int64)
    opens = np.zeros(len(names) + 1, bool)
    opens[first] = True
    symbol, at = names, np.arange(len(names))
    windows, low, high = np.arange(len(starts)), starts, starts + width

    def rewrite(begins: np.ndarray, new_low: np.ndarray, new_high: np.ndarray) -> np.ndarray:
        """Settles windows whose range got empty; moves the others to the new symbols' numbering."""
        nonlocal windows, low, high, at, opens
        ended = new_low >= new_high
        name[windows[ended]], place[windows[ended]] = symbol[low[ended]], at[low[ended]]
        number = np.cumsum(begins) - 1
        windows, low, high = windows[~ended], number[new_low[~ended]], number[new_high[~ended]]
        kept = np.flatnonzero(begins)
        at, opens = at[kept[:-1]], opens[kept]
        return kept

    # Runs: the first and the last run of a window may go on outside it.
    begins = opens.copy()
    begins[1:-1] |= symbol[1:] != symbol[:-1]
    begins[-1] = True
    run = np.cumsum(begins) - 1
    edge = np.flatnonzero(begins)
    kept = rewrite(begins, edge[np.minimum(run[low] + 1, len(edge) - 1)], edge[run[high - 1]])
    length = np.diff(kept)
    symbol = symbol[kept[:-1]]
    symbol = np.where(length > 1, mix(symbol + length.astype(U64)), symbol)
    length = length.astype(U64)

    # Pairs: a coin decides for each symbol whether it can be a pair's second half.
    for turn in range(1, width.bit_length() - 1):  # longer symbols would leave some windows none
        second = (mix(symbol + U64(turn * ROUND % 2**64)) >> U64(63)).astype(np.int64)
        pair = (second[:-1] == 0) & (second[1:] == 1) & ~opens[1:-1]
        begins = np.ones(len(symbol) + 1, bool)
        begins[1:-1] = ~pair
        kept = rewrite(begins, low + second[low], high - 1 + second[high - 1])
        number, left = np.cumsum(begins) - 1, np.flatnonzero(pair)
        merged = mix(symbol[left] * U64(ROUND) + mix(symbol[left + 1]))
        both = length[left] + length[left + 1]
        symbol, length = symbol[kept[:-1]], length[kept[:-1]]
        symbol[number[left]], length[number[left]] = merged, both

    if len(windows):
        rank = (U64(255) - np.minimum(length, U64(255))) << U64(56) | mix(symbol + U64(ROUND)) >> U64(8)
        best = _best_in_ranges(rank, low, high)
        name[windows], place[windows] = symbol[best], at[best]
    return name, place


def _known(keys: list[np.ndarray], order: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which rows repeat one of the same keys that comes earlier in this batch."""
    by = np.lexsort((place, order, *keys))
    same = np.ones(max(0, len(by) - 1), bool)
    for key in keys:
        same &= key[by][1:] == key[by][:-1]
    new_place = (order[by][1:] != order[by][:-1]) | (place[by][1:] != place[by][:-1])
    out = np.zeros(len(by), bool)
    out[by[1:]] = same & new_place
    return out


def _alone(n: int, names: np.ndarray) -> np.ndarray:
    """Keys spread over partitions, for rows that need no comparison any more."""
    return mix(np.arange(n, dtype=U64) + names.sum(dtype=U64))


def _column(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == U64 else values)


def _symbols(width: int):
    """Rows for runs of windows that share a representative: its name, a hash of all their words, where."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches, "text"):
            words = find_words(texts, WHITE_SPACE)
            starts = window_starts(words.first, width)
            if not len(starts):
                continue
            names = words.names()
            name, place = representatives(names, words.first, starts, width)
            text = np.searchsorted(words.first, starts, "right") - 1
            new = np.ones(len(starts), bool)
            new[1:] = (name[1:] != name[:-1]) | (place[1:] != place[:-1]) | (text[1:] != text[:-1])
            begin = np.flatnonzero(new)
            count = np.diff(np.append(begin, len(starts)))
            name, start, text = name[begin], starts[begin], text[begin]
            context = sequence_hash(names, start, count + width - 1, BASES[0])
            ids = batch.column("id")
            order = np.asarray(pc.rank(ids, null_placement="at_start", tiebreaker="dense"))[text].astype(np.int64)
            start = start - words.first[text]
            known = _known([context, name], order, start)
            name[known] = _alone(len(name), names)[known]
            yield pa.record_batch(
                [_column(name), _column(context), ids.take(pa.array(text)), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(known)],
                ["name", "context", "id", "start", "count", "known"],
            )

    return run


def _join_known(text: np.ndarray, start: np.ndarray, count: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, ...]:
    """Makes one range of known ones that follow each other."""
    by = np.lexsort((start, text))
    text, start, count, known = text[by], start[by], count[by], known[by]
    new = np.ones(len(by), bool)
    new[1:] = ~(known[1:] & known[:-1] & (text[1:] == text[:-1]) & (start[1:] == start[:-1] + count[:-1]))
    begin = np.flatnonzero(new)
    total = np.add.reduceat(count, begin) if len(begin) else count
    return text[begin], start[begin], total, known[begin]


def _windows(width: int):
    """Rows for the windows still open, by a hash of their words; ranges known to repeat pass through."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches, "text"):
            words = find_words(texts, WHITE_SPACE)
            names = words.names()
            ranges = batch.column("ranges")
            found, text = ranges.flatten(), np.repeat(np.arange(len(texts)), pc.list_value_length(ranges).to_numpy(zero_copy_only=False))
            start, count = (found.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in ("start", "count"))
            known = found.field("known").to_numpy(zero_copy_only=False)
            # Rows that share an id may differ in length; ranges beyond a text are another's.
            fits = start + count + width - 1 <= np.diff(words.first)[text]
            text, start, count, known = text[fits], start[fits], count[fits], known[fits]
            text, start, count, known = _join_known(text, start, count, known)
            open_ = ~known
            each = count[open_]
            step = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            text = np.concatenate([text[known], np.repeat(text[open_], each)])
            start = np.concatenate([start[known], np.repeat(start[open_], each) + step])
            done = int(known.sum())
            count = np.concatenate([count[known], np.ones(len(start) - done, np.int64)])
            at = start[done:] + words.first[text[done:]]
            keys = [np.concatenate([np.zeros(done, U64), sequence_hash(names, at, width, base)]) for base in BASES]
            ids = batch.column("id")
            order = np.asarray(pc.rank(ids, null_placement="at_start", tiebreaker="dense"))[text].astype(np.int64)
            again = _known(keys, order, start)
            again[:done] = True
            keys[0][again] = _alone(len(start), names)[again]
            yield pa.record_batch(
                [_column(keys[0]), _column(keys[1]), ids.take(pa.array(text)), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(again)],
                ["key", "check", "id", "start", "count", "known"],
            )

    return run


def _kept(width: int):
    """Texts without the words that the ranges cover."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches, "text"):
            kept, n_words, n_removed = [], [], []
            for text, ranges in zip(texts, batch.column("ranges"), strict=True):
                words = text.split()
                if ranges.is_valid and len(ranges):
                    found = ranges.values
                    start, count = (found.field(k).to_numpy().astype(np.int64) for k in ("start", "count"))
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, np.minimum(start, len(words)), 1)
                    np.add.at(change, np.minimum(start + count + width - 1, len(words)), -1)
                    stay = np.flatnonzero(np.cumsum(change)[:-1] == 0)
                    left = [words[i] for i in stay]
                else:
                    left = words
                kept.append(b" ".join(left))
                n_words.append(len(words))
                n_removed.append(len(words) - len(left))
            yield pa.record_batch(
                [batch.column("id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                ["id", "text", "n_words", "n_removed"],
            )

    return run


def remove_repeated_passages(docs: DataFrame, width: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Removes every word that lies in a window of ``width`` words which also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one. Words are what white
    space (ASCII) separates. Returns ``id_col``, ``text_col`` (the words left, joined by a space),
    ``n_words`` and ``n_removed``, one row for each row of ``docs``; other columns are not read.

    A null text has no words. Rows that share an id count as versions of one document: where one of
    them repeats something earlier, the same place goes from all. A null id sorts first.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    place = f"id {id_type}, start int, count int, known boolean"

    def repeats(keys: list[str], order: list[str]) -> tuple[WindowSpec, Column]:
        """Rows that are known to repeat, or whose keys and ``order`` columns an earlier place has too."""
        by = Window.partitionBy(*keys).orderBy(*order, "id", "start")
        before = F.lag("start").over(by).isNotNull()
        for c in order:
            before &= F.lag(c).over(by) == F.col(c)
        moved = ~F.lag("id").over(by).eqNullSafe(F.col("id")) | (F.lag("start").over(by) != F.col("start"))
        return by, F.coalesce(F.col("known") | (before & moved), F.lit(False))

    def by_document(rows: DataFrame) -> DataFrame:
        return rows.groupBy("id").agg(F.collect_list(F.struct("start", "count", "known")).alias("ranges"))

    def with_text(found: DataFrame, how: str) -> DataFrame:
        found = found.withColumnRenamed("id", "found_id")
        return own.join(found, own["id"].eqNullSafe(found["found_id"]), how).select("id", "text", "ranges")

    symbols = own.mapInArrow(_symbols(width), f"name long, context long, {place}")
    by, again = repeats(["name"], ["context"])
    whole = by.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = F.first("context").over(whole) != F.last("context").over(whole)
    candidates = symbols.select("id", "start", "count", again.alias("known"), shared.alias("shared")).where("known or shared")

    windows = with_text(by_document(candidates), "inner").mapInArrow(_windows(width), f"key long, check long, {place}")
    _, again = repeats(["key", "check"], [])
    removed = windows.select("id", "start", "count", again.alias("known")).where("known")

    out = with_text(by_document(removed), "left").mapInArrow(_kept(width), f"id {id_type}, text string, n_words long, n_removed long")
    return out.withColumnsRenamed({"id": id_col, "text": text_col})
