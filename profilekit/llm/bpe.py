"""Byte-level BPE: whole texts to token ids and back.

The ranks come from a file in the ``tiktoken`` format: a line holds a token's bytes in base64 and its
rank. The rank is the token's id and its place in the order of merges.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces whose tokens a worker remembers before it starts afresh, and their longest length.
MEMORY, LONGEST_KEPT = 300_000, 64

BITS = [1 << k for k in range(256)]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """The tokens' ranks by their bytes."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x)}


class Encoder(dict):
    """Maps a piece of text to its token ids; remembers short pieces, up to a bound.

    Pairs that can be merged wait in a bucket for each rank, and a bitmap of two levels says which
    buckets hold any: ``low`` has 256 ranks to a number, one more number has a bit for each of ``low``.
    So the next rank is found by two searches for a lowest set bit, however long the piece is.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks
        self.older: dict[str, tuple[int, ...]] = {}
        # Both are empty again after every piece.
        self.low = [0] * ((max(ranks.values(), default=0) >> 8) + 1)
        self.buckets: dict[int, list[int]] = {}

    def __reduce__(self):
        return Encoder, (self.ranks,)

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.older.get(piece) or self.merge(piece.encode())
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= MEMORY:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def merge(self, data: bytes) -> tuple[int, ...]:
        """Merges the pair of lowest rank, leftmost first, until no pair has a rank."""
        ranks, low, buckets = self.ranks, self.low, self.buckets
        if data in ranks:
            return (ranks[data],)
        n, top = len(data), 0
        # Token k begins at byte k; after[k] is where the next one begins, before[k] the previous one.
        after, before, due = list(range(1, n + 2)), list(range(-1, n)), [None] * n
        changed = range(n - 1)
        while True:
            for left in changed:
                rank = due[left] = ranks.get(data[left : after[after[left]]])
                if rank is None:
                    continue
                if rank in buckets:
                    heappush(buckets[rank], left)
                else:
                    buckets[rank] = [left]
                    low[rank >> 8] |= BITS[rank & 255]
                    top |= 1 << (rank >> 8)
            while top:
                block = (top & -top).bit_length() - 1
                bits = low[block]
                rank = block << 8 | (bits & -bits).bit_length() - 1
                bucket = buckets[rank]
                k = heappop(bucket)
                if not bucket:
                    del buckets[rank]
                    low[block] = bits = bits & (bits - 1)
                    if not bits:
                        top &= top - 1
                if due[k] == rank:  # else stale: one of the pair has been merged since
                    break
            else:
                break
            gone = after[k]
            after[k] = end = after[gone]
            due[gone] = due[k] = None
            left = before[k]
            if end < n:
                before[end] = k
                changed = (k,) if left < 0 else (left, k)
            else:
                changed = () if left < 0 else (left,)
        out, k = [], 0
        while k < n:
            out.append(ranks[data[k : after[k]]])
            k = after[k]
        return tuple(out)


def _replaced(batch: pa.RecordBatch, column: str, values: pa.Array, name: str) -> pa.RecordBatch:
    names = batch.schema.names
    kept = [x for x in names if x not in (column, name)]
    return pa.record_batch([*(batch.column(x) for x in kept), values], [*kept, name])


def _schema(rows: DataFrame, column: str, name: str, kind: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name not in (column, name)), f"`{name}` {kind}"])


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", ids_col: str = "token_ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The rows of ``docs`` with ``ids_col``, an array of token ids, in place of ``text_col``.

    Special tokens are ordinary text. A null or empty text has no tokens. Another column that is
    already named ``ids_col`` is dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(ranks))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, split = shared.value, regex.compile(pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                each = [np.fromiter(chain.from_iterable(map(encoder.__getitem__, split.findall(x or ""))), np.int32) for x in some.column(text_col).to_pylist()]
                ends = np.cumsum([0, *map(len, each)])
                yield _replaced(some, text_col, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(each))), ids_col)

    return docs.mapInArrow(run, _schema(docs, text_col, ids_col, "array<int>"))


def decode(rows: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """The rows with ``text_col``, the decoded bytes, in place of ``ids_col``; a null array gives none.

    An id without a token is an error.
    """
    shared = rows.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, x.values.to_numpy(zero_copy_only=False).tolist())) if x.is_valid else b"" for x in batch.column(ids_col)]
            yield _replaced(batch, ids_col, pa.array(texts, pa.binary()), text_col)

    return rows.mapInArrow(run, _schema(rows, ids_col, text_col, "binary"))
