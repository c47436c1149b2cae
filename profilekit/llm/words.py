"""Words of many texts at once, as positions and 64-bit names in numpy arrays.

The operators that read whole texts run inside Spark tasks on Arrow batches. This module gives them
the words of a batch without making a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text bytes that are worked on at a time; bounds a task's memory whatever the batch size.
PIECE_BYTES = 4_000_000
#: The same for work that gains nothing from larger pieces.
SMALL_PIECE_BYTES = 1_000_000
#: Words longer than this are hashed one by one.
LONG_WORD = 256

U64 = np.uint64


def _table(breaks: Iterable[int]) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(breaks)] = True
    return table


#: Bytes between words of running text: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = _table([0x20, *range(0x09, 0x0E)])
#: Bytes between words made of letters and digits: all of ASCII but 0-9, A-Z and a-z.
NOT_ALPHANUMERIC = _table(c for c in range(128) if not chr(c).isalnum())

#: Bases of two hashes that together identify a sequence of words.
BASES = (U64(0x9E3779B97F4A7C15), U64(0xD6E8FEB86659FD93))

#: For ``bytes.translate``: A-Z in lower case.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

#: For ``bytes.translate``: letters and digits in lower case, every other ASCII byte a space.
PLAIN = bytes(0x20 if NOT_ALPHANUMERIC[c] else LOWER[c] for c in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers one to one, so that every bit depends on every other."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def sequence_hash(names: np.ndarray, starts: np.ndarray, length: np.ndarray | int, base: np.uint64) -> np.ndarray:
    """A hash of ``length`` consecutive names from each start."""
    length = np.broadcast_to(length, len(starts))
    out = np.zeros(len(starts), U64)
    for k in range(int(length.max(initial=0))):
        if (more := k < length).all():
            out = out * base + names[starts + k]
        else:
            out[more] = out[more] * base + names[starts[more] + k]
    return out


def window_starts(first: np.ndarray, width: int) -> np.ndarray:
    """Where windows of ``width`` words begin that lie within one text."""
    end = np.repeat(first[1:], np.diff(first))
    return np.flatnonzero(np.arange(first[-1]) + width <= end)


@dataclass
class Words:
    """The words of several texts, in order; ``first[k]:first[k + 1]`` are those of text k."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    #: Where each text begins in ``data``.
    offsets: np.ndarray

    def names(self) -> np.ndarray:
        """A 64-bit hash of each word; equal words have equal names anywhere."""
        n = len(self.starts)
        padded = np.frombuffer(self.data + bytes(8), np.uint8)
        eights = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        size = self.ends - self.starts
        out = mix(size.astype(U64) + U64(0x9E3779B97F4A7C15))
        masks = np.array([(1 << 8 * k) - 1 for k in range(9)], U64)
        todo, at = np.arange(n), self.starts
        short = size <= LONG_WORD
        if not short.all():
            for i in np.flatnonzero(~short):
                out[i] = xxhash.xxh64_intdigest(self.data[self.starts[i] : self.ends[i]])
            todo = np.flatnonzero(short)
            at = self.starts[todo]
        while len(todo):
            left = self.ends[todo] - at
            out[todo] = mix(out[todo] ^ (eights[at] & masks[np.minimum(left, 8)]))
            more = left > 8
            todo, at = todo[more], at[more] + 8
        return out


def find_words(texts: list[bytes], breaks: np.ndarray) -> Words:
    """Finds the maximal runs of bytes that are not ``breaks`` in every text."""
    data = b"\n".join(texts) + b"\n"
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(x) + 1 for x in texts], out=offsets[1:])
    out = breaks[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(out[1:] != out[:-1]) + 1
    if len(data) > 0 and not out[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; a null is an empty text."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def pieces(batches: Iterable[pa.RecordBatch], column: str, size: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cuts batches into pieces of about ``size`` text bytes, each with its texts; never splits a text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(ends):
            base = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, base + size, "right")))
            part = batch.slice(at, to - at)
            yield part, text_bytes(part.column(column))
            at = to
