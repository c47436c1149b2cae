"""Token ids as raw binary files with keyed access.

The payload is one long sequence of ids, cut into shards: documents in the order of their keys, each
closed by an end id, nothing in between. An index maps a document's key to its place in a shard. It is a
minimal perfect hash: every bucket of keys is numbered without gaps or clashes, level by level, so the
table beside it needs no empty slots and no keys, only a fingerprint that tells strangers apart.

Files are written by the tasks to a shared folder, under new names. Only those named by the tables that
Spark commits are read, so a lost or repeated task leaves a file that nobody reads.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from profilekit.llm.storage import stored
from profilekit.llm.words import U64, WHITE_SPACE, Words, find_words, mix, pieces
from profilekit.session import run_folder

#: Words whose ids a Python worker remembers from task to task, about; then it starts anew.
REMEMBERED = 2_000_000


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, which may be a URI; Hadoop writes local ones with a single slash."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def _write(path: str, data: bytes) -> None:
    system, at = _open(path)
    system.create_dir(at.rpartition("/")[0], recursive=True)
    with system.open_output_stream(at) as out:
        out.write(data)


class WordIds:
    """Ids of words, each encoded once: for tokenizers that drop white space and look at no word's neighbours."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.clear()

    def clear(self) -> None:
        self.names, self.first, self.size, self.ids = np.zeros(0, U64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, names: np.ndarray, words: list[str]) -> None:
        """Encodes new words in one text; a token's offset in it tells which word it belongs to."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        starts = np.cumsum([0, *(len(w) + 1 for w in words)])
        at = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
        size = np.bincount(np.searchsorted(starts, at, "right") - 1, minlength=len(words))
        first = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.array(found.ids, np.uint32)])
        at = np.searchsorted(self.names, names)
        self.names, self.first, self.size = (np.insert(own, at, new) for own, new in ((self.names, names), (self.first, first), (self.size, size)))

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in order, and how many each text has."""
        if len(self.names) > REMEMBERED:
            self.clear()
        names, one, which = np.unique(words.names(), return_index=True, return_inverse=True)
        new = np.append(self.names, U64(0))[np.searchsorted(self.names, names)] != names
        if new.any():
            self._learn(names[new], [words.data[words.starts[i] : words.ends[i]].decode("utf-8", "replace") for i in one[new]])
        at = np.searchsorted(self.names, names)[which]
        size, first = self.size[at], self.first[at]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(first - ends[:-1], size) + np.arange(ends[-1])]
        return ids, np.diff(ends[words.first])


@lru_cache(maxsize=1)
def _encoder(definition: str):
    """A function from texts to all their ids and how many each has; a worker keeps it for its next tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if ids("a a,\nb") == ids("a") + ids("a,") + ids("b"):
        memory = WordIds(tokenizer)
        return lambda texts: memory.encode(find_words(texts, WHITE_SPACE))

    def whole(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [ids(x.decode("utf-8", "replace")) for x in texts]
        return np.array([i for x in found for i in x], np.uint32), np.array([len(x) for x in found], np.int64)

    return whole


def _write_shards(folder: str, definition: str, end_id: int, dtype: str):
    """Each task writes one shard; rows say where in it the documents are."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = _encoder(definition), TaskContext.get().partitionId()
        system, at = _open(f"{folder}/payload/shard-{shard:06d}-{uuid.uuid4().hex}.bin")
        system.create_dir(at.rpartition("/")[0], recursive=True)
        name, offset = at.rpartition("/")[2], 0
        with system.open_output_stream(at) as out:
            for batch, texts in pieces(batches, "text"):
                ids, size = encode(texts)
                out.write(np.insert(ids, np.cumsum(size), end_id).astype(dtype).tobytes())
                size = size + 1
                starts = offset + np.cumsum(size) - size
                offset += int(size.sum())
                n = len(texts)
                columns = [batch.column("id"), pa.array(np.full(n, shard, np.int32)), pa.array([name] * n), pa.array(starts), pa.array(size)]
                yield pa.record_batch(columns, ["id", "shard", "file", "offset", "size"])

    return run


LEAST_SLOTS = 64


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys[:, 0] ^ mix(keys[:, 1] + U64(level))) % U64(size)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Numbers different keys (rows of two hashes) from 0 on without gaps.

    On each level a key that has a slot to itself takes it; the others go on to the next level, which has
    two slots for each of them. Returns the levels' taken slots and every key's number.
    """
    levels, numbers, left, done = [], np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
    while len(left):
        size = max(LEAST_SLOTS, 2 * len(left))
        slot = _slots(keys[left], len(levels), size)
        taken = np.bincount(slot, minlength=size) == 1
        alone = taken[slot]
        numbers[left[alone]] = done + (np.cumsum(taken) - 1)[slot[alone]]
        done += int(taken.sum())
        levels.append(taken)
        left = left[~alone]
    return levels, numbers


class Bucket:
    """One bucket of the index, read from its file."""

    def __init__(self, folder: str, file: str):
        system, at = _open(f"{folder}/index/{file}")
        with system.open_input_stream(at) as data:
            self.parts = np.load(io.BytesIO(data.read()))
        sizes = self.parts["sizes"]
        bits = np.unpackbits(self.parts["taken"], count=int(sizes.sum())).astype(bool)
        self.sizes, self.begins, self.taken, self.before = sizes.tolist(), (np.cumsum(sizes) - sizes).tolist(), bits, np.cumsum(bits) - bits
        self.table = {k: self.parts[k] for k in ("fingerprint", "shard", "offset", "size")}

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's row in the table, or -1 for a key that is not in the index."""
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (size, begin) in enumerate(zip(self.sizes, self.begins, strict=True)):
            slot = begin + _slots(keys[left], level, size)
            here = self.taken[slot]
            out[left[here]] = self.before[slot[here]]
            left = left[~here]
        known = out >= 0
        known[known] = self.table["fingerprint"][out[known]] == _fingerprint(keys[known])
        return np.where(known, out, -1)


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys[:, 1] ^ U64(0x9E3779B97F4A7C15)) >> U64(32)).astype(np.uint32)


def _keys(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack([np.asarray(table.column(c)).view(U64) for c in ("h1", "h2")], axis=1)


def _build_bucket(folder: str):
    def build(rows: pa.Table) -> pa.Table:
        keys = _keys(rows)
        levels, numbers = perfect_hash(keys)
        columns = {"fingerprint": _fingerprint(keys)} | {c: np.asarray(rows.column(c)) for c in ("shard", "offset", "size")}
        table = {name: np.empty_like(values) for name, values in columns.items()}
        for name, values in columns.items():
            table[name][numbers] = values
        data = io.BytesIO()
        np.savez(data, taken=np.packbits(np.concatenate(levels)), sizes=np.array([len(x) for x in levels]), **table)
        bucket = rows.column("bucket")[0].as_py()
        name = f"bucket-{bucket:06d}-{uuid.uuid4().hex}.npz"
        _write(f"{folder}/index/{name}", data.getvalue())
        return pa.table({"bucket": pa.array([bucket], pa.int64()), "file": [name]})

    return build


def _hashed(key: Column, buckets: int) -> dict[str, Column]:
    """A key's two hashes and its bucket. The hashes are XXH64 of its text, with seed 42 and with the first hash as seed."""
    text = key.cast("string")
    first = F.xxhash64(text)
    return {"h1": first, "h2": F.xxhash64(text, text), "bucket": F.pmod(first, F.lit(buckets)).cast("long")}


@dataclass(frozen=True)
class TokenFiles:
    """Written token ids: the folder, a row for each shard and for each bucket of the index, and the ids' type."""

    folder: str
    shards: DataFrame
    buckets: DataFrame
    n_buckets: int
    dtype: str

    def read(self, keys: DataFrame, key_col: str = "doc_id") -> DataFrame:
        """``key_col``, ``start`` (ids of all documents before it), and ``ids`` for each different key that was written.

        ``ids`` is binary, four little-endian bytes for each id. The index says where a key's ids are; they are
        then read in the order of the files.
        """
        own = keys.select(F.col(key_col).alias("id")).distinct().withColumns(_hashed(F.col("id"), self.n_buckets))
        id_type = f"id {keys.schema[key_col].dataType.simpleString()}"
        placed = own.join(self.buckets, "bucket").repartition("bucket").sortWithinPartitions("bucket")
        found = placed.mapInArrow(_look_up(self.folder), f"{id_type}, shard int, offset long, size long")
        due = found.join(self.shards, "shard").repartitionByRange("shard", "offset").sortWithinPartitions("shard", "offset")
        return due.mapInArrow(_read_ids(self.folder, self.dtype), f"{id_type}, start long, ids binary").withColumnRenamed("id", key_col)


def _runs(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Begin and end of each run of equal values."""
    codes = np.asarray(values.dictionary_encode().indices)
    edges = np.flatnonzero(np.diff(codes)) + 1
    return zip([0, *edges.tolist()], [*edges.tolist(), len(codes)], strict=True)


def _look_up(folder: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = bucket = None
        for batch in batches:
            for begin, end in _runs(batch.column("file")) if batch.num_rows else ():
                part = batch.slice(begin, end - begin)
                if (file := part.column("file")[0].as_py()) != name:
                    name, bucket = file, Bucket(folder, file)
                row = bucket.find(_keys(part))
                known = np.flatnonzero(row >= 0)
                yield pa.record_batch([part.column("id").take(pa.array(known)), *(pa.array(bucket.table[c][row[known]]) for c in ("shard", "offset", "size"))], ["id", "shard", "offset", "size"])

    return run


def _read_ids(folder: str, dtype: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = data = None
        width = np.dtype(dtype).itemsize
        for batch in batches:
            ids = []
            offset, size = (np.asarray(batch.column(c)).tolist() for c in ("offset", "size"))
            for file, at, n in zip(batch.column("file").to_pylist(), offset, size, strict=True):
                if file != name:
                    system, path = _open(f"{folder}/payload/{file}")
                    name, data = file, system.open_input_file(path)
                ids.append(np.frombuffer(data.read_at(n * width, at * width), dtype).astype("<u4").tobytes())
            start = np.asarray(batch.column("before")) + np.asarray(batch.column("offset"))
            yield pa.record_batch([batch.column("id"), pa.array(start), pa.array(ids, pa.binary())], ["id", "start", "ids"])

    return run


def write_token_files(
    docs: DataFrame, definition: str, end_id: int = 1, bucket_keys: int = 1 << 18, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text",
) -> TokenFiles:
    """Writes the token ids of all texts, in ascending order of ``id_col``, each followed by ``end_id``.

    ``definition`` is a tokenizer's JSON text. Ids take two bytes each if the vocabulary allows, else four. The
    files go to ``folder``, by default a new one in the shared work folder. A bucket of the index has about
    ``bucket_keys`` keys, which bounds the memory of the task that builds it.

    A null or empty text has only the end id; texts of any length are encoded whole. A null id comes first and can
    be looked up like any other. Rows that share an id are all written, ordered by a hash of their text, and the key leads
    to the first of them. Without documents the files are empty.
    """
    spark = docs.sparkSession
    folder = (folder or run_folder(spark, "token-files")).rstrip("/")
    vocabulary = Tokenizer.from_str(definition).get_vocab_size()
    dtype = "<u2" if max(vocabulary, end_id + 1) <= 1 << 16 else "<u4"
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).withColumn("tie", F.xxhash64("text"))
    ordered = own.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").drop("tie")
    places = f"id {docs.schema[id_col].dataType.simpleString()}, shard int, file string, offset long, size long"
    places = stored(ordered.mapInArrow(_write_shards(folder, definition, end_id, dtype), places), "token-places")

    shards = places.groupBy("shard", "file").agg(F.sum("size").alias("ids"))  # one row for each task that wrote
    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = stored(shards.select("shard", "file", F.coalesce(before, F.lit(0)).alias("before")), "token-shards")

    n_buckets = places.count() // bucket_keys + 1
    first = places.groupBy("id").agg(F.min(F.struct("shard", "offset", "size")).alias("place")).select("id", "place.*")
    keyed = first.withColumns(_hashed(F.col("id"), n_buckets)).drop("id")
    buckets = stored(keyed.groupBy("bucket").applyInArrow(_build_bucket(folder), "bucket long, file string"), "token-index")
    return TokenFiles(folder, shards, buckets, n_buckets, dtype)
