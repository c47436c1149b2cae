"""Near-duplicate documents by SimHash fingerprints, compared at the anchors of a covering code.

A fingerprint has two halves of 31 bits (two bits are left over). The words of the Hamming code of
length 31 are the anchors of a half: every 31-bit number is within 1 bit, the covering radius, of one.
Fingerprints that differ in at most ``max_bits`` bits differ in at most half as many in one of the
halves. Some number lies midway between these two halves, and its anchor is within the radius plus half
that difference of both. So each fingerprint goes to every anchor that near, and all pairs meet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profilekit.llm.components import checkpointed, connected_components
from profilekit.llm.storage import stored
from profilekit.llm.words import LOWER, text_bytes

SEED = 42
HALF = 31
#: Fingerprints compared with each other in one go; larger groups at an anchor are dealt out in blocks.
BLOCK = 4096


def simhash(words: list[bytes], shingle: int) -> int:
    """Bit i is set if it is set in over half the hashes of the shingles; no words give zero."""
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    last = max(0, len(words) - shingle)
    digest = xxhash.xxh64_intdigest
    hashes = [digest(text[s:e], SEED) for s, e in zip(starts[: last + 1].tolist(), (ends[min(shingle, len(words)) - 1 :] - 1).tolist(), strict=True)]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        some = np.array(hashes[at : at + (1 << 16)], ">u8")
        counts += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fingerprint`` (a long that holds the 64 bits) of every row.

    A-Z is lower-cased; words are what ASCII white space separates; a text with fewer words than a
    shingle is one shingle, a null or empty text has fingerprint zero.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(x.translate(LOWER).split(), shingle) for x in text_bytes(batch.column("text"))]
            yield pa.record_batch([batch.column("id"), pa.array(np.array(prints, np.uint64).view(np.int64))], ["id", "fingerprint"])

    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    out = own.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, fingerprint long")
    return out.withColumnRenamed("id", id_col)


def anchor_steps(reach: int) -> list[np.ndarray]:
    """For each syndrome, the bits to flip to get to every anchor within ``reach`` bits."""
    steps: list[list[int]] = [[] for _ in range(HALF + 1)]
    for weight in range(reach + 1):
        for places in combinations(range(1, HALF + 1), weight):
            syndrome = 0
            for p in places:
                syndrome ^= p
            steps[syndrome].append(sum(1 << p - 1 for p in places))
    return [np.array(x, np.int64) for x in steps]


def _anchors(max_bits: int):
    """Rows for each fingerprint and each anchor near one of its halves."""
    steps = anchor_steps(1 + (max_bits // 2 + 1) // 2)
    flips, count = np.concatenate(steps), np.array([len(x) for x in steps])
    begin = np.cumsum(count) - count
    checks = [np.int64(sum(1 << p - 1 for p in range(1, HALF + 1) if p >> k & 1)) for k in range(5)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy()
            for at in range(0, len(prints), 20_000):
                some = prints[at : at + 20_000]
                for half in (0, 1):
                    bits = (some >> half * HALF) & np.int64((1 << HALF) - 1)
                    syndrome = sum((np.bitwise_count(bits & c).astype(np.int64) & 1) << k for k, c in enumerate(checks))
                    n = count[syndrome]
                    row = np.repeat(np.arange(len(some)), n)
                    step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                    anchor = bits[row] ^ flips[begin[syndrome[row]] + step]
                    yield pa.record_batch([pa.array(anchor | half << HALF), pa.array(some[row]), batch.column("node").take(pa.array(at + row))], ["anchor", "fingerprint", "node"])

    return run


def join_links(group: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For rows sorted by group, the first row that each one is linked with inside its group, maybe by others."""
    n = len(group)
    root = np.arange(n)
    rows, distance = np.arange(n), 0
    while len(rows):
        distance += 1
        rows = rows[rows + distance < n]
        rows = rows[group[rows] == group[rows + distance]]
        new = rows[(root[rows] != root[rows + distance])]
        new = new[np.bitwise_count(prints[new] ^ prints[new + distance]) <= max_bits]
        if len(new):
            joined: dict[int, int] = {}

            def find(x: int, joined: dict[int, int] = joined) -> int:
                while x in joined:
                    x = joined[x]
                return x

            for a, b in np.unique(np.stack([root[new], root[new + distance]], 1), axis=0).tolist():
                a, b = find(a), find(b)
                if a != b:
                    joined[max(a, b)] = min(a, b)
            moved = np.arange(n)
            old = np.fromiter(joined, np.int64, len(joined))
            moved[old] = [find(x) for x in old.tolist()]
            root = moved[root]
    return root


def _links(max_bits: int):
    """Edges between the nodes of linked fingerprints, a star for each linked set in a group."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def edges(table: pa.Table) -> pa.RecordBatch:
            table = table.combine_chunks()
            root = join_links(table["group"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64), max_bits)
            linked = np.flatnonzero(root != np.arange(len(root)))
            node = table["node"].combine_chunks()
            return pa.record_batch([node.take(pa.array(linked)), node.take(pa.array(root[linked]))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            group = batch.column("group").to_numpy()
            cut = int(np.searchsorted(group, group[-1]))  # the last group may go on in the next batch
            if cut or held and held[-1].column("group")[-1].as_py() != group[0].item():
                yield edges(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield edges(pa.Table.from_batches(held))

    return run


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` (long) and ``component_id`` of every row.

    Rows are linked if their fingerprints differ in at most ``max_bits`` bits; the component is named
    by the smallest id that can be reached over links. Rows without an id belong to the component of
    their fingerprint (null if no other row has it) and link no others. Rows that share an id are one
    node. Other columns are not read.
    """
    prints = checkpointed(fingerprints(docs, shingle, id_col, text_col))
    id_type = docs.schema[id_col].dataType.simpleString()
    nodes = checkpointed(prints.groupBy("fingerprint").agg(F.min(id_col).alias("node")))

    near = nodes.where("node is not null").mapInArrow(_anchors(max_bits), f"anchor long, fingerprint long, node {id_type}")
    large = near.groupBy("anchor").count().where(F.col("count") > BLOCK).select("anchor", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    own, other = F.pmod(F.xxhash64("fingerprint"), blocks), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    dealt = near.join(large, "anchor", "left").select("anchor", "fingerprint", "node", own.alias("own"), other)
    group = F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other")).alias("group")
    grouped = dealt.select(group, "fingerprint", "node").repartition("group").sortWithinPartitions("group")
    roots = connected_components(grouped.mapInArrow(_links(max_bits), f"a {id_type}, b {id_type}"))

    named = nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each component, the one whose id names it; rows without an id stay.

    Of rows that share this id, the one whose text sorts first stays.
    """
    found = near_duplicates(docs, shingle, max_bits, id_col, text_col).where(F.col(id_col).isNotNull())
    ids = found.groupBy(F.col(id_col).alias("own")).agg(F.max(F.col(id_col) != F.col("component_id")).alias("other"), F.count("*").alias("n"))
    # Written tables have a known size: while they are small, Spark need not shuffle the texts to join them.
    ids = stored(ids.where("other or n > 1"), "duplicate-ids")
    shared = stored(ids.where("not other"), "shared-ids")
    single = docs.join(ids, docs[id_col] == ids["own"], "left_anti")
    repeated = docs.join(shared, docs[id_col] == shared["own"], "left_semi")
    place = max(docs.columns, key=len) + "_place"  # longer than any column's name
    repeated = repeated.withColumn(place, F.row_number().over(Window.partitionBy(id_col).orderBy(text_col)))
    return single.union(repeated.where(F.col(place) == 1).drop(place))
