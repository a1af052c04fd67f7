"""Dropping lines that many documents share, by probing a sharded perfect hash.

Lines are compared without surrounding white space and ASCII case. The lines
found in enough documents are split into shards; each shard is a minimal
perfect hash whose slots index arrays of fingerprints, document counts and the
one document that keeps the line. Documents look their lines up in these
arrays, so no text is shuffled. The arrays are broadcast in groups of bounded
size, each with a pass of its own over the documents.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.llm.tables import beside_row, map_texts, stored, with_text
from mercado.llm.text import LOWER, lines, mix, pieces, per_row, span_hashes, text_bytes, words

MIN_CHARS = 40
MIN_DOCUMENTS = 5
KEYS_PER_SHARD = 500_000
GROUP_BYTES = 64 << 20
NO_ID = -(1 << 63)  # documents without an id count as the smallest


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys in about three bits a key.

    Every level is a bit array; a key that has its position in a level to
    itself is settled there, the others try the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, before = [], 0
        while len(keys):
            size = 2 * len(keys) + 64
            at = self._position(keys, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            bits = np.packbits(alone, bitorder="little")
            blocks = np.pad(bits, (0, -len(bits) % 8)).view(np.uint64)
            counts = np.bitwise_count(blocks).astype(np.int64)
            self.levels.append((size, blocks, (before + np.cumsum(counts) - counts).astype(np.uint32)))
            before += int(counts.sum())
            keys = keys[~alone[at]]

    @staticmethod
    def _position(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; a key that was not built in gets any slot, or -1."""
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (size, blocks, ranks) in enumerate(self.levels):
            at = self._position(keys[left], level, size)
            block, bit = blocks[at >> 6], (at & 63).astype(np.uint64)
            hit = (block >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(block & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (ranks[at >> 6].astype(np.int64) + below)[hit]
            left = left[~hit]
        return found


def line_keys(data: np.ndarray, offsets: np.ndarray):
    """Lines (starts, ends, rows), which of them are long enough, and two hashes of each such line's key."""
    data = LOWER[data]
    starts, ends, rows = lines(data, offsets)
    word_starts, word_ends, _ = words(data, offsets)
    first, after = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    filled = np.flatnonzero(after > first)
    a, b = word_starts[first[filled]], word_ends[after[filled] - 1]
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    long = points[b] - points[a] >= MIN_CHARS
    a, b = a[long], b[long]
    return starts, ends, rows, filled[long], span_hashes(data, a, b), span_hashes(data, a, b, 1)


def shared_lines(docs: DataFrame) -> DataFrame:
    """(key, fingerprint, documents, keeper) of every line key found in enough documents."""

    def find(batches):
        for piece in pieces(batches):
            _, _, rows, at, key, mark = line_keys(*text_bytes(piece.column("text")))
            row = rows[at]
            by = np.lexsort((mark, key, row))
            new = np.ones(len(by), bool)
            new[1:] = (row[by][1:] != row[by][:-1]) | (key[by][1:] != key[by][:-1]) | (mark[by][1:] != mark[by][:-1])
            by = by[new]
            ids = piece.column("doc_id").take(pa.array(row[by]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[by].view(np.int64)), pa.array(mark[by].view(np.int64)), ids], ["key", "mark", "doc_id"]
            )

    found = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    return (
        map_texts(found, find, "key long, mark long, doc_id long")
        .groupBy("key", "mark")
        .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= MIN_DOCUMENTS)
    )


def line_index(docs: DataFrame) -> tuple[DataFrame, int]:
    """One row per shard (shard, size, arrays) and the number of shards."""
    found = stored(shared_lines(docs), "lines")
    n_shards = max(1, -(-found.count() // KEYS_PER_SHARD))

    def build(table: pa.Table) -> pa.Table:
        key, mark, documents, keeper = (table[c].to_numpy() for c in ("key", "mark", "documents", "keeper"))
        index = PerfectHash(key.view(np.uint64))
        at = np.argsort(index.slots(key.view(np.uint64)))
        arrays = pickle.dumps((index, mark.view(np.uint64)[at], documents[at].astype(np.uint32), keeper[at]), protocol=5)
        return pa.table({"shard": table["shard"][:1], "size": [len(arrays)], "arrays": [arrays]})

    sharded = found.withColumn("shard", F.pmod("mark", F.lit(n_shards)))
    shards = sharded.groupBy("shard").applyInArrow(build, "shard long, size long, arrays binary")
    return stored(shards, "line-index"), n_shards


def groups(shards: DataFrame) -> Iterator[dict[int, bytes]]:
    """The shards' arrays, in groups of at most ``GROUP_BYTES`` (or one shard)."""
    group, total = [], 0
    for shard, size in shards.select("shard", "size").orderBy("shard").toLocalIterator():
        if group and total + size > GROUP_BYTES:
            yield _fetch(shards, group)
            group, total = [], 0
        group.append(shard)
        total += size
    if group:
        yield _fetch(shards, group)


def _fetch(shards: DataFrame, group: list[int]) -> dict[int, bytes]:
    return {r.shard: bytes(r.arrays) for r in shards.where(F.col("shard").isin(group)).collect()}


def without_lines(data: np.ndarray, offsets: np.ndarray, starts, ends, rows, dropped: np.ndarray) -> pa.Array:
    """The texts without the dropped lines, the others joined by newlines."""
    n_rows = len(offsets) - 1
    change = np.zeros(len(data) + 2, np.int64)
    np.add.at(change, starts[dropped], 1)
    np.add.at(change, np.minimum(ends[dropped] + 1, offsets[rows[dropped] + 1]), -1)
    keep = np.cumsum(change[: len(data)]) == 0
    kept = np.flatnonzero(~dropped)
    last = np.full(n_rows, -1)
    last[rows[kept]] = kept
    last = last[last >= 0]
    newline = ends[last][ends[last] < offsets[rows[last] + 1]]  # after the last line kept, if others followed
    keep[newline] = False
    sizes = np.zeros(n_rows + 1, np.int32)
    np.cumsum(per_row(keep, offsets), out=sizes[1:])
    return pa.StringArray.from_buffers(n_rows, pa.py_buffer(sizes), pa.py_buffer(data[keep]))


def without_shared_lines(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``row`` (the columns in ``keep``), the remaining ``text``, ``n_lines`` before and ``n_dropped``.

    A line found (as a key of at least 40 characters) in five documents or more
    stays only in the document with the largest id holding it. A null or empty
    text is one empty line. Documents without an id count as having the
    smallest, and all keep a line that no other document holds.
    """
    shards, n_shards = line_index(docs)
    text = F.coalesce("text", F.lit(""))
    table = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
        F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"),
        text.alias("text"),
        (F.length(text) - F.length(F.translate(text, "\n", "")) + 1).cast("long").alias("n_lines"),
        F.lit(0).cast("long").alias("n_dropped"),
    )
    schema = beside_row(table, "doc_id long, text string, n_lines long, n_dropped long")
    for number, group in enumerate(groups(shards)):
        if number:
            table = stored(table, "lines-left")  # one group's arrays in memory at a time
        table = map_texts(table, _dropping(docs.sparkSession.sparkContext.broadcast(group), n_shards), schema)
    return table.drop("doc_id")


def _dropping(group, n_shards: int):
    def run(batches):
        index = {shard: pickle.loads(arrays) for shard, arrays in group.value.items()}
        for piece in pieces(batches):
            data, offsets = text_bytes(piece.column("text"))
            starts, ends, rows, at, key, mark = line_keys(data, offsets)
            ids = piece.column("doc_id").to_numpy()
            dropped = np.zeros(len(starts), bool)
            shard = mark.view(np.int64) % n_shards
            for number, (perfect, marks, documents, keeper) in index.items():
                mine = np.flatnonzero(shard == number)
                slot = perfect.slots(key[mine])
                known = (slot >= 0) & (marks[slot] == mark[mine]) & (documents[slot] >= MIN_DOCUMENTS)
                mine, slot = mine[known], slot[known]
                dropped[at[mine]] = keeper[slot] != ids[rows[at[mine]]]
            text = without_lines(data, offsets, starts, ends, rows, dropped)
            n = piece.column("n_dropped").to_numpy() + np.bincount(rows[dropped], minlength=len(ids))
            yield pa.RecordBatch.from_arrays(
                [piece.column("row"), piece.column("doc_id"), text, piece.column("n_lines"), pa.array(n)],
                ["row", "doc_id", "text", "n_lines", "n_dropped"],
            )

    return run


def deduplicated(docs: DataFrame) -> DataFrame:
    """``docs`` without the shared lines: the same rows and columns, with the remaining text."""
    return with_text(docs, without_shared_lines(docs, [c for c in docs.columns if c != "text"]))
