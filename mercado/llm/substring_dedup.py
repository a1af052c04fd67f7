"""Removing passages that an earlier document has, byte for byte.

A string of 50 bytes is a repeat when it also starts in a document with a
smaller id. The smallest hash among the 20-byte parts of such a string is the
same wherever it occurs, so only strings whose smallest part occurs in several
documents can be repeats; their surroundings are sent to the shard of that
part. There the suffixes are sorted by bucket-pointer refinement: buckets of
equal beginnings are split by the bucket numbers found at later offsets, which
doubles the sorted depth each time until it covers the whole string.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.llm.text import every_hash, lists, mix, pieces, ranges, rows_of, text_bytes

LENGTH, PART, FIRST_DEPTH = 50, 20, 13
SHARD_BYTES = 2 << 20
PIECE = 4 << 20  # every piece sends a row to most shards, so few large ones


def smallest_parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring 50-byte strings with the same smallest part: start, count, hash of the part."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    least, width = every_hash(data, PART), 1
    while 2 * width <= LENGTH - PART + 1:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = LENGTH - PART + 1 - width
    least = np.minimum(least[:n], least[rest : rest + n])
    whole = np.repeat(offsets[1:] - LENGTH, np.diff(offsets))[:n] >= np.arange(n)  # inside one row
    edge = np.ones(n + 1, bool)
    edge[1:-1] = (least[1:] != least[:-1]) | (whole[1:] != whole[:-1])
    row_starts = offsets[offsets < n]
    edge[row_starts] = True
    edges = np.flatnonzero(edge)
    starts, counts = edges[:-1], np.diff(edges)
    inside = whole[starts]
    return starts[inside], counts[inside], least[starts[inside]]


def equal_strings(data: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """The starts of strings that several owners have, and the smallest owner of each.

    The first buckets hold suffixes with the same ``FIRST_DEPTH`` bytes. Each
    round splits them by the bucket numbers a sorted depth further on; buckets
    with a single owner are settled and leave.
    """
    bucket, depth = every_hash(data, FIRST_DEPTH), FIRST_DEPTH
    while True:
        step = min(depth, length - depth)
        if step:  # the numbers of longer buckets follow from those of two shorter ones
            bucket = mix(bucket[: len(bucket) - step] * np.uint64(0x9E3779B97F4A7C15) + bucket[step:])
        by = np.lexsort((owners, bucket[starts]))
        starts, owners = starts[by], owners[by]
        number = bucket[starts]
        first = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]])) if len(starts) else np.empty(0, np.int64)
        size = np.diff(np.append(first, len(starts)))
        several = owners[first] != owners[first + size - 1]
        use = ranges(first[several], size[several])
        least = np.repeat(owners[first[several]], size[several])
        starts, owners = starts[use], owners[use]
        depth += step
        if depth == length:
            return starts, least


def _by_shard(part: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings the parts of a shard together, the shards present, and where each begins and ends."""
    shard = (part % np.uint64(shards)).astype(np.int64)
    present, size = np.unique(shard, return_counts=True)
    return np.argsort(shard, kind="stable"), present, np.concatenate([[0], np.cumsum(size)])


def _short(part: np.ndarray) -> np.ndarray:
    """Half of a part's hash, which tells parts of one shard or one document apart well enough to find candidates."""
    return (part >> np.uint64(32)).astype(np.uint32)


def shard_count(docs: DataFrame) -> int:
    """Shards of about ``SHARD_BYTES`` of text, and one per shuffle partition at least."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES))


def shared_parts(docs: DataFrame, shards: int) -> DataFrame:
    """(of, parts): for each document, the smallest parts that other documents have as well."""

    def ask(batches):
        for piece in pieces(batches, limit=PIECE):
            data, offsets = text_bytes(piece.column("text"))
            starts, _, part = smallest_parts(data, offsets)
            ids = piece.column("doc_id").to_numpy()[rows_of(starts, offsets)]
            by, present, ends = _by_shard(part, shards)
            yield pa.RecordBatch.from_arrays(
                [pa.array(present), lists(ids[by], ends), lists(_short(part[by]).view(np.int32), ends)], ["shard", "docs", "parts"]
            )

    def answer(table: pa.Table) -> pa.Table:
        ids = table["docs"].combine_chunks().flatten().to_numpy()
        part = table["parts"].combine_chunks().flatten().to_numpy()
        by = np.lexsort((ids, part))
        ids, part = ids[by], part[by]
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        size = np.diff(np.append(first, len(part)))
        several = ids[first] != ids[first + size - 1]
        use = ranges(first[several], size[several])
        ids, part = ids[use], part[use]
        by = np.argsort(ids, kind="stable")
        of, count = np.unique(ids, return_counts=True)
        return pa.table({"of": of, "parts": lists(part[by], np.concatenate([[0], np.cumsum(count)]))})

    asked = docs.mapInArrow(ask, "shard long, docs array<long>, parts array<int>")
    return (
        asked.groupBy("shard").applyInArrow(answer, "of long, parts array<int>")
        .groupBy("of").agg(F.flatten(F.collect_list("parts")).alias("parts"))
    )


def repeats(candidates: DataFrame, shards: int) -> DataFrame:
    """(of, spans): the byte ranges (start, end, start, end, ...) of each document that earlier ones have."""

    def cut(batches):
        for piece in pieces(batches, limit=PIECE):
            data, offsets = text_bytes(piece.column("text"))
            starts, counts, part = smallest_parts(data, offsets)
            row = rows_of(starts, offsets)
            parts = piece.column("parts")
            known = parts.flatten().to_numpy().view(np.uint32)
            known_row = np.repeat(np.arange(len(parts)), parts.value_lengths().to_numpy())
            use = np.isin((row << 32) + _short(part), (known_row << 32) + known)
            starts, counts, part, row = starts[use], counts[use], part[use], row[use]
            by, present, ends = _by_shard(part, shards)
            starts, counts, row = starts[by], counts[by], row[by]
            sizes = counts + LENGTH - 1
            text = data[ranges(starts, sizes)]
            text_ends = np.concatenate([[0], np.cumsum(sizes)])[ends]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(present), lists(piece.column("doc_id").to_numpy()[row], ends), lists((starts - offsets[row]).astype(np.int32), ends),
                    lists(counts.astype(np.int32), ends), pa.array([text[a:b].tobytes() for a, b in zip(text_ends, text_ends[1:])], pa.binary()),
                ],
                ["shard", "docs", "starts", "counts", "text"],
            )

    def find(table: pa.Table) -> pa.Table:
        ids, at, counts = (table[c].combine_chunks().flatten().to_numpy() for c in ("docs", "starts", "counts"))
        data = np.frombuffer(b"".join(table["text"].to_pylist()), np.uint8)
        sizes = counts + LENGTH - 1
        place = np.cumsum(sizes) - sizes
        starts = ranges(place, counts)
        found, least = equal_strings(data, starts, np.repeat(ids, counts))
        piece = np.searchsorted(place, found, "right") - 1
        later = ids[piece] > least
        of, start = ids[piece[later]], (at[piece] + found - place[piece])[later]
        by = np.lexsort((start, of))
        of, start = of[by], start[by]
        new = np.concatenate([[True], (of[1:] != of[:-1]) | (start[1:] != start[:-1] + 1)]) if len(of) else np.empty(0, bool)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(of)) - 1
        spans = np.stack([start[first], start[last] + LENGTH], axis=1).ravel() if len(of) else np.empty(0, np.int64)
        docs, count = np.unique(of[first], return_counts=True)
        return pa.table({"of": docs, "spans": lists(spans, 2 * np.concatenate([[0], np.cumsum(count)]))})

    cuts = candidates.mapInArrow(
        cut, "shard long, docs array<long>, starts array<int>, counts array<int>, text binary"
    )
    return (
        cuts.groupBy("shard").applyInArrow(find, "of long, spans array<long>")
        .groupBy("of").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_bytes, n_removed, n_spans) with the remaining text as bytes.

    Every byte covered by a 50-byte string that also starts in a document with
    a smaller id is removed; strings are judged on the input, so what an
    earlier document loses still counts. The rest may end inside a character,
    hence bytes. A null text is empty. Documents without an id have no place in
    the order: they stay whole and remove nothing.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = docs.where("doc_id is not null")
    shards = shard_count(known)
    parts = shared_parts(known, shards)
    candidates = known.join(parts, F.expr("doc_id = of")).select("doc_id", "text", "parts")
    marked = known.join(repeats(candidates, shards), F.expr("doc_id = of"), "left").select("doc_id", "text", "spans")
    marked = marked.union(docs.where("doc_id is null").select("doc_id", "text", F.lit(None).cast("array<long>")))

    def remove(batches):
        for piece in pieces(batches):
            data, offsets = text_bytes(piece.column("text"))
            spans = piece.column("spans").fill_null([])
            row = np.repeat(offsets[:-1], spans.value_lengths().to_numpy() // 2)
            ends = spans.flatten().to_numpy().reshape(-1, 2)
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, row + ends[:, 0], 1)
            np.add.at(change, row + ends[:, 1], -1)
            gone = np.cumsum(change[:-1]) > 0
            texts, removed, runs = [], [], []
            for a, b in zip(offsets, offsets[1:]):
                cut = gone[a:b]
                texts.append(data[a:b][~cut].tobytes())
                removed.append(int(cut.sum()))
                runs.append(int(np.count_nonzero(cut[1:] & ~cut[:-1]) + (b > a and cut[0])))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(texts, pa.binary()), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                ["doc_id", "text", "n_bytes", "n_removed", "n_spans"],
            )

    return marked.mapInArrow(remove, "doc_id long, text binary, n_bytes long, n_removed long, n_spans long")
