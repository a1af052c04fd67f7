"""Document fingerprints from closed syncmers, and how a fingerprint follows an edit.

A run of 12 bytes is an anchor when the smallest hash among its 4-byte parts
lies at its very beginning or end. Whether a run is one depends on nothing
around it, so an edit changes only the anchors it touches. A fingerprint keeps
a text's anchors with the smallest hashes, with their positions; two
fingerprints are alike as far as they share anchors in the same order.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.llm.tables import map_texts
from mercado.llm.text import lists, mix, pieces, rows_of, span_hashes, text_bytes

RUN, PART = 12, 4
ANCHORS = 32
NO_ID = -(1 << 63)

Anchors = list[tuple[int, int]]


def syncmers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and 32-bit hashes of the anchors, in order; runs do not cross rows."""
    n = len(data) - RUN + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint32)
    wide = data.astype(np.uint32)
    part = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    order = part * np.uint32(0x9E3779B1)
    order ^= order >> np.uint32(15)
    order *= np.uint32(0x85EBCA77)
    least, width = order, 1
    while 2 * width <= RUN - PART + 1:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = RUN - PART + 1 - width
    least = np.minimum(least[:n], least[rest : rest + n])
    at = np.flatnonzero((least == order[:n]) | (least == order[RUN - PART : RUN - PART + n]))
    at = at[at + RUN <= offsets[rows_of(at, offsets) + 1]]
    hashed = mix(part[at] | part[at + 4].astype(np.uint64) << np.uint64(32)) + part[at + 8]
    return at, (mix(hashed) >> np.uint64(32)).astype(np.uint32)


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> list[Anchors]:
    """Per row, the ``ANCHORS`` smallest different hashes with their first positions.

    A text without an anchor has one for its whole; an empty text has none.
    """
    at, value = syncmers(data, offsets)
    row = rows_of(at, offsets)
    n_rows = len(offsets) - 1
    found: list[Anchors] = [[] for _ in range(n_rows)]
    count = np.bincount(row, minlength=n_rows)
    limit = np.minimum((2.0 * ANCHORS + 16) / np.maximum(count, 1), 1.0) * 2.0**32
    todo = np.ones(n_rows, bool)
    while todo.any():  # most rows need only their small hashes; the others take all
        use = np.flatnonzero(todo[row] & (value < limit[row]))
        use = use[np.lexsort((at[use], value[use], row[use]))]
        new = np.ones(len(use), bool)
        new[1:] = (row[use][1:] != row[use][:-1]) | (value[use][1:] != value[use][:-1])
        use = use[new]
        size = np.bincount(row[use], minlength=n_rows)
        ends = np.cumsum(size)
        values, places = value[use].tolist(), (at[use] - offsets[row[use]]).tolist()
        for r in np.flatnonzero(todo):
            a = ends[r] - size[r]
            b = min(ends[r], a + ANCHORS)
            found[r] = list(zip(values[a:b], places[a:b]))
        todo &= (size < ANCHORS) & (limit < 2.0**32)
        limit[todo] = 2.0**32
    whole = np.flatnonzero((count == 0) & (np.diff(offsets) > 0))
    for r, h in zip(whole, span_hashes(data, offsets[whole], offsets[whole + 1]) >> np.uint64(32)):
        found[r] = [(int(h), 0)]
    return found


def likeness(a: Anchors, b: Anchors) -> float:
    """The share of both texts' smallest anchors that they have in common, in the same order."""
    if not a or not b:
        return float(a == b)
    places = dict(b)
    union = sorted(dict(a).keys() | places.keys())[:ANCHORS]
    here, chain = dict(a), []
    for _, place in sorted((here[h], places[h]) for h in union if h in here and h in places):
        k = bisect_left(chain, place)
        chain[k : k + 1] = [place]
    return len(chain) / len(union)


def text_of(anchors: Anchors) -> str:
    return ".".join(f"{value:08x}{place:x}" for value, place in anchors)


def anchored(docs: DataFrame) -> DataFrame:
    """(doc_id, anchors): every anchor (position, hash) of every text, in order, for matching passages by position.

    Positions count bytes. Two texts share an anchor wherever they share a passage
    that has one, and that is nearly every passage of 30 bytes. A null text has none.
    """

    def run(batches):
        for piece in pieces(batches):
            data, offsets = text_bytes(piece.column("text"))
            at, value = syncmers(data, offsets)
            row = rows_of(at, offsets)
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=piece.num_rows))])
            anchors = pa.StructArray.from_arrays([pa.array(at - offsets[row]), pa.array(value.astype(np.int64))], ["position", "hash"])
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), lists(anchors, ends)], ["doc_id", "anchors"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(texts, run, f"doc_id {kind}, anchors array<struct<position:bigint,hash:bigint>>")


def with_next(docs: DataFrame) -> DataFrame:
    """All documents by falling id in sorted runs, each run ending with the document after its last.

    The runs' borders are ids of the table itself, so a run's first document is
    known beforehand and also goes to the run before it. Texts move once.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    n = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / n for k in range(1, n)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 100 * n).alias("q"), F.max("doc_id").alias("last")).first()
    borders = np.array(sorted({*(found.q or []), *([] if found.last is None else [found.last])}), np.int64)

    def place(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            run = np.searchsorted(borders, ids)
            first = np.flatnonzero(borders[run] == ids)
            for rows, to, guest in ((batch, run, False), (batch.take(pa.array(first)), (run[first] + 1) % len(borders), True)):
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(to), pa.array(np.full(len(to), guest))], ["doc_id", "text", "run", "guest"]
                )

    placed = docs.mapInArrow(place, "doc_id long, text string, run long, guest boolean")
    return placed.repartition("run").sortWithinPartitions("run", "guest", F.desc("doc_id"), "text")


def fingerprinted(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The edited text has its last half (rounded down, in characters) replaced by
    as many characters from the start of the next document in order of falling
    ids; after the last comes the first. ``near_edited`` compares the text's
    fingerprint with the edited one's, ``near_next`` with the next document's.
    A null text is empty; documents without an id come last.
    """

    def run(batches):
        before = None
        for piece in pieces(batches):
            if before is not None:
                piece = pa.concat_batches([before, piece])
            before = piece.slice(piece.num_rows - 1)
            texts, guest = piece.column("text").to_pylist(), piece.column("guest").to_pylist()
            rows = [i for i in range(len(texts) - 1) if not guest[i]]
            edited = [texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][: len(texts[i]) // 2] for i in rows]
            own = fingerprints(*text_bytes(piece.column("text")))
            new = fingerprints(*text_bytes(pa.array(edited, pa.string())))
            ids = piece.column("doc_id").to_pylist()
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array([None if ids[i] == NO_ID else ids[i] for i in rows], pa.int64()),
                    "n_chars": pa.array([len(texts[i]) for i in rows], pa.int64()),
                    "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                    "fingerprint": pa.array([text_of(own[i]) for i in rows], pa.string()),
                    "edited_fingerprint": pa.array([text_of(a) for a in new], pa.string()),
                    "near_edited": pa.array([likeness(own[i], a) for i, a in zip(rows, new)], pa.float64()),
                    "near_next": pa.array([likeness(own[i], own[i + 1]) for i in rows], pa.float64()),
                }
            )

    return with_next(docs).mapInArrow(
        run,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
