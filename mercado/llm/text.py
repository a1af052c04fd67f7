"""Whole columns of text as NumPy arrays: bytes, words, lines and their hashes.

A batch of documents is one array of UTF-8 bytes plus the offset of each row,
so a task works on millions of characters per call instead of one word at a
time. White space is the six ASCII characters ``\\t \\n \\v \\f \\r`` and space.
A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE = np.random.default_rng(20).integers(1, 1 << 63, (2, 256), dtype=np.uint64)
_tables: dict[str, np.ndarray] = {}


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows, one after another, and each row's offset (one more than rows)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def pieces(
    batches: Iterable[pa.RecordBatch],
    text: Callable[[pa.RecordBatch], pa.Array] = lambda b: b.column("text"),
    limit: int = PIECE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text; a longer text is a batch of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(text(batch)), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of true values that do not cross rows: their starts, ends and row numbers."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = np.unique(offsets[(offsets > 0) & (offsets < len(inside))])
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, rows_of(starts, offsets)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and row numbers of the words (runs without white space)."""
    return spans(~SPACE[data], offsets)


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and row numbers of the lines between newlines; an empty text has one."""
    breaks = np.flatnonzero(data == 10)
    row = rows_of(breaks, offsets)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    ends = np.concatenate([breaks, offsets[1:]])
    rows = np.arange(len(offsets) - 1)
    first, last = np.concatenate([rows, row]), np.concatenate([row, rows])
    a, b = np.lexsort((starts, first)), np.lexsort((ends, last))
    return starts[a], ends[b], first[a]


def rows_of(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many true values each row has."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(name: str, base: int, n: int) -> np.ndarray:
    have = _tables.get(name)
    if have is None or len(have) < n:
        have = np.full(-(-(n - 1) // PIECE_BYTES) * PIECE_BYTES + 1, base, np.uint64)
        have[0] = 1
        np.cumprod(have, out=have)
        if n <= 16 * PIECE_BYTES:  # a rare very long text does not stay in memory
            _tables[name] = have
    return have[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hashes of the given byte ranges, from differences of one running polynomial sum.

    ``seed`` 0 and 1 give independent hashes; both together tell any two texts apart.
    """
    return sum_hashes(running_sums(data, seed), starts, ends)


def running_sums(data: np.ndarray, seed: int = 0) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[seed][data] * _powers("up", _BASE, len(sums))[:-1], out=sums[1:])
    return sums


def sum_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``span_hashes`` of a text whose running sums are known."""
    down = _powers("down", pow(_BASE, -1, 1 << 64), len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def every_hash(data: np.ndarray, size: int) -> np.ndarray:
    """``span_hashes`` of the ``size`` bytes from every position that has as many."""
    n = len(data) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = running_sums(data)
    return mix((sums[size:] - sums[:-size]) * _powers("down", pow(_BASE, -1, 1 << 64), n) + np.uint64(size))


def windows(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` neighbouring items of one row, and where each window starts."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    at = np.flatnonzero(rows[:n] == rows[size - 1 :])
    return mix(total[at]), at


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every range, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """A list column over ``values``; ``ends`` starts with 0."""
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values))
