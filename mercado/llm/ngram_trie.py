"""An n-gram trie in Elias-Fano coded levels with quantised values.

A level holds its nodes' keys as one rising sequence: the number of the parent
node, then the next word relative to it. Elias-Fano coding keeps such a
sequence in little more than the bits that tell neighbours apart. Looking an
n-gram up is a successor search per level, each within its context's range.
A trie is a handful of flat arrays: it can be written to one file and mapped
into memory without reading it.
"""

from __future__ import annotations

import json
from functools import cached_property

import numpy as np

AT_ONCE = 1 << 16  # keys searched together
STEP = 1 / 2048  # of a logarithm; 16 bits reach from -16 to 16
WORD_BITS = (64, 32, 16)  # of a word's hash, by its distance from the predicted word


class EliasFano:
    """A rising sequence of 64-bit integers: low bits as they are, high bits as gaps in unary.

    For a level below the first, the high bits are the parents' numbers, so the
    gaps are the pointers to each parent's children, and the low bits their words.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, n: int):
        self.low, self.high, self.n = low, high, n

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        spare = int(values[-1]).bit_length() - n.bit_length() if n else 0
        kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if np.dtype(t).itemsize * 8 >= spare)
        coded = cls(np.empty(0, kind), np.empty(0, np.uint8), n)
        if n:
            gaps = (values >> np.uint64(coded.bits)).astype(np.int64) + np.arange(n)
            high = np.zeros(-(-(int(gaps[-1]) + 1) // 64) * 64, bool)
            high[gaps] = True
            coded.high = np.packbits(high, bitorder="little")
            coded.low = (values & np.uint64((1 << coded.bits) - 1)).astype(kind)
        return coded

    @property
    def bits(self) -> int:
        """How many low bits are kept as they are."""
        size = self.low.dtype.itemsize * 8
        return size if size < 64 else 64 - self.n.bit_length()

    @property
    def values(self) -> np.ndarray:
        """The whole sequence, decoded."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return (ones - np.arange(self.n)).astype(np.uint64) << np.uint64(self.bits) | self.low

    @cached_property
    def zeros(self) -> np.ndarray:
        """How many zeros the high bits have before each 64 of them, and in all."""
        ones = np.bitwise_count(self.high.view(np.uint64))
        return np.concatenate([[0], np.cumsum(64 - ones.astype(np.int64))])

    def first(self, high: np.ndarray) -> np.ndarray:
        """The place of the first value whose high bits are ``high`` or more."""
        wanted = np.clip(high.astype(np.int64) - 1, 0, self.zeros[-1] - 1) if self.zeros[-1] else np.zeros(len(high), np.int64)
        block = np.minimum(np.searchsorted(self.zeros, wanted, "right") - 1, len(self.zeros) - 2)
        left = (wanted - self.zeros[block]).astype(np.uint8)
        bits = ~self.high.view(np.uint64)[block]
        at = block * 64
        for width in (32, 16, 8, 4, 2, 1):  # halve the block until the wanted zero is left
            below = np.bitwise_count(bits & np.uint64((1 << width) - 1))
            above = left >= below
            left -= below * above
            step = above * np.uint8(width)
            bits >>= step
            at += step
        return np.where(high == 0, 0, np.where(high > self.zeros[-1], self.n, at - wanted))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place or -1, by successor search among the values that share its high bits."""
        found = np.full(len(keys), -1)
        for start in range(0, len(keys) if self.n else 0, AT_ONCE):
            part = keys[start : start + AT_ONCE]
            high = part >> np.uint64(self.bits)
            low = (part & np.uint64((1 << self.bits) - 1)).astype(self.low.dtype)
            new = np.concatenate([[True], high[1:] != high[:-1]])
            run = np.cumsum(new) - 1
            high = high[new]
            at, stop = self.first(high)[run], self.first(high + np.uint64(1))[run]
            size, end = stop - at, stop
            while size.max() > 1:  # the last value not above the key lies in size values from at
                half = size >> 1
                at += half * (self.low[np.minimum(at + half, self.n - 1)] <= low)
                size -= half
            same = (at < end) & (self.low[np.minimum(at, self.n - 1)] == low)
            found[start : start + AT_ONCE][same] = at[same]
        return found


def quantised(logs: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(logs / STEP), -32768, 32767).astype(np.int16)


class NgramTrie:
    """Levels of (keys, gain, norm): the log weight of a word after its context, and of the word as a context."""

    def __init__(self, levels: list[tuple[EliasFano, np.ndarray, np.ndarray]]):
        self.levels = levels

    @staticmethod
    def keys(parents: np.ndarray, words: np.ndarray, level: int) -> np.ndarray:
        """A level's keys: parents shifted by the width of the words after them."""
        return parents.astype(np.uint64) << np.uint64(WORD_BITS[level]) | words if level else words

    def arrays(self) -> list[np.ndarray]:
        return [a for keys, gain, norm in self.levels for a in (keys.low, keys.high, gain, norm)]

    def save(self, path: str) -> None:
        arrays = self.arrays()
        head = json.dumps([[a.dtype.str, len(a)] for a in arrays]).encode()
        with open(path, "wb") as out:
            out.write(len(head).to_bytes(8, "little") + head)
            for a in arrays:
                out.write(bytes(-out.tell() % 8) + a.tobytes())

    @classmethod
    def open(cls, path: str) -> NgramTrie:
        """Map a saved trie; its pages are read when they are needed."""
        data = np.memmap(path, np.uint8, "r")
        at = 8 + int.from_bytes(data[:8].tobytes(), "little")
        arrays = []
        for kind, n in json.loads(data[8:at].tobytes()):
            at += -at % 8
            size = n * np.dtype(kind).itemsize
            arrays.append(data[at : at + size].view(kind))
            at += size
        levels = [arrays[i : i + 4] for i in range(0, len(arrays), 4)]
        return cls([(EliasFano(low, high, len(low)), gain, norm) for low, high, gain, norm in levels])
