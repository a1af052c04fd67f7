"""Phrases whose words keep company more often than chance would have it.

Phrases are counted by their hashes: each piece of text hands on what it holds
of every phrase once, dealt out into shares of bounded size. A share first keeps
a Misra-Gries summary: a fixed number of counters, from which the smallest count
is taken off all round whenever they run out. With more counters than the
share's phrases divided by the threshold, less than the threshold is ever taken
off, so no frequent phrase is lost. Only what survives is then counted exactly.

Hashes have to be spelled out again. So that not every task spells every
frequent phrase, each text has a rank, which half as many texts reach with every
step, and only the texts of the highest rank that hold a phrase spell it: one or
two on average, however common the phrase is. A Bloom filter of fixed size tells
them which phrases those are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercado.functions.sizing import partitions_for
from mercado.llm.tables import map_texts, stored
from mercado.llm.text import LOWER, mix, pieces, ranges, running_sums, span_hashes, spans, sum_hashes, text_bytes

LONGEST = 5
#: Text of one piece, whose phrases are counted together.
PIECE = 2 << 20
#: Text whose phrases make one share on average.
SHARE_BYTES = 4 << 20
#: Counters for each one that the guarantee needs; more of them let fewer rare phrases through.
SPARE = 16
#: The last bits of a phrase's hash, which hold the rank of the text it stands in.
RANK_BITS = 4
FILTER_BITS = 1 << 27
#: Bits of the filter that stand for one phrase.
PROBES = 6
#: Phrases that a task remembers to have spelled out.
TALLIED = 1 << 20
BLOCK_BITS = 1 << 15  # of one value of bitmap_construct_agg

BREAK = np.zeros(256, bool)
BREAK[list(b".,;:!?\n\v\f\r")] = True
WORD = ~BREAK
WORD[[9, 32]] = False


def _ranks(texts: np.ndarray) -> np.ndarray:
    """A rank for each text's hash: one text in two has rank 0, one in four rank 1, and so on."""
    texts = texts | np.uint64(1 << (1 << RANK_BITS) - 1)
    return np.bitwise_count((texts & -texts) - np.uint64(1)).astype(np.uint64)


def _phrase(keys: np.ndarray) -> np.ndarray:
    """The part of a key that is the same in all texts."""
    return keys >> np.uint64(RANK_BITS)


class Phrases:
    """The words of a batch of texts, one space after each, and the phrases they form."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = text_bytes(batch.column("text"))
        starts, ends, self.row = spans(WORD[data], offsets)
        breaks = np.cumsum(BREAK[data])[starts] if len(starts) else starts
        self.part = breaks + self.row  # both only grow, so equal sums mean the same part of the same text
        size = ends - starts + 1
        self.ends = np.cumsum(size)
        self.starts = self.ends - size
        self.data = LOWER[data[np.minimum(ranges(starts, size), max(len(data) - 1, 0))]] if len(starts) else data[:0]
        self.data[self.ends - 1] = 32
        self.sums = running_sums(self.data)
        lang, at = text_bytes(batch.column("lang"))
        self.lang = span_hashes(lang, at[:-1], at[1:], 1)
        at = np.append(0, self.ends)[np.searchsorted(self.row, np.arange(batch.num_rows + 1))]
        self.rank = _ranks(sum_hashes(self.sums, at[:-1], at[1:]))

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of all phrases of ``size`` words, and their first words.

        A key is a hash of phrase and language that ends in the rank of the text.
        """
        n = max(len(self.part) - size + 1, 0)
        first = np.flatnonzero(self.part[:n] == self.part[size - 1 :])
        spelled = sum_hashes(self.sums, self.starts[first], self.ends[first + size - 1] - 1)
        row = self.row[first]
        return _phrase(mix(spelled ^ self.lang[row])) << np.uint64(RANK_BITS) | self.rank[row], first

    def spelled(self, first: np.ndarray, size: int) -> pa.Array:
        starts, ends = self.starts[first], self.ends[first + size - 1] - 1
        letters = self.data[ranges(starts, ends - starts)]
        at = np.concatenate([[0], np.cumsum(ends - starts)])
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(at.astype(np.int64)), pa.py_buffer(letters)).cast(pa.string())


def _counted(hashes: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Different values in order, and how often each occurs (or the sum of its ``n``)."""
    if not len(hashes):
        return hashes, np.empty(0, np.int64)
    by = np.argsort(hashes, kind="stable") if n is not None else None
    hashes = np.sort(hashes) if by is None else hashes[by]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    if n is None:
        return hashes[first], np.diff(np.append(first, len(hashes)))
    return hashes[first], np.add.reduceat(n[by], first)


class Summary:
    """A Misra-Gries summary; ``lost`` bounds what any count has been lowered by."""

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        if sum(len(k) for k, _ in self.waiting) > self.capacity:
            self.merge()

    def merge(self) -> None:
        parts = [(self.keys, self.counts), *self.waiting]
        self.waiting = []
        keys, counts = _counted(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))
        if len(keys) > self.capacity:
            least = np.partition(counts, len(counts) - self.capacity - 1)[len(counts) - self.capacity - 1]
            self.lost += int(least)
            counts = counts - least
            keys, counts = keys[counts > 0], counts[counts > 0]
        self.keys, self.counts = keys, counts

    def frequent(self, threshold: int) -> np.ndarray:
        """All keys that may have come ``threshold`` times, and few others."""
        self.merge()
        return self.keys[self.counts + self.lost >= threshold]


def _last(keys: np.ndarray) -> np.ndarray:
    """Where each phrase's key of the highest rank stands in ``keys``, which are in order."""
    return np.flatnonzero(np.append(_phrase(keys[1:]) != _phrase(keys[:-1]), True)[: len(keys)])


def _packed(keys: np.ndarray) -> bytes:
    """Keys in order as their differences, the bytes of equal weight side by side: most are zero and compress."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(held: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(held, np.uint8).reshape(8, -1).T).view(np.uint64).reshape(-1))


def _frequent(held: list[tuple[np.ndarray, np.ndarray]], threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and exact counts of the phrases that a share holds ``threshold`` times or more."""
    summary = Summary(SPARE * (sum(int(n.sum()) for _, n in held) // threshold + 1))
    for keys, n in held:
        summary.add(_phrase(keys), n)
    likely = np.append(summary.frequent(threshold), np.uint64(2**64 - 1))  # larger than any phrase
    through = [likely[np.searchsorted(likely, _phrase(keys))] == _phrase(keys) for keys, _ in held]
    keys, n = (np.concatenate([part[i][t] for part, t in zip(held, through)]) for i in (0, 1))
    by = np.argsort(keys)
    last = _last(keys[by])
    n = np.diff(np.cumsum(n[by], dtype=np.int64)[last], prepend=0)
    return keys[by][last][n >= threshold], n[n >= threshold]


def exact_counts(texts: DataFrame, threshold: int) -> DataFrame:
    """(key, n) of all phrases that occur ``threshold`` times in their language, with the highest rank of a text that has them."""
    shares = partitions_for(texts, SHARE_BYTES)
    starts = np.array([(i << 64) // shares for i in range(shares)], np.uint64) & ~np.uint64((1 << RANK_BITS) - 1)

    def count(batches):
        for piece in pieces(batches, limit=PIECE):
            phrases = Phrases(piece)
            keys = np.concatenate([phrases.of(size)[0] for size in range(1, LONGEST + 1)])
            del phrases
            keys.sort()
            last = _last(keys)
            keys, n = keys[last], np.diff(last, prepend=-1).astype(np.uint32)
            ends = np.append(np.searchsorted(keys, starts), len(keys))
            held = [(i, a, b) for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if a < b]
            yield pa.record_batch({
                "share": pa.array([i for i, _, _ in held], pa.int64()),
                "keys": pa.array([_packed(keys[a:b]) for _, a, b in held], pa.binary()),
                "counts": pa.array([n[a:b].tobytes() for _, a, b in held], pa.binary()),
            })

    def add_up(batches):
        share, held = None, []

        def found():
            keys, n = _frequent(held, threshold) if held else ([], [])
            return pa.record_batch({"key": pa.array(np.asarray(keys, np.uint64).view(np.int64)), "n": pa.array(n, pa.int64())})

        for batch in batches:
            for of, keys, counts in zip(*[batch.column(c) for c in ("share", "keys", "counts")]):
                if of.as_py() != share:
                    yield found()
                    share, held = of.as_py(), []
                held.append((_unpacked(keys.as_py()), np.frombuffer(counts.as_py(), np.uint32)))
        yield found()

    counts = map_texts(texts, count, "share long, keys binary, counts binary")
    return map_texts(counts.repartition(shares, "share").sortWithinPartitions("share"), add_up, "key long, n long")


def _places(key: Column) -> Column:
    """The bits of the filter that stand for a key."""
    high, low = F.shiftrightunsigned(key, 32), key.bitwiseAND(F.lit(0xFFFFFFFF))
    return F.array(*[(high + low * i) % FILTER_BITS for i in range(1, PROBES + 1)])


def _let_through(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys the filter may hold."""
    at = np.arange(len(keys))
    for i in range(1, PROBES + 1):
        high, low = keys[at] >> np.uint64(32), keys[at] & np.uint64(0xFFFFFFFF)
        place = (high + low * np.uint64(i)) % np.uint64(FILTER_BITS)
        at = at[(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1]
    return at


def bitmap(places: DataFrame) -> np.ndarray:
    """The filter as bytes; its size is fixed, so the driver may hold it."""
    place = F.col("place") + 1
    blocks = places.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    bits = np.zeros((FILTER_BITS // BLOCK_BITS, BLOCK_BITS // 8), np.uint8)
    for block, held in blocks.toLocalIterator():
        bits[block - 1] = np.frombuffer(held, np.uint8)
    return bits.reshape(-1)


def spelled_out(texts: DataFrame, likely: Broadcast) -> DataFrame:
    """(key, lang, phrase, words): the phrases that ``likely`` has, and with the empty phrase the number of words."""

    def spell(batches):
        done = np.empty(0, np.uint64)
        for piece in pieces(batches, limit=PIECE):
            phrases, lang = Phrases(piece), piece.column("lang")
            words = pa.table({"lang": lang, "n": np.bincount(phrases.row, minlength=piece.num_rows)})
            words = words.group_by("lang").aggregate([("n", "sum")]).combine_chunks()
            yield from pa.table({
                "key": pa.nulls(len(words), pa.int64()), "lang": words["lang"],
                "phrase": pa.array([""] * len(words)), "words": words["n_sum"].cast(pa.int64()),
            }).to_batches()
            for size in range(1, LONGEST + 1):
                keys, first = phrases.of(size)
                at = _let_through(likely.value, keys)
                keys, one = np.unique(keys[at], return_index=True)
                new = ~np.isin(keys, done)
                keys, first = keys[new], first[at[one[new]]]
                done = np.append(done, keys) if len(done) < TALLIED else keys
                yield pa.record_batch({
                    "key": pa.array(keys.view(np.int64)), "lang": lang.take(pa.array(phrases.row[first])),
                    "phrase": phrases.spelled(first, size), "words": pa.nulls(len(keys), pa.int64()),
                })

    return map_texts(texts, spell, "key long, lang string, phrase string, words long")


def frequent_phrases(docs: DataFrame, threshold: int = 100) -> DataFrame:
    """(lang, phrase, n): every phrase of one to five words that a language has ``threshold`` times or more.

    Occurrences may overlap but do not cross punctuation or line ends. A-Z is
    lower-cased, and words are joined by one space. The empty phrase has the
    number of all words. A null text has no words, a null language is ``und``,
    rows that repeat count each time, and no rows give no phrases.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = stored(exact_counts(texts, threshold), "phrase-counts")
    likely = docs.sparkSession.sparkContext.broadcast(bitmap(counts.select(F.explode(_places(F.col("key"))).alias("place"))))
    named = spelled_out(texts, likely).join(counts, "key", "left").groupBy("lang", "phrase")
    return stored(named.agg(F.coalesce(F.sum("words"), F.max("n")).alias("n")).where("n is not null"), "phrases")


def scored(phrases: DataFrame) -> DataFrame:
    """Score each phrase of two words or more where it holds together least: (lang, phrase, a, l, r, n, score).

    Cut in two, a phrase that came ``a`` times scores 1000 * a * n / (l * r), rounded
    down, with ``l`` and ``r`` the counts of its parts and ``n`` all words of the language.
    Phrases that only ever occur inside one longer phrase are left out.
    """
    words = phrases.where("phrase = ''").select("lang", F.col("n").alias("words"))
    known = phrases.where("phrase != ''")
    longer = known.withColumn("size", F.size(F.split("phrase", " "))).where("size > 1")
    cuts = (
        longer.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
        .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
        .withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    )
    held = (
        longer.where("size > 2")
        .select("lang", "n", F.explode(F.expr("array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))")).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("n").alias("inside"))
    )
    wide = "cast({} as decimal(19, 0))".format
    product = f"{wide('1000 * a')} * {wide('words')} div ({wide('l')} * {wide('r')})"
    return (
        cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .join(words, "lang")
        .groupBy("lang", "phrase", "a", F.col("words").alias("n"))
        .agg(F.min(F.struct(F.expr(product).alias("score"), "k", "l", "r")).alias("cut"))
        .join(held, ["lang", "phrase"], "left").where("inside is null or inside < a")
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def collocations(docs: DataFrame, threshold: int = 100, first: int = 2000) -> DataFrame:
    """Each language's ``first`` best phrases by score, then count, then spelling; ``rank`` starts from 1."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored(frequent_phrases(docs, threshold)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= first)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
