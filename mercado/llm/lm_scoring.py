"""Scoring texts with an n-gram language model that is as large as the corpus.

The model gives a word w after the words v u the probability

    (c(vuw) + M q(w|u)) / (c(vu) + M),   q(w|u) ~ (c(uw) + B p(w)) / (c(u) + B),   p(w) = (c(w) + 1) / (N + V + 1)

with c counting n-grams of the training documents. B and M, how much a shorter
context weighs, follow from how often u itself occurs, not from the size of the
corpus: a passage seen once before stands out however much else was read.

The probabilities sum to at most one over the words, and their logarithm is a
difference of two terms: one depends on counts that end in w, the other on
counts that end in u. Every token is therefore sent once, to the shard of its
own word, with the two words before it. The shard counts the training tokens,
builds a trie over them (from a word back to what precedes it), looks all tokens
up and returns sums per document. Nothing is held for the whole corpus but a
table of fixed size with the rough count of each word, from which both terms
take B and M. Words that share a cell of it count as the more frequent one;
both terms read the same cell, so the sum doesn't change.

Very frequent words (at least one token in ten thousand, so never more than
ten thousand words) are spread over the shards by the word before them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.functions.sizing import partitions_for
from mercado.llm.ngram_trie import STEP, EliasFano, NgramTrie, quantised
from mercado.llm.text import LOWER, lists, mix, pieces, span_hashes, text_bytes, words

FREQUENT = 1e-4
SHARD_BYTES = 24 << 20
CELL_BITS = 24
# How much shorter contexts weigh after a word seen c times: factor * (c + 1) ** power.
SINGLE_WORDS = 10.0, 0.8
ONE_WORD = 0.5, 0.4
PIECE = 8 << 20
MOST_ROWS = 30_000
TOGETHER = 1 << 20  # tokens looked up at once
END, START = np.uint64(1), np.uint64(2)


def rough(counts: np.ndarray) -> np.ndarray:
    """Counts as one byte each: eighths of their binary logarithm."""
    return np.minimum(np.rint(8 * np.log2(counts + 1.0)), 255).astype(np.uint8)


_COUNTS = 2.0 ** (np.arange(256) / 8)
#: By rough count of a word: B, and what the counts after that word alone are multiplied by.
SINGLES = SINGLE_WORDS[0] * _COUNTS ** SINGLE_WORDS[1]
SCALE = ONE_WORD[0] * _COUNTS ** ONE_WORD[1] / (_COUNTS - 1 + SINGLES)


@dataclass
class Totals:
    """What every shard needs: tokens, different tokens, training documents, the frequent words' counts, and all words' rough ones."""

    tokens: int
    kinds: int
    documents: int
    frequent: np.ndarray
    counts: np.ndarray
    cells: np.ndarray

    def count(self, hashes: np.ndarray) -> np.ndarray:
        """The counts of frequent words, 0 for others."""
        if not len(self.frequent):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        return np.where(self.frequent[at] == hashes, self.counts[at], 0)

    def rough(self, hashes: np.ndarray) -> np.ndarray:
        """The rough counts of words, of whose hashes only the low bits are needed."""
        return self.cells[hashes & np.uint64((1 << CELL_BITS) - 1)]

    def alone(self, counts: np.ndarray) -> np.ndarray:
        """The probability of words by themselves."""
        return (counts + 1.0) / (self.tokens + self.kinds + 1)

    def brief(self, hashes: np.ndarray) -> np.ndarray:
        """Sixteen bits for each word: a frequent one's number, or fifteen bits of the hash, and which of both."""
        at = np.searchsorted(self.frequent, hashes)
        often = self.count(hashes) > 0
        return (np.where(often, at.astype(np.uint64), hashes >> np.uint64(49)) << np.uint64(1) | often).astype(np.uint16)


def token_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes (ASCII case ignored) with an end token after each row's last, and their rows."""
    data, offsets = text_bytes(texts)
    starts, ends, rows = words(LOWER[data], offsets)
    n = np.bincount(rows, minlength=len(texts))
    tokens = np.full(len(rows) + len(texts), END)
    tokens[np.arange(len(rows)) + rows] = span_hashes(LOWER[data], starts, ends)
    return tokens, np.repeat(np.arange(len(texts)), n + 1)


def parts(batches):
    for piece in pieces(batches, limit=PIECE):
        for start in range(0, piece.num_rows, MOST_ROWS):
            yield piece.slice(start, MOST_ROWS)


def corpus_totals(docs: DataFrame, shards: int) -> Totals:
    """One pass over the training documents, counted per word where the word's cell is."""
    cell_bits = CELL_BITS - min((shards - 1).bit_length(), CELL_BITS)  # of the cells of one shard

    def count(batches):
        for piece in parts(batches):
            token, n = np.unique(token_stream(piece.column("text"))[0], return_counts=True)
            shard = ((token & np.uint64((1 << CELL_BITS) - 1)) >> np.uint64(cell_bits)).astype(np.int64)
            by = np.argsort(shard, kind="stable")
            size = np.bincount(shard)
            present = np.flatnonzero(size)
            ends = np.concatenate([[0], np.cumsum(size[present])])
            yield pa.RecordBatch.from_arrays(
                [pa.array(present), lists(token[by].view(np.int64), ends), lists(n[by].astype(np.int32), ends)],
                ["shard", "words", "n"],
            )

    def add(table: pa.Table) -> pa.Table:
        word, at = np.unique(table["words"].combine_chunks().flatten().to_numpy(), return_inverse=True)
        n = np.bincount(at, table["n"].combine_chunks().flatten().to_numpy()).astype(np.int64)
        often = n >= FREQUENT * n.sum()
        cells = np.zeros(1 << cell_bits, np.uint8)
        np.maximum.at(cells, word & ((1 << cell_bits) - 1), rough(n))
        return pa.table({
            "shard": table["shard"][:1], "kinds": [len(n)], "tokens": [int(n.sum())],
            "words": [word[often]], "n": [n[often]], "cells": [cells.tobytes()],
        })

    sums = docs.mapInArrow(count, "shard long, words array<long>, n array<int>").groupBy("shard")
    rows = sums.applyInArrow(
        add, "shard long, kinds long, tokens long, words array<long>, n array<long>, cells binary"
    ).collect()
    tokens = sum(r.tokens for r in rows)
    found = sorted((w % (1 << 64), n) for r in rows for w, n in zip(r.words, r.n) if n >= FREQUENT * tokens)
    ending = next((n for w, n in ((w % (1 << 64), n) for r in rows for w, n in zip(r.words, r.n)) if w == int(END)), None)
    documents = ending if ending is not None else docs.count()
    if documents >= FREQUENT * tokens and documents:
        found = sorted([*found, (int(START), documents)])
    cells = np.zeros(1 << CELL_BITS, np.uint8)
    for r in rows:
        cells[r.shard << cell_bits : (r.shard + 1) << cell_bits] = np.frombuffer(r.cells, np.uint8)
    cells[int(START)] = rough(np.array(documents))
    frequent, counts = np.array([w for w, _ in found], np.uint64), np.array([n for _, n in found], float)
    return Totals(tokens, sum(r.kinds for r in rows), documents, frequent, counts, cells)


def routed(docs: DataFrame, totals: Totals, shards: int) -> DataFrame:
    """All tokens by shard: per piece and shard the words, each with its tokens' contexts and documents."""

    def route(batches):
        for piece in parts(batches):
            token, row = token_stream(piece.column("text"))
            first = np.ones(len(token), bool)
            first[1:] = row[1:] != row[:-1]
            before = np.where(first, START, np.concatenate([[START], token[:-1]]))
            earlier = np.where(first, START, np.concatenate([[START], before[:-1]]))
            frequent = totals.count(token) > 0
            shard = (np.where(frequent, mix(token + before), token) % np.uint64(shards)).astype(np.int64)
            by = np.lexsort((token, shard))
            token, shard, before, earlier, row = token[by], shard[by], before[by], earlier[by], row[by]
            new = np.flatnonzero(np.concatenate([[True], (token[1:] != token[:-1]) | (shard[1:] != shard[:-1])]))
            present, start = np.unique(shard, return_index=True)
            ends, word_ends = np.append(start, len(shard)), np.append(np.searchsorted(new, start), len(new))
            earlier = totals.brief(earlier)
            ids = piece.column("doc").to_numpy()
            home = int(mix(ids[:1].view(np.uint64))[0] >> np.uint64(1))
            inside = [np.unique(row[a:b], return_inverse=True) for a, b in zip(ends, ends[1:])]
            doc_ends = np.concatenate([[0], np.cumsum([len(d) for d, _ in inside])])
            held = np.concatenate([d for d, _ in inside])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(present), pa.array(np.full(len(present), home)), lists(ids[held], doc_ends),
                    lists(piece.column("held_out").to_numpy(zero_copy_only=False)[held], doc_ends),
                    lists(token[new].view(np.int64), word_ends), lists(np.diff(np.append(new, len(token))).astype(np.int32), word_ends),
                    lists(before.astype(np.uint32).view(np.int32), ends), lists(earlier.view(np.int16), ends),
                    lists(np.concatenate([i for _, i in inside]).astype(np.int16), ends),
                ],
                ["shard", "home", "docs", "held_out", "words", "n", "before", "earlier", "doc"],
            )

    return docs.mapInArrow(
        route,
        "shard long, home long, docs array<long>, held_out array<boolean>, words array<long>, n array<int>, "
        "before array<int>, earlier array<short>, doc array<short>",
    )


def build(totals: Totals, word: np.ndarray, before: np.ndarray, earlier: np.ndarray) -> tuple[NgramTrie, np.ndarray]:
    """The trie over training tokens, and the count of each word in it."""
    known, at, count = np.unique(word, return_inverse=True, return_counts=True)
    overall = totals.count(known)
    count = np.where(overall > 0, overall, count).astype(float)
    alone = totals.alone(count)
    of = totals.rough(known)
    as_context = SCALE[of] * (count + SINGLES[of])
    levels = [(EliasFano.of(known), quantised(np.log10(alone)), quantised(np.log10(as_context)))]

    at = NgramTrie.keys(at, before, 1)  # one array of all tokens at a time
    pair, at, n = np.unique(at, return_inverse=True, return_counts=True)
    parent, of = (pair >> np.uint64(32)).astype(np.int64), totals.rough(pair)
    after = SCALE[of] * (n + SINGLES[of] * alone[parent])
    levels.append((EliasFano.of(pair), quantised(np.log10(after)), quantised(np.log10(n + as_context[parent]))))

    at = NgramTrie.keys(at, earlier, 2)
    triple, n = np.unique(at, return_counts=True)
    full = np.log10(n + after[(triple >> np.uint64(16)).astype(np.int64)])
    levels.append((EliasFano.of(triple), quantised(full), np.zeros(0, np.int16)))
    return NgramTrie(levels), count


def look_up(totals: Totals, trie: NgramTrie, count: np.ndarray, word, before, earlier):
    """Each token's count and its part of the text's log probability."""
    (words_, gain, norm), (pairs, pair_gain, pair_norm), (triples, full, _) = trie.levels
    one = words_.find(word)
    two = np.where(one >= 0, pairs.find(NgramTrie.keys(np.maximum(one, 0), before, 1)), -1)
    three = np.where(two >= 0, triples.find(NgramTrie.keys(np.maximum(two, 0), earlier.astype(np.uint64), 2)), -1)
    c = np.where(one >= 0, _at(count, one), totals.count(word))
    new = one < 0  # a frequent word can be missing here and known to other shards
    up, down = _at(gain, one) * STEP, np.where(two >= 0, _at(pair_norm, two), _at(norm, one)) * STEP
    up[new] = np.log10(totals.alone(c[new]))
    up += np.log10(SCALE * SINGLES)[totals.rough(before)]
    up = np.where(three >= 0, _at(full, three) * STEP, np.where(two >= 0, _at(pair_gain, two) * STEP, up))
    of = totals.rough(word[new])
    down[new] = np.log10(SCALE[of] * (c[new] + SINGLES[of]))
    return c, up - np.where(word == END, 0, down)


def _at(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    return np.append(values, 0)[places].astype(float)


def scored(docs: DataFrame, held_out) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every document.

    ``held_out`` is a column of ``docs``: the model learns from the other rows.
    Tokens are the words, ASCII case ignored, and one end; a null text has only
    the end. ``base_score`` is that of single words with one added to every
    count, ``score`` the model's log10 probability. Documents without an id
    cannot be named and are left out; ids should be unique.
    """
    spark = docs.sparkSession
    shards = partitions_for(docs.select("text"), SHARD_BYTES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    docs = docs.select("doc_id", F.col("doc_id").alias("doc"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    docs = docs.where("doc_id is not null")
    totals = corpus_totals(docs.where("not held_out").select("text"), shards)
    shared = spark.sparkContext.broadcast(totals)

    def score(table: pa.Table) -> pa.Table:
        totals = shared.value
        flat = lambda c: table[c].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        word = np.repeat(flat("words").view(np.uint64), flat("n"))
        before, earlier = flat("before").view(np.uint32), flat("earlier").view(np.uint16)
        ids, held = flat("docs"), flat("held_out")
        n_docs = table["docs"].combine_chunks().value_lengths().to_numpy()
        n_tokens = table["doc"].combine_chunks().value_lengths().to_numpy()
        doc = np.repeat((np.cumsum(n_docs) - n_docs).astype(np.int32), n_tokens)
        doc += flat("doc")
        learn = ~held[doc]
        trie, count = build(totals, word[learn], before[learn], earlier[learn])
        sums = np.zeros((4, len(ids)))
        for start in range(0, len(word), TOGETHER):
            some = slice(start, start + TOGETHER)
            c, part = look_up(totals, trie, count, word[some], before[some], earlier[some])
            for total, x in zip(sums, (np.ones(len(c)), c > 0, np.log10(c + 1), part)):
                total += np.bincount(doc[some], x, minlength=len(ids))
        ends = np.concatenate([[0], np.cumsum(n_docs)])
        return pa.table(
            {
                "home": table["home"], "docs": table["docs"], "n": lists(sums[0].astype(np.int32), ends),
                "known": lists(sums[1].astype(np.int32), ends), "base": lists(sums[2], ends), "score": lists(sums[3].astype(np.float32), ends),
            }
        )

    def total(table: pa.Table) -> pa.Table:
        flat = lambda c: table[c].combine_chunks().flatten().to_numpy()
        ids, at = np.unique(flat("docs"), return_inverse=True)
        n, known, base, part = (np.bincount(at, flat(c), minlength=len(ids)) for c in ("n", "known", "base", "score"))
        return pa.table({"doc_id": ids, "n_tokens": n.astype(np.int64), "n_known": known.astype(np.int64), "base": base, "part": part})

    sums = (
        routed(docs, totals, shards).groupBy("shard")
        .applyInArrow(score, "home long, docs array<long>, n array<int>, known array<int>, base array<double>, score array<float>")
        .groupBy("home").applyInArrow(total, "doc_id long, n_tokens long, n_known long, base double, part double")
    )
    each = float(np.log10(totals.tokens + totals.kinds + 1.0))
    of = totals.cells[int(START)]
    start = float(np.log10(totals.documents + SCALE[of] * (totals.documents + SINGLES[of])))
    return sums.select(
        "doc_id", "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * each).alias("base_score"), (F.col("part") - start).alias("score"),
    )
