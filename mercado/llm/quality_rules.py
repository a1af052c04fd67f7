"""Quality rules: word counts, repetition, and perplexity bands per language.

A modified Kneser-Ney model over UTF-8 bytes is counted on the whole corpus.
ASCII characters fall into classes and all other bytes stand for themselves, so
the letters of every script stay distinct. Four bytes that follow one another
in UTF-8 can only differ in so many ways, which bounds the model whatever the
size of the corpus; it travels to the tasks as a sorted array of packed n-grams
with their probabilities. Each document's perplexity
must then lie inside its language's band: text that is much harder or much
easier to predict than most of its language is rejected. Model and bands take
each text once, so copies neither make a text look usual nor others unusual.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.llm.tables import beside_row, map_texts, stored
from mercado.llm.text import SPACE, lines, per_row, pieces, span_hashes, text_bytes, windows, words

ORDER = 4
BITS = 8
#: 1-26 letters, 27 capitals, 28 digits, 29 white space, 30 other ASCII, from 128 the byte itself; 0 is the start.
CLASS = np.full(256, 30, np.uint32)
CLASS[97:123] = np.arange(1, 27)
CLASS[65:91] = 27
CLASS[48:58] = 28
CLASS[SPACE] = 29
CLASS[128:] = np.arange(128, 256)
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
#: How far a band reaches beyond the quartiles at least, in log10 per byte, where most texts are alike.
LEAST_REACH = 0.02

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "log_perplexity double, text_hash long"
)


def character_ngrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte, the packed classes of it and the ones before it in its row, the earliest in the highest bits."""
    symbol = CLASS[data]
    starts = offsets[:-1][offsets[:-1] < len(data)]
    key, before = symbol.copy(), symbol
    for k in range(1, ORDER):
        before = np.concatenate([before[:1], before[:-1]])
        before[starts] = 0
        key |= before << np.uint32(BITS * k)
    return key


def count_ngrams(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The character n-grams of the corpus's different texts in sorted order and how often each occurs."""

    def count(batches):
        keys, n = np.empty(0, np.uint32), np.empty(0, np.int64)
        for piece in pieces(batches):
            new, times = np.unique(character_ngrams(*text_bytes(piece.column("text"))), return_counts=True)
            keys, at = np.unique(np.concatenate([keys, new]), return_inverse=True)
            n = np.bincount(at, np.concatenate([n, times]), len(keys)).astype(np.int64)
        for start in range(0, len(keys), 1 << 16):
            yield pa.record_batch({"ngram": keys[start : start + (1 << 16)].astype(np.int64), "n": n[start : start + (1 << 16)]})

    texts = docs.select("text").distinct()
    counts = map_texts(texts, count, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))
    table = counts.toArrow()  # one row per n-gram, which UTF-8 bounds
    keys, n = table["ngram"].to_numpy(), table["n"].to_numpy()
    by = np.argsort(keys)
    return keys[by].astype(np.uint32), n[by]


def kneser_ney(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams and the log10 probability of each one's last byte after the others."""
    levels = [(keys, counts.astype(float))]
    for order in range(ORDER - 1, 0, -1):  # lower orders count the different bytes before an n-gram
        shorter, n = np.unique(levels[-1][0] & np.uint32((1 << (BITS * order)) - 1), return_counts=True)
        levels.append((shorter, n.astype(float)))
    shorter, lower = np.zeros(1, np.uint32), np.array([1.0 / (1 << BITS)])
    for order, (ngram, count) in enumerate(reversed(levels)):
        n = [int((count == i).sum()) for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
        cut = [0.0] + [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), 0.95 * i) if n[i - 1] else 0.5 * i for i in (1, 2, 3)]
        discount = np.take(cut, np.minimum(count, 3).astype(int))
        context = np.unique(ngram >> np.uint32(BITS), return_inverse=True)[1]
        total = np.bincount(context, count)
        left = np.bincount(context, discount) / total
        below = lower[np.searchsorted(shorter, ngram & np.uint32((1 << (BITS * order)) - 1))]
        shorter, lower = ngram, (count - discount) / total[context] + left[context] * below
    return keys, np.log10(lower).astype(np.float32)


def measure(data: np.ndarray, offsets: np.ndarray, model: tuple[np.ndarray, np.ndarray]) -> dict[str, np.ndarray]:
    """The measures of each row, whose n-grams the model has; ``log_perplexity`` is null (NaN) for an empty text."""
    n_rows = len(offsets) - 1
    starts, ends, row = words(data, offsets)
    line_starts, line_ends, line_row = lines(data, offsets)
    at = np.searchsorted(starts, line_starts)
    worded = at < np.searchsorted(starts, line_ends)
    line_row = line_row[worded]
    line = np.stack([line_row.astype(np.uint64), span_hashes(data, line_starts[worded], line_ends[worded])])
    line = line[:, np.lexsort(line[::-1])]
    again = (line[:, 1:] == line[:, :-1]).all(axis=0)

    window, first = windows(span_hashes(data, starts, ends), row, 8)
    window_row = row[first]
    by = np.lexsort((window, window_row))
    same = (window[by][1:] == window[by][:-1]) & (window_row[by][1:] == window_row[by][:-1])
    twice = np.zeros(len(by), bool)
    twice[by[1:][same]] = True
    twice[by[:-1][same]] = True
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, first[twice], 1)
    np.add.at(cover, first[twice] + 8, -1)
    repeated = np.cumsum(cover[:-1]) > 0

    score = np.zeros(len(data) + 1)
    ngrams, logs = model
    np.cumsum(logs[np.searchsorted(ngrams, character_ngrams(data, offsets))], out=score[1:], dtype=float)
    size = np.diff(offsets)
    with np.errstate(invalid="ignore"):
        perplexity = -(score[offsets[1:]] - score[offsets[:-1]]) / size
    return {
        "n_words": np.bincount(row, minlength=n_rows),
        "word_chars": per_row(~SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": per_row(SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line[0][1:][again].astype(np.int64), minlength=n_rows),
        "n_repeat_words": np.bincount(row[repeated], minlength=n_rows),
        "log_perplexity": perplexity,
        "text_hash": span_hashes(data, offsets[:-1], offsets[1:]).view(np.int64),
    }


def measured(docs: DataFrame, model: Broadcast, keep: list[str]) -> DataFrame:
    """``row`` (the columns in ``keep``), ``band_lang`` and the measures of each document."""
    inside = "text" in keep  # then the text travels once, as part of the row

    def text_of(batch):
        return pc.struct_field(batch.column("row"), "text") if inside else batch.column("text")

    def run(batches):
        for piece in pieces(batches, text_of):
            found = measure(*text_bytes(text_of(piece)), model.value)
            columns = [pa.array(v, from_pandas=True) for v in found.values()]
            yield pa.RecordBatch.from_arrays(
                [piece.column("row"), piece.column("band_lang"), *columns], ["row", "band_lang", *found]
            )

    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    source = docs.select(row, F.col("lang").alias("band_lang"), *([] if inside else ["text"]))
    return map_texts(source, run, beside_row(source, f"band_lang string, {MEASURES}"))


def perplexity_bands(table: DataFrame) -> DataFrame:
    """Per language, the quartiles of log perplexity over different texts of at least 20 words."""
    return (
        table.where("n_words >= 20")
        .groupBy("band_lang", "text_hash")
        .agg(F.min("log_perplexity").alias("log_perplexity"))
        .groupBy("band_lang")
        .agg(F.percentile_approx("log_perplexity", [0.25, 0.75], 10000).alias("q"))
        .select("band_lang", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    )


def judged(table: DataFrame, bands: DataFrame, width: float) -> DataFrame:
    """Add ``base_failed`` and ``kept``; the band is wider for short texts, whose perplexity varies more."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    reach = F.greatest(width * (F.col("q3") - F.col("q1")), F.lit(LEAST_REACH))
    reach = reach * (1 + 10 / F.sqrt(F.greatest("word_chars", F.lit(1))))
    inside = F.col("log_perplexity").between(F.col("q1") - reach, F.col("q3") + reach)
    return (
        table.alias("t")
        .join(bands.alias("b"), F.expr("t.band_lang <=> b.band_lang"), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
        .select("t.*", "base_failed", "kept")
    )


def quality_report(docs: DataFrame, width: float = 2.0) -> DataFrame:
    """Every document's measures and verdict: one row per row of ``docs`` (doc_id, text, lang).

    ``base_failed`` marks texts under 20 words or with over 30% of their words
    in repeated 8-word runs; ``kept`` also needs the perplexity to lie in the
    language's band. A null text counts as empty and fails; documents with a
    null language form a language of their own.
    """
    model = docs.sparkSession.sparkContext.broadcast(kneser_ney(*count_ngrams(docs)))
    table = stored(measured(docs, model, ["doc_id"]), "quality")
    return judged(table, perplexity_bands(table), width).select("row.*", "*").drop("row", "band_lang", "text_hash")


def passing(docs: DataFrame, width: float = 2.0) -> DataFrame:
    """The documents that ``quality_report`` keeps, with all their columns unchanged."""
    model = docs.sparkSession.sparkContext.broadcast(kneser_ney(*count_ngrams(docs)))
    bands = perplexity_bands(measured(docs, model, ["doc_id"]))
    return judged(measured(docs, model, docs.columns), bands, width).where("kept").select("row.*")
