"""A quality classifier: random-indexing word vectors and a small neural network.

Every word has a sparse random index vector that its hash alone decides; a
word's own vector is the sum of the index vectors around it. A document is the
mean of its words' vectors and of its words' shapes (case, length, symbols),
so unknown words count too. A two-layer network turns that into a probability,
and a temperature fitted on labelled rows left out of training calibrates it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.llm.text import mix, pieces, spans, span_hashes, text_bytes

SIZE = 48
NONZERO = 4
HIDDEN = 24
KIND = np.full(256, 3, np.uint8)
KIND[[9, 10, 11, 12, 13, 32]] = 0
KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
KIND[48:58] = 2
UPPER = np.zeros(256, bool)
UPPER[65:91] = True


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of letters, digits or symbols: their hashes, shape numbers (below 512) and rows."""
    kind = KIND[data]
    found = [spans(kind == k, offsets) for k in (1, 2, 3)]
    starts, ends, rows = (np.concatenate(x) for x in zip(*found))
    by = np.argsort(starts)
    starts, ends, rows = starts[by], ends[by], rows[by]
    capitals = np.zeros(len(data) + 1, np.int64)
    np.cumsum(UPPER[data], out=capitals[1:])
    length, upper = ends - starts, capitals[ends] - capitals[starts]
    case = np.where(upper == 0, 0, np.where(upper == length, 3, np.where(UPPER[data[starts]] & (upper == 1), 1, 2)))
    symbol = np.where(kind[starts] == 3, data[starts] & 31, np.minimum(length, 31))
    return span_hashes(data, starts, ends), (kind[starts].astype(np.int64) * 4 + case) * 32 + symbol, rows


def index_sums(word: np.ndarray, hashes: np.ndarray, n_words: int) -> np.ndarray:
    """For each word, the sum of the index vectors of the hashes paired with it."""
    total = np.zeros(n_words * SIZE)
    for k in range(NONZERO):
        draw = mix(hashes + np.uint64(k + 1))
        sign = np.where(draw & np.uint64(1), 1.0, -1.0)
        total += np.bincount(word * SIZE + (draw >> np.uint64(8)).astype(np.int64) % SIZE, sign, minlength=len(total))
    return total.reshape(n_words, SIZE)


def context_sums(word: np.ndarray, hashes: np.ndarray, rows: np.ndarray, n_words: int, reach: int = 2) -> np.ndarray:
    """For the words 0 to ``n_words`` - 1 (others are -1), the index vectors of their neighbours in a row."""
    total = np.zeros((n_words, SIZE))
    for k in range(1, reach + 1):
        near = rows[k:] == rows[:-k]
        for a, b in ((word[k:], hashes[:-k]), (word[:-k], hashes[k:])):
            use = near & (a >= 0)
            total += index_sums(a[use], b[use], n_words)
    return total


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, one per column."""
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).T.copy()


class QualityModel:
    def __init__(self, texts: pa.Array, labels: np.ndarray, seed: int = 7):
        batches = list(pieces([pa.RecordBatch.from_arrays([texts], ["text"])], limit=1 << 20))
        read = [(*tokens(*text_bytes(b.column("text"))), b.num_rows) for b in batches]
        known, count = np.unique(np.concatenate([hashes for hashes, *_ in read]), return_counts=True)
        self.words = np.append(known[count >= 5], np.uint64((1 << 64) - 1))
        vectors, shapes = np.zeros((len(self.words), SIZE)), np.zeros((512, SIZE))
        for hashes, shape, rows, _ in read:
            vectors += context_sums(self.places(hashes), hashes, rows, len(self.words))
            shapes += context_sums(shape, mix(shape.astype(np.uint64)), rows, 512)
        self.vectors, self.shapes = unit(vectors), unit(shapes)
        x = np.concatenate([self.pooled(*part) for part in read])
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-6
        self.train((x - self.mean) / self.scale, labels.astype(float), np.random.default_rng(seed))

    def places(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.words, hashes)
        return np.where(self.words[at] == hashes, at, -1)

    def pooled(self, hashes: np.ndarray, shape: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
        """Mean word vector and mean shape vector of every row; zeros without words."""
        at = self.places(hashes)
        known = at >= 0
        found = []
        for vectors, which, row in ((self.vectors, at[known], rows[known]), (self.shapes, shape, rows)):
            n = np.maximum(np.bincount(row, minlength=n_rows), 1)
            found += [np.bincount(row, v[which], minlength=n_rows) / n for v in vectors]
        return np.stack(found, axis=1)

    def train(self, x: np.ndarray, y: np.ndarray, rng: np.random.Generator, epochs: int = 40) -> None:
        order = rng.permutation(len(y))
        fit, held = order[len(y) // 5 :], order[: len(y) // 5]
        self.net = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.2, HIDDEN), np.zeros(1)]
        moments, step = [[np.zeros_like(w), np.zeros_like(w)] for w in self.net], 0
        for _ in range(epochs):
            rng.shuffle(fit)
            for part in np.array_split(fit, max(1, len(fit) // 64)):
                step += 1
                hidden = np.tanh(x[part] @ self.net[0] + self.net[1])
                error = (1 / (1 + np.exp(-(hidden @ self.net[2] + self.net[3]))) - y[part]) / max(len(part), 1)
                back = np.outer(error, self.net[2]) * (1 - hidden**2)
                slopes = [x[part].T @ back + 1e-3 * self.net[0], back.sum(0), hidden.T @ error + 1e-3 * self.net[2], error.sum(keepdims=True)]
                for w, g, m in zip(self.net, slopes, moments):
                    m[0] = 0.9 * m[0] + 0.1 * g
                    m[1] = 0.999 * m[1] + 0.001 * g * g
                    w -= 0.005 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
        self.temperature = 1.0
        if len(held):
            raw, sign = self.logits(x[held]), 2 * y[held] - 1
            heat = np.geomspace(0.25, 8, 60)
            self.temperature = heat[np.argmin([np.logaddexp(0, -sign * raw / t).mean() for t in heat])]

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.net[0] + self.net[1]) @ self.net[2] + self.net[3]

    def score(self, texts: pa.Array) -> np.ndarray:
        x = (self.pooled(*tokens(*text_bytes(texts)), len(texts)) - self.mean) / self.scale
        return 1 / (1 + np.exp(-self.logits(x) / self.temperature))


def held_out(doc_id: str = "doc_id"):
    """A fifth of the ids, whose labels are never learned from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def trained(docs: DataFrame, labels: DataFrame, most_rows: int = 6000, most_chars: int = 20_000) -> QualityModel | None:
    """A model of ``labels.quality`` from at most ``most_rows`` labelled texts of at most ``most_chars`` characters.

    The rows with the smallest hashes of their ids are taken, so the sample
    (at most 120 million characters) is the same in every run. Without any
    labelled text there is no model.
    """
    docs = docs.select("doc_id", "text")
    known = labels.where("quality is not null and doc_id is not null").select(F.col("doc_id").alias("of"), "quality")
    text = F.coalesce("text", F.lit(""))
    ids = docs.where(~held_out() & (F.length(text) <= most_chars)).select("doc_id").join(known, F.expr("doc_id = of"))
    ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows).select("of", "quality")
    rows = docs.join(F.broadcast(ids), F.expr("doc_id = of")).select("doc_id", text.alias("text"), "quality").toArrow().sort_by("doc_id")
    if not rows.num_rows:
        return None
    return QualityModel(rows["text"].combine_chunks(), rows["quality"].to_numpy())


def scored(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document.

    ``score`` is the probability of good quality judged by the text alone; an
    empty or null text gets that of a text without words. Without labels to learn
    from it is 0.5 throughout. Rows that repeat an id are scored one by one.
    """
    model = docs.sparkSession.sparkContext.broadcast(trained(docs, labels))

    def run(batches):
        for piece in pieces(batches):
            score = model.value.score(piece.column("text")) if model.value else np.full(piece.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    rated = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return rated.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
