"""Encoding texts with a SentencePiece vocabulary: the N best segmentations, and decoding.

A text is cut before every space and around every newline; no piece crosses
such a cut, so segments are independent. Long segments, as in scripts without
spaces, are also cut wherever no piece reaches across. Forward Viterbi runs over
all distinct segments of a batch at once and yields the best and second-best score
of each. Only the few segments whose second choice costs least can differ
among a text's N best segmentations; a backward A* search over their lattices,
with the forward scores as its exact heuristic, lists them in order.

Any text can be encoded: bytes without a piece have byte pieces. Decoding
gives back exactly the text.
"""

from __future__ import annotations

import heapq
import math
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.llm.tables import beside_row, map_texts
from mercado.llm.text import pieces, ranges, rows_of, running_sums, span_hashes, sum_hashes, text_bytes

MODEL_FILE = "piece_bpe_32k.model"
BYTE_COST = 10.0
LONG = 48  # longer segments are cut further; those that pieces hold together are scored one by one
TAIL = 3  # bytes by which the pieces that end somewhere are looked up
HEAD = 4  # bytes by which the longer pieces are looked for
NEVER = -1e30

SCHEMA = (
    "doc_id long, ids array<int>, n_pieces long, score double, "
    "variants array<struct<score:double,changes:array<struct<start:int,length:int,ids:array<int>>>>>, exact boolean"
)


class PieceTable:
    """Pieces by hash: sorted, with a directory of the leading bits."""

    def __init__(self, hashes: np.ndarray, ids: np.ndarray, scores: np.ndarray, lengths: list[int], heads: np.ndarray):
        by = np.argsort(hashes)
        self.hashes = np.append(hashes[by], np.uint64(0))
        self.ids, self.scores = np.append(ids[by], -1), np.append(scores[by], NEVER)
        leading = (hashes[by] >> np.uint64(44)).astype(np.int64)
        self.first = np.searchsorted(leading, np.arange(1 << 20)).astype(np.int32)
        self.most, self.lengths = int(np.bincount(leading).max()), lengths
        self.heads = heads

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's place in ``ids`` and ``scores``, the last one if there is no such piece."""
        at, last = self.first[hashes >> np.uint64(44)], len(self.ids) - 1
        found = np.full(len(hashes), last, np.int32)
        for k in range(self.most):
            near = np.minimum(at + k, last)
            np.copyto(found, near, where=self.hashes[near] == hashes)
        return found

    def seams(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Where the given segments fall apart: positions inside them that no piece reaches across."""
        at = ranges(starts, stops - starts)
        room = np.repeat(stops, stops - starts) - at
        sums, across = running_sums(data), np.zeros(len(data) + 1, np.int32)
        for length in self.lengths[1:]:
            if length == HEAD:  # few positions begin a longer piece
                fits = room >= HEAD
                at, room = at[fits], room[fits]
                likely = np.isin(sum_hashes(sums, at, at + HEAD), self.heads)
                at, room = at[likely], room[likely]
            begins = at[room >= length]
            begins = begins[self.find(sum_hashes(sums, begins, begins + length)) < len(self.ids) - 1]
            across[begins + 1] += 1
            across[begins + length] -= 1
        inside = ranges(starts + 1, stops - starts - 1)
        return inside[np.cumsum(across)[inside] == 0]


class Vocabulary:
    """The pieces as bytes (a leading space for the word mark), with log probabilities by rank.

    The model file ranks its pieces; ranks become scores by Zipf's law.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.text: dict[int, bytes] = {}
        self.ids: dict[bytes, int] = {}
        self.score: dict[int, float] = {}
        self.byte_ids = [0] * 256
        last = math.log(model.get_piece_size()) + BYTE_COST
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:-1], 16)
                self.text[i], self.score[i], self.byte_ids[value] = bytes([value]), -last, i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = model.id_to_piece(i).replace("▁", " ").encode()
                if b" " not in piece[1:] and b"\n" not in piece and piece not in self.ids:
                    self.text[i], self.ids[piece] = piece, i
                    self.score[i] = -math.log(2.0 - model.get_score(i))
        # Multiples of a power of two add up exactly, so equally good paths tie in the search.
        self.score = {i: round(s * 2**20) / 2**20 for i, s in self.score.items()}
        ending: dict[bytes, set[int]] = {}
        for piece in self.ids:
            ending.setdefault(piece[-TAIL:], set()).add(len(piece))
        self.sizes = {tail: sorted(sizes, reverse=True) for tail, sizes in ending.items()}

    def table(self) -> PieceTable:
        found = self.ids | {bytes([b]): i for b, i in enumerate(self.byte_ids) if bytes([b]) not in self.ids}
        ids = np.array(list(found.values()))
        ends = np.cumsum([len(p) for p in found])
        starts = np.concatenate([[0], ends[:-1]])
        hashes = span_hashes(np.frombuffer(b"".join(found), np.uint8), starts, ends)
        heads = b"".join({p[:HEAD] for p in found if len(p) >= HEAD})
        at = np.arange(0, len(heads), HEAD)
        heads = span_hashes(np.frombuffer(heads, np.uint8), at, at + HEAD)
        return PieceTable(hashes, ids, np.array([self.score[i] for i in ids]), sorted({len(p) for p in found}), heads)

    def arcs(self, segment: bytes, end: int):
        """(start, id, score) of every piece that ends at ``end``."""
        sizes = set(self.sizes.get(segment[max(end - TAIL, 0) : end], ())) | set(range(1, TAIL))
        for start in sorted(end - size for size in sizes if size <= end):
            i = self.ids.get(segment[start:end])
            if i is None and end - start == 1:
                i = self.byte_ids[segment[start]]
            if i is not None:
                yield start, i, self.score[i]

    def forward(self, segment: bytes) -> tuple[list[float], list[int], float]:
        """Best score up to every position, the last piece there, and the second-best total."""
        best, second, last = [0.0], [NEVER], [-1]
        for end in range(1, len(segment) + 1):
            found = sorted(
                ((s + v, i) for start, i, s in self.arcs(segment, end) for v in (best[start], second[start])), reverse=True
            )
            best.append(found[0][0])
            last.append(found[0][1])
            second.append(found[1][0] if len(found) > 1 else NEVER)
        return best, last, second[-1]

    def n_best(self, segments: list[bytes], n: int) -> list[tuple[float, list[list[int]]]]:
        """The ``n`` best segmentations of several segments together: total score, and ids per segment."""
        ahead = [self.forward(s)[0] for s in segments]
        left = [0.0]
        for scores in ahead:
            left.append(left[-1] + scores[-1])
        # (cost, order, segment, position, score so far, pieces behind); of equal costs the newest, deepest first
        queue, order, found = [(-left[-1], 0, len(segments) - 1, len(segments[-1]), 0.0, None)], -1, []
        while queue and len(found) < n:
            _, _, k, end, score, behind = heapq.heappop(queue)
            if end == 0:
                if k == 0:
                    ids: list[list[int]] = [[] for _ in segments]
                    while behind:
                        at, i, behind = behind
                        ids[at].append(i)
                    found.append((score, ids))
                    continue
                k, end = k - 1, len(segments[k - 1])
            for start, i, s in self.arcs(segments[k], end):
                heapq.heappush(queue, (-(left[k] + ahead[k][start] + score + s), order, k, start, score + s, (k, i, behind)))
                order -= 1
        return found

    def decode(self, ids) -> bytes:
        """The text of a segmentation, without the space that encoding puts in front."""
        return b"".join(map(self.text.__getitem__, ids))[1:]


def viterbi(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, table: PieceTable):
    """Best ids (flat, with counts), best and second-best scores of segments sorted from long to short."""
    n, top = len(starts), int(sizes[0])
    sums, arcs = running_sums(data), {}
    for length in (k for k in table.lengths if k <= top):
        fitting = int(np.searchsorted(-sizes, -length, "right")) - 1  # the last segment of that size
        at = np.arange(starts[fitting] + sizes[fitting] - length + 1)
        found = table.find(sum_hashes(sums, at, at + length))
        arcs[length] = table.scores[found], table.ids[found]
    best, second = [np.zeros(n)], [np.full(n, NEVER)]
    step = np.zeros((top + 1, n), np.int8)
    for end in range(1, top + 1):
        m = int(np.searchsorted(-sizes, -end, "right"))
        one, two, back = np.full(m, NEVER), np.full(m, NEVER), np.zeros(m, np.int8)
        for length in arcs:
            if length <= end:
                score = arcs[length][0][starts[:m] + end - length]
                new, next_new = best[end - length][:m] + score, second[end - length][:m] + score
                better = new > one
                two = np.where(better, np.maximum(one, next_new), np.maximum(two, new))
                one, back = np.where(better, new, one), np.where(better, length, back)
        best.append(one)
        second.append(two)
        step[end, :m] = back
    which = np.arange(n)
    end, order = sizes.copy(), 0
    pieces_of, segment_of, orders = [], [], []
    while len(which):
        length = step[end, which].astype(np.int64)
        ids = np.empty(len(which), np.int64)
        for k in np.unique(length):
            same = length == k
            ids[same] = arcs[k][1][starts[which[same]] + end[same] - k]
        pieces_of.append(ids)
        segment_of.append(which)
        orders.append(np.full(len(which), -order))
        order += 1
        end = end - length
        going = end > 0
        which, end = which[going], end[going]
    segment, ids = np.concatenate(segment_of), np.concatenate(pieces_of)
    by = np.lexsort((np.concatenate(orders), segment))
    last = np.minimum(np.arange(n), n - 1)
    totals = [np.array([scores[size][i] for i, size in zip(last, sizes)]) for scores in (best, second)]
    return ids[by], np.bincount(segment, minlength=n), *totals


def encode_batch(texts: pa.Array, vocabulary: Vocabulary, table: PieceTable, n_best: int):
    """Per text: ids, score, and the other segmentations among the ``n_best`` as changes to the ids."""
    raw, ends = text_bytes(texts)
    filled = np.diff(ends) > 0
    offsets = ends + np.concatenate([[0], np.cumsum(filled)])
    data = np.insert(raw, ends[:-1][filled], 32)  # a space in front of every text
    cut = (data == 32) | (data == 10)
    cut[1:] |= data[:-1] == 10
    cut[offsets[:-1][filled]] = True
    starts = np.flatnonzero(cut)
    stops = np.append(starts[1:], len(data))
    long = stops - starts > LONG
    if long.any():
        cut[table.seams(data, starts[long], stops[long])] = True
        starts = np.flatnonzero(cut)
        stops = np.append(starts[1:], len(data))
    rows = rows_of(starts, offsets)

    _, first, same = np.unique(span_hashes(data, starts, stops), return_index=True, return_inverse=True)
    sizes = (stops - starts)[first]
    by = np.argsort(-sizes, kind="stable")
    n_long = int((sizes > LONG).sum())
    counts, best, second = np.zeros(len(by), np.int64), np.zeros(len(by)), np.zeros(len(by))
    found = []
    for k, i in enumerate(by[:n_long]):
        segment = data[starts[first[i]] : stops[first[i]]].tobytes()
        scores, last, second[k] = vocabulary.forward(segment)
        end, ids = len(segment), []
        while end:
            ids.append(last[end])
            end -= len(vocabulary.text[last[end]])
        found.append(np.array(ids[::-1], np.int64))
        counts[k], best[k] = len(ids), scores[-1]
    short = by[n_long:]
    if len(short):
        size = sizes[short]
        joined = data[ranges(starts[first[short]], size)]
        ids, counts[n_long:], best[n_long:], second[n_long:] = viterbi(
            joined, np.cumsum(size) - size, size, table
        )
        found.append(ids)
    flat = np.concatenate(found) if found else np.empty(0, np.int64)
    place = np.empty(len(by), np.int64)
    place[by] = np.arange(len(by))
    same = place[same]  # each segment's place among the distinct ones, long to short
    before = np.cumsum(counts) - counts
    ids = flat[ranges(before[same], counts[same])]
    n_rows = len(ends) - 1
    piece_ends = np.cumsum(counts[same])
    segment_ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n_rows))])
    id_ends = np.concatenate([[0], piece_ends])[segment_ends]
    score = np.bincount(rows, best[same], minlength=n_rows).astype(float)  # without segments it counts in integers
    loss = (best - second)[same]

    variants = []
    for row in range(n_rows):
        a, b = segment_ends[row], segment_ends[row + 1]
        near = a + (np.argpartition(loss[a:b], n_best - 1)[: n_best - 1] if b - a > n_best - 1 else np.arange(b - a))
        near = np.sort(near[loss[near] < -NEVER / 2])
        others = []
        if len(near):
            options = vocabulary.n_best([data[starts[s] : stops[s]].tobytes() for s in near], n_best)
            for total, choice in options[1:]:
                changes = []
                for s, new in zip(near, choice):
                    start, length = int(piece_ends[s] - counts[same[s]]), int(counts[same[s]])
                    if new != ids[start : start + length].tolist():
                        changes.append({"start": start - int(id_ends[row]), "length": length, "ids": new})
                others.append({"score": score[row] + total - options[0][0], "changes": changes})
        variants.append(others)
    return ids, id_ends, score, variants


def encoded(docs: DataFrame, model_file: str | None = None, n_best: int = 4) -> DataFrame:
    """Each document's piece ids, and its next best segmentations.

    Columns: ``ids`` with their number and total ``score``; ``variants``, the
    second to ``n_best``-th best segmentation, each as its score and the runs
    of ``ids`` (from ``start``, ``length`` long) that others replace; and
    ``exact``, whether the ids decode to the text. A null or empty text has no
    pieces. ``model_file`` defaults to a file of the folder in TOKENIZER_DIR.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(path))

    def run(batches):
        known = vocabulary.value
        table = known.table()
        for piece in pieces(batches):
            texts = piece.column("text")
            ids, ends, score, variants = encode_batch(texts, known, table, n_best)
            exact = [known.decode(ids[a:b].tolist()) == (t or "").encode() for a, b, t in zip(ends, ends[1:], texts.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32))),
                    pa.array(np.diff(ends)), pa.array(score), pa.array(variants, VARIANTS), pa.array(exact),
                ],
                ["doc_id", "ids", "n_pieces", "score", "variants", "exact"],
            )

    return map_texts(docs.select("doc_id", "text"), run, SCHEMA)


def decode_batch(encodings: pa.Array, spelled: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts of lists of ids; piece ``i`` is ``spelled[ends[i] : ends[i + 1]]``, the last one empty."""
    n = pc.fill_null(pc.list_value_length(encodings), 0).to_numpy(zero_copy_only=False)
    ids = pc.fill_null(encodings.flatten(), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    nothing = len(ends) - 2
    ids = np.where((ids >= 0) & (ids < nothing), ids, nothing)
    size = ends[ids + 1] - ends[ids]
    data = spelled[ranges(ends[ids], size)]
    at = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(n)])]
    begins = at[:-1][np.diff(at) > 0]
    begins = begins[data[begins] == 32]  # encoding puts a space in front
    data = np.delete(data, begins)
    at = at - np.searchsorted(begins, at)
    texts = pa.LargeStringArray.from_buffers(len(n), pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data))
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:  # ids that end within a letter
        texts = pa.array([data[a:b].tobytes().decode(errors="replace") for a, b in zip(at, at[1:])], pa.large_string())
    return pc.if_else(encodings.is_valid(), texts, None).cast(pa.string())


def decoded(encodings: DataFrame, column: str = "ids", model_file: str | None = None) -> DataFrame:
    """The rows of ``encodings`` as ``row``, and the ``text`` that the ids in ``column`` stand for.

    The exact reverse of ``encoded``, and of any other segmentation with the same
    vocabulary. Null ids give a null text, no ids an empty one. Nulls among the
    ids, control pieces and numbers outside the vocabulary add nothing; bytes
    that form no letter become U+FFFD. Each row counts by itself, so repeated
    rows stay, and no rows give none.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    text = Vocabulary(path).text
    parts = [text.get(i, b"") for i in range(max(text) + 1)] + [b""]
    ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    shared = encodings.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(parts), np.uint8), ends))

    def run(batches):
        for batch in batches:
            yield pa.record_batch({"row": batch.column("row"), "text": decode_batch(batch.column("ids"), *shared.value)})

    every = F.struct(*[F.col(f"`{c}`") for c in encodings.columns]).alias("row")
    table = encodings.select(every, F.col(f"`{column}`").cast("array<int>").alias("ids"))
    return map_texts(table, run, beside_row(table, "text string"))


VARIANTS = pa.list_(
    pa.struct(
        [
            ("score", pa.float64()),
            ("changes", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))]))),
        ]
    )
)
