"""Near-duplicate documents by weighted MinHash signatures made from thrown darts.

Every distinct run of five words is an element that owns a region of the
plane: its weight by all ranks. Darts fall on it at ranks that its hash alone
decides, so equal elements of different documents receive equal darts. Each
dart belongs to one signature coordinate, and the earliest dart of a
coordinate is its value; two documents agree there with the probability of
their (weighted) Jaccard similarity. Only as many darts are thrown as the
coordinates need, however long the document is.

Bands of coordinates bring candidates together. Inside a band's bucket they
are first compared with one hub, which settles large groups with one
comparison per document. Texts of buckets that still hold several classes are
then paired by their rarest runs. Every comparison is exact, on the sets of runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.llm.tables import map_texts, stored
from mercado.llm.text import LOWER, mix, pieces, span_hashes, text_bytes, windows, words

RUN = 5
BANDS, BAND_SIZE = 26, 5
SIMILARITY = 0.8
EMPTY = np.uint64(1)


def word_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct five-word runs of each row (row, hash, occurrences), sorted.

    A text of fewer words is one run; a text without words is the empty run.
    """
    data = LOWER[data]
    starts, ends, rows = words(data, offsets)
    run, at = windows(span_hashes(data, starts, ends), rows, RUN)
    size = np.bincount(rows, minlength=len(offsets) - 1)
    short = np.flatnonzero(size < RUN)
    first = np.concatenate([[0], np.cumsum(size)])[short]
    alone = np.full(len(short), EMPTY)
    hashes = span_hashes(data, starts, ends)
    for k in range(RUN - 1):
        more = size[short] > k
        alone[more] = mix(alone[more] * np.uint64(3) + hashes[first[more] + k])
    row, run = np.concatenate([rows[at], short]), np.concatenate([run, alone])
    by = np.lexsort((run, row))
    row, run = row[by], run[by]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (run[1:] != run[:-1])
    first = np.flatnonzero(new)
    return row[first], run[first], np.diff(np.append(first, len(row)))


def dart_signatures(row: np.ndarray, element: np.ndarray, weight: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """``n_rows`` x ``size`` signature values; rows must have an element each.

    ``weight`` may be any positive numbers: a region of weight w is cut into
    unit columns, the last one as wide as what is left.
    """
    columns = np.ceil(weight).astype(np.int64)
    column = np.arange(columns.sum()) - np.repeat(np.cumsum(columns) - columns, columns)
    width = np.minimum(np.repeat(weight, columns) - column, 1.0)
    row = np.repeat(row, columns)
    seed = mix(np.repeat(element, columns) + column.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    total = np.bincount(row, width, minlength=n_rows)
    values = np.zeros((n_rows, size), np.uint64)
    open_rows, reach = np.ones(n_rows, bool), size * (np.log(size) + 2) / np.maximum(total, 1e-300)
    while open_rows.any():  # rows with an empty coordinate throw again, twice as far
        live = np.flatnonzero(open_rows[row])
        thrown, rank, dart = [], np.zeros(len(live)), 0
        while len(live):
            dart += 1
            hashed = mix(seed[live] + np.uint64(dart * 0x9E3779B97F4A7C15 % (1 << 64)))
            rank = rank - np.log(((hashed >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53)
            near = rank <= reach[row[live]]
            live, rank, hashed = live[near], rank[near], hashed[near]
            place = mix(hashed)
            inside = (place >> np.uint64(40)).astype(float) * 2.0**-24 < width[live]
            at = row[live] * size + (place % np.uint64(size)).astype(np.int64)
            thrown.append((rank[inside], at[inside], hashed[inside]))
        rank, at, hashed = (np.concatenate(x) for x in zip(*thrown))
        late_first = np.argsort(-rank, kind="stable")
        values.ravel()[at[late_first]] = hashed[late_first]
        missing = np.zeros((n_rows, size), bool)
        missing[open_rows] = True
        missing.ravel()[at] = False
        open_rows = missing.any(axis=1)
        reach = reach * 2
    return values


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, copy_of, size, bands): two content hashes, the number of runs, and a key per band."""

    def sign(batches):
        for piece in pieces(batches):
            data, offsets = text_bytes(piece.column("text"))
            n = piece.num_rows
            row, run, _ = word_runs(data, offsets)
            values = dart_signatures(row, run, np.ones(len(row)), n, BANDS * BAND_SIZE).reshape(n, BANDS, BAND_SIZE)
            key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
            for k in range(BAND_SIZE):
                key = mix(key * np.uint64(3) + values[:, :, k])
            bands = pa.ListArray.from_arrays(
                pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(key.ravel().view(np.int64))
            )
            content = [pa.array(span_hashes(data, offsets[:-1], offsets[1:], s).view(np.int64)) for s in (0, 1)]
            sizes = pa.array(np.bincount(row, minlength=n))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), *content, sizes, bands], ["doc_id", "key", "mark", "size", "bands"]
            )

    return map_texts(
        docs.select("doc_id", "text"), sign, "doc_id long, key long, mark long, size long, bands array<long>"
    )


def run_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, runs): the distinct five-word runs as 32-bit hashes."""

    def collect(batches):
        for piece in pieces(batches):
            row, run, _ = word_runs(*text_bytes(piece.column("text")))
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=piece.num_rows))])
            runs = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(run.astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), runs], ["doc_id", "runs"])

    return map_texts(docs.select("doc_id", "text"), collect, "doc_id long, runs array<int>")


def components(edges: DataFrame) -> DataFrame:
    """(node, label): each node of the links (a, b) with the smallest node it is connected to."""
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("label").alias("near")
        )
        closer = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("label").alias("far"))
        new = stored(
            closer.join(jump, "via").select("node", F.least("via", "far").alias("label"), (F.col("old") > F.least("via", "far")).alias("moved")),
            "labels",
        )
        labels = new.drop("moved")
        if new.where("moved").isEmpty():
            return labels


def similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose sets of runs are at least that similar."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("runs").alias("runs_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("runs").alias("runs_b"))
    shared = F.size(F.array_intersect("runs_a", "runs_b"))
    return (
        pairs.join(left, "a").join(right, "b").withColumn("shared", shared)
        .where(F.col("shared") >= similarity * (F.size("runs_a") + F.size("runs_b") - F.col("shared")))
        .select("a", "b")
    )


def _alike(a: str, b: str, similarity: float):
    """Sets of very different size cannot be similar."""
    return F.least(a, b) >= similarity * F.greatest(a, b)


def hub_pairs(buckets: DataFrame, similarity: float) -> DataFrame:
    """(a, b): one text of each bucket with all its others, a pair per text however large the bucket."""
    hubs = buckets.groupBy("band").agg(F.min(F.struct("doc", "size")).alias("h")).select("band", "h.*")
    return (
        hubs.alias("x").join(buckets.alias("y"), "band")
        .where((F.col("x.doc") != F.col("y.doc")) & _alike("x.size", "y.size", similarity))
        .select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b")).distinct()
    )


def rare_run_pairs(texts: DataFrame, similarity: float) -> DataFrame:
    """(a, b): all pairs of differently labelled ``texts`` (doc_id, runs, label) that can be similar.

    Of two similar sets, the rarest runs of each (one more than may be missing
    from the other) always have one in common. Texts that share nothing but a
    widespread passage therefore never meet, and no pair is lost. Runs that no
    differently labelled text has count against a pair before it is compared,
    and so do those rarer than the one at which the pair meets.
    """
    runs = texts.select("doc_id", "label", F.size("runs").alias("size"), F.explode("runs").alias("run"))
    known = runs.groupBy("run").agg(F.count("*").alias("n"), (F.min("label") != F.max("label")).alias("mixed"))
    rarest = F.slice(F.sort_array("runs"), 1, F.col("size") - F.ceil(similarity * F.col("size")).cast("int") + 1)
    own = F.count(F.when(~F.col("mixed"), 1)).alias("own")
    shared = (
        runs.join(known, "run").groupBy("doc_id", "label", "size")
        .agg(F.collect_list(F.struct("n", "run", "mixed")).alias("runs"), own)
        .withColumn("common", F.col("size") - F.col("own"))
        .where(F.col("common") >= similarity * F.col("size"))
        .select("doc_id", "label", "size", "common", F.filter(rarest, lambda r: r["mixed"])["run"].alias("rare"))
        .select("*", F.posexplode("rare").alias("at", "run"))
        .select("doc_id", "label", "size", "run", F.slice("rare", 1, F.col("at")).alias("rarer"), (F.col("common") - F.col("at")).alias("left"))
    )
    # A pair meets once, at the rarest run that both have.
    met = "x.run = y.run and x.doc_id < y.doc_id and x.label != y.label and not arrays_overlap(x.rarer, y.rarer)"
    most = F.least("x.left", "y.left")  # runs that both can have
    possible = most >= similarity * (F.col("x.size") + F.col("y.size") - most)
    return (
        shared.alias("x").join(shared.alias("y"), F.expr(met) & possible)
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    )


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) for every document: those linked through similar texts share the smallest id.

    Two texts are linked when their sets of five-word runs (ASCII case ignored)
    have a Jaccard similarity of at least ``similarity``; equal texts always
    are, empty and null ones included. Documents without an id cannot be named
    and are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    signed = stored(signatures(docs), "signatures")
    texts = signed.groupBy("key", "mark").agg(
        F.min("doc_id").alias("first"), F.min_by(F.struct("size", "bands"), "doc_id").alias("s")
    )
    texts = stored(texts.select("key", "mark", "first", "s.*"), "texts")  # one row per different text
    slots = texts.select(F.col("first").alias("doc"), "size", F.explode("bands").alias("band"))
    crowded = slots.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    slots = stored(slots.join(crowded, "band"), "buckets")
    members = slots.select(F.col("doc").alias("doc_id")).distinct()
    sets = stored(run_sets(docs.join(members, "doc_id", "left_semi")), "runs")

    links = stored(similar(hub_pairs(slots, similarity), sets, similarity), "similar")
    labelled = members.join(components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left")
    labelled = stored(labelled.select("doc_id", F.coalesce("label", "doc_id").alias("label")), "labels")
    mixed = (
        slots.join(labelled.withColumnRenamed("doc_id", "doc"), "doc")
        .groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("band")
    )
    open_texts = slots.join(mixed, "band", "left_semi").select(F.col("doc").alias("doc_id")).distinct()
    rest = sets.join(open_texts, "doc_id", "left_semi").join(labelled, "doc_id")
    links = links.union(similar(rare_run_pairs(rest, similarity), sets, similarity))
    labels = components(links)
    classes = texts.select("key", "mark", "first").join(labels.withColumnRenamed("node", "first"), "first", "left")
    classes = classes.select("key", "mark", F.coalesce("label", "first").alias("class_id"))
    return signed.select("doc_id", "key", "mark").join(classes, ["key", "mark"]).select("doc_id", "class_id")


def one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id.

    Rows without an id stay. Rows that repeat an id count as one document and stay or go together.
    """
    others = duplicate_classes(docs, similarity).where("doc_id != class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
