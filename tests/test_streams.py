"""The streaming jobs against batch answers, across micro-batches, restarts and replays."""

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from mercado.operators import monitor as M
from mercado.operators import staging as S
from mercado.plans.inputs import clean
from mercado.sources.catalog import Catalog, shared_root
from mercado.sources.tables import read_table
from mercado.streaming.monitor_stream import run_monitor_stream
from mercado.streaming.stage_stream import run_stage_stream
from tests.conftest import data_dir

THRESHOLD = 1000  # low enough that the sf0.01 inserts cross it


def _catalog(spark, tag):
    return Catalog(spark, f"{shared_root(spark)}/test-{tag}-{uuid.uuid4().hex[:8]}")


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files in arrival order, one folder per file."""
    ordered = df.orderBy("arrived_at", "insert_id").collect()
    size = -(-len(ordered) // parts)
    paths = []
    for i in range(parts):
        chunk = ordered[i * size:(i + 1) * size]
        path = os.path.join(folder, f"part{i:02d}")
        df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _expected_monitor(spark, d, inserts):
    history = clean(spark, d, "sales")
    products = clean(spark, d, "products")
    base = history.groupBy("product_id").agg(F.sum("quantity").alias("base_qty"))
    hits = M.per_insert_hits(inserts.dropDuplicates(["insert_id"]), base, products, THRESHOLD)
    return {(r.product_id, r.product_name, r.total_qty) for r in hits.collect()}


def _got(monitor):
    return {(r.product_id, r.product_name, r.total_qty) for r in monitor.collect()}


def _stream_dir(files, root):
    """A folder the stream watches, holding links to the given part files."""
    for p in files:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(root, f"{os.path.basename(p)}-{f}"))


def test_monitor_stream_equals_per_insert_batch_with_restart_and_replay(spark):
    d = data_dir("sf0.01")
    inserts = read_table(spark, d, "sale_inserts")
    # Replay two deliveries (whole rows repeated) so de-duplication matters.
    replayed = inserts.unionByName(inserts.orderBy("insert_id").limit(2))
    scratch = tempfile.mkdtemp(prefix="mercado-stream-")
    parts = _split(replayed, os.path.join(scratch, "parts"), 4)
    watch = os.path.join(scratch, "watch")
    os.makedirs(watch)
    history, products = clean(spark, d, "sales"), clean(spark, d, "products")
    cat = _catalog(spark, "monitor")
    # First run sees two files, one micro-batch per file.
    _stream_dir(parts[:2], watch)
    run_monitor_stream(spark, watch, history, products, cat, THRESHOLD, max_files_per_trigger=1)
    # Restart with the rest of the files.
    _stream_dir(parts[2:], watch)
    got = run_monitor_stream(spark, watch, history, products, cat, THRESHOLD, max_files_per_trigger=1)
    assert _got(got) == _expected_monitor(spark, d, inserts)
    assert len(_got(got)) > 0
    # A third run finds nothing new and changes nothing.
    again = run_monitor_stream(spark, watch, history, products, cat, THRESHOLD)
    assert _got(again) == _got(got)


def test_monitor_batch_replay_is_applied_once(spark):
    from mercado.streaming.monitor_stream import apply_batch

    d = data_dir("sf0.01")
    history, products = clean(spark, d, "sales"), clean(spark, d, "products")
    cat = _catalog(spark, "replay")
    cat.replace_tables({"monitor_stream_history_units": history.groupBy("product_id").agg(
        F.sum("quantity").alias("total_qty"))})
    batch = read_table(spark, d, "sale_inserts").dropDuplicates(["insert_id"])
    apply_batch(batch, 0, cat, products, THRESHOLD, now=dt.datetime(2024, 8, 1))
    first = _got(cat.read("monitor_stream"))
    units = {tuple(r) for r in cat.read("monitor_stream_units").collect()}
    apply_batch(batch, 0, cat, products, THRESHOLD, now=dt.datetime(2024, 9, 1))
    assert _got(cat.read("monitor_stream")) == first
    assert {tuple(r) for r in cat.read("monitor_stream_units").collect()} == units


def test_stage_stream_equals_batch_staging_after_restart(spark):
    d = data_dir("sf0.01")
    raw = read_table(spark, d, "raw_sales")
    scratch = tempfile.mkdtemp(prefix="mercado-stage-")
    parts = []
    for i, chunk in enumerate(raw.randomSplit([1.0, 1.0, 1.0], seed=7)):
        path = os.path.join(scratch, "parts", f"part{i:02d}")
        chunk.coalesce(1).write.parquet(path)
        parts.append(path)
    watch = os.path.join(scratch, "watch")
    os.makedirs(watch)
    products = read_table(spark, d, "raw_products")
    cat = _catalog(spark, "stage")
    _stream_dir(parts[:1], watch)
    run_stage_stream(spark, watch, products, cat, max_files_per_trigger=1)
    _stream_dir(parts[1:], watch)
    got = run_stage_stream(spark, watch, products, cat, max_files_per_trigger=1)
    want = S.clean_sales(raw)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    bad = cat.read("stream_stage_bad_sales")
    want_bad = S.bad_sales(raw, products)
    assert bad.exceptAll(want_bad).count() == 0 and want_bad.exceptAll(bad).count() == 0


def test_staging_a_batch_does_not_cache_it(spark, monkeypatch):
    from mercado.streaming.stage_stream import apply_batch

    batch = spark.range(3).select(*[F.col("id").cast("string").alias(c) for c in S.SALES.raw_columns])
    products = spark.createDataFrame([["1"] * len(S.PRODUCTS.raw_columns)], list(S.PRODUCTS.raw_columns))
    monkeypatch.setattr(type(batch), "persist", lambda *_: pytest.fail("the batch is cached"))
    catalog = _catalog(spark, "stage-uncached")
    apply_batch(batch, 0, catalog, products)
    assert (catalog.read("stream_stage_clean_sales").count(), catalog.read("stream_stage_bad_sales").count()) == (3, 2)
