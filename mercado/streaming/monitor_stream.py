"""The threshold monitor as a Structured Streaming job.

New sales arrive as files of inserts. The stream drops replayed deliveries
(state keyed by ``insert_id``) and hands each micro-batch to
:func:`apply_batch`, which:

1. reads the per-product units of the history (computed once per catalog)
   and of the inserts already applied,
2. walks this batch's inserts per product in arrival order, so a product's
   monitor row carries its units right after its last insert that kept it
   at or above the threshold,
3. writes the new monitor and the new running units in one catalog commit
   together with the batch id.

A batch id that is already committed is skipped, so a batch replayed after
a failure or a restart is applied once. No watermark is set: sales dates
play no part and a late sale counts like any other. At large scale, use the
RocksDB state store provider so the ``insert_id`` de-duplication state
lives on disk.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.operators import monitor as M
from mercado.sources.catalog import Catalog

INSERT_SCHEMA = (
    "insert_id bigint, arrived_at timestamp_ntz, salesperson_id int, customer_id int, "
    "product_id int, quantity int, discount decimal(6,3), total_price decimal(14,2), "
    "transaction_number string"
)
UNITS_SCHEMA = "product_id int, stream_qty bigint"


def _table_or_empty(spark: SparkSession, catalog: Catalog, name: str, schema: str, snap) -> DataFrame:
    if name in snap:
        return catalog.read(name, snap)
    return spark.createDataFrame([], schema)


def apply_batch(
    batch: DataFrame,
    batch_id: int,
    catalog: Catalog,
    products: DataFrame,
    threshold: int,
    name: str = "monitor_stream",
    now: dt.datetime | None = None,
) -> None:
    """Apply one micro-batch of de-duplicated inserts to the monitor, exactly once."""
    spark = batch.sparkSession
    snap = catalog.snapshot()
    done = catalog.mark(f"{name}.batch", snap)
    if done is not None and batch_id <= int(done):
        return
    stamp = now or dt.datetime.now()
    batch = batch.persist()
    try:
        history_units = catalog.read(f"{name}_history_units", snap)
        stream_units = _table_or_empty(spark, catalog, f"{name}_units", UNITS_SCHEMA, snap)
        touched = batch.select("product_id").where(F.col("product_id").isNotNull()).distinct()
        base = (
            history_units.join(touched, "product_id", "left_semi")
            .join(stream_units.join(touched, "product_id", "left_semi"), "product_id", "full_outer")
            .select(
                "product_id",
                (F.coalesce("total_qty", F.lit(0)) + F.coalesce("stream_qty", F.lit(0))).alias("base_qty"),
            )
        )
        hits = M.per_insert_hits(batch, base, products, threshold)
        monitor = _table_or_empty(spark, catalog, name, M.MONITOR_SCHEMA, snap)
        new_monitor = M.upsert_monitor(monitor, hits, stamp)
        added = batch.where("product_id is not null").groupBy("product_id").agg(F.sum("quantity").alias("_q"))
        new_units = stream_units.join(added, "product_id", "full_outer").select(
            F.col("product_id").cast("int"),
            (F.coalesce("stream_qty", F.lit(0)) + F.coalesce("_q", F.lit(0))).cast("bigint").alias("stream_qty"),
        )
        catalog.replace_tables(
            {name: new_monitor, f"{name}_units": new_units}, marks={f"{name}.batch": str(batch_id)}
        )
    finally:
        batch.unpersist()


def run_monitor_stream(
    spark: SparkSession,
    inserts_path: str,
    history: DataFrame,
    products: DataFrame,
    catalog: Catalog,
    threshold: int = 200000,
    name: str = "monitor_stream",
    max_files_per_trigger: int | None = None,
    reader_options: dict[str, str] | None = None,
) -> DataFrame:
    """Process every insert file available under ``inserts_path`` and return the monitor.

    The checkpoint lives in the catalog folder, so running again resumes
    where the last run stopped and only new files are read.
    """
    if f"{name}_history_units" not in catalog.snapshot():
        units = history.groupBy("product_id").agg(F.sum("quantity").alias("total_qty"))
        catalog.replace_tables({f"{name}_history_units": units})
    reader = spark.readStream.schema(INSERT_SCHEMA).options(**(reader_options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    inserts = reader.parquet(inserts_path).dropDuplicates(["insert_id"])
    query = (
        inserts.writeStream.foreachBatch(
            lambda df, bid: apply_batch(df, bid, catalog, products, threshold, name)
        )
        .option("checkpointLocation", catalog.stream_checkpoint(name))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    snap = catalog.snapshot()
    return _table_or_empty(spark, catalog, name, M.MONITOR_SCHEMA, snap)

