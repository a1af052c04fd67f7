"""The sales-threshold monitor: append new sales and keep a per-product watch list.

A product is listed once its all-time units (history plus new sales) reach
a threshold. Only products that new sales touch are re-checked; a listed
product keeps its name and is never removed. Sales dates play no part, so
late sales count like any other.

All steps are joins and aggregations over product keys: the history is
reduced to per-product units before it meets the (small) set of touched
products, and the monitor holds one row per product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercado.functions.sequence import with_positions

MONITOR_SCHEMA = "product_id int, product_name string, total_qty bigint, checked_at timestamp_ntz"

def _ts(value: dt.datetime) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


def numbered_sales(new_rows: DataFrame, last_id: int | F.Column, now: dt.datetime) -> DataFrame:
    """The new rows as clean sales, numbered after ``last_id``.

    ``new_rows`` carry the insert columns (each delivery once); they are
    numbered 1, 2, 3, ... in order of (arrived_at, insert_id) and stamped
    with ``now``.
    """
    base = last_id if isinstance(last_id, F.Column) else F.lit(last_id)
    numbered = with_positions(new_rows, ["arrived_at", "insert_id"], "_pos")
    return numbered.select(
        (base + F.col("_pos")).cast("bigint").alias("sales_id"),
        F.col("salesperson_id").cast("int"),
        F.col("customer_id").cast("int"),
        F.col("product_id").cast("int"),
        F.col("quantity").cast("int"),
        F.col("discount").cast("decimal(38,18)"),
        F.col("total_price").cast("decimal(38,18)"),
        _ts(now).alias("sales_date"),
        F.col("transaction_number").cast("string"),
    )


def append_sales(history: DataFrame, new_rows: DataFrame, now: dt.datetime) -> DataFrame:
    """The new rows as clean sales after the largest id of ``history``; the caller appends them."""
    # The largest history id, as an uncorrelated scalar subquery.
    last_id = history.agg(F.coalesce(F.max("sales_id"), F.lit(0)).cast("bigint")).scalar()
    return numbered_sales(new_rows, last_id, now)


def unit_totals(*sales: DataFrame) -> DataFrame:
    """product_id, quantity: all units of each product over ``sales``, which may be totals themselves.

    Totals have the columns that the functions below need of a sales table, so
    they can stand for the history there.
    """
    parts = [s.select("product_id", F.col("quantity").cast("bigint").alias("quantity")) for s in sales]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    return together.groupBy("product_id").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"))


def product_names(products: DataFrame) -> DataFrame:
    """One name per product id (the smallest, should the id repeat)."""
    return (
        products.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.min("product_name").alias("product_name"))
    )


def units_of(sales: DataFrame, keys: DataFrame) -> DataFrame:
    """product_id, total_qty over ``sales`` for the products in ``keys``."""
    return (
        sales.select("product_id", "quantity")
        .join(keys, "product_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("total_qty"))
    )


def products_over_threshold(
    history: DataFrame, batch: DataFrame, products: DataFrame, threshold: int = 200000
) -> DataFrame:
    """For the products ``batch`` touched, all-time units, kept when they reach ``threshold``."""
    touched = batch.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    both = history.select("product_id", "quantity").unionByName(batch.select("product_id", "quantity"))
    return (
        units_of(both, touched)
        .join(product_names(products), "product_id")
        .where(F.col("total_qty") >= F.lit(threshold))
        .select(F.col("product_id").cast("int"), "product_name", F.col("total_qty").cast("bigint"))
    )


def initial_monitor(
    history: DataFrame, products: DataFrame, threshold: int, t0: dt.datetime
) -> DataFrame:
    """Every product whose units over ``history`` alone reach the threshold, checked at ``t0``."""
    names = product_names(products)
    return (
        units_of(history, names.select("product_id"))
        .where(F.col("total_qty") >= F.lit(threshold))
        .join(names, "product_id")
        .select(
            F.col("product_id").cast("int"),
            "product_name",
            F.col("total_qty").cast("bigint"),
            _ts(t0).alias("checked_at"),
        )
    )


def upsert_monitor(monitor: DataFrame, hits: DataFrame, now: dt.datetime | F.Column) -> DataFrame:
    """Insert new products, refresh units and check time of listed ones; delete nothing."""
    stamp = now if isinstance(now, F.Column) else _ts(now)
    h = hits.select(
        "product_id",
        F.col("product_name").alias("_hit_name"),
        F.col("total_qty").alias("_hit_qty"),
    )
    merged = monitor.join(h, "product_id", "full_outer")
    hit = F.col("_hit_qty").isNotNull() | F.col("_hit_name").isNotNull()
    return merged.select(
        F.col("product_id").cast("int"),
        F.coalesce(F.col("product_name"), F.col("_hit_name")).alias("product_name"),
        F.when(hit, F.col("_hit_qty")).otherwise(F.col("total_qty")).cast("bigint").alias("total_qty"),
        F.when(hit, stamp).otherwise(F.col("checked_at")).cast("timestamp_ntz").alias("checked_at"),
    )


def per_insert_hits(
    inserts: DataFrame, base_units: DataFrame, products: DataFrame, threshold: int
) -> DataFrame:
    """Threshold hits when inserts are applied one at a time, in arrival order.

    ``base_units`` (product_id, base_qty) are the units before these
    inserts. After each insert its product's running units are compared
    with the threshold; a product's hit is its last qualifying insert.

    A product whose units after the whole batch reach the threshold is hit
    by its last insert, so a per-product aggregate settles it. Only a
    product that ends below the threshold but had a return in the batch can
    have crossed it on the way; only those products' inserts are walked in
    order with a running-sum window, so a busy product never lands whole in
    one task unless returns pulled it back under the threshold.
    """
    names = product_names(products)
    summary = (
        inserts.groupBy("product_id")
        .agg(
            F.sum("quantity").alias("_batch_qty"),
            F.max(F.coalesce(F.col("quantity") < 0, F.lit(False))).alias("_has_return"),
        )
        .join(base_units, "product_id", "left")
        .withColumn(
            "_final",
            F.coalesce(F.col("base_qty"), F.lit(0)) + F.coalesce(F.col("_batch_qty"), F.lit(0)),
        )
    )
    direct = (
        summary.where(F.col("_final") >= F.lit(threshold))
        .join(names, "product_id")
        .select(F.col("product_id").cast("int"), "product_name",
                F.col("_final").cast("bigint").alias("total_qty"))
    )
    walk = summary.where((F.col("_final") < F.lit(threshold)) & F.col("_has_return")).select(
        "product_id", "base_qty"
    )
    w = Window.partitionBy("product_id").orderBy("arrived_at", "insert_id")
    running = (
        inserts.select("product_id", "arrived_at", "insert_id", "quantity")
        .join(walk, "product_id")
        .withColumn(
            "_units",
            F.coalesce(F.col("base_qty"), F.lit(0))
            + F.coalesce(F.sum("quantity").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)),
        )
        .where(F.col("_units") >= F.lit(threshold))
    )
    last = Window.partitionBy("product_id").orderBy(F.col("arrived_at").desc(), F.col("insert_id").desc())
    crossed = (
        running.withColumn("_rn", F.row_number().over(last))
        .where("_rn = 1")
        .join(names, "product_id")
        .select(F.col("product_id").cast("int"), "product_name", F.col("_units").cast("bigint").alias("total_qty"))
    )
    return direct.unionByName(crossed)
