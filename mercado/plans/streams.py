"""Streaming jobs over a data folder, run until every available file is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercado.plans.inputs import clean
from mercado.sources.catalog import catalog_for
from mercado.sources.tables import read_table, stream_location
from mercado.streaming.monitor_stream import run_monitor_stream
from mercado.streaming.stage_stream import run_stage_stream


def monitor_stream(spark: SparkSession, data_dir: str, threshold: int = 200000) -> DataFrame:
    """The monitor after streaming every sale insert of ``data_dir`` over the clean history."""
    history, products = clean(spark, data_dir, "sales"), clean(spark, data_dir, "products")
    catalog = catalog_for(spark, data_dir, "streams")
    path, options = stream_location(spark, data_dir, "sale_inserts")
    return run_monitor_stream(
        spark, path, history, products, catalog, threshold, reader_options=options
    )


def stream_stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean sales table after streaming every raw sales file of ``data_dir``."""
    catalog = catalog_for(spark, data_dir, "streams")
    path, options = stream_location(spark, data_dir, "raw_sales")
    return run_stage_stream(
        spark, path, read_table(spark, data_dir, "raw_products"), catalog, reader_options=options
    )
