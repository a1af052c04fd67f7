"""Continuous staging of raw sales with Structured Streaming.

Each micro-batch of raw sale rows is typed by the clean rules and checked
by the quarantine rules (against the fixed raw product list), and both
results are appended to their catalog tables in one commit together with
the batch id. A batch id already committed is skipped, so a restart after
a failure neither loses nor repeats rows; a raw row that arrives twice is
staged twice, as a batch load would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercado.operators import staging as S
from mercado.sources.catalog import Catalog
from mercado.sources.csv_io import text_schema


def apply_batch(batch: DataFrame, batch_id: int, catalog: Catalog, raw_products: DataFrame,
                name: str = "stream_stage") -> None:
    done = catalog.mark(f"{name}.batch")
    if done is not None and batch_id <= int(done):
        return
    # Both tables read the batch's files: a cached batch would be several times their size.
    catalog.replace_tables(
        {},
        append={
            f"{name}_clean_sales": S.clean_sales(batch),
            f"{name}_bad_sales": S.bad_sales(batch, raw_products),
        },
        marks={f"{name}.batch": str(batch_id)},
    )


def run_stage_stream(
    spark: SparkSession,
    raw_sales_path: str,
    raw_products: DataFrame,
    catalog: Catalog,
    name: str = "stream_stage",
    max_files_per_trigger: int | None = None,
    reader_options: dict[str, str] | None = None,
) -> DataFrame:
    """Stage every raw sales file available under ``raw_sales_path``; return the clean table."""
    reader = spark.readStream.schema(text_schema(S.SALES.raw_columns)).options(**(reader_options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(raw_sales_path)
        .writeStream.foreachBatch(lambda df, bid: apply_batch(df, bid, catalog, raw_products, name))
        .option("checkpointLocation", catalog.stream_checkpoint(name))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if f"{name}_clean_sales" in catalog.snapshot():
        return catalog.read(f"{name}_clean_sales")
    return S.clean_sales(spark.createDataFrame([], text_schema(S.SALES.raw_columns)))
