"""The stored sales history, typed once from the raw table and shared by the jobs that build on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercado.plans.inputs import clean
from mercado.sources.catalog import Catalog
from mercado.sources.tables import files_stamp

HISTORY = "sales_history"


def stored_history(spark: SparkSession, data_dir: str, catalog: Catalog) -> DataFrame:
    """The clean sales of ``data_dir`` as stored; typed and written only if the raw files changed since."""
    stamp, known = files_stamp(spark, data_dir, "raw_sales"), catalog.mark(HISTORY)
    if known != stamp:
        catalog.replace_tables({HISTORY: clean(spark, data_dir, "sales")}, marks={HISTORY: stamp})
    return catalog.read(HISTORY)


def start_from_history(spark: SparkSession, data_dir: str, catalog: Catalog, table: str = "clean_sales") -> DataFrame:
    """Let ``table`` hold the history's files, to which new sales can be added without rewriting them."""
    sales = stored_history(spark, data_dir, catalog)
    catalog.commit(replace={table: (catalog.snapshot()[HISTORY][0], sales.schema)})
    return sales
