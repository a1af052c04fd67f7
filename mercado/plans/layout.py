"""Clustered copies of the clean sales for fast one-product lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercado.functions.sizing import partitions_for
from mercado.operators import analytics as A
from mercado.operators import monitor as M
from mercado.plans.history import HISTORY, stored_history
from mercado.plans.inputs import sale_inserts, with_clean
from mercado.plans.monitor import NOW
from mercado.sources.catalog import Catalog, catalog_for
from mercado.sources.layout import clustered

BY_SELLER = ("product_id", "salesperson_id")
BY_CUSTOMER = ("product_id", "customer_id")
COPIES = {"sales_by_product_seller": BY_SELLER, "sales_by_product_customer": BY_CUSTOMER}
LOOKUP_IDS = (103, 179, 161, 47, 280)


def _write_copies(
    catalog: Catalog, sales: DataFrame, partitions: int | None = None
) -> dict[str, tuple[list[str], T.StructType]]:
    """Write ``sales`` once per copy into folders that no reader sees yet; each copy's folders and columns.

    Each sale is repeated for the second copy after it is read, so that one
    sampling pass, one shuffle and one write serve both copies.
    """
    if sales.isEmpty():
        return {name: ([], sales.schema) for name in COPIES}
    n = len(COPIES) * (partitions or partitions_for(sales))
    repeated = sales.withColumn("copy", F.explode(F.array(*[F.lit(i) for i in range(len(COPIES))])))
    second = F.when(F.col("copy") == 0, F.col(BY_SELLER[1])).otherwise(F.col(BY_CUSTOMER[1]))
    path = catalog.stage(clustered(repeated, ["copy", "product_id", second], n, "sales_id"), "sales_by_product", "copy")
    return {name: ([f"{path}/copy={i}"], sales.schema) for i, name in enumerate(COPIES)}


def cluster_sales_layout(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Write the clean sales clustered by (product, seller) and by (product, customer).

    The raw text is typed once into the stored history; both copies are
    range-partitioned from that Parquet copy in one pass (range sampling reads
    it again, cheaply) and committed together. Returns the (product, seller) copy.
    """
    catalog = catalog_for(spark, data_dir)
    written = _write_copies(catalog, stored_history(spark, data_dir, catalog), partitions)
    catalog.commit(replace=written, marks={"clustered": catalog.mark(HISTORY)})
    folders, schema = written["sales_by_product_seller"]
    return catalog.read("sales_by_product_seller", {"sales_by_product_seller": (folders, schema.json())})


def clustered_copies(spark: SparkSession, data_dir: str, catalog: Catalog) -> tuple[DataFrame, DataFrame]:
    """Both stored copies, written first if they are missing or older than the raw sales."""
    stored_history(spark, data_dir, catalog)
    if catalog.mark("clustered") != catalog.mark(HISTORY):
        cluster_sales_layout(spark, data_dir)
    snapshot = catalog.snapshot()
    return tuple(catalog.read(name, snapshot) for name in COPIES)


def lookup_products_clustered(spark: SparkSession, data_dir: str, product_ids: Sequence[int] = LOOKUP_IDS) -> DataFrame:
    """Best seller and buyer reach of the listed products, read from the clustered copies."""
    by_seller, by_customer = clustered_copies(spark, data_dir, catalog_for(spark, data_dir))
    return A.lookup_products(by_seller, by_customer, list(product_ids))


def update_clustered_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the new sales to both copies, and answer the lookups for the products they touch.

    The new rows are clustered like the stored ones and written beside them, so
    both copies keep their files, and a lookup still skips most of old and new.
    The updated copies have names of their own (``current_...``), so that the
    copies of the raw sales stay what they are.
    """
    catalog = catalog_for(spark, data_dir)
    clustered_copies(spark, data_dir, catalog)
    history = stored_history(spark, data_dir, catalog)
    new = catalog.replace_table("added_sales", M.append_sales(history, sale_inserts(spark, data_dir), NOW))
    snapshot = catalog.snapshot()
    tables = {
        f"current_{name}": (snapshot[name][0] + added, schema)
        for name, (added, schema) in _write_copies(catalog, new).items()
    }
    catalog.commit(replace=tables)
    by_seller, by_customer = (catalog.read(name) for name in tables)
    touched = new.groupBy("product_id").agg(F.count("*").alias("n_new"))
    return (
        touched
        .join(A.best_sellers(by_seller.join(touched, "product_id", "left_semi")), "product_id")
        .join(A.buyers(by_customer.join(touched, "product_id", "left_semi")), "product_id")
        .select("product_id", "n_new", F.col("n_sales").alias("n_rows"), "salesperson_id", "best_qty", "unique_customers")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------
_BEST = """best AS (
  SELECT product_id, salesperson_id, CAST(SUM(quantity) AS BIGINT) AS best_qty FROM {sales} GROUP BY product_id, salesperson_id
  QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY best_qty DESC NULLS FIRST, salesperson_id NULLS LAST) = 1),
reach AS (SELECT product_id, COUNT(*) AS n_rows, COUNT(DISTINCT customer_id) AS unique_customers FROM {sales} GROUP BY product_id)"""

LOOKUP_PRODUCTS_CLUSTERED_SQL = with_clean(
    f""", {_BEST.format(sales="clean_sales")},
total AS (SELECT COUNT(DISTINCT customer_id) AS total_customers FROM clean_sales)
SELECT product_id, salesperson_id, best_qty, unique_customers, total_customers,
       round(CAST(100 * unique_customers AS DECIMAL(38, 10)) / total_customers, 2) AS pct_of_total
FROM best JOIN reach USING (product_id) CROSS JOIN total WHERE product_id IN {LOOKUP_IDS}""",
    "clean_sales",
)

UPDATE_CLUSTERED_COPIES_SQL = with_clean(
    f""", ins AS (SELECT DISTINCT ON (insert_id) * FROM sale_inserts),
sales AS (SELECT product_id, salesperson_id, customer_id, quantity FROM clean_sales
          UNION ALL SELECT product_id, salesperson_id, customer_id, quantity FROM ins),
{_BEST.format(sales="sales")}
SELECT product_id, n_new, n_rows, salesperson_id, best_qty, unique_customers
FROM (SELECT product_id, COUNT(*) AS n_new FROM ins GROUP BY product_id) JOIN best USING (product_id) JOIN reach USING (product_id)""",
    "clean_sales",
)
