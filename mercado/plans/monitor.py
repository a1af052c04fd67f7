"""Monitor jobs: append new sales and keep the threshold monitor current.

``now`` and ``t0`` are parameters so that runs are reproducible; by default
the monitor is taken to start when the insert period starts and the batch
is applied a month later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.operators import monitor as M
from mercado.plans.history import start_from_history
from mercado.plans.inputs import clean, sale_inserts, with_clean
from mercado.sources.catalog import Catalog, catalog_for

T0 = dt.datetime(2024, 7, 1)
NOW = dt.datetime(2024, 8, 1)
THRESHOLD = 200000
LAST_ID = "clean_sales.last_id"
DAILY = (
    "batch_date date, n_rows bigint, first_id bigint, last_id bigint, n_products bigint, units bigint, "
    "total_units bigint, monitored bigint"
)


def append_to_sales(
    catalog: Catalog, new_rows: DataFrame, now: dt.datetime, table: str = "clean_sales"
) -> DataFrame:
    """Append ``new_rows`` (insert columns) to the catalog's sales table with fresh ids."""
    history = catalog.read(table)
    appended = M.append_sales(history, new_rows, now)
    catalog.replace_tables({}, append={table: appended})
    return catalog.read(table)


def append_sales(spark: SparkSession, data_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """Clean sales of ``data_dir`` plus its sale inserts, appended to the stored table."""
    catalog = catalog_for(spark, data_dir)
    start_from_history(spark, data_dir, catalog)
    return append_to_sales(catalog, sale_inserts(spark, data_dir), now)


def products_over_threshold(
    spark: SparkSession, data_dir: str, threshold: int = THRESHOLD
) -> DataFrame:
    """Products the inserts touch whose all-time units reach the threshold."""
    sales, products = clean(spark, data_dir, "sales"), clean(spark, data_dir, "products")
    return M.products_over_threshold(sales, sale_inserts(spark, data_dir), products, threshold)


def upsert_monitor(
    spark: SparkSession, data_dir: str, threshold: int = THRESHOLD,
    t0: dt.datetime = T0, now: dt.datetime = NOW,
) -> DataFrame:
    """The monitor after merging the inserts' threshold hits into the history's monitor."""
    sales, products = clean(spark, data_dir, "sales"), clean(spark, data_dir, "products")
    before = M.initial_monitor(sales, products, threshold, t0)
    hits = M.products_over_threshold(sales, sale_inserts(spark, data_dir), products, threshold)
    catalog = catalog_for(spark, data_dir)
    return catalog.replace_table("monitor", M.upsert_monitor(before, hits, now))


def open_totals(
    spark: SparkSession, data_dir: str, products: DataFrame, threshold: int = THRESHOLD, t0: dt.datetime = T0
) -> Catalog:
    """Store what batches keep current: the sales, the units per product, the last id and the monitor."""
    catalog = catalog_for(spark, data_dir)
    history = start_from_history(spark, data_dir, catalog)
    units = catalog.replace_table("product_units", M.unit_totals(history))
    last = history.agg(F.coalesce(F.max("sales_id"), F.lit(0)).alias("id")).first().id
    catalog.replace_tables({"monitor": M.initial_monitor(units, products, threshold, t0)}, marks={LAST_ID: str(last)})
    return catalog


def insert_batch(
    catalog: Catalog, new_rows: DataFrame, products: DataFrame, now: dt.datetime, threshold: int = THRESHOLD
) -> dict:
    """Append ``new_rows`` to the sales, and add their units to the stored totals and the monitor.

    Stored sales are neither read nor rewritten: the batch is written once, and
    its units are added to one row per product. All four changes are
    committed together. Returns the batch's figures.
    """
    spark, snapshot = catalog.spark, catalog.snapshot()
    appended = M.numbered_sales(new_rows, int(catalog.mark(LAST_ID, snapshot)), now)
    path = catalog.stage(appended, "clean_sales")
    batch, before = spark.read.schema(appended.schema).parquet(path), catalog.read("product_units", snapshot)
    hits = M.products_over_threshold(before, batch, products, threshold)
    tables = {
        "product_units": M.unit_totals(before, batch),
        "monitor": M.upsert_monitor(catalog.read("monitor", snapshot), hits, now),
    }
    staged = {name: catalog.stage(df.coalesce(1), name) for name, df in tables.items()}  # one row per product
    totals, monitor = (spark.read.schema(tables[n].schema).parquet(staged[n]) for n in tables)
    figures = batch.agg(
        F.count("*").alias("n_rows"), F.min("sales_id").alias("first_id"), F.max("sales_id").alias("last_id"),
        F.count_distinct("product_id").alias("n_products"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
    ).select(
        "*", totals.agg(F.sum("quantity")).scalar().alias("total_units"), monitor.agg(F.count("*")).scalar().alias("monitored")
    ).first().asDict()
    catalog.commit(
        replace={name: ([staged[name]], tables[name].schema) for name in tables}, append={"clean_sales": [path]},
        marks={LAST_ID: str(figures["last_id"])} if figures["n_rows"] else None,
    )
    return figures


def insert_and_check(
    spark: SparkSession, data_dir: str, product_id: int = 103, threshold: int = THRESHOLD,
    t0: dt.datetime = T0, now: dt.datetime = NOW,
) -> DataFrame:
    """Append the inserts and refresh the monitor in one commit; return one product's row."""
    products = clean(spark, data_dir, "products")
    catalog = open_totals(spark, data_dir, products, threshold, t0)
    insert_batch(catalog, sale_inserts(spark, data_dir), products, now, threshold)
    return catalog.read("monitor").where(F.col("product_id") == F.lit(product_id))


def insert_daily_batches(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD, t0: dt.datetime = T0) -> DataFrame:
    """Append the inserts one calendar day after the other; one row of figures for each day.

    A day's sales are stamped with its end. A day costs what its own rows cost,
    however long the history has grown.
    """
    products = clean(spark, data_dir, "products")
    catalog = open_totals(spark, data_dir, products, threshold, t0)
    inserts = sale_inserts(spark, data_dir).withColumn("batch_date", F.to_date("arrived_at"))
    inserts = catalog.replace_table("daily_inserts", inserts.sortWithinPartitions("batch_date"))
    days = [r.batch_date for r in inserts.select("batch_date").distinct().orderBy("batch_date").collect()]
    done = []
    for day in days:
        end = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
        figures = insert_batch(catalog, inserts.where(F.col("batch_date") == F.lit(day)), products, end, threshold)
        done.append({"batch_date": day} | figures)
    return spark.createDataFrame(done, DAILY)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------
_INSERTS = """ins AS (SELECT * FROM sale_inserts QUALIFY ROW_NUMBER() OVER (PARTITION BY insert_id ORDER BY arrived_at) = 1),
names AS (SELECT product_id, MIN(product_name) AS product_name FROM clean_products
          WHERE product_id IS NOT NULL GROUP BY product_id)"""

PRODUCTS_OVER_THRESHOLD_SQL = with_clean(
    f""", {_INSERTS},
touched AS (SELECT DISTINCT product_id FROM ins WHERE product_id IS NOT NULL),
units AS (
  SELECT product_id, SUM(quantity) AS total_qty FROM (
    SELECT product_id, quantity FROM clean_sales UNION ALL SELECT product_id, quantity FROM ins)
  WHERE product_id IN (SELECT product_id FROM touched) GROUP BY product_id)
SELECT u.product_id, n.product_name, CAST(u.total_qty AS BIGINT) AS total_qty
FROM units u JOIN names n ON u.product_id = n.product_id WHERE u.total_qty >= {THRESHOLD}""",
    "clean_sales", "clean_products",
)

UPSERT_MONITOR_SQL = with_clean(
    f""", {_INSERTS},
hist AS (SELECT product_id, SUM(quantity) AS q FROM clean_sales GROUP BY product_id),
before AS (
  SELECT h.product_id, n.product_name, CAST(h.q AS BIGINT) AS total_qty,
         TIMESTAMP '{T0:%Y-%m-%d %H:%M:%S}' AS checked_at
  FROM hist h JOIN names n ON h.product_id = n.product_id WHERE h.q >= {THRESHOLD}),
touched AS (SELECT DISTINCT product_id FROM ins WHERE product_id IS NOT NULL),
units AS (
  SELECT product_id, SUM(quantity) AS total_qty FROM (
    SELECT product_id, quantity FROM clean_sales UNION ALL SELECT product_id, quantity FROM ins)
  WHERE product_id IN (SELECT product_id FROM touched) GROUP BY product_id),
hits AS (
  SELECT u.product_id, n.product_name, CAST(u.total_qty AS BIGINT) AS total_qty
  FROM units u JOIN names n ON u.product_id = n.product_id WHERE u.total_qty >= {THRESHOLD})
SELECT COALESCE(b.product_id, h.product_id) AS product_id,
       COALESCE(b.product_name, h.product_name) AS product_name,
       CASE WHEN h.product_id IS NOT NULL THEN h.total_qty ELSE b.total_qty END AS total_qty,
       CASE WHEN h.product_id IS NOT NULL THEN TIMESTAMP '{NOW:%Y-%m-%d %H:%M:%S}' ELSE b.checked_at END AS checked_at
FROM before b FULL OUTER JOIN hits h ON b.product_id = h.product_id""",
    "clean_sales", "clean_products",
)

INSERT_AND_CHECK_SQL = f"SELECT * FROM ({UPSERT_MONITOR_SQL}) WHERE product_id = 103"

APPEND_SALES_SQL = with_clean(
    f""", {_INSERTS},
base AS (SELECT COALESCE(MAX(sales_id), 0) AS b FROM clean_sales)
SELECT * FROM clean_sales
UNION ALL
SELECT CAST(base.b + ROW_NUMBER() OVER (ORDER BY arrived_at, insert_id) AS BIGINT) AS sales_id,
       salesperson_id, customer_id, product_id, quantity,
       CAST(discount AS DECIMAL(38,18)) AS discount, CAST(total_price AS DECIMAL(38,18)) AS total_price,
       TIMESTAMP '{NOW:%Y-%m-%d %H:%M:%S}' AS sales_date, transaction_number
FROM ins CROSS JOIN base""",
    "clean_sales", "clean_products",
)

INSERT_DAILY_BATCHES_SQL = with_clean(
    f""", {_INSERTS},
days AS (SELECT DISTINCT CAST(arrived_at AS DATE) AS d FROM ins),
numbered AS (SELECT *, CAST(arrived_at AS DATE) AS d, ROW_NUMBER() OVER (ORDER BY arrived_at, insert_id)
               + (SELECT COALESCE(MAX(sales_id), 0) FROM clean_sales) AS id FROM ins),
units AS (
  SELECT days.d, s.product_id, SUM(s.quantity) AS q, MAX(s.d) = days.d AS touched FROM days JOIN (
    SELECT DATE '0001-01-01' AS d, product_id, quantity FROM clean_sales UNION ALL SELECT d, product_id, quantity FROM numbered
  ) s ON s.d <= days.d GROUP BY days.d, s.product_id),
listed AS (
  SELECT product_id, MIN(d) AS since FROM (
    SELECT d, product_id FROM units WHERE touched AND q >= {THRESHOLD}
    UNION ALL SELECT DATE '0001-01-01', product_id FROM clean_sales GROUP BY product_id HAVING SUM(quantity) >= {THRESHOLD})
  WHERE product_id IN (SELECT product_id FROM names) GROUP BY product_id)
SELECT n.d AS batch_date, COUNT(*) AS n_rows, MIN(id) AS first_id, MAX(id) AS last_id, COUNT(DISTINCT product_id) AS n_products,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
       (SELECT CAST(SUM(q) AS BIGINT) FROM units WHERE units.d = n.d) AS total_units,
       (SELECT COUNT(*) FROM listed WHERE since <= n.d) AS monitored
FROM numbered n GROUP BY n.d""",
    "clean_sales", "clean_products",
)
