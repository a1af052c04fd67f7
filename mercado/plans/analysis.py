"""Sales-analysis jobs over a data folder.

Each job types the raw tables it needs (column pruning keeps the scan to the
columns the question reads) and answers one question from
:mod:`mercado.operators.analytics`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.operators import analytics as A
from mercado.operators.baskets import bought_together, common_buyers
from mercado.plans.inputs import clean, clean_sales_of_product, cleans, with_clean
from mercado.sources.catalog import catalog_for


def top_products(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n products with the most units sold; ties go to the smaller id."""
    return A.top_products(clean(spark, data_dir, "sales"), n)


def best_seller_per_top_product(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For each top product, the salesperson with the most units of it, with names."""
    return A.best_seller_per_top_product(*cleans(spark, data_dir, "sales", "products", "employees"), n)


def best_seller_share(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The best seller of each top product and that seller's percentage of its units."""
    return A.best_seller_share(*cleans(spark, data_dir, "sales", "products", "employees"), n)


def repeat_best_sellers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Salespeople who are the best seller of more than one top product."""
    return A.repeat_best_sellers(best_seller_per_top_product(spark, data_dir, n))


def customer_reach(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Distinct buyers of each top product as a share of all customers in the customer table."""
    return A.customer_reach(*cleans(spark, data_dir, "sales", "products", "customers"), n)


def customer_reach_approx(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Customer reach with HyperLogLog++ distinct counts, for very large inputs."""
    return A.customer_reach(
        *cleans(spark, data_dir, "sales", "products", "customers"), n, approx=True
    )


def category_share(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Each top product's share of the units sold in its category."""
    return A.category_share(*cleans(spark, data_dir, "sales", "products", "categories"), n)


def product_ranking(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The best-selling products with overall and in-category rank; ties share a rank."""
    return A.product_ranking(*cleans(spark, data_dir, "sales", "products", "categories"), n)


def dominant_sellers(
    spark: SparkSession, data_dir: str, n: int = 5, min_pct: float = 10
) -> DataFrame:
    """Salespeople holding at least ``min_pct`` percent of a top product's units."""
    return A.dominant_sellers(
        *cleans(spark, data_dir, "sales", "products", "employees"), n, min_pct
    )


def customer_concentration(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Unit share of each top product bought by its top 10 and top 1% of buyers."""
    return A.customer_concentration(*cleans(spark, data_dir, "sales", "products"), n)


def category_leader_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading against the second product of each category, with share and ratio."""
    return A.category_leader_gap(*cleans(spark, data_dir, "sales", "products", "categories"))


ANALYSES = {
    "best_seller_per_top_product": lambda t: A.best_seller_per_top_product(t["sales"], t["products"], t["employees"]),
    "best_seller_share": lambda t: A.best_seller_share(t["sales"], t["products"], t["employees"]),
    "customer_reach": lambda t: A.customer_reach(t["sales"], t["products"], t["customers"]),
    "category_share": lambda t: A.category_share(t["sales"], t["products"], t["categories"]),
    "product_ranking": lambda t: A.product_ranking(t["sales"], t["products"], t["categories"]),
    "dominant_sellers": lambda t: A.dominant_sellers(t["sales"], t["products"], t["employees"]),
    "customer_concentration": lambda t: A.customer_concentration(t["sales"], t["products"]),
    "category_leader_gap": lambda t: A.category_leader_gap(t["sales"], t["products"], t["categories"]),
}


def run_analyses(spark: SparkSession, clean_tables: dict[str, DataFrame], catalog) -> DataFrame:
    """Run the eight analyses over stored clean tables and store each result.

    ``clean_tables`` maps sales, products, ... to DataFrames; they are
    written once so the eight queries read typed Parquet instead of parsing
    the raw text eight times. Returns one row per analysis with its row count.
    """
    cleaned = {f"clean_{n}": df for n, df in clean_tables.items()}
    written = catalog.replace_tables(cleaned)
    stored = {n: catalog.read_written(written, f"clean_{n}", df) for n, df in clean_tables.items()}
    results = {f"analysis_{n}": q(stored) for n, q in ANALYSES.items()}
    written = catalog.replace_tables(results)
    counts = None
    for n in ANALYSES:
        one = catalog.read_written(written, f"analysis_{n}", results[f"analysis_{n}"]).agg(
            F.count(F.lit(1)).alias("rows")
        ).select(F.lit(n).alias("analysis"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return spark.createDataFrame(counts.collect(), "analysis string, rows bigint")


def run_sales_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight ranking, share and concentration analyses of ``data_dir``, stored as tables."""
    names = ("sales", "products", "employees", "customers", "categories")
    tables = dict(zip(names, cleans(spark, data_dir, *names)))
    return run_analyses(spark, tables, catalog_for(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common buyers of every two products, against what chance would give; the counts are stored."""
    sales = clean(spark, data_dir, "sales")
    common = catalog_for(spark, data_dir).replace_table("common_buyers", common_buyers(sales))
    return bought_together(common, sales.agg(F.count_distinct("customer_id")).first()[0])


def top_seller_for_product(spark: SparkSession, data_dir: str, product_id: int = 103) -> DataFrame:
    """The salesperson with the most units of one product."""
    return A.top_seller_for_product(clean_sales_of_product(spark, data_dir, product_id), product_id)


def unique_customers_for_product(
    spark: SparkSession, data_dir: str, product_id: int = 103
) -> DataFrame:
    """Distinct buyers of one product over the distinct buyers of all sales."""
    return A.unique_customers_for_product(clean(spark, data_dir, "sales"), product_id)


def unique_customers_for_product_approx(
    spark: SparkSession, data_dir: str, product_id: int = 103
) -> DataFrame:
    """The one-product reach with HyperLogLog++ distinct counts."""
    return A.unique_customers_for_product(clean(spark, data_dir, "sales"), product_id, approx=True)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each job returns, used by the tests.
# ---------------------------------------------------------------------------
TOP_PRODUCTS_SQL = with_clean(
    """SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS total_qty
FROM clean_sales GROUP BY product_id
ORDER BY total_qty DESC NULLS FIRST, product_id NULLS LAST LIMIT 5""",
    "clean_sales",
)

TOP_SELLER_FOR_PRODUCT_SQL = with_clean(
    """SELECT 103 AS product_id, salesperson_id, CAST(SUM(quantity) AS BIGINT) AS best_qty
FROM clean_sales WHERE product_id = 103 GROUP BY salesperson_id
ORDER BY best_qty DESC NULLS FIRST, salesperson_id ASC NULLS LAST LIMIT 1""",
    "clean_sales",
)

UNIQUE_CUSTOMERS_FOR_PRODUCT_SQL = with_clean(
    """SELECT 103 AS product_id, u.n AS unique_customers, t.n AS total_customers,
       CAST(ROUND(CAST(u.n AS DECIMAL(38,10)) * 100 / NULLIF(t.n, 0), 2) AS DOUBLE) AS pct_of_total
FROM (SELECT COUNT(DISTINCT customer_id) AS n FROM clean_sales WHERE product_id = 103) u
CROSS JOIN (SELECT COUNT(DISTINCT customer_id) AS n FROM clean_sales) t
WHERE u.n > 0""",
    "clean_sales",
)

PRODUCTS_BOUGHT_TOGETHER_SQL = with_clean(
    """, bought AS (SELECT DISTINCT customer_id, product_id FROM clean_sales),
buyers AS (SELECT product_id, COUNT(*) AS n FROM bought GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, na.n AS buyers_a, nb.n AS buyers_b, COUNT(*) AS buyers_both,
       CAST(COUNT(*) * (SELECT COUNT(DISTINCT customer_id) FROM bought) AS DOUBLE) / (na.n * nb.n) AS lift
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
JOIN buyers na ON na.product_id = a.product_id JOIN buyers nb ON nb.product_id = b.product_id
GROUP BY a.product_id, b.product_id, na.n, nb.n""",
    "clean_sales",
)
