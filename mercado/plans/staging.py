"""Staging jobs: type the raw layer into clean tables and quarantine bad rows.

Every job writes what it builds to the catalog of the data folder (a new
version replaces the previous one in a single commit) and returns the table
as written, so later steps read materialised data rather than re-running
the raw parsing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercado.operators import staging as S
from mercado.plans.inputs import CLEAN_SQL
from mercado.sources.catalog import catalog_for
from mercado.sources.tables import RAW_TABLES, read_table, read_tables


def _write(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    return catalog_for(spark, data_dir).replace_table(name, df)


def _clean_job(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        raw = read_table(spark, data_dir, f"raw_{name}")
        return _write(spark, data_dir, f"clean_{name}", S.clean_table(raw, S.SPECS[name]))

    job.__name__ = f"clean_{name}"
    job.__doc__ = f"Type raw_{name}, drop rows without a usable key, and write clean_{name}."
    return job


clean_sales = _clean_job("sales")
clean_products = _clean_job("products")
clean_customers = _clean_job("customers")
clean_employees = _clean_job("employees")
clean_cities = _clean_job("cities")
clean_countries = _clean_job("countries")
clean_categories = _clean_job("categories")


def trim_sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw sale with space-trimmed product and customer keys added."""
    return S.trim_sales_keys(read_table(spark, data_dir, "raw_sales"))


_PARENTS = {
    "sales": "raw_products",
    "products": "raw_categories",
    "customers": "raw_cities",
    "employees": "raw_cities",
    "cities": "raw_countries",
}


def _bad_job(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        raw = read_table(spark, data_dir, f"raw_{name}")
        parent = read_table(spark, data_dir, _PARENTS[name])
        df = S.bad_sales(raw, parent) if name == "sales" else S.quarantine(raw, parent, S.SPECS[name])
        return _write(spark, data_dir, f"bad_{name}", df)

    job.__name__ = f"bad_{name}"
    job.__doc__ = f"Quarantine raw_{name} rows that need attention and write bad_{name}."
    return job


bad_sales = _bad_job("sales")
bad_products = _bad_job("products")
bad_customers = _bad_job("customers")
bad_employees = _bad_job("employees")
bad_cities = _bad_job("cities")


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw sales each quarantine rule catches."""
    return S.quarantine_reasons(
        read_table(spark, data_dir, "raw_sales"), read_table(spark, data_dir, "raw_products")
    )


def trace_staged_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """What staging makes of the values of each raw column; those it loses without a quarantine record are stored."""
    raw = read_tables(spark, data_dir, RAW_TABLES)
    fates = {n: S.value_fates(raw[f"raw_{n}"], raw.get(_PARENTS.get(n)), spec) for n, spec in S.SPECS.items()}

    def union(parts: dict[str, DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, [df.select(F.lit(n).alias("table"), "*") for n, df in parts.items()])

    _write(spark, data_dir, "unreported_values", union({n: S.unreported_values(f) for n, f in fates.items()}))
    return union({n: S.fate_counts(f, S.SPECS[n]) for n, f in fates.items()})


_STAGE_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType(), False),
        T.StructField("layer", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
    ]
)


def stage_tables(spark: SparkSession, raw: dict[str, DataFrame], catalog) -> DataFrame:
    """Build and write the seven clean and five quarantine tables in one commit.

    Returns one row per written table with its row count, counted from the
    written data.
    """
    built = {**S.clean_all(raw), **S.quarantine_all(raw)}
    written = catalog.replace_tables(built)
    counts = None
    for name in built:
        layer = "clean" if name.startswith("clean_") else "bad"
        one = catalog.read_written(written, name, built[name]).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(layer).alias("layer"), "rows"
        )
        counts = one if counts is None else counts.unionByName(one)
    return spark.createDataFrame(counts.collect(), _STAGE_SCHEMA)


def stage_clean_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the whole raw layer of ``data_dir``; one row per written table."""
    return stage_tables(spark, read_tables(spark, data_dir, RAW_TABLES), catalog_for(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.
# ---------------------------------------------------------------------------
_DECIMAL_RE = "[0-9]+(\\.[0-9]+)?"

TRIM_SALES_KEYS_SQL = """SELECT *, trim("ProductID", ' ') AS productid_trimmed,
       trim("CustomerID", ' ') AS customerid_trimmed FROM raw_sales"""

BAD_SALES_SQL = f"""SELECT s.* FROM raw_sales s
LEFT JOIN (SELECT DISTINCT "ProductID" AS k FROM raw_products WHERE "ProductID" IS NOT NULL) p
  ON trim(s."ProductID", ' ') = p.k
WHERE p.k IS NULL
   OR coalesce(trim(s."SalesDate", ' ') = '', false)
   OR (trim(s."TotalPrice", ' ') IS NOT NULL
       AND NOT regexp_full_match(trim(s."TotalPrice", ' '), '{_DECIMAL_RE}'))"""


QUARANTINE_REASONS_SQL = f"""
WITH j AS (
  SELECT s.*, p.k IS NULL AS unknown_product,
         coalesce(trim(s."SalesDate", ' ') = '', false) AS empty_date,
         coalesce(trim(s."TotalPrice", ' ') IS NOT NULL
                  AND NOT regexp_full_match(trim(s."TotalPrice", ' '), '{_DECIMAL_RE}'), false) AS malformed_total
  FROM raw_sales s
  LEFT JOIN (SELECT DISTINCT "ProductID" AS k FROM raw_products WHERE "ProductID" IS NOT NULL) p
    ON trim(s."ProductID", ' ') = p.k)
SELECT 'unknown_product' AS reason, COUNT(*) FILTER (WHERE unknown_product) AS rows FROM j
UNION ALL SELECT 'empty_date', COUNT(*) FILTER (WHERE empty_date) FROM j
UNION ALL SELECT 'malformed_total', COUNT(*) FILTER (WHERE malformed_total) FROM j
UNION ALL SELECT 'any', COUNT(*) FILTER (WHERE unknown_product OR empty_date OR malformed_total) FROM j"""


def _bad_sql(child: str, key: str, ref: str, parent: str) -> str:
    return f"""SELECT c.* FROM {child} c
LEFT JOIN (SELECT DISTINCT "{ref}" AS k FROM {parent} WHERE "{ref}" IS NOT NULL) p
  ON trim(c."{ref}", ' ') = p.k
WHERE p.k IS NULL OR c."{key}" IS NULL OR trim(c."{key}", ' ') = ''"""


BAD_PRODUCTS_SQL = _bad_sql("raw_products", "ProductID", "CategoryID", "raw_categories")
BAD_CUSTOMERS_SQL = _bad_sql("raw_customers", "CustomerID", "CityID", "raw_cities")
BAD_EMPLOYEES_SQL = _bad_sql("raw_employees", "EmployeeID", "CityID", "raw_cities")
BAD_CITIES_SQL = _bad_sql("raw_cities", "CityID", "CountryID", "raw_countries")

CLEAN_SALES_SQL = CLEAN_SQL["clean_sales"]
CLEAN_PRODUCTS_SQL = CLEAN_SQL["clean_products"]
CLEAN_CUSTOMERS_SQL = CLEAN_SQL["clean_customers"]
CLEAN_EMPLOYEES_SQL = CLEAN_SQL["clean_employees"]
CLEAN_CITIES_SQL = CLEAN_SQL["clean_cities"]
CLEAN_COUNTRIES_SQL = CLEAN_SQL["clean_countries"]
CLEAN_CATEGORIES_SQL = CLEAN_SQL["clean_categories"]

_STAGE_PARTS = [(f"clean_{n}", "clean", CLEAN_SQL[f"clean_{n}"]) for n in S.SPECS] + [
    ("bad_sales", "bad", BAD_SALES_SQL),
    ("bad_products", "bad", BAD_PRODUCTS_SQL),
    ("bad_customers", "bad", BAD_CUSTOMERS_SQL),
    ("bad_employees", "bad", BAD_EMPLOYEES_SQL),
    ("bad_cities", "bad", BAD_CITIES_SQL),
]

STAGE_CLEAN_AND_QUARANTINE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{layer}' AS layer, COUNT(*) AS rows FROM ({sql})"
    for t, layer, sql in _STAGE_PARTS
)
