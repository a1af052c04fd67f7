"""Shared inputs of the jobs: clean tables derived from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.operators import staging
from mercado.sources.tables import read_table


def clean(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The clean table ``name`` (sales, products, ...) typed from ``raw_<name>``."""
    return staging.clean_table(read_table(spark, data_dir, f"raw_{name}"), staging.SPECS[name])


def clean_sales_of_product(spark: SparkSession, data_dir: str, product_id: int) -> DataFrame:
    """Clean sales, pre-filtered on the raw text to rows that can hold ``product_id``.

    Any text the integer rule turns into the id contains the id's digits
    (padding, a sign and leading zeros only add characters), so a cheap
    ``contains`` test drops most rows before the typing rules run; the
    exact test on the typed id follows.
    """
    raw = read_table(spark, data_dir, "raw_sales")
    raw = raw.where(F.col("ProductID").contains(str(abs(product_id))))
    return staging.clean_table(raw, staging.SPECS["sales"])


def cleans(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [clean(spark, data_dir, n) for n in names]


def sale_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New sales, each delivery once (a replayed delivery repeats the whole row)."""
    return read_table(spark, data_dir, "sale_inserts").dropDuplicates(["insert_id"])


FEATURE_NAMES = {
    "sales_id": "SalesID",
    "salesperson_id": "SalesPersonID",
    "customer_id": "CustomerID",
    "product_id": "ProductID",
    "quantity": "Quantity",
    "discount": "Discount",
    "total_price": "TotalPrice",
    "sales_date": "SalesDate",
    "transaction_number": "TransactionNumber",
}


def as_feature_sales(sales: DataFrame) -> DataFrame:
    """Clean sales under the export's column names, as the feature work expects."""
    return sales.select(*[F.col(c).alias(n) for c, n in FEATURE_NAMES.items()])


def feature_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales of ``data_dir`` under the export's column names."""
    return as_feature_sales(clean(spark, data_dir, "sales"))


# Reference SQL (DuckDB dialect) for the clean tables, over the raw tables
# registered as views under their own names. Tests compare the Spark jobs
# with queries built on these.
def _int_sql(col: str, dtype: str = "INTEGER") -> str:
    t = f"trim({col}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {dtype}) END"


def _num_sql(col: str) -> str:
    t = f"trim({col}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, '[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DECIMAL(38,18)) END"


def _ts_sql(col: str) -> str:
    t = f"trim({col}, ' ')"
    return f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS TIMESTAMP) END"


CLEAN_SALES_SQL = f"""
SELECT * FROM (
  SELECT {_int_sql('"SalesID"', 'BIGINT')} AS sales_id,
         {_int_sql('"SalesPersonID"')} AS salesperson_id,
         {_int_sql('"CustomerID"')} AS customer_id,
         {_int_sql('"ProductID"')} AS product_id,
         {_int_sql('"Quantity"')} AS quantity,
         {_num_sql('"Discount"')} AS discount,
         {_num_sql('"TotalPrice"')} AS total_price,
         {_ts_sql('"SalesDate"')} AS sales_date,
         trim("TransactionNumber", ' ') AS transaction_number
  FROM raw_sales)
WHERE sales_id IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL
"""

CLEAN_PRODUCTS_SQL = f"""
SELECT * FROM (
  SELECT {_int_sql('"ProductID"')} AS product_id,
         trim("ProductName", ' ') AS product_name,
         TRY_CAST(round({_num_sql('"Price"')}, 2) AS DECIMAL(12,2)) AS price,
         {_int_sql('"CategoryID"')} AS category_id,
         trim("Class", ' ') AS class,
         {_ts_sql('"ModifyDate"')} AS modify_date,
         trim("Resistant", ' ') AS resistant,
         trim("IsAllergic", ' ') AS is_allergic,
         {_int_sql('"VitalityDays"')} AS vitality_days
  FROM raw_products)
WHERE product_id IS NOT NULL
"""

CLEAN_CUSTOMERS_SQL = f"""
SELECT * FROM (
  SELECT {_int_sql('"CustomerID"')} AS customer_id,
         trim("FirstName", ' ') AS first_name,
         trim("MiddleInitial", ' ') AS middle_initial,
         trim("LastName", ' ') AS last_name,
         {_int_sql('"CityID"')} AS city_id,
         trim("Address", ' ') AS address
  FROM raw_customers)
WHERE customer_id IS NOT NULL
"""

CLEAN_EMPLOYEES_SQL = f"""
SELECT * FROM (
  SELECT {_int_sql('"EmployeeID"')} AS employee_id,
         trim("FirstName", ' ') AS first_name,
         trim("MiddleInitial", ' ') AS middle_initial,
         trim("LastName", ' ') AS last_name,
         {_ts_sql('"BirthDate"')} AS birth_date,
         substring(trim("Gender", ' '), 1, 1) AS gender,
         {_int_sql('"CityID"')} AS city_id,
         {_ts_sql('"HireDate"')} AS hire_date
  FROM raw_employees)
WHERE employee_id IS NOT NULL
"""

CLEAN_CITIES_SQL = f"""
SELECT * FROM (
  SELECT {_int_sql('"CityID"')} AS city_id,
         trim("CityName", ' ') AS city_name,
         {_int_sql('"Zipcode"')} AS zipcode,
         {_int_sql('"CountryID"')} AS country_id
  FROM raw_cities)
WHERE city_id IS NOT NULL
"""

CLEAN_COUNTRIES_SQL = f"""
SELECT * FROM (
  SELECT {_int_sql('"CountryID"')} AS country_id,
         trim("CountryName", ' ') AS country_name,
         trim("CountryCode", ' ') AS country_code
  FROM raw_countries)
WHERE country_id IS NOT NULL
"""

CLEAN_CATEGORIES_SQL = f"""
SELECT * FROM (
  SELECT {_int_sql('"CategoryID"')} AS category_id,
         trim("CategoryName", ' ') AS category_name
  FROM raw_categories)
WHERE category_id IS NOT NULL
"""

CLEAN_SQL = {
    "clean_sales": CLEAN_SALES_SQL,
    "clean_products": CLEAN_PRODUCTS_SQL,
    "clean_customers": CLEAN_CUSTOMERS_SQL,
    "clean_employees": CLEAN_EMPLOYEES_SQL,
    "clean_cities": CLEAN_CITIES_SQL,
    "clean_countries": CLEAN_COUNTRIES_SQL,
    "clean_categories": CLEAN_CATEGORIES_SQL,
}


def with_clean(body: str, *names: str) -> str:
    """Prefix ``body`` with CTEs for the named clean tables."""
    ctes = ",\n".join(f"{n} AS ({CLEAN_SQL[n]})" for n in names)
    return f"WITH {ctes}\n{body}"
