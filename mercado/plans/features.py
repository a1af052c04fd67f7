"""Feature jobs over a data folder.

"Feature sales" are the clean sales under the export's column names. The
jobs below each return the columns their question asks for; the model
table job chains them all and exports the result as CSV.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.functions.sizing import keep_tasks_small
from mercado.operators import cube as CU
from mercado.operators import features as FE
from mercado.operators import price_model as PM
from mercado.plans.history import stored_history
from mercado.plans.inputs import as_feature_sales, clean, cleans, feature_sales, with_clean
from mercado.sources.catalog import catalog_for, new_version
from mercado.sources.csv_io import write_csv
from mercado.sources.tables import read_table


def attach_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature sales with each sale's unit price from the product table."""
    return FE.attach_unit_price(feature_sales(spark, data_dir), clean(spark, data_dir, "products"))


def normalize_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """SalesID and the discount as a fraction (percentages rescaled when any exceeds 1)."""
    return FE.normalize_discount(feature_sales(spark, data_dir)).select("SalesID", "Discount")


def _priced(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.net_price(FE.normalize_discount(attach_unit_price(spark, data_dir)))


def net_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale's net price, quantity x unit price x (1 - discount): the model's target."""
    return _priced(spark, data_dir).select(
        "SalesID",
        "ProductID",
        "Quantity",
        F.col("UnitPrice").cast("double").alias("UnitPrice"),
        "Discount",
        FE.TARGET,
    )


def flag_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net prices flagged when outside the exact interquartile fences."""
    return FE.flag_iqr_outliers(_priced(spark, data_dir)).select("SalesID", FE.TARGET, "IsOutlier")


def flag_iqr_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net prices flagged against fences from approximate quartiles."""
    return FE.flag_iqr_outliers(_priced(spark, data_dir), approx=True).select(
        "SalesID", FE.TARGET, "IsOutlier"
    )


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of sales flagged as net-price outliers."""
    return FE.outlier_summary(FE.flag_iqr_outliers(_priced(spark, data_dir)))


def add_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale hour, weekday (Monday 0), weekend flag and week category of each sale."""
    return FE.add_time_features(feature_sales(spark, data_dir)).select(
        "SalesID", "SalesDate", "SaleHour", "DayOfWeek", "Weekend", "WeekCategory"
    )


def revenue_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per hour of the day, the null hour included."""
    return FE.revenue_by_hour(FE.add_time_features(_priced(spark, data_dir)))


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour of the day with the highest net revenue."""
    return FE.peak_hour(FE.add_time_features(_priced(spark, data_dir)))


def revenue_by_week_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue on weekdays against weekends."""
    return FE.revenue_by_week_category(FE.add_time_features(_priced(spark, data_dir)))


def _tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.add_tenure_features(feature_sales(spark, data_dir), clean(spark, data_dir, "employees"))


def add_tenure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seller's age at hire and years of experience at each sale."""
    return _tenure(spark, data_dir).select(
        "SalesID", "SalesPersonID", "BirthDate", "HireDate", "SalesDate", "AgeAtHire", "YearsExperience"
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the tenure features."""
    return FE.describe_columns(_tenure(spark, data_dir), ["AgeAtHire", "YearsExperience"])


def describe_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenure summary with approximate quartiles."""
    return FE.describe_columns(_tenure(spark, data_dir), ["AgeAtHire", "YearsExperience"], approx=True)


def enrich_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale's category id and name through its product."""
    products, categories = cleans(spark, data_dir, "products", "categories")
    return FE.enrich_category(feature_sales(spark, data_dir), products, categories).select(
        "SalesID", "ProductID", "CategoryID", "CategoryName"
    )


def enrich_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale's customer city, city name, country id and country name."""
    customers, cities, countries = cleans(spark, data_dir, "customers", "cities", "countries")
    return FE.enrich_geography(feature_sales(spark, data_dir), customers, cities, countries).select(
        "SalesID", "CustomerID", "CityID", "City", "CountryID", "Country"
    )


def build_model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table, one row per sale, exported as CSV beside the catalog.

    Geography stays off: the model keeps the 13 base columns, the target and
    one boolean per category level after the first.
    """
    products, employees, categories = cleans(spark, data_dir, "products", "employees", "categories")
    catalog = catalog_for(spark, data_dir)
    # The chain's global passes (largest discount, quartiles) read the stored
    # sales, not the raw text.
    sales = as_feature_sales(stored_history(spark, data_dir, catalog))
    features = FE.model_dataset(sales, products, employees, categories)
    stored = catalog.replace_table("model_dataset", FE.encode_model(features, categories))
    write_csv(stored, f"{catalog.root}/exports/model_dataset/{new_version()}")
    return stored


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, net revenue and buyers by month, category and country, with all subtotals."""
    keep_tasks_small(read_table(spark, data_dir, "raw_sales"))
    products, customers, cities = cleans(spark, data_dir, "products", "customers", "cities")
    return CU.sales_cube(_priced(spark, data_dir), products, CU.customer_countries(customers, cities)).select(
        "month", "category_id", "country_id", "all_months", "all_categories", "all_countries", "n_sales", "units", "revenue", "buyers"
    )


def train_price_model(spark: SparkSession, data_dir: str, fold: int = 5) -> DataFrame:
    """Learn the net price from the model table, store the model, and predict the held-out sales.

    Sales whose id is divisible by ``fold`` are held out. The model is stored
    beside the catalog's tables; :func:`price_model` loads the latest one.
    """
    catalog = catalog_for(spark, data_dir)
    rows = build_model_dataset(spark, data_dir).where(F.col(FE.TARGET).isNotNull())
    held_out = F.col("SalesID") % fold == 0
    if rows.where(~held_out).isEmpty():
        raise ValueError("no priced sales to learn from")
    path = f"{catalog.root}/models/price/{new_version()}"
    PM.fit(rows.where(~held_out)).write().save(path)
    catalog.commit(marks={"price_model": path})
    return PM.predict(price_model(spark, data_dir), rows.where(held_out)).select("SalesID", FE.TARGET, "prediction")


def price_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The latest stored price model, ready to score rows of the model table."""
    return PipelineModel.load(catalog_for(spark, data_dir).mark("price_model"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------
_FEATURE_SALES = """fs AS (
  SELECT sales_id AS "SalesID", salesperson_id AS "SalesPersonID", customer_id AS "CustomerID",
         product_id AS "ProductID", quantity AS "Quantity", discount AS "Discount",
         total_price AS "TotalPrice", sales_date AS "SalesDate", transaction_number AS "TransactionNumber"
  FROM clean_sales)"""

_PRICED = f""", {_FEATURE_SALES},
mx AS (SELECT MAX(CAST("Discount" AS DOUBLE)) AS m FROM fs),
priced AS (
  SELECT fs."SalesID", fs."ProductID", fs."Quantity", fs."SalesDate", fs."SalesPersonID", fs."CustomerID",
         CAST(p.price AS DOUBLE) AS "UnitPrice",
         CASE WHEN mx.m > 1 THEN (CASE WHEN CAST(fs."Discount" AS DOUBLE) < 0 THEN 0.0 ELSE CAST(fs."Discount" AS DOUBLE) END) / 100.0
              ELSE CAST(fs."Discount" AS DOUBLE) END AS "Discount"
  FROM fs CROSS JOIN mx LEFT JOIN clean_products p ON fs."ProductID" = p.product_id),
net AS (
  SELECT *, (CAST("Quantity" AS DOUBLE) * "UnitPrice") * (1.0 - "Discount") AS "TotalPriceCalculated"
  FROM priced)"""

_FLAGGED = f"""{_PRICED},
q AS (SELECT quantile_cont("TotalPriceCalculated", 0.25) AS q1,
             quantile_cont("TotalPriceCalculated", 0.75) AS q3 FROM net),
flagged AS (
  SELECT net.*, CASE WHEN "TotalPriceCalculated" < q1 - 1.5 * (q3 - q1)
                       OR "TotalPriceCalculated" > q3 + 1.5 * (q3 - q1) THEN 1 ELSE 0 END AS "IsOutlier"
  FROM net CROSS JOIN q)"""

_TIMED = f"""{_PRICED},
timed AS (
  SELECT net.*, hour("SalesDate") AS "SaleHour",
         CASE WHEN isodow("SalesDate") IN (6, 7) THEN 'Fin de semana' ELSE 'Entre semana' END AS "WeekCategory"
  FROM net)"""

_TENURE = f""", {_FEATURE_SALES},
ten AS (
  SELECT fs."SalesID", fs."SalesPersonID", e.birth_date AS "BirthDate", e.hire_date AS "HireDate",
         fs."SalesDate",
         CASE WHEN e.hire_date >= e.birth_date THEN CAST(floor(floor((epoch_us(e.hire_date) - epoch_us(e.birth_date)) / 86400000000) / 365.25) AS INTEGER) END AS "AgeAtHire",
         CASE WHEN fs."SalesDate" >= e.hire_date THEN CAST(floor(floor((epoch_us(fs."SalesDate") - epoch_us(e.hire_date)) / 86400000000) / 365.25) AS INTEGER) END AS "YearsExperience"
  FROM fs LEFT JOIN clean_employees e ON fs."SalesPersonID" = e.employee_id)"""

ATTACH_UNIT_PRICE_SQL = with_clean(
    f""", {_FEATURE_SALES}
SELECT fs.*, p.price AS "UnitPrice" FROM fs LEFT JOIN clean_products p ON fs."ProductID" = p.product_id""",
    "clean_sales", "clean_products",
)

NORMALIZE_DISCOUNT_SQL = with_clean(
    f""", {_FEATURE_SALES}, mx AS (SELECT MAX(CAST("Discount" AS DOUBLE)) AS m FROM fs)
SELECT "SalesID", CASE WHEN mx.m > 1 THEN (CASE WHEN CAST("Discount" AS DOUBLE) < 0 THEN 0.0 ELSE CAST("Discount" AS DOUBLE) END) / 100.0
                       ELSE CAST("Discount" AS DOUBLE) END AS "Discount"
FROM fs CROSS JOIN mx""",
    "clean_sales",
)

NET_PRICE_SQL = with_clean(
    f"""{_PRICED}
SELECT "SalesID", "ProductID", "Quantity", "UnitPrice", "Discount", "TotalPriceCalculated" FROM net""",
    "clean_sales", "clean_products",
)

FLAG_IQR_OUTLIERS_SQL = with_clean(
    f"""{_FLAGGED}
SELECT "SalesID", "TotalPriceCalculated", "IsOutlier" FROM flagged""",
    "clean_sales", "clean_products",
)

OUTLIER_SUMMARY_SQL = with_clean(
    f"""{_FLAGGED}
SELECT CAST(SUM("IsOutlier") AS BIGINT) AS outliers, COUNT(*) AS total_rows,
       SUM("IsOutlier") * 100.0 / COUNT(*) AS pct FROM flagged""",
    "clean_sales", "clean_products",
)

ADD_TIME_FEATURES_SQL = with_clean(
    f""", {_FEATURE_SALES}
SELECT "SalesID", "SalesDate", hour("SalesDate") AS "SaleHour", isodow("SalesDate") - 1 AS "DayOfWeek",
       CASE WHEN isodow("SalesDate") IN (6, 7) THEN 1 ELSE 0 END AS "Weekend",
       CASE WHEN isodow("SalesDate") IN (6, 7) THEN 'Fin de semana' ELSE 'Entre semana' END AS "WeekCategory"
FROM fs""",
    "clean_sales",
)

REVENUE_BY_HOUR_SQL = with_clean(
    f"""{_TIMED}
SELECT "SaleHour", COALESCE(SUM("TotalPriceCalculated"), 0) AS revenue FROM timed GROUP BY "SaleHour"
ORDER BY revenue DESC""",
    "clean_sales", "clean_products",
)

PEAK_HOUR_SQL = with_clean(
    f"""{_TIMED}
SELECT "SaleHour" AS peak_hour, COALESCE(SUM("TotalPriceCalculated"), 0) AS revenue FROM timed
GROUP BY "SaleHour" ORDER BY revenue DESC NULLS FIRST, "SaleHour" ASC NULLS LAST LIMIT 1""",
    "clean_sales", "clean_products",
)

REVENUE_BY_WEEK_CATEGORY_SQL = with_clean(
    f"""{_TIMED}
SELECT "WeekCategory", COALESCE(SUM("TotalPriceCalculated"), 0) AS revenue FROM timed
GROUP BY "WeekCategory" ORDER BY revenue DESC""",
    "clean_sales", "clean_products",
)

ADD_TENURE_FEATURES_SQL = with_clean(f"""{_TENURE}
SELECT * FROM ten""", "clean_sales", "clean_employees")

DESCRIBE_COLUMNS_SQL = with_clean(
    f"""{_TENURE}
SELECT 'AgeAtHire' AS "column", COUNT("AgeAtHire") AS count, AVG("AgeAtHire") AS mean,
       STDDEV_SAMP("AgeAtHire") AS std, CAST(MIN("AgeAtHire") AS DOUBLE) AS min,
       quantile_cont("AgeAtHire", 0.25) AS q25, quantile_cont("AgeAtHire", 0.5) AS q50,
       quantile_cont("AgeAtHire", 0.75) AS q75, CAST(MAX("AgeAtHire") AS DOUBLE) AS max FROM ten
UNION ALL
SELECT 'YearsExperience', COUNT("YearsExperience"), AVG("YearsExperience"), STDDEV_SAMP("YearsExperience"),
       CAST(MIN("YearsExperience") AS DOUBLE), quantile_cont("YearsExperience", 0.25),
       quantile_cont("YearsExperience", 0.5), quantile_cont("YearsExperience", 0.75),
       CAST(MAX("YearsExperience") AS DOUBLE) FROM ten""",
    "clean_sales", "clean_employees",
)

ENRICH_CATEGORY_SQL = with_clean(
    f""", {_FEATURE_SALES}
SELECT fs."SalesID", fs."ProductID", p.category_id AS "CategoryID", c.category_name AS "CategoryName"
FROM fs LEFT JOIN clean_products p ON fs."ProductID" = p.product_id
LEFT JOIN clean_categories c ON p.category_id = c.category_id""",
    "clean_sales", "clean_products", "clean_categories",
)

SALES_CUBE_SQL = with_clean(
    f"""{_PRICED},
city AS (SELECT city_id, CASE WHEN COUNT(country_id) = COUNT(*) AND MIN(country_id) = MAX(country_id) THEN MIN(country_id) END AS country_id
         FROM clean_cities GROUP BY city_id),
customer AS (SELECT customer_id, CASE WHEN COUNT(city_id) = COUNT(*) AND MIN(city_id) = MAX(city_id) THEN MIN(city_id) END AS city_id
             FROM clean_customers GROUP BY customer_id),
placed AS (
  SELECT CAST(date_trunc('month', net."SalesDate") AS DATE) AS month, p.category_id, city.country_id, net.*
  FROM net LEFT JOIN clean_products p ON net."ProductID" = p.product_id
  LEFT JOIN customer ON net."CustomerID" = customer.customer_id LEFT JOIN city ON customer.city_id = city.city_id)
SELECT month, category_id, country_id, GROUPING(month) = 1 AS all_months, GROUPING(category_id) = 1 AS all_categories,
       GROUPING(country_id) = 1 AS all_countries, COUNT(*) AS n_sales, CAST(COALESCE(SUM("Quantity"), 0) AS BIGINT) AS units,
       COALESCE(SUM("TotalPriceCalculated"), 0) AS revenue, COUNT(DISTINCT "CustomerID") AS buyers
FROM placed GROUP BY CUBE (month, category_id, country_id)""",
    "clean_sales", "clean_products", "clean_customers", "clean_cities",
)
