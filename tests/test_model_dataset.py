import datetime as dt
import glob
from decimal import Decimal

import pytest
from mercado.operators import price_model as PM
from mercado.plans import features as P
from mercado.sources.catalog import catalog_for
from tests.conftest import data_dir

SALES = (
    "SalesID bigint, SalesPersonID int, CustomerID int, ProductID int, Quantity int, Discount decimal(38,18), "
    "TotalPrice decimal(38,18), SalesDate timestamp_ntz, TransactionNumber string"
)


@pytest.fixture(scope="module")
def shop(spark):
    """Two made-up sales and what they refer to."""
    day = dt.datetime(2024, 5, 11, 9)  # a Saturday
    none = Decimal(0)
    sales = [(1, 3, 4, 7, 2, none, none, day, "T1"), (2, None, 5, 8, None, none, none, None, None)]
    return {
        "sales": spark.createDataFrame(sales, SALES),
        "products": spark.createDataFrame([(7, 1.5, 5)], "product_id int, price double, category_id int"),
        "employees": spark.createDataFrame([(3, dt.datetime(1990, 1, 1), dt.datetime(2020, 1, 2))], "employee_id int, birth_date timestamp_ntz, hire_date timestamp_ntz"),
        "categories": spark.createDataFrame([(5, "Food"), (6, "Drinks"), (9, "Tea")], "category_id int, category_name string"),
        "customers": spark.createDataFrame([(4, 10), (5, 99)], "customer_id int, city_id int"),
        "cities": spark.createDataFrame([(10, "Town", 1)], "city_id int, city_name string, country_id int"),
        "countries": spark.createDataFrame([(1, "Nowhere")], "country_id int, country_name string"),
    }


def test_exported_rows_read_back(spark):
    d = data_dir("sf0.001")
    stored = P.build_model_dataset(spark, d)
    export = max(glob.glob(f"{catalog_for(spark, d).root.removeprefix('file:')}/exports/model_dataset/*"))
    read = spark.read.csv(export, header=True)
    assert read.columns == stored.columns and read.count() == stored.count()
    total = lambda df: df.selectExpr("sum(double(TotalPriceCalculated)) t", "sum(bigint(SalesID)) s", "count(AgeAtHire) a").first()
    assert total(read) == pytest.approx(total(stored))


def test_predictions_beat_the_mean_on_sales_held_out(spark):
    d = data_dir("sf0.001")
    rows = P.train_price_model(spark, d).collect()
    table = [(r.SalesID, r.TotalPriceCalculated) for r in catalog_for(spark, d).read("model_dataset").collect() if r.TotalPriceCalculated is not None]
    learned = [t for i, t in table if i % 5]
    mean = sum(learned) / len(learned)
    assert sorted((r.SalesID, r.TotalPriceCalculated) for r in rows) == sorted(r for r in table if r[0] % 5 == 0)
    assert sum(abs(r.prediction - r.TotalPriceCalculated) for r in rows) <= 0.5 * sum(abs(mean - r.TotalPriceCalculated) for r in rows)


def test_stored_model_scores_incomplete_sales(spark):
    d = data_dir("sf0.001")
    sale = [(2, 10.0, 0.1, None, None), (None, None, None, 1, 3)]
    new = spark.createDataFrame(sale, "Quantity int, UnitPrice double, Discount double, Weekend int, YearsExperience int")
    known, unknown = [r.prediction for r in PM.predict(P.price_model(spark, d), new).collect()]
    assert known == pytest.approx(18, abs=0.5) and abs(unknown) < 1e6
