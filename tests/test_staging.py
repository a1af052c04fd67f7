import pytest

from mercado.plans import staging as S
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

CASES = [
    ("clean_sales", S.clean_sales, S.CLEAN_SALES_SQL),
    ("clean_products", S.clean_products, S.CLEAN_PRODUCTS_SQL),
    ("clean_customers", S.clean_customers, S.CLEAN_CUSTOMERS_SQL),
    ("clean_employees", S.clean_employees, S.CLEAN_EMPLOYEES_SQL),
    ("clean_cities", S.clean_cities, S.CLEAN_CITIES_SQL),
    ("clean_countries", S.clean_countries, S.CLEAN_COUNTRIES_SQL),
    ("clean_categories", S.clean_categories, S.CLEAN_CATEGORIES_SQL),
    ("trim_sales_keys", S.trim_sales_keys, S.TRIM_SALES_KEYS_SQL),
    ("bad_sales", S.bad_sales, S.BAD_SALES_SQL),
    ("bad_products", S.bad_products, S.BAD_PRODUCTS_SQL),
    ("bad_customers", S.bad_customers, S.BAD_CUSTOMERS_SQL),
    ("bad_employees", S.bad_employees, S.BAD_EMPLOYEES_SQL),
    ("bad_cities", S.bad_cities, S.BAD_CITIES_SQL),
    ("stage_clean_and_quarantine", S.stage_clean_and_quarantine, S.STAGE_CLEAN_AND_QUARANTINE_SQL),
    ("quarantine_reasons", S.quarantine_reasons, S.QUARANTINE_REASONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql):
    d = data_dir(scale)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_rules_on_hand_written_rows(spark):
    from mercado.operators.staging import SALES, PRODUCTS, clean_table

    raw = spark.createDataFrame(
        [
            (" 1 ", "", "7", "0103", "7.0", "0.1", "12,50", "2024-01-05 10:11:12.345", " TX1 "),
            ("2", None, "\t8", "103", "+3", "-0.05", "1e3", "31/12/2018", None),
            ("3", "4", "9", "103", "99999999999", ".5", "12.50", "2024-13-45 00:00:00", ""),
            ("", "4", "9", "103", "1", "0", "1", "2024-02-03", "x"),
        ],
        ", ".join(f"{c} string" for c in SALES.raw_columns),
    )
    rows = clean_table(raw, SALES).orderBy("sales_id").collect()
    assert [r.sales_id for r in rows] == [1, 3]
    first, third = rows
    assert first.product_id == 103 and first.quantity is None and first.total_price is None
    assert str(first.sales_date) == "2024-01-05 10:11:12.345000"
    assert first.transaction_number == "TX1" and first.salesperson_id is None
    assert third.quantity is None and third.discount is None and third.sales_date is None
    assert float(third.total_price) == 12.5
    prices = spark.createDataFrame(
        [(str(i), None, p, None, None, None, None, None, None) for i, p in
         enumerate(["74.2988", "7", "-1", ".5", "1e3", " 7 "])],
        ", ".join(f"{c} string" for c in PRODUCTS.raw_columns),
    )
    got = [r.price for r in clean_table(prices, PRODUCTS).orderBy("product_id").collect()]
    assert [None if g is None else str(g) for g in got] == ["74.30", "7.00", None, None, None, "7.00"]
