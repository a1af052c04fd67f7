import datetime as dt

import pytest

from mercado.operators import monitor as M
from mercado.plans import monitor as P
from mercado.sources.catalog import catalog_for
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

CASES = [
    ("append_sales", P.append_sales, P.APPEND_SALES_SQL),
    ("products_over_threshold", P.products_over_threshold, P.PRODUCTS_OVER_THRESHOLD_SQL),
    ("upsert_monitor", P.upsert_monitor, P.UPSERT_MONITOR_SQL),
    ("insert_and_check", P.insert_and_check, P.INSERT_AND_CHECK_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql):
    d = data_dir(scale)
    assert_same_rows(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_batches_match_reference_sql(spark, scale):
    d = data_dir(scale)
    assert_same_rows(P.insert_daily_batches(spark, d), duck(d), P.INSERT_DAILY_BATCHES_SQL)


HIST = "product_id int, quantity int"
PRODUCTS = "product_id int, product_name string"


def test_threshold_is_inclusive_and_counts_history(spark):
    history = spark.createDataFrame([(103, 199_000), (103, 999), (7, 5)], HIST)
    products = spark.createDataFrame([(103, "Tea"), (7, "Jam")], PRODUCTS)
    below = spark.createDataFrame([(103, 0)], HIST)
    at = spark.createDataFrame([(103, 1)], HIST)
    assert M.products_over_threshold(history, below, products, 200_000).count() == 0
    rows = M.products_over_threshold(history, at, products, 200_000).collect()
    assert [(r.product_id, r.total_qty) for r in rows] == [(103, 200_000)]


def test_upsert_keeps_name_and_untouched_rows(spark):
    t0, now = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    monitor = spark.createDataFrame(
        [(1, "Old name", 10, t0), (2, "Two", 20, t0)], M.MONITOR_SCHEMA
    )
    hits = spark.createDataFrame([(1, "New name", 15), (3, "Three", 30)], "product_id int, product_name string, total_qty bigint")
    got = {r.product_id: tuple(r) for r in M.upsert_monitor(monitor, hits, now).collect()}
    assert got == {
        1: (1, "Old name", 15, now),
        2: (2, "Two", 20, t0),
        3: (3, "Three", 30, now),
    }
    again = {r.product_id: tuple(r) for r in M.upsert_monitor(M.upsert_monitor(monitor, hits, now), hits, now).collect()}
    assert again == got


def test_append_numbers_after_max_in_arrival_order(spark):
    history = spark.createDataFrame([(5,), (9,)], "sales_id bigint")
    new = spark.createDataFrame(
        [(2, dt.datetime(2024, 7, 2), 1, 1, 1, 1, None, None, None),
         (1, dt.datetime(2024, 7, 1), 1, 1, 2, 1, None, None, None),
         (3, dt.datetime(2024, 7, 1), 1, 1, 3, 1, None, None, None)],
        "insert_id bigint, arrived_at timestamp_ntz, salesperson_id int, customer_id int, product_id int, "
        "quantity int, discount decimal(6,3), total_price decimal(14,2), transaction_number string",
    )
    now = dt.datetime(2024, 8, 1)
    rows = M.append_sales(history, new, now).orderBy("sales_id").collect()
    assert [(r.sales_id, r.product_id) for r in rows] == [(10, 2), (11, 3), (12, 1)]
    assert all(r.sales_date == now for r in rows)


def test_daily_batches_leave_stored_sales_alone(spark):
    d = data_dir("odd")
    days = P.insert_daily_batches(spark, d, threshold=500).collect()
    cat = catalog_for(spark, d)
    snapshot = cat.snapshot()
    assert snapshot["clean_sales"][0][:-len(days)] == snapshot["sales_history"][0]
    daily = [tuple(r) for r in cat.read("clean_sales").drop("sales_date").collect()]
    units = {r.product_id: r.quantity for r in cat.read("product_units").collect()}
    monitor = {r.product_id: r.total_qty for r in cat.read("monitor").collect()}
    at_once = P.append_sales(spark, d)
    assert sorted(daily, key=str) == sorted((tuple(r) for r in at_once.drop("sales_date").collect()), key=str)
    assert units == {r.product_id: r.quantity for r in M.unit_totals(at_once).collect()}
    assert days[-1].monitored == len(monitor) > 0
    assert all(units[p] == n for p, n in monitor.items() if units[p] >= 500)
