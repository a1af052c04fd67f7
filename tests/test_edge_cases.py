"""Hand-written rows (all made up for the tests) for the subtle rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mercado.functions import rules as R
from mercado.operators import analytics as A

SALES = "sales_id bigint, salesperson_id int, customer_id int, product_id int, quantity int"
PRODUCTS = "product_id int, product_name string, category_id int"
EMPLOYEES = "employee_id int, first_name string, last_name string"
CATEGORIES = "category_id int, category_name string"


def _sales(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SALES)


def test_ranking_keeps_ties_at_the_cut(spark):
    # Products 1..9 with distinct units, then two products tied for tenth.
    rows = [(1, 1, p, 100 - p) for p in range(1, 10)] + [(1, 1, 10, 50), (1, 1, 11, 50), (1, 1, 12, 1)]
    sales = _sales(spark, rows)
    products = spark.createDataFrame([(p, f"P{p}", 1 + p % 2) for p in range(1, 13)], PRODUCTS)
    cats = spark.createDataFrame([(1, "One"), (2, "Two")], CATEGORIES)
    got = A.product_ranking(sales, products, cats, 10).collect()
    assert len(got) == 11
    assert [r.overall_rank for r in got][-2:] == [10, 10]
    by_id = {r.product_id: r.category_rank for r in got}
    assert by_id[1] == 1 and by_id[2] == 1 and by_id[3] == 2


def test_unknown_top_product_and_reach_denominator(spark):
    sales = _sales(spark, [(1, 1, 999, 100), (1, 2, 1, 10), (2, 2, 2, 9), (1, 3, 3, 8), (1, 3, 4, 7), (1, 1, 5, 6)])
    products = spark.createDataFrame([(p, f"P{p}", 1) for p in range(1, 7)], PRODUCTS)
    employees = spark.createDataFrame([(1, "Ana", "Ruiz"), (2, "Bo", "Lee")], EMPLOYEES)
    customers = spark.createDataFrame([(c,) for c in (1, 2, 3, 4)], "customer_id int")
    assert A.best_seller_per_top_product(sales, products, employees).count() == 4
    reach = A.customer_reach(sales, products, customers).collect()
    assert len(reach) == 5 and {r.total_customers for r in reach} == {4}
    one = A.unique_customers_for_product(sales, 1).collect()[0]
    assert one.total_customers == 3


def test_dominant_sellers_threshold_is_unrounded(spark):
    # Seller 1 holds exactly 10%, seller 2 holds 9.996% of product 1.
    rows = [(1, 1, 1, 10_000), (2, 1, 1, 9_996), (3, 1, 1, 80_004)]
    sales = _sales(spark, rows)
    products = spark.createDataFrame([(1, "P1", 1)], PRODUCTS)
    employees = spark.createDataFrame([(1, "A", "A"), (2, "B", "B"), (3, "C", "C")], EMPLOYEES)
    got = {r.salesperson_id: r.pct for r in A.dominant_sellers(sales, products, employees, 5, 10).collect()}
    assert got == {1: 10.0, 3: 80.0}


@pytest.mark.parametrize("n,k", [(49, 1), (149, 1), (150, 2), (250, 3)])
def test_one_percent_sizes(spark, n, k):
    assert spark.range(1).select(R.fraction_size(F.lit(n))).first()[0] == k


def test_concentration_matches_sorting_every_buyer(spark):
    # 150 buyers of product 1 with units 1..150 (and a tie at the top).
    rows = [(1, c, 1, c) for c in range(1, 151)] + [(1, 151, 1, 150)]
    sales = _sales(spark, rows)
    products = spark.createDataFrame([(1, "P1", 1)], PRODUCTS)
    r = A.customer_concentration(sales, products).collect()[0]
    units = sorted([c for c in range(1, 151)] + [150], reverse=True)
    total = sum(units)
    assert r.pct_top10 == round(100 * sum(units[:10]) / total, 2)
    # 151 buyers -> 1.51 rounds to 2 buyers.
    assert r.pct_top1pct == round(100 * sum(units[:2]) / total, 2)


def test_leader_gap_ties_and_zero_second(spark):
    cats = [(1, [5, 5, 3]), (2, [9, 4, 4]), (3, [7]), (4, [7, 0])]
    rows, prods, pid = [], [], 0
    for cat, units in cats:
        for u in units:
            pid += 1
            rows.append((1, 1, pid, u))
            prods.append((pid, f"P{pid}", cat))
    sales = _sales(spark, rows)
    products = spark.createDataFrame(prods, PRODUCTS)
    categories = spark.createDataFrame([(c, f"C{c}") for c, _ in cats], CATEGORIES)
    got = A.category_leader_gap(sales, products, categories).collect()
    by_cat = {}
    for r in got:
        by_cat.setdefault(r.category_id, []).append(r)
    assert set(by_cat) == {2, 4}
    assert len(by_cat[2]) == 2 and by_cat[4][0].ratio is None
    assert by_cat[4][0].diagnosis == "Líder indiscutido"


def test_per_insert_hits_keep_the_last_qualifying_insert(spark):
    from mercado.operators import monitor as M

    t = dt.datetime(2024, 7, 1)
    inserts = spark.createDataFrame(
        [
            (1, t, 1, 10),                                  # product 1: 995 -> 1005 (hit)
            (2, t + dt.timedelta(minutes=1), 1, -20),       # -> 985, below again
            (3, t, 2, 10),                                  # product 2: 995 -> 1005
            (4, t + dt.timedelta(minutes=2), 2, 5),         # -> 1010, stays above
            (5, t, 3, None),                                # product 3: 1000 already, null units
            (6, t, 4, 3),                                   # product 4: 100 -> 103, never crosses
        ],
        "insert_id bigint, arrived_at timestamp_ntz, product_id int, quantity int",
    )
    base = spark.createDataFrame([(1, 995), (2, 995), (3, 1000), (4, 100)], "product_id int, base_qty bigint")
    products = spark.createDataFrame([(p, f"P{p}") for p in (1, 2, 3, 4)], "product_id int, product_name string")
    got = {r.product_id: r.total_qty for r in M.per_insert_hits(inserts, base, products, 1000).collect()}
    assert got == {1: 1005, 2: 1010, 3: 1000}
