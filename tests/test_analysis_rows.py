"""The analyses on a few rows written by hand, with ties, nulls and unknown ids."""

import pytest

from mercado.operators import analytics as A


@pytest.fixture(scope="module")
def shop(spark):
    # made-up shop: products 1-4, 9 is unknown; sellers 1 and 2, 8 is unknown
    sales = [
        (1, 1, 10, 6), (1, 1, 11, 4), (1, 2, 10, 10), (2, 2, 12, 15), (2, 8, 12, 1), (3, 1, 10, 5),
        (4, 1, None, 5), (9, 2, 10, 3), (3, None, 13, None),
    ]
    return {
        "sales": spark.createDataFrame(sales, "product_id int, salesperson_id int, customer_id int, quantity int"),
        "products": spark.createDataFrame(
            [(1, "apple", 1), (2, "bread", 1), (3, "cocoa", 2), (4, "dates", 2)],
            "product_id int, product_name string, category_id int",
        ),
        "employees": spark.createDataFrame([(1, "Ana", "Paz"), (2, "Bo", "Lim")], "employee_id int, first_name string, last_name string"),
        "categories": spark.createDataFrame([(1, "fresh"), (2, "dry")], "category_id int, category_name string"),
        "customers": spark.createDataFrame([(i,) for i in (10, 11, 12, 13, 13)], "customer_id int"),
    }


def test_best_sellers(shop):
    rows = A.best_seller_share(shop["sales"], shop["products"], shop["employees"], n=4).collect()
    found = {r.product_id: (r.seller_name, r.seller_qty, r.total_qty, r.pct) for r in rows}
    # sellers 1 and 2 both sold ten apples: the smaller id wins; unknown units rank first,
    # so nobody who can be named leads cocoa
    assert found == {1: ("Ana Paz", 10, 20, 50.0), 2: ("Bo Lim", 15, 16, 93.75), 4: ("Ana Paz", 5, 5, 100.0)}
    best = A.best_seller_per_top_product(shop["sales"], shop["products"], shop["employees"], n=4)
    assert [(r.salesperson_id, r.n_products) for r in A.repeat_best_sellers(best).collect()] == [(1, 2)]


def test_customer_reach_counts_known_buyers(shop):
    rows = A.customer_reach(shop["sales"], shop["products"], shop["customers"], n=2).collect()
    assert [(r.product_id, r.unique_customers, r.total_customers, r.pct) for r in rows] == [(1, 2, 4, 50.0), (2, 1, 4, 25.0)]


def test_category_shares_and_ranks(shop):
    rows = A.category_share(shop["sales"], shop["products"], shop["categories"], n=3).collect()
    assert [(r.product_id, r.category_qty) for r in rows] == [(1, 36), (2, 36), (3, 10)]
    ranks = A.product_ranking(shop["sales"], shop["products"], shop["categories"], n=3).collect()
    assert {r.product_id: (r.overall_rank, r.category_rank) for r in ranks} == {1: (1, 1), 2: (2, 2), 3: (3, 1), 4: (3, 1)}


def test_dominant_sellers(shop):
    rows = A.dominant_sellers(shop["sales"], shop["products"], shop["employees"], n=2).collect()
    assert {(r.product_id, r.salesperson_id): (r.pct, r.times_in_top) for r in rows} == {
        (1, 1): (50.0, 1), (1, 2): (50.0, 2), (2, 2): (93.75, 2),
    }


def test_customer_concentration(shop):
    rows = A.customer_concentration(shop["sales"], shop["products"], n=1).collect()
    assert [(r.product_id, r.pct_top10, r.pct_top1pct) for r in rows] == [(1, 100.0, 80.0)]


def test_category_leader_gap_needs_a_single_second(shop):
    rows = A.category_leader_gap(shop["sales"], shop["products"], shop["categories"]).collect()
    # the leaders of "dry" are tied, so that category has no second place
    assert [(r.category_name, r.leader, r.second, r.leader_pct, r.ratio) for r in rows] == [("fresh", "apple", "bread", 55.56, 1.25)]
