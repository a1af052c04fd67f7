"""Queries without reference SQL, checked against exact or brute-force answers."""

import pytest

from mercado.operators import analytics as A
from mercado.plans import analysis, features, layout
from mercado.plans.inputs import clean
from mercado.sources.catalog import catalog_for
from tests.conftest import data_dir


def test_approx_reach_within_bounds(spark):
    d = data_dir("sf0.01")
    exact = {r.product_id: r for r in analysis.customer_reach(spark, d).collect()}
    approx = {r.product_id: r for r in analysis.customer_reach_approx(spark, d).collect()}
    assert set(exact) == set(approx)
    for pid, e in exact.items():
        a = approx[pid]
        assert (a.product_name, a.total_qty) == (e.product_name, e.total_qty)
        assert abs(a.unique_customers - e.unique_customers) <= 0.05 * e.unique_customers
        assert abs(a.total_customers - e.total_customers) <= 0.05 * e.total_customers
        assert abs(a.pct - e.pct) <= 0.10 * e.pct


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_unique_customers_within_bounds(spark, scale):
    d = data_dir(scale)
    e = analysis.unique_customers_for_product(spark, d).collect()
    a = analysis.unique_customers_for_product_approx(spark, d).collect()
    assert len(e) == len(a)
    for x, y in zip(e, a):
        assert x.product_id == y.product_id
        assert abs(x.unique_customers - y.unique_customers) <= 0.05 * x.unique_customers
        assert abs(x.total_customers - y.total_customers) <= 0.05 * x.total_customers
        assert abs(x.pct_of_total - y.pct_of_total) <= 0.10 * x.pct_of_total


def test_approx_outliers_only_differ_between_fences(spark):
    d = data_dir("sf0.01")
    from collections import Counter

    exact = Counter(tuple(r) for r in features.flag_iqr_outliers(spark, d).collect())
    approx = Counter(tuple(r) for r in features.flag_iqr_outliers_approx(spark, d).collect())
    assert sum(exact.values()) == sum(approx.values())
    flipped = sum((exact - approx).values())
    # Quartiles within 0.1% of rank move the fences a little; only rows near them may flip.
    assert flipped <= 0.01 * sum(exact.values())


def test_approx_describe_close_to_exact(spark):
    d = data_dir("sf0.01")
    exact = {r.column: r for r in features.describe_columns(spark, d).collect()}
    approx = {r.column: r for r in features.describe_columns_approx(spark, d).collect()}
    for c, e in exact.items():
        a = approx[c]
        assert (a["count"], a["min"], a["max"]) == (e["count"], e["min"], e["max"])
        assert a["mean"] == pytest.approx(e["mean"], rel=1e-9)
        for q in ("q25", "q50", "q75"):
            assert abs(a[q] - e[q]) <= 1.0


def test_clustered_copies_hold_the_same_rows_and_answers(spark):
    d = data_dir("sf0.01")
    seller_copy = layout.cluster_sales_layout(spark, d)
    sales = clean(spark, d, "sales")
    assert seller_copy.exceptAll(sales).count() == 0 and sales.exceptAll(seller_copy).count() == 0
    cat = catalog_for(spark, d)
    customer_copy = cat.read("sales_by_product_customer")
    assert customer_copy.count() == sales.count()
    assert A.top_seller_for_product(seller_copy, 103).collect() == A.top_seller_for_product(sales, 103).collect()
    assert (A.unique_customers_for_product(customer_copy, 103).collect()
            == A.unique_customers_for_product(sales, 103).collect())


def test_full_analysis_run_stores_the_same_answers(spark):
    d = data_dir("sf0.01")
    counts = {r.analysis: r.rows for r in analysis.run_sales_analysis(spark, d).collect()}
    cat = catalog_for(spark, d)
    direct = analysis.category_leader_gap(spark, d)
    stored = cat.read("analysis_category_leader_gap")
    assert counts["category_leader_gap"] == direct.count()
    assert stored.exceptAll(direct).count() == 0 and direct.exceptAll(stored).count() == 0
    assert set(counts) == set(analysis.ANALYSES)
