"""Properties: results do not depend on how the input is partitioned."""

import pytest

from mercado.operators import analytics as A
from mercado.plans.inputs import clean
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize("parts", [1, 13])
def test_analyses_ignore_partitioning(spark, parts):
    d = data_dir("odd")
    sales, products, employees, categories = (clean(spark, d, n) for n in
                                               ("sales", "products", "employees", "categories"))
    split = sales.repartition(parts)
    for fn, args in [
        (A.best_seller_share, (products, employees)),
        (A.product_ranking, (products, categories)),
        (A.category_leader_gap, (products, categories)),
        (A.customer_concentration, (products,)),
    ]:
        assert _rows(fn(split, *args)) == _rows(fn(sales, *args)), fn.__name__
    assert _rows(A.unique_customers_for_product(split, 103)) == _rows(A.unique_customers_for_product(sales, 103))
