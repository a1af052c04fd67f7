import pytest

from mercado.plans import analysis as A
from tests.compare import assert_same_rows, duck

CASES = [
    ("top_products", A.top_products, A.TOP_PRODUCTS_SQL),
    ("top_seller_for_product", A.top_seller_for_product, A.TOP_SELLER_FOR_PRODUCT_SQL),
    ("products_bought_together", A.products_bought_together, A.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("unique_customers_for_product", A.unique_customers_for_product, A.UNIQUE_CUSTOMERS_FOR_PRODUCT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql):
    from tests.conftest import data_dir

    d = data_dir(scale)
    assert_same_rows(job(spark, d), duck(d), sql)
