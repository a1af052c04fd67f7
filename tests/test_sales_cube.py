import datetime as dt

import pytest

from mercado.operators import cube as C


def test_unclear_links_are_null_and_subtotals_add_up(spark):
    customers = spark.createDataFrame([(1, 10), (2, 10), (2, 11), (3, 12), (3, 12), (4, None)], "customer_id int, city_id int")
    cities = spark.createDataFrame([(10, 7), (11, 7), (12, 8), (12, None)], "city_id int, country_id int")
    countries = C.customer_countries(customers, cities)
    assert {tuple(r) for r in countries.collect()} == {(1, 7), (2, None), (3, None), (4, None)}
    day = dt.datetime(2024, 5, 9, 1)
    sales = spark.createDataFrame(
        [(1, 5, day, 2, 3.5), (1, 5, day, 2, 3.5), (2, 5, None, None, None), (9, 6, day, -1, -1.0)],
        "CustomerID int, ProductID int, SalesDate timestamp_ntz, Quantity int, TotalPriceCalculated double",
    )
    products = spark.createDataFrame([(5, 1)], "product_id int, category_id int")
    cube = C.sales_cube(sales, products, countries)
    # Rows with customers are not multiplied by all eight groupings.
    assert "Expand" not in cube._jdf.queryExecution().executedPlan().toString()
    rows = cube.collect()
    grand = next(r for r in rows if r.all_months and r.all_categories and r.all_countries)
    assert (grand.n_sales, grand.units, grand.revenue, grand.buyers) == (4, 3, 6.0, 3)
    ways = {(r.all_months, r.all_categories, r.all_countries) for r in rows}
    assert len(ways) == 8
    for way in ways:
        held = [r for r in rows if (r.all_months, r.all_categories, r.all_countries) == way]
        assert [sum(r[c] for r in held) for c in ("n_sales", "units", "revenue")] == [4, 3, 6.0]
        assert len({r[:3] for r in held}) == len(held)
