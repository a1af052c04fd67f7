"""Sales figures by month, category and country, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.operators.features import TARGET

DIMENSIONS = {"month": "all_months", "category_id": "all_categories", "country_id": "all_countries"}


def agreed(table: DataFrame, key: str, value: str) -> DataFrame:
    """One row per ``key``: the ``value`` that all its rows share, or null where they differ (null counting as a value)."""
    same = (F.count(value) == F.count(F.lit(1))) & (F.min(value) == F.max(value))
    return table.where(F.col(key).isNotNull()).groupBy(key).agg(F.when(same, F.min(value)).alias(value))


def customer_countries(customers: DataFrame, cities: DataFrame) -> DataFrame:
    """customer_id, country_id: the country of each customer's city, null where it is unknown or unclear."""
    return (
        agreed(customers, "customer_id", "city_id")
        .join(agreed(cities, "city_id", "country_id"), "city_id", "left")
        .select("customer_id", "country_id")
    )


def sales_cube(sales: DataFrame, products: DataFrame, countries: DataFrame) -> DataFrame:
    """Sales, units, net revenue and buyers for every way to keep or sum over the three dimensions.

    ``sales`` are priced feature sales, ``products`` has one row per product and
    ``countries`` one per customer. Sales are first summed per customer within
    the finest groups. All sums of a customer then stay in one task, which counts
    the customer once in each group, so that no later step handles customers.
    """
    finest = (
        sales.join(products.select(F.col("product_id").alias("ProductID"), "category_id"), "ProductID", "left")
        .join(countries.select(F.col("customer_id").alias("CustomerID"), "country_id"), "CustomerID", "left")
        .groupBy(F.trunc("SalesDate", "month").alias("month"), "category_id", "country_id", "CustomerID")
        .agg(
            F.count(F.lit(1)).alias("n_sales"),
            F.sum("Quantity").alias("units"),
            # Summed as a decimal, so that subtotals add up whatever the order.
            F.sum(F.col(TARGET).cast("decimal(38,10)")).alias("revenue"),
        )
    )
    sums = ("n_sales", "units", "revenue")

    def kept_or_summed(table: DataFrame, *dimensions: str) -> DataFrame:
        """Each row once for every way to keep or sum over ``dimensions``."""
        for c in dimensions:
            ways = [F.struct(F.col(c).alias(c), F.lit(False).alias(DIMENSIONS[c])), F.struct(F.lit(None).cast(table.schema[c].dataType).alias(c), F.lit(True).alias(DIMENSIONS[c]))]
            table = table.select(*[x for x in table.columns if x != c], F.inline(F.array(*ways)))
        return table

    flags = ["all_months", "all_categories"]
    customers = (
        kept_or_summed(finest.repartition("CustomerID"), "month", "category_id")
        .groupBy("CustomerID", *DIMENSIONS, *flags).agg(*[F.sum(c).alias(c) for c in sums])
    )
    # A customer has one country, so buyers add up over countries.
    placed = customers.groupBy(*DIMENSIONS, *flags).agg(*[F.sum(c).alias(c) for c in sums], F.count("CustomerID").alias("buyers"))
    total = {c: F.coalesce(F.sum(c), F.lit(0)) for c in sums}
    return kept_or_summed(placed, "country_id").groupBy(*DIMENSIONS, *DIMENSIONS.values()).agg(
        total["n_sales"].alias("n_sales"), total["units"].alias("units"), total["revenue"].cast("double").alias("revenue"),
        F.sum("buyers").alias("buyers"),
    )
