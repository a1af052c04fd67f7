"""Which products the same customers buy.

Listing every pair of each customer's products would make far more rows than
there are pairs. Instead, each task turns a batch of customers into a matrix of
ones and zeros (customers by products) and multiplies it with itself, which
counts the common buyers of all its pairs at once. Only those counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cells of a matrix that a task holds at a time (4 bytes each), however many products there are.
CELLS = 1 << 24


def _pairs(baskets: pa.ListArray) -> Iterator[pa.RecordBatch]:
    """Common buyers of each two products in ``baskets``; a product paired with itself has all its buyers."""
    products, column = np.unique(baskets.flatten().to_numpy(), return_inverse=True)
    sizes = baskets.value_lengths().to_numpy()
    ends = np.cumsum(sizes)
    width = max(len(products), 1)
    customers, tile = max(CELLS // width, 1), max(CELLS // width, 1)
    for at in range(0, len(sizes), customers):
        held = sizes[at : at + customers]
        matrix = np.zeros((len(held), width), np.float32)  # exact up to 16 million customers
        start = ends[at] - sizes[at]
        matrix[np.repeat(np.arange(len(held)), held), column[start : start + held.sum()]] = 1
        for left in range(0, width, tile):
            both = np.triu(matrix[:, left : left + tile].T @ matrix, left)
            a, b = np.nonzero(both)
            yield pa.record_batch({
                "product_a": products[a + left], "product_b": products[b], "buyers_both": both[a, b].astype(np.int64),
            })


def common_buyers(sales: DataFrame) -> DataFrame:
    """(product_a, product_b, buyers_both) for product_a <= product_b; a product's own buyers stand at (p, p).

    Sales without a customer or a product don't count. A customer counts once,
    however often they bought a product.
    """

    def count(batches):
        for batch in batches:
            yield from _pairs(batch.column("products"))

    known = sales.where("customer_id IS NOT NULL AND product_id IS NOT NULL")
    baskets = known.groupBy("customer_id").agg(F.collect_set("product_id").alias("products"))
    kind = sales.schema["product_id"].dataType.simpleString()
    counts = baskets.select("products").mapInArrow(count, f"product_a {kind}, product_b {kind}, buyers_both bigint")
    return counts.groupBy("product_a", "product_b").agg(F.sum("buyers_both").alias("buyers_both"))


def bought_together(common: DataFrame, customers: int) -> DataFrame:
    """Every two products with a buyer in common, and how far that exceeds chance (``lift`` above 1).

    ``common`` comes from :func:`common_buyers`, and ``customers`` is the number
    of all customers with a sale.
    """
    own = common.where("product_a = product_b")
    a, b = (own.select(F.col("product_a").alias(f"product_{x}"), F.col("buyers_both").alias(f"buyers_{x}")) for x in "ab")
    n = {c: F.col(f"buyers_{c}").cast("double") for c in ("a", "b", "both")}
    return (
        common.where("product_a < product_b").join(a, "product_a").join(b, "product_b")
        .withColumn("lift", n["both"] * F.lit(float(customers)) / (n["a"] * n["b"]))
        .select("product_a", "product_b", "buyers_a", "buyers_b", "buyers_both", "lift")
    )
