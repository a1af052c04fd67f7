"""Sales analytics: ranking, share and concentration questions.

Inputs are the clean tables. Units are ``sum(quantity)``. Every query first
reduces the sales fact to per-key totals (partial aggregation happens before
the shuffle, so a hot product costs no more than a cold one) and only then
joins the dimensions. Explicit broadcasts are bounded by the parameter
``n``: the top-n list fed into semi joins and the per-top-product buyer
statistics. Global facts (a total count, a top-n cut) are scalar subqueries.

Ordering follows SQL: descending sorts put nulls first, ascending sorts put
them last. Where the question leaves ties open, the smaller id wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercado.functions import rules as R

CONCENTRATED = "Concentrado"
BROAD_ADOPTION = "Amplia adopción"
CLEAR_LEADER = "Líder indiscutido"
COMPETITIVE = "Categoría competitiva"


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_first()


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


# ---------------------------------------------------------------------------
# Totals and top-n
# ---------------------------------------------------------------------------

def product_units(sales: DataFrame) -> DataFrame:
    """product_id, total_qty: units per product over every sale row."""
    return sales.groupBy("product_id").agg(F.sum("quantity").alias("total_qty"))


def top_products(sales: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products with the most units; ties go to the smaller id."""
    return product_units(sales).orderBy(_desc("total_qty"), _asc("product_id")).limit(n)


def _top_ids(sales: DataFrame, n: int) -> DataFrame:
    # At most n rows, so broadcasting it is bounded by the parameter.
    return F.broadcast(top_products(sales, n))


def seller_units(sales: DataFrame, top: DataFrame) -> DataFrame:
    """product_id, salesperson_id, seller_qty over the sales of the ``top`` products."""
    return (
        sales.join(top.select("product_id"), "product_id", "left_semi")
        .groupBy("product_id", "salesperson_id")
        .agg(F.sum("quantity").alias("seller_qty"))
    )


def _best_seller_rows(sales: DataFrame, n: int) -> DataFrame:
    top = _top_ids(sales, n)
    w = Window.partitionBy("product_id").orderBy(_desc("seller_qty"), _asc("salesperson_id"))
    best = (
        seller_units(sales, top)
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .drop("_rn")
    )
    return best.join(top, "product_id")


def _with_names(df: DataFrame, products: DataFrame, employees: DataFrame) -> DataFrame:
    prods = products.select("product_id", "product_name")
    emps = employees.select(
        F.col("employee_id").alias("salesperson_id"),
        R.full_name("first_name", "last_name").alias("seller_name"),
    )
    return df.join(prods, "product_id").join(emps, "salesperson_id")


def best_seller_per_top_product(
    sales: DataFrame, products: DataFrame, employees: DataFrame, n: int = 5
) -> DataFrame:
    """For each top product, the salesperson with the most units of it."""
    rows = _with_names(_best_seller_rows(sales, n), products, employees)
    return rows.select(
        "product_id", "product_name", "salesperson_id", "seller_name", "seller_qty"
    ).orderBy(_asc("product_name"), _asc("product_id"), _asc("salesperson_id"))


def best_seller_share(
    sales: DataFrame, products: DataFrame, employees: DataFrame, n: int = 5
) -> DataFrame:
    """The best seller of each top product and that seller's share of its units."""
    rows = _with_names(_best_seller_rows(sales, n), products, employees)
    return rows.select(
        "product_id",
        "product_name",
        "salesperson_id",
        "seller_name",
        "seller_qty",
        "total_qty",
        R.share_double("seller_qty", "total_qty").alias("pct"),
    ).orderBy(_desc("pct"), _asc("product_id"), _asc("salesperson_id"))


def repeat_best_sellers(best_sellers: DataFrame) -> DataFrame:
    """Salespeople who lead more than one of the top products."""
    return (
        best_sellers.groupBy("salesperson_id")
        .agg(F.min("seller_name").alias("seller_name"), F.count(F.lit(1)).alias("n_products"))
        .where("n_products > 1")
        .orderBy(_desc("n_products"), _asc("salesperson_id"))
    )


# ---------------------------------------------------------------------------
# Reach and category shares
# ---------------------------------------------------------------------------

def _named_product_units(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units per (product_id, product_name), as if sales were joined to products first.

    Totals are taken before the join; a product listed twice under one name
    counts its units twice, as the row-level join would.
    """
    totals = product_units(sales)
    return (
        totals.join(products.select("product_id", "product_name"), "product_id")
        .groupBy("product_id", "product_name")
        .agg(F.sum("total_qty").alias("total_qty"))
    )


def customer_reach(
    sales: DataFrame, products: DataFrame, customers: DataFrame, n: int = 5, approx: bool = False
) -> DataFrame:
    """Distinct buyers of each top product over all customers in the customer table."""
    top = F.broadcast(
        _named_product_units(sales, products)
        .orderBy(_desc("total_qty"), _asc("product_id"), _asc("product_name"))
        .limit(n)
    )
    buyers_of = sales.join(top.select("product_id").distinct(), "product_id", "left_semi")
    distinct = (
        (lambda c: F.approx_count_distinct(c, 0.01)) if approx else (lambda c: F.count_distinct(c))
    )
    reach = buyers_of.groupBy("product_id").agg(distinct("customer_id").alias("unique_customers"))
    total = customers.agg(distinct("customer_id")).scalar()
    return (
        top.join(reach, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "total_qty",
            F.coalesce("unique_customers", F.lit(0)).cast("bigint").alias("unique_customers"),
            total.cast("bigint").alias("total_customers"),
        )
        .withColumn("pct", R.share_double("unique_customers", "total_customers"))
        .orderBy(_desc("total_qty"), _asc("product_id"), _asc("product_name"))
    )


def _category_product_units(
    sales: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """One row per product row joined to its category, with that product's units."""
    return (
        product_units(sales)
        .withColumnRenamed("total_qty", "product_qty")
        .join(products.select("product_id", "product_name", "category_id"), "product_id")
        .join(categories.select("category_id", "category_name"), "category_id")
    )


def category_share(
    sales: DataFrame, products: DataFrame, categories: DataFrame, n: int = 5
) -> DataFrame:
    """Each top product's share of the units sold in its category."""
    rows = _category_product_units(sales, products, categories)
    # Category totals by aggregation rather than a window, so a large
    # category is summed in parallel instead of sorted in one task.
    cat_totals = rows.groupBy("category_id").agg(F.sum("product_qty").alias("category_qty"))
    top = rows.orderBy(_desc("product_qty"), _asc("product_id"), _asc("category_id")).limit(n)
    return (
        top.join(cat_totals, "category_id")
        .select(
            "product_id",
            "product_name",
            "category_id",
            "category_name",
            "product_qty",
            "category_qty",
            R.share_double("product_qty", "category_qty").alias("pct"),
        )
        .orderBy(_desc("product_qty"), _asc("product_id"), _asc("category_id"))
    )


def _greater_counts(keys: DataFrame, rows: DataFrame, value: str, partition: list[str]) -> DataFrame:
    """For each distinct (partition..., value) in ``keys``, how many ``rows`` rank above it.

    A row ranks above when its value is strictly greater, a null value
    ranking above every number. ``keys`` is a top-n cut plus its ties: the
    inner join lets adaptive execution broadcast it against ``rows``, and a
    final left join gives keys with nothing above them a count of 0.
    """
    k = keys.select(*partition, F.col(value).alias("_v")).distinct()
    r = rows.select(*[F.col(p).alias(f"_r_{p}") for p in partition], F.col(value).alias("_rv"))
    cond = None
    for p in partition:
        eq = F.col(p) == F.col(f"_r_{p}")
        cond = eq if cond is None else cond & eq
    above = (F.col("_v").isNotNull() & F.col("_rv").isNull()) | (F.col("_rv") > F.col("_v"))
    cond = above if cond is None else cond & above
    counted = r.join(k, cond, "inner").groupBy(*partition, "_v").agg(F.count(F.lit(1)).alias("_n"))
    keyed = [F.col(p) for p in partition]
    joined = k.join(
        counted.select(*[F.col(p).alias(f"_c_{p}") for p in partition], F.col("_v").alias("_cv"), "_n"),
        [F.col(p) == F.col(f"_c_{p}") for p in partition] + [F.col("_v").eqNullSafe(F.col("_cv"))],
        "left",
    )
    return joined.select(*keyed, "_v", F.coalesce("_n", F.lit(0)).alias("_above"))


def product_ranking(
    sales: DataFrame, products: DataFrame, categories: DataFrame, n: int = 10
) -> DataFrame:
    """The best-selling products with overall and in-category rank; ties share a rank.

    The cut is found with a distributed top-n, so only the kept rows (the
    top ``n`` plus ties) are ever ranked together. Their category rank is
    one plus the number of products in the category with more units, found
    by joining the kept rows (small enough to broadcast) against every
    product total.
    """
    rows = _category_product_units(sales, products, categories).withColumnRenamed(
        "product_qty", "qty"
    )
    # The n-th best value, from a distributed top-n, as a scalar subquery.
    cut = rows.orderBy(_desc("qty")).limit(n).agg(
        F.struct(
            F.min("qty").alias("min_qty"),
            F.min(F.col("qty").isNull().cast("int")).alias("all_null"),
        )
    ).scalar()
    # A row is kept when fewer than n rows rank strictly above it: with the
    # n-th best value as the cut, that is every row at least as good.
    keep = (
        F.when(cut["all_null"] == 1, F.col("qty").isNull())
        .otherwise(F.col("qty").isNull() | (F.col("qty") >= cut["min_qty"]))
    )
    kept = rows.where(keep)
    overall = Window.orderBy(_desc("qty"))
    kept = kept.withColumn("overall_rank", F.rank().over(overall))
    above = _greater_counts(kept, rows, "qty", ["category_id"]).select(
        F.col("category_id").alias("_cat"), F.col("_v"), F.col("_above")
    )
    ranked = kept.join(
        above, (F.col("category_id") == F.col("_cat")) & F.col("qty").eqNullSafe(F.col("_v"))
    ).select(
        "product_id",
        "product_name",
        "category_id",
        "category_name",
        "qty",
        F.col("overall_rank").cast("int").alias("overall_rank"),
        (F.col("_above") + 1).cast("int").alias("category_rank"),
    )
    return ranked.where(F.col("overall_rank") <= n).orderBy(
        "overall_rank", _asc("product_id"), _asc("category_id")
    )


# ---------------------------------------------------------------------------
# Seller dominance and buyer concentration
# ---------------------------------------------------------------------------

def dominant_sellers(
    sales: DataFrame,
    products: DataFrame,
    employees: DataFrame,
    n: int = 5,
    min_pct: float = 10,
) -> DataFrame:
    """Sellers holding at least ``min_pct`` percent of a top product's units."""
    top = _top_ids(sales, n)
    shares = (
        seller_units(sales, top)
        .join(top, "product_id")
        .withColumn("_share", R.exact_share("seller_qty", "total_qty"))
        .where(F.col("_share") >= F.lit(min_pct))
    )
    named = _with_names(shares, products, employees)
    per_seller = Window.partitionBy("salesperson_id")
    return named.select(
        "product_id",
        "product_name",
        "salesperson_id",
        "seller_name",
        R.round_half_up("_share", 2).alias("pct"),
        F.count(F.lit(1)).over(per_seller).alias("times_in_top"),
    ).orderBy(_desc("pct"), _asc("product_name"), _asc("product_id"), _asc("salesperson_id"))


def _top_k_units(k: Column) -> Column:
    """Units bought by the first ``k`` buyers, from a per-level buyer histogram.

    Evaluated over rows of one product's units levels: ``n_at`` buyers at
    the level ``qty`` and ``before`` buyers at higher levels. The first k buyers
    take whole levels until k is reached; which buyer of a tied level is
    taken does not change the sum.
    """
    take = F.least(F.greatest(k - F.col("before"), F.lit(0)), F.col("n_at"))
    return F.sum(F.coalesce(F.col("qty"), F.lit(0)) * take)


def customer_concentration(
    sales: DataFrame,
    products: DataFrame,
    n: int = 5,
    top_k: int = 10,
    top_frac: float = 0.01,
) -> DataFrame:
    """Unit share of each top product bought by its top 10 and top 1% buyers.

    Buyers are never sorted one by one. Per product the buyers are reduced
    to a histogram of unit levels (how many buyers bought exactly q units),
    which a small window walks from the top; the top-k sum follows from the
    level counts. A product with millions of buyers costs one aggregation.
    """
    top = _top_ids(sales, n)
    buyers = (
        sales.join(top.select("product_id"), "product_id", "left_semi")
        .groupBy("product_id", "customer_id")
        .agg(F.sum("quantity").alias("qty"))
    )
    stats = buyers.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_cust"), F.sum("qty").alias("product_qty")
    )
    w = Window.partitionBy("product_id").orderBy(_desc("qty"))
    levels = (
        buyers.groupBy("product_id", "qty")
        .agg(F.count(F.lit(1)).alias("n_at"))
        .withColumn("before", F.sum("n_at").over(w) - F.col("n_at"))
    )
    frac_k = R.fraction_size("n_cust", top_frac)
    sums = (
        levels.join(F.broadcast(stats), "product_id")
        .withColumn("_k", frac_k)
        .groupBy("product_id", "product_qty")
        .agg(
            _top_k_units(F.lit(top_k)).alias("top10_qty"),
            _top_k_units(F.col("_k")).alias("top1pct_qty"),
        )
    )
    p10 = R.exact_share("top10_qty", "product_qty")
    p1 = R.exact_share("top1pct_qty", "product_qty")
    diagnosis = F.when((p10 >= 40) | (p1 >= 25), F.lit(CONCENTRATED)).otherwise(F.lit(BROAD_ADOPTION))
    return (
        sums.join(products.select("product_id", "product_name"), "product_id")
        .select(
            "product_id",
            "product_name",
            R.round_half_up(p10, 2).alias("pct_top10"),
            R.round_half_up(p1, 2).alias("pct_top1pct"),
            diagnosis.alias("diagnosis"),
        )
        .orderBy(_desc("pct_top10"), _asc("product_id"))
    )


def category_leader_gap(
    sales: DataFrame, products: DataFrame, categories: DataFrame, dominance: float = 0.5
) -> DataFrame:
    """The leading against the second product of each category by units."""
    per_product = (
        product_units(sales)
        .join(products.select("product_id", "product_name", "category_id"), "product_id")
        .groupBy("category_id", "product_id", "product_name")
        .agg(F.sum("total_qty").alias("qty"))
    )
    cat_totals = per_product.groupBy("category_id").agg(F.sum("qty").alias("cat_total"))
    w = Window.partitionBy("category_id").orderBy(_desc("qty"))
    # rank <= 2 lets Spark cut each partition to its two best levels before the shuffle.
    ranked = per_product.withColumn("_rnk", F.rank().over(w)).where("_rnk <= 2")
    first = ranked.where("_rnk = 1").select(
        "category_id",
        F.col("product_id").alias("leader_id"),
        F.col("product_name").alias("leader"),
        F.col("qty").alias("leader_qty"),
    )
    second = ranked.where("_rnk = 2").select(
        "category_id",
        F.col("product_id").alias("second_id"),
        F.col("product_name").alias("second"),
        F.col("qty").alias("second_qty"),
    )
    lead_share = R.exact_ratio("leader_qty", "cat_total")
    return (
        first.join(second, "category_id")
        .join(cat_totals, "category_id")
        .join(categories.select("category_id", "category_name"), "category_id")
        .select(
            "category_id",
            "category_name",
            "leader_id",
            "leader",
            "leader_qty",
            "second_id",
            "second",
            "second_qty",
            R.round_half_up(R.exact_share("leader_qty", "cat_total"), 2).alias("leader_pct"),
            R.round_half_up(R.exact_ratio("leader_qty", "second_qty"), 2).alias("ratio"),
            F.when(lead_share >= F.lit(dominance), F.lit(CLEAR_LEADER))
            .otherwise(F.lit(COMPETITIVE))
            .alias("diagnosis"),
        )
        .orderBy(_desc("leader_pct"), _asc("category_id"), _asc("second_id"))
    )


# ---------------------------------------------------------------------------
# One-product lookups
# ---------------------------------------------------------------------------

def top_seller_for_product(sales: DataFrame, product_id: int = 103) -> DataFrame:
    """The salesperson with the most units of one product."""
    return (
        sales.where(F.col("product_id") == F.lit(product_id))
        .groupBy("salesperson_id")
        .agg(F.sum("quantity").alias("best_qty"))
        .orderBy(_desc("best_qty"), _asc("salesperson_id"))
        .limit(1)
        .select(
            F.lit(product_id).cast("int").alias("product_id"),
            "salesperson_id",
            "best_qty",
        )
    )


def unique_customers_for_product(
    sales: DataFrame, product_id: int = 103, approx: bool = False
) -> DataFrame:
    """Distinct buyers of one product over the distinct buyers in all sales.

    Exact form: one aggregation keyed by customer marks whether each
    customer bought the product, and a global count follows - a single
    shuffle of distinct customers, partially combined before it. The
    approximate form counts both with HyperLogLog++ in one pass.
    """
    hit = F.col("product_id") == F.lit(product_id)
    buyers = sales.where(F.col("customer_id").isNotNull())
    if approx:
        agg = buyers.agg(
            F.approx_count_distinct(F.when(hit, F.col("customer_id")), 0.01).alias("unique_customers"),
            F.approx_count_distinct("customer_id", 0.01).alias("total_customers"),
            F.max(hit).alias("_any"),
        )
        agg = agg.where(F.col("_any"))
    else:
        per_customer = buyers.groupBy("customer_id").agg(F.max(hit).alias("_bought"))
        agg = per_customer.agg(
            F.count_if("_bought").alias("unique_customers"),
            F.count(F.lit(1)).alias("total_customers"),
        ).where(F.col("unique_customers") > 0)
    return agg.select(
        F.lit(product_id).cast("int").alias("product_id"),
        F.col("unique_customers").cast("bigint"),
        F.col("total_customers").cast("bigint"),
        R.round_half_up(R.exact_share("unique_customers", "total_customers"), 2).alias(
            "pct_of_total"
        ),
    )


def best_sellers(sales: DataFrame) -> DataFrame:
    """For every product in ``sales``, the salesperson with the most units of it."""
    first = Window.partitionBy("product_id").orderBy(_desc("best_qty"), _asc("salesperson_id"))
    return (
        sales.groupBy("product_id", "salesperson_id").agg(F.sum("quantity").alias("best_qty"))
        .withColumn("_rn", F.row_number().over(first)).where("_rn = 1").drop("_rn")
    )


def buyers(sales: DataFrame) -> DataFrame:
    """For every product in ``sales``, how many customers bought it, and in how many sales."""
    return sales.groupBy("product_id").agg(
        F.count_distinct("customer_id").alias("unique_customers"), F.count("*").alias("n_sales")
    )


def lookup_products(by_seller: DataFrame, by_customer: DataFrame, product_ids: list[int]) -> DataFrame:
    """Best seller and buyer reach of several products at once.

    Both inputs hold the same sales, clustered for the one and the other
    question; the list of ids is pushed into their scans. Only the number of all
    customers takes every sale, and of those a single column.
    """
    total = by_customer.agg(F.count_distinct("customer_id")).scalar()
    wanted = F.col("product_id").isin(product_ids)
    return (
        best_sellers(by_seller.where(wanted)).join(buyers(by_customer.where(wanted)), "product_id")
        .withColumn("total_customers", total)
        .withColumn("pct_of_total", R.round_half_up(R.exact_share("unique_customers", "total_customers"), 2))
        .select("product_id", "salesperson_id", "best_qty", "unique_customers", "total_customers", "pct_of_total")
    )
