from itertools import combinations

from mercado.operators import baskets as B


def test_pairs_match_a_count_by_hand(spark, monkeypatch):
    monkeypatch.setattr(B, "CELLS", 12)  # many small matrices
    sales = {(c, p) for c in range(40) for p in range(9) if (c * 7 + p * p) % 4 == 0} | {(99, 50), (99, 3)}
    rows = [*sales, *sales, (None, 1), (7, None)]
    df = spark.createDataFrame(rows, "customer_id int, product_id int")
    buyers = {p: {c for c, q in sales if q == p} for _, p in sales}
    want = {
        (a, b): (len(buyers[a]), len(buyers[b]), len(both), len(both) * 30 / (len(buyers[a]) * len(buyers[b])))
        for a, b in combinations(sorted(buyers), 2) if (both := buyers[a] & buyers[b])
    }
    assert {(r[0], r[1]): tuple(r[2:]) for r in B.bought_together(B.common_buyers(df), 30).collect()} == want
    assert B.bought_together(B.common_buyers(df.limit(0)), 0).count() == 0
