import uuid

import pytest

from mercado.operators.staging import SALES
from mercado.plans import layout as P
from mercado.plans.inputs import clean
from mercado.plans.monitor import append_sales
from mercado.sources.catalog import catalog_for, shared_root
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lookups_match_reference_sql(spark, scale):
    d = data_dir(scale)
    assert_same_rows(P.lookup_products_clustered(spark, d), duck(d), P.LOOKUP_PRODUCTS_CLUSTERED_SQL)
    assert_same_rows(P.update_clustered_copies(spark, d), duck(d), P.UPDATE_CLUSTERED_COPIES_SQL)


def test_products_listed_twice_or_without_sales(spark):
    got = P.lookup_products_clustered(spark, data_dir("odd"), [103, 103, -5])
    assert [r.product_id for r in got.collect()] == [103]
    assert P.lookup_products_clustered(spark, data_dir("odd"), [-5]).count() == 0


def test_product_filter_reaches_the_scan(spark, capsys):
    P.lookup_products_clustered(spark, data_dir("odd"), [103, 47]).explain("formatted")
    assert capsys.readouterr().out.count("In(product_id, [103,47])") >= 2


def test_copies_keep_their_files_and_hold_all_sales(spark):
    d = data_dir("odd")
    catalog = catalog_for(spark, d)
    P.clustered_copies(spark, d, catalog)
    before = catalog.snapshot()
    P.update_clustered_copies(spark, d)
    after = catalog.snapshot()
    want = sorted(map(str, append_sales(spark, d).collect()))
    for name in P.COPIES:
        assert after[name] == before[name]
        assert after[f"current_{name}"][0][:-1] == before[name][0]
        assert sorted(map(str, catalog.read(f"current_{name}").collect())) == want
        assert catalog.read(name).count() == clean(spark, d, "sales").count()


def _sales_folder(spark, rows):
    """A data folder whose raw sales are ``rows`` of (sale, seller, customer, product, quantity)."""
    folder = f"{shared_root(spark)}/test-layout-{uuid.uuid4().hex[:8]}"
    schema = ", ".join(f"{c} string" for c in SALES.raw_columns)
    spark.createDataFrame([(*r, None, None, None, None) for r in rows], schema).write.parquet(f"{folder}/raw_sales.parquet")
    return folder


def test_both_copies_come_from_one_write_in_their_own_order(spark):
    # Made-up sales: a repeated row, a missing seller, and products out of order.
    rows = [("5", "2", "1", "9", "1"), ("4", None, "3", "7", "2"), ("3", "1", "4", "7", "1"), ("3", "1", "4", "7", "1"), ("1", "3", "2", "7", None)]
    d = _sales_folder(spark, rows)
    P.cluster_sales_layout(spark, d, partitions=1)
    catalog = catalog_for(spark, d)
    stored = catalog.snapshot()
    assert len({path.rsplit("/", 1)[0] for name in P.COPIES for path in stored[name][0]}) == 1
    want = sorted(map(str, clean(spark, d, "sales").collect()))
    for name, (_, second) in P.COPIES.items():
        assert sorted(map(str, catalog.read(name).collect())) == want
        stored_rows = catalog.read(name).select("*", "_metadata.file_path").collect()
        for file in {r.file_path for r in stored_rows}:
            keys = [(r.product_id, r[second] is not None, r[second] or 0, r.sales_id) for r in stored_rows if r.file_path == file]
            assert keys == sorted(keys)


def test_copies_of_no_sales_are_empty(spark):
    d = _sales_folder(spark, [("1", "1", None, "7", "1")])
    assert P.cluster_sales_layout(spark, d).count() == 0
    assert P.lookup_products_clustered(spark, d, [7]).count() == 0


def test_the_answer_for_new_sales_reads_each_copy_once(spark):
    # Made-up sales; the insert with id 2 was delivered twice, and product 8 is new.
    d = _sales_folder(spark, [("1", "1", "1", "7", "5"), ("2", None, "1", "7", "6"), ("2", None, "1", "7", "6"), ("3", "1", "4", "9", "1")])
    new = [(1, 1, 1, 7, 8), (2, 3, 2, 8, None), (2, 3, 2, 8, None)]
    spark.createDataFrame(new, "insert_id bigint, salesperson_id int, customer_id int, product_id int, quantity int").selectExpr(
        "*", "0.0 AS discount", "1.0 AS total_price", "timestamp_ntz'2024-01-01' AS arrived_at", "'T' AS transaction_number"
    ).write.parquet(f"{d}/sale_inserts.parquet")
    answer = P.update_clustered_copies(spark, d)
    # An updated copy is a table of two folders: the stored rows and the new ones.
    assert answer._jdf.queryExecution().executedPlan().toString().count("(2 paths)") == len(P.COPIES)
    assert sorted(map(tuple, answer.collect())) == [(7, 1, 4, 1, 13, 1), (8, 1, 1, 3, None, 1)]
