import uuid

import pytest

from mercado.sources.catalog import Catalog, dataset_tag, shared_root


def _catalog(spark):
    return Catalog(spark, f"{shared_root(spark)}/test-catalog-{uuid.uuid4().hex[:8]}")


def test_replace_append_and_marks(spark):
    cat = _catalog(spark)
    assert cat.snapshot() == {}
    a = spark.createDataFrame([(1, "x")], "id int, v string")
    b = spark.createDataFrame([(2, "y")], "id int, v string")
    cat.replace_tables({"t": a, "u": b})
    cat.replace_tables({}, append={"t": b}, marks={"job.batch": "7"})
    assert sorted(r.id for r in cat.read("t").collect()) == [1, 2]
    assert cat.mark("job.batch") == "7"
    cat.replace_tables({"t": b})
    assert [r.id for r in cat.read("t").collect()] == [2]
    assert [r.id for r in cat.read("u").collect()] == [2]


def test_failed_write_leaves_previous_version(spark):
    cat = _catalog(spark)
    cat.replace_tables({"t": spark.createDataFrame([(1,)], "id int")})
    bad = spark.range(3).selectExpr("raise_error('boom') AS id")
    with pytest.raises(Exception):
        cat.replace_tables({"t": bad, "other": spark.createDataFrame([(5,)], "id int")})
    assert [r.id for r in cat.read("t").collect()] == [1]
    assert "other" not in cat.snapshot()


def test_empty_table_and_stream_checkpoint(spark):
    cat = _catalog(spark)
    empty = spark.createDataFrame([], "id int, v string")
    got = cat.replace_table("e", empty)
    assert got.count() == 0 and got.columns == ["id", "v"]
    first = cat.stream_checkpoint("s")
    assert cat.stream_checkpoint("s") == first
    assert _catalog(spark).stream_checkpoint("s") != first


def test_dataset_tag_is_stable_and_distinct():
    assert dataset_tag("/data/a/sf1") == dataset_tag("/data/a/sf1/")
    assert dataset_tag("/data/a/sf1") != dataset_tag("/data/b/sf1")
