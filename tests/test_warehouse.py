from decimal import Decimal

import pytest

from mercado.operators import warehouse as W
from mercado.plans import warehouse as P
from mercado.sources.catalog import Catalog, catalog_for, shared_root
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

CASES = [
    ("check_primary_keys", P.check_primary_keys, P.CHECK_PRIMARY_KEYS_SQL),
    ("check_not_null", P.check_not_null, P.CHECK_NOT_NULL_SQL),
    ("check_foreign_keys", P.check_foreign_keys, P.CHECK_FOREIGN_KEYS_SQL),
    ("publish_model", P.publish_model, P.PUBLISH_MODEL_SQL),
    ("publish_valid_model", P.publish_valid_model, P.PUBLISH_VALID_MODEL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql):
    d = data_dir(scale)
    assert_same_rows(job(spark, d), duck(d), sql)


def _fresh_catalog(spark, name):
    import uuid

    return Catalog(spark, f"{shared_root(spark)}/test-{name}-{uuid.uuid4().hex[:8]}")


def _sound_tables(spark):
    """A tiny model that satisfies every constraint (made-up rows)."""
    t = {
        "countries": spark.createDataFrame([(1, "Nowhere", "NW")], "country_id int, country_name string, country_code string"),
        "cities": spark.createDataFrame([(10, "Town", 123, 1)], "city_id int, city_name string, zipcode int, country_id int"),
        "categories": spark.createDataFrame([(5, "Food")], "category_id int, category_name string"),
        "products": spark.createDataFrame(
            [(7, "Bread", None, 5, "Low", None, "Weak", "FALSE", 3)],
            "product_id int, product_name string, price decimal(12,2), category_id int, class string, "
            "modify_date timestamp_ntz, resistant string, is_allergic string, vitality_days int"),
        "employees": spark.createDataFrame(
            [(3, "Ana", None, "Ruiz", None, "F", 10, None)],
            "employee_id int, first_name string, middle_initial string, last_name string, "
            "birth_date timestamp_ntz, gender string, city_id int, hire_date timestamp_ntz"),
        "customers": spark.createDataFrame(
            [(4, "Bo", None, "Lee", None, "")],
            "customer_id int, first_name string, middle_initial string, last_name string, city_id int, address string"),
        "sales": spark.createDataFrame(
            [(1, 3, 4, 7, 2, None, None, None, "T1"), (2, None, 4, 7, 1, None, None, None, None)],
            "sales_id bigint, salesperson_id int, customer_id int, product_id int, quantity int, "
            "discount decimal(38,18), total_price decimal(38,18), sales_date timestamp_ntz, transaction_number string"),
    }
    return t


def test_publish_then_refuse_keeps_previous_model(spark):
    cat = _fresh_catalog(spark, "publish")
    tables = _sound_tables(spark)
    first = {r["table"]: r["n"] for r in P.publish(spark, tables, cat).collect()}
    assert first["sales"] == 2 and first["countries"] == 1
    assert cat.read("model_sales").columns[0] == "SalesID"
    assert dict(cat.read("model_sales").dtypes)["Discount"] == "decimal(6,3)"
    again = {r["table"]: r["n"] for r in P.publish(spark, tables, cat).collect()}
    assert again == first
    # One orphan sale: refused, and the model stays as it was.
    bad = dict(tables)
    bad["sales"] = tables["sales"].unionByName(
        spark.createDataFrame([(9, None, 4, 999, 1, None, None, None, None)], tables["sales"].schema)
    )
    refused = P.publish(spark, bad, cat).collect()
    assert [(r["table"], r["check"], r["column"], r["n"]) for r in refused] == [
        ("sales", "foreign_key", "product_id", 1)
    ]
    assert cat.read("model_sales").count() == 2


def test_null_reference_passes_and_null_key_counts(spark):
    tables = _sound_tables(spark)
    tables["sales"] = tables["sales"].unionByName(
        spark.createDataFrame([(None, None, None, None, 1, None, None, None, None)], tables["sales"].schema)
    ).unionByName(tables["sales"].limit(1))
    pk = {r["table"]: r["n"] for r in W.check_primary_keys(tables).collect()}
    assert pk == {"sales": 2}
    assert W.check_foreign_keys(tables).count() == 0


def test_rejection_cascades_from_parents_to_children(spark):
    cat, t = _fresh_catalog(spark, "valid"), _sound_tables(spark)
    add = lambda name, *rows: t[name].unionByName(spark.createDataFrame(rows, t[name].schema))
    # Made-up faults: an unnamed city with its customer and sale, a key with two meanings, a repeat, a huge discount.
    t["cities"] = add("cities", (11, None, 5, 1), (12, "Twin", 1, 1), (12, "Twin", 2, 1), (10, "Town", 123, 1))
    t["customers"] = add("customers", (5, "Al", None, "Day", 11, None), (6, "Cy", None, "Fox", 10, None))
    big = Decimal(1000)
    t["sales"] = add("sales", (3, None, 5, 7, 1, None, None, None, None), (4, 3, 6, 7, 1, big, None, None, None))
    got = {r["table"]: tuple(r)[1:] for r in P.publish_valid(spark, t, cat).collect()}
    assert got["cities"] == (5, 1, 3, 1) and got["customers"] == (3, 0, 1, 2) and got["sales"] == (4, 0, 2, 2)
    reasons = {r.row.sales_id: r.reasons for r in cat.read("rejected_sales").collect()}
    assert reasons == {3: ["unknown customer_id"], 4: ["discount out of range"]}
    assert cat.read("rejected_countries").count() == 0
    names = {n: {c.raw: c.clean for c in W.SPECS[n].columns} for n in W.PRIMARY_KEYS}
    model = {n: cat.read(f"model_{n}").withColumnsRenamed(names[n]) for n in names}
    assert W.violations(model).count() == 0 and model["sales"].count() == 2


def test_published_tables_of_dirty_data_pass_all_checks(spark):
    d = data_dir("odd")
    P.publish_valid_model(spark, d)
    cat = catalog_for(spark, d)
    model = {n: cat.read(f"model_{n}").withColumnsRenamed({c.raw: c.clean for c in W.SPECS[n].columns}) for n in W.PRIMARY_KEYS}
    assert W.violations(model).count() == 0


def test_finding_repeated_keys_shares_the_shuffle_of_the_rows(spark):
    import uuid

    from mercado.operators.valid_model import judged

    folder = f"{shared_root(spark)}/test-judged-{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([(1, "Tea"), (1, "Bread"), (2, "Milk"), (2, "Milk")], "category_id int, category_name string").write.parquet(folder)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = judged("categories", spark.read.parquet(folder).where("category_id is not null"), {})
        assert "ReusedExchange" in rows._jdf.queryExecution().executedPlan().toString()
        assert {(r.category_name, r.copies, tuple(r.reasons)) for r in rows.collect()} == {
            ("Tea", 1, ("repeated category_id",)), ("Bread", 1, ("repeated category_id",)), ("Milk", 2, ())
        }
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_rows_with_a_key_of_their_own_are_not_shuffled(spark):
    import uuid

    from mercado.operators.valid_model import judged_alone, key_counts

    folder = f"{shared_root(spark)}/test-alone-{uuid.uuid4().hex[:8]}"
    # Made-up rows: two meanings of a key, a repeat, a missing key and a missing name.
    rows = [(1, "Tea"), (1, "Bread"), (2, "Milk"), (2, "Milk"), (None, "Nuts"), (3, None), (4, "Rice")]
    spark.createDataFrame(rows, "category_id int, category_name string").write.parquet(f"{folder}/rows")
    clean = spark.read.parquet(f"{folder}/rows")
    key_counts("categories", clean).where("n > 1").write.parquet(f"{folder}/repeated")
    got = judged_alone("categories", clean, {}, spark.read.parquet(f"{folder}/repeated"))
    assert "Exchange hashpartitioning" not in got._jdf.queryExecution().executedPlan().toString()
    assert {(r.category_id, r.category_name): r.reasons for r in got.collect()} == {
        (1, "Tea"): None, (1, "Bread"): None, (2, "Milk"): None, (None, "Nuts"): None, (3, None): ["null category_name"], (4, "Rice"): []
    }


def test_missing_and_repeated_keys_among_valid_rows(spark):
    cat, t = _fresh_catalog(spark, "keys"), _sound_tables(spark)
    # Made-up faults: a sale without a key stored twice, a sound sale stored twice, a key with two meanings, no employees.
    more = [(None, 4, 7), (None, 4, 7), (5, 4, 7), (5, 4, 7), (6, 4, 7), (6, 4, 99)]
    more = spark.createDataFrame([(n, None, c, p, 1, None, None, None, None) for n, c, p in more], t["sales"].schema)
    t["sales"], t["employees"] = t["sales"].unionByName(more), t["employees"].limit(0)
    got = {r["table"]: tuple(r)[1:] for r in P.publish_valid(spark, t, cat).collect()}
    assert got["employees"] == (0, 0, 0, 0) and got["sales"] == (8, 2, 4, 2)
    rejected = {(r.row.sales_id, r.row.product_id): (r.copies, r.reasons) for r in cat.read("rejected_sales").collect()}
    assert rejected == {
        (None, 7): (2, ["null sales_id"]),
        (1, 7): (1, ["unknown salesperson_id"]),
        (6, 7): (1, ["repeated sales_id"]),
        (6, 99): (1, ["repeated sales_id", "unknown product_id"]),
    }
    assert sorted(r.SalesID for r in cat.read("model_sales").collect()) == [2, 5]
