import json

import pytest
from pyspark.sql import functions as F

from mercado.functions.rules import is_blank
from mercado.operators import staging as S
from mercado.plans.staging import trace_staged_values
from mercado.sources.catalog import catalog_for
from mercado.sources.tables import read_table
from tests.conftest import data_dir


def test_fates_of_single_values(spark):
    raw = spark.createDataFrame(
        [("1", " Ada ", "x1"), ("2", None, "44"), ("z", "Lost", " "), ("3", "", None)], "CityID string, CityName string, Zipcode string"
    ).withColumn("CountryID", F.lit("7"))
    parent = spark.createDataFrame([("7",)], "CountryID string")
    fates = S.value_fates(raw, parent, S.CITIES)
    counts = {r.column: tuple(r)[1:] for r in S.fate_counts(fates, S.CITIES).collect()}
    assert counts == {"CityID": (4, 3, 0, 1, 1), "CityName": (2, 1, 0, 1, 1), "Zipcode": (2, 1, 1, 0, 1), "CountryID": (4, 3, 0, 1, 1)}
    lost = {(r.column, r.value, r.fate): json.loads(r.row) for r in S.unreported_values(fates).collect()}
    assert set(lost) == {("CityID", "z", "dropped"), ("CityName", "Lost", "dropped"), ("CountryID", "7", "dropped"), ("Zipcode", "x1", "emptied")}
    assert lost["CityID", "z", "dropped"] == {"CityID": "z", "CityName": "Lost", "Zipcode": " ", "CountryID": "7"}
    orphans = S.fate_counts(S.value_fates(raw, parent.limit(0), S.CITIES), S.CITIES)
    assert orphans.agg(F.sum("unreported")).first()[0] == 0
    empty = S.fate_counts(S.value_fates(raw.limit(0), parent, S.CITIES), S.CITIES).collect()
    assert len(empty) == 4 and all(tuple(r)[1:] == (0, 0, 0, 0, 0) for r in empty)


def test_rules_run_once_per_row(spark):
    raw = spark.range(3).select(*[F.col("id").cast("string").alias(c) for c in S.CITIES.raw_columns])
    counts = S.fate_counts(S.value_fates(raw, raw.select("CountryID"), S.CITIES), S.CITIES)
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    # Each number column is typed in one place, and below the step that unfolds the rows.
    assert plan.count("try_cast") == 3 and plan.index("Generate") < plan.index("try_cast")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_counts_agree_with_the_staged_tables(spark, scale):
    d = data_dir(scale)
    found = {(r.table, r.column): r for r in trace_staged_values(spark, d).collect()}
    assert sum(r.unreported for r in found.values()) == catalog_for(spark, d).read("unreported_values").count() > 0
    for name, spec in S.SPECS.items():
        raw = read_table(spark, d, f"raw_{name}")
        clean = S.clean_table(raw, spec)
        values = raw.agg(*[F.count_if(~is_blank(c)).alias(c) for c in spec.raw_columns]).first()
        kept = clean.agg(*[F.count_if(~is_blank(F.col(c.clean).cast("string"))).alias(c.raw) for c in spec.columns]).first()
        for c in spec.raw_columns:
            r = found.pop((name, c))
            assert (r.n_values, r.kept) == (values[c], kept[c]) and r.n_values == r.kept + r.emptied + r.dropped
            assert spec.reference or r.unreported == r.emptied + r.dropped
    assert not found
