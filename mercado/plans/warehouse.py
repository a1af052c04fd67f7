"""Warehouse jobs: check the clean tables and publish the model.

``publish_model`` validates all seven clean tables first and writes nothing
when any check fails. ``publish_valid_model`` sets invalid rows aside instead
and publishes all others. Either way the seven model tables are written to new
directories and made current in one catalog commit, so a reader sees either the
previous model or the new one, never a mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercado.functions.sizing import keep_tasks_small
from mercado.operators import warehouse as W
from mercado.operators.staging import SPECS
from mercado.operators.valid_model import judged, judged_alone, key_counts
from mercado.plans.inputs import clean, with_clean
from mercado.sources.catalog import catalog_for


def clean_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: clean(spark, data_dir, name) for name in W.PRIMARY_KEYS}


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated primary keys in the clean tables."""
    return W.check_primary_keys(clean_tables(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in the model's required columns of the clean tables."""
    return W.check_not_null(clean_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphaned references among the clean tables."""
    return W.check_foreign_keys(clean_tables(spark, data_dir))


def publish(spark: SparkSession, tables: dict[str, DataFrame], catalog) -> DataFrame:
    """Publish ``tables`` as the model if nothing violates it; else list the violations."""
    found = W.violations(tables).collect()
    if found:
        return spark.createDataFrame(found, W.VIOLATION_SCHEMA)
    model = {f"model_{t}": W.model_table(t, tables[t]) for t in W.LOAD_ORDER}
    written = catalog.replace_tables(model)
    counts = [
        catalog.read_written(written, name, model[name]).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name.removeprefix("model_")).alias("table"),
            F.lit("published").alias("check"),
            F.lit(None).cast("string").alias("column"),
            "n",
        )
        for name in model
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return spark.createDataFrame(out.collect(), W.VIOLATION_SCHEMA)


def publish_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean tables as the model when no check fails; else the violations.

    The tables that grow are typed once, into folders no reader sees; the checks
    and the model then read the same stored rows.
    """
    catalog, tables = catalog_for(spark, data_dir), clean_tables(spark, data_dir)
    for name in ("sales", "customers"):
        path = catalog.stage(tables[name], f"typed_{name}")
        tables[name] = spark.read.schema(tables[name].schema).parquet(path)
    return publish(spark, tables, catalog)


def _write_judged(table: str, rows: DataFrame, catalog) -> tuple[dict[str, Row], dict[str, T.StructType]]:
    """Store judged rows in one folder per kind: published, rejected, or undecided if they have no reasons yet.

    Returns each stored kind's folder, n and copies, and each kind's columns.
    """
    names = {c.clean: c.raw for c in SPECS[table].columns}
    typed = [F.col(c).try_cast(W.MODEL_TYPES.get((table, c), rows.schema[c].dataType)).alias(n) for c, n in names.items()]
    kind = F.when(F.col("reasons").isNull(), "undecided").when(F.size("reasons") == 0, "published").otherwise("rejected")
    model = rows.withColumn("kind", kind).select(
        *typed, F.when(F.col("kind") != "published", F.struct(*names)).alias("row"), "copies", "reasons", "kind"
    )
    path = catalog.stage(model, f"valid_{table}", partition_by="kind")
    held = catalog.spark.read.schema(model.select("copies", "kind").schema).parquet(path)
    found = held.groupBy("kind").agg(F.count("*").alias("n"), F.sum("copies").alias("copies"))
    found = found.withColumn("folder", F.concat(F.lit(f"{path}/kind="), "kind")).collect()
    aside = model.select("row", "copies", "reasons").schema
    columns = {"published": model.select(*names.values()).schema, "rejected": aside, "undecided": aside}
    return {r.kind: r for r in found}, columns


def publish_valid(spark: SparkSession, tables: dict[str, DataFrame], catalog) -> DataFrame:
    """Publish the valid rows of ``tables`` and store the others with their reasons.

    Parents come before children, so a rejected city takes its customers and
    their sales with it. Rows with a key of their own, normally almost all, are
    judged where they are read; only the others are set apart, shuffled and
    compared. Valid and rejected rows have folders of their own: ``model_<table>`` and
    ``rejected_<table>`` (row, copies, reasons). Returns table, rows, repeats,
    rejected, published.
    """
    # Rows are sorted by kind in the tasks that read them, which must not grow with the files.
    keep_tasks_small(*tables.values())
    counts, keys, commit = [], {}, {}
    for table in W.LOAD_ORDER:
        clean, key = tables[table], W.PRIMARY_KEYS[table]
        # Stored first, so that Spark knows their size when it plans the join with them.
        seen = Observation()
        totals = F.sum("n").alias("rows"), F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("repeated")
        repeated = key_counts(table, clean).observe(seen, *totals).where("n > 1")
        repeated = spark.read.schema(repeated.schema).parquet(catalog.stage(repeated, f"repeated_{table}"))
        # Setting rows apart costs a write, which doesn't pay if most rows are set apart.
        mostly_alone = 2 * (seen.get["repeated"] or 0) <= (seen.get["rows"] or 0)
        rows = judged_alone(table, clean, keys, repeated) if mostly_alone else judged(table, clean, keys)
        first, columns = _write_judged(table, rows, catalog)
        parts = [first]
        if "undecided" in first:
            apart = spark.read.schema(columns["undecided"]).parquet(first.pop("undecided").folder).select("row.*")
            parts.append(_write_judged(table, judged(table, apart, keys), catalog)[0])
        model, rejects = ([part[kind] for part in parts if kind in part] for kind in ("published", "rejected"))
        commit[f"model_{table}"] = [r.folder for r in model], columns["published"]
        commit[f"rejected_{table}"] = [r.folder for r in rejects], columns["rejected"]
        parents = catalog.read(table, {table: (commit[f"model_{table}"][0], columns["published"].json())})
        keys[table] = parents.select(F.col(next(c.raw for c in SPECS[table].columns if c.clean == key)).alias(key))
        rejected, published = sum(r.n for r in rejects), sum(r.n for r in model)
        total = sum(r.copies for r in model + rejects)
        counts.append((table, total, total - rejected - published, rejected, published))
    catalog.commit(replace=commit)
    return spark.createDataFrame(counts, "table string, rows bigint, repeats bigint, rejected bigint, published bigint")


def publish_valid_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every clean row that the model's constraints allow; count and store the rest."""
    return publish_valid(spark, clean_tables(spark, data_dir), catalog_for(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------
_ALL_CLEAN = (
    "clean_sales", "clean_customers", "clean_products", "clean_employees",
    "clean_cities", "clean_countries", "clean_categories",
)

_PK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{k}' AS key, "
    f"CAST(COUNT(*) - COUNT(DISTINCT {k}) AS BIGINT) AS n FROM clean_{t}"
    for t, k in W.PRIMARY_KEYS.items()
)
# COUNT(DISTINCT k) skips nulls, so COUNT(*) - COUNT(DISTINCT k) is the null
# keys plus the repeats of non-null keys.

CHECK_PRIMARY_KEYS_SQL = with_clean(f"SELECT * FROM ({_PK_SQL}) WHERE n > 0", *_ALL_CLEAN)

CHECK_NOT_NULL_SQL = with_clean(
    "SELECT * FROM ("
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS n FROM clean_{t}"
        for t, c in W.REQUIRED
    )
    + ") WHERE n > 0",
    *_ALL_CLEAN,
)

CHECK_FOREIGN_KEYS_SQL = with_clean(
    "SELECT * FROM ("
    + "\nUNION ALL\n".join(
        f"SELECT '{r.child}' AS child, '{r.column}' AS \"column\", '{r.parent}' AS parent, "
        f"CAST(COUNT(*) AS BIGINT) AS n FROM clean_{r.child} c "
        f"WHERE c.{r.column} IS NOT NULL AND c.{r.column} NOT IN "
        f"(SELECT {r.key} FROM clean_{r.parent} WHERE {r.key} IS NOT NULL)"
        for r in W.REFERENCES
    )
    + ") WHERE n > 0",
    *_ALL_CLEAN,
)

PUBLISH_MODEL_SQL = with_clean(
    f"""SELECT "table", 'primary_key' AS "check", key AS "column", n FROM ({_PK_SQL}) WHERE n > 0
UNION ALL
SELECT * FROM (
  SELECT "table", 'not_null' AS "check", "column", n FROM ("""
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS n FROM clean_{t}"
        for t, c in W.REQUIRED
    )
    + """) WHERE n > 0)
UNION ALL
SELECT * FROM (
  SELECT child AS "table", 'foreign_key' AS "check", "column", n FROM ("""
    + "\nUNION ALL\n".join(
        f"SELECT '{r.child}' AS child, '{r.column}' AS \"column\", "
        f"CAST(COUNT(*) AS BIGINT) AS n FROM clean_{r.child} c "
        f"WHERE c.{r.column} IS NOT NULL AND c.{r.column} NOT IN "
        f"(SELECT {r.key} FROM clean_{r.parent} WHERE {r.key} IS NOT NULL)"
        for r in W.REFERENCES
    )
    + ") WHERE n > 0)",
    *_ALL_CLEAN,
)


def _valid_sql() -> str:
    """Each table's different rows, its shared keys and its valid rows, parents first; then the counts."""
    steps, counts = [], []
    for t in W.LOAD_ORDER:
        key = W.PRIMARY_KEYS[t]
        tests = [f"{key} IS NOT NULL", f"{key} NOT IN (SELECT {key} FROM shared_{t})"]
        tests += [f"{c} IS NOT NULL" for of, c in W.REQUIRED if of == t]
        tests += [f"({c} IS NULL OR TRY_CAST({c} AS {kind}) IS NOT NULL)" for (of, c), kind in W.MODEL_TYPES.items() if of == t]
        tests += [f"({r.column} IS NULL OR {r.column} IN (SELECT {r.key} FROM valid_{r.parent}))" for r in W.REFERENCES if r.child == t]
        steps.append(f"different_{t} AS MATERIALIZED (SELECT DISTINCT * FROM clean_{t})")
        steps.append(f"shared_{t} AS (SELECT {key} FROM different_{t} WHERE {key} IS NOT NULL GROUP BY {key} HAVING COUNT(*) > 1)")
        steps.append(f"valid_{t} AS MATERIALIZED (SELECT * FROM different_{t} WHERE {' AND '.join(tests)})")
        n = {k: f"(SELECT COUNT(*) FROM {k}_{t})" for k in ("clean", "different", "valid")}
        counts.append(
            f"SELECT '{t}' AS \"table\", {n['clean']} AS rows, {n['clean']} - {n['different']} AS repeats, "
            f"{n['different']} - {n['valid']} AS rejected, {n['valid']} AS published"
        )
    return with_clean(", " + ",\n".join(steps) + "\n" + "\nUNION ALL\n".join(counts), *_ALL_CLEAN)


PUBLISH_VALID_MODEL_SQL = _valid_sql()
