"""The published model: constraint checks and an all-or-nothing publish.

Parquet enforces no keys, so the model's constraints are jobs that count
violations: null or repeated primary keys, nulls in required columns and
references to missing parents. Each check is one aggregation per table
(or one anti join per reference); the results are a handful of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercado.operators.staging import SPECS


@dataclass(frozen=True)
class Reference:
    child: str
    column: str
    parent: str
    key: str


# Primary key of each model table, by clean column name.
PRIMARY_KEYS = {
    "sales": "sales_id",
    "customers": "customer_id",
    "products": "product_id",
    "employees": "employee_id",
    "cities": "city_id",
    "countries": "country_id",
    "categories": "category_id",
}

# Columns the model declares NOT NULL (besides the primary keys).
REQUIRED = (
    ("countries", "country_name"),
    ("cities", "city_name"),
    ("cities", "country_id"),
    ("categories", "category_name"),
    ("products", "product_name"),
    ("employees", "first_name"),
    ("employees", "last_name"),
    ("customers", "first_name"),
    ("customers", "last_name"),
)

REFERENCES = (
    Reference("cities", "country_id", "countries", "country_id"),
    Reference("products", "category_id", "categories", "category_id"),
    Reference("employees", "city_id", "cities", "city_id"),
    Reference("customers", "city_id", "cities", "city_id"),
    Reference("sales", "salesperson_id", "employees", "employee_id"),
    Reference("sales", "customer_id", "customers", "customer_id"),
    Reference("sales", "product_id", "products", "product_id"),
)

# Parents before children, the order a constrained load needs.
LOAD_ORDER = ("countries", "cities", "categories", "products", "employees", "customers", "sales")

# Narrower model types for the sales measures.
MODEL_TYPES = {("sales", "discount"): "decimal(6,3)", ("sales", "total_price"): "decimal(14,2)"}

VIOLATION_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType(), False),
        T.StructField("check", T.StringType(), False),
        T.StructField("column", T.StringType(), True),
        T.StructField("n", T.LongType(), False),
    ]
)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """table, key, n: rows a key constraint would reject (null or repeated keys)."""
    parts = []
    for table, key in PRIMARY_KEYS.items():
        k = F.col(key)
        parts.append(
            tables[table]
            .agg(
                (F.count_if(k.isNull()) + F.count(k) - F.count_distinct(k)).cast("bigint").alias("n")
            )
            .select(F.lit(table).alias("table"), F.lit(key).alias("key"), "n")
        )
    return _union(parts).where("n > 0")


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """table, column, n: nulls in the required columns; an empty string passes."""
    parts = []
    by_table: dict[str, list[str]] = {}
    for table, col in REQUIRED:
        by_table.setdefault(table, []).append(col)
    for table, cols in by_table.items():
        counts = tables[table].agg(
            *[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols]
        )
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(
            counts.selectExpr(f"stack({len(cols)}, {stack}) as (column, n)").select(
                F.lit(table).alias("table"), "column", "n"
            )
        )
    return _union(parts).where("n > 0")


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """child, column, parent, n: non-null references that no parent key matches.

    Child values are first reduced to (value, rows) so the anti join sees
    each distinct reference once, however many rows share it.
    """
    parts = []
    for ref in REFERENCES:
        keys = tables[ref.parent].select(F.col(ref.key).alias("_k")).where("_k IS NOT NULL").distinct()
        orphans = (
            tables[ref.child]
            .select(F.col(ref.column).alias("_k"))
            .where("_k IS NOT NULL")
            .groupBy("_k")
            .agg(F.count(F.lit(1)).alias("_rows"))
            .join(keys, "_k", "left_anti")
        )
        parts.append(
            orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n")).select(
                F.lit(ref.child).alias("child"),
                F.lit(ref.column).alias("column"),
                F.lit(ref.parent).alias("parent"),
                "n",
            )
        )
    return _union(parts).where("n > 0")


def violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation of the three checks: table, check, column, n."""
    return _union(
        [
            check_primary_keys(tables).select(
                "table", F.lit("primary_key").alias("check"), F.col("key").alias("column"), "n"
            ),
            check_not_null(tables).select(
                "table", F.lit("not_null").alias("check"), "column", "n"
            ),
            check_foreign_keys(tables).select(
                F.col("child").alias("table"), F.lit("foreign_key").alias("check"), "column", "n"
            ),
        ]
    )


def model_table(table: str, clean: DataFrame) -> DataFrame:
    """A clean table under the model's column names and types."""
    spec = SPECS[table]
    cols = []
    for c in spec.columns:
        col = F.col(c.clean)
        target = MODEL_TYPES.get((table, c.clean))
        if target:
            fitting = col.try_cast(target)
            misfit = F.concat(F.lit(f"{table}.{c.clean} does not fit {target}: "), col.cast("string"))
            col = F.when(col.isNotNull() & fitting.isNull(), F.raise_error(misfit).cast(target)).otherwise(fitting)
        cols.append(col.alias(c.raw))
    return clean.select(*cols)
