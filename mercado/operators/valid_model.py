"""The valid part of dirty tables: which rows a constrained model can hold, and why not the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercado.operators import warehouse as W


def _fits(table: str, column: str) -> Column:
    """Whether the value is null or has a counterpart in the model's type."""
    target = W.MODEL_TYPES.get((table, column))
    return F.lit(True) if target is None else F.col(column).isNull() | F.col(column).try_cast(target).isNotNull()


def key_counts(table: str, clean: DataFrame) -> DataFrame:
    """key, n: how many rows of a clean table have each key, equal rows or not."""
    return clean.select(F.col(W.PRIMARY_KEYS[table]).alias("key")).where("key is not null").groupBy("key").agg(F.count("*").alias("n"))


def judged_alone(table: str, clean: DataFrame, published: dict[str, DataFrame], repeated: DataFrame) -> DataFrame:
    """The rows of a clean table with ``copies`` and ``reasons`` as ``judged`` gives them, where no other row matters.

    ``reasons`` is null for a row without a key or with a ``repeated`` key: it
    takes ``judged`` to compare those with each other. The rest are not shuffled
    for it.
    """
    key = F.col(W.PRIMARY_KEYS[table])
    rows = clean.join(repeated.select(F.col("key").alias("_key")), key == F.col("_key"), "left")
    rows = rows.withColumn("copies", F.lit(1).cast("bigint"))
    reasons = F.when(key.isNotNull() & F.col("_key").isNull(), F.col("reasons"))
    return _with_reasons(table, rows, published).withColumn("reasons", reasons).select(*clean.columns, "copies", "reasons")


def judged(table: str, clean: DataFrame, published: dict[str, DataFrame]) -> DataFrame:
    """The different rows of a clean table with ``copies`` and ``reasons``, empty for a valid row.

    A row is invalid if its key is null or belongs to another row too, if a
    required column is null, if a measure exceeds the model's type, or if it
    refers to a row that is not among the ``published`` parents.
    """
    key = W.PRIMARY_KEYS[table]
    rows = clean.groupBy(*clean.columns).agg(F.count(F.lit(1)).alias("copies"))
    # Counted by their copies, so that this side needs the same columns as the join's other side and shares its shuffle.
    shared = rows.groupBy(F.col(key).alias("_key")).agg(F.count_if(F.col("copies") > 0).alias("_n")).where("_key is not null and _n > 1")
    rows = rows.join(shared.select("_key"), F.col(key) == F.col("_key"), "left")
    return _with_reasons(table, rows, published).select(*clean.columns, "copies", "reasons")


def _with_reasons(table: str, rows: DataFrame, published: dict[str, DataFrame]) -> DataFrame:
    """Add the ``reasons`` against each row; ``_key`` holds its key if another row has it too."""
    key = W.PRIMARY_KEYS[table]
    reasons = [
        F.when(F.col(key).isNull(), F.lit(f"null {key}")),
        F.when(F.col("_key").isNotNull(), F.lit(f"repeated {key}")),
        *[F.when(F.col(c).isNull(), F.lit(f"null {c}")) for t, c in W.REQUIRED if t == table],
        *[F.when(~_fits(table, c), F.lit(f"{c} out of range")) for t, c in W.MODEL_TYPES if t == table],
    ]
    for n, ref in enumerate(r for r in W.REFERENCES if r.child == table):
        rows = rows.join(published[ref.parent].select(F.col(ref.key).alias(f"_parent{n}")), F.col(ref.column) == F.col(f"_parent{n}"), "left")
        orphan = F.col(ref.column).isNotNull() & F.col(f"_parent{n}").isNull()
        reasons.append(F.when(orphan, F.lit(f"unknown {ref.column}")))
    return rows.withColumn("reasons", F.array_compact(F.array(*reasons)))
