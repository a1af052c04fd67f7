"""Exact quantiles of a column, computed without one big task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercado.sources.catalog import shared_root


def exact_quantiles(df: DataFrame, value: Column, shares: dict[str, float]) -> DataFrame:
    """One row with a column per entry of ``shares``: the interpolated quantile of the values.

    Equal values are counted first and the counts dealt out by range, so each
    task ranks its own slice and only one row per slice is gathered. The slices
    are checkpointed, so both passes see the same ones. Nulls and NaN do not
    count; without any values the quantiles are null.
    """
    shared_root(df.sparkSession)  # checkpoint() writes under spark.checkpoint.dir
    counts = df.select(value.cast("double").alias("value")).where("value is not null and not isnan(value)")
    counts = (
        counts.groupBy("value").agg(F.count("*").alias("n"))
        .repartitionByRange("value").withColumn("slice", F.spark_partition_id()).checkpoint()
    )
    slices = counts.groupBy("slice").agg(F.sum("n").alias("held")).select(
        "slice",
        (F.sum("held").over(Window.orderBy("slice")) - F.col("held")).alias("before"),
        F.sum("held").over(Window.partitionBy()).alias("total"),
    )
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("slice").orderBy("value"))
    ranked = counts.join(F.broadcast(slices), "slice").select("value", "total", upto.alias("upto"))
    place = {name: F.lit(share) * (F.col("total") - 1) for name, share in shares.items()}
    found = ranked.agg(
        F.max("total").alias("total"),
        *[F.min(F.when(F.col("upto") > F.floor(at), F.col("value"))).alias(f"{name}_low") for name, at in place.items()],
        *[F.min(F.when(F.col("upto") > F.ceil(at), F.col("value"))).alias(f"{name}_high") for name, at in place.items()],
    )
    return found.select(*[_between(F.col(f"{name}_low"), F.col(f"{name}_high"), at).alias(name) for name, at in place.items()])


def _between(low: Column, high: Column, at: Column) -> Column:
    return F.when(low == high, low).otherwise((F.ceil(at) - at) * low + (at - F.floor(at)) * high)
