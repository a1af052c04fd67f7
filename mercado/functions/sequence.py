"""Consecutive positions 1..n in a given order, computed without one big task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercado.functions.sizing import partitions_for
from mercado.sources.catalog import shared_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def with_positions(df: DataFrame, order_cols: list[str], name: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, 3, ... following ``order_cols`` (which should be unique).

    Rows are range-partitioned and sorted within partitions, so each task
    numbers its own slice; a per-partition count (one row per partition)
    gives every slice its offset. The ranged data is checkpointed to the
    shared checkpoint folder first, so both passes see the same partitions
    even if a task is retried.
    """
    spark = df.sparkSession
    shared_root(spark)  # checkpoint() writes under spark.checkpoint.dir
    n = partitions or partitions_for(df)
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    ranged = ranged.withColumns(
        {
            "_part": F.shiftright("_mid", _LOCAL_BITS),
            "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: a global window over it is tiny.
    offsets = counts.withColumn(
        "_offset", F.sum("_cnt").over(Window.orderBy("_part")) - F.col("_cnt")
    ).select("_part", "_offset")
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_mid", "_part", "_local", "_offset")
    )
