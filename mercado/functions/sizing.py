"""Partition counts sized from Catalyst's estimate of a plan's output."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

DEFAULT_TARGET_BYTES = 256 * 1024 * 1024
# Catalyst reports an unknown size as (close to) the largest long.
_UNKNOWN = 1 << 62


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df`` (from file sizes and projections), if it has one."""
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None
    return None if size >= _UNKNOWN else size


def partitions_for(df: DataFrame, target_bytes: int = DEFAULT_TARGET_BYTES,
                   at_least: int | None = None) -> int:
    """Enough partitions for about ``target_bytes`` each, and no fewer than the cores.

    Falls back to ``spark.sql.shuffle.partitions`` when there is no estimate.
    """
    spark = df.sparkSession
    floor = at_least or spark.sparkContext.defaultParallelism
    size = estimated_bytes(df)
    if size is None:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return int(max(floor, -(-size // target_bytes)))


TASK_BYTES = 16 << 20
MOST_PARTITIONS = 8192


def _bytes(setting: str) -> int:
    """A size setting such as 64m in bytes; 0 if it names none."""
    found = re.fullmatch(r"([0-9]+)([kmgtp]?)b?", setting.strip().lower())
    return int(found[1]) << 10 * " kmgtp".index(found[2] or " ") if found else 0


def keep_tasks_small(*tables: DataFrame) -> None:
    """Have Spark read and shuffle about ``TASK_BYTES`` a task, however large ``tables`` are.

    A task that groups nearly unique rows holds them all in memory, so it must
    not grow with the input. Spark merges shuffle partitions that turn out too
    small. The settings stay in the session, as Spark reads them when the
    result is computed; none is ever loosened.
    """
    conf = tables[0].sparkSession.conf
    for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        if not 0 < _bytes(conf.get(name)) <= TASK_BYTES:
            conf.set(name, f"{TASK_BYTES}b")
    # Rows unpack to several times their size in files. Estimates of joins can be far too high.
    needed = min(sum(estimated_bytes(t) or 0 for t in tables) * 4 // TASK_BYTES, MOST_PARTITIONS)
    first = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if needed > int(conf.get(first, None) or conf.get("spark.sql.shuffle.partitions")):
        conf.set(first, str(needed))
