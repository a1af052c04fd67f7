"""Table layout: cluster a table by key columns so filters on the first key skip data.

Range partitioning by the composite key spreads even a very large value of
the first key (one product with a tenth of all sales) over several files,
because the second key splits it; sorting within each file tightens the
Parquet min/max statistics, so an equality filter on the first key reads
only the row groups that can hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from mercado.functions.sizing import partitions_for


def clustered(
    df: DataFrame, keys: list[str | Column], partitions: int | None = None, split_by: str | None = None
) -> DataFrame:
    """Range-partition and sort by ``keys``; ``split_by`` (a unique column) is added as the
    last range key so that even one very frequent key combination can span several files."""
    n = partitions or partitions_for(df)
    order = list(keys) + ([split_by] if split_by else [])
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order)
