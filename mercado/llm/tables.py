"""Where the corpus jobs read documents and keep intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mercado.sources.catalog import new_version, shared_root
from mercado.sources.tables import read_table

BATCH_BYTES = 8 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    Later passes then start from files every executor can reach, whatever
    happens to the executors that made them.
    """
    path = f"{shared_root(df.sparkSession)}/mercado/llm/{name}-{new_version()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def beside_row(table: DataFrame, columns: str) -> StructType:
    """A schema of the table's ``row``, whatever its fields are called, and then ``columns``."""
    return StructType([table.schema["row"], *StructType.fromDDL(columns)])


def map_texts(table: DataFrame, function: Callable[[Iterator], Iterator], schema: str | StructType) -> DataFrame:
    """``table.mapInArrow`` in batches of bounded size, however long the texts are.

    Spark's own bound is 64 MB, which a task holds several times over, in
    Spark and in Python. The bound stays set in the session,
    as Spark reads it when the result is computed.
    """
    table.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return table.mapInArrow(function, schema)


def with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` (row, text) unpacked to the columns of ``docs`` with the new text and its length."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return changed.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
