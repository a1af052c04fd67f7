"""From raw documents to encoded training texts: filter, deduplicate, mix, encode.

Each stage takes ``(spark, docs, data_dir)`` and works on all rows that the one
before it kept; between stages the documents are written to the shared folder
of ``spark.checkpoint.dir`` and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercado.llm import line_dedup, mixing, near_dedup, quality_rules, segmentation
from mercado.llm.tables import documents, stored


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break the quality rules."""
    return quality_rules.passing(docs)


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that many documents share."""
    return line_dedup.deduplicated(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return near_dedup.one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until sources meet their targets."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts as pieces."""
    return segmentation.encoded(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near dedup", near_duplicates),
    ("source mixing", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``; the last one's result."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
