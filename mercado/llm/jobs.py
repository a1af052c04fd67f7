"""The corpus jobs, each over a whole ``documents`` table: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.llm import (
    collocations, fingerprints, licenses, line_dedup, lm_scoring, mixing, near_dedup, quality_model, quality_rules,
    segmentation, sharding, substring_dedup,
)
from mercado.llm.tables import documents
from mercado.sources.catalog import catalog_for
from mercado.sources.tables import read_table


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's word and repetition counts, its perplexity, and whether it is kept."""
    return quality_rules.quality_report(documents(spark, data_dir))


def drop_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because many others hold them, and the hash of what stays."""
    left = line_dedup.without_shared_lines(documents(spark, data_dir), ["doc_id"])
    return left.select("row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the class of its copies and near copies (the smallest id among them)."""
    return near_dedup.duplicate_classes(documents(spark, data_dir))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document so that sources meet their targets."""
    return mixing.mixture(documents(spark, data_dir))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Each document's shard and its position there, for shards of nearly equal bytes."""
    catalog = catalog_for(spark, data_dir, f"{shards}-shards")
    return sharding.sharded(documents(spark, data_dir), shards, catalog).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "version",
    )


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's piece ids and its next best segmentations."""
    return segmentation.encoded(documents(spark, data_dir))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, and how alike an edited copy's and the next document's are."""
    return fingerprints.fingerprinted(documents(spark, data_dir))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of good quality, learned from the labelled ones."""
    return quality_model.scored(documents(spark, data_dir), read_table(spark, data_dir, "labels"))


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document earlier ones already have, and the hash of what stays."""
    left = substring_dedup.without_repeats(documents(spark, data_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log probability under a language model of six sevenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = lm_scoring.scored(documents(spark, data_dir), held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's licence labels, and where it names a licence."""
    return licenses.labelled(documents(spark, data_dir))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases that hold together best."""
    return collocations.collocations(documents(spark, data_dir))
