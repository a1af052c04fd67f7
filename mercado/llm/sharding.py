"""Spreading documents over shards through a fixed set of virtual slots.

A document's slot is the hash of its id and never changes. Only the map from
slots to shards does: it is a small versioned table, edited when shards have
grown unequal or their number changes, so that few slots (and nothing else)
move. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercado.llm.tables import stored
from mercado.sources.catalog import Catalog

SLOTS = 8192
RECORD_BYTES = 16
SLACK = 0.002
MAP = "slot_map"


def sized(docs: DataFrame) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot); a null text has no bytes."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).alias("virtual_slot"),
    )


def slot_totals(records: DataFrame) -> DataFrame:
    """(virtual_slot, bytes, rows): at most ``SLOTS`` rows."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def first_map(spark: SparkSession, shards: int) -> DataFrame:
    """Version 0 of the map (version, virtual_slot, shard): slots dealt out in turn."""
    slot = F.col("id").alias("virtual_slot")
    return spark.range(SLOTS).select(F.lit(0).alias("version"), slot, F.pmod("id", F.lit(shards)).cast("int").alias("shard"))


def rebalanced(current: DataFrame, totals: DataFrame, shards: int, slack: float = SLACK) -> DataFrame:
    """The next version of the map, with shards of nearly equal bytes.

    Slots are placed from the largest down. A slot stays on its shard while
    that has room for it, and otherwise goes to the emptiest one; shards may
    have been added or taken away.
    """
    slots = current.join(totals, "virtual_slot", "left").select(
        "version", "virtual_slot", "shard", F.coalesce("bytes", F.lit(0)).alias("bytes")
    )
    order = F.struct((-F.col("bytes")).alias("less"), "virtual_slot", "shard")
    whole = slots.agg(F.max("version").alias("version"), F.sum("bytes").alias("bytes"), F.sort_array(F.collect_list(order)).alias("slots"))
    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
        F.array().cast("array<struct<virtual_slot:bigint,shard:int>>").alias("map"),
    )
    room = F.col("bytes") * (1 + slack) / shards

    def place(done, slot):
        stays = (slot["shard"] < shards) & (F.get(done["loads"], slot["shard"]) - slot["less"] <= room)
        emptiest = (F.array_position(done["loads"], F.array_min(done["loads"])) - 1).cast("int")
        shard = F.when(stays, slot["shard"]).otherwise(emptiest)
        loads = F.transform(done["loads"], lambda load, i: F.when(i == shard, load - slot["less"]).otherwise(load))
        entry = F.struct(slot["virtual_slot"].alias("virtual_slot"), shard.alias("shard"))
        return F.struct(loads.alias("loads"), F.concat(done["map"], F.array(entry)).alias("map"))

    placed = whole.select(F.col("version") + 1, F.explode(F.aggregate("slots", start, place)["map"]).alias("m"))
    return placed.toDF("version", "m").select("version", "m.virtual_slot", "m.shard")


def assigned(records: DataFrame, totals: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``records`` with their ``shard`` and their position ``slot`` in it, counted from 0 without gaps."""
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("rows")
    starts = slot_map.join(totals, "virtual_slot").select("virtual_slot", "shard", before.alias("start"), "version")
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (
        records.withColumn("rank", rank).join(F.broadcast(starts), "virtual_slot")
        .withColumn("slot", (F.col("start") + F.col("rank") - 1).cast("long")).drop("rank", "start")
    )


def current_map(catalog: Catalog, totals: DataFrame, shards: int) -> DataFrame:
    """The map stored in ``catalog``, edited first (as a new version) if its shards are no longer even."""
    known = catalog.exists(MAP)
    last = catalog.read(MAP) if known else first_map(catalog.spark, shards)
    edited = stored(rebalanced(last, totals, shards), "slot-map")
    moved = edited.join(last.select("virtual_slot", F.col("shard").alias("was")), "virtual_slot").where("shard != was")
    return last if known and moved.isEmpty() else catalog.replace_table(MAP, edited)


def sharded(docs: DataFrame, shards: int, catalog: Catalog) -> DataFrame:
    """Every document with its shard, for shards of nearly equal bytes.

    The map of the last run is taken from ``catalog`` and edited, so documents
    stay where they were unless their slot has to move. Documents are spread by
    their ids, whatever their texts: copies of one text may lie on different
    shards. Documents without an id, and rows that repeat one, share a slot.
    """
    records = stored(sized(docs), "sizes")
    totals = slot_totals(records)
    return assigned(records, totals, current_map(catalog, totals, shards))
