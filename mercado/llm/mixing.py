"""Mixing sources to target shares by entropy balancing.

Among all ways to weigh documents so that every source reaches its word
target, entropy balancing takes the one closest to using each document once.
The weights are exponentials tilted by document size, with one multiplier per
source; Newton's method finds the multipliers of all sources together, each
step one aggregation over a histogram of document sizes. Rates are then
rounded to whole copies so that every source still meets its target.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercado.llm.tables import stored

MOST_COPIES = 3
TOLERANCE = 1e-4
STEPS_PER_JOB = 4
BUCKETS = 64


def targets(hist: DataFrame) -> DataFrame:
    """(source, source_size, target): all words, shared by weights 1, 2, 3, 1, ... in source order.

    No target exceeds ``MOST_COPIES`` times its source; what it cannot take is
    shared among the others. The common level per weight is the largest of the
    levels found by filling sources up in the order in which they become full.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    full = F.col("source_size") * MOST_COPIES
    sources = (
        hist.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
        .withColumn("weight", F.pmod(F.row_number().over(order) - 1, F.lit(3)) + 1)
        .withColumn("full_at", full / F.col("weight"))
    )
    filling = Window.orderBy("full_at", "source")
    everything = Window.partitionBy()
    before = F.sum(full).over(filling.rowsBetween(Window.unboundedPreceding, -1))
    rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - F.coalesce(before, F.lit(0))) / rest
    return sources.withColumn("level", level).select(
        "source", "source_size", F.least(full.cast("double"), F.max("level").over(everything) * F.col("weight")).alias("target")
    )


def rate(size: str, tilt: str, unit: str):
    """A document's exponentially tilted rate, at most ``MOST_COPIES``."""
    return F.least(F.lit(float(MOST_COPIES)), F.exp(F.least(F.col(tilt) * F.col(size) / F.col(unit), F.lit(50.0))))


def balance(hist: DataFrame, goals: DataFrame) -> DataFrame:
    """``goals`` with each source's multiplier ``tilt`` (per ``unit`` words) of the dual solution."""
    unit = hist.groupBy(F.col("source").alias("of")).agg(
        (F.sum(F.col("size") ** 2 * F.col("n")) / F.greatest(F.sum(F.col("size") * F.col("n")), F.lit(1))).alias("unit")
    )
    start = goals.join(unit, F.expr("source <=> of")).drop("of").withColumn("unit", F.greatest("unit", F.lit(1.0)))
    state = start.withColumns({"tilt": F.lit(0.0), "low": F.lit(-1e6), "high": F.lit(1e6), "gap": F.lit(1.0)})
    state = stored(state, "tilts")
    while True:
        for _ in range(STEPS_PER_JOB):
            state = newton_step(hist, state)
        state = stored(state, "tilts")
        if state.where((F.col("target") > 0) & (F.col("gap") > TOLERANCE) & (F.col("high") - F.col("low") > 1e-12)).isEmpty():
            return state


def newton_step(hist: DataFrame, state: DataFrame) -> DataFrame:
    """One step for every source at once, on the logarithm of the words taken; a bracket guards it."""
    r, words = rate("size", "tilt", "unit"), F.col("size") * F.col("n")
    slope = F.when(r < MOST_COPIES, words * r * F.col("size") / F.col("unit")).otherwise(0.0)
    sums = (
        hist.withColumnRenamed("source", "of").join(state.select("source", "tilt", "unit"), F.expr("source <=> of"))
        .groupBy("of").agg(F.sum(words * r).alias("taken"), F.sum(slope).alias("slope"))
    )
    over = F.col("taken") > F.col("target")
    low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
    newton = F.col("tilt") - F.try_divide(F.ln(F.col("taken") / F.col("target")) * F.col("taken"), F.col("slope"))
    middle = F.when(high > 1e5, F.greatest(F.col("tilt") * 2, F.lit(1.0))).when(low < -1e5, F.least(F.col("tilt") * 2, F.lit(-1.0))).otherwise((low + high) / 2)
    gap = F.abs(F.try_divide(F.col("taken"), F.col("target")) - 1)
    done = F.coalesce(gap <= TOLERANCE, F.lit(True))
    return state.join(sums, F.expr("source <=> of")).select(
        "source", "source_size", "target", "unit",
        F.when(done, F.col("tilt")).when((newton > low) & (newton < high), newton).otherwise(middle).alias("tilt"),
        low.alias("low"), high.alias("high"), F.coalesce(gap, F.lit(0.0)).alias("gap"),
    )


def whole_copies(table: pa.Table) -> pa.Table:
    """For one source, how many copies the documents of each size get together.

    Sizes are settled from the largest down, each making up for the words that
    rounding left before it, so the source ends within a few words of its target.
    """
    size, n, wanted = (table[c].to_numpy() for c in ("size", "n", "rate"))
    by = np.argsort(-size, kind="stable")
    copies = np.zeros(len(size), np.int64)
    owed = float(table["target"][0].as_py()) - float((size * n * wanted).sum())
    for i in by:
        least, most = n[i] * int(wanted[i]), n[i] * min(MOST_COPIES, int(wanted[i]) + 1)
        exact = n[i] * wanted[i] + (owed / size[i] if size[i] else 0.0)
        copies[i] = min(max(round(exact), least), most)
        owed += float(size[i]) * (n[i] * wanted[i] - copies[i])
    return table.select(["source", "size", "n"]).append_column("copies", pa.array(copies))


def mixture(docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, rate, copies, taken) for every row of ``docs``.

    ``size`` counts words (0 for a null text). Documents without words get a
    rate of 1. A null source is a source of its own, the last one. Which of
    several documents of one size get an extra copy is decided by the hash of
    their ids, so runs agree.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sizes = stored(docs.select("doc_id", "source", words.alias("size")), "sizes")
    hist = stored(sizes.groupBy("source", "size").agg(F.count("*").alias("n")), "size-histogram")
    tilts = balance(hist, targets(hist)).select(F.col("source").alias("of"), "source_size", "target", "tilt", "unit")
    cells = hist.join(tilts, F.expr("source <=> of")).withColumn("rate", rate("size", "tilt", "unit"))
    whole = cells.select("source", "size", "n", "rate", "target").groupBy("source").applyInArrow(
        whole_copies, "source string, size long, n long, copies long"
    )
    place = F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS))
    placed = sizes.withColumn("place", place)
    offsets = placed.groupBy("source", "size", "place").agg(F.count("*").alias("here")).withColumn(
        "before", F.sum("here").over(Window.partitionBy("source", "size").orderBy("place")) - F.col("here")
    )
    plan = offsets.alias("o").join(whole.alias("w"), F.expr("o.source <=> w.source and o.size = w.size")).select(
        "o.source", "o.size", "o.place", "o.before", F.expr("copies div n").alias("each"), F.expr("copies % n").alias("extra")
    )
    rank = F.row_number().over(Window.partitionBy("source", "size", "place").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    copies = F.col("each") + (F.col("before") + F.col("rank") <= F.col("extra")).cast("long")
    return (
        placed.withColumn("rank", rank).alias("d")
        .join(plan.alias("p"), F.expr("d.source <=> p.source and d.size = p.size and d.place = p.place"))
        .select("d.doc_id", "d.source", "d.size", copies.alias("copies"))
        .join(tilts, F.expr("source <=> of"))
        .select("doc_id", "size", "source_size", "target", rate("size", "tilt", "unit").alias("rate"), "copies",
                (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` with every row repeated as often as the mixture takes it (or left out); ids should be unique."""
    copies = mixture(docs).where("doc_id is not null").groupBy(F.col("doc_id").alias("of")).agg(F.max("copies").alias("copies"))
    table = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    times = F.coalesce("copies", F.lit(1)).cast("int")
    return table.join(copies, F.expr("row.doc_id = of"), "left").select(
        "row", F.explode(F.array_repeat(F.lit(1), times))
    ).select("row.*")
