"""Mixing sources to target weights: how often each document is taken so that sources reach their share.

Targets are filled like connected vessels: all sources rise in proportion to their weight, one that
reaches its cap (so many epochs over its own words) stays there, and the rest go on rising. A source's
target is met by whole repetitions of all its documents plus one more of some: in a seeded random
order, documents are taken until the remaining words are reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickweave.llm.tables import broadcast_within, checkpointed, read_table

#: A source's documents are counted in 2**RANGE_BITS ranges of their random numbers; only one range is ever sorted.
RANGE_BITS = 12
#: Tables with a row for each source are broadcast up to this many sources.
SMALL = 100_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, total_share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """Words to take from each source: columns ``source``, ``source_size`` and ``weight`` gain ``target``.

    The targets add up to ``total_share`` times all words, or to all caps if those are less. Sources fill
    up in order of cap per weight; from the running sums follows the level at which the total is reached.
    A source without words gets 0. Sources of weight 0 or less, or null, get 0.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(0.0)
    cap = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0.0)
    level = F.when(weight > 0, cap / weight).otherwise(0.0)
    everything = Window.partitionBy()
    by_level = Window.orderBy("__level", F.col("source").asc_nulls_last())
    filled = (
        sources.withColumns({"__weight": weight, "__cap": cap, "__level": level})
        .withColumn("__wanted", F.sum("source_size").over(everything) * total_share)
        .withColumn("__below", F.sum("__cap").over(by_level) - F.col("__cap"))
        .withColumn("__open", F.sum("__weight").over(everything) - F.sum("__weight").over(by_level) + F.col("__weight"))
    )
    # the level at which the total is reached if all sources before this one, and none after, are full
    reached = F.when(F.col("__open") > 0, (F.col("__wanted") - F.col("__below")) / F.col("__open"))
    first = F.min(F.when(reached <= F.col("__level"), F.struct("__level", (-reached).alias("reached")))).over(everything)
    target = F.least(F.col("__cap"), F.coalesce(-first["reached"] * F.col("__weight"), F.col("__cap")))
    return filled.withColumn("target", target).drop("__weight", "__cap", "__level", "__wanted", "__below", "__open")


def cycling_weights(sources: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """``weight`` for each source: the given weights in turn, sources by code point and null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def mix(documents: DataFrame, *, weights=cycling_weights, total_share: float = 1.5, max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """Every document with its ``size`` in words, its source's ``source_size`` and ``target``, and ``copies``.

    ``copies`` is how often the document is taken: the whole part of target / source_size, and once more for
    those that come first in a seeded random order until the target is met, to within about half a
    document. The order depends on doc_id, text and seed alone, so reruns agree; rows equal in both are
    taken alike. A null source is a source of its own; a null text has size 0. The four added columns
    replace those of the same names. ``weights`` adds ``weight`` to a table of ``source`` and ``source_size``.
    """
    kept = documents.drop("size", "source_size", "target", "copies")
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    sizes = checkpointed(kept.select("source", word_count(F.col("text")).alias("size"), place.alias("place")))
    sizes = sizes.withColumn("range", F.shiftright("place", 64 - RANGE_BITS).cast("int"))
    ranges = sizes.groupBy("source", "range").agg(F.sum("size").alias("held"))
    targets = source_targets(weights(ranges.groupBy("source").agg(F.sum("held").alias("source_size"))), total_share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = checkpointed(
        targets.withColumn("whole", F.floor(epochs + 1e-9).cast("int"))
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
        .select(F.col("source").alias("of_source"), "source_size", "target", "whole", "rest")
    )
    of_source = F.col("source").eqNullSafe(F.col("of_source"))
    upto = F.sum("held").over(Window.partitionBy("source").orderBy("range"))
    last = (
        ranges.withColumn("before", upto - F.col("held"))
        .join(broadcast_within(targets, SMALL), of_source)
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("held")))
        .select("of_source", F.col("range").alias("last_range"), (F.col("rest") - F.col("before")).alias("room"))
    )
    lowest = F.col("last_range") == -(1 << RANGE_BITS - 1)
    before_range = F.when(lowest, F.lit(-(2**63))).otherwise(F.shiftleft(F.col("last_range").cast("long"), 64 - RANGE_BITS) - 1)
    # only the range in which the target is met is put in order, to find the last document taken
    in_order = Window.partitionBy("source").orderBy("place")
    cuts = (
        sizes.join(broadcast_within(checkpointed(last), SMALL), of_source & (F.col("range") == F.col("last_range")))
        .groupBy("source", "place", "last_range", "room")
        .agg(F.sum("size").alias("size"))
        .withColumn("middle", F.sum("size").over(in_order) - F.col("size") / 2)
        .groupBy("source", "last_range")
        .agg(F.max(F.when(F.col("middle") < F.col("room"), F.col("place"))).alias("last_place"))
        .select(F.col("source").alias("cut_source"), F.coalesce("last_place", before_range).alias("last_place"))
    )
    plan = checkpointed(targets.join(cuts, F.col("of_source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source"))
    plan = plan.withColumnsRenamed({"of_source": "__source", "whole": "__whole", "rest": "__rest", "last_place": "__last"})
    once_more = (F.col("__rest") > 0) & (place <= F.coalesce("__last", F.lit(-(2**63))))
    return (
        kept.join(broadcast_within(plan, SMALL), F.col("source").eqNullSafe(F.col("__source")))
        .withColumn("copies", F.col("__whole") + once_more.cast("int"))
        .select(*(F.col(f"`{c}`") for c in kept.columns), word_count(F.col("text")).alias("size"), "source_size", "target", "copies")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of 1.5 times the corpus takes from each document, sources weighing 3, 1 and 2 in turn."""
    mixed = mix(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
