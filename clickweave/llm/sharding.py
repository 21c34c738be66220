"""Sharding a corpus into shards of near equal bytes, copies of a text together.

Records are put in order of a hash of their text, then of their doc_id. A sample weighted by size gives
splitters that cut this order into ranges of about equal bytes. A text whose copies fill more than one range
gets ranges of its own, subdivided by doc_id. Exact byte counts of the ranges then place the shard
boundaries to within one group of copies, so no task ever sorts more than one range.
"""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickweave.llm.tables import checkpointed, earliest, read_table

#: Bytes that a record takes besides its text.
RECORD_BYTES = 8
#: Size-weighted draws for each range.
DRAWS = 16
#: Records that a range is meant to hold at most; each range is sorted by one task.
RANGE_ROWS = 1_000_000
#: Leading bits of a text key by which splitters are looked up.
_BITS = 12


def order_keys() -> list[F.Column]:
    """The order in which records are cut into shards: copies of a text adjoin, and doc_id orders them."""
    return [F.xxhash64("text").alias("text_key"), F.xxhash64("doc_id", "text").alias("record_key")]


def sampled_splitters(records: DataFrame, ranges: int, seed: int = 3) -> list[int]:
    """``ranges - 1`` text keys, or fewer, that cut the order into about equal bytes; large groups repeat.

    Each record is drawn with a chance in proportion to its size: those with the earliest arrivals of
    exponential clocks running at that rate. ``DRAWS`` keys a range reach Spark's driver.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text_key", "record_key"), 11) + 1) / F.lit(2.0**53)
    clocks = records.select("text_key", (-F.log(uniform) / F.col("size")).alias("arrival"))
    total = records.agg(F.sum("size")).first()[0] or 1
    drawn = earliest(clocks, "arrival", ranges * DRAWS, total)
    keys = sorted(row.text_key for row in drawn.collect())
    return [keys[len(keys) * i // ranges] for i in range(1, ranges)] if keys else []


def _ranged(records: DataFrame, splitters: list[int]) -> DataFrame:
    """``range``, ``large`` and ``part`` of each record, all of them rising with (text_key, record_key)."""
    if not splitters:
        return records.withColumns({"range": F.lit(0), "large": F.lit(False), "part": F.lit(0)})
    times = sorted(Counter(splitters).items())
    drawers = [{"below": 0, "keys": []} for _ in range(1 << _BITS)]
    for key, n in times:
        drawers[(key >> 64 - _BITS) + (1 << _BITS - 1)]["keys"].append({"key": key, "times": n})
    for before, drawer in zip(drawers, drawers[1:]):
        drawer["below"] = before["below"] + len(before["keys"])
    # read from text, the drawers are one constant, however many splitters there are
    drawers = F.from_json(F.lit(json.dumps(drawers)), "array<struct<below int, keys array<struct<key bigint, times int>>>>")
    own = F.get(drawers, (F.shiftright("text_key", 64 - _BITS) + (1 << _BITS - 1)).cast("int"))
    below = own["below"] + F.size(F.filter(own["keys"], lambda x: x["key"] < F.col("text_key")))
    parts = F.coalesce(F.get(F.filter(own["keys"], lambda x: (x["key"] == F.col("text_key")) & (x["times"] > 1)), 0)["times"], F.lit(0))
    return records.withColumns({"range": below, "large": parts > 0, "part": F.floor((F.col("record_key") / F.lit(2.0**64) + 0.5) * parts).cast("int")})


def assign_shards(records: DataFrame, shards: int = 24, ranges_per_shard: int = 8) -> DataFrame:
    """``shard`` and ``slot`` (from 0, without gaps) for records with ``text_key``, ``record_key`` and ``size``.

    Shards differ in bytes by about one record or one group of copies; groups of over a twentieth of a
    shard may be cut. Records equal in both keys stay together. An empty table gives an empty table.
    """
    unit = ["range", "large", "part"]
    ranges = max(shards * ranges_per_shard, records.count() // RANGE_ROWS)
    ranged = _ranged(records, sampled_splitters(records, ranges))
    units = ranged.groupBy(*unit).agg(F.sum("size").alias("unit_bytes"), F.count("*").alias("unit_rows"))
    earlier = Window.orderBy(*unit).rowsBetween(Window.unboundedPreceding, -1)
    units = units.withColumns(
        {
            "total": F.sum("unit_bytes").over(Window.partitionBy()),
            "bytes_before": F.coalesce(F.sum("unit_bytes").over(earlier), F.lit(0)),
            "rows_before": F.coalesce(F.sum("unit_rows").over(earlier), F.lit(0)),
        }
    ).drop("unit_bytes", "unit_rows")
    in_unit = Window.partitionBy(*unit).orderBy("text_key", "record_key")
    group = Window.partitionBy(*unit, "text_key")
    equal = Window.partitionBy(*unit, "text_key", "record_key")
    sized = ranged.withColumns({"upto": F.sum("size").over(in_unit), "place": F.row_number().over(in_unit), "group_bytes": F.sum("size").over(group), "equal_bytes": F.sum("size").over(equal)})
    sized = sized.withColumn("group_upto", F.max("upto").over(group)).join(F.broadcast(units), unit)  # a row for each range
    whole = ~F.col("large") & (F.col("group_bytes") * shards * 20 <= F.col("total"))
    middle = F.col("bytes_before") + F.when(whole, F.col("group_upto") - F.col("group_bytes") / 2).otherwise(F.col("upto") - F.col("equal_bytes") / 2)
    placed = checkpointed(
        sized.withColumns({"shard": F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int"), "place": F.col("rows_before") + F.col("place")})
        .select(*records.columns, "shard", "place")
    )
    first = placed.groupBy(F.col("shard").alias("of_shard")).agg(F.min("place").alias("first"))  # a row for each shard
    return placed.join(F.broadcast(first), F.col("shard") == F.col("of_shard")).withColumn("slot", F.col("place") - F.col("first")).drop("of_shard", "first", "place")


def _records(documents: DataFrame, *columns: str) -> DataFrame:
    """``size`` and the order keys of every document, beside some of its columns; a null text has no bytes."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size")
    return checkpointed(documents.select(*columns, size, F.crc32(text.cast("binary")).alias("text_crc32"), *order_keys()))


def with_shard(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Adds ``shard`` to documents where they lie, replacing a column of that name; texts aren't shuffled."""
    key = F.struct(*order_keys())
    placed = assign_shards(_records(documents), shards)
    cuts = placed.groupBy("shard").agg(F.min(F.struct("text_key", "record_key")).alias("first")).orderBy("shard").collect()  # a row for each shard
    if not cuts:
        return documents.withColumn("shard", F.lit(None).cast("int"))
    firsts = F.array(*(F.struct(F.lit(c.first.text_key).alias("text_key"), F.lit(c.first.record_key).alias("record_key")) for c in cuts))
    reached = F.size(F.filter(firsts, lambda first: first <= key))
    return documents.withColumn("shard", F.element_at(F.array(*(F.lit(c.shard) for c in cuts)), reached))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document in 24 shards of near equal bytes."""
    placed = assign_shards(_records(read_table(spark, tables_dir, "documents"), "doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
