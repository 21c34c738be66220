"""How far consumer groups are behind the topics they read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PLACE = ("topic", "partition")


def pending_messages(commits: DataFrame, messages: DataFrame, chunk_offsets: int = 10_000) -> DataFrame:
    """Per current commit: messages at or after it, the oldest arrival among them, and the partition's end.

    Columns: group_id, topic, partition, committed_offset, pending, oldest_pending, end_offset and
    latest_arrival. Commits on partitions without messages are left out.

    Messages are counted per chunk of offsets first. Single messages are looked at only in the chunks that
    hold a commit, so no message is paired with a group and no bus partition gathers in one task.
    """
    chunk = F.expr(f"offset div {int(chunk_offsets)}").alias("chunk")
    keys = [*PLACE, "chunk"]
    marks = commits.select("group_id", *PLACE, F.col("committed_offset").alias("offset")).select("*", chunk)
    marked = marks.select(*keys).distinct()
    messages = messages.select(*PLACE, "offset", "arrival_ts", chunk)

    chunks = messages.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("held"), F.min("arrival_ts").alias("oldest"), F.max("arrival_ts").alias("latest"),
        F.max("offset").alias("last"),
    ).unionByName(marked.withColumn("held", F.lit(0)), allowMissingColumns=True)
    whole = Window.partitionBy(*PLACE)
    later = whole.orderBy(F.col("chunk").desc()).rangeBetween(Window.unboundedPreceding, -1)
    totals = chunks.select(
        *keys, "held",
        F.coalesce(F.sum("held").over(later), F.lit(0)).alias("later"),
        F.min("oldest").over(later).alias("later_oldest"),
        (F.max("last").over(whole) + 1).alias("end_offset"),
        F.max("latest").over(whole).alias("latest_arrival"),
        F.sum("held").over(whole).alias("in_partition"),
    ).where("held = 0 and in_partition > 0").drop("held", "in_partition")

    near = messages.join(marked, keys, "left_semi").withColumn("one", F.lit(1))
    rows = near.unionByName(marks.withColumn("one", F.lit(0)), allowMissingColumns=True)
    onward = Window.partitionBy(*keys).orderBy(F.col("offset").desc(), F.col("one").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    here = rows.withColumns({"here": F.sum("one").over(onward), "here_oldest": F.min("arrival_ts").over(onward)})
    return here.where("one = 0").join(totals, keys).select(
        "group_id", *PLACE, F.col("offset").alias("committed_offset"), (F.col("here") + F.col("later")).alias("pending"),
        F.least("here_oldest", "later_oldest").alias("oldest_pending"), "end_offset", "latest_arrival",
    )
