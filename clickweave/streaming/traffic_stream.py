"""Streaming traffic job: checkpointed sliding windows, snapshot rows and counters.

Window counts are Spark's stateful streaming aggregation on arrival time in append
mode: a window is emitted once, complete, after the watermark passes its end, so partial
counts never reach the counters. Each micro-batch writes its emitted snapshots and the
matching counter deltas to its own ``batch_id`` folder; a replayed batch replaces them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickweave.operators.decode import decode_clicks, flag_records
from clickweave.schemas import CLICK_FIELDS
from clickweave.operators.windows import count_snapshot
from clickweave.sinks import keyed


def windowed_counts(messages: DataFrame, size: str = "30 seconds", slide: str = "5 seconds",
                    delay: str = "30 seconds") -> DataFrame:
    """Streaming per-agent sliding-window counts on arrival time, closed by a watermark.

    Each message is counted in one bucket as long as a slide; finished buckets are then added up to windows.

    Every message advances the watermark, decodable or not: rows that do not decode
    are counted in their own groups (``decoded`` false) rather than filtered, because
    Spark moves filters below the watermark. Callers drop those groups from the emitted
    rows; the delay bounds how long a window waits for stragglers.
    """
    flagged = flag_records(messages.withWatermark("arrival_ts", delay), CLICK_FIELDS, keep=("arrival_ts",))
    buckets = flagged.groupBy(F.window("arrival_ts", slide).alias("bucket"), "decoded", "user_agent").agg(F.count(F.lit(1)).alias("clicks"))
    return (
        buckets.groupBy(F.window("bucket", size, slide).alias("w"), "decoded", "user_agent")
        .agg(F.sum("clicks").alias("clicks"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "decoded",
                "user_agent", "clicks")
    )


def start_traffic_stream(
    spark: SparkSession,
    messages: DataFrame,
    output_dir: str,
    checkpoint: str,
    size: str = "30 seconds",
    slide: str = "5 seconds",
    delay: str = "30 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the traffic stream writing ``snapshots`` and ``counter_deltas`` under ``output_dir``.

    Every emitted sliding-window count is added to the counters, so each click adds
    size/slide; pass ``size == slide`` for counters where each click adds one.
    """
    counts = windowed_counts(messages, size, slide, delay)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("decoded")).drop("decoded").persist()
        keyed.write_batch(count_snapshot(batch), os.path.join(output_dir, "snapshots"), batch_id)
        deltas = batch.select(F.col("user_agent").alias("key"), F.col("clicks").alias("delta"))
        keyed.write_counter_deltas(deltas, os.path.join(output_dir, "counter_deltas"), batch_id)
        batch.unpersist()

    writer = counts.writeStream.outputMode("append").foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": slide}))
    return writer.start()


def start_counter_stream(spark: SparkSession, messages: DataFrame, output_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start adding each decoded click once to its agent's counter, as soon as it is read.

    Each micro-batch stores its own increments under ``output_dir``, and a replayed one replaces them. ``read_counters``
    adds the seeds when it reads, so restarts don't repeat them.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        counts = decode_clicks(batch).groupBy(F.col("user_agent").alias("key")).agg(F.count("*").alias("delta"))
        keyed.write_counter_deltas(counts, os.path.join(output_dir, "counter_deltas"), batch_id)

    writer = messages.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def read_snapshots(spark: SparkSession, output_dir: str) -> DataFrame:
    """Snapshot rows ``(time, keys, counts)`` written by the stream."""
    return keyed.read_batches(spark, os.path.join(output_dir, "snapshots")).select("time", "keys", "counts")


def read_counters(spark: SparkSession, output_dir: str, seeds: DataFrame) -> DataFrame:
    """Counters: seeds plus every delta the stream wrote."""
    return keyed.read_counters(spark, os.path.join(output_dir, "counter_deltas"), seeds)
