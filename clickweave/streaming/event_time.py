"""Streaming event-time window counts that drop clicks arriving more than a delay after their own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickweave.functions.times import ntz_epoch_seconds, ntz_from_epoch_seconds
from clickweave.operators.decode import decode_clicks
from clickweave.operators.normalize import normalize_clicks
from clickweave.sinks.keyed import read_batches, write_batch


def event_time_counts(messages: DataFrame, size: str = "30 seconds", slide: str = "5 seconds",
                      delay: str = "10 minutes") -> DataFrame:
    """Accepted clicks per agent over sliding windows of the click's own time.

    The zone-less click time is read as UTC. A click that arrives more than ``delay`` after
    its own time is late and left out; each click is judged by itself, so one that claims
    a time ahead of its arrival counts and makes no other click late.
    """
    accepted = normalize_clicks(decode_clicks(messages))
    timed = accepted.withColumn("event_ts", F.timestamp_seconds(ntz_epoch_seconds(F.col("timestamp"))))
    timed = timed.where(F.col("arrival_ts") <= F.col("event_ts") + F.expr(f"interval {delay}"))
    counts = timed.groupBy(F.window("event_ts", size, slide).alias("w"), "user_agent").agg(F.count(F.lit(1)).alias("clicks"))
    return counts.select(
        ntz_from_epoch_seconds(F.unix_seconds(F.col("w.start"))).alias("window_start"),
        ntz_from_epoch_seconds(F.unix_seconds(F.col("w.end"))).alias("window_end"),
        "user_agent", "clicks",
    )


def start_event_time_counts(spark: SparkSession, messages: DataFrame, output_dir: str, checkpoint: str,
                            delay: str = "10 minutes", trigger: dict | None = None) -> StreamingQuery:
    """Store each micro-batch's window counts; a replayed batch replaces its own."""
    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(event_time_counts(batch, delay=delay), output_dir, batch_id)

    writer = (
        messages.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
    )
    return writer.start()


def read_event_time_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """One row per window and agent: the sum of its counts over all micro-batches so far."""
    schema = "window_start timestamp_ntz, window_end timestamp_ntz, user_agent string, clicks bigint"
    counts = read_batches(spark, output_dir, schema)
    if counts is None:
        return spark.createDataFrame([], schema)
    return counts.groupBy("window_start", "window_end", "user_agent").agg(F.sum("clicks").alias("clicks"))
