"""Publishing accepted clicks back to the bus as keyless JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.times import format_click_time
from clickweave.sources.files import input_bytes
from clickweave.schemas import CLICK_FIELDS


def click_messages(accepted: DataFrame, topic: str = "clicks-clean") -> DataFrame:
    """``(topic, msg_key, value)``: each accepted click as a JSON object of the 29 fields.

    Null fields are written as explicit JSON nulls, and the time goes back to
    ``yyyy-MM-ddTHH:mm:ss.000`` so the decoder reads every value back unchanged.
    """
    fields = [format_click_time(F.col(f)).alias(f) if f == "timestamp" else F.col(f) for f in CLICK_FIELDS]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return accepted.select(F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("msg_key"), value.alias("value"))


def write_kafka(messages: DataFrame, servers: str, **options: str) -> None:
    """Send messages to Kafka (needs the Kafka connector on the cluster)."""
    messages.select("topic", F.col("msg_key").alias("key"), "value").write.format("kafka").option(
        "kafka.bootstrap.servers", servers
    ).options(**options).save()


def write_topic_log(messages: DataFrame, path: str) -> None:
    """Append messages to the offline topic-log stand-in that the topic source reads.

    Like a broker append, each write task becomes one partition of the topic and gets
    increasing offsets after those already in the log for that partition id; the
    arrival time is the write time.
    """
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # counts from 0 in each task
    stamped = messages.select("topic", F.spark_partition_id().alias("partition"), row.alias("offset"), F.current_timestamp().alias("arrival_ts"), "msg_key", "value")
    if input_bytes(messages.sparkSession, path):
        log = messages.sparkSession.read.parquet(path)
        ends = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end"))
        stamped = stamped.join(ends, ["topic", "partition"], "left").withColumn("offset", F.col("offset") + F.coalesce("end", F.lit(0))).select(*log.columns)
    stamped.write.mode("append").parquet(path)
