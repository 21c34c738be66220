"""Message-bus topics, read as a batch table or as a stream with one schema.

Offline, a topic log is a Parquet table ``(topic, partition, offset, arrival_ts,
msg_key, value)``; on a cluster the same columns come from the Kafka source
(``format("kafka")``, ``value`` cast to text), so every job downstream is shared.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.schemas import CLICK_TOPICS, MESSAGE_SCHEMA
from clickweave.sources.files import spread_small_input

MESSAGE_COLUMNS = ("topic", "partition", "offset", "arrival_ts", "value")


def parse_topic_list(topics: str | Iterable[str]) -> list[str]:
    """Comma-separated topic names, split exactly (no trimming), first occurrence kept."""
    names = topics.split(",") if isinstance(topics, str) else list(topics)
    return list(dict.fromkeys(names))


def select_topics(messages: DataFrame, topics: str | Iterable[str] = CLICK_TOPICS) -> DataFrame:
    """Messages of the listed topics with the key dropped; unknown names add nothing."""
    names = parse_topic_list(topics)
    return messages.where(F.col("topic").isin(names)).select(*MESSAGE_COLUMNS)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The whole topic log at ``path`` with its declared schema (never inferred)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_topics(spark: SparkSession, path: str, topics: str | Iterable[str] = CLICK_TOPICS) -> DataFrame:
    """Batch read of the listed topics; the topic filter reaches the Parquet scan."""
    return spread_small_input(spark, select_topics(read_messages(spark, path), topics), path)


def stream_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of topic-log files landing under ``path``, same schema as the batch read."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_topics(
    spark: SparkSession,
    path: str,
    topics: str | Iterable[str] = CLICK_TOPICS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of the listed topics from landing topic-log files."""
    return select_topics(stream_messages(spark, path, max_files_per_trigger), topics)


def kafka_topics(spark: SparkSession, servers: str, topics: str | Iterable[str], stream: bool = True, **options: str) -> DataFrame:
    """The listed topics from Kafka, shaped like the offline topic log (needs the Kafka connector)."""
    names = parse_topic_list(topics)
    reader = spark.readStream if stream else spark.read
    df = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(names))
        .options(**options)
        .load()
    )
    return df.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
    )


# Expected-result SQL (DuckDB) for topic_source with its default list (web-clicks,app-clicks,web-clicks).
TOPIC_SOURCE_SQL = """
SELECT topic, "partition", "offset", timezone('UTC', arrival_ts) AS arrival_ts, value
FROM topic_messages WHERE topic IN ('web-clicks', 'app-clicks')
"""
