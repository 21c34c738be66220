"""Streaming jobs over click topics: raw-message indexing and per-batch previews."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickweave.operators.decode import decode_clicks
from clickweave.plans.indexing import click_topic_documents, non_object_rows
from clickweave.sinks import keyed


def start_topic_indexer(spark: SparkSession, messages: DataFrame, output_dir: str, checkpoint: str,
                        doc_index: str = "app", doc_type: str = "docs", trigger: dict | None = None) -> StreamingQuery:
    """Index click messages that are JSON objects, unchanged; quarantine the rest.

    Each micro-batch writes its documents (partitioned by collection, which creates the
    collection on first write) and its quarantine to its own batch folder, so a batch
    replayed after a stop replaces what it wrote; the checkpoint resumes the offsets.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        docs = click_topic_documents(batch, doc_index, doc_type)
        docs.write.mode("overwrite").partitionBy("doc_index", "doc_type").parquet(
            keyed.batch_path(os.path.join(output_dir, "collections"), batch_id)
        )
        keyed.write_batch(non_object_rows(batch), os.path.join(output_dir, "quarantine"), batch_id)
        batch.unpersist()

    writer = messages.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def start_preview(messages: DataFrame, rows: int = 10, trigger: str = "5 seconds") -> StreamingQuery:
    """Print the first decoded clicks of every micro-batch to the console (the batch preview)."""
    decoded = decode_clicks(messages).select("topic", "partition", "offset", "click_id", "user_agent")
    return (
        decoded.writeStream.format("console").option("numRows", str(rows)).option("truncate", "false")
        .trigger(processingTime=trigger).start()
    )


def read_collection(spark: SparkSession, output_dir: str) -> DataFrame:
    """The documents written by the streaming topic indexer."""
    docs = keyed.read_batches(spark, os.path.join(output_dir, "collections"))
    return docs.select("doc_index", "doc_type", "doc_id", "body")
