"""Streaming log-line sources and the streaming access-log indexer."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickweave.plans.indexing import access_log_documents, non_object_rows
from clickweave.sinks import keyed
from clickweave.sources.lines import number_lines, stream_text_lines


def start_line_capture(spark: SparkSession, glob: str, output_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Stream numbered lines of newly landed files matching ``glob`` into a Parquet table ``(path, line_no, value)``.

    The file source records the files it has read in the checkpoint, so after a restart
    each file is still read once; a micro-batch that is run again replaces its own folder.
    """
    lines = stream_text_lines(spark, glob, max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(lambda batch, batch_id: keyed.write_batch(number_lines(batch), output_dir, batch_id))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 second"})).start()


def start_log_indexer(spark: SparkSession, glob: str, output_dir: str, checkpoint: str,
                      doc_index: str = "ngx-", doc_type: str = "docs", max_files_per_trigger: int = 10,
                      trigger: dict | None = None) -> StreamingQuery:
    """Index JSON-object lines of newly landed log files; other lines go to the quarantine.

    Each micro-batch reads at most ``max_files_per_trigger`` new files and writes its
    documents (partitioned by collection) and quarantine to its own batch folder.
    """
    lines = stream_text_lines(spark, glob, max_files_per_trigger)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        # Each file is read once, so its path and any number unique within the batch identify a line.
        batch = batch.withColumn("line_no", F.monotonically_increasing_id()).persist()
        docs = access_log_documents(batch, doc_index, doc_type)
        docs.write.mode("overwrite").partitionBy("doc_index", "doc_type").parquet(
            keyed.batch_path(os.path.join(output_dir, "collections"), batch_id)
        )
        keyed.write_batch(non_object_rows(batch), os.path.join(output_dir, "quarantine"), batch_id)
        batch.unpersist()

    writer = lines.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()


def read_indexed(spark: SparkSession, output_dir: str) -> DataFrame:
    """The documents written by the streaming indexer."""
    docs = keyed.read_batches(spark, os.path.join(output_dir, "collections"))
    return docs.select("doc_index", "doc_type", "doc_id", "body")
