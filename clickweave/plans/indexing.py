"""Document indexing jobs: load click messages or log lines into collections, re-index matches.

Text that is not a JSON object is quarantined beside the collection instead of failing
the load. Documents are written partitioned by collection, which creates a collection
on its first write; ids derive from the source position, so a rerun rewrites the same
documents rather than adding new ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.jsonvalues import is_object, parse_object
from clickweave.operators.decode import decode_access_logs
from clickweave.operators.documents import as_documents, read_documents, reindex_matches, write_collection
from clickweave.schemas import FULL_LOG_INT_FIELDS, FULL_LOG_TEXT_FIELDS, SHORT_LOG_FIELDS


def json_object_rows(df: DataFrame, value: str = "value") -> DataFrame:
    """Rows whose text is a JSON object."""
    return df.where(is_object(F.col(value), parse_object(F.col(value), ())))


def non_object_rows(df: DataFrame, value: str = "value") -> DataFrame:
    """Rows whose text is not a JSON object (the quarantine)."""
    return df.where(~is_object(F.col(value), parse_object(F.col(value), ())))


def click_topic_documents(messages: DataFrame, doc_index: str = "app", doc_type: str = "docs") -> DataFrame:
    """One document per click message that is a JSON object, body unchanged."""
    objects = json_object_rows(messages).withColumnRenamed("value", "body")
    return as_documents(objects, doc_index, doc_type, "topic", "partition", "offset")


def access_log_documents(lines: DataFrame, doc_index: str = "ngx-", doc_type: str = "docs") -> DataFrame:
    """One document per log line that is a JSON object, body unchanged."""
    objects = json_object_rows(lines).withColumnRenamed("value", "body")
    return as_documents(objects, doc_index, doc_type, "path", "line_no")


def _typed_body(fields: tuple[str, ...]) -> F.Column:
    # Keep null fields as explicit JSON nulls.
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})


def short_log_documents(lines: DataFrame, doc_index: str = "app", doc_type: str = "docs") -> DataFrame:
    """Lines decoded as the six-field short log record, each stored as a typed document."""
    decoded = decode_access_logs(lines, full=False)
    bodies = decoded.select("path", "line_no", _typed_body(SHORT_LOG_FIELDS).alias("body"))
    return as_documents(bodies, doc_index, doc_type, "path", "line_no")


def full_log_documents(lines: DataFrame, doc_index: str = "app", doc_type: str = "docs") -> DataFrame:
    """Lines decoded as the full 24-field log record, each stored as a typed document."""
    decoded = decode_access_logs(lines, full=True)
    bodies = decoded.select("path", "line_no", _typed_body(FULL_LOG_TEXT_FIELDS + FULL_LOG_INT_FIELDS).alias("body"))
    return as_documents(bodies, doc_index, doc_type, "path", "line_no")


def load_collection(spark: SparkSession, docs: DataFrame, out_dir: str, quarantine: DataFrame | None = None) -> DataFrame:
    """Write documents (and any quarantine) under ``out_dir``; return the stored collection."""
    write_collection(docs, os.path.join(out_dir, "collections"), mode="overwrite")
    if quarantine is not None:
        quarantine.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    stored = read_documents(spark, os.path.join(out_dir, "collections"))
    return stored.select("doc_index", "doc_type", "doc_id", "body")


def reindex(spark: SparkSession, source: DataFrame, out_dir: str, **kwargs) -> DataFrame:
    """Copy the search matches of the source collections into the target collection."""
    copies = reindex_matches(source, **kwargs)
    return load_collection(spark, copies, out_dir)
