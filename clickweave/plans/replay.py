"""Replaying quarantined clicks whose time or ids are merely written in another form."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.decode import decode_clicks
from clickweave.operators.first_seen import first_arrivals, with_first_seen
from clickweave.operators.normalize import normalize_clicks
from clickweave.functions.times import elapsed_days
from clickweave.plans.enrich import ENRICHED_COLUMNS
from clickweave.plans.loads import FIRST_SEEN_SCHEMA
from clickweave.schemas import CLICK_ID_FIELDS
from clickweave.session import large_partitions_split
from clickweave.sinks import keyed
from clickweave.sinks.staging import stage

POSITION = ["topic", "partition", "offset"]


def mended_time(text: Column) -> Column:
    """Click time text from ``yyyy-MM-dd``, ``T`` or a space, and ``HH:mm:ss`` with up to nine more digits and a ``Z``; no zone is applied."""
    return F.regexp_replace(text, r"\A(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.\d{1,9})?Z?\z", "$1T$2.000")


def mended_id(text: Column) -> Column:
    """An id without the pair of braces around it."""
    return F.regexp_replace(text, r"(?s)\A\{(.*)\}\z", "$1")


def mend_clicks(quarantine: DataFrame) -> DataFrame:
    """Accepted clicks among quarantined messages, once their times and ids are mended."""
    decoded = decode_clicks(quarantine.where(F.col("reason").isin("bad_id", "bad_timestamp")))
    return normalize_clicks(decoded.withColumns({"timestamp": mended_time(F.col("timestamp")), **{f: mended_id(F.col(f)) for f in CLICK_ID_FIELDS}}))


def read_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    """Messages still in quarantine: those that no batch of the click table holds.

    A message thus leaves the quarantine at the moment its click is stored, not before or after.
    """
    stored = keyed.read_batches(spark, os.path.join(work_dir, "quarantine")).drop(keyed.BATCH)
    return stored.join(keyed.read_batches(spark, os.path.join(work_dir, "clicks")).select(*POSITION), POSITION, "left_anti")


def replay_quarantine(spark: SparkSession, work_dir: str, known: DataFrame) -> DataFrame:
    """Add mended clicks to the click table of enrichment loads in ``work_dir``; return all that were ever replayed.

    ``known`` holds first-seen times stored elsewhere, as for the loads. Clicks of new visitors add their
    fingerprints, and known times never change. A replay is one batch of each table, numbered downwards from -1, as
    loads count upwards. One cut short is written again under its number, and one without mended clicks writes nothing.
    """
    clicks, first_seen = os.path.join(work_dir, "clicks"), os.path.join(work_dir, "first_seen")
    mended = stage(spark, mend_clicks(read_quarantine(spark, work_dir)), "mended_clicks")
    batch_id = min(keyed.complete_batches(spark, clicks), default=0)
    batch_id = min(batch_id, 0) - 1
    if not mended.isEmpty():
        earlier = keyed.read_batches(spark, first_seen, FIRST_SEEN_SCHEMA).where(F.col(keyed.BATCH) != batch_id)
        known = known.select("fp_id", "first_seen").unionByName(earlier.select("fp_id", "first_seen"))
        keyed.write_batch(first_arrivals(mended).join(known.select("fp_id"), "fp_id", "left_anti"), first_seen, batch_id)
        written = spark.read.schema(FIRST_SEEN_SCHEMA).parquet(keyed.batch_path(first_seen, batch_id))
        rows = with_first_seen(mended, known.unionByName(written)).withColumn("active", elapsed_days(F.col("first_seen"), F.col("timestamp")))
        with large_partitions_split(spark):
            keyed.write_batch(rows.select(*POSITION, *ENRICHED_COLUMNS), clicks, batch_id)
    return keyed.read_batches(spark, clicks).where(F.col(keyed.BATCH) < 0).select(*POSITION, "click_id", "timestamp", "fp_id", "active")


def _duck_replay() -> str:
    from clickweave.operators.decode import DECODED_CLICKS_SQL
    from clickweave.operators.first_seen import FIRST_SEEN_REGISTER_SQL
    from clickweave.operators.normalize import ACCEPTED_CLICKS_SQL, duck_accepted

    time = r"""regexp_replace("timestamp", '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,9})?Z?$', '\1T\2.000') AS "timestamp" """
    ids = ", ".join(rf"regexp_replace({f}, '^\{{(.*)\}}$', '\1') AS {f}" for f in CLICK_ID_FIELDS)
    mended = duck_accepted(f"SELECT * REPLACE ({time}, {ids}) FROM ({DECODED_CLICKS_SQL})")
    return f"""
WITH stored AS ({ACCEPTED_CLICKS_SQL}),
replayed AS (SELECT * FROM ({mended}) WHERE (topic, "partition", "offset") NOT IN (SELECT (topic, "partition", "offset") FROM stored)),
known AS ({FIRST_SEEN_REGISTER_SQL}),
firsts AS (SELECT fp_id, arg_min("timestamp", (arrival_ts, topic, "partition", "offset")) AS first_click FROM replayed GROUP BY fp_id)
SELECT r.topic, r."partition", r."offset", r.click_id, r."timestamp", r.fp_id,
    CAST(date_sub('day', coalesce(k.first_seen, f.first_click), r."timestamp") AS INTEGER) AS active
FROM replayed r JOIN firsts f ON f.fp_id = r.fp_id LEFT JOIN known k ON k.fp_id = r.fp_id
"""


# Expected-result SQL (DuckDB) for replay_quarantine.
REPLAY_QUARANTINE_SQL = _duck_replay()
