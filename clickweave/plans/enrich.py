"""Click enrichment: messages to stored click rows with fingerprint and age in days."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickweave.operators.decode import decode_clicks
from clickweave.operators.first_seen import add_active
from clickweave.operators.normalize import normalize_clicks
from clickweave.schemas import ARRIVAL_ORDER, CLICK_FIELDS

ENRICHED_COLUMNS = CLICK_FIELDS + ("fp_id", "active")


def accepted_clicks(messages: DataFrame) -> DataFrame:
    """Decoded, validated and normalized clicks, with message position and arrival time."""
    return normalize_clicks(decode_clicks(messages))


def enrich(messages: DataFrame, known: DataFrame | None, staged: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Enriched clicks with their message position (topic, partition, offset, arrival_ts).

    ``known`` holds stored first-seen times ``(fp_id, first_seen)``; they win over the
    clicks' own first arrivals and are never changed. With ``staged`` the accepted clicks
    are written once under the checkpoint root and read twice (aggregate and join)
    instead of being decoded twice, and the first-seen table is written before the join
    so that a hot fingerprint's share of the join can be split across tasks. ``columns``
    names the click fields to carry besides position, fingerprint and time (default: all).
    """
    accepted = accepted_clicks(messages)
    if columns is not None:
        accepted = accepted.select(*ARRIVAL_ORDER, "fp_id", "timestamp", *columns)
    if not staged:
        return add_active(accepted, known)
    from clickweave.sinks.staging import stage

    spark = messages.sparkSession
    accepted = stage(spark, accepted, "accepted_clicks")
    return add_active(accepted, known, store=lambda table: stage(spark, table, "first_seen"))


def enrich_clicks(messages: DataFrame, known: DataFrame | None, staged: bool = False) -> DataFrame:
    """Stored click rows: the 29 click fields, ``fp_id`` and ``active``."""
    return enrich(messages, known, staged).select(*ENRICHED_COLUMNS)


def _duck_enrich() -> str:
    from clickweave.operators.normalize import ACCEPTED_CLICKS_SQL
    from clickweave.sources.tables import KNOWN_FIRST_SEEN_SQL

    cols = ", ".join(f'a."{c}"' for c in CLICK_FIELDS)
    return f"""
WITH accepted AS ({ACCEPTED_CLICKS_SQL}),
known AS ({KNOWN_FIRST_SEEN_SQL}),
firsts AS (
    SELECT fp_id, "timestamp" AS first_click FROM (
        SELECT fp_id, "timestamp", row_number() OVER (
            PARTITION BY fp_id ORDER BY arrival_ts, topic, "partition", "offset") AS rn
        FROM accepted) WHERE rn = 1
)
SELECT {cols}, a.fp_id,
    CAST(date_sub('day', coalesce(k.first_seen, f.first_click), a."timestamp") AS INTEGER) AS active
FROM accepted a
JOIN firsts f ON f.fp_id = a.fp_id
LEFT JOIN known k ON k.fp_id = a.fp_id
"""


# Expected-result SQL (DuckDB) for enrich_clicks.
ENRICH_CLICKS_SQL = _duck_enrich()
