"""First-seen times of visitor fingerprints and the whole-day age of each click.

First seen means first to *arrive* (arrival order ``arrival_ts, topic, partition,
offset``), not earliest in click time, and a stored time is never changed. The
per-fingerprint first click is a ``min_by`` aggregate, which Spark reduces map-side
before the shuffle, and the age is a join back on ``fp_id``; a hot fingerprint is
handled by partial aggregation and adaptive skew-join splitting rather than by sorting
all of its clicks in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.times import elapsed_days
from clickweave.schemas import ARRIVAL_ORDER


def arrival_key() -> F.Column:
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def first_arrivals(clicks: DataFrame) -> DataFrame:
    """``(fp_id, first_seen)``: the click time of each fingerprint's first-arriving click."""
    return clicks.groupBy("fp_id").agg(F.min_by("timestamp", arrival_key()).alias("first_seen"))


def first_seen_register(clicks: DataFrame, known: DataFrame) -> DataFrame:
    """First-seen table ``(fp_id, first_seen, source)``: stored times win, new ones come from clicks."""
    stored = known.select("fp_id", "first_seen", F.lit("state").alias("source"))
    new = (
        first_arrivals(clicks)
        .join(known.select("fp_id"), "fp_id", "left_anti")
        .select("fp_id", "first_seen", F.lit("clicks").alias("source"))
    )
    return stored.unionByName(new)


def first_seen_lookup(clicks: DataFrame, known: DataFrame) -> DataFrame:
    """Age of each click against stored first-seen times only; 0 when the visitor is unknown."""
    joined = clicks.join(known.select("fp_id", F.col("first_seen").alias("_fs")), "fp_id", "left")
    return joined.select(
        "topic", "partition", "offset", "fp_id",
        F.col("_fs").isNotNull().alias("known"),
        F.coalesce(elapsed_days(F.col("_fs"), F.col("timestamp")), F.lit(0)).alias("active"),
    )


def with_first_seen(clicks: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Clicks joined to a first-seen table that covers every one of their fingerprints."""
    return clicks.join(first_seen.select("fp_id", "first_seen"), "fp_id", "left")


def add_active(clicks: DataFrame, known: DataFrame | None = None, store=None) -> DataFrame:
    """Append ``first_seen`` and ``active`` (signed whole days since first seen) to clicks.

    ``known`` is an optional stored first-seen table whose times win over the clicks'.
    ``store`` optionally writes the first-seen table and returns it read back: the join
    then reads two plain shuffles, which lets adaptive execution split the partition of
    a fingerprint holding a large share of the clicks (it cannot split a join input that
    is an aggregate still sitting on its own shuffle).
    """
    if known is None:
        table = first_arrivals(clicks)
    else:
        table = first_seen_register(clicks, known)
    if store is not None:
        table = store(table)
    out = with_first_seen(clicks, table)
    return out.withColumn("active", elapsed_days(F.col("first_seen"), F.col("timestamp")))


def days_since_first_seen(clicks: DataFrame) -> DataFrame:
    """Each accepted click's whole days since its fingerprint's first-arriving click."""
    return add_active(clicks).select("topic", "partition", "offset", "fp_id", "timestamp", "active")


def _duck(body: str) -> str:
    from clickweave.operators.normalize import ACCEPTED_CLICKS_SQL
    from clickweave.sources.tables import KNOWN_FIRST_SEEN_SQL

    return f"""
WITH accepted AS ({ACCEPTED_CLICKS_SQL}),
known AS ({KNOWN_FIRST_SEEN_SQL}),
firsts AS (
    SELECT fp_id, "timestamp" AS first_click FROM (
        SELECT fp_id, "timestamp", row_number() OVER (
            PARTITION BY fp_id ORDER BY arrival_ts, topic, "partition", "offset") AS rn
        FROM accepted) WHERE rn = 1
)
{body}
"""


# Expected-result SQL (DuckDB) for first_seen_register.
FIRST_SEEN_REGISTER_SQL = _duck("""
SELECT fp_id, first_seen, 'state' AS source FROM known
UNION ALL
SELECT f.fp_id, f.first_click, 'clicks' FROM firsts f WHERE f.fp_id NOT IN (SELECT fp_id FROM known)
""")

# Expected-result SQL (DuckDB) for first_seen_lookup.
FIRST_SEEN_LOOKUP_SQL = _duck("""
SELECT a.topic, a."partition", a."offset", a.fp_id, k.fp_id IS NOT NULL AS known,
    CAST(coalesce(date_sub('day', k.first_seen, a."timestamp"), 0) AS INTEGER) AS active
FROM accepted a LEFT JOIN known k ON k.fp_id = a.fp_id
""")

# Expected-result SQL (DuckDB) for days_since_first_seen.
DAYS_SINCE_FIRST_SEEN_SQL = _duck("""
SELECT a.topic, a."partition", a."offset", a.fp_id, a."timestamp",
    CAST(date_sub('day', f.first_click, a."timestamp") AS INTEGER) AS active
FROM accepted a JOIN firsts f ON f.fp_id = a.fp_id
""")

# Expected-result SQL (DuckDB) for enriched clicks with their first-seen time and arrival.
ENRICHED_WITH_FIRST_SEEN_SQL = _duck("""
SELECT a.*, coalesce(k.first_seen, f.first_click) AS first_seen,
    CAST(date_sub('day', coalesce(k.first_seen, f.first_click), a."timestamp") AS INTEGER) AS active
FROM accepted a JOIN firsts f ON f.fp_id = a.fp_id LEFT JOIN known k ON k.fp_id = a.fp_id
""")
