"""Keyed tables: the shared state-hash dump and the consumer offset-commit log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.times import parse_counter, parse_state_time
from clickweave.schemas import OFFSET_COMMIT_SCHEMA, STATE_HASH_SCHEMA


def read_state_hash(spark: SparkSession, path: str) -> DataFrame:
    """The state-hash dump ``(field, value)``."""
    return spark.read.schema(STATE_HASH_SCHEMA).parquet(path)


def read_offset_commits(spark: SparkSession, path: str) -> DataFrame:
    """The offset-commit log ``(group_id, topic, partition, committed_offset, commit_ts)``."""
    return spark.read.schema(OFFSET_COMMIT_SCHEMA).parquet(path)


def state_hash_split(state: DataFrame) -> DataFrame:
    """Each state-hash row as first_seen, counter or invalid, with the typed value."""
    first_seen = parse_state_time(F.col("value"))
    total = parse_counter(F.col("value"))
    kind = F.when(first_seen.isNotNull(), "first_seen").when(total.isNotNull(), "counter").otherwise("invalid")
    return state.select(
        "field",
        kind.alias("kind"),
        first_seen.alias("first_seen"),
        F.when(first_seen.isNull(), total).alias("total"),
    )


def known_first_seen(state: DataFrame) -> DataFrame:
    """Fingerprint rows of the state hash: ``(fp_id, first_seen)`` for valid stored times."""
    return state.select(F.col("field").alias("fp_id"), parse_state_time(F.col("value")).alias("first_seen")).where(
        F.col("first_seen").isNotNull()
    )


def counter_seeds(state: DataFrame) -> DataFrame:
    """Counter rows of the state hash: ``(key, seed)`` for integer values."""
    return state.select(
        F.col("field").alias("key"),
        F.when(parse_state_time(F.col("value")).isNull(), parse_counter(F.col("value"))).alias("seed"),
    ).where(F.col("seed").isNotNull())


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per key (nulls lowest), one row per key.

    Uses a max-by aggregate with partial aggregation, so each key's rows are reduced
    map-side before the shuffle and a hot key never sorts in a single task.
    """
    others = [c for c in df.columns if c not in key]
    ordering = F.struct(*[F.col(c) for c in order])
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), ordering).alias("_row")
    return df.groupBy(*key).agg(latest).select(*key, *[F.col("_row")[c].alias(c) for c in others])


def current_commits(commits: DataFrame) -> DataFrame:
    """Current commit per (group, topic, partition): latest commit_ts, then the larger offset.

    A current null offset deletes the key. Identical repeated rows count once.
    """
    latest = latest_per_key(
        commits, ["group_id", "topic", "partition"], ["commit_ts", "committed_offset"]
    )
    return latest.where(F.col("committed_offset").isNotNull()).select(
        "group_id", "topic", "partition", "committed_offset", "commit_ts"
    )


# Expected-result SQL (DuckDB) for stored first-seen times in the state hash.
KNOWN_FIRST_SEEN_SQL = (
    "SELECT field AS fp_id, CAST(value AS TIMESTAMP) AS first_seen FROM visitor_state "
    r"WHERE regexp_full_match(value, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') "
    "AND try_cast(value AS TIMESTAMP) IS NOT NULL"
)

# Expected-result SQL (DuckDB) for the counter seeds in the state hash.
COUNTER_SEEDS_SQL = (
    "SELECT field AS key, CAST(value AS BIGINT) AS seed FROM visitor_state "
    r"WHERE regexp_full_match(value, '-?\d+') AND try_cast(value AS BIGINT) IS NOT NULL"
)

# Expected-result SQL (DuckDB) for state_hash_split.
STATE_HASH_SPLIT_SQL = r"""
SELECT field,
    CASE WHEN fs IS NOT NULL THEN 'first_seen' WHEN n IS NOT NULL THEN 'counter' ELSE 'invalid' END AS kind,
    fs AS first_seen, CASE WHEN fs IS NULL THEN n END AS total
FROM (
    SELECT field,
        CASE WHEN regexp_full_match(value, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
             THEN try_cast(value AS TIMESTAMP) END AS fs,
        CASE WHEN regexp_full_match(value, '-?\d+') THEN try_cast(value AS BIGINT) END AS n
    FROM visitor_state
)
"""

# Expected-result SQL (DuckDB) for table_scan (current offset commits).
TABLE_SCAN_SQL = """
SELECT group_id, topic, "partition", committed_offset, timezone('UTC', commit_ts) AS commit_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                 ORDER BY commit_ts DESC, committed_offset DESC NULLS LAST) AS rn
    FROM consumer_offsets
) WHERE rn = 1 AND committed_offset IS NOT NULL
"""

# Expected-result SQL (DuckDB) for offset_lag_report.
OFFSET_LAG_REPORT_SQL = f"""
WITH cur AS ({TABLE_SCAN_SQL}),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_messages GROUP BY 1, 2)
SELECT c.group_id, c.topic, c."partition", c.committed_offset, e.end_offset,
    (SELECT count(*) FROM topic_messages m WHERE m.topic = c.topic AND m."partition" = c."partition"
        AND m."offset" >= c.committed_offset) AS pending
FROM cur c JOIN ends e ON e.topic = c.topic AND e."partition" = c."partition"
"""


# Expected-result SQL (DuckDB) for consumer_lag_age.
CONSUMER_LAG_AGE_SQL = f"""
WITH cur AS ({TABLE_SCAN_SQL}),
m AS (SELECT topic, "partition", "offset", timezone('UTC', arrival_ts) AS arrival_ts FROM topic_messages),
ends AS (SELECT topic, "partition", max(arrival_ts) AS latest_arrival FROM m GROUP BY 1, 2),
pend AS (
    SELECT c.group_id, c.topic, c."partition", count(*) AS pending, min(m.arrival_ts) AS oldest_pending
    FROM cur c JOIN m ON m.topic = c.topic AND m."partition" = c."partition" AND m."offset" >= c.committed_offset
    GROUP BY 1, 2, 3
)
SELECT c.group_id, c.topic, c."partition", coalesce(p.pending, 0) AS pending, p.oldest_pending, e.latest_arrival,
    CASE WHEN p.oldest_pending IS NULL THEN 0
         ELSE epoch(e.latest_arrival) - epoch(p.oldest_pending) END AS lag_seconds
FROM cur c JOIN ends e ON e.topic = c.topic AND e."partition" = c."partition"
LEFT JOIN pend p ON p.group_id = c.group_id AND p.topic = c.topic AND p."partition" = c."partition"
"""
