"""Traffic job: per-agent window counts, snapshot rows and running counters.

By default the counters add every sliding-window count, so each click adds size/slide
(6 for 30 s over 5 s): the running totals weigh traffic by window exposure.
``count_once=True`` feeds the tumbling counts instead, so every click adds exactly one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.decode import decode_clicks
from clickweave.operators.windows import count_snapshot, sliding_counts, tumbling_counts
from clickweave.sinks import keyed

WINDOW = "30 seconds"
SLIDE = "5 seconds"


def count_traffic(messages: DataFrame, size: str = WINDOW, slide: str = SLIDE, time_col: str = "arrival_ts") -> DataFrame:
    """Snapshot rows ``(time, keys, counts)``: clicks per agent per sliding window, stamped with its end."""
    counts = sliding_counts(decode_clicks(messages), time_col, "user_agent", size, slide)
    return count_snapshot(counts)


def counter_deltas(messages: DataFrame, count_once: bool = False, size: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Per-agent increments ``(key, delta)`` that one pass of the traffic job adds."""
    decoded = decode_clicks(messages)
    if count_once:
        counts = tumbling_counts(decoded, "arrival_ts", "user_agent", slide)
    else:
        counts = sliding_counts(decoded, "arrival_ts", "user_agent", size, slide)
    return counts.select(F.col("user_agent").alias("key"), F.col("clicks").alias("delta"))


def traffic_load(spark: SparkSession, messages: DataFrame, output: str) -> DataFrame:
    """Write the snapshot table and the counter increments of all messages; return the snapshots."""
    table = os.path.join(output, "snapshots")
    keyed.write_batch(count_traffic(messages), table, 0)
    snapshots = keyed.read_batches(spark, table).drop(keyed.BATCH)
    deltas = snapshots.select(F.col("keys").alias("key"), F.col("counts").alias("delta"))
    keyed.write_counter_deltas(deltas, os.path.join(output, "counters"), 0)
    return snapshots


def running_counters(deltas: DataFrame, seeds: DataFrame) -> DataFrame:
    """Counters ``(key, total)``: seed (0 if none) plus all deltas of the key, in one aggregation."""
    parts = seeds.select("key", F.col("seed").cast("bigint").alias("delta")).unionByName(
        deltas.select("key", F.col("delta").cast("bigint"))
    )
    return parts.groupBy("key").agg(F.sum("delta").alias("total"))


def _duck(body: str) -> str:
    from clickweave.operators.decode import DECODED_CLICKS_SQL
    from clickweave.sources.tables import COUNTER_SEEDS_SQL

    return f"WITH decoded AS ({DECODED_CLICKS_SQL}),\nseeds AS ({COUNTER_SEEDS_SQL})\n{body}"


# Expected-result SQL (DuckDB) for traffic_counters: seed plus 6 per decoded click.
TRAFFIC_COUNTERS_SQL = _duck("""
SELECT key, CAST(sum(d) AS BIGINT) AS total FROM (
    SELECT key, seed AS d FROM seeds
    UNION ALL SELECT user_agent, 6 FROM decoded
) GROUP BY key
""")

# Expected-result SQL (DuckDB) for counter_increment: seed plus 1 per decoded click.
COUNTER_INCREMENT_SQL = _duck("""
SELECT key, CAST(sum(d) AS BIGINT) AS total FROM (
    SELECT key, seed AS d FROM seeds
    UNION ALL SELECT user_agent, 1 FROM decoded
) GROUP BY key
""")
