"""Access-log reports over decoded full log records, and shipper-duplicate removal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickweave.functions.times import ntz_epoch_seconds, ntz_from_epoch_seconds, parse_click_time


def log_hour(full: DataFrame) -> F.Column:
    """The log's own time cut to the hour, when it is ``yyyy-MM-ddTHH:mm:ss.SSS`` with a real date."""
    seconds = ntz_epoch_seconds(parse_click_time(F.col("timestamp")))
    return ntz_from_epoch_seconds(F.floor(seconds / 3600) * 3600)


def status_hourly(full: DataFrame) -> DataFrame:
    """Requests and summed bytes per hour, service and status."""
    byte_count = F.when(F.col("bytes").rlike(r"\A\d+\z"), F.col("bytes").try_cast("bigint"))
    return (
        full.select(log_hour(full).alias("hour"), "service", "status", byte_count.alias("b"))
        .where(F.col("hour").isNotNull())
        .groupBy("hour", "service", "status")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("b").alias("bytes"))
    )


def error_rate(full: DataFrame) -> DataFrame:
    """Requests, server errors (status 500-599) and their share per edge host and hour."""
    is_error = F.coalesce(F.col("status").rlike(r"\A5\d\d\z"), F.lit(False)).cast("bigint")
    return (
        full.select("hostsource", log_hour(full).alias("hour"), is_error.alias("e"))
        .where(F.col("hour").isNotNull())
        .groupBy("hostsource", "hour")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("e").alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("requests"))
    )


def top_requests(full: DataFrame, n: int = 10) -> DataFrame:
    """The n most requested paths (request text before any ``?``) of each service."""
    counts = (
        full.where(F.col("request").isNotNull())
        .groupBy("service", F.substring_index(F.col("request"), "?", 1).alias("path"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    w = Window.partitionBy("service").orderBy(F.col("requests").desc(), F.col("path").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "service", "rank", "path", "requests"
    )


def dedup_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with repeated values removed, keeping the smallest (path, line_no).

    Copies are grouped by a SHA-256 digest of the text plus its length, and the first
    copy is a ``min_by`` aggregate, which reduces map-side before the shuffle.
    """
    non_blank = lines.where(~F.col("value").rlike(r"\A\s*\z"))
    first = F.min_by(F.struct("path", "line_no", "value"), F.struct("path", "line_no"))
    return (
        non_blank.groupBy(F.sha2("value", 256).alias("h"), F.length("value").alias("n"))
        .agg(first.alias("f"))
        .select("f.path", "f.line_no", "f.value")
    )


def _duck(body: str) -> str:
    from clickweave.operators.decode import DECODED_FULL_LOGS_SQL

    hour = r"""CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}')
        THEN date_trunc('hour', try_cast(replace(left("timestamp", 19), 'T', ' ') AS TIMESTAMP)) END"""
    return f"WITH full_logs AS (SELECT *, {hour} AS hour FROM ({DECODED_FULL_LOGS_SQL}))\n{body}"


# Expected-result SQL (DuckDB) for access_log_status_hourly.
STATUS_HOURLY_SQL = _duck(r"""
SELECT hour, service, status, count(*) AS requests,
    CAST(sum(CASE WHEN regexp_full_match(bytes, '\d+') THEN try_cast(bytes AS BIGINT) END) AS BIGINT) AS bytes
FROM full_logs WHERE hour IS NOT NULL GROUP BY 1, 2, 3
""")

# Expected-result SQL (DuckDB) for access_log_error_rate.
ERROR_RATE_SQL = _duck(r"""
SELECT hostsource, hour, count(*) AS requests,
    CAST(sum(CASE WHEN regexp_full_match(status, '5\d\d') THEN 1 ELSE 0 END) AS BIGINT) AS errors,
    sum(CASE WHEN regexp_full_match(status, '5\d\d') THEN 1 ELSE 0 END) / count(*) AS error_rate
FROM full_logs WHERE hour IS NOT NULL GROUP BY 1, 2
""")

# Expected-result SQL (DuckDB) for top_requests.
TOP_REQUESTS_SQL = _duck("""
SELECT service, CAST(rank AS INTEGER) AS rank, path, requests FROM (
    SELECT *, row_number() OVER (PARTITION BY service ORDER BY requests DESC, path) AS rank FROM (
        SELECT service, split_part(request, '?', 1) AS path, count(*) AS requests
        FROM full_logs WHERE request IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 10
""")

# Expected-result SQL (DuckDB) for access_log_dedup.
ACCESS_LOG_DEDUP_SQL = r"""
SELECT path, line_no, value FROM (
    SELECT *, row_number() OVER (PARTITION BY value ORDER BY path, line_no) AS rn FROM log_lines
    WHERE NOT regexp_full_match(value, '\s*')
) WHERE rn = 1
"""
