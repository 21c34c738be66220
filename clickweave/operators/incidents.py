"""Which visitors met server errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.times import parse_click_time
from clickweave.operators.decode import decode_access_logs
from clickweave.sinks.staging import stage


def failed_requests(lines: DataFrame) -> DataFrame:
    """``(address, agent, errors, first_error, last_error)`` of the requests in full log lines that ended in a server error.

    Equal lines are one request. Lines without a valid time are left out.
    """
    decoded = decode_access_logs(lines, full=True, keep=("value",))
    failed = decoded.where(F.col("status").rlike(r"\A5[0-9][0-9]\z")).select(
        "value", F.col("remote_addr").alias("address"), "agent", parse_click_time(F.col("timestamp")).alias("at"))
    once = failed.where(F.col("at").isNotNull()).distinct()
    return once.groupBy("address", "agent").agg(F.count("*").alias("errors"), F.min("at").alias("first_error"), F.max("at").alias("last_error"))


def visitors_hit_by_errors(clicks: DataFrame, lines: DataFrame) -> DataFrame:
    """Visitors with the number of failed requests sent from an address and agent that they clicked from.

    Requests are added up for each address and agent before they meet visitors, so a pair of values that many
    requests and many visitors share gives one row for each visitor. The sums are written first, which
    lets Spark send them whole to the visitors or split the join.
    """
    spark = clicks.sparkSession
    requests = stage(spark, failed_requests(lines).where("address is not null and agent is not null"), "failed_requests")
    seen = clicks.select("fp_id", F.col("public_ip").alias("address"), F.col("user_agent").alias("agent")).distinct()
    return seen.join(requests, ["address", "agent"]).groupBy("fp_id").agg(
        F.sum("errors").alias("errors"), F.min("first_error").alias("first_error"), F.max("last_error").alias("last_error"))


def _duck_hit() -> str:
    from clickweave.operators.decode import DECODED_FULL_LOGS_SQL
    from clickweave.operators.normalize import ACCEPTED_CLICKS_SQL, duck_click_time

    return f"""
WITH seen AS (SELECT DISTINCT fp_id, public_ip, user_agent FROM ({ACCEPTED_CLICKS_SQL})),
failed AS (
    SELECT DISTINCT l.value, f.remote_addr, f.agent, {duck_click_time('f."timestamp"')} AS seen_at
    FROM ({DECODED_FULL_LOGS_SQL}) f JOIN log_lines l ON l.path = f.path AND l.line_no = f.line_no
    WHERE regexp_full_match(f.status, '5[0-9][0-9]')
)
SELECT fp_id, count(DISTINCT value) AS errors, min(seen_at) AS first_error, max(seen_at) AS last_error
FROM seen JOIN failed ON public_ip = remote_addr AND user_agent = agent WHERE seen_at IS NOT NULL GROUP BY fp_id
"""


# Expected-result SQL (DuckDB) for visitors_hit_by_errors.
VISITORS_HIT_BY_ERRORS_SQL = _duck_hit()
