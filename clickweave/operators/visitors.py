"""Visitor-level views: sessions, daily counts, retention, accounts and identity clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickweave.operators.components import connected_components
from clickweave.schemas import ARRIVAL_ORDER
from clickweave.sinks.staging import stage


def _sessionize(df: DataFrame, group: list[str], start: str, end: str, gap_s: int) -> DataFrame:
    """Merge time-ordered intervals of each group whose gap is at most ``gap_s`` seconds."""
    w = Window.partitionBy(*group).orderBy(start, end)
    prev_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(prev_end.isNull() | (F.timestamp_diff("MICROSECOND", prev_end, F.col(start)) > gap_s * 1_000_000), 1).otherwise(0)
    return df.withColumn("_new", new).withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))


def visitor_sessions(accepted: DataFrame, gap_s: int = 1800, chunk_s: int = 300) -> DataFrame:
    """Sessions per fingerprint: clicks ordered by click time, split where the gap exceeds ``gap_s``.

    Two levels keep a hot fingerprint from sorting all its clicks in one task: clicks of
    one chunk (at most five minutes, and never longer than the gap) belong together and
    are aggregated first; the chunks of each fingerprint are then merged by the gap rule.
    """
    secs = F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("timestamp"))
    chunk = F.floor(secs / min(chunk_s, gap_s)).alias("chunk")
    level1 = accepted.groupBy("fp_id", chunk).agg(
        F.min("timestamp").alias("s"), F.max("timestamp").alias("e"), F.count(F.lit(1)).alias("n"))
    level2 = _sessionize(level1, ["fp_id"], "s", "e", gap_s)
    return level2.groupBy("fp_id", "_sid").agg(
        F.min("s").alias("session_start"), F.max("e").alias("session_end"), F.sum("n").alias("clicks")
    ).select("fp_id", "session_start", "session_end", "clicks")


def daily_visitors(enriched: DataFrame) -> DataFrame:
    """Per click date: clicks, distinct visitors, and distinct visitors first seen that date."""
    visitors = enriched.groupBy(F.to_date("timestamp").alias("day"), "fp_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.max(F.to_date("first_seen")).alias("first_day"))
    return visitors.groupBy("day").agg(
        F.sum("clicks").alias("clicks"),
        F.count("fp_id").alias("visitors"),
        F.count(F.when(F.col("first_day") == F.col("day"), F.col("fp_id"))).alias("new_visitors"),
    )


def approx_daily_visitors(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct fingerprints per click date (HyperLogLog++)."""
    return accepted.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("fp_id", rsd).cast("double").alias("approx_visitors")
    )


def daily_retention(enriched: DataFrame) -> DataFrame:
    """Per first-seen date and day number (active >= 0): distinct visitors and clicks."""
    return (
        enriched.where(F.col("active") >= 0)
        .groupBy(F.to_date("first_seen").alias("cohort_day"), F.col("active").alias("day_n"))
        .agg(F.countDistinct("fp_id").alias("visitors"), F.count(F.lit(1)).alias("clicks"))
    )


def user_key(username: F.Column) -> F.Column:
    """User name compared case-insensitively after trimming white space; null when empty."""
    trimmed = F.regexp_replace(username, r"(?U)\A\s+|\s+\z", "")
    return F.when(trimmed != "", F.lower(trimmed))


def visitor_account_latest(visitors: DataFrame) -> DataFrame:
    """Current account per user: the last-arriving event's details, events and distinct devices."""
    rows = visitors.withColumn("user", user_key(F.col("username"))).where(F.col("user").isNotNull())
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    latest = F.max_by(F.struct("fp_id", "email", "phone", "register_time"), order)
    return rows.groupBy("user").agg(
        latest.alias("l"), F.count(F.lit(1)).alias("events"), F.countDistinct("fp_id").alias("devices")
    ).select("user", "l.fp_id", "l.email", "l.phone", "l.register_time", "events", "devices")


def account_updates(visitors: DataFrame) -> DataFrame:
    """One load's account rows per user: its last-arriving event's details and its event count."""
    rows = visitors.withColumn("user", user_key(F.col("username"))).where(F.col("user").isNotNull())
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    latest = F.max_by(F.struct("fp_id", "email", "phone", "register_time", order.alias("last_arrival")), order)
    return rows.groupBy("user").agg(latest.alias("l"), F.count(F.lit(1)).alias("events")).select("user", "l.*", "events")


def account_devices(visitors: DataFrame) -> DataFrame:
    """Distinct (user, fp_id) pairs of one load, the set the device counts come from."""
    rows = visitors.withColumn("user", user_key(F.col("username"))).where(F.col("user").isNotNull())
    return rows.where(F.col("fp_id").isNotNull()).select("user", "fp_id").distinct()


def merge_accounts(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert a load's account rows: the later arrival wins, event counts add."""
    if current is None:
        return updates
    both = current.unionByName(updates)
    last = F.max_by(F.struct("fp_id", "email", "phone", "register_time", "last_arrival"), F.col("last_arrival"))
    return both.groupBy("user").agg(last.alias("l"), F.sum("events").alias("events")).select("user", "l.*", "events")


PROFILE_COLUMNS = ("fp_id", "last_click_id", "last_timestamp", "user_agent", "country", "city", "os", "browser",
                   "language", "clicks")


def profile_updates(accepted: DataFrame) -> DataFrame:
    """One load's profile rows per fingerprint: its last-arriving click and its click count."""
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    last = F.max_by(
        F.struct(F.col("click_id").alias("last_click_id"), F.col("timestamp").alias("last_timestamp"),
                 "user_agent", "country", "city", "os", "browser", "language", order.alias("last_arrival")),
        order,
    )
    return accepted.groupBy("fp_id").agg(last.alias("l"), F.count(F.lit(1)).alias("clicks")).select(
        "fp_id", "l.*", "clicks"
    )


def merge_profiles(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert a load's profile rows into the profile table: the later arrival wins, clicks add."""
    if current is None:
        return updates
    both = current.unionByName(updates)
    last = F.max_by(F.struct(*[c for c in both.columns if c not in ("fp_id", "clicks")]), F.col("last_arrival"))
    return both.groupBy("fp_id").agg(last.alias("l"), F.sum("clicks").alias("clicks")).select("fp_id", "l.*", "clicks")


def identity_edges(visitors: DataFrame) -> DataFrame:
    """Distinct (fp_id, user) pairs from visitor events with a fingerprint and a user name."""
    return (
        visitors.where(F.col("fp_id").isNotNull())
        .select("fp_id", user_key(F.col("username")).alias("user"))
        .where(F.col("user").isNotNull())
        .distinct()
    )


def identity_clusters(visitors: DataFrame) -> DataFrame:
    """Connected groups of fingerprints linked through shared user names.

    Fingerprints and users are the nodes of one graph. Marks keep them apart and put
    fingerprints first, so the least node of a group is its least fingerprint.
    """
    edges = identity_edges(visitors)
    links = edges.select(F.concat(F.lit("f"), "fp_id").alias("a"), F.concat(F.lit("u"), "user").alias("b"))
    found = connected_components(links).where(F.col("node").startswith("f"))
    labels = found.select(F.substring("node", 2, 2**30).alias("fp_id"), F.substring("component", 2, 2**30).alias("cluster_id"))
    sizes = stage(visitors.sparkSession, labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size")), "cluster_sizes")
    # Written first, the join can be split where a cluster has very many members.
    return labels.join(sizes, "cluster_id").select("fp_id", "cluster_id", "cluster_size")


def _duck_enriched(body: str) -> str:
    from clickweave.operators.first_seen import ENRICHED_WITH_FIRST_SEEN_SQL

    return f"WITH enriched AS ({ENRICHED_WITH_FIRST_SEEN_SQL})\n{body}"


# Expected-result SQL (DuckDB) for daily_visitors.
DAILY_VISITORS_SQL = _duck_enriched("""
SELECT CAST("timestamp" AS DATE) AS day, count(*) AS clicks, count(DISTINCT fp_id) AS visitors,
    count(DISTINCT CASE WHEN CAST(first_seen AS DATE) = CAST("timestamp" AS DATE) THEN fp_id END) AS new_visitors
FROM enriched GROUP BY 1
""")

# Expected-result SQL (DuckDB) for daily_retention.
DAILY_RETENTION_SQL = _duck_enriched("""
SELECT CAST(first_seen AS DATE) AS cohort_day, active AS day_n, count(DISTINCT fp_id) AS visitors, count(*) AS clicks
FROM enriched WHERE active >= 0 GROUP BY 1, 2
""")


def _duck_accepted(body: str) -> str:
    from clickweave.operators.normalize import ACCEPTED_CLICKS_SQL

    return f"WITH accepted AS ({ACCEPTED_CLICKS_SQL})\n{body}"


# Expected-result SQL (DuckDB) for visitor_sessions.
VISITOR_SESSIONS_SQL = _duck_accepted("""
, marked AS (
    SELECT fp_id, "timestamp",
        CASE WHEN lag("timestamp") OVER (PARTITION BY fp_id ORDER BY "timestamp") IS NULL
              OR date_diff('second', lag("timestamp") OVER (PARTITION BY fp_id ORDER BY "timestamp"), "timestamp") > 1800
             THEN 1 ELSE 0 END AS new_session
    FROM accepted
), numbered AS (
    SELECT fp_id, "timestamp", sum(new_session) OVER (PARTITION BY fp_id ORDER BY "timestamp"
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM marked
)
SELECT fp_id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS clicks
FROM numbered GROUP BY fp_id, sid
""")


def _duck_visitors(body: str) -> str:
    from clickweave.operators.decode import DECODED_VISITORS_SQL

    return f"WITH visitors AS ({DECODED_VISITORS_SQL})\n{body}"


# Expected-result SQL (DuckDB) for visitor_account_latest.
VISITOR_ACCOUNT_LATEST_SQL = _duck_visitors(r"""
, rows AS (
    SELECT *, lower(regexp_replace(username, '^\s+|\s+$', '', 'g')) AS "user" FROM visitors
), kept AS (SELECT * FROM rows WHERE "user" <> '')
SELECT "user",
    arg_max_null(fp_id, (arrival_ts, topic, "partition", "offset")) AS fp_id,
    arg_max_null(email, (arrival_ts, topic, "partition", "offset")) AS email,
    arg_max_null(phone, (arrival_ts, topic, "partition", "offset")) AS phone,
    arg_max_null(register_time, (arrival_ts, topic, "partition", "offset")) AS register_time,
    count(*) AS events, count(DISTINCT fp_id) AS devices
FROM kept GROUP BY "user"
""")
