"""Traffic reports over decoded or accepted clicks: rankings, sketches, lags and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickweave.functions.net import url_host
from clickweave.functions.params import param_map
from clickweave.functions.times import elapsed_days, utc_date, utc_hour, utc_wall_seconds, utc_wall_time
from clickweave.schemas import ARRIVAL_ORDER


def top_n_per_group(counts: DataFrame, group: list[str], order_desc: str, tie_asc: str, n: int) -> DataFrame:
    """Rows ranked 1..n within each group by ``order_desc`` descending, ties by ``tie_asc``.

    ``row_number() <= n`` lets Spark insert a per-partition group limit before the
    shuffle, so only n candidates per group and map task move.
    """
    w = Window.partitionBy(*group).orderBy(F.col(order_desc).desc(), F.col(tie_asc).asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def agent_top5_hourly(decoded: DataFrame, n: int = 5) -> DataFrame:
    """The n agents with most clicks in each UTC hour of arrival."""
    counts = (
        decoded.where(F.col("user_agent").isNotNull())
        .groupBy(utc_hour(F.col("arrival_ts")).alias("hour"), "user_agent")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    return top_n_per_group(counts, ["hour"], "clicks", "user_agent", n).select("hour", "rank", "user_agent", "clicks")


def heavy_agents(decoded: DataFrame, share: float = 0.01) -> DataFrame:
    """Agents sending at least ``share`` of all decoded clicks, with their click counts.

    One partially aggregated pass counts clicks per agent (the null agent included, so
    the counts sum to the total); the total is then a scalar over that small result.
    The counts are exact, which is within any allowed error.
    """
    counts = decoded.groupBy("user_agent").agg(F.count(F.lit(1)).alias("clicks_est")).persist()
    total = counts.agg(F.sum("clicks_est").alias("n")).first()["n"] or 0
    return counts.where(F.col("user_agent").isNotNull() & (F.col("clicks_est") >= F.lit(share * total)))


def click_lag_seconds(clicks: DataFrame) -> F.Column:
    """Seconds from the normalized click time to arrival (UTC wall time), as a double."""
    return F.timestamp_diff("MICROSECOND", F.col("timestamp"), utc_wall_time(F.col("arrival_ts"))) / 1e6


def click_lag_percentiles(accepted: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per topic: clicks and approximate p50, p95, p99 of the arrival lag in seconds."""
    pct = F.percentile_approx(click_lag_seconds(accepted), [0.5, 0.95, 0.99], accuracy)
    return accepted.groupBy("topic").agg(F.count(F.lit(1)).alias("clicks"), pct.alias("p")).select(
        "topic", "clicks", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99")
    )


def click_lag_days(accepted: DataFrame) -> DataFrame:
    """Signed whole days from each click's own time to its arrival."""
    return accepted.select(
        "topic", "partition", "offset",
        elapsed_days(F.col("timestamp"), utc_wall_seconds(F.col("arrival_ts"))).alias("lag_days"),
    )


def late_clicks(accepted: DataFrame, late_s: int = 3600, ahead_s: int = 60) -> DataFrame:
    """Clicks arriving more than ``late_s`` after their time (late) or claiming a time over ``ahead_s`` after arrival (ahead)."""
    arrival = utc_wall_seconds(F.col("arrival_ts"))
    lateness = F.timestamp_diff("SECOND", F.col("timestamp"), arrival)
    return (
        accepted.select("topic", "partition", "offset", "fp_id", "timestamp", arrival.alias("arrival"),
                        lateness.alias("lateness_s"))
        .withColumn("kind", F.when(F.col("lateness_s") > late_s, "late").when(F.col("lateness_s") < -ahead_s, "ahead"))
        .where(F.col("kind").isNotNull())
    )


def campaign_daily_clicks(accepted: DataFrame) -> DataFrame:
    """Clicks and distinct visitors per click date and canonical campaign id."""
    return accepted.groupBy(F.to_date("timestamp").alias("day"), "campaign_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.countDistinct("fp_id").alias("visitors")
    )


def referrer_hosts(accepted: DataFrame) -> DataFrame:
    """Clicks and distinct visitors per referring host (null for no usable host)."""
    return accepted.groupBy(url_host(F.col("referrer")).alias("host")).agg(
        F.count(F.lit(1)).alias("clicks"), F.countDistinct("fp_id").alias("visitors")
    )


def http_param_keys(accepted: DataFrame) -> DataFrame:
    """Per decoded parameter name: clicks holding it and the number of distinct values."""
    kv = accepted.select(F.explode(param_map(F.col("http_params"))).alias("param", "value"))
    return kv.groupBy("param").agg(F.count(F.lit(1)).alias("clicks"), F.countDistinct("value").alias("distinct_values"))


def country_city_visitors(accepted: DataFrame) -> DataFrame:
    """Distinct visitors and clicks per (country, city), exact text."""
    return accepted.groupBy("country", "city").agg(
        F.countDistinct("fp_id").alias("visitors"), F.count(F.lit(1)).alias("clicks")
    )


def dedup_clicks(accepted: DataFrame) -> DataFrame:
    """One row per canonical click id: the first-arriving copy and the number of copies.

    ``min_by`` over the arrival key reduces map-side, so many copies of one click id
    never meet in a single task.
    """
    key = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    first = F.min_by(F.struct("topic", "partition", "offset", "timestamp", "fp_id"), key)
    return accepted.groupBy("click_id").agg(first.alias("f"), F.count(F.lit(1)).alias("copies")).select(
        "click_id", "f.topic", "f.partition", "f.offset", "f.timestamp", "f.fp_id", "copies"
    )


def resent_messages(messages: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """Messages whose exact value repeats within a topic, numbered in arrival order.

    Copies are grouped by a SHA-256 digest of the value, so the shuffle carries 32 bytes
    per message instead of the text. Numbering never ranks a whole group in one task:
    per-hour copy counts (a small, partially aggregated table) give each hour's starting
    number, and rows are ranked only within their (group, arrival hour).
    """
    digest = F.sha2(F.col("value"), 256)
    base = messages.where(F.col("value").isNotNull() & (F.col("value") != "")).select(
        *ARRIVAL_ORDER, digest.alias("h"), F.floor(F.unix_seconds("arrival_ts") / bucket_s).alias("bucket")
    )
    per_bucket = base.groupBy("topic", "h", "bucket").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("topic", "h")
    starts = (
        per_bucket.withColumn("copies", F.sum("n").over(group))
        .where(F.col("copies") > 1)
        .withColumn("before", F.coalesce(
            F.sum("n").over(group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .select("topic", "h", "bucket", "copies", "before")
    )
    # Written out so the join below partitions by (topic, h, bucket): joined straight from
    # the window above, it would keep the (topic, h) partitioning and rank a hot group in
    # one task.
    from clickweave.sinks.staging import stage

    starts = stage(messages.sparkSession, starts, "resent_starts")
    within = Window.partitionBy("topic", "h", "bucket").orderBy(*[F.col(c) for c in ARRIVAL_ORDER])
    return (
        base.join(starts, ["topic", "h", "bucket"])
        .withColumn("copy_no", (F.col("before") + F.row_number().over(within)).cast("int"))
        .select("topic", "partition", "offset", "copy_no", "copies")
    )


def agent_trend_fit(decoded: DataFrame, min_clicks: int = 100) -> DataFrame:
    """Least-squares daily click trend per agent with at least ``min_clicks`` clicks.

    Days run from the first to the last arrival date of the whole input (d = 0, 1, ...)
    and days without clicks count as 0. The fit uses closed-form sums over the days
    that have clicks, so no dense day grid is built; the day range comes from the
    (small, persisted) daily counts rather than a second pass over the clicks.
    """
    day = utc_date(F.col("arrival_ts"))
    per_day = decoded.groupBy("user_agent", day.alias("day")).agg(F.count(F.lit(1)).cast("double").alias("y")).persist()
    bounds = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if bounds["lo"] is None:
        return decoded.sparkSession.createDataFrame([], "user_agent string, days int, slope double, intercept double, r2 double")
    lo, n_days = bounds["lo"], (bounds["hi"] - bounds["lo"]).days + 1
    daily = per_day.where(F.col("user_agent").isNotNull()).select(
        "user_agent", F.datediff("day", F.lit(lo)).alias("d"), "y"
    )
    sums = daily.groupBy("user_agent").agg(
        F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("y")).alias("syy"), F.sum(F.col("d") * F.col("y")).alias("sdy")
    ).where(F.col("sy") >= min_clicks)
    n = float(n_days)
    sd = n * (n - 1) / 2.0
    sdd = (n - 1) * n * (2 * n - 1) / 6.0
    denom = n * sdd - sd * sd
    slope = F.lit(0.0) if denom == 0 else (F.lit(n) * F.col("sdy") - F.lit(sd) * F.col("sy")) / F.lit(denom)
    out = sums.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.lit(sd)) / F.lit(n))
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.lit(n)
    ssr = (
        F.col("syy") - 2 * F.col("intercept") * F.col("sy") - 2 * F.col("slope") * F.col("sdy")
        + F.lit(n) * F.col("intercept") * F.col("intercept") + 2 * F.col("intercept") * F.col("slope") * F.lit(sd)
        + F.col("slope") * F.col("slope") * F.lit(sdd)
    )
    r2 = F.when(F.abs(sst) > 1e-9 * F.greatest(F.lit(1.0), F.col("syy").cast("double")), 1 - ssr / sst)
    return out.select("user_agent", F.lit(n_days).cast("int").alias("days"), "slope", "intercept", r2.alias("r2"))


# Agent text that marks automated clients: monitors, crawlers, scripts and headless browsers.
BOT_AGENT_PATTERN = r"(?i)(bot|crawl|spider|monitor|uptime|slurp|curl|wget|python|java/|go-http|headless|scrapy|httpclient|check)"


def bot_visitor_scoring(accepted: DataFrame) -> DataFrame:
    """Score each fingerprint in [0, 1] by how automated its traffic looks.

    Signals, all from aggregations per fingerprint (no per-visitor sorting): a bot-like
    agent, round-the-clock activity (distinct hours of day), activity on many days,
    a high click rate per active day, and missing referrers.
    """
    per_fp = accepted.groupBy("fp_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.countDistinct(F.to_date("timestamp")).alias("active_days"),
        F.countDistinct(F.hour("timestamp")).alias("hours_of_day"),
        F.max(F.coalesce(F.col("user_agent").rlike(BOT_AGENT_PATTERN), F.lit(False)).cast("int")).alias("bot_agent"),
        F.avg((F.coalesce(F.col("referrer"), F.lit("")) == "").cast("double")).alias("no_referrer_share"),
    )
    rate = F.col("clicks") / F.col("active_days")
    score = (
        0.4 * F.col("bot_agent")
        + 0.25 * (F.col("hours_of_day") / 24.0)
        + 0.15 * F.least(F.lit(1.0), F.col("active_days") / 20.0)
        + 0.1 * F.least(F.lit(1.0), rate / 50.0)
        + 0.1 * F.col("no_referrer_share")
    )
    return per_fp.select(
        "fp_id", "clicks", "active_days", "hours_of_day", (F.col("bot_agent") == 1).alias("bot_agent"),
        "no_referrer_share", F.round(score, 4).alias("score"),
    )


def _duck(body: str) -> str:
    from clickweave.operators.decode import DECODED_CLICKS_SQL
    from clickweave.operators.normalize import ACCEPTED_CLICKS_SQL

    return f"WITH decoded AS ({DECODED_CLICKS_SQL}),\naccepted AS ({ACCEPTED_CLICKS_SQL})\n{body}"


# Expected-result SQL (DuckDB) for agent_top5_hourly.
AGENT_TOP5_HOURLY_SQL = _duck("""
SELECT hour, CAST(rank AS INTEGER) AS rank, user_agent, clicks FROM (
    SELECT hour, user_agent, clicks, row_number() OVER (PARTITION BY hour ORDER BY clicks DESC, user_agent) AS rank
    FROM (SELECT date_trunc('hour', arrival_ts) AS hour, user_agent, count(*) AS clicks
          FROM decoded WHERE user_agent IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 5
""")

# Expected-result SQL (DuckDB) for click_lag_days.
CLICK_LAG_DAYS_SQL = _duck("""
SELECT topic, "partition", "offset",
    CAST(date_sub('day', "timestamp", date_trunc('second', arrival_ts)) AS INTEGER) AS lag_days
FROM accepted
""")

# Expected-result SQL (DuckDB) for late_clicks.
LATE_CLICKS_SQL = _duck("""
SELECT * FROM (
    SELECT topic, "partition", "offset", fp_id, "timestamp", date_trunc('second', arrival_ts) AS arrival,
        date_diff('second', "timestamp", date_trunc('second', arrival_ts)) AS lateness_s,
        CASE WHEN date_diff('second', "timestamp", date_trunc('second', arrival_ts)) > 3600 THEN 'late'
             WHEN date_diff('second', "timestamp", date_trunc('second', arrival_ts)) < -60 THEN 'ahead' END AS kind
    FROM accepted
) WHERE kind IS NOT NULL
""")

# Expected-result SQL (DuckDB) for campaign_daily_clicks.
CAMPAIGN_DAILY_CLICKS_SQL = _duck("""
SELECT CAST("timestamp" AS DATE) AS day, campaign_id, count(*) AS clicks, count(DISTINCT fp_id) AS visitors
FROM accepted GROUP BY 1, 2
""")

# Expected-result SQL (DuckDB) for country_city_visitors.
COUNTRY_CITY_VISITORS_SQL = _duck("""
SELECT country, city, count(DISTINCT fp_id) AS visitors, count(*) AS clicks FROM accepted GROUP BY 1, 2
""")

# Expected-result SQL (DuckDB) for referrer_hosts.
REFERRER_HOSTS_SQL = _duck(r"""
, hosts AS (
    SELECT fp_id, regexp_extract(referrer, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)(?:[/?#]|$)', 1) AS authority,
        coalesce(regexp_matches(referrer, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)(?:[/?#]|$)'), false) AS ok
    FROM accepted
), stripped AS (
    SELECT fp_id, ok, regexp_replace(authority, '^.*@', '') AS hp FROM hosts
)
SELECT CASE WHEN ok AND h <> '' THEN h END AS host, count(*) AS clicks, count(DISTINCT fp_id) AS visitors
FROM (SELECT fp_id, ok, lower(CASE WHEN starts_with(hp, '[') THEN regexp_extract(hp, '^(\[[^\]]*\])', 1)
                                  ELSE regexp_replace(hp, ':[0-9]*$', '') END) AS h FROM stripped)
GROUP BY 1
""")

# Expected-result SQL (DuckDB) for dedup_clicks.
DEDUP_CLICKS_SQL = _duck("""
SELECT click_id, topic, "partition", "offset", "timestamp", fp_id, copies FROM (
    SELECT *, row_number() OVER (PARTITION BY click_id ORDER BY arrival_ts, topic, "partition", "offset") AS rn,
        count(*) OVER (PARTITION BY click_id) AS copies
    FROM accepted
) WHERE rn = 1
""")

# Expected-result SQL (DuckDB) for resent_messages.
RESENT_MESSAGES_SQL = """
SELECT topic, "partition", "offset", CAST(copy_no AS INTEGER) AS copy_no, copies FROM (
    SELECT topic, "partition", "offset",
        row_number() OVER (PARTITION BY topic, value ORDER BY arrival_ts, topic, "partition", "offset") AS copy_no,
        count(*) OVER (PARTITION BY topic, value) AS copies
    FROM topic_messages WHERE value IS NOT NULL AND value <> ''
) WHERE copies > 1
"""

# Expected-result SQL (DuckDB) for agent_trend_fit over a dense day grid.
AGENT_TREND_FIT_SQL = _duck("""
, days AS (
    SELECT CAST(arrival_ts AS DATE) AS d0, user_agent FROM decoded WHERE user_agent IS NOT NULL
), bounds AS (SELECT min(CAST(arrival_ts AS DATE)) AS lo, max(CAST(arrival_ts AS DATE)) AS hi FROM decoded),
busy AS (SELECT user_agent FROM days GROUP BY 1 HAVING count(*) >= 100),
grid AS (
    SELECT b.user_agent, CAST(g.i AS DOUBLE) AS d
    FROM busy b, bounds, range(0, date_diff('day', bounds.lo, bounds.hi) + 1) AS g(i)
),
counts AS (
    SELECT user_agent, CAST(date_diff('day', (SELECT lo FROM bounds), d0) AS DOUBLE) AS d, count(*) AS y
    FROM days GROUP BY 1, 2
),
dense AS (
    SELECT g.user_agent, g.d, CAST(coalesce(c.y, 0) AS DOUBLE) AS y
    FROM grid g LEFT JOIN counts c ON c.user_agent = g.user_agent AND c.d = g.d
)
SELECT user_agent, CAST(count(*) AS INTEGER) AS days, regr_slope(y, d) AS slope, regr_intercept(y, d) AS intercept,
    CASE WHEN var_pop(y) > 0 THEN regr_r2(y, d) END AS r2
FROM dense GROUP BY 1
""")
