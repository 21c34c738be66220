"""Crediting events to the latest click before them, matched by visitor and time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickweave.functions.times import ntz_epoch_seconds, parse_click_time
from clickweave.operators.first_seen import arrival_key
from clickweave.sinks.staging import stage


def latest_before(points: DataFrame, key: str, spans: Sequence[int] = (300, 288), reach: int = Window.currentRow) -> DataFrame:
    """Points ``(key, at, value)`` with ``found``, the last non-null value of their key at or before ``at``.

    Keys are not null. ``at`` is a whole number, at most one point for each key and number. Numbers are looked through in spans of
    ``spans[0]``, then whatever precedes a span in spans of so many spans, and so on, so that no task sorts more
    than one span of a key. Seconds in spans of 300, then 288, are sorted by five minutes, days and the days of a key.
    """
    earlier = lambda *group: Window.partitionBy(key, *group).orderBy("at").rowsBetween(Window.unboundedPreceding, reach)
    if not spans:
        return points.withColumn("found", F.last("value", ignorenulls=True).over(earlier()))
    own = points.withColumn("span", F.floor(F.col("at") / spans[0]))
    own = own.withColumn("found", F.last("value", ignorenulls=True).over(earlier("span")))
    last = F.max_by("value", F.when(F.col("value").isNotNull(), F.col("at"))).alias("value")
    wide = own.groupBy(key, F.col("span").alias("at")).agg(last)
    before = latest_before(wide, key, spans[1:], reach=-1).select(key, F.col("at").alias("span"), F.col("found").alias("before"))
    return own.join(before, [key, "span"], "left").withColumn("found", F.coalesce("found", "before")).drop("span", "before")


def attribute_logins(visitors: DataFrame, clicks: DataFrame) -> DataFrame:
    """Each login with the click its visitor made last at or before it: ``click_id``, ``campaign_id`` and ``clicked_at``.

    ``visitors`` are decoded visitor events, of which those with a valid ``login_time`` are logins, and
    ``clicks`` accepted clicks. Of clicks in the same second the last to arrive counts. The three columns are null
    where no click qualifies. Clicks and logins of one visitor and second are reduced to one point first, so
    a busy visitor adds at most one point for each second.
    """
    spark = visitors.sparkSession
    logins = visitors.select("topic", "partition", "offset", "fp_id", parse_click_time(F.col("login_time")).alias("login_time"))
    logins = stage(spark, logins.where(F.col("login_time").isNotNull()).withColumn("at", ntz_epoch_seconds(F.col("login_time"))), "logins")
    credited = F.struct("click_id", "campaign_id", F.col("timestamp").alias("clicked_at"))
    clicked = clicks.groupBy("fp_id", ntz_epoch_seconds(F.col("timestamp")).alias("at")).agg(F.max_by(credited, arrival_key()).alias("value"))
    asked = logins.where(F.col("fp_id").isNotNull()).select("fp_id", "at", F.lit(None).cast(clicked.schema["value"].dataType).alias("value")).distinct()
    points = clicked.unionByName(asked).groupBy("fp_id", "at").agg(F.max("value").alias("value"), F.count_if(F.col("value").isNull()).alias("asked"))
    found = latest_before(stage(spark, points, "clicks_and_logins"), "fp_id").where("asked > 0 and found is not null")
    # Written first, the join can be split where a visitor has very many logins.
    found = stage(spark, found.select("fp_id", "at", "found.*"), "credited_clicks")
    return logins.join(found, ["fp_id", "at"], "left").select(
        "topic", "partition", "offset", "fp_id", "login_time", "click_id", "campaign_id", "clicked_at")


def _duck_logins() -> str:
    from clickweave.operators.decode import DECODED_VISITORS_SQL
    from clickweave.operators.normalize import ACCEPTED_CLICKS_SQL, duck_click_time

    return f"""
WITH accepted AS ({ACCEPTED_CLICKS_SQL}),
logins AS (
    SELECT topic, "partition", "offset", fp_id, {duck_click_time('login_time')} AS login_time FROM ({DECODED_VISITORS_SQL})
),
ranked AS (
    SELECT l.*, a.click_id, a.campaign_id, a."timestamp" AS clicked_at, row_number() OVER (
        PARTITION BY l.topic, l."partition", l."offset"
        ORDER BY a."timestamp" DESC NULLS LAST, a.arrival_ts DESC, a.topic DESC, a."partition" DESC, a."offset" DESC) AS rn
    FROM logins l LEFT JOIN accepted a ON a.fp_id = l.fp_id AND a."timestamp" <= l.login_time
    WHERE l.login_time IS NOT NULL
)
SELECT topic, "partition", "offset", fp_id, login_time, click_id, campaign_id, clicked_at FROM ranked WHERE rn = 1
"""


# Expected-result SQL (DuckDB) for attribute_logins.
ATTRIBUTE_LOGINS_SQL = _duck_logins()
