"""Which clicks advertisers pay for: one per visitor and campaign in a period, copies free."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.times import ntz_epoch_seconds
from clickweave.operators.first_seen import arrival_key
from clickweave.operators.traffic_stats import _duck
from clickweave.sinks.staging import stage

POSITION = ["topic", "partition", "offset"]


def charged_points(points: DataFrame, period: int) -> DataFrame:
    """Of points ``(fp_id, campaign_id, at, ...)``, those at least ``period`` after the charged one before them.

    Whether a point is charged depends on all charged ones before it, so each visitor's points for a campaign
    are passed in order of ``at`` (seconds, at most one point for each). Tasks hold one batch and the last charged time.
    """

    def charge(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        payer, last = None, 0
        for rows in batches:
            charged = []
            for who, at in zip(zip(rows["fp_id"], rows["campaign_id"]), rows["at"]):
                charged.append(who != payer or at - last >= period)
                if charged[-1]:
                    payer, last = who, at
            yield rows[charged]

    ordered = points.repartition("fp_id", "campaign_id").sortWithinPartitions("fp_id", "campaign_id", "at")
    return ordered.mapInPandas(charge, points.schema)


def charge_clicks(accepted: DataFrame, period: int = 24 * 3600) -> DataFrame:
    """Every accepted click with its ``verdict``: ``charged``, ``repeated`` or ``resent``.

    Later copies of a click id are resent. Other clicks are judged in order of their own time, then of arrival:
    one less than ``period`` seconds after a charged click of its visitor and campaign is repeated. A visitor's
    clicks for a campaign are reduced to the first of each second before they are put in order.
    """
    spark = accepted.sparkSession
    clicks = stage(spark, accepted.select("arrival_ts", *POSITION, "click_id", "campaign_id", "fp_id", "timestamp"), "clicks_to_charge")
    first = F.min_by(F.struct("arrival_ts", *POSITION, "campaign_id", "fp_id", "timestamp"), arrival_key())
    originals = stage(spark, clicks.groupBy("click_id").agg(first.alias("first")).select("first.*"), "original_clicks")
    seconds = originals.groupBy("fp_id", "campaign_id", ntz_epoch_seconds(F.col("timestamp")).alias("at")).agg(
        F.min_by(F.struct(*POSITION), arrival_key()).alias("click"))
    charged = charged_points(seconds, period).select("click.*", F.lit(True).alias("charged"))
    judged = originals.select(*POSITION, F.lit(False).alias("charged")).unionByName(charged).groupBy(*POSITION).agg(F.max("charged").alias("charged"))
    verdict = F.when(F.col("charged"), "charged").when(~F.col("charged"), "repeated").otherwise("resent")
    return clicks.join(judged, POSITION, "left").select(*POSITION, "campaign_id", "fp_id", "timestamp", verdict.alias("verdict"))


def charge_statement(judged: DataFrame) -> DataFrame:
    """Charged clicks per campaign and day of the click's own time."""
    charged = judged.where("verdict = 'charged'")
    return charged.groupBy("campaign_id", F.to_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("clicks"))


# Expected-result SQL (DuckDB) for charge_clicks: from each charged click to the next one a day or more later.
CHARGE_CLICKS_SQL = _duck("""
, copies AS (
    SELECT *, row_number() OVER (PARTITION BY click_id ORDER BY arrival_ts, topic, "partition", "offset") AS copy FROM accepted
), originals AS (
    SELECT *, row_number() OVER (PARTITION BY fp_id, campaign_id ORDER BY "timestamp", arrival_ts, topic, "partition", "offset") AS rn
    FROM copies WHERE copy = 1
), charged AS (
    SELECT fp_id, campaign_id, "timestamp", rn FROM originals WHERE rn = 1
    UNION ALL
    SELECT fp_id, campaign_id, "timestamp", rn FROM (
        SELECT o.fp_id, o.campaign_id, o."timestamp", o.rn, row_number() OVER (PARTITION BY o.fp_id, o.campaign_id ORDER BY o.rn) AS k
        FROM charged c JOIN originals o
            ON o.fp_id = c.fp_id AND o.campaign_id = c.campaign_id AND o."timestamp" >= c."timestamp" + INTERVAL 24 HOUR
    ) WHERE k = 1
)
SELECT a.topic, a."partition", a."offset", a.campaign_id, a.fp_id, a."timestamp",
    CASE WHEN a.copy > 1 THEN 'resent' WHEN c.rn IS NOT NULL THEN 'charged' ELSE 'repeated' END AS verdict
FROM copies a
LEFT JOIN originals o ON o.topic = a.topic AND o."partition" = a."partition" AND o."offset" = a."offset"
LEFT JOIN charged c ON c.fp_id = o.fp_id AND c.campaign_id = o.campaign_id AND c.rn = o.rn
""").replace("WITH ", "WITH RECURSIVE ", 1)
