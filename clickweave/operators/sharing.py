"""Publishing clicks so that every published combination of visitor traits is shared by many visitors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.operators.traffic_stats import _duck
from clickweave.sinks.staging import stage

TRAITS = ["country", "os", "browser", "city", "language"]


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> F.Column:
    """Equality of columns in which null is a value of its own."""
    return reduce(lambda a, b: a & b, (left[c].eqNullSafe(right[c]) for c in columns))


def published_traits(clicks: DataFrame, visitors: int) -> DataFrame:
    """How many traits may be published for each combination of all traits; combinations to withhold are left out.

    Clicks that agree in all traits are always published together, so the rounds work on distinct combinations
    and their visitors, not on clicks. Each round leaves one trait more out and takes on what the last one left.
    """
    spark = clicks.sparkSession
    left = stage(spark, clicks.select(*TRAITS, "fp_id").distinct(), "traits")
    rounds = []
    for used in range(len(TRAITS), 0, -1):
        keys = TRAITS[:used]
        shared = stage(spark, left.groupBy(*keys).agg(F.count_distinct("fp_id").alias("n")).where(F.col("n") >= visitors), "shared_traits")
        rounds.append(left.join(shared, _same(left, shared, keys), "left_semi").select(*TRAITS).distinct().withColumn("traits", F.lit(used)))
        left = stage(spark, left.join(shared, _same(left, shared, keys), "left_anti"), "traits")
    if left.agg(F.count_distinct("fp_id")).first()[0] >= visitors:
        rounds.append(left.select(*TRAITS).distinct().withColumn("traits", F.lit(0)))
    return reduce(DataFrame.unionByName, rounds)


def share_clicks(accepted: DataFrame, visitors: int = 10) -> DataFrame:
    """Every accepted click as it may be published; ``traits`` is null for clicks to withhold.

    Columns: ``day`` of the click's own time, ``campaign_id``, ``product_id``, the five traits and ``traits``, the
    number of them that is published; the others are null. Rows that agree in these six come from at least
    ``visitors`` visitors.
    """
    spark = accepted.sparkSession
    clicks = stage(spark, accepted.select(F.to_date("timestamp").alias("day"), "campaign_id", "product_id", *TRAITS, "fp_id"), "clicks_to_share")
    levels = stage(spark, published_traits(clicks, visitors), "published_traits")  # written first, so that a common combination can be split
    shown = [F.when(levels["traits"] > i, clicks[c]).alias(c) for i, c in enumerate(TRAITS)]
    return clicks.join(levels, _same(clicks, levels, TRAITS), "left").select("day", "campaign_id", "product_id", *shown, levels["traits"])


def _rounds() -> str:
    ctes, parts = ["left5 AS (SELECT * FROM accepted)"], []
    for used in range(5, -1, -1):
        group = f"PARTITION BY {', '.join(TRAITS[:used])}" if used else ""
        ctes.append(f"round{used} AS (SELECT *, count(DISTINCT fp_id) OVER ({group}) AS visitors FROM left{used})")
        ctes.append(f"left{used - 1} AS (SELECT * EXCLUDE (visitors) FROM round{used} WHERE visitors < 10)".replace("left-1", "withheld"))
        shown = ", ".join(c if i < used else f"NULL::VARCHAR AS {c}" for i, c in enumerate(TRAITS))
        parts.append(f'SELECT CAST("timestamp" AS DATE) AS day, campaign_id, product_id, {shown}, {used} AS traits FROM round{used} WHERE visitors >= 10')
    return ", " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(parts)


# Expected-result SQL (DuckDB) for share_clicks.
SHARE_CLICKS_SQL = _duck(_rounds())
