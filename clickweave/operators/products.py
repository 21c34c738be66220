"""Products that the same visitors click."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickweave.sinks.staging import stage


def product_pairs(clicks: DataFrame, block: int = 256) -> DataFrame:
    """``(a, b, visitors)``: the number of visitors who clicked both products, for every pair with one, ``a`` before ``b``.

    A visitor's products are dealt into blocks of about ``block``, and every two blocks meet in a group of their own. So
    the pairs of the busiest visitor are made by many tasks, each of which adds up its pairs before they are shuffled.
    """
    spark = clicks.sparkSession
    clicked = stage(spark, clicks.select("fp_id", "product_id").distinct(), "visitor_products")
    busy = clicked.groupBy("fp_id").agg(F.ceil(F.count("*") / block).alias("blocks")).where("blocks > 1")
    dealt = clicked.join(stage(spark, busy, "busy_visitors"), "fp_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    number = F.pmod(F.xxhash64("product_id"), F.col("blocks")).alias("number")
    dealt = stage(spark, dealt.groupBy("fp_id", "blocks", number).agg(F.collect_list("product_id").alias("products")), "product_blocks")
    first = dealt.select("fp_id", F.col("number").alias("i"), F.explode(F.sequence("number", F.col("blocks") - 1)).alias("j"), F.col("products").alias("one"))
    second = dealt.select("fp_id", F.explode(F.sequence(F.lit(0).cast("bigint"), "number")).alias("i"), F.col("number").alias("j"), F.col("products").alias("other"))
    met = first.join(second, ["fp_id", "i", "j"]).select("i", "j", F.explode("one").alias("x"), "other")
    met = met.select("i", "j", "x", F.explode("other").alias("y")).where((F.col("i") < F.col("j")) | (F.col("x") < F.col("y")))
    return met.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count("*").alias("visitors"))


def related_products(clicks: DataFrame, top: int = 10, block: int = 256) -> DataFrame:
    """For every product, the ``top`` others clicked by most of its visitors; ties go to the smaller id."""
    pairs = stage(clicks.sparkSession, product_pairs(clicks, block), "product_pairs")
    both = pairs.select(F.col("a").alias("product_id"), F.col("b").alias("related_id"), "visitors").unionByName(
        pairs.select(F.col("b").alias("product_id"), F.col("a").alias("related_id"), "visitors"))
    order = Window.partitionBy("product_id").orderBy(F.col("visitors").desc(), "related_id")
    ranked = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("product_id", "rank", "related_id", "visitors")


def _duck_related() -> str:
    from clickweave.operators.normalize import ACCEPTED_CLICKS_SQL

    return f"""
WITH clicked AS (SELECT DISTINCT fp_id, product_id FROM ({ACCEPTED_CLICKS_SQL})),
pairs AS (
    SELECT x.product_id, y.product_id AS related_id, count(*) AS visitors
    FROM clicked x JOIN clicked y ON x.fp_id = y.fp_id AND x.product_id <> y.product_id GROUP BY 1, 2
)
SELECT product_id, CAST(rank AS INTEGER) AS rank, related_id, visitors FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY visitors DESC, related_id) AS rank FROM pairs
) WHERE rank <= 10
"""


# Expected-result SQL (DuckDB) for related_products.
RELATED_PRODUCTS_SQL = _duck_related()
