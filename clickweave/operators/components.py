"""Connected components of links, as Spark joins and aggregates that cut their lineage each round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.session import checkpoint_root


def _written(frame: DataFrame) -> DataFrame:
    # joins of two written tables can be split by adaptive execution where a node has very many links
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the least node it is linked to, directly or not, as ``component``.

    ``links`` has two columns of one type, ``a`` and ``b``. Every round hands each node's larger neighbours,
    then its smaller ones, on to the least of them. Trees flatten to stars in a number of rounds that grows
    with the logarithm of their size, and the loop ends when nothing changes. Nodes without links to others
    are left out.
    """
    links = _written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = _written(larger.where("a != b").distinct())
        least = _written(larger.groupBy("a").agg(F.min("b").alias("least")))
        links = larger.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        links = _written(links.distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
