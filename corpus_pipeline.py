"""From raw documents to shards of training data, in stages that each write Parquet and read it again.

Each stage is a function of (spark, docs, tables_dir). All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.decontaminate import find_overlaps, is_contaminated
from clickweave.llm.mixing import mix
from clickweave.llm.near_duplicates import drop_near_duplicates
from clickweave.llm.quality_model import score, train
from clickweave.llm.sharding import with_shard
from clickweave.llm.tables import read_table
from clickweave.sinks.staging import stage


def _beside(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Applies an operator that adds columns, and returns the rows it leaves with their own columns only."""
    inputs = ("doc_id", "text", "source")
    own = {c: c if c in inputs else f"own {i}" for i, c in enumerate(docs.columns)}
    done = work(docs.toDF(*own.values()))
    return done.select(*(F.col(f"`{held}`").alias(c) for c, held in own.items()))


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that the quality classifier rejects; texts without words go too."""
    model = train(docs, read_table(spark, tables_dir, "labels"))
    has_words = F.col("text").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
    return _beside(docs, lambda own: score(own.where(has_words), model).where("score >= 0.3"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves one document of each group of equal or nearly equal texts."""
    return drop_near_duplicates(docs)


def leave_out_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents of which a twentieth or more lies in benchmark passages."""
    benchmark = read_table(spark, tables_dir, "benchmark")
    return _beside(docs, lambda own: find_overlaps(own, benchmark).where(~is_contaminated()))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their target weights."""
    return _beside(docs, lambda own: mix(own).where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))))


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their shard of 24, near equal in bytes."""
    return with_shard(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", leave_out_benchmarks),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole table of documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, work in STAGES:
        docs = stage(spark, work(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
