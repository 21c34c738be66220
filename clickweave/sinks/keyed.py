"""Keyed tables and counters on plain Parquet, idempotent per batch.

Each batch overwrites only its own ``batch_id=N`` folder, so writing a batch again
(a retried task, a replayed micro-batch, a rerun daily load) replaces it instead of
adding to it. Readers resolve a key to its row from the latest batch (then the latest
``order`` within it); counters sum their deltas over all batches.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.sources.tables import latest_per_key

BATCH = "batch_id"


def batch_path(table: str, batch_id: int) -> str:
    return os.path.join(table, f"{BATCH}={int(batch_id)}")


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Replace batch ``batch_id`` of a table with ``df``."""
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def table_exists(spark: SparkSession, table: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def mark(spark: SparkSession, path: str) -> None:
    """Leave an empty file, for ``table_exists`` to find."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True).close()


def read_batches(spark: SparkSession, table: str, schema: str | None = None, before: int | None = None) -> DataFrame | None:
    """All batches of a table (optionally only those before a batch id), or None if empty."""
    if not table_exists(spark, table):
        return None
    reader = spark.read.option("basePath", table)
    if schema is not None:
        reader = reader.schema(f"{schema}, {BATCH} int")
    df = reader.parquet(table)
    if before is not None:
        df = df.where(F.col(BATCH) < before)
    return df


def read_keyed(spark: SparkSession, table: str, key: Sequence[str], order: Sequence[str] = ()) -> DataFrame | None:
    """Current row per key: the one from the greatest batch, then the greatest ``order``."""
    df = read_batches(spark, table)
    if df is None:
        return None
    latest = latest_per_key(df, list(key), [BATCH, *order])
    return latest.drop(BATCH)


def write_counter_deltas(deltas: DataFrame, table: str, batch_id: int, key: str = "key", delta: str = "delta") -> None:
    """Store one batch of counter increments; replaying the batch replaces them."""
    write_batch(deltas.groupBy(key).agg(F.sum(delta).alias("delta")), table, batch_id)


def read_counters(spark: SparkSession, table: str, seeds: DataFrame | None = None, key: str = "key") -> DataFrame:
    """Counter totals: seed (0 if none) plus every stored delta, one row per key."""
    parts = []
    if seeds is not None:
        parts.append(seeds.select(F.col(key).alias("key"), F.col("seed").cast("bigint").alias("delta")))
    deltas = read_batches(spark, table)
    if deltas is not None:
        parts.append(deltas.select(F.col(key).alias("key"), F.col("delta").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("key").agg(F.sum("delta").alias("total"))


def complete_batches(spark: SparkSession, table: str) -> list[int]:
    """Ids of the completely written batches of a table, in order."""
    if not table_exists(spark, table):
        return []
    prefix = f"{BATCH}="
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.removeprefix(prefix)))
    return sorted(ids)


def next_batch(spark: SparkSession, table: str) -> int:
    """The batch id after the last complete one; a batch cut short by a failure is written again."""
    return max(complete_batches(spark, table), default=-1) + 1

