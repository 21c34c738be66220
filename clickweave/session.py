"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job expects: UTC session time, adaptive execution with skew-join
# splitting, and last-wins duplicate keys in maps and when JSON text is parsed into VARIANT.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL settings the jobs rely on."""
    for k, v in DEFAULTS.items():
        spark.conf.set(k, v)
    return spark


@contextmanager
def large_partitions_split(spark: SparkSession) -> Iterator[None]:
    """Lets joins that run inside split every partition above Spark's advisory size, not only those far above the median.

    For joins of wide rows with a small side: what a task reads then depends neither on the number of shuffle
    partitions nor on how often a key repeats.
    """
    skew = "spark.sql.adaptive.skewJoin.skewedPartition"
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    settings = {f"{skew}Factor": "0", f"{skew}ThresholdInBytes": size}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "clickweave") -> SparkSession:
    """A local session for development and tests (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    for k, v in DEFAULTS.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. Only a local-mode session that
    names none gets a fresh private folder, so lineage cuts and stream checkpoints
    still have a home in development and tests.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="clickweave-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    return path
