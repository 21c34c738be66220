"""File-size aware scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under a path, from file-system metadata only; 0 if there is none."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength()) if fs.exists(hpath) else 0


def spread_small_input(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Spread a table of less than one split over all cores; leave larger tables as scanned.

    Such a table would be read by a single task. Its rows are dealt out anew, which
    shuffles one split at most, whatever the number of cores.
    """
    split = _bytes(spark.conf.get("spark.sql.files.maxPartitionBytes", "128m"))
    return df.repartition(spark.sparkContext.defaultParallelism) if input_bytes(spark, path) < split else df


def _bytes(text: str) -> int:
    """A Spark size setting such as ``134217728b`` or ``128m`` in bytes."""
    text = text.strip().lower()
    scale = {"b": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
    unit = text[-1] if text[-1] in scale else "b"
    number = text.rstrip("bkmgt") or "0"
    return int(float(number) * scale[unit])
