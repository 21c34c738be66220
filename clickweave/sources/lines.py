"""Shipped log lines, read as a table or as a stream of newly landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickweave.schemas import LOG_LINE_SCHEMA
from clickweave.sources.files import spread_small_input


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """The stored log-line table ``(path, line_no, value)``."""
    return spread_small_input(spark, spark.read.schema(LOG_LINE_SCHEMA).parquet(path), path)


def stream_text_lines(spark: SparkSession, glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text lines of files matching ``glob`` as they land: ``path``, ``split`` and ``value``.

    Large files are read in several splits, by several tasks; ``split`` is where a line's split begins in its file.
    Blank lines are kept, a final newline ends the last line, and a byte order mark is not part of the first one.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(glob).select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"), "value")


def number_lines(lines: DataFrame) -> DataFrame:
    """Lines ``(path, split, value)`` as scanned, with ``line_no``, their number in the file from 1.

    A task reads the lines of a split one after another, so their row ids are consecutive. The number of lines
    in each split, one small row for each, then tells with which number a split begins. The files are read twice
    rather than sorted. ``lines`` has to come straight from the scan: after a shuffle or a filter the numbers are wrong.
    """
    scanned = lines.withColumn("row", F.monotonically_increasing_id())
    splits = scanned.groupBy("path", "split").agg(F.min("row").alias("first_row"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("path", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first_row") + 1).alias("shift"))
    return scanned.join(starts, ["path", "split"]).select("path", (F.col("row") + F.col("shift")).alias("line_no"), "value")
