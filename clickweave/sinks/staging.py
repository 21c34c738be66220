"""Staging tables: materialize an intermediate result once as Parquet under the checkpoint root.

Used where a job reads the same expensive intermediate twice (for example decoded clicks,
once to aggregate first-seen times and once to join them back). Writing the columnar
result once is cheaper than decoding JSON twice, and it cuts the lineage, so a lost
executor re-reads the staged files instead of re-running the decode.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickweave import session as S


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and return it read back."""
    path = os.path.join(S.new_work_dir(spark, name), "data")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
