"""What the corpus jobs share: reading tables, replacing columns and cutting lineage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickweave.llm.textarrays import slices
from clickweave.session import apply_defaults, checkpoint_root
from clickweave.sinks.staging import stage


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    apply_defaults(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def checkpointed(frame: DataFrame) -> DataFrame:
    """The rows as files in the shared checkpoint folder, so that a lost executor costs no earlier work."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def staged(frame: DataFrame) -> DataFrame:
    """The rows as Parquet in the shared checkpoint folder: for tables that grow with the texts, as it takes less room."""
    return stage(frame.sparkSession, frame, "corpus")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for each row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def broadcast_within(frame: DataFrame, rows: int) -> DataFrame:
    """A checkpointed small table, broadcast if it has at most so many rows; beyond that Spark shuffles and splits."""
    return F.broadcast(frame) if frame.count() <= rows else frame


def earliest(frame: DataFrame, arrival: str, rows: int, rate: float, *ties: str) -> DataFrame:
    """The ``rows`` rows of least ``arrival``, in order, where up to about ``rate * t`` rows arrive before a time t.

    Sorting with a limit alone would take ``rows`` rows from every task. Rows beyond a bound that leaves a
    few times as many as wanted are filtered out first; the bound is widened until enough are left.
    """
    bound, number = 2 * rows / max(rate, 1), frame.count()
    while number > rows and frame.where(F.col(arrival) < bound).count() < rows:
        bound *= 4
    near = frame.where(F.col(arrival) < bound) if number > rows else frame
    return near.orderBy(arrival, *ties).limit(rows)


def map_texts(documents: DataFrame, keep: list[str] | None, added: str, work: Callable[[pa.Array], Iterable]) -> DataFrame:
    """Columns computed from whole texts in Arrow batches of bounded size, beside the columns ``keep`` (None: all).

    ``added`` is the DDL of the new columns, which replace those of the same names; ``work`` gives a
    sequence of values for each of them.
    """
    schema = to_arrow_schema(StructType.fromDDL(added))
    kept = [c for c in (documents.columns if keep is None else keep) if c not in schema.names]
    carried = documents.select(*(F.col(f"`{c}`") for c in kept), F.col("text").alias("__text"))

    def mapped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "__text"):
            new = [x if isinstance(x, pa.Array) else pa.array(x, field.type) for x, field in zip(work(rows.column("__text")), schema)]
            yield pa.RecordBatch.from_arrays([*(rows.column(i) for i in range(len(kept))), *new], [*kept, *schema.names])

    fields = [*carried.schema.fields[:-1], *StructType.fromDDL(added).fields]
    return carried.mapInArrow(mapped, StructType(fields))
