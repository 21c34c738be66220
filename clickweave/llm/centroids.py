"""Clusters of vectors around centroids, assigned by Orchard's search in exact whole numbers.

Every centroid has a list of all centroids by their distance from it. A vector walks along the list of the
nearest centroid found so far and changes to another list whenever it finds a closer one. Centroids
already measured are skipped, and the walk ends at the first one more than twice as far from the
list's own centroid as the vector is: by the triangle inequality, neither it nor any later one is as near.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from clickweave.llm.tables import earliest, read_table, staged

_POINT = "__point"


def with_points(vectors: DataFrame, size: int, scale: int, column: str = "embedding") -> DataFrame:
    """Rows whose vector has ``size`` finite components, each as the whole number at or below ``scale`` times its value.

    Left out are null vectors, those of another length, and those with a null, non-finite or so large a
    component that squared distances would not fit 64 bits (over 90 million for 64 components).
    """
    reach = math.isqrt(2**59 // size) - 1
    values = F.col(f"`{column}`").cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & (F.abs(x * scale) < reach))
    return vectors.where((F.size(values) == size) & sound).withColumn(_POINT, F.transform(values, lambda x: F.floor(x * scale)))


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each point's nearest centroid; of equally near ones, the smallest number."""
    apart = np.stack([((centroids - c) ** 2).sum(axis=1) for c in centroids])
    lists = np.argsort(apart, axis=1, kind="stable")
    found, distance = np.zeros(len(points), np.int64), ((points - centroids[0]) ** 2).sum(axis=1)
    visited = np.zeros((len(points), len(centroids)), bool)
    visited[:, 0] = True
    place, walking = np.zeros(len(points), np.int64), np.arange(len(points))
    while len(walking):
        own = found[walking]
        other = lists[own, place[walking]]
        within = apart[own, other] <= 4 * distance[walking]  # squares, so four stands for twice
        walking, other = walking[within], other[within]
        place[walking] += 1
        new = ~visited[walking, other]
        measured, other = walking[new], other[new]
        visited[measured, other] = True
        reached = ((points[measured] - centroids[other]) ** 2).sum(axis=1)
        closer = (reached < distance[measured]) | ((reached == distance[measured]) & (other < found[measured]))
        moved = measured[closer]
        found[moved], distance[moved], place[moved] = other[closer], reached[closer], 0
        walking = walking[place[walking] < len(centroids)]
    return found, distance


def _points(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column(_POINT).flatten().to_numpy().reshape(-1, size)


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid as the mean of its vectors, rounded down; one without vectors stays.

    Tasks add up their own vectors, so Spark's driver gets one row for each component of each centroid.
    """
    size = centroids.shape[1]

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, number = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            rows = _points(batch, size)
            cluster, _ = nearest(rows, centroids)
            np.add.at(total, cluster, rows)
            number += np.bincount(cluster, minlength=len(centroids))
        place = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()), pa.array(number[place // size])], ["place", "total", "number"])

    sums = points.select(_POINT).mapInArrow(added, "place bigint, total bigint, number bigint").groupBy("place").sum("total", "number").toArrow()
    place, total, number = (sums.column(i).to_numpy() for i in range(3))
    moved = centroids.ravel().copy()
    filled = number > 0
    moved[place[filled]] = total[filled] // number[filled]
    return moved.reshape(centroids.shape)


def cluster(vectors: DataFrame, count: int, rounds: int, size: int, scale: int = 256, seed: int = 2, keep: list[str] | None = None) -> tuple[DataFrame, np.ndarray]:
    """Adds ``cluster`` and the squared ``distance`` to its centroid to the columns ``keep`` (all by default); also the centroids.

    Centroids start as the vectors whose ``vec_id`` has the least hash, and move ``rounds`` times. They and
    their pairwise distances are held by Spark's driver and every task, so ``count`` may reach some thousands.
    Columns named ``cluster`` or ``distance`` are replaced. Vectors that ``with_points`` leaves out have no
    row; repeated rows are clustered like any others. With fewer vectors than ``count`` there are fewer
    centroids, and an empty table gives an empty one.
    """
    kept = [c for c in (vectors.columns if keep is None else keep) if c not in ("cluster", "distance")]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    points = with_points(vectors, size, scale)
    points = staged(points.select(*(F.col(f"`{c}`") for c in kept), _POINT, digest.alias("__digest")))
    place = F.conv(F.substring("__digest", 1, 13), 16, 10).cast("double") / 2**52
    first = earliest(points.select("__digest", _POINT, place.alias("__place")), "__place", count, points.count(), "__digest", _POINT)
    starts = first.select(_POINT).toArrow().column(0).combine_chunks()
    centroids = starts.flatten().to_numpy().reshape(-1, size).astype(np.int64)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(points, centroids)

    def assigned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, distance = nearest(_points(batch, size), centroids)
            own = [batch.column(i) for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*own, pa.array(found, pa.int32()), pa.array(distance)], [*kept, "cluster", "distance"])

    fields = [*points.schema.fields[: len(kept)], StructField("cluster", IntegerType()), StructField("distance", LongType())]
    return points.select(*(F.col(f"`{c}`") for c in kept), _POINT).mapInArrow(assigned, StructType(fields)), centroids


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every 64-component vector among 40, with the spread of its cluster and the digest of its centroid."""
    found, centroids = cluster(read_table(spark, tables_dir, "embeddings"), count=40, rounds=5, size=64, keep=["vec_id"])
    found = staged(found)
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = found.agg(F.sum("distance")).first()[0]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    digest = F.element_at(F.array(*map(F.lit, digests)).cast("array<string>"), F.col("cluster") + 1)
    joined = found.join(F.broadcast(spread), "cluster")  # a row for each cluster
    return joined.select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(inertia).cast("long").alias("inertia"), digest.alias("centroid_sha256"))
