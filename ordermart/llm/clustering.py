"""Cluster embeddings around centroids with exact integer arithmetic.

The dot products of each vector with all centroids are kept beside the vector.  When the
centroids move, only the components that have changed are multiplied and added to them, and
the nearest centroid follows from the dot products and the lengths alone.  Late rounds, in
which few components change, cost little more than reading the table.

All components are integers, so a product that was updated many times equals one computed
anew, and the result does not depend on how the vectors are partitioned.  Each round writes
the updated products as a table and then removes the one before: a lost executor costs
its share of one round.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from ordermart.llm.scratch import discard, stored
from ordermart.llm.vectors import arrays, integer_vectors, matrix

LARGEST = 1 << 26  # component for which every distance of up to 512 components fits in 64 bits


def _move(vectors: DataFrame, change: np.ndarray) -> DataFrame:
    """Update the dot products for centroids (the columns of ``change``) that moved by that much."""
    changed = [np.flatnonzero(column) for column in change.T]

    def update(batches):
        for batch in batches:
            x, dots = matrix(batch["x"], len(change)), matrix(batch["dots"], change.shape[1]).copy()
            for k, at in enumerate(changed):
                if len(at):
                    dots[:, k] += x[:, at].astype(np.int64) @ change[at, k]
            yield pa.record_batch([batch["vec_id"], batch["x"], arrays(dots)], ["vec_id", "x", "dots"])

    return vectors.mapInArrow(update, vectors.schema)


def _nearest(x: np.ndarray, dots: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first one of several, and its squared distance."""
    beyond = (centroids ** 2).sum(1) - 2 * dots
    nearest = beyond.argmin(1)
    x = x.astype(np.int64)
    return nearest, beyond[np.arange(len(x)), nearest] + (x * x).sum(1)


def _sums(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """For each centroid the sum of its vectors, then their number and the sum of their distances."""
    clusters, width = centroids.shape

    def add(batches):
        total = np.zeros((clusters, width + 2), np.int64)
        for batch in batches:
            x = matrix(batch["x"], width)
            nearest, distance = _nearest(x, matrix(batch["dots"], clusters), centroids)
            for k in np.unique(nearest):
                own = nearest == k
                total[k] += np.concatenate([x[own].sum(0, dtype=np.int64), [own.sum(), distance[own].sum()]])
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    total = np.zeros(clusters * (width + 2), np.int64)
    for row in vectors.mapInArrow(add, "at long, value long").groupBy("at").agg(F.sum("value").alias("value")).collect():
        total[row["at"]] = row["value"]
    return total.reshape(clusters, width + 2)


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024,
                    seed: int = 3, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row for each vector: ``vec_id``, ``cluster``, ``distance`` (squared), the sums of
    the distances ``cluster_inertia`` and ``inertia``, and the cluster's ``centroid``.

    Components are multiplied by ``scale`` and rounded down.  The first centroids are the
    vectors whose ids come first when hashed with ``seed``; in each round they become the mean of their
    vectors, rounded down, and one without vectors stays.  A vector as near to several goes
    to the one with the smallest number.

    Vectors of another length than ``dimensions`` are left out, and so are those with a null,
    a non-finite or a huge component (65536 or more at the default scale).  Repeated rows
    count each, rows without id are the last to start a cluster, and fewer vectors than
    clusters give fewer clusters.  No other column is read.
    """
    usable = integer_vectors(vectors.where(F.size(vector) == dimensions), vec_id, vector, scale, LARGEST)
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = usable.orderBy(hashed.asc_nulls_last(), "x").limit(clusters).collect()
    kind = usable.schema["vec_id"].dataType
    result = StructType([StructField("vec_id", kind), StructField("cluster", IntegerType()), StructField("distance", LongType()),
                         StructField("cluster_inertia", LongType()), StructField("inertia", LongType()),
                         StructField("centroid", ArrayType(LongType()))])
    if not start:
        return vectors.sparkSession.createDataFrame([], result)

    centroids = np.array([row["x"] for row in start], np.int64)
    no_dots = F.array_repeat(F.lit(0).cast("long"), len(centroids)).alias("dots")
    table = stored(_move(usable.select("vec_id", "x", no_dots), centroids.T), "dot-products")
    sums = _sums(table, centroids)
    for _ in range(rounds):
        members = sums[:, -2:-1]
        moved = np.where(members > 0, sums[:, :-2] // np.maximum(members, 1), centroids)
        if np.array_equal(moved, centroids):
            break  # the other rounds would change nothing
        before, table = table, stored(_move(table, (moved - centroids).T), "dot-products")
        discard(before)
        centroids = moved
        sums = _sums(table, centroids)
    inertia = sums[:, -1]

    def assign(batches):
        for batch in batches:
            nearest, distance = _nearest(matrix(batch["x"], dimensions), matrix(batch["dots"], len(centroids)), centroids)
            yield pa.record_batch([batch["vec_id"], pa.array(nearest.astype(np.int32)), pa.array(distance), pa.array(inertia[nearest]),
                                   pa.array(np.full(len(nearest), inertia.sum())), arrays(centroids[nearest])], result.names)

    return table.mapInArrow(assign, result)
