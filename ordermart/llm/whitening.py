"""Whiten embeddings: project them on the directions of greatest variance, at unit variance.

The covariance matrix is never formed, since that would square the condition number.  Each
task reduces its centred vectors to a triangle by QR decomposition, block by block; triangles
are stacked and reduced again until one is left.  Its singular values and vectors are those
of all centred vectors (``ordermart.llm.bidiagonal``).

The directions are learnt from each distinct vector once, so that copies don't pull them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType, StructField, StructType

from ordermart.llm.bidiagonal import leading_directions
from ordermart.llm.scratch import stored
from ordermart.llm.vectors import arrays, integer_vectors, matrix

LARGEST = 1 << 30  # component after scaling
FAN_IN = 256       # triangles that are left for the last step, at most
BLOCK = 1 << 12


def _column_sums(x: DataFrame, width: int) -> tuple[int, list[int]]:
    """The number of vectors and their sum in each dimension."""
    def add(batches):
        total = np.zeros(width + 1, np.int64)
        for batch in batches:
            rows = matrix(batch["x"], width)
            total += np.append(rows.sum(0, dtype=np.int64), len(rows))
        yield pa.record_batch([pa.array(np.arange(width + 1)), pa.array(total)], ["at", "value"])

    total = [0] * (width + 1)
    for row in x.mapInArrow(add, "at long, value long").groupBy("at").agg(F.sum("value").alias("value")).collect():
        total[row["at"]] = row["value"]
    return total[-1], total[:-1]


def _stack(triangle: np.ndarray, rows: np.ndarray) -> np.ndarray:
    for start in range(0, len(rows), BLOCK):
        triangle = np.linalg.qr(np.vstack([triangle, rows[start:start + BLOCK]]), mode="r")
    return triangle


def _triangle(x: DataFrame, mean: np.ndarray) -> np.ndarray:
    """``r`` with ``r.T @ r`` equal to the centred vectors' products."""
    width = len(mean)

    def reduce_part(batches):
        triangle = np.zeros((0, width))
        for batch in batches:
            triangle = _stack(triangle, matrix(batch["x"], width) - mean)
        if len(triangle):
            yield pa.record_batch([arrays(triangle.reshape(1, -1))], ["r"])

    def reduce_group(table: pa.Table) -> pa.Table:
        rows = table["r"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        return pa.table({"r": arrays(_stack(np.zeros((0, width)), rows).reshape(1, -1))})

    parts = x.mapInArrow(reduce_part, "r array<double>").withColumn("part", F.pmod(F.xxhash64("r"), F.lit(FAN_IN)))
    few = parts.groupBy("part").applyInArrow(lambda t: reduce_group(t.select(["r"])), "r array<double>").collect()
    triangle = _stack(np.zeros((0, width)), np.concatenate([np.array(row["r"]).reshape(-1, width) for row in few]))
    return np.vstack([triangle, np.zeros((width - len(triangle), width))])


def _identity_error(x: DataFrame, mean: np.ndarray, project: np.ndarray, n: int) -> float:
    """The largest entry by which the whitened vectors' covariance differs from the identity."""
    width, count = project.shape

    def add(batches):
        total = np.zeros((count + 1, count))
        for batch in batches:
            w = (matrix(batch["x"], width) - mean) @ project
            total += np.vstack([w.T @ w, w.sum(0)])
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    total = np.zeros((count + 1) * count)
    for row in x.mapInArrow(add, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect():
        total[row["at"]] = row["value"]
    total = total.reshape(count + 1, count) / n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(count)).max())


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """The exact sum over the dimensions of ``(n * x - sums) ** 2`` for each row."""
    largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
    kind = np.int64 if largest ** 2 * len(sums) < 1 << 63 else object
    return ((x.astype(kind) * n - np.array(sums, kind)) ** 2).sum(1).tolist()


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, vec_id: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """One row for each vector and component: ``vec_id``, ``component`` (from 1, by falling
    variance), ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Embeddings are multiplied by ``scale`` and rounded down to integers first.  ``n`` counts
    the distinct vectors; ``deviation`` is the exact squared distance from their mean,
    times ``n`` squared.  ``explained`` is the component's share of the variance, and
    ``identity_error`` measures how far the result is from being white.

    Left out are rows without vector or with a null, non-finite or huge component, vectors of
    another length than most, and components without variance: a table with a
    single distinct vector gives no row.  Repeated rows each get their own.  No other
    column is read.
    """
    usable = integer_vectors(vectors, vec_id, vector, scale, LARGEST)
    result = StructType([StructField("vec_id", usable.schema["vec_id"].dataType), StructField("component", IntegerType()),
                         StructField("n", LongType()), StructField("deviation", DecimalType(38, 0)),
                         StructField("whitened", DoubleType()), StructField("explained", DoubleType()),
                         StructField("identity_error", DoubleType())])
    nothing = vectors.sparkSession.createDataFrame([], result)
    lengths = usable.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None or lengths["width"] == 0:
        return nothing
    width = lengths["width"]
    usable = usable.where(F.size("x") == width)
    distinct = stored(usable.select("x").distinct(), "distinct-vectors")
    n, sums = _column_sums(distinct, width)
    mean = np.array([s / n for s in sums])
    triangle = _triangle(distinct, mean)
    if not triangle.any():
        return nothing
    values, directions = leading_directions(triangle, components)
    project = directions / np.sqrt(values / n)
    explained = values / (triangle ** 2).sum()
    error = _identity_error(distinct, mean, project, n)

    def project_rows(batches):
        count = len(values)
        for batch in batches:
            x = matrix(batch["x"], width)
            row = np.repeat(np.arange(len(x)), count)
            deviation = pa.array(_deviations(x, n, sums)).cast(pa.decimal128(38, 0))
            yield pa.record_batch([
                batch["vec_id"].take(pa.array(row)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(row), n)), deviation.take(pa.array(row)), pa.array(((x - mean) @ project).ravel()),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(len(row), error))], result.names)

    return usable.mapInArrow(project_rows, result)
