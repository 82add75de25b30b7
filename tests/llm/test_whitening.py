"""Whitened embeddings against numpy's eigenvectors of the covariance matrix."""

import math
from collections import defaultdict

import numpy as np
import pytest

from ordermart.llm import jobs, whitening
from ordermart.llm.bidiagonal import leading_directions


def plain(vectors, components=4, scale=256):
    x = {i: [math.floor(scale * float(c)) for c in v] for i, v in vectors}
    fit = sorted(set(map(tuple, x.values())))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array(fit) - np.array(sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    return {i: (n, sum((n * a - s) ** 2 for a, s in zip(v, sums)),
                (np.array(v) - np.array(sums) / n) @ directions[:, :components] / np.sqrt(values[:components]),
                values[:components] / values.sum()) for i, v in x.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whitened_vectors_equal_numpy(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()
    expected = plain([(r.vec_id, r.embedding) for r in rows if r.embedding is not None])
    got = defaultdict(dict)
    for r in jobs.whitened_vectors(spark, f"{data_root}/{folder}").collect():
        got[r.vec_id][r.component] = r
    assert got.keys() == expected.keys()
    sign = {k: math.copysign(1, sum(got[i][k].whitened * expected[i][2][k - 1] for i in got)) for k in range(1, 5)}
    for i, parts in got.items():
        n, deviation, whitened, explained = expected[i]
        assert sorted(parts) == [1, 2, 3, 4]
        for k, r in parts.items():
            assert (r.n, r.deviation) == (n, deviation) and r.identity_error < 1e-9
            assert r.whitened * sign[k] == pytest.approx(whitened[k - 1], abs=1e-8)
            assert r.explained == pytest.approx(explained[k - 1], rel=1e-9)


def test_odd_vectors(spark):
    good = [(1, [0.5, 0.0]), (1, [0.5, 0.0]), (None, [0.0, 1.0]), (3, [1.0, 1.0])]
    bad = [(5, None), (6, [1.0]), (7, [1.0, None]), (8, [float("nan"), 1.0]), (9, [float("inf"), 1.0])]
    schema = "vec_id long, embedding array<float>, n int, component string"

    def whiten(rows):
        return whitening.whiten(spark.createDataFrame([(*r, 0, "") for r in rows], schema)).collect()

    out = whiten(good + bad)
    assert sorted(str(r.vec_id) for r in out) == ["1"] * 4 + ["3"] * 2 + ["None"] * 2
    assert {r.n for r in out} == {3} and sum(r.explained for r in out if r.vec_id == 3) == pytest.approx(1)
    assert whiten(bad) == [] and whiten(good[:2]) == []
    assert {r.component for r in whiten([(1, [1.0, 2.0]), (2, [2.0, 4.0])])} == {1}  # the other has no variance


def test_deviation_beyond_64_bits(spark):
    assert whitening._deviations(np.array([[1 << 29, 0]]), 1 << 30, [0, 1]) == [(1 << 118) + 1]


@pytest.mark.parametrize("matrix", [
    np.random.default_rng(0).normal(size=(64, 64)) * np.logspace(0, -8, 64),
    np.random.default_rng(1).normal(size=(64, 64)) * np.logspace(-8, 0, 64),
    np.linalg.qr(np.random.default_rng(2).normal(size=(32, 32)))[0],  # all singular values equal
    np.diag([3.0, 0.0, 3.0, 1.0]),
])
def test_directions_of_difficult_matrices(matrix):
    values, directions = leading_directions(matrix, 4)
    expected = np.linalg.svd(matrix)[1][:len(values)] ** 2
    assert np.allclose(values, expected, rtol=1e-12)
    assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-11)
    assert np.allclose(matrix.T @ (matrix @ directions), directions * values, atol=1e-12 * values[0])
