"""Whitening against numpy's own eigenvectors, and the solver on matrices that are hard for it."""

import numpy as np
import pytest

from tessera.llm.bidiagonal import right_singular_vectors
from tessera.llm.whitening import triangular_factor, whiten

VECTORS = "vec_id long, embedding array<float>, x string"


def hard_matrices():
    draw = np.random.default_rng(1)
    left, right = (np.linalg.qr(draw.normal(size=(40, 40)))[0] for _ in range(2))
    yield "random", draw.normal(size=(40, 40))
    yield "equal", np.eye(9)
    yield "repeated", left @ np.diag([5.0] * 10 + [3] * 10 + [1] * 20) @ right
    yield "close", left @ np.diag(5 + 1e-7 * np.arange(40)) @ right
    yield "rank 5", draw.normal(size=(40, 5)) @ draw.normal(size=(5, 40))
    yield "zero", np.zeros((4, 4))
    yield "one", np.array([[3.0]])
    yield "gaps", np.diag([0, 5.0, 2], 1)


@pytest.mark.parametrize("matrix", [pytest.param(m, id=name) for name, m in hard_matrices()])
def test_vectors_are_orthonormal_and_exact(matrix):
    squares, vectors = right_singular_vectors(matrix, 16)
    expected = np.linalg.svd(matrix, compute_uv=False)
    assert len(squares) == min(16, np.linalg.matrix_rank(matrix))
    np.testing.assert_allclose(squares, expected[: len(squares)] ** 2, rtol=1e-11)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(squares)), atol=1e-11)
    np.testing.assert_allclose(matrix.T @ (matrix @ vectors), vectors * squares, atol=1e-12 * max(expected[0] ** 2, 1))


def test_whitened_vectors_equal_numpy(spark):
    """Made-up vectors, some repeated many times, some unusable."""
    draw = np.random.default_rng(2)
    good = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))).astype("float32").tolist()
    good += [good[0]] * 200
    bad = [None, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [1.0] * 5 + [float("-inf")], [], [1.0, 2.0]]
    rows = [(k, v, "extra") for k, v in enumerate(good + bad)] + [(None, good[1], None), (3, good[3], "extra")]
    found = whiten(spark.createDataFrame(rows, VECTORS).repartition(37), most=4).collect()
    assert len(found) == 4 * (len(good) + 2)

    x = np.floor(64 * np.array(good, float)) + 1_000_000
    distinct = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    n, expected = len(distinct), (x - distinct.mean(0)) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    deviation = ((n * x - distinct.sum(0)) ** 2).sum(1)
    for c in range(4):
        got = {r.vec_id: r for r in found if r.component == c + 1 and r.vec_id is not None}
        sign = np.sign(got[0].whitened * expected[0, c])
        np.testing.assert_allclose([sign * got[k].whitened for k in range(len(good))], expected[:, c], atol=1e-9)
        assert [got[k].deviation for k in range(len(good))] == deviation.astype(int).tolist()
        assert got[0].n == n and abs(got[0].explained - values[::-1][c] / values.sum()) < 1e-12 and got[0].identity_error < 1e-10


def test_vectors_that_do_not_vary_have_no_components(spark):
    for rows in ([], [(1, None, "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]):
        assert whiten(spark.createDataFrame(rows, VECTORS)).count() == 0
    line = whiten(spark.createDataFrame([(k, [float(k), 2.0 * k, 5.0], "") for k in range(3)], VECTORS)).collect()
    assert {r.component for r in line} == {1} and abs(line[0].explained - 1) < 1e-12


def test_distances_beyond_a_long_are_null(spark):
    rows = [(1, [0.0], ""), (2, [float(1 << 36)], ""), (3, [1.0], "")]
    found = whiten(spark.createDataFrame(rows, VECTORS), scale=1, shift=0).orderBy("vec_id").collect()
    assert [r.deviation for r in found] == [None, None, None]
    found = whiten(spark.createDataFrame(rows[::2], VECTORS), scale=1 << 30, shift=0).orderBy("vec_id").collect()
    assert [r.deviation for r in found] == [1 << 60, 1 << 60]


def test_blocks_give_the_factor_of_all_rows(spark):
    draw = np.random.default_rng(3)
    x = draw.integers(0, 50, (900, 5))
    rows = spark.createDataFrame([(r.tolist(),) for r in x], "x array<long>").repartition(40)
    factor = triangular_factor(rows, len(x), x.sum(0))
    centred = x - x.mean(0)
    np.testing.assert_allclose(factor.T @ factor, centred.T @ centred, atol=1e-8)
