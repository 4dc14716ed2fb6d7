import numpy as np
import pytest

from rollstats.llm import whitening


def frame(spark, rows, first=0):
    return spark.createDataFrame(
        [(first + k, None if row is None else [None if v is None else float(v) for v in row], 7) for k, row in enumerate(rows)],
        "vec_id long, embedding array<float>, x int",
    ).repartition(3)


def expected(data, components=16):
    """n, deviations, variances, shares and whitened coordinates of each row, by an eigendecomposition."""
    x = np.floor(64 * data.astype(np.float32).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    count, sums = len(fit), fit.sum(axis=0)
    centred = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / count)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    deviation = [sum((count * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for row in x]
    white = (x - fit.mean(axis=0)) @ vectors / np.sqrt(values)
    return count, deviation, values / np.trace(centred.T @ centred / count), white


@pytest.mark.parametrize("width", [5, 24])
def test_whitening_equals_an_eigendecomposition(spark, width):
    draw = np.random.default_rng(3)
    data = draw.normal(size=(400, width)) @ draw.normal(size=(width, width)) * np.linspace(0.3, 3, width)
    data[100:200] = data[100]
    count, deviation, shares, white = expected(data)
    rows = whitening.whiten(frame(spark, data)).orderBy("vec_id", "component").collect()
    kept = min(width, 16)
    assert len(rows) == 400 * kept and rows[0].n == count == 301
    got = np.array([row.whitened for row in rows]).reshape(400, kept)
    signs = np.sign((got * white).sum(axis=0))
    assert np.abs(got * signs - white).max() < 1e-8
    assert [row.deviation for row in rows[::kept]] == deviation
    assert np.allclose([row.explained for row in rows[:kept]], shares, rtol=1e-10)
    assert rows[0].identity_error < 1e-9


def test_equal_variances_are_all_found(spark):
    steps = np.vstack([np.eye(6), -np.eye(6)])
    rows = whitening.whiten(frame(spark, steps)).collect()
    assert len(rows) == 12 * 6 and rows[0].identity_error < 1e-9
    assert np.allclose([row.explained for row in rows], 1 / 6)


def test_flat_directions_give_no_component(spark):
    line = [[k, 2 * k, 5] for k in range(10)]
    rows = whitening.whiten(frame(spark, line)).collect()
    assert {row.component for row in rows} == {1} and rows[0].explained == pytest.approx(1)
    assert whitening.whiten(frame(spark, [[1, 2]] * 4)).count() == 0


def test_odd_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    good = [[0, 1], [1, 0], [3, 3], [3, 3], [1e30, 0]]
    odd = [None, [], [1], [nan, 1], [1, inf], [None, 1]]
    rows = whitening.whiten(frame(spark, good + odd)).collect()
    assert {row.vec_id for row in rows} == {0, 1, 2, 3, 4} and rows[0].n == 4
    assert whitening.whiten(frame(spark, odd[:2] + odd[3:])).count() == 0
    assert whitening.whiten(frame(spark, good).limit(0)).count() == 0
