"""Whitened components against NumPy on small vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import whitening


def vectors(spark, rows, partitions=3):
    schema = "row long, block string, steps array<long>"
    return spark.createDataFrame([(k, "x", None if v is None else [int(c) for c in v]) for k, v in enumerate(rows)], schema).repartition(partitions)


def test_components_equal_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 2)
    rng = np.random.default_rng(1)
    x = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 100).astype(int)
    x[7] = x[8]
    rows = [*x, None, x[0][:3]]
    found = whitening.whiten(vectors(spark, rows), "steps", 4, block_rows=16).orderBy("row").collect()
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    variances, turn = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ turn / np.sqrt(variances))[:, ::-1][:, :4]
    got = np.array([r.whitening["values"] for r in found])
    assert [r.row for r in found] == list(range(n)) and {r.block for r in found} == {"x"}
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-9)
    assert np.allclose(np.cov(got.T, bias=True), np.eye(4), atol=1e-9)
    assert [r.whitening["deviation"] for r in found] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(found[0].whitening["explained"], variances[::-1][:4] / variances.sum())
    assert found[0].whitening["count"] == n and found[0].whitening["identity_error"] < 1e-9


@pytest.mark.parametrize("rows", [[], [None]])
def test_no_vectors_give_no_rows(spark, rows):
    found = whitening.whiten(vectors(spark, rows), "steps")
    assert found.columns == ["row", "block", "whitening"] and found.count() == 0


def test_dimensions_without_variance_are_zero(spark):
    found = whitening.whiten(vectors(spark, [[5, 1], [5, 3]]), "steps").orderBy("row").collect()
    values = np.array([r.whitening["values"] for r in found])
    assert np.allclose(np.abs(values), [[1, 0], [1, 0]]) and found[0].whitening["explained"] == [1.0, 0.0]
    same = whitening.whiten(vectors(spark, [[5, 1]] * 3), "steps").collect()
    assert [r.whitening["values"] for r in same] == [[0.0, 0.0]] * 3 and same[0].whitening["explained"] == [None, None]


def test_squares_too_large_for_a_long_are_null(spark):
    found = whitening.whiten(vectors(spark, [[2**40], [0]]), "steps").collect()
    assert [r.whitening["deviation"] for r in found] == [None, None]


def test_only_finite_vectors_are_sound(spark):
    rows = [None, [], [1.0, None], [float("nan")], [float("-inf")], [0.5, -0.25]]
    frame = spark.createDataFrame([(k, v) for k, v in enumerate(rows)], "id int, v array<float>")
    sound = frame.filter(whitening.is_finite(F.col("v"))).select("id", whitening.whole_steps(F.col("v")).alias("s"))
    assert {r.id: r.s for r in sound.collect()} == {1: [], 5: [100_512, 99_744]}
