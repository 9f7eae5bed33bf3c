"""Whitening against numpy's own eigenvectors, on vectors made up for the test."""

import numpy as np
import pytest

from panelspark.llm import whitening as w


@pytest.mark.parametrize("width", [1, 2, 5, 40])
def test_rank_one_updates_give_the_scatter(width):
    draw = np.random.default_rng(width)
    block = (draw.normal(size=(500, width)) * draw.uniform(1, 300, width) + w.SHIFT).astype(np.int64)
    if width == 5:  # equal and constant entries need deflation
        block[:, 3], block[:, 4] = block[:, 2], 7
    found = None
    for at in range(0, 500, 90):
        found = w.extended(found, block[at : at + 90])
    half = w.extended(None, block[:200]), w.extended(None, block[200:])
    both = w.joined(half[0], half[1], np.sqrt(half[1].values)[:, None] * half[1].vectors.T)
    apart = block - block.mean(0)
    for spectrum in (found, both, w.unflat(w.flat(found))):
        assert spectrum.count == 500 and (spectrum.sums == block.sum(0)).all()
        assert np.allclose(spectrum.vectors.T @ spectrum.vectors, np.eye(width), atol=1e-10)
        assert np.allclose(spectrum.vectors * spectrum.values @ spectrum.vectors.T, apart.T @ apart, atol=1e-9 * np.abs(apart.T @ apart).max())


def test_equal_to_numpy(spark):
    draw = np.random.default_rng(1)
    made = draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(made)] + [(3, made[3].tolist(), "x"), (None, made[4].tolist(), "x")]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (903, [float("nan")] * 6, "x"), (904, [float("-inf")] * 6, "x")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, x string").repartition(40)
    found = w.whiten(df, 4).toPandas()
    x = np.floor(np.array([v for _, v, _ in rows]) * 1024).astype(np.int64) + 100_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    assert len(found) == 4 * len(rows) and set(found.n) == {len(rows)} and found.identity_error.max() < 1e-9
    one = found[found.vec_id == 7].sort_values("component")
    assert np.allclose(np.abs(one.whitened), np.abs(expected[7])) and np.allclose(one.explained, values[:-5:-1] / values.sum())
    assert set(one.deviation) == {int(((len(x) * x[7] - x.sum(0)) ** 2).sum())}
    assert w.whiten(df.limit(0)).columns == list(found.columns)


def test_vectors_that_do_not_vary_have_no_directions(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<double>")
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(5)], "vec_id long, embedding array<double>")
    assert w.whiten(same).count() == 0 and w.whiten(line).count() == 5


def test_deviations_beyond_floating_point():
    block = np.array([[3_000_000, 1], [0, 2]])
    assert w.deviations(block, 900, block.sum(0)).tolist() == [sum((900 * int(x) - int(s)) ** 2 for x, s in zip(row, block.sum(0))) for row in block]
    with pytest.raises(OverflowError):
        w.deviations(block, 1 << 40, block.sum(0))
