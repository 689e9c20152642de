"""Whitened embeddings against a plain eigen decomposition, with odd vectors."""

import numpy as np
import pytest

from mercato.llm import whitening

VECTORS = "vec_id long, embedding array<float>, label int"


def frame(spark, vectors, ids=None):
    return spark.createDataFrame([(i, v, 0) for i, v in zip(ids or range(len(vectors)), vectors)], VECTORS)


def plain(vectors, components):
    """Exact deviations, whitened values and explained shares."""
    x = np.floor(1024 * np.array(vectors, np.float32).astype(float)).astype(int) + 100_000
    n, total = len(x), x.sum(0)
    centred = x - total / n
    values, turned = np.linalg.eigh(centred.T @ centred / n)
    values, turned = values[::-1][:components], turned[:, ::-1][:, :components]
    return ((n * x - total) ** 2).sum(1), centred @ turned / np.sqrt(values), values / np.trace(centred.T @ centred / n)


def test_matches_plain_decomposition(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12))).tolist()
    rows = whitening.whiten(frame(spark, vectors).repartition(5)).toPandas().sort_values(["vec_id", "component"])
    assert len(rows) == 400 * 8 and rows["n"].eq(400).all()
    deviation, whitened, explained = plain(vectors, 8)
    got = rows["whitened"].to_numpy().reshape(400, 8)
    assert (rows["deviation"].to_numpy().reshape(400, 8) == deviation[:, None]).all()
    np.testing.assert_allclose(got * np.sign(got[0] * whitened[0]), whitened, atol=1e-8)
    np.testing.assert_allclose(rows["explained"].to_numpy()[:8], explained, rtol=1e-10)
    assert rows["identity_error"].nunique() == 1 and rows["identity_error"].iloc[0] < 1e-9
    assert np.abs(got.T @ got / 400 - np.eye(8)).max() < 1e-9


def test_odd_vectors_take_no_part(spark):
    good = [[0.5, 1.0, 2.0], [1.5, -1.0, 0.0], [0.0, 0.0, 0.0], [1.0, 4.0, -2.0]]
    odd = [None, [1.0, None, 2.0], [float("nan"), 0.0, 0.0], [float("inf"), 0.0, 0.0], [1e30, 0.0, 0.0], []]
    rows = whitening.whiten(frame(spark, good + odd)).toPandas()
    assert set(rows["vec_id"]) == {0, 1, 2, 3} and rows["n"].eq(4).all() and rows["component"].max() == 3
    assert rows.groupby("vec_id")["deviation"].first().tolist() == plain(good, 3)[0].tolist()


def test_repeated_rows_and_other_lengths(spark):
    vectors = [[1.0, 0.0], [1.0, 0.0], [0.0, 1.0], [3.0, 4.0, 5.0], [1.0, 0.0, 0.0], [2.0, 2.0, 2.0, 2.0]]
    rows = whitening.whiten(frame(spark, vectors, ids=[1, 1, None, 4, 5, 6])).toPandas()
    # Two components of variance are not there when all points lie on a line; a lone vector has none.
    assert rows.groupby("n").size().to_dict() == {3: 3, 2: 2}
    assert sorted(rows["vec_id"].dropna()) == [1, 1, 4, 5]


def test_tables_without_variance(spark):
    assert whitening.whiten(frame(spark, [])).count() == 0
    assert whitening.whiten(frame(spark, [[1.0, 2.0]] * 3)).count() == 0


@pytest.mark.parametrize("spectrum", [[5.0] * 12 + [1.0] * 8, [9.0, 5.0, 5.0] + [0.0] * 9, list(range(1, 41)),
                                      [1e6, 1.001, 1.0, 0.999] + [0.5] * 6, [2.0]])
def test_no_eigenvalue_is_missed(spectrum):
    turned = np.linalg.qr(np.random.default_rng(3).normal(size=(len(spectrum),) * 2))[0]
    matrix = (turned * spectrum) @ turned.T
    values, vectors = whitening.strongest((matrix + matrix.T) / 2, 8)
    wanted = [v for v in sorted(spectrum, reverse=True)[:8] if v > 0]
    np.testing.assert_allclose(values, wanted, atol=1e-12 * max(spectrum))
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(wanted)), atol=1e-8)
    np.testing.assert_allclose(matrix @ vectors.T, vectors.T * values, atol=1e-11 * max(spectrum))
