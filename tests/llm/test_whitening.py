"""Whitened components against an eigendecomposition of the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest

from indexlab.llm import whitening as wh


def table(spark, vectors, kind="array<double>"):
    return spark.createDataFrame([(v,) for v in vectors], f"v {kind}").repartition(4)


@pytest.mark.parametrize("scale", [1.0, 1e-7])
def test_components_match_eigenvectors(spark, scale):
    rng = np.random.default_rng(3)  # a nearly dependent dimension where scale is small
    x = rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6)) + 50
    x[:, 5] = x[:, 0] + scale * x[:, 5]
    rows = table(spark, x.tolist())
    model = wh.fit_whitening(rows)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(model.variances[:4], values[::-1][:4], rtol=1e-9)
    assert np.allclose(np.abs((model.axes[:4] * axes.T[::-1][:4]).sum(axis=1)), 1, atol=1e-9)
    assert wh.identity_error(rows, model, 4) < 1e-9
    white = np.array([r.whitened for r in wh.whiten(rows, model, "v", 4).collect()])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(4), atol=1e-9)


def test_constant_dimensions_and_equal_rows(spark):
    rows = table(spark, [[1, 5, 2], [3, 5, 6], [1, 5, 2], [9, 5, 18]], "array<long>")
    model = wh.fit_whitening(rows)
    assert model.count == 4 and model.sums.tolist() == [14, 20, 28]
    got = wh.whiten(rows, model, "v", 3).collect()
    assert all(r.whitened[0] is not None and r.whitened[1:] == [None, None] for r in got)
    same = table(spark, [[2.0, 1.0]] * 3)
    assert [r.whitened for r in wh.whiten(same, wh.fit_whitening(same), "v", 2).collect()] == [[None, None]] * 3
    assert wh.fit_whitening(same.limit(0)) is None


def test_job_over_odd_rows(spark, tmp_path):
    rng = np.random.default_rng(1)
    good = [rng.normal(size=5).tolist() for _ in range(50)]
    odd = [None, [], [None] * 5, [float("nan"), 1.0, 1.0, 1.0, 1.0], [float("inf")] * 5, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate(good + good[:1] * 20 + odd)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = wh.whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(got) == 70 * 4 and {r.n for r in got} == {50}
    x = np.floor(np.array(good, "f4").astype(float) * 256).astype(int)
    want = ((50 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert all(r.deviation == want[r.vec_id if r.vec_id < 50 else 0] for r in got)
    assert max(r.identity_error for r in got) < 1e-9
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert wh.whitened_embeddings(spark, f"{tmp_path}/none").collect() == []
