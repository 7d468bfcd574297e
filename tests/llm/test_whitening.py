"""Whitened embeddings against an eigenvalue decomposition of all vectors at once."""

import numpy as np
import pytest

from strata.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, component string"


def test_orthogonal_columns_factor_the_scatter():
    draw = np.random.default_rng(3)
    for rank, size in ((1, 1), (3, 7), (8, 8)):
        base = draw.standard_normal((size, rank)) * np.logspace(0, -4, rank)
        columns = whitening.orthogonal_columns(whitening.pivoted_cholesky(base @ base.T))
        assert columns.shape == (size, rank) and np.allclose(columns @ columns.T, base @ base.T, rtol=0, atol=1e-12)
        products = columns.T @ columns
        assert np.allclose(products, np.diag(np.diag(products)), rtol=0, atol=1e-12 * products.max())


@pytest.mark.parametrize("flat", [0, 3])
def test_whitened_embeddings(spark, flat):
    draw = np.random.default_rng(2)
    vectors = (draw.standard_normal((90, 6)) * [5, 3, 2, 1, 1, 1]).astype(np.float32)
    vectors[:, 6 - flat:] = 0.5
    usable = [(k, v.tolist(), "x") for k, v in enumerate(vectors)] + [(200 + k, vectors[0].tolist(), None) for k in range(50)]
    odd = [(900, None, ""), (901, [], ""), (902, [None] * 6, ""), (903, [float("nan")] * 6, ""), (904, [1e30] * 6, ""), (905, [1.0], "")]
    rows = whitening.whitened_components(spark.createDataFrame(usable + odd, SCHEMA), n_components=5).collect()

    x = {k: np.floor(64 * np.array(v)).astype(int) + 1_000_000 for k, v, _ in usable}
    distinct = np.unique(np.stack(list(x.values())), axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, axes = np.linalg.eigh(np.cov((distinct - sums / n).T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(rows) == len(usable) * min(5, 6 - flat)
    signs = {}
    for r in rows:
        k = r.component - 1
        expected = (x[r.vec_id] - sums / n) @ axes[:, k] / np.sqrt(values[k])
        assert abs(signs.setdefault(k, np.sign(expected * r.whitened)) * r.whitened - expected) < 1e-8
        assert (r.n, r.deviation) == (n, int(((n * x[r.vec_id] - sums) ** 2).sum()))
        assert abs(r.explained - values[k] / values.sum()) < 1e-9 and r.identity_error < 1e-9


def test_no_variance_no_components(spark):
    for rows in ([], [(1, None, None)], [(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)]):
        assert whitening.whitened_components(spark.createDataFrame(rows, SCHEMA), 3).count() == 0
