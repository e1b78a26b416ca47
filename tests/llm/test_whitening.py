import numpy as np
import pytest

from lendwatch.llm.whitening import identity_error, leading_components, positive_eigenvalues, whiten

SCHEMA = "vec_id long, embedding array<float>, white string"


def whole_steps(vectors):
    return np.floor(np.asarray(vectors, dtype=np.float32).astype(np.float64) * 1024) + 100_000


@pytest.mark.parametrize("values", [[3, 2, 1, 0.5], [5, 5, 5, 5, 5, 1, 1, 1, 1, 1, 1], [100, 1, 0.99, 0.98] + [0.5] * 20, [1], [4, 0, 0], [7, 7 - 1e-9] + list(np.linspace(0, 6, 30))])
def test_components_are_the_leading_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(5).standard_normal((len(values),) * 2))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    for limit in (0.25, 0.985, 4.5):
        assert positive_eigenvalues(matrix - limit * np.eye(len(matrix))) == sum(v > limit for v in values)
    found, vectors = leading_components(matrix, 8)
    wanted = sorted((v for v in values if v > 1e-9), reverse=True)[:8]
    assert np.allclose(found, wanted, rtol=1e-12, atol=0)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-9)


def test_whitened_vectors_match_a_plain_decomposition(spark):
    draw = np.random.default_rng(6)
    vectors = draw.standard_normal((400, 12)) @ np.diag(np.linspace(2, 0.2, 12)) + 0.3
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(7, vectors[7].tolist(), "again")]
    unusable = [(1000, None, "x"), (1001, [None] * 12, "x"), (1002, [float("nan")] * 12, "x"), (1003, [float("inf")] + [0.0] * 11, "x")]
    white, name, fit = whiten(spark.createDataFrame(rows + unusable, SCHEMA))
    steps = whole_steps([r[1] for r in rows])
    values, axes = np.linalg.eigh(np.cov(steps.T, bias=True))
    found = white.orderBy("vec_id").collect()
    assert name == "white_" and fit.n == len(found) == 401 and np.allclose(fit.values, values[::-1][:8], rtol=1e-11)
    sums = [int(s) for s in steps.sum(axis=0)]
    for row in found:
        own = whole_steps([row["embedding"]])[0]
        assert row[name]["deviation"] == sum((401 * int(x) - s) ** 2 for x, s in zip(own, sums, strict=True))
        plain = (own - steps.mean(axis=0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
        assert np.allclose(np.abs(plain), np.abs(row[name]["whitened"]), atol=1e-8)
    assert identity_error(white, name, 8) < 1e-10


def test_odd_tables(spark):
    assert whiten(spark.createDataFrame([], SCHEMA))[0].count() == 0
    equal, name, _ = whiten(spark.createDataFrame([(1, [0.5, 0.5], ""), (2, [0.5, 0.5], "")], SCHEMA))
    assert [(r[name]["deviation"], r[name]["whitened"]) for r in equal.collect()] == [(0, []), (0, [])]
    mixed, name, fit = whiten(spark.createDataFrame([(1, [], ""), (2, [1.0], ""), (3, [0.0, 2.0], ""), (4, [1e30, 0.0], "")], SCHEMA))
    assert len(fit.components) == 2 and all(np.isfinite(r[name]["whitened"]).all() for r in mixed.collect())
