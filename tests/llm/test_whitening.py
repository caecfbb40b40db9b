import numpy as np
import pytest

from placeloom.llm import eigen_interval, queries, whitening
from placeloom.sources.tables import read_table


def symmetric(values, seed=0):
    axes, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return axes * np.array(values) @ axes.T


@pytest.mark.parametrize("values", [
    np.geomspace(1e6, 1e-3, 64), np.linspace(1, 2, 64), [5.0] * 40, [1e8, *([3.0] * 20), *([2.999999] * 20)], [4.0, 2.0, 0, 0, 0],
    [1.0], [0.0, 0.0], np.linspace(9, 10, 150)])
def test_largest_eigenvalues(values):
    matrix = symmetric(values)
    matrix = (matrix + matrix.T) / 2
    got, vectors = eigen_interval.largest(matrix, 16)
    want = np.sort(np.array(values))[::-1][:16]
    want = want[want > 0]
    np.testing.assert_allclose(got, want, rtol=1e-8)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * got).max(initial=0) <= 1e-11 * max(values)


def test_eigenvalues_above_a_bound():
    values = np.concatenate([np.linspace(-3, 3, 30), [0, 0, 1e5]])
    matrix = symmetric(values)
    for bound in (-4, -1.001, 1e-3, 0.5, 2.9, 1e6):
        assert eigen_interval.count_above(matrix, bound) == np.count_nonzero(values > bound)
    assert eigen_interval.count_above(np.array([[0.0, 1], [1, 0]]), 0) == 1


def plain(x):
    """n, sums, eigenvalues and vectors of the different rows."""
    x = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    return len(x), x.sum(0), values[::-1], axes[:, ::-1]


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_whitened_rows(rows, kind):
    x = np.random.default_rng(3).integers(-50, 50, (300, 5)) * [9, 5, 3, 2, 1] + 10**6
    x[200:] = x[0]
    data = [(i, r, "kept") for i, r in enumerate(x.astype(int if kind == "bigint" else float).tolist())] + [(900, None, "a"), (901, [], "b"), (902, x[0].tolist()[:2], "c")]
    if kind == "double":
        data = [(i, v and [float(a) for a in v], t) for i, v, t in data]
    table = rows(data, f"id int, vector array<{kind}>, whitened string")
    model = whitening.fit(whitening.different(table), 3)
    n, sums, values, axes = plain(x)
    assert (model.moments.n, model.moments.sums.tolist()) == (n, sums.tolist())
    np.testing.assert_allclose(model.values, values[:3])
    np.testing.assert_allclose(model.explained, values[:3] / values.sum())
    got = {r.id: r for r in whitening.whiten(table, model).collect()}
    assert len(got) == len(data) and {got[i].vector for i in (900, 901, 902)} == {None} and got[901].whitened == "b"
    want = (x - sums / n) @ axes[:, :3] / np.sqrt(values[:3])
    np.testing.assert_allclose(np.abs([got[i].vector for i in range(300)]), np.abs(want), atol=1e-9)


@pytest.mark.parametrize("data", [[], [(1, None)], [(1, [4, 4]), (2, [4, 4])]])
def test_nothing_to_learn_from(rows, data):
    table = rows(data, "id int, vector array<bigint>")
    model = whitening.fit(whitening.different(table))
    assert len(model.values) == 0
    assert [r.vector or [] for r in whitening.whiten(table, model).collect()] == [[]] * len(data)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_tables(spark, request, folder):
    folder = request.getfixturevalue(folder)
    vectors = {r.vec_id: r.embedding for r in read_table(spark, folder, "embeddings").collect()}
    x = {i: np.floor(np.array(v, float) * 64).astype(int) + 10**6 for i, v in vectors.items() if v and None not in v and np.isfinite(v).all()}
    n, sums, values, axes = plain(np.array(list(x.values())))
    got = queries.whitened_vectors(spark, folder).collect()
    assert {(r.vec_id, r.component) for r in got} == {(i, c) for i in x for c in range(1, 17)} and len(got) == 16 * len(x)
    assert {r.n for r in got} == {n} and all(r.deviation == sum((n * x[r.vec_id] - sums) ** 2) for r in got)
    assert len({r.identity_error for r in got}) == 1 and got[0].identity_error < 1e-9
    want = {i: (v - sums / n) @ axes / np.sqrt(values) for i, v in x.items()}
    for r in got:
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-10
        assert abs(abs(r.whitened) - abs(want[r.vec_id][r.component - 1])) < 1e-6
