"""Operations on made-up vectors, held against plain linear algebra and full search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from kartoteka.llm import vector_search, whitening

SCHEMA = "vec_id long, embedding array<float>, n int, width int, data string, ids long"


def made_up_vectors(n: int, width: int, seed: int = 0) -> list[list[float]]:
    """Vectors in a few directions, some of them repeated."""
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((n, width)) * np.linspace(1, 0.1, width) + 0.3
    x[n // 2: n // 2 + n // 8] = x[0]
    return x.astype(np.float32).tolist()


def frame(spark, vectors: list):
    return spark.createDataFrame([(i, v, 1, 2, "d", 3) for i, v in enumerate(vectors)], SCHEMA)


def unusable(width: int) -> list:
    return [None, [None] * width, [1.0] * (width - 1) + [math.nan], [math.inf] + [0.0] * (width - 1)]


@pytest.mark.parametrize("width", [1, 5, 20])
def test_whitening(spark, width):
    usable = made_up_vectors(300, width)
    vectors = usable + unusable(width)
    rows = whitening.whiten(frame(spark, vectors).repartition(3).select("vec_id", "embedding")).collect()
    x = np.floor(1024 * np.array(usable)).astype(int) + 100_000
    n, m = len(x), min(8, width)
    assert sorted((r["vec_id"], r["component"]) for r in rows) == [(i, c + 1) for i in range(n) for c in range(m)]
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert all(r["n"] == n and r["deviation"] == deviation[r["vec_id"]] and r["identity_error"] < 1e-12 for r in rows)
    own = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(own.T @ own / n)
    expected = own @ axes[:, ::-1][:, :m] / np.sqrt(values[::-1][:m])
    got, explained = np.zeros((n, m)), np.zeros(m)
    for r in rows:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        explained[r["component"] - 1] = r["explained"]
    assert explained == pytest.approx(values[::-1][:m] / values.sum())
    assert np.abs(got * np.sign((got * expected).sum(axis=0)) - expected).max() < 1e-9


def test_components_of_a_large_matrix_with_close_eigenvalues():
    rng = np.random.default_rng(2)
    axes = np.linalg.qr(rng.standard_normal((400, 400)))[0]
    values = np.linspace(1, 2, 400)
    found_values, found = whitening.principal_components(lambda u: axes @ (values[:, None] * (axes.T @ u)), 400, 8)
    assert found_values == pytest.approx(values[::-1][:8], rel=1e-12)
    assert np.abs(np.abs((found * axes[:, ::-1][:, :8]).sum(axis=0)) - 1).max() < 1e-12


def test_whitening_without_variance_gives_no_rows(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 4, [[]]):
        assert whitening.whiten(frame(spark, vectors).select("vec_id", "embedding")).count() == 0
    # Both vectors lie on one line, so there is one component.
    assert whitening.whiten(frame(spark, [[1.0, 2.0], [3.0, 4.0]]).select("vec_id", "embedding")).count() == 2


def test_vectors_of_different_lengths_are_refused(spark):
    with pytest.raises(ValueError, match="between 1 and 2"):
        whitening.whiten(frame(spark, [[1.0, 2.0], [3.0]]).select("vec_id", "embedding"))


@pytest.mark.parametrize("sizes", [{}, {"SHARE_VECTORS": 100, "LOT_QUERIES": 10, "BLOCK_VECTORS": 30, "CELL_VECTORS": 7, "BATCH_QUERIES": 5}])
def test_search_equals_comparing_everything(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(vector_search, name, value)
    usable = made_up_vectors(500, 20)
    rows = [(i, v) for i, v in enumerate(usable + unusable(20))] + [(40, usable[40]), (40, usable[41]), (None, usable[60]), (-20, [100.0] * 20)]
    got = vector_search.largest_products(spark.createDataFrame(rows, "n long, vector array<double>").repartition(4), lambda i: i % 20 == 0, k=15).collect()
    usable_rows = [(i, np.floor(64 * np.array(v)).astype(int)) for i, v in rows if v is not None and None not in v and np.isfinite(v).all()]
    expected = []
    for q, (i, x) in enumerate(usable_rows):
        if i is not None and i % 20 == 0:
            scores = sorted((-int(x @ y), j is None, j or 0) for c, (j, y) in enumerate(usable_rows) if c != q)[:15]
            expected += [(i, r + 1, None if none else j, -s) for r, (s, none, j) in enumerate(scores)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_pivots_rule_out_far_cells():
    rng = np.random.default_rng(4)
    centres = rng.integers(-100, 100, (50, 16))
    x = np.repeat(centres, 200, axis=0) + rng.integers(-3, 4, (10_000, 16))
    table = vector_search.PivotTable.build(x, centres[:32].astype(float))
    queries = x[::1000]
    bounds = table.bounds(queries, centres[:32].astype(float))
    products = queries @ table.vectors.T
    most = np.maximum.reduceat(products, table.first[:-1], axis=1)
    assert (bounds >= most).all()
    assert (bounds < np.sort(products, axis=1)[:, -20:-19]).mean() > 0.5


def test_search_in_small_tables(spark):
    search = vector_search.largest_products
    for rows in ([], [(0, None)], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]):
        assert search(spark.createDataFrame(rows, "id long, v array<float>"), lambda i: i % 20 == 0).count() == 0
    assert [tuple(r) for r in search(spark.createDataFrame([(0, []), (1, [])], "id long, v array<float>"), lambda i: i % 20 == 0).collect()] == [(0, 1, 1, 0)]
