"""Whitening against a direct eigendecomposition, on vectors made up for the tests."""

import numpy as np
import pytest

from pricewise.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, component int"


def table(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "x", 9) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def result(spark, vectors, **options):
    rows = whitening.whitened(table(spark, vectors), ["vec_id"], **options).collect()
    return {(r["vec_id"], r["component"]): r for r in rows}


def test_matches_eigenvectors_and_counts_copies_once(spark):
    draw = np.random.default_rng(3)
    mixed = draw.normal(size=(80, 7)) @ draw.normal(size=(7, 7)) * [5, 4, 3, 2, 1, .5, 1e-2] + 40
    vectors = [*mixed.tolist(), *[mixed[0].tolist()] * 60]
    found = result(spark, vectors)
    x = np.floor(np.array(vectors, np.float32).astype(float) * 256).astype(int)
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(axis=0)
    variances, lines = np.linalg.eigh(np.cov(different.T, bias=True))
    expected = (x - sums / n) @ lines[:, ::-1] / np.sqrt(variances[::-1])
    assert len(found) == 4 * len(vectors)
    for component in range(4):
        rows = [found[i, component + 1] for i in range(len(vectors))]
        given = np.array([r["whitened"] for r in rows])
        side = np.sign(given @ expected[:, component])
        np.testing.assert_allclose(given, side * expected[:, component], atol=1e-9)
        assert [r["deviation"] for r in rows] == ((n * x - sums) ** 2).sum(axis=1).tolist()
        assert rows[0]["explained"] == pytest.approx(variances[::-1][component] / variances.sum(), rel=1e-9)
        assert rows[0]["n"] == n and rows[0]["identity_error"] < 1e-9


def test_nearly_dependent_columns_keep_their_digits(spark):
    draw = np.random.default_rng(4)
    base = draw.integers(-10 ** 7, 10 ** 7, 300)
    vectors = np.column_stack([base, base + draw.integers(0, 2, 300), draw.integers(0, 2, 300)])
    wide = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.astype(float).tolist())],
                                 "vec_id long, embedding array<double>")
    rows = whitening.whitened(wide, ["vec_id"], steps=1).collect()
    assert {r["component"] for r in rows} == {1, 2, 3}
    assert rows[0]["identity_error"] < 1e-6


def test_unusable_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    found = result(spark, [[1, 2], None, [], [1, None], [nan, 1], [inf, 1], [3, 5], [2, 2], [1, 2, 3]])
    assert {i for i, _ in found} == {0, 6, 7}
    assert {c for _, c in found} == {1, 2}


def test_components_without_variance_are_null(spark):
    found = result(spark, [[1, 2, 7], [2, 4, 7], [3, 6, 7]])
    assert found[0, 1]["whitened"] == pytest.approx(-(1.5 ** .5)) or found[0, 1]["whitened"] == pytest.approx(1.5 ** .5)
    assert found[0, 2]["whitened"] is None and found[0, 3]["whitened"] is None
    same = result(spark, [[1, 2], [1, 2]])
    assert [same[0, c]["whitened"] for c in (1, 2)] == [None, None] and same[0, 1]["deviation"] == 0


def test_huge_entries_and_empty_tables(spark):
    found = result(spark, [[1e30, 0], [0, 1], [0, 2]])
    assert found[0, 1]["deviation"] is None and found[0, 1]["whitened"] is not None
    assert result(spark, []) == result(spark, [None, []]) == {}
