"""Whitened embeddings against numpy."""

import numpy as np
import pytest

from pressvault.llm.whitening import whiten_vectors


@pytest.fixture(scope="module")
def vectors():
    drawn = np.random.default_rng(1).normal(size=(60, 6)) * [5, 4, 3, 2, 1, 0.5]
    return [*drawn.tolist(), *[drawn[0].tolist()] * 30, drawn[3].tolist()]


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, n string")


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_equals_numpy(spark, vectors, weigh_copies):
    x = np.floor(256 * np.array(vectors)).astype(int)
    fit = x if weigh_copies else np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = np.abs((x - total / n) @ directions[:, :-5:-1]) / np.sqrt(values[:-5:-1])
    odd = [None, [1.0, None, 2.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, []]
    rows = whiten_vectors(table(spark, vectors + odd), weigh_copies=weigh_copies).orderBy("vec_id", "component").collect()
    assert [(r["vec_id"], r["component"]) for r in rows] == [(i, c) for i in range(len(x)) for c in (1, 2, 3, 4)]
    assert np.allclose(np.abs([r["whitened"] for r in rows]), expected.ravel(), atol=1e-9)
    assert [int(r["deviation"]) for r in rows[::4]] == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert {r["n"] for r in rows} == {n} and rows[0]["identity_error"] < 1e-9
    assert np.allclose([r["explained"] for r in rows[:4]], values[:-5:-1] / values.sum())


def test_vectors_of_each_length_are_fitted_apart(spark, vectors):
    short = [v[:2] for v in vectors]
    both = whiten_vectors(table(spark, short + vectors)).where(f"vec_id < {len(short)}").orderBy("vec_id", "component").collect()
    alone = whiten_vectors(table(spark, short)).orderBy("vec_id", "component").collect()
    assert len(alone) == 2 * len(short)
    assert np.allclose(np.abs([r["whitened"] for r in both]), np.abs([r["whitened"] for r in alone]))


def test_without_variance_there_are_no_components(spark, vectors):
    assert whiten_vectors(table(spark, [vectors[0]] * 5)).count() == 0
    assert whiten_vectors(table(spark, vectors).limit(0)).count() == 0


def test_huge_entries_do_not_fail(spark, vectors):
    rows = whiten_vectors(table(spark, [*vectors, [1e300] * 6, [-1e18] * 6])).collect()
    assert len({r["vec_id"] for r in rows}) == len(vectors) + 2
