"""Near-duplicate vectors against all cosines, over many lists."""

import numpy as np
import pytest

from pressvault.llm import near_vectors


def by_force(vectors):
    """Links and smallest reachable number of each vector."""
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= near_vectors.LEAST_COSINE
    np.fill_diagonal(linked, False)
    group = np.arange(len(unit))
    while True:
        least = np.minimum(group, np.where(linked, group, len(unit)).min(axis=1))
        if (least == group).all():
            return linked.sum(axis=1), group
        group = least


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(150, 16))
    near = centres[rng.integers(0, 150, 500)] + rng.normal(scale=0.2, size=(500, 16))
    return np.concatenate([centres, near, near[:20], near[:5] * 7]).tolist()


def test_every_pair_over_many_lists_is_found(spark, vectors, monkeypatch):
    monkeypatch.setattr(near_vectors, "LIST_VECTORS", 12)
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 8)
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = near_vectors.near_duplicate_vectors(rows).orderBy("vec_id").collect()
    links, groups = by_force(vectors)
    assert [r["n_links"] for r in found] == links.tolist() and sum(links) > 500
    assert [r["component_id"] for r in found] == groups.tolist()
    assert [r["kept"] for r in found] == [g == i for i, g in enumerate(groups.tolist())]


def test_odd_vectors_leave_the_others_alone(spark, vectors):
    v = vectors[0]
    rows = [(1, v), (2, v), (None, v), (3, [x * 1e-200 for x in v]), (4, [x * 1e200 for x in v]), (5, [0.0] * 16), (6, None), (7, [])]
    found = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found.collect()} == {
        1: (3, 1, True), 2: (3, 1, False), 3: (3, 1, False), 4: (3, 1, False),
        None: (0, None, True), 5: (0, 5, True), 6: (0, 6, True), 7: (0, 7, True)}
