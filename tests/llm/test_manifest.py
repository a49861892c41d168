"""Merkle manifest: roots and witnesses against a tree built in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from pressvault.llm.manifest import fold, leaf_digest, prove_membership


def joined(digests):
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [joined(nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.fixture(scope="module")
def leaves(spark):
    """Trees of one leaf, of whole and of unfinished runs; some ids are null or repeated."""
    sizes = {"-": 1, "va": 8, "vb": 9, "vc": 64, "vd": 131, "vé": 3}
    rows = [(tree, None if i == 5 else i // 2 if i > 6 else i, joined([tree, str(i)]), i) for tree, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows + rows[1:3], "tree string, id int, digest string, size_of int").repartition(5)


@pytest.mark.parametrize("block_levels", [1, 2, 4])
def test_witnesses_lead_to_the_root(leaves, block_levels):
    got = prove_membership(leaves, ["id"], block_levels).withColumn("folded", fold(F.col("digest"), "witness")).collect()
    trees = {}
    for r in sorted(leaves.collect(), key=lambda r: (r["id"] is not None, r["id"] or 0, r["digest"])):
        trees.setdefault(r["tree"], []).append(r["digest"])
    roots = {tree: root_of(nodes) for tree, nodes in trees.items()}
    root = root_of([roots[t] for t in sorted(roots, key=str.encode)])
    assert len(got) == leaves.count()
    assert {(r["tree"], r["subroot"]) for r in got} == set(roots.items())
    assert {r["root"] for r in got} == {r["folded"] for r in got} == {root}


def test_a_changed_leaf_leads_elsewhere(leaves):
    proofs = prove_membership(leaves, ["id"]).withColumn("folded", fold(F.sha2("digest", 256), "witness"))
    assert proofs.where("folded = root").count() == 0


def test_one_leaf_is_its_own_root(spark):
    row = prove_membership(spark.createDataFrame([("t", 1, "d1")], "tree string, id int, digest string"), ["id"]).first()
    assert (row["subroot"], row["root"], row["witness"]) == ("d1", "d1", [])


def test_no_leaves_no_root(leaves):
    assert prove_membership(leaves.limit(0), ["id"]).count() == 0


def test_null_and_empty_values_have_different_digests(spark):
    rows = spark.createDataFrame([(None, "é"), ("", "é")], "a string, b string").select(leaf_digest(F.col("a"), F.col("b"))).collect()
    assert [r[0] for r in rows] == [joined(["-", "2:é"]), joined(["0:", "2:é"])]
