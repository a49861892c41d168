"""Recurring combinations equal all subsets of small invented archives."""

import random
from collections import Counter
from itertools import combinations

import pytest

from pressvault.operators.itemsets import frequent_combinations

ARTICLE = "gkg_record_id string, theme_codes array<string>, organization_names array<string>"


def by_force(rows, min_articles, min_share, generic):
    carried = Counter(t for _, themes, _ in rows for t in set(themes or []))
    held = Counter()
    for _, themes, names in rows:
        items = {("T", t) for t in themes or [] if t is not None and carried[t] < generic * len(rows)}
        items |= {("O", n) for n in names or [] if n is not None}
        for size in range(2, len(items) + 1):
            held.update(frozenset(c) for c in combinations(items, size))
    return {(tuple(sorted(v for k, v in c if k == "T")), tuple(sorted(v for k, v in c if k == "O"))): n
            for c, n in held.items() if n >= min_articles and n >= min_share * len(rows)}


@pytest.mark.parametrize("min_articles, min_share, generic", [(3, 0.0, 0.5), (1, 0.05, 0.25), (2, 0.125, 2.0)])
def test_combinations_equal_all_subsets(spark, min_articles, min_share, generic):
    random.seed(min_articles)
    themes, names = ["A", "B", "C", "", "é", "ALL"], ["A", "a", " A", "Ü", "T"]
    rows = [(str(i), random.choices(themes, k=random.randrange(6)) + ["ALL"] * (i % 4 > 0), random.choices(names, k=random.randrange(5)))
            for i in range(77)]
    rows += [("x", None, ["A", None, "a"]), ("y", [None, "A", "A"], None), ("z", [], [])]
    found = frequent_combinations(spark.createDataFrame(rows, ARTICLE).repartition(3), min_articles, min_share, generic).collect()
    expected = by_force(rows, min_articles, min_share, generic)
    assert expected and len(found) == len(expected)
    assert {(tuple(r["theme_codes"]), tuple(r["organization_names"])): r["n_articles"] for r in found} == expected
    assert all(r["share"] == r["n_articles"] / 80 for r in found)


def test_archives_too_small_for_any_combination(spark):
    rows = spark.createDataFrame([("a", ["A", "B"], ["C"])], ARTICLE)
    assert frequent_combinations(rows, 2).count() == 0
    assert frequent_combinations(rows.limit(0), 1).count() == 0
    assert frequent_combinations(rows, 1, generic=2.0).count() == 4
