"""Repeated passages, near duplicates and benchmark matches against brute force."""

import re

from pressvault.llm import contamination, near_text, repeats
from tests.llm.conftest import BLANKS, fold


def test_repeated_windows_are_cut(documents, texts, no_documents):
    size, first = 5, {}
    words = {i: re.findall(BLANKS, t or "") for i, t in texts.items()}
    for i, w in sorted(words.items()):
        for k in range(len(w) - size + 1):
            first.setdefault(tuple(w[k:k + size]), i)
    found = {r.doc_id: r for r in repeats.remove_repeats(documents, size).collect()}
    assert found.keys() == texts.keys()
    for i, w in words.items():
        gone = {j for k in range(len(w) - size + 1) if first[tuple(w[k:k + size])] < i for j in range(k, k + size)}
        assert found[i].text == " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone))
    assert repeats.remove_repeats(no_documents).count() == 0


def test_documents_without_id_stay_whole_and_their_neighbours_are_cut(spark):
    rows = [(1, "a b c d e"), (None, "a b c d e"), (2, "x a b c d e y"), (None, "p q r s t"), (3, "p q r s t")]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = [(r.doc_id, r.text, r.n_removed) for r in repeats.remove_repeats(table, 5).collect()]
    assert sorted(found, key=str) == sorted([
        (1, "a b c d e", 0), (None, "a b c d e", 0), (2, "x y", 5), (None, "p q r s t", 0), (3, "p q r s t", 0)], key=str)


def test_near_duplicate_groups(documents, texts, no_documents):
    def shingles(text):
        w = re.findall(BLANKS, fold(text))
        return {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and sets[i] and 100 * both >= 85 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    assert len(set(group.values())) < len(group) - 2
    found = near_text.near_duplicates(documents, 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_text.near_duplicates(no_documents).count() == 0


def test_benchmark_matches(spark, documents, texts, monkeypatch):
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = {1: texts[2], 2: texts[4], 3: "two words", 4: None, 5: "", 6: "one", 7: texts[2]}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    windows = {}
    for i, t in items.items():
        w = split.findall(fold(t))
        for k in range(max(1, len(w) - 5)) if w else ():
            windows.setdefault(tuple(w[k:k + 6]), set()).add(i)
    expected = {}
    for i, t in texts.items():
        w, hit, which = split.findall(fold(t)), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    which |= windows[tuple(w[k:k + size])]
        expected[i] = len(w), hit, sorted(which)
    # Once with one automaton and once with the items dealt over several.
    for limit in (100_000, 50):
        monkeypatch.setattr(contamination, "AUTOMATON_WORDS", limit)
        found = contamination.benchmark_matches(documents, benchmark, 6).collect()
        assert {r.doc_id: (r.n_words, {j for s in r.spans for j in range(s.start, s.end)}, r["items"])
                for r in found} == expected
    kept = {r.doc_id: r for r in contamination.remove_matches(documents, benchmark, 6).collect()}
    assert 2 not in kept and kept[0].text == texts[0] and kept[0].label == "k"
