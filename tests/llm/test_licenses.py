"""Licence notices: places of phrases against a scan over words, and overlapping rules."""

import re

from pressvault.llm.licenses import find_licenses, license_rules, rule
from tests.llm.conftest import fold

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}

NOTICES = {  # invented texts
    0: "Released under the MIT License. See also the Apache License, Version 2.0!",
    1: "SPDX-License-Identifier: BSD-3-Clause",
    2: "GNU Lesser General Public License v2.1, or the GNU General Public License, version 3",
    3: "MIT license mit LICENSE apache-license general public public license",
    4: "license", 5: "", 6: None, 7: "permit license, licenses, Übermit license",
    8: "word " * 40_000 + "mit license " * 3000, 9: "CC BY-SA 4.0 and Creative Commons Attribution-ShareAlike 3.0",
}


def found(spark, texts, **options):
    docs = spark.createDataFrame(list(texts.items()), "id int, text string")
    return {r["id"]: r for r in find_licenses(docs, **options).collect()}


def test_phrases_stand_where_a_scan_finds_them(spark, texts):
    every = {**NOTICES, **{100 + i: t for i, t in texts.items()}}
    for i, row in found(spark, every).items():
        words = WORD.findall(fold(every[i]))
        places = sorted((k, label) for label, phrase in PHRASES.items() for k in range(len(words))
                        if words[k:k + len(phrase)] == phrase)
        assert row["n_words"] == len(words)
        assert sorted((n["first_word"], n["label"]) for n in row["notices"] if n["always"]) == places


def test_surer_and_longer_matches_suppress_those_within(spark):
    labels = {i: [n["label"] for n in r["notices"] if not n["always"]] for i, r in found(spark, NOTICES).items()}
    assert labels[0] == ["MIT", "Apache-2.0"]
    assert labels[1] == ["BSD-3-Clause"]
    assert labels[2] == ["LGPL-2.1", "GPL-3.0"]
    assert labels[4] == labels[5] == labels[6] == labels[7] == []
    assert labels[8] == ["MIT"] * 3000
    assert labels[9] == ["CC-BY-SA-4.0", "CC-BY-SA-3.0"]


def test_own_rules_and_positions(spark):
    rules = [rule("short", "b @c", 0.5), rule("long", "a b @c d", 0.5), rule("sure", "@e f", 0.9), rule("weak", "x @e f g", 0.1)]
    notices = found(spark, {1: "x a b c d b c x e f g"}, rules=rules)[1]["notices"]
    assert [tuple(n)[:3] for n in notices] == [("long", 1, 4), ("short", 5, 2), ("sure", 8, 2), ("weak", 7, 4)]


def test_other_columns_and_repeated_rows_are_kept(spark, documents, no_documents):
    clashing = documents.withColumnRenamed("label", "words").withColumnRenamed("source", "row")
    result = find_licenses(clashing.union(clashing))
    assert result.columns == [c for c in clashing.columns if c != "n_words"] + ["n_words", "notices"]
    assert result.count() == 2 * documents.count()
    assert find_licenses(no_documents).count() == 0


def test_there_are_hundreds_of_rules():
    rules = license_rules()
    assert len(rules) > 200 and all(re.compile(r.pattern) for r in rules)
