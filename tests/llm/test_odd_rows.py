"""Null ids, repeated rows and ids with two texts, in every operator that joins by id."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from pressvault.llm import contamination, language_model, near_text
from tests.llm.conftest import BLANKS, fold

ITEM = "which river runs through the old town"
# Texts made up for the test.
ROWS = [(1, f"a b {ITEM} c d e f g h"), (1, f"a b {ITEM} c d e f g h"), (1, "quite another text"), (2, None), (2, ""),
        (None, f"x {ITEM} " + "more words " * 9), (None, "quite another text"), (None, None), (3, "quite another text")]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(i, t, "s", 7) for i, t in ROWS],
                                 "doc_id long, text string, spans string, text_key int").repartition(2)


def counted(found):
    return Counter(tuple(r) for r in found.collect())


def test_benchmark_matches_give_a_row_for_each_row(spark, rows, monkeypatch):
    benchmark = spark.createDataFrame([(1, ITEM), (2, "not there at all")], "item_id long, text string")
    for limit in (100_000, 8):
        monkeypatch.setattr(contamination, "AUTOMATON_WORDS", limit)
        found = contamination.benchmark_matches(rows, benchmark, 7)
        hit = found.selectExpr("doc_id", "n_words", "size(spans)")
        assert counted(hit) == Counter((i, len((t or "").split()), int(ITEM in (t or ""))) for i, t in ROWS)
        kept = contamination.remove_matches(rows, benchmark, 7, 0.9)
        assert kept.columns == rows.columns
        assert counted(kept.selectExpr("doc_id", "array_join(split(text, ' +'), ' ')")) == Counter(
            (i, t and " ".join(re.split(" +", t.replace(ITEM, "")))) for i, t in ROWS)


def test_scores_give_a_row_for_each_row(rows, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 2)
    found = language_model.score_texts(rows, rows.where("doc_id = 1"))
    known = {w for i, t in ROWS if i == 1 for w in re.findall(BLANKS, fold(t))}
    expected = Counter()
    for i, t in ROWS:
        words = re.findall(BLANKS, fold(t))
        expected[i, len(words) + 1, sum(w in known for w in words) + 1] += 1
    assert counted(found.select("doc_id", "n_tokens", "n_known")) == expected


def test_texts_without_id_are_no_near_duplicates(rows):
    found = near_text.near_duplicates(rows)
    assert counted(found.select("doc_id", "component_id", "kept")) == Counter(
        (i, {3: 1}.get(i, i), i != 3) for i, _ in ROWS)


def test_pipeline_keeps_rows_and_columns(spark, rows, tmp_path, tokenizers_dir):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 0, 1), (3, 0, 1)], "doc_id long, toxic int, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    for docs in (rows, rows.limit(0)):
        expected = docs.count()
        for name, stage in corpus_pipeline.STAGES:
            found = stage(spark, docs, str(tmp_path))
            if name == "near duplicates" and expected:
                # Document 3 repeats a text of document 1.
                expected -= 1
            assert found.count() == expected, name
            if name != "token ids":
                assert found.columns == docs.columns, name
                docs = found


def test_pipeline_stages_remove_what_they_should(spark, tmp_path):
    clean = [" ".join(f"word{(i * j * 7 + j) % 900}" for j in range(1, 60)) for i in range(1, 120)]
    # Insults stand in for toxic language, and the key is made up.
    toxic = [f"{t} vile scum" for t in clean[60:]]
    texts = clean[:60] + toxic + [clean[0] + " end", f"{clean[1]} {ITEM} by night now {clean[2]}",
                                  f"{clean[3]} password: Zk3jP9qLm2Xv {clean[4]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spark.createDataFrame([(1, f"{ITEM} by night now")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, int(60 <= i < 119), 1) for i in range(119)], "doc_id long, toxic int, quality int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    found = {r.doc_id: r.text for r in docs.collect()}
    assert found.keys() == {*range(60), 120, 121}
    assert all(found[i] == texts[i] for i in range(60))
    assert ITEM not in found[120] and found[120].startswith(clean[1]) and found[120].endswith(clean[2])
    assert "Zk3jP9qLm2Xv" not in found[121] and found[121].startswith(clean[3])
