"""Vectors, archives, secrets and toxicity on rows made up for the tests."""

import base64
import hashlib
import random

import numpy as np
import pyarrow as pa

from pressvault.llm import near_vectors, secrets, toxicity, web_archive
from pressvault.session import work_dir


def test_vector_groups(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(80, 16))
    rows = [*base, *(base[:30] + 0.05 * rng.normal(size=(30, 16))), *base[:10], base[0] * 3]
    rows = [[float(x) for x in v] for v in rows] + [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0], []]
    sound = [i for i, v in enumerate(rows) if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]
    unit = {i: np.array(rows[i]) / np.linalg.norm(rows[i]) for i in sound}
    links = {i: [j for j in sound if i in unit and j != i and unit[i] @ unit[j] >= 0.95] for i in range(len(rows))}
    group = {i: i for i in links}
    for _ in rows:
        group = {i: min([g, *(group[j] for j in links[i])]) for i, g in group.items()}
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_duplicate_vectors(table).collect()}
    assert found == {i: (len(links[i]), group[i], group[i] == i) for i in links}
    assert near_vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_of_each_length_are_grouped(spark):
    rows = [[1.0, 0.0, 0.0], [1.0, 0.0], [1.0, 0.01, 0.0], [0.0, 1.0, 0.0], [1.0, 0.0], [1.0, 0.01], [0.0, 1.0], [2.0]]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_duplicate_vectors(table).collect()}
    assert found == {0: (1, 0), 1: (2, 1), 2: (1, 0), 3: (0, 3), 4: (2, 1), 5: (2, 1), 6: (0, 6), 7: (0, 7)}


def test_archive_round_trip_with_records_inside_payloads(spark):
    inner = ("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n")
    pages = [inner, "x" + inner * 3 + "WARC/1.1\r\n", None, "", "é\r\n\r\nWARC/1.1\r\n\r\n", inner, "y" * 50_000 + inner]
    table = spark.createDataFrame([(i, "http://example.org/\r\nContent-Length: 1", h) for i, h in enumerate(pages)],
                                  "page_id long, url string, html string")
    path = work_dir(spark, "archive-test")
    web_archive.write_archive(table.repartition(2), path)
    records = web_archive.read_archive(spark, path).collect()
    assert len(records) == len(pages)
    for r in records:
        number = int(r.record_id[len("<urn:page:"):-1])
        payload = (pages[number] or "").encode()
        last = max(i for i, h in enumerate(pages) if (h or "").encode() == payload)
        assert r.digest == base64.b32encode(hashlib.sha1(payload).digest()).decode() and r.length == len(payload)
        assert (r.record_type, bytes(r.payload)) == (("response", payload) if number == last else ("revisit", b""))
        assert r.refers_to == (None if number == last else f"<urn:page:{last}>")


def test_pages_without_id_leave_their_file_whole(spark, tmp_path):
    pages = [(1, "a"), (None, "b"), (2, "c"), (None, "a"), (None, "b"), (3, None)]
    spark.createDataFrame([(i, None, h) for i, h in pages], "page_id long, url string, html string").coalesce(1).write.parquet(
        str(tmp_path / "pages.parquet"))
    found = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in web_archive.archived_pages(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted([
        (1, 1, "response", None), (None, 1, "response", None), (2, 1, "response", None),
        (None, 1, "revisit", 1), (None, 1, "response", None), (3, 0, "response", None)], key=str)


def test_secrets(spark):
    # Invented credentials.
    random.seed(5)
    key = "".join(random.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(40))
    rows = ["é\x01password='abc12345' x", "Token: token : abcdefghijkl", "AKIA" + "B" * 12 + "é" + "0" * 32, None, "",
            f"the {key} end", "internationalization-committee-of-the-world", "getElementsByClassNameFromDocument"]
    table = spark.createDataFrame([(i, t, "s") for i, t in enumerate(rows)], "doc_id long, text string, secrets string")
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(table).collect()}
    assert found == {0: [(2, 0, 20)], 1: [], 2: [(0, 1, 16), (17, 2, 49)], 3: [], 4: [], 5: [(4, 3, 44)], 6: [], 7: []}
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(table).collect()}
    assert clean[0] == "é\x01[SECRET]' x" and clean[5] == "the [SECRET] end" and clean[6] == rows[6] and clean[3] is None


def test_severity_on_held_out_texts():
    random.seed(6)
    plain = [f"word{i}" for i in range(300)]
    rude = ["foul", "nasty", "vile"]

    def text(grade):
        words = random.choices(plain, k=40) + {0: [], 1: rude[:1], 2: rude}[grade]
        random.shuffle(words)
        return " ".join(words)

    grades = np.array([random.choice([0, 0, 0, 1, 2]) for _ in range(900)])
    texts = pa.array([text(g) for g in grades])
    model = toxicity.fit_severity(texts[:600], grades[:600])
    chance = model.at_least(toxicity._terms(texts[600:]))
    assert (((chance > 0.5).sum(axis=1) == grades[600:]).mean()) > 0.95
    assert (np.diff(chance, axis=1) <= 0).all()
    assert toxicity.fit_severity(pa.array([], pa.string()), np.empty(0, int)).at_least(
        toxicity._terms(pa.array([None, "x"]))).shape == (2, 1)


def test_no_nearby_severity_model_is_likelier(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "LEAST_DEVIATION", 0.5)
    monkeypatch.setattr(toxicity, "STEPS", 5000)
    held = np.random.default_rng(5).random((400, 3)) < 0.4
    grades = (held @ [1.5, 0.8, -0.6] + np.random.default_rng(6).logistic(size=400) > [[0.4], [1.5], [2.2]]).sum(axis=0)
    texts = pa.array([" ".join(w for w, h in zip(("ab", "cd", "ef"), row) if h) for row in held])
    model = toxicity.fit_severity(texts, grades)
    text, word = toxicity._features(toxicity._terms(texts), model.words)

    def loss(weights, thresholds):
        total = 0.0
        for i, grade in enumerate(grades.tolist()):
            position = sum(weights[word[text == i]])
            reach = [1.0, *(1 / (1 + np.exp(t - position)) for t in thresholds), 0.0]
            total -= np.log(reach[grade] - reach[grade + 1])
        return total / len(grades) + toxicity.PENALTY / 2 * (weights ** 2).sum()

    assert len(model.words) and (np.diff(model.thresholds) > 0).all()
    fitted, best = [model.weights, model.thresholds], loss(model.weights, model.thresholds)
    for part in (0, 1):
        for k in range(len(fitted[part])):
            for step in (-0.05, 0.05):
                moved = [x.copy() for x in fitted]
                moved[part][k] += step
                assert loss(*moved) > best
    # Scores in Spark are the model's.
    table = spark.createDataFrame([*enumerate(texts.to_pylist()), (None, None), (1, "")], "doc_id long, text string")
    chance = model.at_least(toxicity._terms(pa.array([*texts.to_pylist(), None, ""])))
    found = sorted((r.severity, r.grade, r.toxic) for r in toxicity.score_severity(table, model).collect())
    expected = sorted(zip(chance.sum(axis=1), (chance > 0.5).sum(axis=1), chance[:, 0] > 0.5))
    assert np.allclose(np.array(found, float), np.array(expected, float))
    assert toxicity.score_severity(table.limit(0), model).count() == toxicity.drop_toxic(table.limit(0), model).count() == 0


def test_only_toxic_labels_give_toxic_grades(spark):
    labels = {(0, 0): 0, (0, 1): 0, (0, None): 0, (1, 0): 2, (1, 1): 1, (1, None): 1, (None, 0): None, (None, 1): None}
    table = spark.createDataFrame([(i, *k) for i, k in enumerate(labels)], "doc_id long, toxic int, quality int")
    assert {r.doc_id: r.grade for r in toxicity.severity_labels(table).collect()} == dict(enumerate(labels.values()))
