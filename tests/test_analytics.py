"""Analytics jobs checked against brute-force computations in plain Python."""

import datetime as dt
import json
import math
import unicodedata
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import Row

from pressvault.plans import jobs


def _archive_rows(tables_dir):
    con = duckdb.connect()
    cur = con.execute(f"SELECT gkg_record_id, published_at, media_outlet, tone_avg, theme_codes, "
                      f"organization_names, person_names FROM "
                      f"read_parquet('{tables_dir}/stored_articles.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _co_weights(rows, column, min_articles):
    w = defaultdict(int)
    for r in rows:
        vs = sorted(set(r[column] or []))
        for i, a in enumerate(vs):
            for b in vs[i + 1:]:
                w[(a, b)] += 1
    return {k: v for k, v in w.items() if v >= min_articles}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_person_centrality_solves_pagerank(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    w = _co_weights(_archive_rows(tables_dir), "person_names", 2)
    nodes = sorted({x for k in w for x in k})
    got = {r["person_name"]: (r["rank"], r["degree"]) for r in
           jobs.person_centrality(spark, tables_dir).collect()}
    assert set(got) == set(nodes)
    if not nodes:
        return
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for (a, b), v in w.items():
        m[idx[a], idx[b]] = m[idx[b], idx[a]] = v
    total = m.sum(axis=0)
    n = len(nodes)
    # rank = 0.15/N + 0.85 * M_norm @ rank, solved exactly.
    p = m / total
    rank = np.linalg.solve(np.eye(n) - 0.85 * p, np.full(n, 0.15 / n))
    assert abs(sum(v[0] for v in got.values()) - 1.0) < 1e-9
    for name, i in idx.items():
        assert abs(got[name][0] - rank[i]) < 1e-9
        assert got[name][1] == int((m[i] > 0).sum())


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_organization_components_match_union_find(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    w = _co_weights(_archive_rows(tables_dir), "organization_names", 3)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in w:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    expected = {x: (min(ms), len(ms)) for ms in members.values() for x in ms}
    got = {r["organization_name"]: (r["component"], r["component_size"]) for r in
           jobs.organization_comention_components(spark, tables_dir).collect()}
    assert got == expected


def test_tone_model_solves_ridge(spark, small_dir):
    rows = [r for r in _archive_rows(small_dir) if r["tone_avg"] is not None]
    counts = defaultdict(int)
    for r in rows:
        for t in set(r["theme_codes"]):
            counts[t] += 1
    feats = sorted(t for t, c in counts.items() if c >= 50)
    x = np.array([[1.0] + [1.0 if t in set(r["theme_codes"]) else 0.0 for t in feats] for r in rows])
    y = np.array([r["tone_avg"] for r in rows])
    pen = np.eye(len(feats) + 1)
    pen[0, 0] = 0.0
    beta = np.linalg.solve(x.T @ x + pen, x.T @ y)
    got = {r["theme_code"]: (r["coefficient"], r["n_articles"]) for r in
           jobs.tone_model_by_theme(spark, small_dir).collect()}
    assert got[None][1] == len(rows)
    assert abs(got[None][0] - beta[0]) < 1e-8
    assert set(got) - {None} == set(feats)
    for i, t in enumerate(feats):
        assert abs(got[t][0] - beta[i + 1]) < 1e-8
        assert got[t][1] == counts[t]


def _month(ts):
    return dt.date(ts.year, ts.month, 1)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approximate_aggregates_within_bounds(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = [r for r in _archive_rows(tables_dir) if r["published_at"] is not None]
    outlets, tones = defaultdict(set), defaultdict(list)
    for r in rows:
        if r["media_outlet"] is not None:
            outlets[_month(r["published_at"])].add(r["media_outlet"])
        if r["tone_avg"] is not None:
            tones[_month(r["published_at"])].append(r["tone_avg"])
    for r in jobs.approx_distinct_outlets_monthly(spark, tables_dir).collect():
        exact = len(outlets[r["month"]])
        assert abs(r["approx_outlets"] - exact) <= 0.05 * exact
    for r in jobs.approx_tone_quantiles_monthly(spark, tables_dir).collect():
        values = sorted(tones[r["month"]])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_sample_is_exact_size_whole_rows_and_repeatable(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = [r for r in _archive_rows(tables_dir) if r["published_at"] is not None]
    per_month = defaultdict(int)
    for r in rows:
        per_month[_month(r["published_at"])] += 1
    a = jobs.sample_articles_monthly(spark, tables_dir, k=3, seed=5)
    got = a.collect()
    ids = [r["gkg_record_id"] for r in got]
    assert len(ids) == len(set(ids))
    sizes = defaultdict(int)
    for r in got:
        sizes[_month(r["published_at"])] += 1
    assert dict(sizes) == {m: min(3, n) for m, n in per_month.items()}
    again = {r["gkg_record_id"] for r in jobs.sample_articles_monthly(spark, tables_dir, k=3, seed=5).collect()}
    assert again == set(ids)
    other = {r["gkg_record_id"] for r in jobs.sample_articles_monthly(spark, tables_dir, k=3, seed=6).collect()}
    assert other != set(ids)
    assert a.columns == jobs.tb.archive(spark, tables_dir).columns


def _key(s):
    return " ".join(unicodedata.normalize("NFC", s).lower().split())


@pytest.mark.parametrize("column,job", [("organization_names", "organization_name_variants"),
                                        ("person_names", "person_name_variants")])
def test_name_variants_brute_force(spark, odd_dir, column, job):
    rows = _archive_rows(odd_dir)
    holders = defaultdict(set)
    for r in rows:
        for v in set(r[column]):
            holders[v].add(r["gkg_record_id"])
    groups = defaultdict(list)
    for v in holders:
        groups[_key(v)].append(v)
    expected = {}
    for k, vs in groups.items():
        if len(vs) >= 2:
            vs = sorted(vs)
            canonical = sorted(vs, key=lambda v: (-len(holders[v]), v))[0]
            expected[k] = (canonical, vs, len(set().union(*(holders[v] for v in vs))))
    got = {r["name_key"]: (r["canonical"], list(r["variants"]), r["n_articles"])
           for r in getattr(jobs, job)(spark, odd_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_theme_share_trend_brute_force(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = [r for r in _archive_rows(tables_dir) if r["published_at"] is not None]
    total, carry = defaultdict(int), defaultdict(int)
    for r in rows:
        m = _month(r["published_at"])
        total[m] += 1
        for t in set(r["theme_codes"]):
            carry[(t, m)] += 1

    def shift(m, k):
        y, mo = divmod(m.year * 12 + m.month - 1 - k, 12)
        return dt.date(y, mo + 1, 1)

    def share(t, m):
        return carry.get((t, m), 0) / total[m]

    expected = {}
    themes = {t for t, _ in carry}
    for t in themes:
        for m in total:
            if (t, m) not in carry and (t, shift(m, 1)) not in carry:
                continue
            prev = shift(m, 1)
            change = share(t, m) - share(t, prev) if prev in total else None
            window = [x for x in (m, shift(m, 1), shift(m, 2)) if x in total]
            expected[(t, m)] = (share(t, m), change, sum(share(t, x) for x in window) / len(window))
    got = {(r["theme_code"], r["month"]): (r["share"], r["change"], r["avg3"])
           for r in jobs.theme_share_trend(spark, tables_dir).collect()}
    assert set(got) == set(expected)
    for k, (s, c, a) in expected.items():
        gs, gc, ga = got[k]
        assert abs(gs - s) < 1e-12 and abs(ga - a) < 1e-12
        assert (gc is None and c is None) or abs(gc - c) < 1e-12


def plain(value):
    """A value as JSON holds it."""
    if isinstance(value, Row):
        return {name: plain(v) for name, v in value.asDict().items()}
    if isinstance(value, list):
        return [plain(v) for v in value]
    return value.isoformat() if isinstance(value, dt.datetime) else value


def test_export_keeps_every_value(spark, odd_dir):
    docs = {r["gkg_record_id"]: json.loads(r["doc"])
            for r in jobs.export_archive_json(spark, odd_dir).collect()}
    articles = {a["gkg_record_id"]: plain(a) for a in jobs.tb.archive(spark, odd_dir).collect()}
    for doc in docs.values():
        for column in ("published_at", "loaded_at"):
            doc[column] = doc[column] and dt.datetime.fromisoformat(doc[column]).isoformat()
    assert articles and docs == articles


def test_graph_iterations_do_not_pile_up(spark, small_dir):
    import os

    from pressvault.session import checkpoint_root, local_path

    root = os.path.join(local_path(checkpoint_root(spark)), "pressvault")

    def graph_folders():
        if not os.path.isdir(root):
            return set()
        return {d for d in os.listdir(root) if d.startswith("graph-")}

    before = graph_folders()
    jobs.person_centrality(spark, small_dir).collect()
    jobs.organization_comention_components(spark, small_dir).collect()
    # Each run keeps its edge table and its last written iteration only.
    assert len(graph_folders() - before) <= 4


def test_quote_pattern_reads_a_backslash_literally(spark):
    from pressvault.operators.lookup import search_quotes

    rows = [("a", None, "x", "see C:\\dir\\file"), ("b", None, "x", "see C:dir")]
    articles = spark.createDataFrame(
        rows, "gkg_record_id string, published_at timestamp_ntz, media_outlet string, mentioned_quotes string")
    assert [r.gkg_record_id for r in search_quotes(articles, "%C:\\dir%").collect()] == ["a"]


def test_components_of_a_long_chain(spark):
    from pressvault.operators.graph import connected_components

    names = [f"n{i * 7919 % 500:03d}" for i in range(500)]
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string")
    found = connected_components(edges).collect()
    assert len(found) == 500 and {r.component for r in found} == {"n000"}


def test_small_amounts_keep_their_value(spark):
    from pressvault.operators.reports import amounts_by_object

    articles = spark.createDataFrame(
        [("a", [(1e-10, "Gold", 1)])],
        "gkg_record_id string, mentioned_amounts array<struct<amount double, object string, char_offset int>>")
    assert amounts_by_object(articles).first().total_amount == 1e-10


@pytest.mark.parametrize("outlets, expected", [
    ("ab", (1, None)), ("ab ab aab", (3, None)), ("ab bc ca", (3, None)), ("a abb", (2, 1.0)), ("", (0, None))])
def test_coverage_correlation_of_constant_series(spark, outlets, expected):
    from pressvault.operators.reports import coverage_correlation

    # One word of outlets for each year.
    rows = [(dt.datetime(2018 + i, 3, 1), o) for i, year in enumerate(outlets.split()) for o in year]
    found = coverage_correlation(spark.createDataFrame(rows, "published_at timestamp_ntz, media_outlet string")).collect()
    assert [tuple(r) for r in found] == [(expected[0], expected[1] and pytest.approx(expected[1]))]
