"""Combined lookups, thematic views, normalized tables and the key probe,
checked against brute-force Python over the same tables."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from pressvault.operators import catalogs, joins, lookup, tagging
from pressvault.plans import tables as tb
from pressvault.sources.archive import read_archive


def _archive(tables_dir):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{tables_dir}/stored_articles.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _ids(df):
    return sorted(r["gkg_record_id"] for r in df.select("gkg_record_id").collect())


def _brute_find(rows, start=None, end=None, outlets=None, themes=None, organizations=None,
                persons=None, location=None, match="any"):
    def holds(values, wanted):
        values = set(values or [])
        if match == "any":
            return any(w in values for w in wanted)
        return all(w in values for w in wanted)

    out = []
    for r in rows:
        ts = r["published_at"]
        if start is not None and (ts is None or ts < start):
            continue
        if end is not None and (ts is None or ts >= end):
            continue
        if outlets is not None and r["media_outlet"] not in outlets:
            continue
        if themes is not None and not holds(r["theme_codes"], themes):
            continue
        if organizations is not None and not holds(r["organization_names"], organizations):
            continue
        if persons is not None and not holds(r["person_names"], persons):
            continue
        if location:
            mentions = r["location_mentions"] or []
            if not any(all(m[k] == v for k, v in location.items()) for m in mentions):
                continue
        out.append(r["gkg_record_id"])
    return sorted(out)


CASES = [
    dict(start=dt.datetime(2020, 1, 1), end=dt.datetime(2021, 1, 1),
         themes=["GEN_COMMENTARY", "ENV_NOT_IN_FEED"]),
    dict(themes=["GEN_MEDIA_NOTE", "GEN_OFFICIAL_VOICE"], match="all"),
    dict(outlets=["vientosur24.cl", "VIENTOSUR24.CL"], start=dt.datetime(2021, 3, 1),
         end=dt.datetime(2021, 4, 1)),
    dict(location={"country_code": "CI", "adm1_code": "CI05", "location_type": 4},
         start=dt.datetime(2018, 1, 1)),
    dict(themes=[], match="all", end=dt.datetime(2017, 1, 1)),
    dict(themes=[]),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("case", range(len(CASES)))
def test_find_articles_matches_brute_force(spark, request, which, case):
    tables_dir = request.getfixturevalue(which)
    params = CASES[case]
    got = _ids(lookup.find_articles(tb.archive(spark, tables_dir), **params))
    assert got == _brute_find(_archive(tables_dir), **params)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_find_articles_by_names_any_and_all(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = _archive(tables_dir)
    arts = tb.archive(spark, tables_dir)
    orgs = lookup.most_frequent_values(arts, "organization_names", 2)
    persons = lookup.most_frequent_values(arts, "person_names", 2)
    for match in ("any", "all"):
        got = _ids(lookup.find_articles(arts, organizations=orgs, persons=persons, match=match))
        assert got == _brute_find(rows, organizations=orgs, persons=persons, match=match)


def test_find_articles_prunes_month_partitions(spark, small_dir, tmp_path):
    from pressvault.sources.archive import write_articles

    path = str(tmp_path / "archive")
    write_articles(tb.archive(spark, small_dir), path, mode="overwrite")
    arts = read_archive(spark, path, with_month=True)
    df = lookup.find_articles(arts, start=dt.datetime(2021, 3, 1), end=dt.datetime(2021, 4, 1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(published_month" in plan
    assert "PushedFilters: [IsNotNull(published_at), GreaterThanOrEqual(published_at" in plan
    expected = _brute_find(_archive(small_dir), start=dt.datetime(2021, 3, 1),
                           end=dt.datetime(2021, 4, 1))
    assert _ids(df) == expected


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_thematic_views_equal_category_views(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    arts, rules = tb.archive(spark, tables_dir), tb.rules(spark, tables_dir)
    views = tagging.thematic_views(arts, rules, view_prefix="tv_")
    categories = {r["category"] for r in rules.where(F.col("kind").isin("theme", "organization"))
                  .select("category").distinct().collect()}
    assert set(views) == categories
    for category, view in views.items():
        expected = _ids(tagging.category_view(arts, rules, category))
        assert _ids(view) == expected
        name = "tv_" + "".join(ch if ch.isalnum() or ch == "_" else "_" for ch in category)
        assert _ids(spark.table(name)) == expected


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_entity_tables_link_to_their_catalogs(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = _archive(tables_dir)
    t = catalogs.entity_tables(tb.archive(spark, tables_dir))
    assert set(t) == {"themes", "organizations", "persons", "locations", "article_themes",
                      "article_organizations", "article_persons", "article_locations"}
    for plural, column, value in (("themes", "theme_codes", "theme_code"),
                                  ("organizations", "organization_names", "organization_name"),
                                  ("persons", "person_names", "person_name")):
        cat = {r[value]: (r[f"{value}_id"], r["n_articles"]) for r in t[plural].collect()}
        expected = {}
        for r in rows:
            for v in set(r[column] or []):
                expected[v] = expected.get(v, 0) + 1
        assert {k: v[1] for k, v in cat.items()} == expected
        assert len({v[0] for v in cat.values()}) == len(cat)
        links = t[f"article_{plural}"].collect()
        ids = {v[0] for v in cat.values()}
        assert len(links) == sum(expected.values())
        assert all(r[f"{value}_id"] in ids for r in links)
    loc_ids = {r["location_id"] for r in t["locations"].collect()}
    loc_links = t["article_locations"].collect()
    assert len(loc_links) == sum(len(r["location_mentions"] or []) for r in rows)
    assert all(r["location_id"] in loc_ids for r in loc_links)


def test_natural_ids_keep_null_apart_from_empty(spark):
    df = spark.createDataFrame([(None,), ("",), ("a",)], "v string")
    ids = [r[0] for r in df.select(catalogs._natural_id("v")).collect()]
    assert len(set(ids)) == 3


@pytest.mark.parametrize("max_keys", [None, 10, 10**9])
def test_new_records_same_with_and_without_broadcast(spark, max_keys):
    batch = spark.createDataFrame(
        [("a", 1), ("b", 2), ("c", 3), ("c", 4), (None, 5)], "gkgrecordid string, x int")
    stored = spark.createDataFrame([("b",), ("z",), (None,)], "gkg_record_id string")
    got = sorted(joins.new_records(batch, stored, max_keys=max_keys).collect(),
                 key=lambda r: r["x"])
    # A NULL key never equals a stored key, so it is not dropped here; the
    # loader validates NULL ids before this step.
    assert [(r["gkgrecordid"], r["x"]) for r in got] == [("a", 1), ("c", 3), ("c", 4), (None, 5)]


def test_broadcast_if_small_measures_size(spark):
    small = spark.range(5)
    assert "broadcast" in joins.broadcast_if_small(small, 10)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in joins.broadcast_if_small(small, 4)._jdf.queryExecution().logical().toString().lower()
