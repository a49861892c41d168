"""The published category table follows the archive, also after a stopped run."""

import datetime as dt

import pytest

from pressvault.operators.changes import archive_changes
from pressvault.operators.tagging import category_monthly
from pressvault.plans import publish
from pressvault.plans import tables as tb
from pressvault.schema import ARTICLE_SCHEMA
from pressvault.sources.archive import append_articles, read_archive
from tests.compare import spark_rows


def articles(spark, rows):
    """Archive rows from ``(id, other values)``; columns not named are null."""
    empty = {f.name: [] if f.name in ("theme_codes", "organization_names", "person_names") else None for f in ARTICLE_SCHEMA}
    return spark.createDataFrame([tuple({**empty, "gkg_record_id": i, **values}.values()) for i, values in rows], ARTICLE_SCHEMA)


@pytest.fixture
def rules(spark):
    return spark.createDataFrame([(1, "c", "theme", "T"), (2, "d", "organization", "O")],
                                 "rule_id long, category string, kind string, term string")


def test_only_months_with_new_articles_are_computed_again(spark, rules, tmp_path, monkeypatch):
    archive, table = str(tmp_path / "archive"), str(tmp_path / "table")
    loaded = lambda number: {"loaded_at": dt.datetime(2021, 1, number)}
    at = lambda month: {"published_at": dt.datetime(2020, month, 5)}
    check = lambda: spark_rows(publish.read_category_table(spark, table)) == spark_rows(category_monthly(read_archive(spark, archive), rules))
    refresh = lambda: {(r["category"], r["month"].month): (r["n_articles"], r["share"], r["n_added"])
                       for r in publish.refresh_category_table(spark, archive, rules, table).collect()}

    assert refresh() == {} and publish.read_category_table(spark, table).count() == 0
    append_articles(articles(spark, [("1", {**at(1), **loaded(1), "theme_codes": ["T"], "tone_avg": 1.0}),
                                     ("2", {**at(2), **loaded(1), "theme_codes": ["T"], "organization_names": ["O"]})]), archive)
    assert refresh() == {("c", 1): (1, 1.0, 1), ("c", 2): (1, 1.0, 1), ("d", 2): (1, 1.0, 1)} and check()

    # An untagged article changes its month's shares; one without a time touches no month.
    append_articles(articles(spark, [("3", {**at(2), **loaded(2)}), ("4", {**loaded(2), "theme_codes": ["T"]})]), archive)
    stop = lambda *_: (_ for _ in ()).throw(KeyboardInterrupt)
    before = spark_rows(publish.read_category_table(spark, table))
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(publish, "write_pointer", stop)
        refresh()
    assert spark_rows(publish.read_category_table(spark, table)) == before

    # The next run makes up for the stopped one, together with what came since.
    append_articles(articles(spark, [("5", {**at(3), **loaded(3), "organization_names": ["O"]})]), archive)
    assert refresh() == {("c", 2): (1, 0.5, 0), ("d", 2): (1, 0.5, 0), ("d", 3): (1, 1.0, 1)} and check()
    assert refresh() == {} and check()


def test_changes_between_archives(spark):
    place = dict.fromkeys(["location_type", "name", "country_code", "adm1_code", "adm2_code", "lat", "long", "feature_id", "char_offset"])
    old = [("same", {"theme_codes": ["A", "B", "B"], "tone_avg": 0.0, "loaded_at": dt.datetime(2020, 1, 1)}), ("lost", {}),
           ("null", {"url": None, "location_mentions": None}), ("order", {"location_mentions": [{**place, "name": "x"}, place]}),
           ("accent", {"organization_names": ["é"], "mentioned_quotes": "A"})]
    new = [("same", {"theme_codes": ["B", "A"], "tone_avg": -0.0, "extraction_batch_id": "later"}), ("added", {"url": "u"}),
           ("null", {"url": "", "location_mentions": []}), ("order", {"location_mentions": [place, {**place, "name": "x"}]}),
           ("accent", {"organization_names": ["e\u0301"], "mentioned_quotes": "a"})]
    found = {r[0]: (r[1], r[2]) for r in archive_changes(articles(spark, old), articles(spark, new)).collect()}
    assert found == {"lost": ("lost", []), "added": ("added", []), "null": ("changed", ["url", "location_mentions"]),
                     "order": ("changed", ["location_mentions"]), "accent": ("changed", ["organization_names", "mentioned_quotes"])}


def test_an_archive_equals_itself(spark, small_dir):
    stored = tb.archive(spark, small_dir)
    assert archive_changes(stored, stored).count() == 0
    assert archive_changes(stored, stored.limit(0)).where("status = 'lost'").count() == stored.count()
