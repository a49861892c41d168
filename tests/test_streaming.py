"""Streaming jobs: files arrive in several drops; restarts neither lose nor repeat work."""

import os
import tempfile

import duckdb
import pytest

from pressvault.plans import tables as tb
from pressvault.sources.archive import read_archive
from pressvault.streaming import (
    ingest_stream,
    read_alerts,
    read_daily_counts,
    start_category_alerts,
    start_daily_counts,
)

VALID = "^[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]$"
RELEVANT = ("(coalesce(contains(v2locations, '#CI#'), false) "
            "OR coalesce(contains(sourcecommonname, '.cl'), false))")
PUBLISHED = (f"(CASE WHEN regexp_matches(date, '{VALID}') "
             f"THEN try_strptime(date, '%Y%m%d%H%M%S') END)")


def _drop(spark, tables_dir, inbox, lo, hi, name):
    """Copy feed rows delivered in [lo, hi) into the inbox as one new file."""
    rows = tb.feed(spark, tables_dir).where(f"partition_date >= '{lo}' AND partition_date < '{hi}'")
    tmp = tempfile.mkdtemp(prefix="drop-")
    rows.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(inbox, f"{name}.parquet"))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stream_ingest_resumes_without_duplicates(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    root = tempfile.mkdtemp(prefix="ingest-")
    inbox, archive = f"{root}/inbox", f"{root}/archive"
    os.makedirs(inbox)
    base = tb.table_path(tables_dir, tb.ARCHIVE)

    def run():
        q = ingest_stream(spark, inbox, archive, f"{root}/checkpoint", f"{root}/quarantine",
                         base_path=base)
        q.awaitTermination()

    _drop(spark, tables_dir, inbox, "1900-01-01", "2019-01-01", "a")
    run()
    first = read_archive(spark, archive).count()
    _drop(spark, tables_dir, inbox, "2019-01-01", "2022-06-01", "b")
    _drop(spark, tables_dir, inbox, "2022-06-01", "2100-01-01", "c")
    run()
    got = [r["gkg_record_id"] for r in read_archive(spark, archive).collect()]
    run()  # a restart with no new files adds nothing
    assert read_archive(spark, archive).count() == len(got)
    assert len(got) == len(set(got)) and first <= len(got)

    con = duckdb.connect()
    expected = {r[0] for r in con.execute(f"""
        SELECT DISTINCT gkgrecordid FROM read_parquet('{tables_dir}/feed_records.parquet')
        WHERE gkgrecordid IS NOT NULL AND {RELEVANT}
          AND (date IS NULL OR {PUBLISHED} IS NOT NULL)
          AND gkgrecordid NOT IN (SELECT gkg_record_id FROM read_parquet('{base}'))""").fetchall()}
    assert set(got) == expected
    bad = spark.read.parquet(f"{root}/quarantine")
    assert bad.where("gkgrecordid IS NOT NULL AND date IS NULL").count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stream_daily_counts_resume(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    root = tempfile.mkdtemp(prefix="counts-")
    inbox, state = f"{root}/inbox", f"{root}/state"
    os.makedirs(inbox)

    def run():
        for q in start_daily_counts(spark, inbox, state):
            q.awaitTermination()

    _drop(spark, tables_dir, inbox, "1900-01-01", "2020-01-01", "a")
    run()
    _drop(spark, tables_dir, inbox, "2020-01-01", "2100-01-01", "b")
    run()
    run()
    got = {r["day"]: (r["n_rows"], r["n_ids"]) for r in read_daily_counts(spark, state).collect()}
    con = duckdb.connect()
    expected = {r[0]: (r[1], r[2]) for r in con.execute(f"""
        SELECT {PUBLISHED}::DATE AS day, count(*), count(DISTINCT gkgrecordid)
        FROM read_parquet('{tables_dir}/feed_records.parquet')
        WHERE {RELEVANT} AND {PUBLISHED} IS NOT NULL GROUP BY 1""").fetchall()}
    assert got == expected


@pytest.mark.parametrize("which, late_first", [("small_dir", False), ("odd_dir", True)])
def test_alerts_are_given_once_in_any_order(spark, request, which, late_first):
    tables_dir = request.getfixturevalue(which)
    root = tempfile.mkdtemp(prefix="alerts-")
    inbox, alerts = f"{root}/inbox", f"{root}/alerts"
    os.makedirs(inbox)
    spans = [("1900-01-01", "2019-01-01"), ("2019-01-01", "2022-06-01"), ("2022-06-01", "2100-01-01"), ("2018-01-01", "2020-01-01")]
    for i, (lo, hi) in enumerate(reversed(spans) if late_first else spans):
        _drop(spark, tables_dir, inbox, lo, hi, f"part{i}")
        if i != 1:  # the second and third files come in one batch
            start_category_alerts(spark, inbox, alerts, f"{root}/checkpoint", tb.rules(spark, tables_dir)).awaitTermination()
    got = {(r["gkg_record_id"], r["category"]): r["matched_terms"] for r in read_alerts(spark, alerts).collect()}
    assert read_alerts(spark, alerts).count() == len(got)

    con = duckdb.connect()
    terms = lambda column: (f"list_transform(list_filter(string_split(coalesce({column}, ''), ';'), lambda b: b <> ''), "
                            "lambda b: regexp_replace(b, ',[0-9]+$', ''))")
    possible = {}
    for i, category, matched in con.execute(f"""
        WITH feed AS (SELECT row_number() OVER () AS n, * FROM read_parquet('{tables_dir}/feed_records.parquet')
                      WHERE gkgrecordid IS NOT NULL AND {RELEVANT} AND (date IS NULL OR {PUBLISHED} IS NOT NULL)),
        v AS (SELECT n, gkgrecordid, 'theme' AS kind, unnest({terms('v2themes')}) AS term FROM feed
              UNION ALL SELECT n, gkgrecordid, 'organization', unnest({terms('v2organizations')}) FROM feed)
        SELECT gkgrecordid, category, list_sort(list_distinct(list(v.term)))
        FROM v JOIN read_parquet('{tables_dir}/view_rules.parquet') r ON r.kind = v.kind AND r.term = v.term
        GROUP BY n, gkgrecordid, category""").fetchall():
        possible.setdefault((i, category), []).append(matched)
    assert set(got) == set(possible)
    assert all(matched in possible[key] for key, matched in got.items())
