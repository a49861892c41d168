"""Load jobs: the set-based plan equals a sequential period-by-period model."""

import datetime as dt

import duckdb
import pytest

from pressvault.plans import jobs
from pressvault.plans import tables as tb
from tests.sequential_model import months, run_periods

TODAY = dt.date(2027, 1, 1)


def _ledger(tables_dir, table, key):
    con = duckdb.connect()
    rows = con.execute(f"SELECT {key}, status, rows_loaded, processed_at "
                       f"FROM read_parquet('{tables_dir}/{table}.parquet')").fetchall()
    return {r[0]: r[1:] for r in rows}


def _stored_ids(tables_dir):
    con = duckdb.connect()
    return {r[0] for r in con.execute(
        f"SELECT gkg_record_id FROM read_parquet('{tables_dir}/stored_articles.parquet')").fetchall()}


def _got(df):
    return {r["gkg_record_id"]: (r["url"], r["tone_raw"]) for r in df.collect()}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_monthly_backfill_matches_sequential_model(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    ledger = _ledger(tables_dir, "batch_control", "month_start")
    pending = [p for p in months(dt.date(2015, 2, 1), TODAY)
               if ledger.get(p[0], (None,))[0] != "done"]
    expected, outcomes = run_periods(tables_dir, pending, _stored_ids(tables_dir))
    got = _got(jobs.monthly_backfill(spark, tables_dir))
    assert set(got) == set(expected)
    assert got == {k: (v[1], v[2]) for k, v in expected.items()}

    after = {r["month_start"]: (r["status"], r["rows_loaded"], r["processed_at"])
             for r in jobs.monthly_backfill_ledger(spark, tables_dir).collect()}
    loaded_at = dt.datetime(2027, 1, 1)
    for month, row in ledger.items():
        if month not in outcomes:
            assert after[month] == row
    for month, (ok, n) in outcomes.items():
        old = ledger.get(month)
        if ok:
            assert after[month][:2] == ("done", n)
        else:
            assert after[month][:2] == ("error", old[1] if old else 0)
        assert after[month][2] == (old[2] if old else loaded_at)
    assert set(after) == set(ledger) | set(outcomes)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_full_rebuild_matches_sequential_model(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    expected, _ = run_periods(tables_dir, months(dt.date(2015, 2, 1), TODAY), set())
    got = _got(jobs.full_rebuild(spark, tables_dir))
    assert got == {k: (v[1], v[2]) for k, v in expected.items()}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_daily_catch_up_matches_sequential_model(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    con = duckdb.connect()
    mark = con.execute(f"SELECT max(published_at)::DATE FROM "
                       f"read_parquet('{tables_dir}/stored_articles.parquet')").fetchone()[0]
    ledger = _ledger(tables_dir, "daily_control", "day_start")
    days = []
    d = mark + dt.timedelta(days=1)
    while d <= TODAY - dt.timedelta(days=1):
        if ledger.get(d, (None,))[0] != "done":
            days.append((d, d + dt.timedelta(days=1)))
        d += dt.timedelta(days=1)
    expected, outcomes = run_periods(tables_dir, days, _stored_ids(tables_dir))
    got = _got(jobs.daily_catch_up(spark, tables_dir))
    assert got == {k: (v[1], v[2]) for k, v in expected.items()}
    after = {r["day_start"]: (r["status"], r["rows_loaded"])
             for r in jobs.daily_catch_up_ledger(spark, tables_dir).collect()}
    for day, (ok, n) in outcomes.items():
        assert after[day] == (("done", n) if ok else ("error", ledger.get(day, (None, 0))[1]))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_load_range_matches_sequential_model(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    start, end = dt.date(2016, 1, 1), dt.date(2016, 2, 1)
    expected, _ = run_periods(tables_dir, [(start, end)], _stored_ids(tables_dir))
    got = _got(jobs.load_range(spark, tables_dir, start=start, end=end))
    assert got == {k: (v[1], v[2]) for k, v in expected.items()}


def _rows(df):
    return sorted((r["gkg_record_id"], r["url"], r["tone_raw"], r["published_at"])
                  for r in df.collect())


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("chunk", [1, 7])
def test_backfill_in_chunks_equals_one_plan(spark, request, tmp_path, which, chunk):
    from pressvault.plans import load as loads
    from pressvault.plans import tables as tb

    tables_dir = request.getfixturevalue(which)
    feed = tb.feed(spark, tables_dir)
    base = tb.table_path(tables_dir, tb.ARCHIVE)
    base_ledger = tb.table_path(tables_dir, tb.MONTHLY_LEDGER)
    loaded_at = dt.datetime(2027, 1, 1)
    runs = {}
    for name, size in (("whole", None), ("chunked", chunk)):
        root = tmp_path / name
        res = loads.backfill_monthly(feed, str(root / "archive"), str(root / "ledger"), TODAY,
                                     loaded_at=loaded_at, run_dir=str(root / "run"),
                                     base_path=base, base_ledger_path=base_ledger,
                                     periods_per_job=size)
        runs[name] = (_rows(res.appended), sorted(tuple(r) for r in res.ledger.collect()),
                      res.counts, res.failed)
    assert runs["whole"] == runs["chunked"]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_catch_up_in_chunks_equals_one_plan(spark, request, tmp_path, which):
    from pressvault.plans import load as loads
    from pressvault.plans import tables as tb

    tables_dir = request.getfixturevalue(which)
    feed = tb.feed(spark, tables_dir)
    base = tb.table_path(tables_dir, tb.ARCHIVE)
    base_ledger = tb.table_path(tables_dir, tb.DAILY_LEDGER)
    runs = {}
    for name, size in (("whole", None), ("chunked", 10)):
        root = tmp_path / name
        res = loads.catch_up_daily(feed, str(root / "archive"), str(root / "ledger"), TODAY,
                                   loaded_at=dt.datetime(2027, 1, 1), run_dir=str(root / "run"),
                                   base_path=base, base_ledger_path=base_ledger,
                                   periods_per_job=size)
        runs[name] = (_rows(res.appended), sorted(tuple(r) for r in res.ledger.collect()))
    assert runs["whole"] == runs["chunked"]


def test_chunked_backfill_keeps_only_the_last_staged_batch(spark, small_dir, tmp_path):
    import os

    from pressvault.plans import load as loads
    from pressvault.plans import tables as tb

    run = tmp_path / "run"
    loads.backfill_monthly(tb.feed(spark, small_dir), str(tmp_path / "archive"),
                           str(tmp_path / "ledger"), TODAY, loaded_at=dt.datetime(2027, 1, 1),
                           run_dir=str(run), periods_per_job=50)
    chunks = sorted(os.listdir(run))
    assert len(chunks) == 3
    staged = [c for c in chunks if os.path.exists(run / c / "staging")]
    assert staged == [chunks[-1]]
    assert not any(os.path.exists(run / c / "winners") for c in chunks)
    assert all(os.path.exists(run / c / "new_articles") for c in chunks)


@pytest.mark.parametrize("inclusive_end", [True, False])
def test_closed_only_backfill_revisits_open_months(spark, odd_dir, tmp_path, inclusive_end):
    from pressvault.plans import load as loads
    from pressvault.plans import tables as tb

    feed = tb.feed(spark, odd_dir)
    today = dt.date(2026, 11, 1)
    kwargs = dict(loaded_at=dt.datetime(2027, 1, 1), inclusive_end=inclusive_end,
                  base_path=tb.table_path(odd_dir, tb.ARCHIVE),
                  base_ledger_path=tb.table_path(odd_dir, tb.MONTHLY_LEDGER))
    plain = loads.backfill_monthly(feed, str(tmp_path / "a1"), str(tmp_path / "l1"), today,
                                   run_dir=str(tmp_path / "r1"), **kwargs)
    closed = loads.backfill_monthly(feed, str(tmp_path / "a2"), str(tmp_path / "l2"), today,
                                    run_dir=str(tmp_path / "r2"), closed_only=True, **kwargs)
    assert _rows(plain.appended) == _rows(closed.appended)
    before = {r["month_start"]: r for r in
              spark.read.parquet(tb.table_path(odd_dir, tb.MONTHLY_LEDGER)).collect()}
    ledger = {r["month_start"]: r for r in closed.ledger.collect()}
    # The current month is open; with the inclusive end the month before it
    # also reads today's partition.  Neither is recorded as processed.
    open_months = [dt.date(2026, 11, 1)] + ([dt.date(2026, 10, 1)] if inclusive_end else [])
    for m in open_months:
        assert ledger.get(m) == before.get(m)
    assert all(r["month_start"] in ledger for r in plain.ledger.collect()
               if r["month_start"] not in open_months)
    # A second run reloads the open months and adds nothing already stored.
    again = loads.backfill_monthly(feed, str(tmp_path / "a2"), str(tmp_path / "l2"), today,
                                   run_dir=str(tmp_path / "r3"), closed_only=True, **kwargs)
    assert again.appended.count() == 0
    processed_first = {r["period_start"] for r in closed.outcomes.collect()}
    assert set(open_months) <= processed_first
    errors = {m for m, r in ledger.items() if r["status"] == "error"}
    processed_again = {r["period_start"] for r in again.outcomes.collect()}
    assert processed_again == ({m for m in open_months if m in processed_first} | errors)


def test_scan_skips_what_lies_between_pending_periods(spark, small_dir):
    from pressvault.plans import tables
    from pressvault.plans.load import tag_periods

    day = dt.date
    pending = [(day(2016, 3, 1), day(2016, 4, 1)), (day(2021, 5, 1), day(2021, 6, 1))]
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    for inclusive in (True, False):
        rows = tag_periods(tables.feed(spark, small_dir), pending, "month", inclusive)
        plan = rows._jdf.queryExecution().toString()
        pushed = next(x for x in plan.splitlines() if "PushedFilters" in x)
        assert "Or(" in pushed and "2016-04-01" in pushed and "2021-05-01" in pushed


def test_ledger_is_whole_when_a_writer_stops_before_the_pointer(spark, tmp_path):
    from pressvault.sources import ledger as led

    path = str(tmp_path / "ledger")
    row = spark.createDataFrame([(dt.date(2020, 1, 1), "done", 5, dt.datetime(2020, 2, 1))],
                                led.ledger_schema("month_start"))
    led.write_ledger(row, path, "month_start")
    # A stopped writer leaves a version that no pointer names.
    row.limit(0).write.parquet(f"{path}/v-unfinished")
    assert led.read_ledger(spark, path, "month_start").count() == 1
    led.write_ledger(row.union(row), path, "month_start")
    assert led.read_ledger(spark, path, "month_start").count() == 2


def test_an_empty_batch_replaces_the_staged_one(spark, small_dir, tmp_path):
    from pressvault.sources.staging import stage_batch

    feed, path = tb.feed(spark, small_dir), str(tmp_path / "staging")
    assert stage_batch(feed, path).count() > 0
    assert stage_batch(feed.limit(0), path).count() == 0
