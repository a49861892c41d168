"""Idempotent loads of the feed into the archive.

A *period* is one batch of the load calendar (a month for the backfill, a day
for the catch-up, or any single date range).  Loading a set of periods in
ascending order, each seeing the archive the earlier ones left, is computed
here as one set-based plan instead of a loop of small jobs:

1. Tag each relevant feed row with the pending period(s) whose range holds its
   delivery day (an equi-join on a computed period key against the small
   calendar; with an inclusive end a boundary row belongs to two periods).
2. Stage the tagged rows as text (overwriting the previous staged batch).
3. Count rows per period (the ledger's ``rows_loaded``, before any dedup).
4. Keep one winner per (period, id).  A period fails when one of its winners
   has a NULL id or an invalid non-NULL date; failed periods write nothing.
5. Give each id to its earliest surviving period, then drop ids the archive
   already holds (first writer wins, checked against every stored key).
6. Write the new rows, append them to the archive, then update the ledger.

Crash safety: articles are appended before the ledger marks a period 'done'.
A rerun after a crash between the two recomputes the same periods, and the
anti-join against stored keys makes the replay add only what is missing.
"""

from __future__ import annotations

import datetime as dt
from collections import deque
from dataclasses import dataclass, field
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressvault.functions.casts import parse_feed_timestamp
from pressvault.operators.dedup import keep_most_complete
from pressvault.operators.extract import article_columns
from pressvault.operators.joins import new_records
from pressvault.operators.ledger import pending_periods, upsert_ledger
from pressvault.operators.relevance import filter_relevant
from pressvault.schema import ARTICLE_SCHEMA, DEFAULT_BATCH_ID, FEED_TEXT_COLUMNS
from pressvault.session import remove_written_folder, work_dir
from pressvault.sources.archive import append_articles, read_archive
from pressvault.sources.feed import filter_partition_ranges
from pressvault.sources.staging import stage_batch


@dataclass
class LoadResult:
    """What a load run produced."""

    appended: DataFrame           # the rows appended to the archive
    outcomes: DataFrame           # (period_start, ok, rows_loaded) per processed period
    ledger: DataFrame | None      # the ledger after the run, if one was kept
    counts: dict                  # period_start -> rows extracted (before dedup)
    failed: list                  # period_starts that wrote nothing
    errors: dict = field(default_factory=dict)  # period_start -> message, where Spark itself failed
    added: DataFrame | None = None  # (period_start, n_added) per period that appended articles


def _as_date(value) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.date()
    return value


# Feed rows that one set-based load takes on, unless a single period has more.
ROWS_PER_JOB = 100_000_000


def chunk_periods(raw: DataFrame, periods: list[tuple[dt.date, dt.date]], inclusive_end: bool,
                  rows_per_job: int = ROWS_PER_JOB) -> list[list[tuple[dt.date, dt.date]]]:
    """Consecutive periods grouped so that each group reads at most ``rows_per_job`` rows.

    Counts rows per delivery day, which reads only the partition column.  A feed
    that can't be counted, say for one unreadable file, is loaded period by period.
    """
    try:
        per_day = {r["partition_date"]: r["count"] for r in
                   filter_partition_ranges(raw, periods, inclusive_end=inclusive_end)
                   .groupBy("partition_date").count().collect()}
    except (PySparkException, Py4JJavaError):
        return [[p] for p in periods]
    chunks, room = [], 0
    for start, end in periods:
        rows = sum(n for day, n in per_day.items()
                   if start <= day and (day <= end if inclusive_end else day < end))
        if not chunks or rows > room:
            chunks.append([])
            room = rows_per_job
        chunks[-1].append((start, end))
        room -= rows
    return chunks


def _candidate_periods(grain: str | None, inclusive_end: bool) -> F.Column:
    """Period starts that can hold a row delivered on ``partition_date``."""
    d = F.col("partition_date")
    if grain == "month":
        own = F.trunc(d, "month")
        prev = F.add_months(own, -1)
        at_boundary = d == own
    elif grain == "day":
        own = d
        prev = F.date_sub(d, 1)
        at_boundary = F.lit(True)
    else:
        raise ValueError(f"unknown grain {grain!r}")
    if inclusive_end:
        return F.when(at_boundary, F.array(own, prev)).otherwise(F.array(own))
    return F.array(own)


def tag_periods(raw: DataFrame, periods: list[tuple[dt.date, dt.date]], grain: str | None,
                inclusive_end: bool) -> DataFrame:
    """Relevant rows of the periods' ranges, each tagged with ``period_start``.

    ``periods`` is the short pending list (bounded by the calendar, a few
    hundred entries at most); its ranges become literal partition
    filters, so the scan skips what lies between two pending periods.
    """
    spark = raw.sparkSession
    scan = filter_partition_ranges(raw, periods, inclusive_end=inclusive_end)
    relevant = filter_relevant(scan)
    cal = spark.createDataFrame(periods, "period_start date, period_end date")
    if grain is None:
        # A single arbitrary range: every row in the scan belongs to it.
        if len(periods) != 1:
            raise ValueError("several periods need a grain ('month' or 'day')")
        tagged = relevant.withColumns({"period_start": F.lit(periods[0][0]),
                                       "period_end": F.lit(periods[0][1])})
    else:
        tagged = (relevant
                  .withColumn("period_start", F.explode(_candidate_periods(grain, inclusive_end)))
                  .join(F.broadcast(cal), "period_start"))
    d = F.col("partition_date")
    in_range = (d >= F.col("period_start")) & (
        d <= F.col("period_end") if inclusive_end else d < F.col("period_end"))
    return tagged.where(in_range).drop("period_end")


def load_periods(raw: DataFrame, stored: DataFrame, periods: list[tuple[dt.date, dt.date]],
                 grain: str | None, archive_path: str | None, loaded_at=None,
                 batch_id: str = DEFAULT_BATCH_ID, inclusive_end: bool = True,
                 run_dir: str | None = None) -> LoadResult:
    """Load the given periods as if one after another, in one set-based plan.

    ``raw`` is the feed (14 columns), ``stored`` the archive as it is now, and
    ``archive_path`` where new rows are appended (``None`` computes without
    writing).  Returns the appended rows (read back from the run's folder),
    per-period outcomes and counts.
    """
    spark = raw.sparkSession
    own_dir = run_dir is None
    run_dir = run_dir or work_dir(spark, "load")
    periods = sorted((_as_date(a), _as_date(b)) for a, b in periods)
    if not periods:
        empty = spark.createDataFrame([], ARTICLE_SCHEMA)
        outcomes = spark.createDataFrame([], "period_start date, ok boolean, rows_loaded int")
        return LoadResult(empty, outcomes, None, {}, [])

    # 1-2. Tag and stage the batch as text; the read-back cuts the lineage.
    tagged = tag_periods(raw, periods, grain, inclusive_end)
    staged = stage_batch(tagged, f"{run_dir}/staging", extra_columns=("period_start",))

    # 3. One winner per (period, id), with its validation flag.
    winners = keep_most_complete(staged.select(*FEED_TEXT_COLUMNS, "period_start"),
                                 partition_by=("period_start",))
    bad = F.col("gkgrecordid").isNull() | (
        F.col("date").isNotNull() & parse_feed_timestamp("date").isNull())
    winners_path = f"{run_dir}/winners"
    flagged = winners.withColumn("_bad", bad)
    flagged.write.mode("overwrite").parquet(winners_path)
    winners = spark.read.schema(flagged.schema).parquet(winners_path)

    # 4. Per period, in one small job: rows extracted before any dedup (the
    # ledger count; a period without rows has none) and whether it failed.
    summary = (staged.groupBy("period_start").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("bad", F.lit(False))
               .unionByName(winners.where("_bad").select("period_start").distinct()
                            .withColumns({"n": F.lit(0).cast("bigint"), "bad": F.lit(True)}))
               .collect())
    counts = {r["period_start"]: r["n"] for r in summary if not r["bad"]}
    failed = sorted(r["period_start"] for r in summary if r["bad"])

    # 5. Earliest surviving period per id, then only ids not stored yet.
    good = winners.where(~F.col("period_start").isin(failed)) if failed else winners
    first = keep_first_period(good.drop("_bad"))
    fresh = new_records(first, stored, max_keys=sum(counts.values()))
    new_rows = fresh.select(*article_columns(loaded_at, batch_id), "period_start")

    # 6. Materialize the new rows once, then append them to the archive.
    new_path = f"{run_dir}/new_articles"
    new_rows.write.mode("overwrite").parquet(new_path)
    appended = spark.read.schema(ARTICLE_SCHEMA).parquet(new_path)
    added = (spark.read.schema("period_start date").parquet(new_path)
             .groupBy("period_start").agg(F.count(F.lit(1)).alias("n_added")))
    if archive_path is not None:
        append_articles(appended, archive_path)

    # The winners table has served validation and the new rows; nothing reads
    # it any more, so it does not stay behind in the shared folder.
    remove_written_folder(spark, winners_path)
    if own_dir:  # a caller who names the folder may want to look at the staged batch
        remove_written_folder(spark, f"{run_dir}/staging")

    outcome_rows = [(p[0], p[0] not in failed, int(counts.get(p[0], 0))) for p in periods]
    outcomes = spark.createDataFrame(outcome_rows, "period_start date, ok boolean, rows_loaded int")
    return LoadResult(appended, outcomes, None, counts, failed, added=added)


def keep_first_period(winners: DataFrame, key: str = "gkgrecordid") -> DataFrame:
    """Each id's winner from its earliest period (the first writer wins)."""
    from pyspark.sql import Window

    w = Window.partitionBy(key).orderBy(F.col("period_start").asc())
    return (winners.withColumn("_p", F.row_number().over(w))
                   .where("_p = 1").drop("_p"))


def load_range(raw: DataFrame, archive_path: str, start, end, loaded_at=None,
               batch_id: str = DEFAULT_BATCH_ID, inclusive_end: bool = True,
               run_dir: str | None = None, base_path: str | None = None) -> tuple[DataFrame, int]:
    """Load one partition-date range into the archive.

    Returns ``(appended rows, rows extracted before dedup)``.  A batch whose
    winners include a NULL id or an invalid date writes nothing (empty result).
    ``base_path`` names a read-only earlier snapshot of the archive.
    ``inclusive_end=True`` reads ``[start, end]``, both days included (the default);
    pass False for the half-open ``[start, end)``.
    """
    spark = raw.sparkSession
    stored = read_archive(spark, archive_path, base_path)
    res = load_periods(raw, stored, [(_as_date(start), _as_date(end))], None, archive_path,
                       loaded_at, batch_id, inclusive_end, run_dir)
    return res.appended, int(sum(res.counts.values()))


def run_calendar(raw: DataFrame, archive_path: str, ledger: DataFrame, key: str, grain: str,
                 start, end, loaded_at=None, batch_id: str = DEFAULT_BATCH_ID,
                 inclusive_end: bool = True, run_dir: str | None = None,
                 extra_periods: list | None = None, base_path: str | None = None,
                 ledger_path: str | None = None,
                 periods_per_job: int | None = None,
                 closed_before: dt.date | None = None) -> LoadResult:
    """Load every pending period of ``[start, end]`` and fold outcomes into the ledger.

    The pending list is collected: it is bounded by the calendar (one row per
    month or day), and its bounds drive partition pruning.

    The pending periods are loaded in consecutive chunks, in ascending order: of
    ``periods_per_job`` periods, or by default as many as hold ``ROWS_PER_JOB``
    feed rows.  Each chunk is one set-based
    plan that sees the archive the earlier chunks left, so the result is the
    same as a single plan.  A chunk bounds what one job scans and shuffles
    (a few months of the feed instead of all of it), and with ``ledger_path``
    the ledger is written after every chunk, so a stopped run resumes from the
    first chunk it did not finish.

    If Spark fails on a chunk, say at an unreadable file, its periods are loaded
    again one by one.  Those that still fail are recorded as 'error', the others
    go on, and ``errors`` of the result holds the messages.

    ``closed_before`` (a date, usually today) records only closed periods: a
    period whose batch still reads partitions from that day on is loaded, but
    its outcome is not written to the ledger, so the next run loads it again
    and picks up rows delivered since (stored ids are never added twice).
    """
    from pressvault.sources.ledger import write_ledger

    spark = raw.sparkSession
    own_dir = run_dir is None
    run_dir = run_dir or work_dir(spark, "load")
    pend = pending_periods(ledger, start, end, grain, key)
    periods = [(r["period_start"], r["period_end"]) for r in pend.collect()]
    for p in extra_periods or []:
        if p not in periods:
            periods.append(p)
    periods.sort()
    processed_at = loaded_at if loaded_at is not None else dt.datetime.now()
    if isinstance(processed_at, str):
        processed_at = dt.datetime.fromisoformat(processed_at)
    if periods_per_job:
        chunks = [periods[i:i + periods_per_job] for i in range(0, len(periods), periods_per_job)]
    else:
        chunks = chunk_periods(raw, periods, inclusive_end) if periods else []
    chunks = chunks or [[]]
    results = []
    single = len(chunks) == 1
    queue = deque(chunks)
    staged_dir = None
    while queue:
        chunk = queue.popleft()
        chunk_dir = run_dir if single else f"{run_dir}/chunk-{len(results):05d}"
        try:
            res = load_periods(raw, read_archive(spark, archive_path, base_path), chunk, grain,
                               archive_path, loaded_at, batch_id, inclusive_end, chunk_dir)
        except (PySparkException, Py4JJavaError) as error:
            if own_dir:
                remove_written_folder(spark, f"{chunk_dir}/staging")
                remove_written_folder(spark, f"{chunk_dir}/winners")
            if len(chunk) > 1:
                queue.extendleft([p] for p in reversed(chunk))
                single = False
                continue
            res = _failed_period(spark, chunk[0][0], error)
        recorded = res.outcomes
        if closed_before is not None:
            last_read = {p[0]: (p[1] if inclusive_end else p[1] - dt.timedelta(days=1))
                         for p in chunk}
            closed = [ps for ps, last in last_read.items() if last < closed_before]
            recorded = recorded.where(F.col("period_start").isin(closed)) if closed else \
                recorded.limit(0)
        ledger = upsert_ledger(ledger, recorded, key, processed_at)
        if ledger_path is not None:
            ledger = write_ledger(ledger, ledger_path, key)
        # Staging holds one batch: the finished chunk's batch replaces the
        # one before it, so a long backfill never keeps a copy of the feed.
        remove_written_folder(spark, staged_dir)
        staged_dir = f"{chunk_dir}/staging"
        results.append(res)
    if own_dir:
        remove_written_folder(spark, staged_dir)
    appended, outcomes = results[0].appended, results[0].outcomes
    for res in results[1:]:
        appended = appended.unionByName(res.appended)
        outcomes = outcomes.unionByName(res.outcomes)
    counts = {k: v for res in results for k, v in res.counts.items()}
    failed = sorted(f for res in results for f in res.failed)
    errors = {k: v for res in results for k, v in res.errors.items()}
    added = [res.added for res in results if res.added is not None]
    return LoadResult(appended, outcomes, ledger, counts, failed, errors,
                      reduce(DataFrame.unionByName, added) if added else None)


def _failed_period(spark: SparkSession, start: dt.date, error: Exception) -> LoadResult:
    """The result of a period that Spark could not load."""
    outcomes = spark.createDataFrame([(start, False, 0)], "period_start date, ok boolean, rows_loaded int")
    return LoadResult(spark.createDataFrame([], ARTICLE_SCHEMA), outcomes, None, {}, [start],
                      {start: str(error)})


BACKFILL_START = dt.date(2015, 2, 1)


def backfill_monthly(raw: DataFrame, archive_path: str, ledger_path: str, today,
                     start=BACKFILL_START, loaded_at=None, batch_id: str = DEFAULT_BATCH_ID,
                     inclusive_end: bool = True, run_dir: str | None = None,
                     base_path: str | None = None, base_ledger_path: str | None = None,
                     periods_per_job: int | None = None, closed_only: bool = False) -> LoadResult:
    """Resumable monthly backfill from ``start`` through the month of ``today``.

    Every month without a 'done' ledger row is loaded; a failed month writes
    nothing, is recorded as 'error' and does not stop the others.  The ledger
    is written only after the articles.  ``base_path`` and ``base_ledger_path``
    name read-only earlier snapshots of the archive and the ledger.
    ``periods_per_job`` loads the pending months in chunks (see ``run_calendar``).
    ``closed_only=True`` still loads the current, unfinished month but does
    not mark it done, so a later run revisits it; by default every processed
    month is recorded.
    """
    from pressvault.schema import MONTHLY_LEDGER_KEY
    from pressvault.sources.ledger import read_ledger

    spark = raw.sparkSession
    key = MONTHLY_LEDGER_KEY
    ledger = read_ledger(spark, ledger_path, key, base_ledger_path)
    today = _as_date(today)
    return run_calendar(raw, archive_path, ledger, key, "month", start, today,
                        loaded_at, batch_id, inclusive_end, run_dir, base_path=base_path,
                        ledger_path=ledger_path, periods_per_job=periods_per_job,
                        closed_before=today if closed_only else None)


def catch_up_daily(raw: DataFrame, archive_path: str, ledger_path: str, today,
                   loaded_at=None, batch_id: str = DEFAULT_BATCH_ID, inclusive_end: bool = True,
                   retry_gaps: bool = False, run_dir: str | None = None,
                   base_path: str | None = None, base_ledger_path: str | None = None,
                   periods_per_job: int | None = None, closed_only: bool = False) -> LoadResult:
    """Daily catch-up: each day after the archive's newest article through yesterday.

    Does nothing when the archive is empty or already current.  Days with a
    'done' ledger row are skipped.  With ``retry_gaps=True`` it also retries
    ledger days in 'error' that lie before the high-water mark, which the
    catch-up would otherwise never revisit.  ``closed_only=True`` does not mark done a
    day whose batch reads today's still-growing partition (yesterday, with the
    inclusive end), so the next run loads it again.
    """
    from pressvault.schema import DAILY_LEDGER_KEY
    from pressvault.sources.ledger import read_ledger

    spark = raw.sparkSession
    key = DAILY_LEDGER_KEY
    today = _as_date(today)
    stored = read_archive(spark, archive_path, base_path)
    mark = stored.agg(F.to_date(F.max("published_at")).alias("d")).collect()[0]["d"]
    ledger = read_ledger(spark, ledger_path, key, base_ledger_path)
    empty = spark.createDataFrame([], ARTICLE_SCHEMA)
    no_outcomes = spark.createDataFrame([], "period_start date, ok boolean, rows_loaded int")
    if mark is None:
        return LoadResult(empty, no_outcomes, ledger, {}, [])
    first_day = mark + dt.timedelta(days=1)
    last_day = today - dt.timedelta(days=1)
    extra = []
    if retry_gaps:
        extra = [(r[key], r[key] + dt.timedelta(days=1)) for r in
                 ledger.where((F.col("status") == "error") & (F.col(key) < F.lit(first_day)))
                       .select(key).collect()]
    if first_day > last_day and not extra:
        return LoadResult(empty, no_outcomes, ledger, {}, [])
    return run_calendar(raw, archive_path, ledger, key, "day", first_day, last_day,
                        loaded_at, batch_id, inclusive_end, run_dir, extra_periods=extra,
                        base_path=base_path, ledger_path=ledger_path,
                        periods_per_job=periods_per_job,
                        closed_before=today if closed_only else None)


def rebuild_archive(raw: DataFrame, archive_path: str, ledger_path: str, today,
                    start=BACKFILL_START, loaded_at=None, batch_id: str = DEFAULT_BATCH_ID,
                    inclusive_end: bool = True, run_dir: str | None = None,
                    periods_per_job: int | None = None, closed_only: bool = False) -> LoadResult:
    """Rebuild an archive from scratch over the whole feed, month by month.

    ``archive_path`` and ``ledger_path`` must be fresh locations; the result
    equals a monthly backfill over an empty archive and an empty ledger.
    """
    return backfill_monthly(raw, archive_path, ledger_path, today, start, loaded_at, batch_id,
                            inclusive_end, run_dir, periods_per_job=periods_per_job,
                            closed_only=closed_only)
