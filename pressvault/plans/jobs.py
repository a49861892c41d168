"""Ready-to-run jobs over a folder of tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``feed_records``, ``stored_articles``, ``batch_control``, ``daily_control`` and
``view_rules`` as Parquet, runs one job with the documented example parameters
(override them by keyword), and returns the result as a DataFrame.

Jobs that write (loads, staging, quarantine, export, streams) never touch the
input folder: they work in a fresh folder under ``spark.checkpoint.dir``.  A
load reads the given archive and ledger as read-only base snapshots and
appends to, or versions, its own copies in that folder; nothing is copied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressvault.operators import (
    attention,
    catalogs,
    changes,
    cooccurrence,
    feed_audit,
    graph,
    itemsets,
    lookup,
    models,
    names,
    reports,
    sketches,
    stories,
    tagging,
)
from pressvault.operators.dedup import keep_most_complete
from pressvault.operators.extract import (
    curate_rows,
    extract_amounts,
    extract_header,
    extract_locations,
    extract_names,
    extract_organizations,
    extract_persons,
    extract_quotes,
    extract_themes,
    extract_tone,
)
from pressvault.operators.ledger import high_water_mark as hwm
from pressvault.operators.ledger import pending_periods
from pressvault.operators.relevance import filter_relevant
from pressvault.operators.relevance import relevance_breakdown as breakdown
from pressvault.plans import load as loads
from pressvault.plans import publish, repair
from pressvault.plans import tables as tb
from pressvault.schema import DAILY_LEDGER_KEY, DEFAULT_BATCH_ID, MONTHLY_LEDGER_KEY
from pressvault.session import work_dir
from pressvault.sources.archive import adopt_archive, read_archive
from pressvault.sources.export import archive_documents, export_json_lines
from pressvault.sources.feed import filter_partition_range
from pressvault.sources.ledger import read_ledger
from pressvault.sources.staging import stage_batch as land_batch
from pressvault.streaming import (
    ingest_stream,
    read_alerts,
    read_daily_counts,
    start_category_alerts,
    start_daily_counts,
)

# Example parameters: the clock of a reference run, so results are repeatable.
EXAMPLE_TODAY = dt.date(2027, 1, 1)
EXAMPLE_LOADED_AT = dt.datetime(2027, 1, 1, 0, 0, 0)


# ---------------------------------------------------------------- feed side

def relevant_feed_rows(spark: SparkSession, tables_dir: str, start="2016-01-01",
                       end="2016-01-31") -> DataFrame:
    """Feed rows delivered in [start, end] that concern the country."""
    raw = filter_partition_range(tb.feed(spark, tables_dir), start, end, inclusive_end=True)
    return filter_relevant(raw)


def relevant_feed_rows_strict(spark: SparkSession, tables_dir: str, start="2015-02-01",
                              end="2026-12-31") -> DataFrame:
    """Strict relevance: the domain ends in .cl or a location's country is CI."""
    raw = filter_partition_range(tb.feed(spark, tables_dir), start, end, inclusive_end=True)
    return filter_relevant(raw, strict=True)


def most_complete_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One winning copy per record id over the whole feed (NULL ids form one group)."""
    return keep_most_complete(tb.feed(spark, tables_dir))


def extract_header_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed header fields of every feed row."""
    return extract_header(tb.feed(spark, tables_dir))


def extract_tone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean tone and raw tone list of every feed row."""
    return extract_tone(tb.feed(spark, tables_dir))


def extract_themes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct theme codes of every feed row."""
    return extract_themes(tb.feed(spark, tables_dir))


def extract_organizations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct organization names of every feed row."""
    return extract_organizations(tb.feed(spark, tables_dir))


def extract_persons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct person names of every feed row."""
    return extract_persons(tb.feed(spark, tables_dir))


def extract_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location mentions of every feed row as nine-field records."""
    return extract_locations(tb.feed(spark, tables_dir))


def extract_amounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity mentions of every feed row."""
    return extract_amounts(tb.feed(spark, tables_dir))


def extract_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Additional name mentions of every feed row."""
    return extract_names(tb.feed(spark, tables_dir))


def extract_quotes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw quotations of every feed row, blank read as missing."""
    return extract_quotes(tb.feed(spark, tables_dir))


def curate(raw: DataFrame, loaded_at=EXAMPLE_LOADED_AT, batch_id: str = DEFAULT_BATCH_ID) -> DataFrame:
    """The whole feed as one batch: relevant rows, one winner per id, parsed."""
    winners = keep_most_complete(filter_relevant(raw))
    return curate_rows(winners.where(F.col("gkgrecordid").isNotNull()), loaded_at, batch_id)


def curate_feed(spark: SparkSession, tables_dir: str, loaded_at=EXAMPLE_LOADED_AT,
                batch_id: str = DEFAULT_BATCH_ID) -> DataFrame:
    """Typed archive rows from the whole feed as one batch; nothing fails."""
    return curate(tb.feed(spark, tables_dir), loaded_at, batch_id)


def monthly_theme_tone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and theme: relevant curated articles carrying it, mean tone."""
    arts = curate_feed(spark, tables_dir).where(F.col("published_at").isNotNull())
    return (arts.select(reports.month_of().alias("month"), "tone_avg",
                        F.explode(F.array_distinct("theme_codes")).alias("theme_code"))
            .groupBy("month", "theme_code")
            .agg(F.count(F.lit(1)).alias("n_articles"), F.avg("tone_avg").alias("mean_tone")))


def unseen_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows whose id the archive does not hold, checked against all ids."""
    stored = tb.archive(spark, tables_dir).select("gkg_record_id")
    return curate_feed(spark, tables_dir).join(stored, "gkg_record_id", "left_anti")


def stage_batch(spark: SparkSession, tables_dir: str, start="2021-03-01", end="2021-04-01",
                staging_path: str | None = None) -> DataFrame:
    """Land one range's relevant rows as text, replacing the previous batch."""
    staging_path = staging_path or f"{work_dir(spark, 'staging')}/staging"
    rows = relevant_feed_rows(spark, tables_dir, start, end)
    return land_batch(rows, staging_path)


def invalid_rows_quarantine(spark: SparkSession, tables_dir: str,
                            quarantine_path: str | None = None) -> DataFrame:
    """Rows that would fail a load (NULL id, invalid date), written to their own table."""
    quarantine_path = quarantine_path or f"{work_dir(spark, 'quarantine')}/quarantine"
    feed_audit.invalid_rows(tb.feed(spark, tables_dir)).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def audit_location_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location blocks counted by number of '#'-fields, exposing blocks that shift values."""
    return feed_audit.audit_location_blocks(tb.feed(spark, tables_dir))


def coerce_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location blocks with typed numbers, and the columns whose text did not convert."""
    return feed_audit.typed_location_blocks(tb.feed(spark, tables_dir))


def audit_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids delivered more than once: copies, distinct versions, distinct delivery days."""
    return feed_audit.audit_duplicate_ids(tb.feed(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery month: rows, rows delivered after their publication day, how late."""
    return feed_audit.late_arrivals(tb.feed(spark, tables_dir))


def cross_month_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relevant ids whose copies arrive in more than one monthly batch (first writer wins)."""
    return feed_audit.cross_month_duplicates(tb.feed(spark, tables_dir))


def relevance_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery month: rows admitted by location only, outlet only, both, neither."""
    return breakdown(tb.feed(spark, tables_dir))


def outlet_relevance_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outlet: rows admitted by location, by domain, both; look-alike domains."""
    from pressvault.operators.relevance import outlet_relevance_mix as mix

    return mix(tb.feed(spark, tables_dir))


def location_block_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location blocks without nine fields, with the values stored for them."""
    return feed_audit.location_block_repairs(tb.feed(spark, tables_dir))


def reconcile_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publication month: stored ids gone from the feed, relevant feed ids not stored."""
    return feed_audit.reconcile_archive(tb.feed(spark, tables_dir), tb.archive(spark, tables_dir))


# ---------------------------------------------------------------- load jobs

def _workspace(spark: SparkSession, purpose: str) -> dict:
    """A fresh work folder: where this run appends to the archive, keeps its
    ledger and its staging, checkpoint and quarantine folders."""
    root = work_dir(spark, purpose)
    return {"root": root, "archive": f"{root}/archive", "ledger": f"{root}/ledger"}


def load_range(spark: SparkSession, tables_dir: str, start="2016-01-01", end="2016-02-01",
               loaded_at=EXAMPLE_LOADED_AT, batch_id: str = DEFAULT_BATCH_ID) -> DataFrame:
    """Load [start, end] into (a working copy of) the archive; return appended rows."""
    ws = _workspace(spark, "load-range")
    appended, _count = loads.load_range(tb.feed(spark, tables_dir), ws["archive"], start, end,
                                        loaded_at, batch_id, inclusive_end=True,
                                        run_dir=f"{ws['root']}/run",
                                        base_path=tb.table_path(tables_dir, tb.ARCHIVE))
    return appended


def load_range_half_open(spark: SparkSession, tables_dir: str, start="2016-01-01",
                         end="2016-02-01", loaded_at=EXAMPLE_LOADED_AT,
                         batch_id: str = DEFAULT_BATCH_ID) -> DataFrame:
    """Load [start, end) into (a working copy of) the archive; return appended rows.

    The half-open reading: consecutive batches never share a boundary day.
    """
    ws = _workspace(spark, "load-range")
    appended, _count = loads.load_range(tb.feed(spark, tables_dir), ws["archive"], start, end,
                                        loaded_at, batch_id, inclusive_end=False,
                                        run_dir=f"{ws['root']}/run",
                                        base_path=tb.table_path(tables_dir, tb.ARCHIVE))
    return appended


def _backfill(spark: SparkSession, tables_dir: str, today, loaded_at, batch_id,
              periods_per_job: int | None = None, closed_only: bool = False) -> loads.LoadResult:
    ws = _workspace(spark, "backfill")
    return loads.backfill_monthly(tb.feed(spark, tables_dir), ws["archive"], ws["ledger"], today,
                                  loaded_at=loaded_at, batch_id=batch_id,
                                  periods_per_job=periods_per_job, closed_only=closed_only,
                                  run_dir=f"{ws['root']}/run",
                                  base_path=tb.table_path(tables_dir, tb.ARCHIVE),
                                  base_ledger_path=tb.table_path(tables_dir, tb.MONTHLY_LEDGER))


def monthly_backfill(spark: SparkSession, tables_dir: str, today=EXAMPLE_TODAY,
                     loaded_at=EXAMPLE_LOADED_AT, batch_id: str = DEFAULT_BATCH_ID) -> DataFrame:
    """Resumable monthly backfill; returns the rows it appended."""
    return _backfill(spark, tables_dir, today, loaded_at, batch_id).appended


def monthly_backfill_ledger(spark: SparkSession, tables_dir: str, today=EXAMPLE_TODAY,
                            loaded_at=EXAMPLE_LOADED_AT, batch_id: str = DEFAULT_BATCH_ID) -> DataFrame:
    """The monthly ledger after the backfill."""
    return _backfill(spark, tables_dir, today, loaded_at, batch_id).ledger


def backfill_in_chunks(spark: SparkSession, tables_dir: str, today=EXAMPLE_TODAY,
                       loaded_at=EXAMPLE_LOADED_AT, batch_id: str = DEFAULT_BATCH_ID,
                       months_per_job: int = 12) -> DataFrame:
    """The monthly backfill run a year of pending months per Spark job, with the
    ledger written after each chunk; returns the rows it appended (the same as
    one plan over all months)."""
    return _backfill(spark, tables_dir, today, loaded_at, batch_id,
                     periods_per_job=months_per_job).appended


def monthly_backfill_closed_ledger(spark: SparkSession, tables_dir: str, today=EXAMPLE_TODAY,
                                   loaded_at=EXAMPLE_LOADED_AT,
                                   batch_id: str = DEFAULT_BATCH_ID) -> DataFrame:
    """The monthly ledger after a backfill that records only closed months: the
    months whose batch still reads partitions from ``today`` on are loaded but
    left unrecorded, so the next run revisits them."""
    return _backfill(spark, tables_dir, today, loaded_at, batch_id, closed_only=True).ledger


def _catch_up(spark: SparkSession, tables_dir: str, today, loaded_at, batch_id,
              retry_gaps: bool = False, ws: dict | None = None) -> loads.LoadResult:
    ws = ws or _workspace(spark, "catch-up")
    return loads.catch_up_daily(tb.feed(spark, tables_dir), ws["archive"], ws["ledger"], today,
                                loaded_at=loaded_at, batch_id=batch_id, retry_gaps=retry_gaps,
                                run_dir=f"{ws['root']}/run",
                                base_path=tb.table_path(tables_dir, tb.ARCHIVE),
                                base_ledger_path=tb.table_path(tables_dir, tb.DAILY_LEDGER))


def daily_catch_up(spark: SparkSession, tables_dir: str, today=EXAMPLE_TODAY,
                   loaded_at=EXAMPLE_LOADED_AT, batch_id: str = DEFAULT_BATCH_ID) -> DataFrame:
    """Daily catch-up after the archive's newest day; returns the rows it appended."""
    return _catch_up(spark, tables_dir, today, loaded_at, batch_id).appended


def daily_catch_up_ledger(spark: SparkSession, tables_dir: str, today=EXAMPLE_TODAY,
                          loaded_at=EXAMPLE_LOADED_AT, batch_id: str = DEFAULT_BATCH_ID) -> DataFrame:
    """The daily ledger after the catch-up."""
    return _catch_up(spark, tables_dir, today, loaded_at, batch_id).ledger


def catch_up_retrying_gaps(spark: SparkSession, tables_dir: str, today=EXAMPLE_TODAY,
                           loaded_at=EXAMPLE_LOADED_AT,
                           batch_id: str = DEFAULT_BATCH_ID) -> DataFrame:
    """Daily catch-up that also retries ledger days in 'error' before the
    high-water mark, which a plain catch-up never revisits; returns the rows
    it appended."""
    return _catch_up(spark, tables_dir, today, loaded_at, batch_id, retry_gaps=True).appended


def full_rebuild(spark: SparkSession, tables_dir: str, today=EXAMPLE_TODAY,
                 loaded_at=EXAMPLE_LOADED_AT, batch_id: str = DEFAULT_BATCH_ID) -> DataFrame:
    """Rebuild the archive from the feed alone into a fresh location; return it."""
    ws = _workspace(spark, "rebuild")
    loads.rebuild_archive(tb.feed(spark, tables_dir), ws["archive"], ws["ledger"], today,
                          loaded_at=loaded_at, batch_id=batch_id, run_dir=f"{ws['root']}/run")
    return read_archive(spark, ws["archive"])


def archive_rebuild_diff(spark: SparkSession, tables_dir: str, today=EXAMPLE_TODAY) -> DataFrame:
    """What a rebuild from the feed would add to, lose from or change in the archive."""
    return changes.archive_changes(tb.archive(spark, tables_dir), full_rebuild(spark, tables_dir, today))


def refresh_thematic_tables(spark: SparkSession, tables_dir: str, today=EXAMPLE_TODAY,
                            loaded_at=EXAMPLE_LOADED_AT, batch_id: str = DEFAULT_BATCH_ID) -> DataFrame:
    """Publish the monthly category table, run the daily catch-up, and bring the table up to
    date; return its rows of the months that gained articles."""
    ws = _workspace(spark, "publish")
    published = (ws["archive"], tb.rules(spark, tables_dir), f"{ws['root']}/category_monthly",
                 tb.table_path(tables_dir, tb.ARCHIVE))
    publish.refresh_category_table(spark, *published)
    _catch_up(spark, tables_dir, today, loaded_at, batch_id, ws=ws)
    return publish.refresh_category_table(spark, *published)


def refresh_incomplete_articles(spark: SparkSession, tables_dir: str, loaded_at=EXAMPLE_LOADED_AT,
                                batch_id: str = DEFAULT_BATCH_ID) -> DataFrame:
    """Replace articles stored without themes by complete copies from the feed, in a
    working copy of the archive; return the repaired archive."""
    archive = adopt_archive(spark, tb.table_path(tables_dir, tb.ARCHIVE), _workspace(spark, "repair")["archive"])
    repair.refresh_incomplete(spark, tb.feed(spark, tables_dir), archive, loaded_at, batch_id)
    return read_archive(spark, archive)


def unify_archive_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every organization and person under its commonest spelling, in a working copy
    of the archive; return the unified archive."""
    archive = adopt_archive(spark, tb.table_path(tables_dir, tb.ARCHIVE), _workspace(spark, "unify")["archive"])
    repair.unify_names(spark, archive)
    return read_archive(spark, archive)


def pending_months(spark: SparkSession, tables_dir: str, start="2015-02-01",
                   today=EXAMPLE_TODAY) -> DataFrame:
    """Months from ``start`` through the month of ``today`` without a 'done' row."""
    ledger = read_ledger(spark, tb.table_path(tables_dir, tb.MONTHLY_LEDGER), MONTHLY_LEDGER_KEY)
    return pending_periods(ledger, start, today, "month", MONTHLY_LEDGER_KEY)


def pending_days(spark: SparkSession, tables_dir: str, today=EXAMPLE_TODAY) -> DataFrame:
    """Days after the archive's newest day through yesterday without a 'done' row."""
    if isinstance(today, str):
        today = dt.date.fromisoformat(today)
    mark = hwm(tb.archive(spark, tables_dir)).collect()[0]["last_day"]
    ledger = read_ledger(spark, tb.table_path(tables_dir, tb.DAILY_LEDGER), DAILY_LEDGER_KEY)
    if mark is None:
        return spark.createDataFrame([], "day_start date, day_end date")
    days = pending_periods(ledger, mark + dt.timedelta(days=1), today - dt.timedelta(days=1),
                           "day", DAILY_LEDGER_KEY)
    return days.select(F.col("period_start").alias("day_start"), F.col("period_end").alias("day_end"))


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar date of the newest article in the archive."""
    return hwm(tb.archive(spark, tables_dir))


def verify_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in error and ledger counts beside the archive's article counts."""
    ledger = read_ledger(spark, tb.table_path(tables_dir, tb.MONTHLY_LEDGER), MONTHLY_LEDGER_KEY)
    return reports.verify_load(ledger, tb.archive(spark, tables_dir))


# ---------------------------------------------------------------- archive side

def find_by_period_outlet(spark: SparkSession, tables_dir: str, start="2021-03-01 00:00:00",
                          end="2021-04-01 00:00:00",
                          outlets=("vientosur24.cl", "VIENTOSUR24.CL")) -> DataFrame:
    """Archive rows published in [start, end) by one of the outlets, compared exactly."""
    return lookup.find_by_period_outlet(tb.archive(spark, tables_dir), start, end, outlets)


def find_articles(spark: SparkSession, tables_dir: str, start="2020-01-01", end="2022-01-01",
                  outlets=None, themes=("GEN_COMMENTARY", "ENV_NOT_IN_FEED"), organizations=None,
                  persons=None, location=(("country_code", "CI"),), match="any") -> DataFrame:
    """Combined archive lookup: every given criterion must hold."""
    return lookup.find_articles(tb.archive(spark, tables_dir), start, end, outlets, themes,
                                organizations, persons, dict(location) if location else None,
                                match)


def find_by_theme_any(spark: SparkSession, tables_dir: str,
                      themes=("GEN_COMMENTARY", "ENV_NOT_IN_FEED"), start="2020-01-01",
                      end="2021-01-01") -> DataFrame:
    """Archive rows carrying at least one of the themes, optionally in a time range."""
    return lookup.find_by_themes(tb.archive(spark, tables_dir), themes, "any", start, end)


def find_by_theme_all(spark: SparkSession, tables_dir: str,
                      themes=("GEN_MEDIA_NOTE", "GEN_OFFICIAL_VOICE", "GEN_COMMENTARY")) -> DataFrame:
    """Archive rows carrying every one of the themes."""
    return lookup.find_by_themes(tb.archive(spark, tables_dir), themes, "all")


def find_by_organization(spark: SparkSession, tables_dir: str, organizations=None) -> DataFrame:
    """Articles naming any listed organization; by default the most frequent one."""
    arts = tb.archive(spark, tables_dir)
    if organizations is None:
        organizations = lookup.most_frequent_values(arts, "organization_names", 1)
    return lookup.find_by_names(arts, "organization_names", organizations)


def find_by_person(spark: SparkSession, tables_dir: str, persons=None) -> DataFrame:
    """Articles naming any listed person; by default the two most frequent."""
    arts = tb.archive(spark, tables_dir)
    if persons is None:
        persons = lookup.most_frequent_values(arts, "person_names", 2)
    return lookup.find_by_names(arts, "person_names", persons)


def find_by_location(spark: SparkSession, tables_dir: str, country_code="CI", adm1_code="CI05",
                     adm2_code=None, name=None, location_type=4) -> DataFrame:
    """Archive rows with one location mention matching all given fields at once."""
    return lookup.find_by_location(tb.archive(spark, tables_dir), country_code, adm1_code,
                                   adm2_code, name, location_type)


def search_quotes(spark: SparkSession, tables_dir: str, pattern="%water%río%") -> DataFrame:
    """Articles whose raw quotations match a SQL LIKE pattern."""
    return lookup.search_quotes(tb.archive(spark, tables_dir), pattern)


def thematic_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Research categories per article from the curated theme and organization rules."""
    return tagging.thematic_tags(tb.archive(spark, tables_dir), tb.rules(spark, tables_dir))


def category_view(spark: SparkSession, tables_dir: str, category="mining") -> DataFrame:
    """The archive rows tagged with one category (a thematic view)."""
    return tagging.category_view(tb.archive(spark, tables_dir), tb.rules(spark, tables_dir), category)


def category_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and month: tagged articles, their mean tone, share of the month."""
    return tagging.category_monthly(tb.archive(spark, tables_dir), tb.rules(spark, tables_dir))


def category_theme_lift(spark: SparkSession, tables_dir: str, min_articles=10) -> DataFrame:
    """Themes over-represented among a category's articles, to refine its rules."""
    return tagging.category_theme_lift(tb.archive(spark, tables_dir), tb.rules(spark, tables_dir),
                                       min_articles)


def category_rule_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many articles each view rule tags, and how many its category would lose without it."""
    return tagging.review_rules(tb.archive(spark, tables_dir), tb.rules(spark, tables_dir))


def amount_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each amount in an archived article with the name mentioned closest to it."""
    return reports.attribute_amounts(tb.archive(spark, tables_dir))


def theme_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of archive articles carrying each theme code."""
    return reports.theme_frequency(tb.archive(spark, tables_dir))


def generic_themes(spark: SparkSession, tables_dir: str, threshold=0.25) -> DataFrame:
    """Theme codes carried by at least ``threshold`` of all articles."""
    return reports.generic_themes(tb.archive(spark, tables_dir), threshold)


def corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: articles, time span, undated articles, distinct outlets."""
    return reports.corpus_summary(tb.archive(spark, tables_dir))


def yearly_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles and distinct outlets per publication year."""
    return reports.yearly_coverage(tb.archive(spark, tables_dir))


def coverage_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation across years of article volume and outlet count."""
    return reports.coverage_correlation(tb.archive(spark, tables_dir))


def theme_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Theme codes with article counts and first and last appearance."""
    return catalogs.value_catalog(tb.archive(spark, tables_dir), "theme_codes", "theme_code")


def organization_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organization spellings with article counts and first and last appearance."""
    return catalogs.value_catalog(tb.archive(spark, tables_dir), "organization_names",
                                  "organization_name")


def person_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person spellings with article counts and first and last appearance."""
    return catalogs.value_catalog(tb.archive(spark, tables_dir), "person_names", "person_name")


def location_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct places mentioned, with mention and article counts."""
    return catalogs.location_catalog(tb.archive(spark, tables_dir))


def article_theme_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article-to-theme link table (an inverted index over themes)."""
    return catalogs.value_links(tb.archive(spark, tables_dir), "theme_codes", "theme_code")


def article_organization_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article-to-organization link table."""
    return catalogs.value_links(tb.archive(spark, tables_dir), "organization_names",
                                "organization_name")


def article_person_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article-to-person link table."""
    return catalogs.value_links(tb.archive(spark, tables_dir), "person_names", "person_name")


def article_location_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per location mention with its position in the article."""
    return catalogs.location_links(tb.archive(spark, tables_dir))


def organization_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of one organization grouped by a normalized key, with the commonest."""
    return catalogs.name_variants(tb.archive(spark, tables_dir), "organization_names")


def person_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of one person grouped by a normalized key, with the commonest."""
    return catalogs.name_variants(tb.archive(spark, tables_dir), "person_names")


def outlet_monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles per outlet per publication month."""
    return reports.outlet_monthly_volume(tb.archive(spark, tables_dir))


def top_outlets_yearly(spark: SparkSession, tables_dir: str, k=5) -> DataFrame:
    """The k outlets with most articles per year, ties included (dense rank)."""
    return catalogs.yearly_top_outlets(tb.archive(spark, tables_dir), k)


def top_organizations_monthly(spark: SparkSession, tables_dir: str, k=10) -> DataFrame:
    """The k most mentioned organization spellings per month, ties included."""
    return catalogs.monthly_top_values(tb.archive(spark, tables_dir), "organization_names",
                                       "organization_name", k)


def top_persons_monthly(spark: SparkSession, tables_dir: str, k=10) -> DataFrame:
    """The k most mentioned person spellings per month, ties included."""
    return catalogs.monthly_top_values(tb.archive(spark, tables_dir), "person_names",
                                       "person_name", k)


def outlet_tone_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tone count, mean, sample deviation, least and greatest per outlet and month."""
    return reports.outlet_tone_monthly(tb.archive(spark, tables_dir))


def theme_tone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean tone of the articles carrying each theme, beside the overall mean."""
    return reports.theme_tone(tb.archive(spark, tables_dir))


def outlet_theme_profile(spark: SparkSession, tables_dir: str, min_articles=10) -> DataFrame:
    """Themes that each outlet over-represents relative to the whole archive."""
    return reports.outlet_theme_profile(tb.archive(spark, tables_dir), min_articles)


def theme_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly theme shares with change from the previous month and a three-month mean."""
    return reports.theme_share_trend(tb.archive(spark, tables_dir))


def theme_bursts(spark: SparkSession, tables_dir: str, min_articles=5, factor=3) -> DataFrame:
    """Months in which a theme's share rises far above that of the year before."""
    return attention.theme_bursts(tb.archive(spark, tables_dir), min_articles, factor)


def category_panel_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of each category among the outlets present in every year."""
    return attention.category_panel_share(tb.archive(spark, tables_dir), tb.rules(spark, tables_dir))


def organization_category_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly share of each organization's articles in each category, spellings unified."""
    return attention.organization_category_exposure(tb.archive(spark, tables_dir), tb.rules(spark, tables_dir))


def organization_tone_events(spark: SparkSession, tables_dir: str, window=365, min_history=10,
                             min_articles=2, threshold=2) -> DataFrame:
    """Dates on which an organization's news is unusually negative or positive for it."""
    return attention.organization_tone_events(tb.archive(spark, tables_dir), window, min_history,
                                              min_articles, threshold)


def frequent_theme_organization_sets(spark: SparkSession, tables_dir: str, min_articles=10,
                                     min_share=0.01, generic=0.25) -> DataFrame:
    """Combinations of themes and organizations, of any size, that recur in the archive."""
    return itemsets.frequent_combinations(tb.archive(spark, tables_dir), min_articles, min_share, generic)


def outlet_silences(spark: SparkSession, tables_dir: str, factor=5) -> DataFrame:
    """Active and silent periods of each outlet, judged by its usual gap between dates."""
    return attention.outlet_silences(tb.archive(spark, tables_dir), factor)


def story_groups(spark: SparkSession, tables_dir: str, days=2, min_shared=2, similarity=0.5) -> DataFrame:
    """Articles in which different outlets tell the same story."""
    return stories.story_groups(tb.archive(spark, tables_dir), days, min_shared, similarity)


def misspelled_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of organization or person names that differ by one character."""
    return names.misspelled_names(tb.archive(spark, tables_dir), {
        "organization": "organization_names", "person": "person_names"})


def country_mentions_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location mentions and articles per country code and month."""
    return reports.country_mentions_monthly(tb.archive(spark, tables_dir))


def geo_grid_counts(spark: SparkSession, tables_dir: str, country="CI") -> DataFrame:
    """Location mentions binned into one-degree latitude/longitude cells."""
    return reports.geo_grid_counts(tb.archive(spark, tables_dir), country)


def amounts_by_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentioned quantities totalled per counted object."""
    return reports.amounts_by_object(tb.archive(spark, tables_dir))


def outlet_lifespan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last publication, articles and active months per outlet."""
    return reports.outlet_lifespan(tb.archive(spark, tables_dir))


def new_outlets_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: active outlets, outlets appearing first, outlets seen last."""
    return reports.new_outlets_yearly(tb.archive(spark, tables_dir))


def export_archive_json(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the archive as gzip JSON lines; return (gkg_record_id, doc) read back."""
    path = path or f"{work_dir(spark, 'export')}/json"
    export_json_lines(tb.archive(spark, tables_dir), path)
    docs = spark.read.text(path).select(F.col("value").alias("doc"))
    return docs.select(F.get_json_object("doc", "$.gkg_record_id").alias("gkg_record_id"), "doc")


def theme_cooccurrence(spark: SparkSession, tables_dir: str, min_articles=20) -> DataFrame:
    """Theme pairs held by at least ``min_articles`` articles, with lift."""
    return cooccurrence.theme_cooccurrence(tb.archive(spark, tables_dir), min_articles)


def organization_cooccurrence(spark: SparkSession, tables_dir: str, min_articles=5) -> DataFrame:
    """Organization pairs named together by at least ``min_articles`` articles."""
    return cooccurrence.organization_cooccurrence(tb.archive(spark, tables_dir), min_articles)


def person_organization_links(spark: SparkSession, tables_dir: str, min_articles=5) -> DataFrame:
    """Person-organization pairs held together, with first co-appearance."""
    return cooccurrence.person_organization_links(tb.archive(spark, tables_dir), min_articles)


def organization_comention_components(spark: SparkSession, tables_dir: str,
                                      min_articles=3) -> DataFrame:
    """Connected components of the organization co-mention network."""
    comp = graph.comention_components(tb.archive(spark, tables_dir), "organization_names",
                                      min_articles)
    return comp.select(F.col("node").alias("organization_name"), "component", "component_size")


def person_centrality(spark: SparkSession, tables_dir: str, min_articles=2) -> DataFrame:
    """Weighted PageRank of persons in the co-mention network."""
    pr = graph.comention_centrality(tb.archive(spark, tables_dir), "person_names", min_articles)
    return pr.select(F.col("node").alias("person_name"), "rank", "degree")


def approx_distinct_outlets_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct outlets per month (HLL sketch), exact article count."""
    return sketches.approx_distinct_outlets_monthly(tb.archive(spark, tables_dir))


def approx_tone_quantiles_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th tone percentiles per month."""
    return sketches.approx_tone_quantiles_monthly(tb.archive(spark, tables_dir))


def sample_articles_monthly(spark: SparkSession, tables_dir: str, k=20, seed=42) -> DataFrame:
    """Seeded uniform sample of up to k articles per month, for rule curation."""
    return sketches.sample_per_month(tb.archive(spark, tables_dir), k, seed)


def tone_model_by_theme(spark: SparkSession, tables_dir: str, min_articles=50, l2=1.0) -> DataFrame:
    """Ridge regression of tone on frequent-theme indicators."""
    return models.ridge_by_theme(tb.archive(spark, tables_dir), min_articles, l2)


def theme_clusters(spark: SparkSession, tables_dir: str, k=8) -> DataFrame:
    """k-means clusters of articles by theme profile."""
    return models.theme_clusters(tb.archive(spark, tables_dir), k)


def article_topic_model(spark: SparkSession, tables_dir: str, k=10) -> DataFrame:
    """LDA topics over theme and organization tokens, with per-article mixtures."""
    return models.topic_model(tb.archive(spark, tables_dir), k)


def stream_ingest(spark: SparkSession, tables_dir: str, loaded_at=EXAMPLE_LOADED_AT,
                  batch_id: str = DEFAULT_BATCH_ID) -> DataFrame:
    """Stream the feed files into (a working copy of) the archive; return the
    rows the stream appended."""
    ws = _workspace(spark, "stream-ingest")
    query = ingest_stream(spark, tb.table_path(tables_dir, tb.FEED), ws["archive"],
                         f"{ws['root']}/checkpoint", f"{ws['root']}/quarantine",
                         loaded_at=loaded_at, batch_label=batch_id,
                         base_path=tb.table_path(tables_dir, tb.ARCHIVE))
    query.awaitTermination()
    return read_archive(spark, ws["archive"])


def stream_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-day counts of relevant rows and ids from the feed file stream."""
    state = f"{work_dir(spark, 'stream-counts')}/state"
    for q in start_daily_counts(spark, tb.table_path(tables_dir, tb.FEED), state):
        q.awaitTermination()
    return read_daily_counts(spark, state)


def stream_category_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per feed record and research category it matches, from the feed file stream."""
    root = work_dir(spark, "stream-alerts")
    start_category_alerts(spark, tb.table_path(tables_dir, tb.FEED), f"{root}/alerts", f"{root}/checkpoint",
                          tb.rules(spark, tables_dir)).awaitTermination()
    return read_alerts(spark, f"{root}/alerts")
