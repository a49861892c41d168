"""Physical-plan properties that keep the jobs cheap at scale.

Filters reach the Parquet scan, field extraction never shuffles, no job runs
Python per row, deduplication limits each id's copies before the shuffle,
and only the needed columns are read.
"""

import re

import pytest

from pressvault.plans import jobs

FIELD_JOBS = ["extract_header_job", "extract_tone_job", "extract_themes_job",
              "extract_organizations_job", "extract_persons_job", "extract_locations_job",
              "extract_amounts_job", "extract_names_job", "extract_quotes_job"]

# Jobs whose plans are inspected for Python evaluation: everything that is a
# pure query (loads, streams and exports write first and read back).
QUERY_JOBS = ["relevant_feed_rows", "most_complete_copies", "curate_feed", "monthly_theme_tone",
              "unseen_records", "audit_duplicate_ids", "reconcile_archive", "thematic_tags",
              "category_monthly", "theme_share_trend", "theme_cooccurrence",
              "organization_name_variants", "person_name_variants", "find_articles",
              "top_outlets_yearly", "new_outlets_yearly", "outlet_relevance_mix"]


def plan(df) -> str:
    """The physical plan, with scan metadata (pushed filters, schemas) untruncated."""
    conf = df.sparkSession.conf
    old = conf.get("spark.sql.maxMetadataStringLength")
    conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        conf.set("spark.sql.maxMetadataStringLength", old)


def shuffles(text: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition)", text))


def test_relevance_and_range_filters_reach_the_scan(spark, small_dir):
    text = plan(jobs.relevant_feed_rows(spark, small_dir))
    assert "StringContains(v2locations,#CI#)" in text
    assert "StringContains(sourcecommonname,.cl)" in text
    assert "GreaterThanOrEqual(partition_date,2016-01-01)" in text
    assert "LessThanOrEqual(partition_date,2016-01-31)" in text


@pytest.mark.parametrize("name", FIELD_JOBS)
def test_field_extraction_does_not_shuffle(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    assert shuffles(text) == 0
    assert "EvalPython" not in text


@pytest.mark.parametrize("name", QUERY_JOBS)
def test_no_python_evaluation_in_query_plans(spark, small_dir, name):
    assert "EvalPython" not in plan(getattr(jobs, name)(spark, small_dir))


def test_dedup_limits_copies_before_the_shuffle(spark, small_dir):
    text = plan(jobs.curate_feed(spark, small_dir))
    assert shuffles(text) == 1
    assert "WindowGroupLimit" in text and ", Partial" in text and ", Final" in text


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan(jobs.extract_tone_job(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all(set(s.split(",")) == {"gkgrecordid:string", "v2tone:string"}
                           for s in schemas)
    text = plan(jobs.theme_catalog(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^\n]*)", text)
    assert schemas and all("url" not in s and "mentioned_quotes" not in s for s in schemas)


def test_time_lookup_is_pushed_to_parquet(spark, small_dir):
    text = plan(jobs.find_by_period_outlet(spark, small_dir))
    assert "GreaterThanOrEqual(published_at,2021-03-01T00:00)" in text
    assert "LessThan(published_at,2021-04-01T00:00)" in text
    assert "In(media_outlet" in text
