"""Repairs of the archive: only incomplete articles change, all at once or not at all."""

import pytest

from pressvault.operators.catalogs import name_variants
from pressvault.plans import repair
from pressvault.plans import tables as tb
from pressvault.sources import archive as archives
from pressvault.sources.archive import adopt_archive, append_articles, read_archive, replace_months
from tests.compare import spark_rows


@pytest.fixture
def stored(spark, small_dir, tmp_path):
    """A working copy of the archive, in which made-up gaps leave many articles without themes."""
    from pyspark.sql import functions as F

    articles = tb.archive(spark, small_dir).withColumn(
        "theme_codes", F.when(F.crc32("gkg_record_id") % 3 != 0, F.col("theme_codes")).otherwise(F.array().cast("array<string>")))
    source = str(tmp_path / "source")
    articles.write.parquet(source)
    return adopt_archive(spark, source, str(tmp_path / "archive"))


def test_second_run_changes_nothing(spark, small_dir, stored):
    feed = tb.feed(spark, small_dir)
    before = {r["gkg_record_id"]: r for r in read_archive(spark, stored).collect()}
    complete = {r["gkg_record_id"] for r in repair.refresh_incomplete(spark, feed, stored, "2027-01-01", "repaired").collect()}
    after = {r["gkg_record_id"]: r for r in read_archive(spark, stored).collect()}
    assert complete and set(after) == set(before)
    for i, row in after.items():
        if i in complete:
            assert not before[i]["theme_codes"] and row["theme_codes"] and row["extraction_batch_id"] == "repaired"
        else:
            assert row == before[i]
    assert repair.refresh_incomplete(spark, feed, stored).count() == 0
    assert {r["gkg_record_id"]: r for r in read_archive(spark, stored).collect()} == after


def test_run_stopped_before_the_switch_leaves_the_archive(spark, small_dir, stored, monkeypatch):
    def stop(*_):
        raise KeyboardInterrupt

    before = spark_rows(read_archive(spark, stored))
    monkeypatch.setattr(archives, "write_pointer", stop)
    with pytest.raises(KeyboardInterrupt):
        repair.refresh_incomplete(spark, tb.feed(spark, small_dir), stored)
    assert spark_rows(read_archive(spark, stored)) == before
    monkeypatch.undo()
    assert repair.refresh_incomplete(spark, tb.feed(spark, small_dir), stored).count() > 0


def test_loads_go_on_after_months_were_replaced(spark, stored):
    articles = read_archive(spark, stored)
    one = articles.where("published_at is not null").limit(1).collect()
    month = one[0]["published_at"].date().replace(day=1)
    total, in_month = articles.count(), articles.where(f"date_trunc('month', published_at) = '{month}'").count()
    row = spark.createDataFrame(one, articles.schema)
    replace_months(row, stored, [month])
    assert read_archive(spark, stored).count() == total - in_month + 1
    append_articles(row, stored)
    assert read_archive(spark, stored, with_month=True).where(f"published_month = '{month}'").count() == 2
    replace_months(row.limit(0), stored, [month, None])
    assert read_archive(spark, stored).where("published_at is null").count() == 0


def test_names_are_unified_once(spark, small_dir, tmp_path):
    archive = adopt_archive(spark, tb.table_path(small_dir, tb.ARCHIVE), str(tmp_path / "archive"))
    assert repair.unify_names(spark, archive)
    articles = read_archive(spark, archive)
    for column in ("organization_names", "person_names"):
        assert name_variants(articles, column).count() == 0
    assert repair.unify_names(spark, archive) == []
