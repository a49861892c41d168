"""Scheduled loads: the command, bounded jobs and periods that Spark can't read."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pressvault.__main__ import main
from pressvault.plans import load
from pressvault.plans import tables as tb
from pressvault.sources.archive import read_archive
from pressvault.sources.feed import read_feed
from pressvault.sources.ledger import read_ledger


@pytest.fixture(scope="module")
def months_feed(spark, small_dir, tmp_path_factory):
    """Three months of the feed in a folder for each day, under another column name."""
    path = str(tmp_path_factory.mktemp("feed") / "days")
    (tb.feed(spark, small_dir).where("partition_date >= '2021-01-01' AND partition_date < '2021-04-01'")
     .where("gkgrecordid IS NOT NULL AND date RLIKE '^[0-9]{14}$'")
     .withColumnRenamed("partition_date", "delivered").repartition(1)
     .write.partitionBy("delivered").parquet(path))
    return path


def test_command_adds_nothing_the_second_time(spark, months_feed, tmp_path, capsys):
    arguments = ["backfill", "--feed", months_feed, "--archive", str(tmp_path / "archive"), "--ledger",
                 str(tmp_path / "ledger"), "--partition-column", "delivered", "--start", "2021-01-01",
                 "--today", "2021-05-02"]
    assert main(arguments) == 0
    stored = read_archive(spark, str(tmp_path / "archive")).count()
    assert stored > 0
    assert main(arguments) == 0
    assert read_archive(spark, str(tmp_path / "archive")).count() == stored
    assert capsys.readouterr().out.splitlines()[-1] == "0 articles added, 0 periods failed"


def test_unreadable_file_fails_only_its_month(spark, months_feed, tmp_path):
    feed = read_feed(spark, months_feed, partition_column="delivered")
    broken = feed.where("partition_date >= '2021-02-05'").agg(F.min("partition_date")).first()[0]
    assert broken.month == 2
    copy = str(tmp_path / "feed")
    feed.repartition(1).write.partitionBy("partition_date").parquet(copy)
    folder = f"{copy}/partition_date={broken}"
    for name in os.listdir(folder):
        if name.endswith(".crc"):
            os.remove(f"{folder}/{name}")
        else:
            with open(f"{folder}/{name}", "wb") as file:
                file.write(b"made up for the test: not a Parquet file")
    result = load.backfill_monthly(read_feed(spark, copy), str(tmp_path / "archive"), str(tmp_path / "ledger"),
                                   "2021-03-31", "2021-01-01", inclusive_end=False)
    assert result.failed == [dt.date(2021, 2, 1)] == list(result.errors)
    status = {r["month_start"]: r["status"] for r in
              read_ledger(spark, str(tmp_path / "ledger"), "month_start").collect()}
    assert status == {dt.date(2021, 1, 1): "done", dt.date(2021, 2, 1): "error", dt.date(2021, 3, 1): "done"}
    assert result.appended.count() == read_archive(spark, str(tmp_path / "archive")).count() > 0


def test_periods_are_grouped_by_their_rows(spark):
    days = [dt.date(2021, 1, 1)] * 3 + [dt.date(2021, 2, 1)] * 2 + [dt.date(2021, 4, 1)] * 9
    feed = spark.createDataFrame([(d,) for d in days], "partition_date date")
    months = [(dt.date(2021, m, 1), dt.date(2021, m + 1, 1)) for m in range(1, 6)]
    assert load.chunk_periods(feed, months, False, 5) == [months[:3], months[3:4], months[4:]]
    assert load.chunk_periods(feed, months, False) == [months]
