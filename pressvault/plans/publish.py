"""Published report tables that follow the archive without being computed anew."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressvault.operators.tagging import category_monthly
from pressvault.schema import ARCHIVE_PARTITION_COLUMN as MONTH
from pressvault.session import written
from pressvault.sources.archive import read_archive
from pressvault.sources.pointer import read_pointer, write_pointer

CATEGORY_COLUMNS = "category string, month date, n_articles long, mean_tone double, share double"


def _published(spark: SparkSession, path: str) -> dict:
    """The folder of the table's current version, and the months' states that it shows."""
    line = read_pointer(spark, path)
    return json.loads(line) if line else {"version": None, "months": {}}


def read_category_table(spark: SparkSession, path: str) -> DataFrame:
    """The published table; empty if nothing was published yet."""
    version = _published(spark, path)["version"]
    if version is None:
        return spark.createDataFrame([], CATEGORY_COLUMNS)
    return spark.read.schema(CATEGORY_COLUMNS).parquet(f"{path}/{version}")


def refresh_category_table(spark: SparkSession, archive_path: str, rules: DataFrame, path: str,
                           base_path: str | None = None) -> DataFrame:
    """Bring the published monthly category table up to date with the archive.

    The table remembers how many articles each month had and when the last of them was loaded.
    Only months for which that has changed are computed again, however long ago they
    are and whichever run loaded their articles; so a run that stopped after its load is made
    up for by the next.  The new version is written beside the old one, and readers are
    switched to it in one step.

    Returns the rows of the months computed again, with ``n_added``: how many articles more than
    before the category has there.  Rules are taken as fixed; after changing them, publish to a
    new ``path``.
    """
    articles = read_archive(spark, archive_path, base_path, with_month=True)
    # One row for each month of the calendar.
    states = {str(r[MONTH]): [r["n"], str(r["newest"])] for r in
              articles.where("published_at is not null").groupBy(MONTH)
              .agg(F.count(F.lit(1)).alias("n"), F.max("loaded_at").alias("newest")).collect()}
    shown = _published(spark, path)["months"]
    stale = sorted(m for m in states.keys() | shown.keys() if states.get(m) != shown.get(m))
    before = read_category_table(spark, path)
    if not stale:
        return before.limit(0).withColumn("n_added", F.lit(0).cast("long"))
    is_stale = lambda column: F.col(column).isin([F.lit(m).cast("date") for m in stale])
    counts = before.where(is_stale("month")).select("category", "month", F.col("n_articles").alias("n_before"))
    fresh = written(category_monthly(articles.where(is_stale(MONTH)), rules)
                    .join(counts, ["category", "month"], "left")
                    .withColumn("n_added", F.col("n_articles") - F.coalesce("n_before", F.lit(0)))
                    .select("category", "month", "n_articles", "mean_tone", "share", "n_added"), "fresh-months")
    version = f"version-{uuid.uuid4().hex}"
    # A few rows for each month: one file holds them.
    (before.where(~is_stale("month")).unionByName(fresh.drop("n_added"))
     .coalesce(1).write.parquet(f"{path}/{version}"))
    write_pointer(spark, path, json.dumps({"version": version, "months": states}))
    return fresh
