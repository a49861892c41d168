"""The curated archive: a Parquet table partitioned by publication month.

Rows are keyed by ``gkg_record_id``; the first writer of a key wins.  Appends add new
files; existing files are never rewritten.

Repairs replace whole months: the new ones are written beside the archive, and a
pointer then lists the month folders that count.  A repair that stops earlier
leaves the archive as it was.  Once an archive has such a list, appends extend it too.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressvault.schema import ARCHIVE_PARTITION_COLUMN, ARTICLE_COLUMNS, ARTICLE_SCHEMA
from pressvault.sources.pointer import file_system, read_pointer, write_pointer


_ARCHIVE_FILE_SCHEMA = T.StructType(
    ARTICLE_SCHEMA.fields + [T.StructField(ARCHIVE_PARTITION_COLUMN, T.DateType())])


def with_partition_column(articles: DataFrame) -> DataFrame:
    """Add the month partition column derived from ``published_at``."""
    return articles.withColumn(
        ARCHIVE_PARTITION_COLUMN, F.trunc(F.to_date("published_at"), "month"))


def _has_data(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def _month_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the month folders in a folder."""
    fs, pattern = file_system(spark, f"{path}/{ARCHIVE_PARTITION_COLUMN}=*")
    return sorted(s.getPath().getName() for s in fs.globStatus(pattern) or [])


def _listed_folders(spark: SparkSession, path: str) -> list[str] | None:
    """The month folders that count, relative to the archive; none if all do."""
    listed = read_pointer(spark, path)
    return None if listed is None else json.loads(listed)


def read_archive(spark: SparkSession, path: str, base_path: str | None = None,
                 with_month: bool = False) -> DataFrame:
    """The archive's 17 columns; an absent location reads as an empty archive.

    ``path`` is the month-partitioned location this package appends to.
    ``base_path`` optionally names a read-only earlier snapshot (any Parquet
    file or folder with the 17 columns) that is read together with it, so an
    existing archive is extended in place of being copied.  ``with_month``
    keeps the month partition column, so that lookups bounding it prune
    month folders.
    """
    def month_of(df: DataFrame) -> list:
        if not with_month:
            return []
        if ARCHIVE_PARTITION_COLUMN in df.columns:
            return [F.col(ARCHIVE_PARTITION_COLUMN)]
        return [F.trunc(F.to_date("published_at"), "month").alias(ARCHIVE_PARTITION_COLUMN)]

    parts = []
    if base_path is not None:
        base = spark.read.parquet(base_path)
        parts.append(base.select(*ARTICLE_COLUMNS, *month_of(base)))
    if _has_data(spark, path):
        # The archive's own layout is known, so it is read by schema: a folder
        # that holds no data file yet (only empty appends) reads as empty.
        folders = _listed_folders(spark, path)
        if folders is None:
            own = spark.read.schema(_ARCHIVE_FILE_SCHEMA).parquet(path)
        elif folders:
            own = spark.read.schema(ARTICLE_SCHEMA).parquet(*[f"{path}/{f}" for f in folders])
        else:
            own = spark.createDataFrame([], ARTICLE_SCHEMA)
        parts.append(own.select(*ARTICLE_COLUMNS, *month_of(own)))
    if not parts:
        empty = spark.createDataFrame([], ARTICLE_SCHEMA)
        return empty.select(*ARTICLE_COLUMNS, *month_of(empty))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_articles(articles: DataFrame, path: str, mode: str = "append") -> None:
    """Write archive rows partitioned by publication month.

    Rows are clustered by month before the write (a REBALANCE by month), so
    each task writes few files per month and there is no small-file
    explosion; adaptive execution splits a month too large for one task into
    advisory-sized pieces, so a spike month or a dominant outlet does not land
    in a single task.  Within a file rows are sorted by outlet and time so
    row-group statistics serve outlet and time lookups.
    """
    out = with_partition_column(articles.select(*ARTICLE_COLUMNS))
    (out.hint("rebalance", ARCHIVE_PARTITION_COLUMN)
        .sortWithinPartitions(ARCHIVE_PARTITION_COLUMN, "media_outlet", "published_at")
        .write.mode(mode)
        .partitionBy(ARCHIVE_PARTITION_COLUMN)
        .parquet(path))


def append_articles(articles: DataFrame, path: str) -> None:
    """Append new archive rows (the caller has already removed stored keys)."""
    if _listed_folders(articles.sparkSession, path) is None:
        write_articles(articles, path, mode="append")
    else:
        replace_months(articles, path, [])


def replace_months(articles: DataFrame, path: str, months: list[dt.date | None]) -> None:
    """Put ``articles`` in the place of all rows of ``months`` (``None``: those without a time).

    The rows are written to a folder of their own.  Only then are the months' old folders
    taken off the list and the new ones put on it, in one step.  Old folders stay on
    disk for readers that have begun with them.
    """
    spark = articles.sparkSession
    before = _listed_folders(spark, path)
    if before is None:
        before = _month_folders(spark, path)
    version = f"_versions/{uuid.uuid4().hex}"
    write_articles(articles, f"{path}/{version}")
    old = {f"{ARCHIVE_PARTITION_COLUMN}={m or '__HIVE_DEFAULT_PARTITION__'}" for m in months}
    kept = [f for f in before if f.rsplit("/", 1)[-1] not in old]
    write_pointer(spark, path, json.dumps(kept + [f"{version}/{f}" for f in _month_folders(spark, f"{path}/{version}")]))


def adopt_archive(spark: SparkSession, source_path: str, target_path: str) -> str:
    """Copy an existing archive (any 17-column Parquet) into a writable,
    month-partitioned location, so load jobs can append to it."""
    src = spark.read.parquet(source_path).select(*ARTICLE_COLUMNS)
    write_articles(src, target_path, mode="overwrite")
    return target_path
