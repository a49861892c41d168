"""The raw feed: a date-partitioned source of all-text news-metadata records."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pressvault.schema import FEED_COLUMNS, FEED_SCHEMA


def read_feed(spark: SparkSession, path: str, format: str = "parquet",
              partition_column: str = "partition_date", **options) -> DataFrame:
    """Read the feed by its explicit 14-column schema (no inference).

    Any Spark file format or connector works; Parquet is the default.  Filters
    on ``partition_date`` applied later reach the scan (partition pruning for a
    directory-partitioned source, row-group statistics for Parquet files).
    ``partition_column`` is the source's own name for that column of dates.
    """
    schema = StructType([StructField(partition_column, f.dataType) if f.name == "partition_date" else f
                         for f in FEED_SCHEMA])
    return (spark.read.format(format).options(**options).schema(schema).load(path)
            .withColumnRenamed(partition_column, "partition_date"))


def scan_records(spark: SparkSession, path: str, format: str = "parquet", **options) -> DataFrame:
    """Read the feed and keep exactly the 14 columns a load needs, in order."""
    return read_feed(spark, path, format, **options).select(*FEED_COLUMNS)


def _as_date(value):
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def filter_partition_range(raw: DataFrame, start, end, inclusive_end: bool = False,
                           column: str = "partition_date") -> DataFrame:
    """Keep the rows delivered in ``[start, end)``, or ``[start, end]``.

    Literal bounds on the bare partition column let Spark prune partitions and
    skip row groups; the filter is never wrapped in a function.
    """
    return raw.where(_in_range(start, end, inclusive_end, column))


def _in_range(start, end, inclusive_end: bool, column: str):
    c = F.col(column)
    end = F.lit(_as_date(end))
    return (c >= F.lit(_as_date(start))) & (c <= end if inclusive_end else c < end)


def filter_partition_ranges(raw: DataFrame, ranges: list[tuple], inclusive_end: bool = False,
                            column: str = "partition_date") -> DataFrame:
    """Keep the rows delivered in any of several ranges, and scan nothing between them.

    Ranges that touch are merged first, so a long gapless list is one condition.
    """
    merged: list[list] = []
    for start, end in sorted((_as_date(a), _as_date(b)) for a, b in ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return raw.where(reduce(or_, [_in_range(a, b, inclusive_end, column) for a, b in merged], F.lit(False)))
