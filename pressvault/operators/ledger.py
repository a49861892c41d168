"""Ledger logic: pending periods, outcome upserts and the high-water mark."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GRAINS = {"month": "1 month", "day": "1 day"}


def _as_date(value) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def period_calendar(spark: SparkSession, start, end, grain: str) -> DataFrame:
    """Every period of ``grain`` from the one holding ``start`` through the one
    holding ``end``, as ``(period_start, period_end)``; empty when start > end.

    The calendar is generated by Spark (``sequence``), never by a driver loop.
    """
    start, end = _as_date(start), _as_date(end)
    if grain == "month":
        start, end = start.replace(day=1), end.replace(day=1)
    if start > end:
        return spark.createDataFrame([], "period_start date, period_end date")
    seq = F.sequence(F.lit(start), F.lit(end), F.expr(f"INTERVAL {GRAINS[grain]}"))
    df = spark.range(1).select(F.explode(seq).alias("period_start"))
    step = (F.add_months("period_start", 1) if grain == "month"
            else F.date_add("period_start", 1))
    return df.select("period_start", step.alias("period_end"))


def pending_periods(ledger: DataFrame, start, end, grain: str, key: str) -> DataFrame:
    """Periods of the closed range ``[start, end]`` with no 'done' ledger row."""
    spark = ledger.sparkSession
    done = ledger.where(F.col("status") == "done").select(F.col(key).alias("period_start"))
    return (period_calendar(spark, start, end, grain)
            .join(done, "period_start", "left_anti"))


def high_water_mark(articles: DataFrame) -> DataFrame:
    """One row: the calendar date of the newest article (NULL if none)."""
    return articles.agg(F.to_date(F.max("published_at")).alias("last_day"))


def upsert_ledger(ledger: DataFrame, outcomes: DataFrame, key: str, processed_at) -> DataFrame:
    """Fold period outcomes into a ledger.

    ``outcomes`` has ``(period_start, ok boolean, rows_loaded)``.  Success sets
    'done' and the count; failure sets 'error' and keeps an existing count (0
    for a new row).  ``processed_at`` is the time of the first attempt: an
    existing row keeps it, a new row gets ``processed_at``.
    """
    o = outcomes.select(F.col("period_start").alias(key), F.col("ok"),
                        F.col("rows_loaded").alias("new_rows"))
    ts = F.lit(processed_at).cast("timestamp_ntz") if processed_at is not None else F.localtimestamp()
    merged = ledger.join(o, key, "full_outer")
    has_outcome = F.col("ok").isNotNull()
    return merged.select(
        F.col(key),
        F.when(has_outcome & F.col("ok"), F.lit("done"))
         .when(has_outcome, F.lit("error"))
         .otherwise(F.col("status")).alias("status"),
        F.when(has_outcome & F.col("ok"), F.col("new_rows").cast("int"))
         .when(has_outcome, F.coalesce(F.col("rows_loaded"), F.lit(0)))
         .otherwise(F.col("rows_loaded")).cast("int").alias("rows_loaded"),
        F.coalesce(F.col("processed_at"), ts).alias("processed_at"),
    )
