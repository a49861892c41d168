"""Staging: land one batch as all-text rows, replacing the previous batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressvault.schema import FEED_TEXT_COLUMNS


def as_staged_text(raw: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """The 13 feed text columns as text, missing values as NULL.

    A float NaN from a lenient upstream reader becomes NULL, never the text
    'nan'; every other value keeps its text exactly.
    """
    cols = []
    for name in FEED_TEXT_COLUMNS:
        c = F.col(name)
        dtype = raw.schema[name].dataType
        if isinstance(dtype, (T.FloatType, T.DoubleType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.cast("string").alias(name))
    return raw.select(*cols, *extra_columns)


def stage_batch(raw: DataFrame, path: str, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Overwrite the staging location with this batch and return it read back.

    The write happens even when the batch is empty, so a stale batch never
    survives.  Reading back from the staged files cuts the lineage: later
    steps (dedup, validation, the archive write) reuse the landed text rather
    than rescanning the feed.
    """
    staged = as_staged_text(raw, extra_columns)
    staged.write.mode("overwrite").parquet(path)
    return staged.sparkSession.read.schema(staged.schema).parquet(path)
