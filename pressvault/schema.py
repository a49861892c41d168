"""Explicit schemas of the feed, the archive and the load ledgers.

Columns are bound by name to these StructTypes; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 text columns the feed delivers, in delivery order.
FEED_TEXT_COLUMNS = [
    "gkgrecordid",
    "date",
    "sourcecollectionidentifier",
    "sourcecommonname",
    "documentidentifier",
    "v2tone",
    "v2themes",
    "v2organizations",
    "v2persons",
    "v2locations",
    "amounts",
    "quotations",
    "allnames",
]

FEED_COLUMNS = FEED_TEXT_COLUMNS + ["partition_date"]

# Raw feed: every column is text exactly as delivered, plus the delivery day.
FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in FEED_TEXT_COLUMNS]
    + [T.StructField("partition_date", T.DateType(), True)]
)

# Staging holds one batch as text, without the partition column.
STAGING_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FEED_TEXT_COLUMNS])

LOCATION_TYPE = T.StructType([
    T.StructField("location_type", T.IntegerType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("country_code", T.StringType(), True),
    T.StructField("adm1_code", T.StringType(), True),
    T.StructField("adm2_code", T.StringType(), True),
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("long", T.DoubleType(), True),
    T.StructField("feature_id", T.StringType(), True),
    T.StructField("char_offset", T.IntegerType(), True),
])

AMOUNT_TYPE = T.StructType([
    T.StructField("amount", T.DoubleType(), True),
    T.StructField("object", T.StringType(), True),
    T.StructField("char_offset", T.IntegerType(), True),
])

NAME_TYPE = T.StructType([
    T.StructField("name", T.StringType(), True),
    T.StructField("char_offset", T.IntegerType(), True),
])

# Curated archive: one row per record id.
ARTICLE_SCHEMA = T.StructType([
    T.StructField("gkg_record_id", T.StringType(), True),
    T.StructField("published_at", T.TimestampNTZType(), True),
    T.StructField("media_type", T.StringType(), True),
    T.StructField("media_outlet", T.StringType(), True),
    T.StructField("url", T.StringType(), True),
    T.StructField("title", T.StringType(), True),
    T.StructField("tone_avg", T.DoubleType(), True),
    T.StructField("tone_raw", T.StringType(), True),
    T.StructField("theme_codes", T.ArrayType(T.StringType(), True), True),
    T.StructField("organization_names", T.ArrayType(T.StringType(), True), True),
    T.StructField("person_names", T.ArrayType(T.StringType(), True), True),
    T.StructField("location_mentions", T.ArrayType(LOCATION_TYPE, True), True),
    T.StructField("mentioned_amounts", T.ArrayType(AMOUNT_TYPE, True), True),
    T.StructField("mentioned_quotes", T.StringType(), True),
    T.StructField("additional_names", T.ArrayType(NAME_TYPE, True), True),
    T.StructField("loaded_at", T.TimestampNTZType(), True),
    T.StructField("extraction_batch_id", T.StringType(), True),
])

ARTICLE_COLUMNS = [f.name for f in ARTICLE_SCHEMA.fields]

# The archive on disk is partitioned by this derived column (first day of the
# publication month; NULL publication times land in the default partition).
ARCHIVE_PARTITION_COLUMN = "published_month"


def ledger_schema(key: str) -> T.StructType:
    """Schema of a load ledger whose period key column is ``key``."""
    return T.StructType([
        T.StructField(key, T.DateType(), False),
        T.StructField("status", T.StringType(), True),
        T.StructField("rows_loaded", T.IntegerType(), True),
        T.StructField("processed_at", T.TimestampNTZType(), True),
    ])


MONTHLY_LEDGER_KEY = "month_start"
DAILY_LEDGER_KEY = "day_start"

VIEW_RULES_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("kind", T.StringType(), True),
    T.StructField("term", T.StringType(), True),
])

# Default batch label written into extraction_batch_id.
DEFAULT_BATCH_ID = "historico"
