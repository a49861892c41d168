"""Locations of the tables inside one folder, read with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressvault.schema import ARTICLE_COLUMNS, VIEW_RULES_SCHEMA
from pressvault.sources.feed import scan_records

FEED = "feed_records"
ARCHIVE = "stored_articles"
MONTHLY_LEDGER = "batch_control"
DAILY_LEDGER = "daily_control"
RULES = "view_rules"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_records(spark, table_path(tables_dir, FEED))


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, ARCHIVE)).select(*ARTICLE_COLUMNS)


def rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, RULES)).select(*VIEW_RULES_SCHEMA.fieldNames())
