"""The feed as a file stream with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressvault.schema import FEED_SCHEMA


def file_stream_path(path: str) -> str:
    """Spark's file stream source lists a folder or a glob; a single Parquet
    file is turned into a one-file glob."""
    p = path.rstrip("/")
    if p.endswith(".parquet") and "*" not in p and "{" not in p:
        head, _, name = p.rpartition("/")
        return f"{head}/{{{name}}}"
    return p


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     format: str = "parquet") -> DataFrame:
    reader = spark.readStream.format(format).schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(file_stream_path(path))
