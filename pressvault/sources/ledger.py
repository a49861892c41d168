"""Load ledgers: one row per period attempted, with status, count and time.

A ledger is small (one row per month or day of the load calendar), so each
update writes a complete new version into a fresh folder and then makes it current.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pressvault.schema import ledger_schema
from pressvault.sources.pointer import file_system, read_pointer, write_pointer

def read_ledger(spark: SparkSession, path: str, key: str, base_path: str | None = None) -> DataFrame:
    """Current version of a ledger folder, or a plain Parquet ledger file.

    When ``path`` holds no ledger yet, the read-only ``base_path`` (an earlier
    ledger) is read instead; with neither, the ledger is empty.
    """
    schema = ledger_schema(key)
    version = read_pointer(spark, path)
    if version is not None:
        return spark.read.schema(schema).parquet(f"{path}/{version}")
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        if base_path is not None:
            return read_ledger(spark, base_path, key)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*schema.fieldNames())


def write_ledger(ledger: DataFrame, path: str, key: str) -> DataFrame:
    """Write a complete new ledger version and make it current; return it."""
    spark = ledger.sparkSession
    version = f"v-{uuid.uuid4().hex}"
    cols = ledger_schema(key).fieldNames()
    ledger.select(*cols).coalesce(1).write.mode("overwrite").parquet(f"{path}/{version}")
    write_pointer(spark, path, version)
    return read_ledger(spark, path, key)
