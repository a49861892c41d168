"""Watchlist: one alert for each feed record and research category it matches.

Each batch of new files is tagged by the view rules.  What the alert table already holds is
left out, however long ago it was written, and the rest becomes that batch's part of
the table.  A batch that is repeated after a stop overwrites its own part, so
every alert is written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pressvault.functions.casts import parse_feed_timestamp
from pressvault.functions.fields import distinct_codes
from pressvault.operators.joins import BROADCAST_KEY_LIMIT, broadcast_if_small
from pressvault.operators.relevance import filter_relevant
from pressvault.operators.tagging import thematic_tags
from pressvault.session import remove_written_folder, work_dir
from pressvault.sources.pointer import file_system
from pressvault.streaming.ingest import FILES_PER_BATCH
from pressvault.streaming.source import read_feed_stream

ALERT_SCHEMA = "gkg_record_id string, category string, matched_terms array<string>"


def read_alerts(spark: SparkSession, alerts_path: str, before_batch: int | None = None) -> DataFrame:
    """All alerts, or those of the batches before one."""
    fs, hpath = file_system(spark, alerts_path)
    if not fs.exists(hpath):
        return spark.createDataFrame([], ALERT_SCHEMA)
    alerts = spark.read.schema(f"{ALERT_SCHEMA}, batch long").parquet(alerts_path)
    if before_batch is not None:
        alerts = alerts.where(F.col("batch") < before_batch)
    return alerts.drop("batch")


def matching_records(feed: DataFrame, rules: DataFrame) -> DataFrame:
    """One row for each valid, relevant record id and category that a copy of it matches,
    with the matching terms of one such copy."""
    sound = F.col("gkgrecordid").isNotNull() & (F.col("date").isNull() | parse_feed_timestamp("date").isNotNull())
    copies = filter_relevant(feed).where(sound).select(
        "gkgrecordid", distinct_codes("v2themes").alias("theme_codes"), distinct_codes("v2organizations").alias("organization_names"))
    # Copies of a record can match by different terms, so each is tagged by itself.
    copy = F.struct("gkgrecordid", F.xxhash64("theme_codes", "organization_names").alias("content"))
    return (thematic_tags(copies.withColumn("gkg_record_id", copy), rules)
            .groupBy(F.col("gkg_record_id.gkgrecordid").alias("gkg_record_id"), "category")
            .agg(F.min("matched_terms").alias("matched_terms")))


def alert_batch(batch: DataFrame, batch_id: int, alerts_path: str, rules: DataFrame) -> None:
    """Write the alerts of one batch that no earlier batch has given."""
    spark = batch.sparkSession
    folder = work_dir(spark, "alerts")
    matching_records(batch, rules).write.parquet(folder)
    found = spark.read.schema(ALERT_SCHEMA).parquet(folder)
    key = ["gkg_record_id", "category"]
    given = read_alerts(spark, alerts_path, batch_id).select(*key).join(
        broadcast_if_small(found.select(*key), BROADCAST_KEY_LIMIT), key, "left_semi")
    found.join(given, key, "left_anti").write.mode("overwrite").parquet(f"{alerts_path}/batch={batch_id}")
    remove_written_folder(spark, folder)


def start_category_alerts(spark: SparkSession, source_path: str, alerts_path: str, checkpoint_path: str,
                          rules: DataFrame, available_now: bool = True, processing_time: str | None = None,
                          max_files_per_trigger: int | None = FILES_PER_BATCH) -> StreamingQuery:
    """Start the watchlist over the feed's files.  ``available_now`` takes what has arrived and
    stops; otherwise it runs on, every ``processing_time``.  A restart with the same
    ``checkpoint_path`` goes on where the last run ended."""
    writer = (read_feed_stream(spark, source_path, max_files_per_trigger).writeStream
              .foreachBatch(lambda batch, batch_id: alert_batch(batch, batch_id, alerts_path, rules))
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
