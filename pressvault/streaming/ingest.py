"""Unattended incremental load of feed files into the archive.

Each micro-batch of newly arrived files is filtered for relevance; rows with a
NULL id or an invalid date are quarantined (one folder per batch, overwritten
on replay); the rest are deduplicated within the batch, stripped of ids the
archive already holds, parsed and appended to the archive.

Progress lives in the stream checkpoint, so a restart neither rereads
processed files nor skips new ones.  The archive's keys are the state: a
replayed batch finds its own rows already stored and appends nothing.
Event-time watermarks are deliberately not used, since late rows are wanted
and the archive keeps ids forever.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pressvault.functions.casts import parse_feed_timestamp
from pressvault.operators.dedup import keep_most_complete
from pressvault.operators.extract import curate_rows
from pressvault.operators.joins import new_records
from pressvault.operators.relevance import filter_relevant
from pressvault.schema import DEFAULT_BATCH_ID, FEED_COLUMNS
from pressvault.sources.archive import append_articles, read_archive
from pressvault.streaming.source import read_feed_stream


# A backlog is taken in several batches of at most this many files.
FILES_PER_BATCH = 500


def ingest_batch(batch: DataFrame, batch_id: int, archive_path: str, quarantine_path: str,
                 loaded_at=None, batch_label: str = DEFAULT_BATCH_ID,
                 base_path: str | None = None) -> None:
    """Process one micro-batch: quarantine bad rows, append new ids."""
    spark = batch.sparkSession
    relevant = filter_relevant(batch.select(*FEED_COLUMNS))
    bad = F.col("gkgrecordid").isNull() | (
        F.col("date").isNotNull() & parse_feed_timestamp("date").isNull())
    flagged = relevant.withColumn("_bad", bad).persist()
    try:
        (flagged.where("_bad").drop("_bad")
            .write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}"))
        winners = keep_most_complete(flagged.where(~F.col("_bad")).drop("_bad"))
        # The micro-batch is cached, so its size is cheap to measure; a bounded
        # batch probes the archive with broadcast keys instead of shuffling
        # every stored key.
        n_rows = flagged.count()
        fresh = new_records(winners, read_archive(spark, archive_path, base_path),
                            max_keys=n_rows)
        rows = curate_rows(fresh, loaded_at=loaded_at, batch_id=batch_label)
        append_articles(rows, archive_path)
    finally:
        flagged.unpersist()


def ingest_stream(spark: SparkSession, source_path: str, archive_path: str, checkpoint_path: str,
                 quarantine_path: str, loaded_at=None, batch_label: str = DEFAULT_BATCH_ID,
                 available_now: bool = True, processing_time: str | None = None,
                 max_files_per_trigger: int | None = FILES_PER_BATCH,
                 base_path: str | None = None) -> StreamingQuery:
    """Start the ingestion stream; ``available_now`` processes what has arrived
    and stops (a scheduled catch-up), otherwise it runs on ``processing_time``.
    ``base_path`` names a read-only earlier snapshot of the archive."""
    stream = read_feed_stream(spark, source_path, max_files_per_trigger)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: ingest_batch(df, bid, archive_path, quarantine_path,
                                                         loaded_at, batch_label, base_path))
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
