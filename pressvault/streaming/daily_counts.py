"""Running counts of relevant feed rows and record ids per publication day.

Two stateful streaming aggregations share one file source: rows per day, and
distinct ids per day (streaming deduplication of (day, id) followed by a
count).  Both keep their state in Spark's state store under the checkpoint, so
restarts resume without double counting, and no row is dropped for lateness
(no watermark: a late row counts toward its publication day whenever it
arrives).  Each micro-batch writes the days it updated into a folder named by
the batch id; a replay overwrites that same folder.  The current counts are
the latest value per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pressvault.functions.casts import parse_feed_timestamp
from pressvault.operators.relevance import filter_relevant
from pressvault.streaming.source import read_feed_stream


def _dated_relevant(stream: DataFrame) -> DataFrame:
    return (filter_relevant(stream)
            .select("gkgrecordid", F.to_date(parse_feed_timestamp("date")).alias("day"))
            .where(F.col("day").isNotNull()))


def _snapshot_writer(path: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def start_daily_counts(spark: SparkSession, source_path: str, state_path: str,
                       available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start both counting streams; returns the two queries."""
    rows = (_dated_relevant(read_feed_stream(spark, source_path, max_files_per_trigger))
            .groupBy("day").agg(F.count(F.lit(1)).alias("value")))
    ids = (_dated_relevant(read_feed_stream(spark, source_path, max_files_per_trigger))
           .where(F.col("gkgrecordid").isNotNull())
           .dropDuplicates(["day", "gkgrecordid"])
           .groupBy("day").agg(F.count(F.lit(1)).alias("value")))
    queries = []
    for name, agg in (("rows", rows), ("ids", ids)):
        w = (agg.writeStream.outputMode("update")
             .foreachBatch(_snapshot_writer(f"{state_path}/{name}"))
             .option("checkpointLocation", f"{state_path}/_checkpoint_{name}"))
        w = w.trigger(availableNow=True) if available_now else w
        queries.append(w.start())
    return queries


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def _latest(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Latest snapshot value per day (the snapshot of the highest batch id)."""
    if not _exists(spark, path):
        return spark.createDataFrame([], f"day date, {name} bigint")
    return (spark.read.parquet(path).groupBy("day")
            .agg(F.max_by("value", "batch").alias(name)))


def read_daily_counts(spark: SparkSession, state_path: str) -> DataFrame:
    """Current ``(day, n_rows, n_ids)`` from the snapshots of both streams."""
    rows = _latest(spark, f"{state_path}/rows", "n_rows")
    ids = _latest(spark, f"{state_path}/ids", "n_ids")
    return (rows.join(ids, "day", "left")
            .select("day", "n_rows", F.coalesce("n_ids", F.lit(0)).cast("bigint").alias("n_ids")))
