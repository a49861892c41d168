"""Session helpers: a sensibly configured SparkSession and shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package assumes.  The session time zone only
# matters for display; all timestamps here are TIMESTAMP_NTZ (wall clock).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (ids already counted per day) can grow with the feed;
    # RocksDB keeps it on local disk and in the checkpoint, not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Target bytes per task for scans and shuffles: large enough to amortize task
# start-up, small enough to sort and aggregate without heavy spilling.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


# Beyond this many shuffle partitions the map-output bookkeeping (maps x
# reducers) dominates; larger inputs should be loaded in period chunks.
MAX_SHUFFLE_PARTITIONS = 100_000


def sizing_conf(input_bytes: int, total_cores: int,
                partition_bytes: int = TARGET_PARTITION_BYTES,
                max_partitions: int = MAX_SHUFFLE_PARTITIONS) -> dict:
    """Scan and shuffle settings for a job reading about ``input_bytes``.

    The initial shuffle partition count gives every task about
    ``partition_bytes`` of input (never fewer than two tasks per core, never
    more than ``max_partitions``); AQE then coalesces small partitions and
    splits skewed ones at run time.  ``input_bytes`` is what one job reads:
    for a backfill loaded in chunks of a few months, a chunk of the feed, not
    all of it.
    """
    partitions = min(max_partitions,
                     max(2 * total_cores, -(-input_bytes // partition_bytes)))
    size = f"{partition_bytes // (1024 * 1024)}m"
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }


def build_session(master: str | None = None, app_name: str = "pressvault",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system (HDFS, object store); it is
    where lineage is cut and where jobs keep their private work folders.  If the
    session does not name one, a ValueError tells the caller to configure it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/pressvault/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme, for code that must touch the local disk."""
    return path[5:] if path.startswith("file:") else path


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a fresh work folder and read back: the lineage is cut,
    nothing is computed twice, and a join can split its large partitions."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_written_folder(spark: SparkSession, path: str | None) -> None:
    """Delete a folder this package wrote earlier in the same job run.

    Only for intermediate results whose readers are gone (a superseded graph
    iteration, a load's winners table); callers never pass a path that came
    from their own caller, a setting or the data.
    """
    if not path:
        return
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)
