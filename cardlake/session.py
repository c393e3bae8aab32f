"""Spark session settings and the shared working folder.

Jobs that write intermediate or published tables need a folder every executor
can reach.  The cluster names it in ``spark.checkpoint.dir``; this module reads
that setting and never falls back to a machine-local folder on a cluster.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# splitting, Arrow transfer for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "cardlake", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package's default settings.

    On a cluster leave ``master`` unset so that spark-submit decides, and size
    ``shuffle_partitions`` to the data (roughly 128-256 MB per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    Taken from ``spark.checkpoint.dir``.  When it is unset and Spark runs in
    local mode, a fresh folder is created and registered, as tests do; on a
    cluster an unset value is an error, because a local folder would not be
    visible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardlake-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def new_run_id() -> str:
    """A unique id for one run of a job that sorts by start time (microseconds)."""
    now = time.time()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now))
    return f"{stamp}{int(now % 1 * 1_000_000):06d}-{uuid.uuid4().hex[:12]}"


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder under the shared root that belongs to one run of ``job``."""
    return f"{shared_root(spark)}/cardlake/{job}/{run_id or new_run_id()}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if a file or folder exists in whatever store ``path`` names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)
