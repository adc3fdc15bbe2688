"""Session settings and the shared work folder.

Jobs that write intermediate or output tables put them under the folder
named by ``spark.checkpoint.dir``.  On a cluster that setting must point at
shared storage (HDFS, S3, ...); the library never invents a machine-local
folder there.  Only a ``local[...]`` session without the setting gets a
private temporary folder, which is how tests and single-machine runs work.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join partition (a place holding a large share of all
    # reviews) even when the aggregate above it then needs its own shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM never compiles larger functions; a stage that needs one would crawl.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A JSON object that repeats a key is still one; its last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.compression.codec": "snappy",
}


def build_session(master: str = "local[*]", app_name: str = "placelens",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Create (or get) a session with the settings the jobs assume: UTC, AQE
    with skew-join splitting, and no web UI."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    # Remove checkpoint files once the DataFrames that made them are gone.
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if master.startswith("local"):
        builder = builder.config("spark.driver.memory", extra.pop("driver_memory", "8g"))
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def apply_session_defaults(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs rely on (UTC times above all)."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


#: Bytes of a table on disk for each shuffle partition.
PARTITION_BYTES = 4 * 1024 * 1024


def fit_shuffles(spark: SparkSession, path: str) -> None:
    """Let shuffles start with more partitions for a larger table at ``path``, so that a
    task's share of the rows, and the memory to sort and group it, does not grow with
    the table.  Adaptive execution merges those that turn out small."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = fs.getContentSummary(hpath).getLength() if fs.exists(hpath) else 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PARTITION_BYTES)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(parts))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or a directory already given to
    ``SparkContext.setCheckpointDir``).  When unset, a local-mode session
    gets a fresh private temporary folder; any other master raises, because
    executors on other machines could not see a local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="placelens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint root for one job's written tables."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "placelens", *parts)


def source_key(path: str) -> str:
    """A short stable name for an input folder, used to keep outputs of
    different inputs apart under the work folder."""
    return hashlib.sha1(os.path.abspath(path).encode()).hexdigest()[:12]


def cluster_settings(input_bytes: int, total_cores: int,
                     target_partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    """Settings sized for a run over ``input_bytes`` of raw feeds on
    ``total_cores`` executor cores: enough shuffle partitions that each holds
    about ``target_partition_bytes`` (and at least two waves of tasks), AQE
    coalescing towards that size, and skew-join splitting for partitions
    several times larger than the median (a place or reviewer holding a large
    share of all rows)."""
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_partition_bytes),
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
    }


def checkpoint_partitioned(df):
    """Checkpoint ``df`` (reliably, into the checkpoint folder) so that the
    result still reports the hash partitioning of its last shuffle.

    With adaptive execution the plan root is an adaptive node whose
    partitioning is unknown when the checkpoint records it, and every later
    join or aggregate on the same key would shuffle the data again.  The
    checkpoint is therefore planned statically; the plans that read it are
    adaptive as usual."""
    spark = df.sparkSession
    checkpoint_root(spark)
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.checkpoint(eager=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
