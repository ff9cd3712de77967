"""Session helpers: a tuned builder and the shared working folder for jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every landing job benefits from: adaptive execution re-plans joins and
# coalesces small shuffle partitions at runtime, and splits skewed join partitions;
# streaming state (latest value per key) lives in RocksDB on local disk rather than
# on the JVM heap, and checkpoints only its changes.
TUNED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "landfall", master: str | None = None,
                  conf: dict[str, str] | None = None, hive: bool = False) -> SparkSession:
    """Create (or reuse) a session with the landing defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**TUNED_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false",
                       **(conf or {})}.items():
        builder = builder.config(key, value)
    if hive:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep checkpoints, landed files of their own runs and lookup snapshots
    below it, so every executor and a restarted driver see the same files. When
    the setting is absent on a local master, a fresh folder is created and set,
    since there the local disk is the whole cluster; on a real cluster the
    setting is required.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running landing jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the checkpoint root for one run of the job ``name``."""
    return f"{checkpoint_root(spark)}/landfall-runs/{name}-{uuid.uuid4().hex[:12]}"
