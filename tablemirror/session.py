"""Session helpers: a local session for scripts and tests, and the shared work folder."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tablemirror") -> SparkSession:
    """A local session with the settings the library expects (AQE on, UI off, UTC).

    On a cluster use the same settings, with shuffle partitions sized so one partition is
    roughly 128-256 MB of shuffle data, and ``spark.checkpoint.dir`` on shared storage.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # broadcast only what is measured: no estimate-based broadcast at planning time,
        # AQE turns a join into a broadcast join once the shuffled side proves small
        .config("spark.sql.autoBroadcastJoinThreshold", "-1")
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", "32MB")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write replicas, snapshots or streaming checkpoints put them under this folder,
    which every executor can reach. When the setting is missing and Spark runs in local mode,
    a fresh folder is created and registered as the checkpoint folder; on a cluster a missing
    setting is an error, since a machine-local folder would not survive a lost executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder for this job")
    folder = tempfile.mkdtemp(prefix="tablemirror-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder; returns that folder."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def partitions_for(spark: SparkSession, stored_bytes: int, target_bytes: int = 256 * 2**20) -> int:
    """Partitions for an explicitly partitioned shuffle of data taking ``stored_bytes`` on
    storage: one per ``target_bytes``, and never fewer than ``spark.sql.shuffle.partitions``.
    (AQE coalesces small partitions but does not split the ones of an explicit count.)"""
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(floor, -(-stored_bytes // target_bytes))


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A new, never used folder under the shared root for one run of a job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/{label}-{stamp}-{uuid.uuid4().hex[:8]}"
