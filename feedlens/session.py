"""Session helpers: building a session and locating the shared storage folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "feedlens") -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, AQE on, UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def storage_root(spark: SparkSession) -> str:
    """The shared folder that written tables and stream checkpoints live under.

    It is the cluster's `spark.checkpoint.dir`. Only a local-mode session without
    that setting gets a folder of its own, made here for the run.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="feedlens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


# Separates the written tables of environments sharing one storage folder (for
# example production and a test run); each namespace has its own tables and
# stream checkpoints.
NAMESPACE_CONF = "spark.feedlens.namespace"
# Version of the written-table layout; a change of layout starts new tables and
# stream checkpoints instead of reading ones written in the old layout.
LAYOUT_VERSION = "v6"


def dataset_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder for the table `name` derived from the logs in `data_dir`.

    Outputs of different inputs stay apart, and a rerun on the same input
    writes to the same place, so it replaces rather than duplicates.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    namespace = spark.conf.get(NAMESPACE_CONF, "default")
    return f"{storage_root(spark)}/feedlens/{LAYOUT_VERSION}/{namespace}/{tag}/{name}"
