"""Session helpers: a tuned SparkSession and the shared folders jobs write to."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock for zone-less text, adaptive
# execution for skew and partition coalescing, checkpoints removed once no
# DataFrame needs them, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

STORE_CONF = "spark.ledgerlens.store.dir"


def build_session(app_name: str = "ledgerlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh scratch folder, so a
    cluster job never falls back to a machine-local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def pinned(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    Later steps read the stored rows, also after an executor is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def hadoop_path(spark: SparkSession, path: str):
    """The file system of a path, local or not, and the path in full."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return files, files.makeQualified(path)


def store_root(spark: SparkSession) -> str:
    """Folder that holds the stored tables, models and stream progress.

    ``spark.ledgerlens.store.dir`` when set, else a sub-folder of the shared
    checkpoint folder.
    """
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        root = os.path.join(checkpoint_root(spark), "ledgerlens-store")
    return root.rstrip("/")


def store_path(spark: SparkSession, *parts: str) -> str:
    """Path of an object below the store root."""
    return "/".join([store_root(spark), *parts])
