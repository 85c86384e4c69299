"""Session construction and shared-folder helpers.

Jobs never create or stop a session themselves; they receive one.  The helpers
here are for standalone entry points (``python -m tessera.cli``) and for picking
folders for intermediate data.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job benefits from: adaptive execution re-plans joins and
# partition counts from runtime statistics, and UTC keeps calendar maths stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def sizing(input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and scan settings for an input of ``input_bytes``: enough shuffle
    partitions that each holds about ``partition_bytes`` (adaptive execution
    coalesces them when the data turns out smaller), and scan splits of the same
    size.  Pass the result as ``conf`` to ``build_session``."""
    partitions = max(8, -(-int(input_bytes) // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
    }


def build_session(app_name: str = "tessera", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Folder for intermediate data that every executor can reach.

    This is the cluster's ``spark.checkpoint.dir``.  Only when that is unset and
    the session runs in local mode is a private temporary folder chosen (and
    registered as the checkpoint folder); on a cluster an unset value is an error,
    since a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for intermediate data")
    root = tempfile.mkdtemp(prefix="tessera-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tessera/{name}/{uuid.uuid4().hex}"


def stable_path(spark: SparkSession, name: str) -> str:
    """A fixed folder under the shared root, for state that must outlive one run
    (keyed tables, stream checkpoints)."""
    return f"{shared_root(spark)}/tessera/{name}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be used by Python's own file APIs."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
