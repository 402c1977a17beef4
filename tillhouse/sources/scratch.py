"""Shared scratch directory for checkpoints and intermediate tables."""

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

from tillhouse.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks share one JVM and one disk."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def scratch_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def unique_name(label: str) -> str:
    """Generate a directory or database name that is unique across runs."""
    return f"tillhouse_{label}_{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root without creating it."""
    return f"{scratch_root(spark)}/{unique_name(label)}"


def create_temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a directory under the scratch root that is deleted recursively when the application exits."""
    return TemporaryFolder(spark, scratch_folder(spark, "temporary"))
