"""Where jobs write: a fresh folder under the cluster's shared checkpoint dir."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present. In local mode, and only when
    it is unset, a private folder is created and used as the checkpoint
    folder, so tests can run.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="dfelake-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of the job ``name``; nothing else writes there."""
    return f"{shared_root(spark)}/dfelake/{name}/{uuid.uuid4().hex}"
