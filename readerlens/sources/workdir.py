"""Scratch locations for tables a job writes on its way.

Jobs that write intermediate or state tables put them in a fresh folder under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never in a
machine-local temporary folder.  Only a local session without that setting
gets one of its own, so tests and notebooks work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up only for a local session that lacks one."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="readerlens-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/readerlens/{name}-{uuid.uuid4().hex}"
