"""Shared scratch and output folders for jobs that write or checkpoint.

Jobs never invent a machine-local folder on a cluster: they use the shared
folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode session
without that setting (a developer laptop, a test) gets a fresh temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, making sure checkpoint() can use it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="parcelreel-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a new, unused folder under the shared checkpoint folder for one job run.

    The folder is not created; the job that writes there creates it.
    """
    root = checkpoint_root(spark)
    return root.rstrip("/") + f"/{purpose}-{uuid.uuid4().hex[:12]}"
