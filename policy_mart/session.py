"""Where jobs keep the tables and checkpoints they write.

Everything a job materialises goes under the shared folder the cluster names in
``spark.checkpoint.dir``. A session without one (a laptop or a test) gets a
fresh private folder, and only when it runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared work folder of this session, set up on first use in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="policy-mart-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder path under the shared root that no other run uses."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
