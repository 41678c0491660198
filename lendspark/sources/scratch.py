"""Where jobs write when the caller gives no location.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``. Only a local
session without that setting gets a private folder of its own, so that tests and single-machine
runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set for a local session if missing."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="lendspark-")
    spark.conf.set(CHECKPOINT_CONF, root)
    sc.setCheckpointDir(root)
    return root


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root, unique to this call."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
