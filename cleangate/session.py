"""Where jobs put intermediate and published data.

Jobs that write (sinks, gated loads, streaming checkpoints) take explicit
output folders.  When a caller does not give one, a fresh folder is made
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), so
every executor can reach it; a machine-local temporary folder would break
on a real cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor shares"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path for one run of one job under the shared root."""
    return f"{shared_root(spark)}/cleangate/{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``Dataset.checkpoint`` use the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))
