"""Where jobs keep their intermediate and output data.

Jobs that write (curation runs, outboxes, stream checkpoints, merged tables) need a
folder every executor can reach.  They take it from the session's
``spark.checkpoint.dir``, the shared folder a cluster names for reliable
checkpoints, and never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if the session has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/retailflow/{job}/run-{uuid.uuid4().hex}"
