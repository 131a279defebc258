"""Session helpers: the shared work folder and the knobs the jobs read."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

BROADCAST_ROWS_CONF = "rulestream.broadcast.maxRows"
OWN_DIR_CONF = "rulestream.sharedDir"
DEFAULT_BROADCAST_ROWS = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints, job outputs and streaming state.

    The cluster names it in ``spark.checkpoint.dir``; every executor must be
    able to read it. Only a local-mode session without that setting gets a
    fresh folder of its own, so tests and single-machine runs work unchanged.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(OWN_DIR_CONF, None)
    if conf:
        return conf.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    path = tempfile.mkdtemp(prefix="rulestream-")
    spark.conf.set(OWN_DIR_CONF, path)
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def broadcast_rows(spark: SparkSession) -> int:
    """Row bound below which a derived control table may be broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))
