"""Output folders for jobs run without an explicit destination.

Jobs that write files (exports, compaction, the streaming export) need a
folder that every executor can reach.  The shared folder is the session's
checkpoint directory (``spark.checkpoint.dir``).  Only when none is configured
and Spark runs in local mode is a fresh local folder created and registered as
the checkpoint directory; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up locally if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stowage-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name``."""
    return f"{shared_dir(spark)}/stowage-runs/{name}-{uuid.uuid4().hex}"


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder made by ``run_dir`` in this run; any other path is
    refused."""
    runs = f"{shared_dir(spark)}/stowage-runs/"
    if not path.startswith(runs):
        raise ValueError(f"not a run folder of this session: {path}")
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def folder_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
