"""Spark session settings and the shared work folder.

Jobs that keep state between runs (streaming checkpoints, result tables,
intermediate files) put it under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. A new subfolder is
taken for each run, so runs never clear each other's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for the profiling jobs: adaptive execution re-plans joins and
# shuffle sizes at run time, and splits skewed partitions of a join.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tableprofile",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`DEFAULT_CONF` plus ``conf``; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Only a local session without either gets a fresh temporary folder, which
    is then registered as its checkpoint folder; on a cluster the setting is
    required, because a machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tableprofile-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder; Spark's writers create it."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/tableprofile/{purpose}-{uuid.uuid4().hex}"
