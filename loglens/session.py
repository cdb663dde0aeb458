"""Session settings and the shared working folder.

Jobs that write intermediate files, databases, catalog tables or streaming
checkpoints put them under the folder the cluster names in
``spark.checkpoint.dir``; every run takes a fresh sub-folder so reruns never
collide.  Only a local session without that setting gets a temporary folder,
because a machine-local folder is invisible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs."""
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that every executor can reach")
        path = tempfile.mkdtemp(prefix="loglens-")
        spark.conf.set(CHECKPOINT_KEY, path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/loglens/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """File-system path of a ``file:`` URI, for clients that need plain paths."""
    return path[len("file:"):] if path.startswith("file:") else path


def build_session(master: str | None = None, app_name: str = "loglens", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution and skew handling switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
