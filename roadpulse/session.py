"""Session settings and the shared working folder.

Jobs that write intermediate tables, checkpoints or stream state put them
under the folder the cluster names in ``spark.checkpoint.dir``, which every
executor can reach.  Only a local session without that setting gets a fresh
folder of its own under the system temp directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package relies on: times are UTC, the adaptive
# planner coalesces small shuffles and splits skewed join partitions.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app: str = "roadpulse", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the job settings above; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(JOB_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime settings of ``JOB_CONF`` to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  A local session without it gets a new
    temp folder, registered as its checkpoint dir; a cluster session without
    it is an error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="roadpulse-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """Path of a new folder for one run of one job; Spark creates it on the first write."""
    return f"{checkpoint_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder, in whatever store it is.  Only for folders that the caller made in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
