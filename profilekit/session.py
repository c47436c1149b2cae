"""Session helpers: a local session for scripts and tests, and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "profilekit") -> SparkSession:
    """A local session configured the way the jobs expect (UTC session zone, AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for staging, streaming state and job outputs.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (set on the session or on the
    SparkContext); it must be reachable from every executor. Only a local-mode session without one
    gets a fresh temporary folder, which is then registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="profilekit-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work folder for one run of one job."""
    return f"{work_dir(spark)}/{purpose}/run-{uuid.uuid4().hex}"


def source_folder(spark: SparkSession, purpose: str, source_dir: str) -> str:
    """The folder under the work folder where a job that resumes keeps its state for one source."""
    return f"{work_dir(spark)}/{purpose}/source-{hashlib.sha256(source_dir.rstrip('/').encode()).hexdigest()[:16]}"
