"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for dates and load stamps, adaptive query
# execution for runtime re-planning (partition coalescing, skew-join splits,
# broadcast conversion by measured size).
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the warehouse's session settings to an existing session."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("salesstrata")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that holds checkpoints and job-owned tables.

    Taken from ``spark.checkpoint.dir`` as the cluster names it.  Only a
    local-mode session without that setting gets a fresh folder of its own,
    so a cluster never writes to a machine-local path.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
        if path and "/" in path.rstrip("/"):
            # SparkContext appends a random child folder; its parent is the setting.
            path = path.rstrip("/").rsplit("/", 1)[0]
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for this cluster"
            )
        path = tempfile.mkdtemp(prefix="salesstrata-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{os.getpid()}-{next(_run_counter)}-{_run_token()}"


def _run_token() -> str:
    return os.urandom(4).hex()


def _counter():
    n = 0
    while True:
        n += 1
        yield n


_run_counter = _counter()
