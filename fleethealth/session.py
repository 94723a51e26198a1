"""Spark session settings and the shared working folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: zoneless times compared in UTC, adaptive execution for
# runtime coalescing and skew splitting, and Arrow for the few Python stages.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "fleethealth", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_PRIVATE_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep their tables below it. Only when the session names no such
    folder (a laptop or a test) is a private one created and registered, once per
    application.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    app = spark.sparkContext.applicationId
    if app not in _PRIVATE_DIRS:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            _PRIVATE_DIRS[app] = current.rstrip("/")
        elif not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        else:
            local = tempfile.mkdtemp(prefix="fleethealth-")
            spark.sparkContext.setCheckpointDir(local)
            _PRIVATE_DIRS[app] = local
    return _PRIVATE_DIRS[app]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder; return it."""
    return shared_dir(spark)


def data_root(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder for the outputs of jobs run over the tables in ``data_dir``.

    Outputs of different input folders never mix: the folder name carries a digest of the
    input path.
    """
    tag = os.path.basename(os.path.normpath(data_dir)) or "data"
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    return "/".join([shared_dir(spark), "fleethealth", f"{tag}-{digest}", *parts])


def run_root(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Like :func:`data_root`, but private to this Spark application, so that tables a job
    keeps for reuse are never picked up by a later application."""
    return data_root(spark, data_dir, spark.sparkContext.applicationId, *parts)
