"""Session settings and the shared working folder.

The settings below are what the jobs are written for: adaptive execution
(runtime re-planning, partition coalescing and skew-join splitting), UTC as
the session time zone, and ANSI SQL so that bad casts are explicit
``try_cast`` calls rather than silent truncation.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tidewater",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory), and registered as the context's checkpoint directory if it
    is not yet.  When neither is set, a local session gets a fresh folder of
    its own; on a cluster, whose machines could not share it, that is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.getCheckpointDir():
        # the setting was given after the context started: make DataFrame.checkpoint use it too
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root of the versioned warehouse written by the jobs.

    ``spark.tidewater.warehouse`` names it explicitly; otherwise it is a
    ``tidewater-warehouse`` folder inside the shared checkpoint folder.
    """
    root = spark.conf.get("spark.tidewater.warehouse", None)
    if root:
        return root.rstrip("/")
    return shared_folder(spark) + "/tidewater-warehouse"
