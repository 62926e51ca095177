"""Session settings and the shared folders jobs write to.

Jobs write their tables and checkpoints under one shared root: the folder
the cluster names in ``spark.checkpoint.dir``.  A deployment may point
``spark.lanstat.output.dir`` elsewhere.  When neither is set, a session on
one machine uses its warehouse folder; on a cluster that is an error.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from lanstat.operators.joins import BROADCAST_THRESHOLD

OUTPUT_DIR_CONF = "spark.lanstat.output.dir"


def build_session(app_name: str = "lanstat", master: str | None = None) -> SparkSession:
    """A session with the settings the reports are planned for.

    AQE re-plans joins and partition counts from runtime sizes, and the
    session time zone is pinned to UTC so landing timestamps and fetch
    dates do not depend on the host.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.autoBroadcastJoinThreshold", BROADCAST_THRESHOLD)
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", BROADCAST_THRESHOLD)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder jobs write under (see the module docstring)."""
    for key in (OUTPUT_DIR_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set spark.checkpoint.dir or {OUTPUT_DIR_CONF} to a folder that all machines share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/lanstat"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, keeping a folder the cluster already names."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = shared_root(spark) + "/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job: ``<root>/<job>/<UTC time>-<random>``.

    Each run writes to its own folder, so a re-run never touches the tables
    of an earlier one, and a stopped run leaves no half-written table in a
    folder that a later run reuses.
    """
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
