"""Session settings and the shared locations jobs write to.

Trip timestamps are wall-clock values stored as UTC, so every job runs with a
UTC session time zone; calendar functions (``to_date``, ``date_trunc``,
``month``) then return the wall-clock answer on every executor.

Published tables and stream state live under the *workspace*: the setting
``spark.tripflow.workspace`` when given, else the session's warehouse folder.
Lineage is cut with ``DataFrame.checkpoint`` into ``spark.checkpoint.dir``;
when the cluster names no such folder, a folder under the workspace is used.
Both are shared storage on a cluster, never a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.tripflow.workspace"

# Stream state (dedup keys, window counts) lives in RocksDB, off the JVM heap.
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Session windows are merged before the shuffle: a key with many messages then
# sends one row per run and task instead of one per message.
MERGE_SESSIONS_CONF = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"

# Part of the names of stream state; raise it when a stream's logic changes, so
# that old state is not continued by new logic.
STREAM_LOGIC = 2

_SHIPPED: set[str] = set()


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the UTC session zone, make sure a checkpoint folder is set and
    ship this package to the session's Python workers."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set(STATE_STORE_CONF, STATE_STORE)
    spark.conf.set(MERGE_SESSIONS_CONF, "true")
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or f"{workspace(spark)}/_checkpoints")
    ship_library(spark)
    return spark


def ship_library(spark: SparkSession) -> None:
    """Make ``tripflow`` importable by the Python workers, as ``--py-files``
    would: the package is zipped once per application on the driver and
    added with ``addPyFile``. Jobs with pandas stages need it wherever the
    package is not installed on the executors."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tripflow-lib-"), "tripflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def workspace(spark: SparkSession) -> str:
    """Root folder for published tables, reports and stream checkpoints."""
    root = spark.conf.get(WORKSPACE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def table_location(spark: SparkSession, name: str) -> str:
    return f"{workspace(spark)}/tables/{name}"


def new_build(spark: SparkSession, name: str, version: str = "build") -> str:
    """A folder of its own for each build of a table, so that a rebuild never
    takes files from under a reader. Old builds stay until an operator clears
    them."""
    return f"{table_location(spark, name)}/{version}-{uuid.uuid4().hex[:12]}"


def report_location(spark: SparkSession, name: str) -> str:
    return f"{workspace(spark)}/reports/{name}"


def stream_location(spark: SparkSession, name: str, source: str) -> str:
    """State folder of one stream job over one source.

    The source path is part of the name, so the same job pointed at another
    topic starts fresh, while a rerun over the same topic resumes from its
    checkpoint instead of reprocessing.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{workspace(spark)}/streams/{name}-{STREAM_LOGIC}-{tag}"


def builder(app_name: str = "tripflow", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings these jobs are tuned for."""
    b = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(STATE_STORE_CONF, STATE_STORE)
        .config(MERGE_SESSIONS_CONF, "true")
    )
    if master:
        b = b.master(master)
    return b
