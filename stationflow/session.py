"""Session settings the jobs rely on, and where they keep their tables.

Every job reads and writes times in UTC, so the session time zone is pinned.
Tables a job writes (reading store, archive, registry additions, quarantine,
event log) live under a *store root*. On a cluster that is the shared folder
named by ``spark.checkpoint.dir``; it is read from the session and never
replaced. Only when it is unset and Spark runs in local mode (tests, a laptop)
do we create a fresh folder of our own and name it as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A message repeating a key keeps its last value, as JSON readers commonly do.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin UTC and adaptive execution on an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach"
        )
    own = tempfile.mkdtemp(prefix="stationflow-")
    sc.setCheckpointDir(own)
    spark.conf.set("spark.checkpoint.dir", own)
    return sc.getCheckpointDir() or own


def store_root(spark: SparkSession) -> str:
    """Folder under the checkpoint root that holds the library's tables."""
    return _join(checkpoint_root(spark), "stationflow-store")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, empty folder for one run of a job under the store root."""
    return _join(store_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def lasting_folder(spark: SparkSession, name: str, source: str) -> str:
    """The folder that every run of a job over the same source folder shares."""
    return _join(store_root(spark), f"{name}-{hashlib.sha256(source.encode()).hexdigest()[:32]}")


def _join(base: str, leaf: str) -> str:
    if "://" in base:
        return base.rstrip("/") + "/" + leaf
    return os.path.join(base, leaf)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder.

    Used where a plan would otherwise read and write the same table, or where
    recomputation after an executor loss would be expensive.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
