"""Session settings shared by every job, and the shared work folder.

All workloads are defined on UTC instants, so jobs pin the session time zone to UTC before they
format or bucket timestamps. Written tables, quarantines and streaming checkpoints live under the
folder the cluster names in ``spark.checkpoint.dir``; each run takes a fresh sub-folder so runs never
overwrite one another.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOT: dict[str, str] = {}


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (the time zone every table is defined in) and write Parquet
    timestamps as microsecond instants (the portable encoding, not the legacy INT96)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get("spark.sql.parquet.outputTimestampType", None) != "TIMESTAMP_MICROS":
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint dir). Only a
    local-mode session without one gets a private folder, the way a test would set it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write tables or run streams need a shared folder"
        )
    key = sc.applicationId
    if key not in _LOCAL_ROOT:
        _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="eventlens-")
        sc.setCheckpointDir(_LOCAL_ROOT[key])
    return sc.getCheckpointDir() or _LOCAL_ROOT[key]


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "eventlens", job, uuid.uuid4().hex)


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spilled to local disk, checkpointed incrementally)
    unless the session already names a state store. Takes effect for queries started afterwards."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_STATE_STORE)
