"""Session settings and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Times are read and bucketed in UTC, the
# adaptive planner re-plans joins and shuffle widths from runtime sizes and
# splits skewed join partitions, and streaming state lives in RocksDB so that
# it may exceed executor memory, with changelog checkpoints so that each
# micro-batch uploads only its changes.
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_IN_MEMORY_STATE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    _STATE_PROVIDER: ROCKSDB_STATE,
    _CHANGELOG: "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "staylens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    ``shuffle_partitions`` should be sized so that one partition of the
    largest shuffle fits in an executor's memory; the adaptive planner then
    coalesces small partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or need a working folder write below it, never to a
    machine-local temporary folder.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        # All tasks run on this machine, so a folder of its own is shared by all.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="staylens-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path below the scratch root for one run."""
    return f"{scratch_root(spark)}/staylens/{label}-{uuid.uuid4().hex[:12]}"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session names a provider.

    Spark's default provider holds all state in executor memory, which a
    long-running join, window or dedupe outgrows. A checkpoint keeps the
    provider it started with, so this only affects new queries.
    """
    if spark.conf.get(_STATE_PROVIDER, _IN_MEMORY_STATE) == _IN_MEMORY_STATE:
        spark.conf.set(_STATE_PROVIDER, ROCKSDB_STATE)
        spark.conf.set(_CHANGELOG, "true")
