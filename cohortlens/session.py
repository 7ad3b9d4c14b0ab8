"""Session helpers: a tuned builder and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# partition coalescing, skew-join splitting and broadcast conversion based on
# measured sizes), Arrow for pandas steps, and RocksDB streaming state.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state in RocksDB: bounded executor memory however many
    # records the state holds.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "cohortlens", conf: dict | None = None):
    """Create or reuse a session with :data:`DEFAULT_CONF` applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


_LOCAL_SCRATCH: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, as the session names it in
    ``spark.checkpoint.dir``; ``DataFrame.checkpoint`` is pointed there too.

    When it is unset and Spark runs in local mode (one machine, so a local
    folder is visible to every task), a fresh scratch folder is used for
    this application; on a cluster an unset folder stays unset and jobs
    that need it fail with a clear message.
    """
    sc = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if value:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(value)
        return value
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        app = sc.applicationId
        if app not in _LOCAL_SCRATCH:
            _LOCAL_SCRATCH[app] = tempfile.mkdtemp(prefix="cohortlens-ckpt-")
            sc.setCheckpointDir(_LOCAL_SCRATCH[app])
        return _LOCAL_SCRATCH[app]
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder, or an error naming the setting to provide."""
    value = checkpoint_dir(spark)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder for this job"
        )
    return value


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder ``<checkpoint dir>/cohortlens/<name>-<id>`` for one run.

    Jobs that must write intermediate tables (stream sinks, model folders,
    staged loads) use the shared checkpoint folder so that every executor
    sees them; a machine-local temporary folder would not survive on a
    cluster.
    """
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, "cohortlens", f"{name}-{uuid.uuid4().hex[:12]}")


def stable_dir(spark: SparkSession, name: str) -> str:
    """A fixed folder ``<checkpoint dir>/cohortlens/<name>`` that later runs reuse
    (stored models, ingest ledgers)."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, "cohortlens", name)
