"""Session helpers: a configured SparkSession and a shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # keeps streaming state off the JVM heap, so state can outgrow executor memory
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

_LOCAL_SCRATCH: dict[int, str] = {}


def build_session(master: str | None = None, app_name: str = "quarry", conf: dict | None = None) -> SparkSession:
    """Return a session with adaptive execution on and UTC timestamps.

    On a cluster ``master`` stays None so that spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is the cluster's ``spark.checkpoint.dir``, which every executor can
    reach. A local-mode session without the setting gets a private folder; a
    cluster session without it is an error, since a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(sc)
    if key not in _LOCAL_SCRATCH:
        import tempfile

        _LOCAL_SCRATCH[key] = tempfile.mkdtemp(prefix="quarry-")
        sc.setCheckpointDir(_LOCAL_SCRATCH[key])
    return _LOCAL_SCRATCH[key]


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique path under the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
