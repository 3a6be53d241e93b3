"""Session settings the jobs rely on.

All event times are interpreted in UTC, adaptive query execution is on (runtime
coalescing of small shuffle partitions and splitting of skewed join partitions),
and jobs that cut lineage need a checkpoint folder shared by the whole cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes; a cluster's own values for anything else are kept.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "eventide",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the session names, setting it if needed.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``). It must be on storage every executor can reach, so
    that checkpointed data survives the loss of any executor. When the session
    names none, a folder under the session's warehouse directory (the
    cluster-wide location for managed tables) is used; never a machine-local
    temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_eventide_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, the default parallelism of the jobs."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs and stream checkpoints, under the shared checkpoint folder.

    Jobs that write (sinks, streaming queries) put their data and progress
    here when the caller gives no destination, so every executor can reach it.
    """
    import uuid

    root = require_checkpoint_dir(spark).rstrip("/")
    return f"{root}/eventide-runs/{name}-{uuid.uuid4().hex}"
