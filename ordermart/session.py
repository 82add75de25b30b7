"""Spark session settings that the jobs rely on.

The jobs never hard-code a cluster layout.  ``configure`` only fills in
settings that are still unset, so a cluster's own configuration always wins.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed around.  AQE re-plans joins at runtime
# (broadcast when a side turns out small, split skewed partitions such as the
# hot seller's lines) and coalesces small shuffle partitions.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "ordermart",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    ``master`` is only needed outside a cluster (``local[8]`` in tests).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in {**DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``DEFAULTS`` to an existing session where they are unset."""
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``; that setting is used as is.
    Only when it is unset (a local session, as in tests) a fresh folder is made.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    local = tempfile.mkdtemp(prefix="ordermart-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for a job's own outputs (lake datasets, tables, stream checkpoints).

    It lies under ``spark.ordermart.workDir`` when set, else in the folder that
    ``spark.checkpoint.dir`` names, so it is shared storage on a cluster and the
    same one in every session: tables and stream state outlive a run.
    """
    root = spark.conf.get("spark.ordermart.workDir", None)
    if not root:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        root = f"{configured.rstrip('/')}/ordermart" if configured else checkpoint_dir(spark)
    return f"{root.rstrip('/')}/{name}"
