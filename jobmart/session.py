"""Spark session settings and the shared work folder for jobs that write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session clock (instants are UTC), adaptive
# execution (runtime broadcast decisions, partition coalescing and skew-join
# splitting) and dynamic partition overwrite so a rerun replaces only its days.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "jobmart", extra: dict | None = None) -> SparkSession:
    """A session with the defaults above (for local runs and tests)."""
    b = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for k, v in {**SESSION_DEFAULTS, **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the job defaults on an existing session (runtime-settable ones only)."""
    for k, v in SESSION_DEFAULTS.items():
        try:
            spark.conf.set(k, v)
        except Exception:
            pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none, a new folder in its warehouse is set as the
    checkpoint directory, so executors and later calls share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints-{uuid.uuid4().hex[:12]}"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def job_root(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a writing job, under the shared root.

    ``spark.jobmart.root`` overrides the base; each call gets its own subfolder,
    so runs never share or clear each other's files.
    """
    base = spark.conf.get("spark.jobmart.root", None) or f"{checkpoint_root(spark)}/jobmart"
    return f"{base.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
