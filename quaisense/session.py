"""Session helpers: building a session for the command line and finding the
shared folder where jobs write intermediate tables.

Jobs never use a machine-local temporary folder.  Intermediate tables,
streaming checkpoints and sinks go below the folder the cluster names in
``spark.checkpoint.dir`` (the same shared folder RDD checkpoints use), or
below an explicit path the caller passes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "quaisense", master: str | None = None, **conf: str) -> SparkSession:
    """Session with adaptive execution on and the web UI off.

    Cluster settings (executors, memory, shuffle partitions, checkpoint dir)
    come from the deployment; only the given overrides are applied.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    base = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
    base.update(conf)
    for key, value in base.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: a job must not fall back to a folder
    that only one machine can see.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not path:
        path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder every executor can reach "
            "or pass an explicit output path"
        )
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of a job below the shared folder."""
    return f"{shared_dir(spark)}/quaisense/{job}/{run_id or uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> None:
    """Set the checkpoint folder to ``fallback`` only when the session has none
    (used by tests and local runs)."""
    sc = spark.sparkContext
    if not (sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None) and not sc.getConf().get(
        "spark.checkpoint.dir", None
    ):
        sc.setCheckpointDir(fallback)
