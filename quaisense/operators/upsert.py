"""Upsert of landing readings into a table of current versions.

The stored table keeps one row per ``reading_id``: the version with the
greatest ``ingested_at``.  It is stored as numbered snapshot folders
(``v000001``, ``v000002``, ...) below a table root; a snapshot is complete
once Spark has written its ``_SUCCESS`` marker, and readers take the newest
complete one.  A merge that changes nothing writes no snapshot, so rerunning
with the same input leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaisense.operators.cleaning import latest_versions
from quaisense.session import job_dir
from quaisense.sources.fs import exists, list_dirs


def current_snapshot(spark: SparkSession, table_root: str) -> str | None:
    """Path of the newest complete snapshot, or None for an empty table."""
    for name in reversed(list_dirs(spark, table_root)):
        if name.startswith("v") and exists(spark, f"{table_root}/{name}/_SUCCESS"):
            return f"{table_root}/{name}"
    return None


def read_current(spark: SparkSession, table_root: str) -> DataFrame | None:
    path = current_snapshot(spark, table_root)
    return spark.read.parquet(path) if path else None


def upsert_latest(
    spark: SparkSession,
    updates: DataFrame,
    table_root: str,
    key: str = "reading_id",
    version: str = "ingested_at",
) -> str:
    """Merge ``updates`` into the table at ``table_root``; return the current snapshot path.

    Only readings whose incoming version is newer than the stored one (or
    new ids) change; unchanged rows are carried over by an anti-join.
    """
    incoming = latest_versions(updates, key, version)
    current_path = current_snapshot(spark, table_root)
    if current_path is None:
        changed = incoming
        merged = incoming
    else:
        current = spark.read.parquet(current_path)
        stored = current.select(F.col(key), F.col(version).alias("_stored_version"))
        changed = incoming.join(stored, key, "left").where(
            F.col("_stored_version").isNull() | (F.col(version) > F.col("_stored_version"))
        ).drop("_stored_version")
        # Written once, then tested, joined and merged from the files.
        changes_path = job_dir(spark, "reading_changes")
        changed.write.mode("errorifexists").parquet(changes_path)
        changed = spark.read.schema(changed.schema).parquet(changes_path)
        if changed.isEmpty():
            return current_path
        kept = current.join(changed.select(key), key, "left_anti")
        merged = kept.unionByName(changed)
    names = [n for n in list_dirs(spark, table_root) if n.startswith("v") and n[1:].isdigit()]
    next_no = max((int(n[1:]) for n in names), default=0) + 1
    target = f"{table_root}/v{next_no:06d}"
    merged.write.mode("errorifexists").parquet(target)
    return target
