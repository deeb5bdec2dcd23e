"""Shared inputs of the named jobs.

The cleaned readings feed most analyses.  Cleaning shuffles the landing
table once (deduplication), so the first job that needs it writes the
cleaned table as Parquet below the shared folder and later jobs of the same
session read that table back, pruned to the columns they use.  The written
table is keyed by a fingerprint of the source files (paths, sizes,
modification times), so a changed source is cleaned again.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession

from quaisense.operators.cleaning import clean
from quaisense.session import job_dir
from quaisense.sources.tables import air_readings, table_path

_lock = threading.Lock()
_written: dict[tuple[str, str], str] = {}


def source_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash of the file listing (path, size, modification time) below ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    entries = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()[:16]


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned readings, written once per session and source version.

    The write cuts the lineage: every following analysis starts from a
    Parquet scan of the cleaned table instead of repeating the shuffle.
    """
    src = table_path(data_dir, "air_readings")
    key = (spark.sparkContext.applicationId, src)
    fp = source_fingerprint(spark, src)
    with _lock:
        path = _written.get(key + (fp,))
        if path is None:
            path = job_dir(spark, "clean_readings")
            write_table(clean(air_readings(spark, data_dir)), path)
            _written[key + (fp,)] = path
    return spark.read.parquet(path)


def cleaned_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned readings for an analysis that reads them once and uses few columns.

    Reads the written table if there is one.  Otherwise the readings are cleaned on
    the way: only the columns in use are shuffled, and nothing is written.
    """
    src = table_path(data_dir, "air_readings")
    with _lock:
        path = _written.get((spark.sparkContext.applicationId, src, source_fingerprint(spark, src)))
    return spark.read.parquet(path) if path else clean(air_readings(spark, data_dir))
