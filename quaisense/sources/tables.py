"""Readers of the landing tables kept as Parquet in a data folder.

A data folder holds one Parquet table per name (``air_readings``,
``feed_lines``, ``stations``, ``stop_links``).  Reads are lazy, so Catalyst
prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def air_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing table of readings, one row per received reading, copies included."""
    return read_table(spark, data_dir, "air_readings")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension table of the network's stations and the lines serving them."""
    return read_table(spark, data_dir, "stations")


def stop_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge list of the regional stop network."""
    return read_table(spark, data_dir, "stop_links")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines of the CSV files delivered to the feed folder."""
    return read_table(spark, data_dir, "feed_lines")
