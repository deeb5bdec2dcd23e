"""Cleaning jobs over the landing readings, and the upsert of current versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaisense.operators import cleaning
from quaisense.operators.upsert import upsert_latest
from quaisense.plans.common import clean_readings
from quaisense.plans.exposure import CLEAN_READINGS_SQL
from quaisense.session import job_dir
from quaisense.sources.tables import air_readings

READINGS_CLEAN_SQL = CLEAN_READINGS_SQL
READINGS_DISTINCT_SQL = "SELECT DISTINCT * FROM air_readings"
READINGS_COMPLETE_SQL = """
SELECT * FROM air_readings
WHERE reading_id IS NOT NULL AND reading_date IS NOT NULL AND time_text IS NOT NULL
  AND co2_ppm IS NOT NULL AND NOT isnan(co2_ppm) AND pm_ugm3 IS NOT NULL AND NOT isnan(pm_ugm3)
  AND noise_db IS NOT NULL AND NOT isnan(noise_db) AND humidity_pct IS NOT NULL AND NOT isnan(humidity_pct)
  AND station IS NOT NULL AND line IS NOT NULL AND weather IS NOT NULL AND weekday IS NOT NULL
  AND iso_week IS NOT NULL AND crowding IS NOT NULL AND ingested_at IS NOT NULL
"""
LATEST_READINGS_SQL = """
SELECT * FROM air_readings
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) = 1
"""


def readings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings: one copy of each row, no null, no NaN.

    The cleaned table is written once below the shared folder; the returned
    DataFrame scans that table, as do the analyses that follow.
    """
    return clean_readings(spark, data_dir)


def readings_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with exact repeated rows kept once."""
    return cleaning.drop_duplicates(air_readings(spark, data_dir))


def readings_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings without null or NaN in any column (copies stay)."""
    return cleaning.drop_incomplete(air_readings(spark, data_dir))


def latest_readings(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Upsert the landing readings into a table of current versions and read it back.

    ``table_root`` defaults to a fresh folder below the shared folder.
    """
    root = table_root or job_dir(spark, "latest_readings")
    path = upsert_latest(spark, air_readings(spark, data_dir), root)
    return spark.read.parquet(path)
