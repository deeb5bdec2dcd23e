"""Data-quality jobs: per-row scores and checks, and checks against the network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaisense.operators import quality
from quaisense.plans.exposure import HOUR_SQL, INDEX_SQL
from quaisense.plans.common import write_table
from quaisense.session import job_dir
from quaisense.sources.tables import air_readings, stations

_VALID_TIME_SQL = (
    r"regexp_matches(time_text, '^(?:\d{4}-\d{2}-\d{2}[ T])?([01]?\d|2[0-3])(?::[0-5]?\d(?::[0-5]?\d(?:\.\d+)?)?)?$')"
)

READING_HOURS_SQL = f"SELECT reading_id, ingested_at, time_text, {HOUR_SQL} AS hour FROM air_readings"
POLLUTION_INDEX_ROWS_SQL = (
    f"SELECT reading_id, ingested_at, station, co2_ppm, pm_ugm3, noise_db, {INDEX_SQL} AS pollution_index "
    "FROM air_readings"
)
ALERT_LABELS_SQL = (
    f"SELECT reading_id, ingested_at, station, {INDEX_SQL} AS pollution_index, "
    f"CASE WHEN {INDEX_SQL} > 2.0 OR isnan({INDEX_SQL}) THEN 'ALERTE POLLUTION' ELSE 'OK' END AS alert "
    "FROM air_readings"
)
READINGS_QUALITY_REPORT_SQL = """
SELECT column_name, (SELECT count(*) FROM air_readings) AS rows, nulls, nans FROM (
  SELECT 'reading_id' AS column_name, count(*) FILTER (WHERE reading_id IS NULL) AS nulls, 0::BIGINT AS nans FROM air_readings
  UNION ALL SELECT 'reading_date', count(*) FILTER (WHERE reading_date IS NULL), 0 FROM air_readings
  UNION ALL SELECT 'time_text', count(*) FILTER (WHERE time_text IS NULL), 0 FROM air_readings
  UNION ALL SELECT 'co2_ppm', count(*) FILTER (WHERE co2_ppm IS NULL), count(*) FILTER (WHERE isnan(co2_ppm)) FROM air_readings
  UNION ALL SELECT 'pm_ugm3', count(*) FILTER (WHERE pm_ugm3 IS NULL), count(*) FILTER (WHERE isnan(pm_ugm3)) FROM air_readings
  UNION ALL SELECT 'noise_db', count(*) FILTER (WHERE noise_db IS NULL), count(*) FILTER (WHERE isnan(noise_db)) FROM air_readings
  UNION ALL SELECT 'humidity_pct', count(*) FILTER (WHERE humidity_pct IS NULL), count(*) FILTER (WHERE isnan(humidity_pct)) FROM air_readings
  UNION ALL SELECT 'station', count(*) FILTER (WHERE station IS NULL), 0 FROM air_readings
  UNION ALL SELECT 'line', count(*) FILTER (WHERE line IS NULL), 0 FROM air_readings
  UNION ALL SELECT 'weather', count(*) FILTER (WHERE weather IS NULL), 0 FROM air_readings
  UNION ALL SELECT 'weekday', count(*) FILTER (WHERE weekday IS NULL), 0 FROM air_readings
  UNION ALL SELECT 'iso_week', count(*) FILTER (WHERE iso_week IS NULL), 0 FROM air_readings
  UNION ALL SELECT 'crowding', count(*) FILTER (WHERE crowding IS NULL), 0 FROM air_readings
  UNION ALL SELECT 'ingested_at', count(*) FILTER (WHERE ingested_at IS NULL), 0 FROM air_readings
)
"""
TIME_TEXT_QUARANTINE_SQL = (
    "SELECT reading_id, ingested_at, time_text, CASE WHEN time_text IS NULL THEN 'missing' ELSE 'invalid' END AS reason "
    f"FROM air_readings WHERE time_text IS NULL OR NOT {_VALID_TIME_SQL}"
)
LATE_ARRIVALS_SQL = f"""
SELECT reading_id, ingested_at, station, measured_hour,
       epoch_us(ingested_at) / 3600000000.0 - epoch_us(measured_hour) / 3600000000.0 AS delay_hours
FROM (SELECT *, CAST(reading_date AS TIMESTAMP) + to_hours({HOUR_SQL}) AS measured_hour FROM air_readings
      WHERE reading_date IS NOT NULL AND {HOUR_SQL} IS NOT NULL)
WHERE (epoch_us(ingested_at) - epoch_us(measured_hour)) / 3600000000.0 > 25
"""
CROWDING_CHECK_SQL = f"""
SELECT reading_id, ingested_at, hour, crowding, band, crowding = band AS agrees FROM (
  SELECT reading_id, ingested_at, crowding, {HOUR_SQL} AS hour,
         CASE WHEN {HOUR_SQL} IN (7, 8, 17, 18) THEN 'Elevee' WHEN {HOUR_SQL} BETWEEN 9 AND 16 THEN 'Moyenne'
              ELSE 'Faible' END AS band
  FROM air_readings) WHERE hour IS NOT NULL
"""
ISO_WEEK_CHECK_SQL = """
SELECT reading_id, ingested_at, reading_date, iso_week, CAST(weekofyear(reading_date) AS INTEGER) AS expected_week
FROM air_readings
WHERE reading_date IS NOT NULL AND iso_week IS NOT NULL AND iso_week <> weekofyear(reading_date)
"""
UNKNOWN_STATIONS_SQL = """
SELECT station, count(*) AS readings, min(ingested_at) AS first_ingested FROM air_readings
WHERE station IS NOT NULL AND station NOT IN (SELECT station_name FROM stations)
GROUP BY station
"""
LINE_MISMATCH_SQL = """
SELECT r.reading_id, r.ingested_at, r.station, r.line, s.lines AS serving_lines
FROM air_readings r JOIN stations s ON r.station = s.station_name
WHERE r.line IS NOT NULL AND NOT list_contains(s.lines, r.line)
"""
STATIONS_WITHOUT_READINGS_SQL = """
SELECT station_id, station_name FROM stations
WHERE station_name NOT IN (SELECT station FROM air_readings WHERE station IS NOT NULL)
"""
LINE_ASSIGNMENT_SQL = """
SELECT r.reading_id, r.ingested_at, r.station, s.lines[1 + (r.reading_id % len(s.lines))] AS assigned_line
FROM air_readings r JOIN stations s ON r.station = s.station_name
WHERE r.line IS NULL
"""
READINGS_LINE_FILLED_SQL = """
SELECT r.reading_id, r.reading_date, r.time_text, r.co2_ppm, r.pm_ugm3, r.noise_db, r.humidity_pct, r.station,
       coalesce(r.line, s.lines[1 + (r.reading_id % len(s.lines))]) AS line,
       r.weather, r.weekday, r.iso_week, r.crowding, r.ingested_at
FROM air_readings r LEFT JOIN stations s ON r.station = s.station_name
"""
READINGS_CONFORMED_SQL = f"""
WITH newest AS (SELECT DISTINCT ON (reading_id) * FROM air_readings ORDER BY reading_id, ingested_at DESC),
network AS (
  SELECT trim(lower(nfc_normalize(station_name))) AS key, min(station_id) AS station_id,
         arg_min(station_name, station_id) AS station_name
  FROM stations GROUP BY 1)
SELECT reading_id, station_id, station_name, CAST(reading_date AS TIMESTAMP) + to_hours({HOUR_SQL}) AS measured_hour,
       line, co2_ppm, pm_ugm3, noise_db, humidity_pct, weather, crowding, ingested_at
FROM newest LEFT JOIN network ON key = trim(lower(nfc_normalize(station)))
"""


def reading_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day of every reading, null for junk time text."""
    return quality.reading_hours(air_readings(spark, data_dir))


def pollution_index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading scored with the pollution index."""
    return quality.pollution_index_rows(air_readings(spark, data_dir))


def alert_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading labelled with its pollution alert."""
    return quality.alert_labels(air_readings(spark, data_dir))


def readings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the landing table: rows, nulls and NaN values."""
    return quality.readings_quality_report(air_readings(spark, data_dir))


def time_text_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose time text gives no valid hour, with the reason."""
    return quality.time_text_quarantine(air_readings(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that arrived more than a day after their measured hour."""
    return quality.late_arrivals(air_readings(spark, data_dir))


def crowding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported crowding against the band implied by the hour."""
    return quality.crowding_check(air_readings(spark, data_dir))


def iso_week_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose reported week differs from the ISO week of the date."""
    return quality.iso_week_check(air_readings(spark, data_dir))


def unknown_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station spellings in the readings that match no network station."""
    return quality.unknown_stations(air_readings(spark, data_dir), stations(spark, data_dir))


def line_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings naming a line that does not serve their station."""
    return quality.line_mismatch(air_readings(spark, data_dir), stations(spark, data_dir))


def stations_without_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network stations with no reading under their exact name."""
    return quality.stations_without_readings(air_readings(spark, data_dir), stations(spark, data_dir))


def line_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """A serving line chosen by reading id for readings without a line."""
    return quality.line_assignment(air_readings(spark, data_dir), stations(spark, data_dir))


def readings_line_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing reading, with a missing line filled from the topology
    (the station's line at position ``reading_id mod k``); rows at unknown
    stations keep their null line."""
    return quality.assign_missing_lines(air_readings(spark, data_dir), stations(spark, data_dir))


def readings_conformed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current readings with network station and measured hour, written to
    ``out_dir`` (default: a fresh folder below the shared folder) for later
    analyses and read back."""
    out = out_dir or job_dir(spark, "readings_conformed")
    write_table(quality.conformed(air_readings(spark, data_dir), stations(spark, data_dir)), out)
    return spark.read.parquet(out)
