"""Exposure jobs over the readings: statistics, rankings, profiles, anomalies.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  The SQL
constants state the same results in plain SQL over the landing tables
(``air_readings``, ``stations``); tests compare each job with its SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaisense.operators import episodes, exposure
from quaisense.plans.common import clean_readings, cleaned_columns
from quaisense.sources.tables import air_readings, stations

# Readings kept once per copy, without null in any column or NaN in any double.
CLEAN_READINGS_SQL = """
SELECT DISTINCT * FROM air_readings
WHERE reading_id IS NOT NULL AND reading_date IS NOT NULL AND time_text IS NOT NULL
  AND co2_ppm IS NOT NULL AND NOT isnan(co2_ppm) AND pm_ugm3 IS NOT NULL AND NOT isnan(pm_ugm3)
  AND noise_db IS NOT NULL AND NOT isnan(noise_db) AND humidity_pct IS NOT NULL AND NOT isnan(humidity_pct)
  AND station IS NOT NULL AND line IS NOT NULL AND weather IS NOT NULL AND weekday IS NOT NULL
  AND iso_week IS NOT NULL AND crowding IS NOT NULL AND ingested_at IS NOT NULL
"""

HOUR_SQL = (
    "TRY_CAST(regexp_extract(time_text, "
    r"'^(?:\d{4}-\d{2}-\d{2}[ T])?([01]?\d|2[0-3])(?::[0-5]?\d(?::[0-5]?\d(?:\.\d+)?)?)?$', 1) AS INTEGER)"
)
INDEX_SQL = "(co2_ppm / 500.0 + pm_ugm3 / 80.0 + noise_db / 90.0)"


def _with_clean(body: str) -> str:
    return f"WITH clean AS ({CLEAN_READINGS_SQL})\n{body}"


STATION_STATS_SQL = _with_clean(
    "SELECT station, avg(co2_ppm) AS co2_avg, max(co2_ppm) AS co2_max, min(co2_ppm) AS co2_min "
    "FROM clean GROUP BY station"
)
LINE_STATS_SQL = _with_clean(
    "SELECT line, avg(pm_ugm3) AS pm_avg, max(pm_ugm3) AS pm_max FROM clean GROUP BY line"
)
MOST_EXPOSED_STATIONS_SQL = _with_clean(
    "SELECT station, avg(co2_ppm::DECIMAL(38, 10)) AS co2_avg FROM clean GROUP BY station ORDER BY co2_avg DESC, station"
)
STATION_EXPOSURE_TREND_SQL = _with_clean(
    "SELECT station, count(*) AS days, CASE WHEN count(*) > 1 THEN regr_slope(co2, day) END AS co2_slope "
    "FROM (SELECT station, reading_date - DATE '2024-01-01' AS day, avg(co2_ppm) AS co2 FROM clean GROUP BY 1, 2) "
    "GROUP BY station"
)
HOURLY_PEAKS_SQL = _with_clean(
    f"SELECT {HOUR_SQL} AS hour, avg(co2_ppm::DECIMAL(38, 10)) AS co2_avg FROM clean GROUP BY 1 "
    "ORDER BY co2_avg DESC, hour ASC NULLS LAST"
)
TOP20_STATIONS_SQL = _with_clean(
    "SELECT CAST(row_number() OVER (ORDER BY co2_avg DESC, station) AS INTEGER) AS position, station, co2_avg "
    "FROM (SELECT station, avg(co2_ppm::DECIMAL(38, 10)) AS co2_avg FROM clean GROUP BY station) "
    "ORDER BY co2_avg DESC, station LIMIT 20"
)
STATION_HOUR_PROFILE_SQL = _with_clean(
    f"SELECT station, hour, count(*) AS readings, avg(co2_ppm) AS co2_avg, avg(pm_ugm3) AS pm_avg, "
    f"avg(noise_db) AS noise_avg FROM (SELECT *, {HOUR_SQL} AS hour FROM clean) WHERE hour IS NOT NULL "
    "GROUP BY station, hour"
)
LINE_PEAK_HOURS_SQL = _with_clean(
    f"SELECT line, arg_max(hour, (co2_avg, -hour)) AS peak_hour, max(co2_avg) AS co2_avg FROM ("
    f"SELECT line, hour, avg(co2_ppm::DECIMAL(38, 10)) AS co2_avg FROM (SELECT *, {HOUR_SQL} AS hour FROM clean) "
    "WHERE hour IS NOT NULL GROUP BY line, hour) GROUP BY line"
)
LINE_HOUR_ALERT_SHARE_SQL = _with_clean(
    f"SELECT line, hour, count(*) AS readings, count(*) FILTER (WHERE idx > 2.0 OR isnan(idx)) AS alerts, "
    f"count(*) FILTER (WHERE idx > 2.0 OR isnan(idx)) / count(*) AS alert_share "
    f"FROM (SELECT *, {HOUR_SQL} AS hour, {INDEX_SQL} AS idx FROM clean) WHERE hour IS NOT NULL GROUP BY line, hour"
)
DAILY_STATION_EXPOSURE_SQL = _with_clean(
    f"SELECT reading_date, station, count(*) AS readings, avg(co2_ppm) AS co2_avg, avg(idx) AS index_avg, "
    f"max(idx) AS index_max, count(*) FILTER (WHERE idx > 2.0 OR isnan(idx)) AS alerts "
    f"FROM (SELECT *, {INDEX_SQL} AS idx FROM clean) GROUP BY reading_date, station"
)
WEEKLY_LINE_EXPOSURE_SQL = _with_clean(
    "SELECT CAST(isoyear(reading_date) AS INTEGER) AS iso_year, CAST(weekofyear(reading_date) AS INTEGER) AS iso_week, "
    "line, count(*) AS readings, avg(co2_ppm) AS co2_avg, avg(pm_ugm3) AS pm_avg FROM clean GROUP BY 1, 2, 3"
)
WEATHER_EXPOSURE_SQL = _with_clean(
    "SELECT weather, count(*) AS readings, avg(co2_ppm) AS co2_avg, avg(pm_ugm3) AS pm_avg, "
    "avg(humidity_pct) AS humidity_avg FROM clean GROUP BY weather"
)
WEEKDAY_EXPOSURE_SQL = _with_clean(
    "SELECT weekday, count(*) AS readings, avg(co2_ppm) AS co2_avg, avg(noise_db) AS noise_avg FROM clean GROUP BY weekday"
)
CROWDING_EXPOSURE_SQL = _with_clean(
    f"SELECT crowding, count(*) AS readings, avg(co2_ppm) AS co2_avg, avg(pm_ugm3) AS pm_avg, "
    f"avg(noise_db) AS noise_avg, avg({INDEX_SQL}) AS index_avg FROM clean GROUP BY crowding"
)
ZONE_EXPOSURE_SQL = _with_clean(
    f"SELECT s.zone, s.underground, count(*) AS readings, avg(c.co2_ppm) AS co2_avg, "
    f"avg(c.co2_ppm / 500.0 + c.pm_ugm3 / 80.0 + c.noise_db / 90.0) AS index_avg "
    "FROM clean c JOIN stations s ON c.station = s.station_name GROUP BY s.zone, s.underground"
)
INDEX_MOMENTS_SQL = _with_clean(
    f"SELECT avg({INDEX_SQL}) AS index_mean, stddev_samp({INDEX_SQL}) AS index_stddev FROM clean"
)
INDEX_ANOMALIES_SQL = _with_clean(
    f"SELECT * FROM (SELECT *, {INDEX_SQL} AS pollution_index FROM clean) "
    f"WHERE pollution_index > (SELECT avg({INDEX_SQL}) + 2 * stddev_samp({INDEX_SQL}) FROM clean)"
)
STATION_ANOMALIES_SQL = f"""
WITH counted AS (
  SELECT reading_id, ingested_at, station, {INDEX_SQL} AS pollution_index FROM air_readings
  WHERE station IS NOT NULL AND {INDEX_SQL} IS NOT NULL AND NOT isnan({INDEX_SQL})
), m AS (
  SELECT station, avg(pollution_index) AS station_mean, stddev_samp(pollution_index) AS station_stddev
  FROM counted GROUP BY station
)
SELECT c.reading_id, c.ingested_at, c.station, c.pollution_index, m.station_mean, m.station_stddev
FROM counted c JOIN m USING (station)
WHERE m.station_stddev IS NOT NULL AND c.pollution_index > m.station_mean + 2 * m.station_stddev
"""
ROLLING_STATION_CO2_SQL = """
WITH counted AS (
  SELECT station, reading_date, co2_ppm FROM air_readings
  WHERE station IS NOT NULL AND reading_date IS NOT NULL AND co2_ppm IS NOT NULL AND NOT isnan(co2_ppm)
), days AS (
  SELECT station, reading_date, avg(co2_ppm) AS co2_day_avg FROM counted GROUP BY station, reading_date
)
SELECT d.station, d.reading_date, d.co2_day_avg, count(*) AS readings_7d, avg(c.co2_ppm) AS co2_7d_avg
FROM days d JOIN counted c
  ON c.station = d.station AND c.reading_date BETWEEN d.reading_date - INTERVAL 6 DAY AND d.reading_date
GROUP BY d.station, d.reading_date, d.co2_day_avg
"""
ALERT_EPISODES_SQL = f"""
WITH cur AS (
  SELECT * FROM air_readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) = 1
), r AS (
  SELECT station, reading_date, {HOUR_SQL} AS hour, reading_id, {INDEX_SQL} AS idx FROM cur
), c AS (
  SELECT *, (idx > 2.0 OR isnan(idx)) AS alert FROM r
  WHERE station IS NOT NULL AND reading_date IS NOT NULL AND hour IS NOT NULL AND idx IS NOT NULL
), g AS (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY reading_date, hour, reading_id)
          - row_number() OVER (PARTITION BY station, alert ORDER BY reading_date, hour, reading_id) AS grp
  FROM c
)
SELECT station,
       arg_min(reading_id, (reading_date, hour, reading_id)) AS first_reading_id,
       arg_max(reading_id, (reading_date, hour, reading_id)) AS last_reading_id,
       arg_min(reading_date, (reading_date, hour, reading_id)) AS start_date,
       arg_min(hour, (reading_date, hour, reading_id)) AS start_hour,
       count(*) AS readings,
       CASE WHEN bool_or(isnan(idx)) THEN 'NaN'::DOUBLE ELSE max(idx) END AS max_index
FROM g WHERE alert GROUP BY station, grp
"""


def station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """CO2 mean, maximum and minimum per station over the cleaned readings."""
    return exposure.station_stats(clean_readings(spark, data_dir))


def line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-particle mean and maximum per line over the cleaned readings."""
    return exposure.line_stats(cleaned_columns(spark, data_dir))


def station_exposure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stations by the slope of their daily mean CO2, fastest rise first."""
    return exposure.station_exposure_trend(clean_readings(spark, data_dir))


def most_exposed_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stations ranked by mean CO2, most exposed first."""
    return exposure.most_exposed_stations(clean_readings(spark, data_dir))


def hourly_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CO2 per hour of day, hours from most to least polluted."""
    return exposure.hourly_peaks(cleaned_columns(spark, data_dir))


def top20_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty stations with the highest mean CO2, with their position."""
    return exposure.top_stations(clean_readings(spark, data_dir), 20)


def station_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and CO2, particle and noise means per station and hour."""
    return exposure.station_hour_profile(clean_readings(spark, data_dir))


def line_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, the hour of day with the highest mean CO2."""
    return exposure.line_peak_hours(clean_readings(spark, data_dir))


def line_hour_alert_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of alert readings per line and hour of day."""
    return exposure.line_hour_alert_share(clean_readings(spark, data_dir))


def daily_station_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day: readings, mean CO2, mean and max index, alerts."""
    return exposure.daily_station_exposure(clean_readings(spark, data_dir))


def weekly_line_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """CO2 and particle means per line and ISO week of the reading date."""
    return exposure.weekly_line_exposure(clean_readings(spark, data_dir))


def weather_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and CO2, particle and humidity means per weather label."""
    return exposure.weather_exposure(clean_readings(spark, data_dir))


def weekday_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and CO2 and noise means per reported weekday."""
    return exposure.weekday_exposure(clean_readings(spark, data_dir))


def crowding_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and CO2, particle, noise and index means per crowding level."""
    return exposure.crowding_exposure(clean_readings(spark, data_dir))


def zone_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CO2 and index per fare zone and underground flag."""
    return exposure.zone_exposure(clean_readings(spark, data_dir), stations(spark, data_dir))


def index_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global mean and sample standard deviation of the pollution index."""
    return exposure.index_moments(cleaned_columns(spark, data_dir))


def index_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings more than two standard deviations above the mean index."""
    return exposure.index_anomalies(clean_readings(spark, data_dir))


def station_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than two standard deviations above their station's mean index."""
    return exposure.station_anomalies(air_readings(spark, data_dir))


def station_index_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the index per station."""
    return exposure.station_index_quantiles(air_readings(spark, data_dir))


def rolling_station_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean CO2 per station with a trailing seven-day mean."""
    return exposure.rolling_station_co2(air_readings(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive alerts per station over the current reading versions."""
    return episodes.alert_episodes(air_readings(spark, data_dir))
