"""Batch jobs over the feed-lines landing table: parse, quarantine, file
validation, and CO2 scoring of feed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaisense.operators.models import scoreable
from quaisense.plans.models import linear_model
from quaisense.session import job_dir
from quaisense.sources import feed
from quaisense.sources.tables import feed_lines

# Lines of each file's first delivery with its header, fields split and unquoted.
_LINES_SQL = r"""
files AS (
  SELECT file_name, min(arrived_at) AS first_arrival, count(DISTINCT arrived_at) AS deliveries,
         arg_min(CASE WHEN line_no = 1 THEN raw_line END, (arrived_at, line_no)) AS header_raw,
         arg_min(line_no, (arrived_at, line_no)) AS first_no
  FROM feed_lines GROUP BY file_name
),
f AS (
  SELECT *, CASE WHEN first_no = 1 THEN header_raw END AS header FROM files
),
h AS (
  SELECT *, string_split(regexp_replace(header, '^\x{FEFF}', ''), ',') AS hf FROM f
),
a AS (
  SELECT *, coalesce(
      len(list_filter(hf, lambda x: x = 'Date')) = 1 AND len(list_filter(hf, lambda x: x = 'Horaire')) = 1
      AND len(list_filter(hf, lambda x: x = 'CO2 (ppm)')) = 1 AND len(list_filter(hf, lambda x: x = 'Particules fines (µg/m3)')) = 1
      AND len(list_filter(hf, lambda x: x = 'Bruit (dB)')) = 1 AND len(list_filter(hf, lambda x: x = 'Humidite (%)')) = 1
      AND len(list_filter(hf, lambda x: x = 'Station')) = 1 AND len(list_filter(hf, lambda x: x = 'Ligne de transport')) = 1
      AND len(list_filter(hf, lambda x: x = 'Meteo')) = 1 AND len(list_filter(hf, lambda x: x = 'Jour de la semaine')) = 1
      AND len(list_filter(hf, lambda x: x = 'Semaine')) = 1 AND len(list_filter(hf, lambda x: x = 'Affluence')) = 1,
      false) AS accepted
  FROM h
),
l AS (
  SELECT fl.file_name, fl.line_no, fl.raw_line, a.hf, a.accepted,
         list_transform(string_split(fl.raw_line, ','),
                        lambda x: CASE WHEN regexp_matches(x, '^".*"$') THEN x[2:-2] ELSE x END) AS fields,
         trim(fl.raw_line) = '' AS blank
  FROM feed_lines fl JOIN a ON fl.file_name = a.file_name AND fl.arrived_at = a.first_arrival
),
c AS (
  SELECT *, CASE
      WHEN blank THEN 'blank'
      WHEN NOT accepted THEN 'rejected_file'
      WHEN line_no = 1 THEN 'header'
      WHEN len(fields) <> len(hf) THEN 'malformed'
      ELSE 'loaded' END AS status
  FROM l
)"""


def _bound(name: str) -> str:
    return f"nullif(fields[list_position(hf, '{name}')], '')"


FEED_PARSE_SQL = f"""
WITH {_LINES_SQL}
SELECT file_name, line_no,
  TRY_CAST(TRY_STRPTIME({_bound('Date')}, '%Y-%m-%d') AS DATE) AS reading_date,
  {_bound('Horaire')} AS time_text,
  TRY_CAST({_bound('CO2 (ppm)')} AS DOUBLE) AS co2_ppm,
  TRY_CAST({_bound('Particules fines (µg/m3)')} AS DOUBLE) AS pm_ugm3,
  TRY_CAST({_bound('Bruit (dB)')} AS DOUBLE) AS noise_db,
  TRY_CAST({_bound('Humidite (%)')} AS DOUBLE) AS humidity_pct,
  {_bound('Station')} AS station,
  {_bound('Ligne de transport')} AS line,
  {_bound('Meteo')} AS weather,
  {_bound('Jour de la semaine')} AS weekday,
  TRY_CAST({_bound('Semaine')} AS INTEGER) AS iso_week,
  {_bound('Affluence')} AS crowding
FROM c WHERE status = 'loaded'
"""
FEED_QUARANTINE_SQL = f"""
WITH {_LINES_SQL}
SELECT file_name, line_no, status AS reason, raw_line FROM c WHERE status IN ('rejected_file', 'malformed')
"""
FEED_FILE_VALIDATION_SQL = f"""
WITH {_LINES_SQL}
SELECT a.file_name, a.first_arrival, a.deliveries, a.accepted,
       count(*) FILTER (WHERE c.status = 'loaded') AS loaded_lines,
       count(*) FILTER (WHERE c.status = 'malformed') AS malformed_lines,
       count(*) FILTER (WHERE c.status = 'blank' AND c.line_no > 1) AS blank_lines
FROM a LEFT JOIN c USING (file_name)
GROUP BY a.file_name, a.first_arrival, a.deliveries, a.accepted
"""

# Readings and alerts of every station and hour of measurement.
HOURLY_ALERTS_SQL = rf"""
WITH readings AS ({FEED_PARSE_SQL}),
timed AS (
  SELECT station, co2_ppm / 500 + pm_ugm3 / 80 + noise_db / 90 AS index_, reading_date,
    TRY_CAST(regexp_extract(time_text,
      '^(?:\d{{4}}-\d{{2}}-\d{{2}}[ T])?([01]?\d|2[0-3])(?::[0-5]?\d(?::[0-5]?\d(?:\.\d+)?)?)?$', 1) AS INTEGER) AS hour
  FROM readings
)
SELECT station, CAST(reading_date AS TIMESTAMP) + to_hours(hour) AS hour_start, count(*) AS readings,
  count(*) FILTER (WHERE index_ > 2.0 OR isnan(index_)) AS alerts
FROM timed WHERE reading_date IS NOT NULL AND hour IS NOT NULL
GROUP BY ALL
"""


def feed_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the feed files into typed readings.

    Writes ``readings`` and ``quarantine`` tables below ``out_dir`` (default:
    a fresh folder below the shared folder) and returns the readings table.
    """
    out = out_dir or job_dir(spark, "feed_parse")
    readings, bad, _ = feed.parse_feed_table(feed_lines(spark, data_dir))
    bad.write.parquet(f"{out}/quarantine")
    readings.write.parquet(f"{out}/readings")
    return spark.read.parquet(f"{out}/readings")


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that cannot be loaded, with the reason."""
    return feed.parse_feed_table(feed_lines(spark, data_dir))[1]


def feed_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validation record per feed file name."""
    return feed.parse_feed_table(feed_lines(spark, data_dir))[2]


def feed_co2_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score feed readings with the linear CO2 model fitted once on the landing readings.

    :func:`quaisense.streaming.feed_stream.start_co2_scores` does the same to files as they arrive.
    """
    linear = linear_model(spark, data_dir)
    readings = feed.parse_feed_table(feed_lines(spark, data_dir))[0]
    return linear.transform(scoreable(readings)).select("file_name", "line_no", "station", "co2_ppm", "prediction")
