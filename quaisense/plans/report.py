"""The batch report and the synthetic-readings job.

The report cleans the readings once (written below the shared folder), then
computes station statistics, the station and hour rankings, the index
anomalies and the CO2 predictions of the three models from that table, and
stacks the first rows of each section into one long table that
:func:`print_report` shows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaisense import schema as S
from quaisense.operators import exposure
from quaisense.operators.generate import synthetic_readings as generate
from quaisense.operators.graph import dense_ids
from quaisense.plans.common import clean_readings
from quaisense.plans.models import co2_models
from quaisense.session import job_dir
from quaisense.sources.csv_io import write_readings
from quaisense.sources.tables import air_readings, stations

REPORT_ROWS = 20


def batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(section, position, label, value, detail)``: every row of each
    analysis of the batch report, numbered in the section's order."""
    clean = clean_readings(spark, data_dir)
    parts = []

    def add(name: str, df: DataFrame, label, value, detail, order):
        rows = df.select(
            F.struct(*order).alias("_order"),
            label.cast("string").alias("label"),
            value.cast("double").alias("value"),
            detail.cast("string").alias("detail"),
        )
        numbered = dense_ids(rows, "_order", "_before")
        position = (F.col("_before") + 1).cast("int").alias("position")
        parts.append(numbered.select(F.lit(name).alias("section"), position, "label", "value", "detail"))

    stats = exposure.station_stats(clean)
    add("station_stats", stats, F.col("station"), F.col("co2_avg"),
        F.format_string("max %.1f min %.1f", "co2_max", "co2_min"), [F.col("station")])
    ranked = exposure.most_exposed_stations(clean)
    add("most_exposed_stations", ranked, F.col("station"), F.col("co2_avg"), F.lit(None),
        [-F.col("co2_avg"), F.col("station")])
    hours = exposure.hourly_peaks(clean)
    add("hourly_peaks", hours, F.col("hour"), F.col("co2_avg"), F.lit(None),
        [-F.col("co2_avg"), F.col("hour").isNull().alias("none"), F.col("hour")])
    anomalies = exposure.index_anomalies(clean)
    add("index_anomalies", anomalies, F.col("station"), F.col("pollution_index"),
        F.concat_ws(" ", F.col("reading_date").cast("string"), F.col("time_text")),
        [-F.col("pollution_index"), F.col("reading_id"), F.col("ingested_at")])
    report = co2_models(spark, data_dir)
    for name in S.MODEL_NAMES:
        add(f"prediction:{name}", report.where(F.col("model") == name), F.col("station"), F.col("prediction"),
            F.format_string("%s actual %.1f", F.col("time_text"), F.col("co2_ppm")),
            [F.col("reading_id"), F.col("ingested_at")])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def print_report(report: DataFrame, rows: int = REPORT_ROWS) -> None:
    """Show the first ``rows`` rows of every section."""
    shown = report.where(F.col("position") <= rows).orderBy("section", "position")
    shown.show(shown.count(), truncate=False)


def synthetic_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int | None = None, seed: int = 42,
    start_date: dt.date = dt.date(2024, 1, 1),
) -> DataFrame:
    """Synthetic readings over the network's stations, written as CSV with
    the French headers below ``out_dir`` (default: a fresh shared folder).

    ``n`` defaults to the landing table's row count, so a load test sees a
    table as large as the real one.
    """
    count = n if n is not None else air_readings(spark, data_dir).count()
    rows = generate(spark, stations(spark, data_dir), count, seed, start_date)
    out = out_dir or job_dir(spark, "synthetic_readings")
    write_readings(rows, out)
    return rows
