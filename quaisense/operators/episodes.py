"""Runs of consecutive pollution alerts per station (gaps and islands).

A naive version orders every reading of a station in one window, which puts
the whole main interchange into a single task.  Here the ordering work is
split into chunks of one station, day and hour:

1. Inside each chunk, a running maximum finds, for every row, the last
   non-alert row before it (the "break" that opened its run).
2. Each chunk is summarised by its last non-alert row; a window over these
   summaries (one row per station-hour, not per reading) carries the last
   break of earlier chunks forward.
3. Every alert row's run is identified by its break (in its chunk, else the
   carried one, else none: the station's first run).  A grouped aggregate
   then gives each run's first and last reading, start, length and peak.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaisense.functions.columns import hour_of_day, is_alert, pollution_index
from quaisense.operators.cleaning import latest_versions


def alert_episodes(readings: DataFrame, current_only: bool = True) -> DataFrame:
    """One row per maximal run of consecutive alerts at a station.

    Rows are the current version of each reading (unless ``current_only`` is
    false) with a station, a date, a valid hour and a non-null index, ordered
    per station by ``(reading_date, hour, reading_id)``.  An alert is an
    index above 2.0 or NaN.
    """
    # Versions are packed into one value each, so leave out what is not needed first.
    used = ["reading_id", "ingested_at", "station", "reading_date", "time_text", "co2_ppm", "pm_ugm3", "noise_db"]
    base = latest_versions(readings.select(used)) if current_only else readings
    rows = (
        base.select(
            "station",
            "reading_date",
            "reading_id",
            hour_of_day("time_text").alias("hour"),
            pollution_index().alias("pollution_index"),
        )
        .where(
            F.col("station").isNotNull()
            & F.col("reading_date").isNotNull()
            & F.col("hour").isNotNull()
            & F.col("pollution_index").isNotNull()
        )
        .withColumn("alert", is_alert("pollution_index"))
    )
    chunk = ["station", "reading_date", "hour"]
    key = F.struct("reading_date", "hour", "reading_id")
    in_chunk = Window.partitionBy(*chunk).orderBy("reading_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_break", F.max(F.when(~F.col("alert"), key)).over(in_chunk))

    summaries = rows.groupBy(*chunk).agg(F.max(F.when(~F.col("alert"), key)).alias("_last_break"))
    earlier = Window.partitionBy("station").orderBy("reading_date", "hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = summaries.select(*chunk, F.max("_last_break").over(earlier).alias("_carried"))

    alerts = rows.where("alert").join(carried, chunk, "left")
    episode = F.coalesce(F.col("_break"), F.col("_carried"))
    return (
        alerts.withColumn("_episode", episode)
        .groupBy("station", "_episode")
        .agg(
            F.min(key).alias("_first"),
            F.max(key).alias("_last"),
            F.count(F.lit(1)).alias("readings"),
            F.max("pollution_index").alias("max_index"),
        )
        .select(
            "station",
            F.col("_first.reading_id").alias("first_reading_id"),
            F.col("_last.reading_id").alias("last_reading_id"),
            F.col("_first.reading_date").alias("start_date"),
            F.col("_first.hour").alias("start_hour"),
            "readings",
            "max_index",
        )
    )
