"""Data-quality checks of the landing readings against themselves and the
network topology.

Checks against the station table join it as a broadcast dimension (checked
size); checks that only need per-value summaries aggregate first and join
the small result.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaisense.functions.columns import (
    alert_label,
    crowding_band,
    hour_of_day,
    iso_week,
    pollution_index,
    time_text_valid,
)
from quaisense.operators.cleaning import latest_versions
from quaisense.operators.joins import broadcast_if_small


def reading_hours(readings: DataFrame) -> DataFrame:
    """Hour of day of every reading from its time text, null when invalid."""
    return readings.select("reading_id", "ingested_at", "time_text", hour_of_day("time_text").alias("hour"))


def pollution_index_rows(readings: DataFrame) -> DataFrame:
    """Every reading with its pollution index."""
    return readings.select(
        "reading_id", "ingested_at", "station", "co2_ppm", "pm_ugm3", "noise_db",
        pollution_index().alias("pollution_index"),
    )


def alert_labels(readings: DataFrame) -> DataFrame:
    """Every reading labelled ``ALERTE POLLUTION`` or ``OK``."""
    idx = pollution_index()
    return readings.select(
        "reading_id", "ingested_at", "station", idx.alias("pollution_index"), alert_label(idx).alias("alert")
    )


def readings_quality_report(readings: DataFrame) -> DataFrame:
    """Per column: table row count, nulls, and NaN values (doubles only).

    One scan and one global aggregate; the wide result is unpivoted to one
    row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    entries = []
    for i, field in enumerate(readings.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"_n{i}"))
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count(F.when(F.isnan(c), 1)).alias(f"_x{i}"))
            nan_col = F.col(f"_x{i}")
        else:
            nan_col = F.lit(0).cast("bigint")
        entries.append(F.struct(F.lit(field.name).alias("column_name"), F.col(f"_n{i}").alias("nulls"), nan_col.alias("nans")))
    wide = readings.agg(*aggs)
    return wide.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("e")).select(
        F.col("e.column_name").alias("column_name"), "rows", F.col("e.nulls").alias("nulls"), F.col("e.nans").alias("nans")
    )


def time_text_quarantine(readings: DataFrame) -> DataFrame:
    """Readings whose time text gives no valid hour: ``missing`` or ``invalid``."""
    t = F.col("time_text")
    return readings.where(t.isNull() | ~time_text_valid(t)).select(
        "reading_id",
        "ingested_at",
        "time_text",
        F.when(t.isNull(), F.lit("missing")).otherwise(F.lit("invalid")).alias("reason"),
    )


def late_arrivals(readings: DataFrame, min_delay_hours: float = 25.0) -> DataFrame:
    """Readings that reached the landing table more than a day after the end
    of their measured hour (delay strictly above ``min_delay_hours``)."""
    hour = hour_of_day("time_text")
    measured = F.col("reading_date").cast("timestamp_ntz") + F.make_dt_interval(hours=hour)
    delay = F.timestamp_diff("MICROSECOND", F.col("measured_hour"), F.col("ingested_at")) / F.lit(3_600_000_000.0)
    return (
        readings.where(F.col("reading_date").isNotNull() & hour.isNotNull())
        .select("reading_id", "ingested_at", "station", measured.alias("measured_hour"))
        .withColumn("delay_hours", delay)
        .where(F.col("delay_hours") > F.lit(min_delay_hours))
    )


@F.pandas_udf(T.StringType())
def _spelling_key(names: pd.Series) -> pd.Series:
    return names.map(lambda n: unicodedata.normalize("NFC", n).lower().strip(), na_action="ignore")


def resolve_stations(names: DataFrame, stations: DataFrame) -> DataFrame:
    """``station`` (as written), ``station_id`` and ``station_name`` for all
    spellings in ``names`` that mean a network station.

    Case, outer spaces and the Unicode form do not matter.  Spark has no
    function for Unicode forms, so each distinct spelling, not each reading,
    goes through Python once.  Of several matches the smallest id wins.
    """
    spellings = names.where(F.col("station").isNotNull()).select("station").distinct()
    network = stations.groupBy(_spelling_key("station_name").alias("key")).agg(
        F.min(F.struct("station_id", "station_name")).alias("match")
    )
    return spellings.withColumn("key", _spelling_key("station")).join(network, "key").select("station", "match.*")


def conformed(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """The newest version of each reading with its network station and the
    hour it was measured; both are null where the text does not tell."""
    columns = ["line", "co2_ppm", "pm_ugm3", "noise_db", "humidity_pct", "weather", "crowding", "ingested_at"]
    newest = latest_versions(readings.select("reading_id", "station", "reading_date", "time_text", *columns))
    known = broadcast_if_small(resolve_stations(readings, stations).checkpoint())
    measured = F.col("reading_date").cast("timestamp_ntz") + F.make_dt_interval(hours=hour_of_day("time_text"))
    return newest.join(known, "station", "left").select(
        "reading_id", "station_id", "station_name", measured.alias("measured_hour"), *columns
    )


def crowding_check(readings: DataFrame) -> DataFrame:
    """Reported crowding against the band the hour implies."""
    return (
        readings.select("reading_id", "ingested_at", hour_of_day("time_text").alias("hour"), "crowding")
        .where(F.col("hour").isNotNull())
        .withColumn("band", crowding_band("hour"))
        .withColumn("agrees", F.col("crowding") == F.col("band"))
    )


def iso_week_check(readings: DataFrame) -> DataFrame:
    """Readings whose reported week differs from the ISO week of their date."""
    return (
        readings.where(F.col("reading_date").isNotNull() & F.col("iso_week").isNotNull())
        .select("reading_id", "ingested_at", "reading_date", "iso_week", iso_week("reading_date").alias("expected_week"))
        .where(F.col("iso_week") != F.col("expected_week"))
    )


def _station_lines(stations: DataFrame) -> DataFrame:
    return broadcast_if_small(stations.select(F.col("station_name").alias("station"), F.col("lines")))


def unknown_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Station values matching no station name exactly, with count and first arrival.

    Readings are aggregated per station value first, so the anti-join sees
    one row per spelling.
    """
    per_value = (
        readings.where(F.col("station").isNotNull())
        .groupBy("station")
        .agg(F.count(F.lit(1)).alias("readings"), F.min("ingested_at").alias("first_ingested"))
    )
    names = broadcast_if_small(stations.select(F.col("station_name").alias("station")))
    return per_value.join(names, "station", "left_anti")


def stations_without_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations whose exact name never appears in the readings."""
    seen = readings.where(F.col("station").isNotNull()).select(F.col("station").alias("station_name")).distinct()
    return stations.select("station_id", "station_name").join(seen, "station_name", "left_anti").select(
        "station_id", "station_name"
    )


def line_mismatch(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings of a known station naming a line that does not serve it."""
    return (
        readings.where(F.col("line").isNotNull())
        .join(_station_lines(stations), "station")
        .where(~F.array_contains(F.col("lines"), F.col("line")))
        .select("reading_id", "ingested_at", "station", "line", F.col("lines").alias("serving_lines"))
    )


def line_assignment(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """For readings without a line at a known station, the serving line at
    position ``reading_id mod k`` of the station's lines (k lines)."""
    pos = F.pmod(F.col("reading_id"), F.size("lines"))
    return (
        readings.where(F.col("line").isNull())
        .join(_station_lines(stations), "station")
        .select("reading_id", "ingested_at", "station", F.element_at("lines", (pos + 1).cast("int")).alias("assigned_line"))
    )


def assign_missing_lines(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """The readings with a missing line filled from the topology (see
    :func:`line_assignment`); all other rows and columns unchanged."""
    dims = _station_lines(stations).withColumnRenamed("lines", "_lines")
    pos = F.pmod(F.col("reading_id"), F.size("_lines"))
    filled = F.coalesce(F.col("line"), F.element_at("_lines", (pos + 1).cast("int")))
    cols = [filled.alias("line") if c == "line" else F.col(c) for c in readings.columns]
    return readings.join(dims, "station", "left").select(*cols)


def label_alerts(readings: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Add ``hour``, ``pollution_index`` and ``alert`` to every reading.

    Row-wise only, so it serves a batch table and a streaming DataFrame
    alike; every row is kept, ``OK`` ones included.
    """
    idx = pollution_index()
    return readings.select(
        "*",
        hour_of_day("time_text").alias("hour"),
        idx.alias("pollution_index"),
        alert_label(idx, threshold).alias("alert"),
    )
