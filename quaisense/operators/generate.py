"""Synthetic readings over the station network, for load tests and demos.

Every random draw is a hash of ``(reading_id, seed, field)``, so the rows
depend only on ``n`` and ``seed`` - never on partitioning or cluster layout -
and the generator runs as a ``spark.range`` scan with one broadcast lookup
of the station table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaisense import schema as S
from quaisense.functions.columns import crowding_band, iso_week
from quaisense.operators.graph import dense_ids
from quaisense.operators.joins import broadcast_if_small

# Measure ranges per crowding band: (CO2 ppm, particles ug/m3, noise dB).
BAND_RANGES = {
    S.CROWDING_HIGH: ((350.0, 500.0), (40.0, 80.0), (60.0, 90.0)),
    S.CROWDING_MEDIUM: ((250.0, 350.0), (20.0, 40.0), (40.0, 60.0)),
    S.CROWDING_LOW: ((200.0, 250.0), (10.0, 20.0), (30.0, 40.0)),
}
HUMIDITY_RANGE = (40.0, 80.0)
DAYS = 1000


def uniform(seed: int, field: str) -> Column:
    """A draw in [0, 1) from the hash of ``(id, seed, field)``."""
    h = F.xxhash64(F.col("id"), F.lit(seed), F.lit(field))
    return (F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))


def pick(seed: int, field: str, k: Column | int) -> Column:
    """A uniform integer in [0, k)."""
    kk = F.lit(k) if isinstance(k, int) else k
    return F.floor(uniform(seed, field) * kk).cast("int")


def _in_range(u: Column, band: Column, which: int) -> Column:
    expr = None
    for name, ranges in BAND_RANGES.items():
        lo, hi = ranges[which]
        value = F.lit(lo) + F.lit(hi - lo) * u
        expr = F.when(band == name, value) if expr is None else expr.when(band == name, value)
    return expr


def synthetic_readings(
    spark: SparkSession, stations: DataFrame, n: int, seed: int = 42, start_date: dt.date = dt.date(2024, 1, 1)
) -> DataFrame:
    """``n`` readings with ids 0..n-1 (see the module docstring)."""
    network = dense_ids(stations.select("station_name", "lines", "station_id"), "station_id", "_station_no")
    n_stations = network.count()
    lookup = broadcast_if_small(network.select("_station_no", "station_name", "lines"))
    hour = pick(seed, "hour", 24)
    minute = pick(seed, "minute", 60)
    base = spark.range(0, n).select(
        "id",
        hour.alias("_hour"),
        minute.alias("_minute"),
        pick(seed, "station", n_stations).cast("bigint").alias("_station_no"),
    )
    band = crowding_band("_hour")
    rows = base.join(lookup, "_station_no").withColumn("_band", band)
    date = F.date_add(F.lit(start_date), F.pmod(F.col("id"), F.lit(DAYS)).cast("int"))
    weather = F.element_at(F.array(*[F.lit(w) for w in S.WEATHER_LABELS]), pick(seed, "weather", len(S.WEATHER_LABELS)) + 1)
    weekday = F.element_at(F.array(*[F.lit(w) for w in S.WEEKDAY_LABELS]), pick(seed, "weekday", len(S.WEEKDAY_LABELS)) + 1)
    lo, hi = HUMIDITY_RANGE
    return rows.select(
        F.col("id").alias("reading_id"),
        date.alias("reading_date"),
        F.concat_ws(":", F.col("_hour").cast("string"), F.col("_minute").cast("string")).alias("time_text"),
        _in_range(uniform(seed, "co2"), F.col("_band"), 0).alias("co2_ppm"),
        _in_range(uniform(seed, "pm"), F.col("_band"), 1).alias("pm_ugm3"),
        _in_range(uniform(seed, "noise"), F.col("_band"), 2).alias("noise_db"),
        (F.lit(lo) + F.lit(hi - lo) * uniform(seed, "humidity")).alias("humidity_pct"),
        F.col("station_name").alias("station"),
        F.element_at("lines", pick(seed, "line", F.size("lines")) + 1).alias("line"),
        weather.alias("weather"),
        weekday.alias("weekday"),
        iso_week(date).alias("iso_week"),
        F.col("_band").alias("crowding"),
    )
