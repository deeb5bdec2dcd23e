"""Exposure analytics over readings: statistics, rankings, profiles and anomalies.

Every operator takes a readings DataFrame (cleaned or not, as its docstring
says) and returns a DataFrame.  Aggregations run as partial and final hash
aggregates, so a hot station (the main interchange carries a large share of
all readings) is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaisense.functions.columns import (
    exact_mean,
    hour_of_day,
    is_alert,
    iso_week,
    iso_year,
    pollution_index,
)
from quaisense.operators.joins import broadcast_if_small


def with_hour(df: DataFrame, source: str = "time_text", name: str = "hour") -> DataFrame:
    return df.withColumn(name, hour_of_day(source))


def with_index(df: DataFrame, name: str = "pollution_index") -> DataFrame:
    return df.withColumn(name, pollution_index())


def station_stats(clean: DataFrame) -> DataFrame:
    """CO2 mean, maximum and minimum per station (unordered)."""
    return clean.groupBy("station").agg(
        F.avg("co2_ppm").alias("co2_avg"),
        F.max("co2_ppm").alias("co2_max"),
        F.min("co2_ppm").alias("co2_min"),
    )


def line_stats(clean: DataFrame) -> DataFrame:
    """Fine-particle mean and maximum per transit line."""
    return clean.groupBy("line").agg(F.avg("pm_ugm3").alias("pm_avg"), F.max("pm_ugm3").alias("pm_max"))


def most_exposed_stations(clean: DataFrame) -> DataFrame:
    """All stations by mean CO2, highest first, ties by station name.

    Rankings use :func:`exact_mean`, so stations with equal means tie on
    any partitioning and the name decides.
    """
    return (
        clean.groupBy("station")
        .agg(exact_mean("co2_ppm").alias("co2_avg"))
        .orderBy(F.col("co2_avg").desc(), F.col("station").asc())
    )


def station_exposure_trend(clean: DataFrame) -> DataFrame:
    """Stations by how fast their exposure rises: the least-squares slope of
    daily mean CO2 in ppm per calendar day, steepest first.

    Every date with readings weighs the same.  One date gives a null slope.
    """
    daily = clean.groupBy("station", "reading_date").agg(F.avg("co2_ppm").alias("co2"))
    slope = F.regr_slope("co2", F.unix_date("reading_date").cast("double"))
    return (
        daily.groupBy("station")
        .agg(F.count(F.lit(1)).alias("days"), F.when(F.count(F.lit(1)) > 1, slope).alias("co2_slope"))
        .orderBy(F.col("co2_slope").desc_nulls_last(), "station")
    )


def top_rows(df: DataFrame, n: int, order_by: list, position: str | None = "position") -> DataFrame:
    """The first ``n`` rows in the given total order, with a 1-based position.

    ``orderBy`` + ``limit`` plans as a top-k (each task keeps its own n best,
    then one merge), so only ``n`` rows per task move.
    """
    top = df.orderBy(*order_by).limit(n)
    if position is None:
        return top
    # The window runs over the n kept rows only.
    w = Window.orderBy(*order_by)
    return top.select(F.row_number().over(w).cast("int").alias(position), *df.columns)


def top_stations(clean: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` stations with the highest mean CO2, with their position."""
    means = clean.groupBy("station").agg(exact_mean("co2_ppm").alias("co2_avg"))
    return top_rows(means, n, [F.col("co2_avg").desc(), F.col("station").asc()])


def hourly_peaks(clean: DataFrame) -> DataFrame:
    """Mean CO2 per hour of day, most polluted hour first.

    Junk time text gives a null hour, which forms its own group and sorts
    last among equal means.
    """
    return (
        with_hour(clean)
        .groupBy("hour")
        .agg(exact_mean("co2_ppm").alias("co2_avg"))
        .orderBy(F.col("co2_avg").desc(), F.col("hour").asc_nulls_last())
    )


def station_hour_profile(clean: DataFrame) -> DataFrame:
    """Reading count and CO2, particle and noise means per station and hour."""
    return (
        with_hour(clean)
        .where(F.col("hour").isNotNull())
        .groupBy("station", "hour")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("co2_ppm").alias("co2_avg"),
            F.avg("pm_ugm3").alias("pm_avg"),
            F.avg("noise_db").alias("noise_avg"),
        )
    )


def line_peak_hours(clean: DataFrame) -> DataFrame:
    """Per line, the hour with the highest mean CO2 (smaller hour on ties)."""
    per_hour = (
        with_hour(clean)
        .where(F.col("hour").isNotNull())
        .groupBy("line", "hour")
        .agg(exact_mean("co2_ppm").alias("co2_avg"))
    )
    best = F.max(F.struct(F.col("co2_avg"), (-F.col("hour")).alias("neg_hour"), F.col("hour")))
    return per_hour.groupBy("line").agg(best.alias("b")).select(
        "line", F.col("b.hour").alias("peak_hour"), F.col("b.co2_avg").alias("co2_avg")
    )


def line_hour_alert_share(clean: DataFrame) -> DataFrame:
    """Readings, alerts and alert share per line and hour of day."""
    return (
        with_index(with_hour(clean))
        .where(F.col("hour").isNotNull())
        .groupBy("line", "hour")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(is_alert("pollution_index"), 1)).alias("alerts"),
        )
        .withColumn("alert_share", F.col("alerts") / F.col("readings"))
    )


def daily_station_exposure(clean: DataFrame) -> DataFrame:
    """Per station and day: readings, mean CO2, mean and max index, alerts."""
    return (
        with_index(clean)
        .groupBy("reading_date", "station")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("co2_ppm").alias("co2_avg"),
            F.avg("pollution_index").alias("index_avg"),
            F.max("pollution_index").alias("index_max"),
            F.count(F.when(is_alert("pollution_index"), 1)).alias("alerts"),
        )
    )


def weekly_line_exposure(clean: DataFrame) -> DataFrame:
    """CO2 and particle means per line and ISO week of the reading date.

    The reported week column is ignored; the ISO year and week are computed
    from the date.
    """
    return (
        clean.withColumn("iso_year", iso_year("reading_date"))
        .withColumn("iso_week", iso_week("reading_date"))
        .groupBy("iso_year", "iso_week", "line")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("co2_ppm").alias("co2_avg"),
            F.avg("pm_ugm3").alias("pm_avg"),
        )
    )


def category_exposure(clean: DataFrame, key: str, means: dict[str, str]) -> DataFrame:
    """Reading count and the given means (output name -> input expression) per value of ``key``."""
    df = with_index(clean) if "pollution_index" in means.values() else clean
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("readings"), *[F.avg(src).alias(out) for out, src in means.items()]
    )


def weather_exposure(clean: DataFrame) -> DataFrame:
    """Readings and CO2, particle and humidity means per weather label, as reported."""
    return category_exposure(
        clean, "weather", {"co2_avg": "co2_ppm", "pm_avg": "pm_ugm3", "humidity_avg": "humidity_pct"}
    )


def weekday_exposure(clean: DataFrame) -> DataFrame:
    """Readings and CO2 and noise means per reported weekday (not recomputed from the date)."""
    return category_exposure(clean, "weekday", {"co2_avg": "co2_ppm", "noise_avg": "noise_db"})


def crowding_exposure(clean: DataFrame) -> DataFrame:
    """Readings and CO2, particle, noise and index means per reported crowding level."""
    return category_exposure(
        clean,
        "crowding",
        {"co2_avg": "co2_ppm", "pm_avg": "pm_ugm3", "noise_avg": "noise_db", "index_avg": "pollution_index"},
    )


def zone_exposure(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings, mean CO2 and mean index per fare zone and underground flag.

    Readings are first reduced to per-station partial sums, so the join with
    the station table moves one row per station, not one per reading.
    """
    per_station = (
        with_index(clean)
        .groupBy("station")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("co2_ppm").alias("co2_sum"),
            F.sum("pollution_index").alias("index_sum"),
        )
    )
    dims = broadcast_if_small(stations.select(F.col("station_name").alias("station"), "zone", "underground"))
    return (
        per_station.join(dims, "station")
        .groupBy("zone", "underground")
        .agg(
            F.sum("n").alias("readings"),
            (F.sum("co2_sum") / F.sum("n")).alias("co2_avg"),
            (F.sum("index_sum") / F.sum("n")).alias("index_avg"),
        )
    )


def index_moments(clean: DataFrame) -> DataFrame:
    """Global mean and sample standard deviation of the pollution index."""
    return with_index(clean).agg(
        F.avg("pollution_index").alias("index_mean"), F.stddev_samp("pollution_index").alias("index_stddev")
    )


def _deviation(c: str) -> Column:
    """Sample standard deviation; null when all values are equal, as their
    rounded mean may then lie below every one of them."""
    return F.when(F.max(c) > F.min(c), F.stddev_samp(c))


def index_anomalies(clean: DataFrame, k: float = 2.0) -> DataFrame:
    """Rows whose index is strictly above mean + k sample standard deviations.

    One-sided and global.  The one-row moments are joined lazily (a one-row
    broadcast), so no value goes through the driver and the readings are
    never gathered in one task.  Fewer than two different indices give a null
    deviation and no anomaly.
    """
    scored = with_index(clean)
    moments = scored.agg(F.avg("pollution_index").alias("_mean"), _deviation("pollution_index").alias("_std"))
    return (
        scored.crossJoin(F.broadcast(moments))
        .where(F.col("pollution_index") > F.col("_mean") + F.lit(k) * F.col("_std"))
        .drop("_mean", "_std")
    )


def counted_index_rows(readings: DataFrame) -> DataFrame:
    """Rows with a station and an index that is neither null nor NaN, copies included."""
    return with_index(readings).where(
        F.col("station").isNotNull()
        & F.col("pollution_index").isNotNull()
        & ~F.isnan("pollution_index")
    )


def station_anomalies(readings: DataFrame, k: float = 2.0) -> DataFrame:
    """Rows whose index is more than k sample standard deviations above their
    own station's mean index.

    Per-station moments come from an aggregate (skew-safe).  They are kept,
    counted and broadcast, so the readings are not shuffled by station; only a
    table of very many stations is joined by shuffle instead.
    """
    counted = counted_index_rows(readings)
    moments = counted.groupBy("station").agg(
        F.avg("pollution_index").alias("station_mean"),
        _deviation("pollution_index").alias("station_stddev"),
    )
    return (
        counted.join(broadcast_if_small(moments.checkpoint()), "station")
        .where(
            F.col("station_stddev").isNotNull()
            & (F.col("pollution_index") > F.col("station_mean") + F.lit(k) * F.col("station_stddev"))
        )
        .select("reading_id", "ingested_at", "station", "pollution_index", "station_mean", "station_stddev")
    )


def station_index_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median, 90th and 99th percentile of the
    index per station.

    ``percentile_approx`` keeps a mergeable sketch per station, so the hot
    station is summarised map-side; each returned value is one of the
    station's indices, with rank error at most n / ``accuracy``.
    """
    q = F.percentile_approx("pollution_index", [0.5, 0.9, 0.99], accuracy)
    return (
        counted_index_rows(readings)
        .groupBy("station")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("station", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def rolling_station_co2(readings: DataFrame, days: int = 7) -> DataFrame:
    """Daily mean CO2 per station with a trailing ``days``-day mean over readings.

    Readings are first reduced to daily sums and counts per station, so the
    trailing window runs over one row per station-day, never over raw rows.
    """
    daily = (
        readings.where(
            F.col("station").isNotNull()
            & F.col("reading_date").isNotNull()
            & F.col("co2_ppm").isNotNull()
            & ~F.isnan("co2_ppm")
        )
        .groupBy("station", "reading_date")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("co2_ppm").alias("s"))
        .withColumn("_day", F.unix_date("reading_date"))
    )
    w = Window.partitionBy("station").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "station",
        "reading_date",
        (F.col("s") / F.col("n")).alias("co2_day_avg"),
        F.sum("n").over(w).alias("readings_7d"),
        (F.sum("s").over(w) / F.sum("n").over(w)).alias("co2_7d_avg"),
    )
