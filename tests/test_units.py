"""Hand-written rows: hour parsing, index and alert edges, anomaly
thresholds, crowding bands, ISO weeks, quantile ranks and the upsert."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quaisense import schema as S
from quaisense.functions.columns import alert_label, crowding_band, hour_of_day, iso_week, iso_year, pollution_index
from quaisense.operators import cleaning, exposure, quality
from quaisense.operators.upsert import upsert_latest


@pytest.mark.parametrize(
    "text,hour",
    [
        ("7:5", 7), ("07:05", 7), ("2025-01-02 07", 7), ("2025-01-02 07:05:00", 7),
        ("2025-01-02 07:05:00.179575", 7), ("2025-01-02T07:05", 7), ("0:0", 0), ("23:59", 23),
        ("24:00", None), ("7:60", None), ("7.5", None), ("2025-01-02", None), ("x", None), ("", None),
        (None, None), (" 8:15", None), ("8:15 ", None), ("7h05", None), ("7:5\n", None),
    ],
)
def test_hour_of_day(spark, text, hour):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(hour_of_day("t")).first()[0] == hour


def _readings(spark, rows):
    """Readings with the given (time_text, co2, pm, noise, station, line); other columns filled."""
    full = [
        (i, dt.date(2024, 1, 1), t, c, p, n, 50.0, s, l, "Pluie", "Lundi", 1, "Faible", dt.datetime(2024, 1, 1, 12, 0))
        for i, (t, c, p, n, s, l) in enumerate(rows)
    ]
    return spark.createDataFrame(full, S.LANDING_SCHEMA)


SIX = [
    ("7:5", 500.0, 80.0, 90.0, "Station A", "Ligne 1"),
    ("7:59", 500.0, 40.0, 45.0, "Station D", "Ligne 1"),
    ("9:0", 250.0, 40.0, 45.0, "Station D", "Ligne 2"),
    ("16:59", 250.0, 20.0, 45.0, "Station I", "Ligne 2"),
    ("19:0", 250.0, 10.0, 45.0, "Station A", "Ligne 1"),
    ("0:0", 125.0, 10.0, 22.5, "Station P", "Ligne 3"),
]


def test_index_alerts_and_rankings(spark):
    df = _readings(spark, SIX)
    got = df.select(pollution_index().alias("i"), alert_label(pollution_index()).alias("a")).collect()
    assert [r["i"] for r in got] == [3.0, 2.0, 1.5, 1.25, 1.125, 0.625]
    assert [r["a"] for r in got] == ["ALERTE POLLUTION"] + ["OK"] * 5
    ranked = [(r["station"], r["co2_avg"]) for r in exposure.most_exposed_stations(df).collect()]
    assert ranked == [("Station A", 375.0), ("Station D", 375.0), ("Station I", 250.0), ("Station P", 125.0)]
    lines = {r["line"]: (r["pm_avg"], r["pm_max"]) for r in exposure.line_stats(df).collect()}
    assert lines["Ligne 1"][0] == pytest.approx(130 / 3) and lines["Ligne 1"][1] == 80.0
    assert lines["Ligne 2"] == (30.0, 40.0) and lines["Ligne 3"] == (10.0, 10.0)
    assert [r["hour"] for r in exposure.hourly_peaks(df).collect()] == [7, 9, 16, 19, 0]


def test_null_and_nan_alerts(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (2.0,), (2.0000001,)], "i double")
    assert [r[0] for r in df.select(alert_label("i")).collect()] == ["OK", "ALERTE POLLUTION", "OK", "ALERTE POLLUTION"]


def _by_index(spark, values):
    # co2 chosen so the index equals the value (pm = noise = 0)
    return _readings(spark, [("8:0", v * 500.0, 0.0, 0.0, f"S{i}", "L") for i, v in enumerate(values)])


@pytest.mark.parametrize(
    "values,expected",
    [
        ([1.0] * 9 + [3.0], 1),
        ([1, 1, 1, 1, 1.5, 3], 0),
        ([3.0] * 9 + [1.0], 0),
        ([], 0),
        ([1.0], 0),
        ([1.0] * 5, 0),
        ([1.0] * 9 + [3.0, float("nan")], 0),
    ],
)
def test_index_anomalies_boundaries(spark, values, expected):
    assert exposure.index_anomalies(_by_index(spark, values)).count() == expected


def test_one_outlier_threshold(spark):
    m = exposure.index_moments(_by_index(spark, [1.0] * 9 + [3.0])).first()
    assert m["index_mean"] + 2 * m["index_stddev"] == pytest.approx(2.464911, abs=1e-6)
    one = exposure.index_moments(_by_index(spark, [1.0])).first()
    assert one["index_mean"] == 1.0 and one["index_stddev"] is None


def test_crowding_band_and_iso_weeks(spark):
    hours = spark.createDataFrame([(h,) for h in (6, 7, 8, 9, 16, 17, 18, 19, None)], "h int")
    assert [r[0] for r in hours.select(crowding_band("h")).collect()] == [
        "Faible", "Elevee", "Elevee", "Moyenne", "Moyenne", "Elevee", "Elevee", "Faible", None,
    ]
    days = spark.createDataFrame([(dt.date(2027, 1, 1),), (dt.date(2024, 12, 30),)], "d date")
    assert [(r[0], r[1]) for r in days.select(iso_week("d"), iso_year("d")).collect()] == [(53, 2026), (1, 2025)]


def test_cleaning_laws_on_odd_rows(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/air_readings.parquet")
    once = cleaning.clean(raw)
    twice = cleaning.clean(once)
    assert once.count() == twice.count()
    a = cleaning.drop_duplicates(cleaning.drop_incomplete(raw))
    b = cleaning.drop_incomplete(cleaning.drop_duplicates(raw))
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    full_row = cleaning.drop_duplicates(raw, key=None).count()
    assert cleaning.drop_duplicates(raw).count() == full_row


def test_quantile_ranks_within_tolerance(spark, sf_medium):
    raw = spark.read.parquet(f"{sf_medium}/air_readings.parquet")
    got = {r["station"]: r for r in exposure.station_index_quantiles(raw).collect()}
    counted = exposure.counted_index_rows(raw).select("station", "pollution_index").toPandas()
    for station, grp in list(counted.groupby("station"))[:40]:
        values = sorted(grp.pollution_index)
        n = len(values)
        assert got[station]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[station][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (station, col)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_upsert_keeps_latest_and_is_idempotent(spark, scratch_dir):
    t = dt.datetime(2024, 1, 1, 8, 0)
    rows = [
        (1, t, 400.0), (1, t + dt.timedelta(hours=1), None), (2, t, 300.0), (2, t, 300.0),
    ]
    df = spark.createDataFrame(rows, "reading_id bigint, ingested_at timestamp_ntz, co2_ppm double")
    root = f"{scratch_dir}/latest"
    first = upsert_latest(spark, df, root)
    again = upsert_latest(spark, df, root)
    assert first == again
    got = {r["reading_id"]: (r["ingested_at"], r["co2_ppm"]) for r in spark.read.parquet(first).collect()}
    assert got == {1: (t + dt.timedelta(hours=1), None), 2: (t, 300.0)}
    newer = spark.createDataFrame([(2, t + dt.timedelta(days=1), 310.0)], df.schema)
    third = upsert_latest(spark, newer, root)
    assert third != first
    assert {r["reading_id"]: r["co2_ppm"] for r in spark.read.parquet(third).collect()} == {1: None, 2: 310.0}


def test_line_assignment_positions(spark):
    stations = spark.createDataFrame(
        [(1, "Gare", ["Ligne 1", "Ligne 4", "Ligne 7"]), (2, "Quai", ["Ligne 2"])],
        "station_id bigint, station_name string, lines array<string>",
    )
    readings = spark.createDataFrame(
        [(5, dt.datetime(2024, 1, 1), "Gare", None), (7, dt.datetime(2024, 1, 1), "Quai", None),
         (8, dt.datetime(2024, 1, 1), "Gare", "Ligne 1"), (9, dt.datetime(2024, 1, 1), "GARE", None)],
        "reading_id bigint, ingested_at timestamp_ntz, station string, line string",
    )
    got = {r["reading_id"]: r["assigned_line"] for r in quality.line_assignment(readings, stations).collect()}
    assert got == {5: "Ligne 7", 7: "Ligne 2"}


def test_label_alerts_batch(spark):
    df = quality.label_alerts(_readings(spark, SIX))
    got = [(r["hour"], r["alert"]) for r in df.orderBy("reading_id").collect()]
    assert got == [(7, "ALERTE POLLUTION"), (7, "OK"), (9, "OK"), (16, "OK"), (19, "OK"), (0, "OK")]


def test_equal_means_tie_by_name(spark):
    # two stations whose means are equal in exact arithmetic (333.5)
    rows = [("8:0", v, 10.0, 10.0, s, "L") for s, v in [("B", 333.4), ("B", 333.6), ("A", 333.5), ("A", 333.5)]]
    for parts in (1, 3):
        df = _readings(spark, rows).repartition(parts)
        ranked = [(r["station"], r["co2_avg"]) for r in exposure.most_exposed_stations(df).collect()]
        assert ranked == [("A", 333.5), ("B", 333.5)]
