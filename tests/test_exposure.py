"""Exposure jobs against the same questions stated in SQL (DuckDB)."""

from __future__ import annotations

import pytest

from quaisense.plans import exposure as plans
from tests.conftest import assert_same_rows, duck

CASES = [
    ("station_stats", plans.STATION_STATS_SQL, False),
    ("line_stats", plans.LINE_STATS_SQL, False),
    ("station_exposure_trend", plans.STATION_EXPOSURE_TREND_SQL, False),
    ("most_exposed_stations", plans.MOST_EXPOSED_STATIONS_SQL, True),
    ("hourly_peaks", plans.HOURLY_PEAKS_SQL, True),
    ("top20_stations", plans.TOP20_STATIONS_SQL, True),
    ("station_hour_profile", plans.STATION_HOUR_PROFILE_SQL, False),
    ("line_peak_hours", plans.LINE_PEAK_HOURS_SQL, False),
    ("line_hour_alert_share", plans.LINE_HOUR_ALERT_SHARE_SQL, False),
    ("daily_station_exposure", plans.DAILY_STATION_EXPOSURE_SQL, False),
    ("weekly_line_exposure", plans.WEEKLY_LINE_EXPOSURE_SQL, False),
    ("weather_exposure", plans.WEATHER_EXPOSURE_SQL, False),
    ("weekday_exposure", plans.WEEKDAY_EXPOSURE_SQL, False),
    ("crowding_exposure", plans.CROWDING_EXPOSURE_SQL, False),
    ("zone_exposure", plans.ZONE_EXPOSURE_SQL, False),
    ("index_moments", plans.INDEX_MOMENTS_SQL, False),
    ("index_anomalies", plans.INDEX_ANOMALIES_SQL, False),
    ("station_anomalies", plans.STATION_ANOMALIES_SQL, False),
    ("rolling_station_co2", plans.ROLLING_STATION_CO2_SQL, False),
    ("alert_episodes", plans.ALERT_EPISODES_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_matches_sql(spark, request, which, name, sql, ordered):
    data_dir = request.getfixturevalue(which)
    df = getattr(plans, name)(spark, data_dir)
    cols, rows = duck(data_dir, sql)
    assert_same_rows(df, cols, rows, ordered=ordered)


@pytest.mark.parametrize("job", [plans.hourly_peaks, plans.index_moments], ids=lambda job: job.__name__)
def test_only_columns_in_use_are_shuffled(spark, scratch_dir, job):
    spark.sql(
        "SELECT id AS reading_id, DATE'2024-01-01' AS reading_date, '08:00' AS time_text, 400D AS co2_ppm, 8D AS pm_ugm3, 9D AS noise_db, "
        "1D AS humidity_pct, 'A' AS station, '1' AS line, 'sun' AS weather, 'Lundi' AS weekday, 1 AS iso_week, 'Faible' AS crowding, "
        "TIMESTAMP_NTZ'2024-01-01 08:00:00' AS ingested_at FROM range(5)"
    ).write.parquet(f"{scratch_dir}/data/air_readings.parquet")
    plan = job(spark, f"{scratch_dir}/data")._jdf.queryExecution().optimizedPlan().toString()
    shuffled = plan[plan.index("RepartitionByExpression") :].split("\n")[1]
    assert "co2_ppm" in shuffled and "weather" not in shuffled
