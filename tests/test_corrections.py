"""Means, anomalies and CSV files at the edges."""

from __future__ import annotations

import os

import pytest

from quaisense import schema as S
from quaisense.functions.columns import exact_mean
from quaisense.operators import exposure
from quaisense.sources.csv_io import load_readings, scan_csv


@pytest.mark.parametrize(
    "values,mean",
    [((1e30, 0.0), 5e29), ((9e27, 9e27, 9e27), 9e27), ((1e-12, 1e-12), 1e-12), ((0.1, 0.2, None), 0.15), ((float("inf"), 1.0), float("inf")), ((None,), None)],
)
def test_exact_mean_keeps_every_value(spark, values, mean):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.agg(exact_mean("x")).first()[0]
    assert got == mean or got == pytest.approx(mean, rel=1e-12)


@pytest.mark.parametrize("count", [6, 10, 13])
@pytest.mark.parametrize("measures", [(412.3, 31.7, 55.1), (50.0, 0.0, 0.0)])
def test_equal_indices_have_no_anomaly(spark, count, measures):
    rows = [(i, "2024-01-01", "A", *measures) for i in range(count)]
    df = spark.createDataFrame(rows, "reading_id long, ingested_at string, station string, co2_ppm double, pm_ugm3 double, noise_db double")
    assert exposure.index_anomalies(df).count() == 0
    assert exposure.station_anomalies(df).count() == 0


def test_station_anomalies_do_not_shuffle_readings(spark, sf_small):
    plan = exposure.station_anomalies(spark.read.parquet(f"{sf_small}/air_readings.parquet"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text and "hashpartitioning" not in text


def test_csv_columns_bind_by_name(spark, scratch_dir):
    headers = list(S.FRENCH_HEADERS)
    values = ["2024-01-02", "7:05", "400.5", "20", "60", "50", "Gare", "Ligne 1", "Pluie", "Mardi", "1", "Faible"]
    row = dict(zip(headers, values))
    files = {"a.csv": headers, "b.csv": headers[::-1], "c.csv": [*headers[1:], "Capteur"]}
    for name, columns in files.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as out:
            out.write(",".join(columns) + "\n" + ",".join(row.get(c, "x") for c in columns) + "\n")
    loaded = load_readings(spark, scratch_dir).collect()
    assert [(r["co2_ppm"], r["station"], r["iso_week"]) for r in loaded] == [(400.5, "Gare", 1)] * 3
    assert sorted(str(r["reading_date"]) for r in loaded) == ["2024-01-02", "2024-01-02", "None"]
    scanned = scan_csv(spark, scratch_dir)
    assert {r["Ligne de transport"] for r in scanned.collect()} == {"Ligne 1"}
    assert dict(scanned.dtypes)["CO2 (ppm)"] == "double"
