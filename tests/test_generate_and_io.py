"""Synthetic readings (ranges, determinism, CSV round trip) and the CSV
readers and writers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quaisense import schema as S
from quaisense.operators.generate import synthetic_readings
from quaisense.sources.csv_io import load_edges, load_readings, scan_csv, write_edge_list, write_readings


def _stations(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "stations.parquet"))


def test_ranges_and_bands(spark, sf_small):
    rows = synthetic_readings(spark, _stations(spark, sf_small), 3000, seed=7)
    assert rows.count() == 3000
    assert rows.select(F.countDistinct("reading_id")).first()[0] == 3000
    bad = rows.where(
        ~(
            ((F.col("crowding") == "Elevee") & F.col("co2_ppm").between(350, 500) & F.col("pm_ugm3").between(40, 80))
            | ((F.col("crowding") == "Moyenne") & F.col("co2_ppm").between(250, 350) & F.col("noise_db").between(40, 60))
            | ((F.col("crowding") == "Faible") & F.col("co2_ppm").between(200, 250) & F.col("noise_db").between(30, 40))
        )
        | ~F.col("humidity_pct").between(40, 80)
        | ~F.col("weather").isin(*S.WEATHER_LABELS)
        | ~F.col("weekday").isin(*S.WEEKDAY_LABELS)
        | (F.col("iso_week") != F.weekofyear("reading_date"))
    )
    assert bad.count() == 0
    served = rows.join(
        _stations(spark, sf_small).select(F.col("station_name").alias("station"), "lines"), "station"
    ).where(~F.array_contains("lines", F.col("line")))
    assert served.count() == 0


def test_same_rows_on_any_layout(spark, sf_small):
    a = synthetic_readings(spark, _stations(spark, sf_small), 2000, seed=3)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = synthetic_readings(spark, _stations(spark, sf_small), 2000, seed=3).repartition(5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_keeps_values(spark, sf_small, scratch_dir):
    rows = synthetic_readings(spark, _stations(spark, sf_small), 500, seed=1)
    path = os.path.join(scratch_dir, "synthetic")
    write_readings(rows, path)
    with open(next(os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv"))) as fh:
        assert fh.readline().rstrip("\n") == ",".join(S.FRENCH_HEADERS)
    back = load_readings(spark, path)
    assert back.exceptAll(rows.drop("reading_id")).count() == 0
    assert rows.drop("reading_id").exceptAll(back).count() == 0


def test_edge_list_utf16_round_trip(spark, scratch_dir):
    # made-up stop names with accents, an en dash and padding spaces
    edges = spark.createDataFrame(
        [("Allée Pévé – Nord", "Gare ", "Ligne 1"), (" Quai", "Allée Pévé – Nord", None)],
        "source string, target string, line string",
    )
    path = os.path.join(scratch_dir, "edges")
    write_edge_list(edges, path)
    with open(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")), "rb") as fh:
        assert fh.read(2) in (b"\xfe\xff", b"\xff\xfe")
    back = load_edges(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, edges.collect()), key=str)


def test_inferred_types_hold_for_all_files(spark, scratch_dir):
    """Files with different column orders, a byte-order mark, and values of several types in one column."""
    files = {
        "a.csv": "time,n,day,flag,x\n7,1,2024-01-02,true,\n8,2,2024-1-3,FALSE,1.5\n",
        "deep/b.csv": "﻿n,time,extra\n3,18:42,NaN\n4,\"9,5\",2\n\ntime,n,day\n",
        "deep/c.csv": "n,time,x\n",
    }
    for name, text in files.items():
        path = os.path.join(scratch_dir, "feed", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as file:
            file.write(text)
    scanned = scan_csv(spark, os.path.join(scratch_dir, "feed"))
    assert dict(scanned.dtypes) == {"time": "string", "n": "string", "day": "date", "flag": "boolean", "x": "double", "extra": "string"}
    rows = sorted(scanned.select("n", "time", "x").collect(), key=str)
    assert [tuple(r) for r in rows] == [("1", "7", None), ("2", "8", 1.5), ("3", "18:42", None), ("4", "9,5", None), ("time", "n", None)]
