"""Feed parsing against the same rules stated in SQL, plus hand-made files."""

from __future__ import annotations

import datetime as dt

import pytest

from quaisense import schema as S
from quaisense.plans import feed as plans
from quaisense.sources import feed
from quaisense.streaming import feed_stream
from tests.conftest import assert_same_rows, duck



def hourly_alerts(spark, data_dir):
    return feed_stream.hourly_alerts(plans.feed_parse(spark, data_dir))


CASES = [
    (hourly_alerts, plans.HOURLY_ALERTS_SQL),
    (plans.feed_parse, plans.FEED_PARSE_SQL),
    (plans.feed_quarantine, plans.FEED_QUARANTINE_SQL),
    (plans.feed_file_validation, plans.FEED_FILE_VALIDATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    cols, rows = duck(data_dir, sql)
    assert_same_rows(job(spark, data_dir), cols, rows)


def _lines(spark, files):
    rows = []
    uid = 0
    for name, arrived, text_lines in files:
        for no, line in enumerate(text_lines, start=1):
            uid += 1
            rows.append((uid, name, no, arrived, line))
    return spark.createDataFrame(
        rows, "line_uid bigint, file_name string, line_no int, arrived_at timestamp_ntz, raw_line string"
    )


def test_header_binding_quotes_and_rejection(spark):
    # made-up gateway files: reordered header with an extra column and a BOM,
    # a file missing a column, and a re-delivery with different text
    t0 = dt.datetime(2024, 1, 1, 8, 0)
    reordered = ["﻿Station,Capteur," + ",".join(h for h in S.FRENCH_HEADERS if h != "Station")]
    good_line = '"Gare Nord",c1,2024-01-01,7:5,NaN,40,60,,Ligne 1,Pluie,Lundi,1,Elevee'
    files = [
        ("a.csv", t0, reordered + [good_line, "", "too,short", "x,y," + ",".join(["1"] * 11)]),
        ("a.csv", t0 + dt.timedelta(hours=1), reordered + ["ignored,later,delivery"]),
        ("b.csv", t0, [",".join(S.FRENCH_HEADERS[:-1]), "ERR;timeout;", ""]),
    ]
    readings, bad, checks = feed.parse_feed_table(_lines(spark, files))
    rows = readings.collect()
    assert len(rows) == 2
    first = [r for r in rows if r["line_no"] == 2][0]
    assert first["station"] == "Gare Nord"
    assert first["reading_date"] == dt.date(2024, 1, 1)
    assert first["time_text"] == "7:5"
    assert first["co2_ppm"] != first["co2_ppm"]  # NaN
    assert first["humidity_pct"] is None
    assert first["crowding"] == "Elevee"
    reasons = sorted((r["file_name"], r["line_no"], r["reason"]) for r in bad.collect())
    assert reasons == [("a.csv", 4, "malformed"), ("b.csv", 1, "rejected_file"), ("b.csv", 2, "rejected_file")]
    check = {r["file_name"]: r for r in checks.collect()}
    assert check["a.csv"]["deliveries"] == 2 and check["a.csv"]["accepted"]
    assert (check["a.csv"]["loaded_lines"], check["a.csv"]["malformed_lines"], check["a.csv"]["blank_lines"]) == (2, 1, 1)
    assert not check["b.csv"]["accepted"] and check["b.csv"]["loaded_lines"] == 0 and check["b.csv"]["blank_lines"] == 1


def test_feed_scoring_matches_training_rows(spark, sf_small):
    scored = plans.feed_co2_scoring(spark, sf_small)
    assert scored.columns == ["file_name", "line_no", "station", "co2_ppm", "prediction"]
    assert scored.where("prediction IS NULL").count() == 0
