"""Streams over a feed folder that the tests write: late and re-sent files, restarts, running results."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from quaisense import schema as S
from quaisense.operators import models
from quaisense.plans.models import linear_model
from quaisense.streaming import feed_stream

HEADER = ",".join(S.FRENCH_HEADERS)


def line(date: str, time: str, station: str, co2: str = "400") -> str:
    return f"{date},{time},{co2},20,50,40,{station},Ligne 1,Soleil,Lundi,1,Faible"


def send(folder: str, name: str, *lines: str, header: str = HEADER) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write("\n".join([header, *lines]) + "\n")


@pytest.fixture()
def feed(scratch_dir):
    folder = os.path.join(scratch_dir, "feed")
    os.makedirs(folder)
    return folder


def hours(spark, feed, out, **options) -> dict:
    query = feed_stream.start_hourly_alerts(spark, feed, f"{out}/hours", f"{out}/checkpoint", max_files_per_trigger=1, **options)
    feed_stream.run_until_idle(query)
    rows = feed_stream.read_hourly_alerts(spark, f"{out}/hours").collect()
    assert len({(r[0], r[1]) for r in rows}) == len(rows)
    return {(r["station"], r["hour_start"]): (r["readings"], r["alerts"]) for r in rows}


def test_late_readings_count_in_their_own_hour(spark, feed, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    send(feed, "day1/a.csv", line("2025-03-01", "7:5", "A"), line("2025-03-01", "07:59", "A", "1200"), line("2030-01-01", "3:0", "A"), line("2025-03-01", "7:7", "A"))
    send(feed, "day1/b.csv", line("2025-03-01", "24:00", "A"), line("", "7:0", "A"), line("2025-03-01", "7:0", ""), line("2025-03-01", "8:0", "B", "NaN"))
    first = hours(spark, feed, out, open_hours=3)
    ahead = ("A", datetime(2030, 1, 1, 3))
    assert first == {
        ("A", datetime(2025, 3, 1, 7)): (3, 1),
        (None, datetime(2025, 3, 1, 7)): (1, 0),
        ("B", datetime(2025, 3, 1, 8)): (1, 1),
        ahead: (1, 0),
    }
    # After a restart: a later day closes the old hours, then a late file, and a name sent again.
    send(feed, "day2/a.csv", line("2025-03-02", "9:0", "A"), line("2025-03-02", "9:1", "A"))
    second = hours(spark, feed, out, open_hours=3)
    assert second == first | {("A", datetime(2025, 3, 2, 9)): (2, 0)}
    newest = feed_stream.newest_batch(spark, f"{out}/hours")
    state = spark.read.parquet(f"{out}/hours/batch={newest}").where("open = 'true'").collect()
    assert [r["hour_start"] for r in state] == [datetime(2025, 3, 2, 9)]
    send(feed, "late/a.csv", line("2025-03-01", "7:30", "A", "1500"), line("2025-03-01", "7:31", "A"), line("2025-03-02", "9:59", "A"))
    send(feed, "day1/a.csv", line("2025-03-01", "7:5", "A"))
    third = hours(spark, feed, out, open_hours=3)
    assert third == second | {("A", datetime(2025, 3, 1, 7)): (5, 2), ("A", datetime(2025, 3, 2, 9)): (3, 0)}
    assert hours(spark, feed, out, open_hours=3) == third


def test_order_of_files_does_not_matter(spark, scratch_dir):
    files = [[line(f"2025-03-0{d}", f"{h}:0", s) for h in (1, 2, 23)] for d, s in ((5, "A"), (1, "B"), (1, "A"))]
    results = []
    for order in (1, -1):
        feed = os.path.join(scratch_dir, f"feed{order}")
        for i, lines in enumerate(files[::order]):
            send(feed, f"{i}.csv", *lines)
        results.append(hours(spark, feed, os.path.join(scratch_dir, f"out{order}"), open_hours=24))
    assert results[0] == results[1] and len(results[0]) == 9


def test_alerts_and_quarantine_across_a_restart(spark, feed, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    paths = [f"{out}/alerts", f"{out}/quarantine", f"{out}/checkpoint"]
    send(feed, "a.csv", line("2025-03-01", "7:5", "A", "1200"), "cut,short", "", line("2025-03-01", "8:5", "A"))
    send(feed, "bad.csv", line("2025-03-01", "7:5", "A"), header="Date,Horaire")
    feed_stream.run_until_idle(feed_stream.start_alert_stream(spark, feed, *paths))
    send(feed, "a.csv", line("2025-03-01", "7:5", "A", "1200"))
    send(feed, "c.csv", line("2025-03-01", "9:5", "B", ""))
    feed_stream.run_until_idle(feed_stream.start_alert_stream(spark, feed, *paths))
    rows = feed_stream.read_batches(spark, paths[0]).orderBy("file_name", "line_no").collect()
    got = [(r["file_name"], r["line_no"], r["hour"], r["alert"]) for r in rows]
    assert got == [("a.csv", 2, 7, S.ALERT_LABEL), ("a.csv", 5, 8, S.OK_LABEL), ("c.csv", 2, 9, S.OK_LABEL)]
    bad = feed_stream.read_batches(spark, paths[1]).orderBy("file_name", "line_no").collect()
    assert [(r["file_name"], r["line_no"], r["reason"]) for r in bad] == [("a.csv", 3, "malformed"), ("bad.csv", 1, "rejected_file"), ("bad.csv", 2, "rejected_file")]


def test_a_name_of_an_earlier_batch_is_ignored(spark, scratch_dir):
    files = spark.createDataFrame([("a", "1"), ("b", "2")], "file_name string, value string")
    names = os.path.join(scratch_dir, "names")
    assert feed_stream._new_files(files.limit(1), names, 0).count() == 1
    assert [r[0] for r in feed_stream._new_files(files, names, 1).collect()] == ["b"]
    assert [r[0] for r in feed_stream._new_files(files, names, 1).collect()] == ["b"]  # a replayed batch
    assert feed_stream._new_files(files, names, 2).count() == 0


def test_running_station_statistics(spark, feed, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    for name, lines in (("a.csv", [line("2025-03-01", "7:5", "A", "1200"), line("", "", "B", "")]), ("b.csv", [line("", "", "A", "400"), line("", "", "", "NaN")])):
        send(feed, name, *lines)
        feed_stream.run_until_idle(feed_stream.start_station_stats(spark, feed, f"{out}/stats", f"{out}/checkpoint"))
    rows = {r["station"]: r for r in feed_stream.read_latest(spark, f"{out}/stats").collect()}
    assert rows["A"][1:4] == (2, 1, 800.0) and rows["B"][1:4] == (1, 0, None)
    assert rows[None][1:3] == (1, 1) and rows[None]["co2_avg"] != rows[None]["co2_avg"]


def test_arriving_files_are_scored_by_a_saved_model(spark, feed, sf_small, scratch_dir):
    model = linear_model(spark, sf_small)
    model.save(spark, f"{scratch_dir}/model")
    loaded = models.LinearCO2Model.load(spark, f"{scratch_dir}/model")
    assert (loaded.intercept, loaded.block_coefficients, loaded.numeric_coefficients) == (model.intercept, model.block_coefficients, model.numeric_coefficients)
    send(feed, "a.csv", line("2025-03-01", "7:5", "A"), line("2025-03-01", "7:5", "never seen"), line("2025-03-01", "x", "A"))
    feed_stream.run_until_idle(feed_stream.start_co2_scores(spark, feed, f"{scratch_dir}/model", f"{scratch_dir}/scores", f"{scratch_dir}/checkpoint"))
    rows = feed_stream.read_batches(spark, f"{scratch_dir}/scores").collect()
    assert sorted(r["line_no"] for r in rows) == [2, 3] and rows[0]["prediction"] == rows[1]["prediction"]
