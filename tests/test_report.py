"""The batch report stacks all rows of each analysis."""

from __future__ import annotations

from quaisense.plans import exposure, report
from quaisense.plans.common import clean_readings


def test_report_sections(spark, sf_small):
    rows = report.batch_report(spark, sf_small).collect()
    sections = {}
    for r in rows:
        sections.setdefault(r["section"], []).append(r)
    assert set(sections) == {
        "station_stats", "most_exposed_stations", "hourly_peaks", "index_anomalies",
        "prediction:LinearRegression", "prediction:DecisionTree", "prediction:RandomForest",
    }
    for part in sections.values():
        assert sorted(r["position"] for r in part) == list(range(1, len(part) + 1))
    ranked = exposure.most_exposed_stations(spark, sf_small).limit(report.REPORT_ROWS).collect()
    top = sorted(sections["most_exposed_stations"], key=lambda r: r["position"])
    assert [r["label"] for r in top[: report.REPORT_ROWS]] == [r["station"] for r in ranked]
    stations = clean_readings(spark, sf_small).select("station").distinct().count()
    assert sum(r["section"] == "station_stats" for r in rows) == stations > report.REPORT_ROWS
