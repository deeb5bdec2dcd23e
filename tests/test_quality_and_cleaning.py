"""Quality and cleaning jobs against the same questions stated in SQL."""

from __future__ import annotations

import pytest

from quaisense.operators.cleaning import clean, latest_versions
from quaisense.plans import cleaning as cleaning_plans
from quaisense.plans import quality as plans
from quaisense.sources.tables import air_readings
from tests.conftest import assert_same_rows, duck

CASES = [
    (plans.reading_hours, plans.READING_HOURS_SQL),
    (plans.pollution_index_rows, plans.POLLUTION_INDEX_ROWS_SQL),
    (plans.alert_labels, plans.ALERT_LABELS_SQL),
    (plans.readings_quality_report, plans.READINGS_QUALITY_REPORT_SQL),
    (plans.readings_conformed, plans.READINGS_CONFORMED_SQL),
    (plans.time_text_quarantine, plans.TIME_TEXT_QUARANTINE_SQL),
    (plans.late_arrivals, plans.LATE_ARRIVALS_SQL),
    (plans.crowding_check, plans.CROWDING_CHECK_SQL),
    (plans.iso_week_check, plans.ISO_WEEK_CHECK_SQL),
    (plans.unknown_stations, plans.UNKNOWN_STATIONS_SQL),
    (plans.line_mismatch, plans.LINE_MISMATCH_SQL),
    (plans.stations_without_readings, plans.STATIONS_WITHOUT_READINGS_SQL),
    (plans.line_assignment, plans.LINE_ASSIGNMENT_SQL),
    (plans.readings_line_filled, plans.READINGS_LINE_FILLED_SQL),
    (cleaning_plans.readings_clean, cleaning_plans.READINGS_CLEAN_SQL),
    (cleaning_plans.readings_distinct, cleaning_plans.READINGS_DISTINCT_SQL),
    (cleaning_plans.readings_complete, cleaning_plans.READINGS_COMPLETE_SQL),
    (cleaning_plans.latest_readings, cleaning_plans.LATEST_READINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    cols, rows = duck(data_dir, sql)
    assert_same_rows(job(spark, data_dir), cols, rows)


def test_old_versions_are_not_sorted_before_the_shuffle(spark, sf_small):
    """Versions are compared only where the rows of a reading have met."""
    plan = latest_versions(air_readings(spark, sf_small))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.rindex("Aggregate") < plan.index("Exchange hashpartitioning")


def test_rows_are_not_sorted_before_the_shuffle(spark, sf_small):
    """Copies are looked for only where the rows of a key have met."""
    plan = clean(air_readings(spark, sf_small))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") + plan.count("Exchange (") == 1
    assert plan.rindex("Aggregate") < plan.index("Exchange hashpartitioning")
