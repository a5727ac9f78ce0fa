"""Unusual reading days: planted outliers, quiet weekdays and the reference SQL."""

import datetime as dt

import pytest

from readerlens.operators.unusual_days import unusual_reading_days
from readerlens.plans import students
from tests.compare import assert_same


def test_planted_days_are_found_and_quiet_fridays_are_not(spark):
    """Made-up series: 100 activities a day and a few more, none on Fridays, one day without and one with far too many."""
    first = dt.date(2025, 3, 1)
    days = [first + dt.timedelta(days=i) for i in range(120)]
    busy, empty = days[40], days[75]
    counts = {d: 100 + i % 5 for i, d in enumerate(days) if d.weekday() != 4}
    counts[busy] = 400
    del counts[empty]
    rows = [(gov, d, n) for gov in (1, None) for d, n in counts.items()]
    found = unusual_reading_days(spark.createDataFrame(rows, "gov_id int, activity_date date, activities long")).collect()
    assert len(found) == 240
    assert {(r.gov_id, r.activity_date) for r in found if r.unusual} == {(gov, d) for gov in (1, None) for d in (busy, empty)}


def test_no_activities_give_no_days(spark):
    assert unusual_reading_days(spark.createDataFrame([], "gov_id int, activity_date date, activities long")).count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_unusual_days_equal_reference_sql(spark, request, tables):
    con = request.getfixturevalue("duck001" if tables == "sf001" else "duck_odd")
    assert_same(students.unusual_reading_days(spark, request.getfixturevalue(tables)), con, students.UNUSUAL_READING_DAYS_SQL)
