"""Overlapping audiences, time until visitors return and sessions open at once: hand-worked rows and reference SQL."""

import datetime as dt

import pytest

from readerlens.operators import approx
from readerlens.operators.returning import peak_concurrent_sessions, time_to_return
from readerlens.plans import audience
from tests.compare import assert_same, duck_rows, spark_rows


@pytest.mark.parametrize("job, sql", [(audience.time_to_return, audience.TIME_TO_RETURN_SQL),
                                      (audience.peak_concurrent_sessions, audience.PEAK_CONCURRENT_SESSIONS_SQL)])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_jobs_equal_reference_sql(spark, request, job, sql, tables):
    con = request.getfixturevalue("duck001" if tables == "sf001" else "duck_odd")
    assert_same(job(spark, request.getfixturevalue(tables)), con, sql)


def test_overlap_is_close_to_exact_counts(spark, sf001, duck001):
    found = {r[:4]: r[4:] for r in spark_rows(audience.audience_overlap(spark, sf001))}
    _, exact = duck_rows(duck001, audience.AUDIENCE_OVERLAP_SQL)
    assert found.keys() == {r[:4] for r in exact} and len(found) > 20
    for *names, users_a, users_b, shared, combined in exact:
        got = found[tuple(names)]
        for estimate, count, whole in zip(got, (users_a, users_b, shared, combined), (users_a, users_b, combined, combined), strict=True):
            assert abs(estimate - count) <= max(2, 0.05 * whole)


def test_overlap_of_audiences_larger_than_a_sketch(spark):
    """Made-up users 0 to 59,999 in September and 40,000 to 99,999 in October."""
    ev = spark.range(120_000).selectExpr(
        "if(id < 60000, date'2025-09-03', date'2025-10-05') event_date", "cast(if(id < 60000, id, id - 20000) as string) user_pseudo_id",
        "'google' acquisition_source", "'organic' acquisition_medium")
    (r,) = approx.audience_overlap(approx.audience_summaries(ev)).collect()
    assert (r.month_a, r.month_b, r.channel_a) == (dt.date(2025, 9, 1), dt.date(2025, 10, 1), "Organic Search")
    for estimate, exact, whole in ((r.users_a, 60_000, 60_000), (r.users_b, 60_000, 60_000), (r.shared, 20_000, 100_000), (r.combined, 100_000, 100_000)):
        assert abs(estimate - exact) <= 0.05 * whole


def test_recent_visitors_are_not_counted_as_lost(spark):
    """Made-up waits: of five visitors two return after a day, one after three; two were observed for one and for five days."""
    waits = [("u1", "Email", True, 1), ("u2", "Email", True, 1), ("u3", "Email", True, 3), ("u4", "Email", False, 1), ("u5", "Email", False, 5),
             ("u6", None, True, 2)]
    rows = time_to_return(spark.createDataFrame(waits, "user_pseudo_id string, channel_group string, returned boolean, days int")).collect()
    assert sorted((tuple(r) for r in rows), key=str) == [("Email", 1, 5, 2, 0.6), ("Email", 3, 2, 1, 0.3), (None, 2, 1, 1, 0.0)]


def test_sessions_that_touch_are_open_together(spark):
    day = dt.datetime(2025, 10, 1)
    sessions = [(0, 10), (10, 20), (50, 70), (55, 55), (56, 58)]  # made-up minutes
    rows = [(day + dt.timedelta(minutes=a), day + dt.timedelta(minutes=b)) for a, b in sessions]
    found = peak_concurrent_sessions(spark.createDataFrame(rows, "session_start timestamp, session_end timestamp")).orderBy("hour_start").collect()
    assert [tuple(r) for r in found] == [(day, 5, 2, day + dt.timedelta(minutes=10)),
                                         (day + dt.timedelta(hours=1), 1, 1, day + dt.timedelta(hours=1))]
