"""Jobs about students, readers and institutions: against their SQL, and on rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from readerlens.operators import comparisons, institutions, reading_habits, sign_ins
from readerlens.plans import audience, students
from readerlens.streaming import participation
from tests.compare import assert_same

CASES = [
    (students.educator_involvement, students.EDUCATOR_INVOLVEMENT_SQL),
    (students.institution_scorecard, students.INSTITUTION_SCORECARD_SQL),
    (students.student_reading_habits, students.STUDENT_READING_HABITS_SQL),
    (students.monthly_reader_return, students.MONTHLY_READER_RETURN_SQL),
    (students.student_web_engagement, students.STUDENT_WEB_ENGAGEMENT_SQL),
    (students.stream_reading_participation, students.STREAM_READING_PARTICIPATION_SQL),
    (audience.session_count_audit, audience.SESSION_COUNT_AUDIT_SQL),
]
FLAT = ("user_pseudo_id string, session_id long, event_timestamp long, event_name string, page_title string, "
        "page_url string, engagement_time_msec long, acquisition_source string, acquisition_medium string, "
        "campaign_name string, device_category string, operating_system string, browser string")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_equals_sql(spark, request, folder, job, sql):
    con = request.getfixturevalue({"sf001": "duck001", "odd": "duck_odd"}[folder])
    assert_same(job(spark, request.getfixturevalue(folder)), con, sql)


def _event(user, session, at, name="page_view", title="Library", ms=60_000, source="(direct)", medium="(none)"):
    """A made-up event, ``at`` seconds after the epoch."""
    return user, session, at * 1_000_000, name, title, "/a", ms, source, medium, None, "mobile", None, None


def _sign_in(spark, *rows):
    """Made-up sign-ins: (login, student, browser, seconds after the epoch)."""
    table = spark.createDataFrame(rows, "login_id long, student_id long, user_pseudo_id string, at long")
    return table.select("login_id", "student_id", "user_pseudo_id", F.timestamp_seconds("at").alias("logged_in_at"))


def test_events_belong_to_the_latest_sign_in_of_their_session(spark):
    day = 86_400
    ev = spark.createDataFrame([
        _event("shared", 1, 100), _event("shared", 1, 200), _event("shared", 1, 300), _event("shared", 1, day),
        _event("shared", 2, 250), _event("shared", None, 260), _event(None, 1, 270), _event("other", 1, 200),
    ], FLAT)
    logins = _sign_in(spark, (1, 10, "shared", 99), (2, 20, "shared", 200), (3, 30, "shared", 200),
                      (4, 40, "shared", 301), (4, 40, "shared", 301), (5, 50, None, 100))
    rows = {r.student_id: (r.events, r.sessions) for r in sign_ins.student_web_engagement(ev, logins).collect()}
    assert rows == {None: (5, 3), 30: (2, 1), 40: (1, 1)}


def test_windows_side_by_side(spark):
    one = spark.createDataFrame([_event("a", 1, 100)], FLAT)
    two = spark.createDataFrame([_event("a", 1, 100), _event("b", 2, 100), _event("b", 3, 100, ms=0)], FLAT)
    rows = {r.metric: r for r in comparisons.report_window_comparison(one, two).collect()}
    assert len(rows) == 7
    views, minutes = rows["total_page_views"], rows["avg_engagement_minutes"]
    assert (views.previous_value, views.current_value, views.change, views.change_pct) == (1.0, 3.0, 2.0, 200.0)
    assert (minutes.previous_value, minutes.current_value, minutes.change, minutes.change_pct) == (1.0, 0.67, -0.33, -33.0)
    assert rows["total_new_users"].change_pct is None
    back = {r.metric: r.change for r in comparisons.report_window_comparison(two, one).collect()}
    assert back == {m: -r.change for m, r in rows.items()}
    assert comparisons.report_window_comparison(one.limit(0), two).where(
        "metric = 'avg_engagement_minutes'").first().change is None


def test_a_run_of_months_spans_the_new_year(spark):
    days = [dt.date(2024, 11, 30), dt.date(2024, 12, 1), dt.date(2025, 1, 31), dt.date(2025, 1, 2), dt.date(2025, 4, 1)]
    rows = [(i, 1, day, True) for i, day in enumerate(days)] + [(9, 2, days[0], False)]
    activities = spark.createDataFrame(rows, "activity_id long, student_id long, activity_date date, known boolean")
    habits = reading_habits.student_reading_habits(activities).collect()
    assert [tuple(r) for r in habits] == [(1, 5, 4, dt.date(2024, 11, 1), dt.date(2025, 4, 1), 3)]


def test_surplus_books_go_to_those_who_lack_them(spark):
    schools = spark.createDataFrame([(i, 1) for i in range(1, 6)] + [(6, None), (7, 2)], "institution_id long, gov_id int")
    pupils = spark.createDataFrame([(i * 10 + n, i) for i in range(1, 8) for n in range(2)],
                                   "student_id long, institution_id long")
    copies = {1: 9, 2: 0, 3: 7, 4: 1, 5: 3, 6: 100, 7: 50}
    books = spark.createDataFrame([(i, i, "delivered", "A", n) for i, n in copies.items()],
                                  "shipment_id long, institution_id long, status string, book_title string, copies int")
    # 20 copies for five schools of equal size: four each.
    plan = institutions.plan_book_transfers(schools, pupils, books).collect()
    assert sorted(tuple(r) for r in plan) == [(1, 1, 2, 4), (1, 1, 4, 1), (1, 3, 4, 2), (1, 3, 5, 1)]


def test_channels_count_visitors_and_the_students_behind_them(spark):
    ev = spark.createDataFrame([
        _event("a", 1, 100, title="Login"), _event("a", 1, 100), _event("b", 1, 100), _event("c", 1, 100, source=None),
        _event("b", 2, 100, source="news", medium="email"), _event(None, 1, 100)], FLAT)
    logins = _sign_in(spark, (1, 10, "a", 1), (2, 20, "b", 1), (3, 10, "b", 1), (4, 99, "b", 1))
    enrolled = spark.createDataFrame([(10, True), (20, None)], "student_id long, registered boolean")
    read = spark.createDataFrame([(1, 20), (1, 20), (2, 99)], "activity_id long, student_id long")
    rows = {r[0]: tuple(r)[1:] for r in sign_ins.campaign_conversion(ev, logins, enrolled, read).collect()}
    assert rows == {"Direct": (2, 1, 2, 1, 1, 50.0), "Email": (1, 0, 2, 1, 1, 100.0), None: (1, 0, 0, 0, 0, 0.0)}


def test_profiles_and_review_hold_every_activity(spark, odd, tmp_path):
    profiles = students.build_student_profiles(spark, odd, str(tmp_path))
    review = spark.read.parquet(f"{tmp_path}/review")
    total = sum(t.agg(F.sum("activities")).first()[0] for t in (profiles, review))
    assert total == spark.read.parquet(f"{odd}/reading_activities.parquet").select("activity_id").distinct().count()
    assert profiles.count() == spark.read.parquet(f"{odd}/students.parquet").select("student_id").distinct().count()


def test_double_submissions_count_once_across_batches_and_replays(spark, tmp_path):
    day = dt.date(2025, 3, 1)
    enrolled = spark.createDataFrame([(1, 5)], "student_id long, gov_id int")
    batches = [[(1, 1, day, 30), (2, 9, day, 700)], [(1, 1, day, 30), (3, 1, day, 20)], [(4, 1, day + dt.timedelta(1), None)]]
    for batch_id in (0, 1, 1, 2):
        batch = spark.createDataFrame(batches[batch_id], "activity_id long, student_id long, activity_date date, minutes int")
        participation.fold_activities(batch, batch_id, enrolled, str(tmp_path))
    rows = {tuple(r) for r in participation.result(spark, str(tmp_path)).collect()}
    assert rows == {(day, 5, 2, 1, 50), (day, None, 1, 1, 0), (day + dt.timedelta(1), 5, 1, 1, 0)}


def test_likely_participants_score_higher(spark, sf01):
    rows = students.predict_participation(spark, sf01).where("registered IS NOT NULL").toPandas()
    assert abs(rows.probability.mean() / rows.registered.mean() - 1) < 0.1
    held_out = rows[rows.held_out]
    assert 0.15 < len(held_out) / len(rows) < 0.25
    ranks, joined = held_out.probability.rank(), held_out.registered.astype(bool)
    n = joined.sum()
    assert (ranks[joined].sum() - n * (n + 1) / 2) / (n * (len(held_out) - n)) > 0.52
