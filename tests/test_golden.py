"""Nine hand-built events with values worked out by hand, in both written and corrected forms."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from readerlens.config import ReportWindow
from readerlens.operators import models as M
from readerlens.operators import reports as R
from readerlens.operators.flatten import flatten_events
from readerlens.schema import RAW_EVENT_SCHEMA
from readerlens.sources.tables import scan_date_range

WINDOW = ReportWindow(start="20240101", end="20240128", as_of="2024-01-29 00:00:00")


def us(month, day, h, m, s):
    moment = dt.datetime(2024, month, day, h, m, int(s), int(round((s % 1) * 1e6)), tzinfo=dt.timezone.utc)
    return int(moment.timestamp()) * 1_000_000 + moment.microsecond


def row(user, t, name, session=None, title=None, url=None, ms=None, source=("(direct)", "(none)")):
    params = []
    if session is not None:
        params.append({"key": "ga_session_id", "value": {"string_value": None, "int_value": session}})
    if title is not None:
        params.append({"key": "page_title", "value": {"string_value": title, "int_value": None}})
    if url is not None:
        params.append({"key": "page_location", "value": {"string_value": url, "int_value": None}})
    if ms is not None:
        params.append({"key": "engagement_time_msec", "value": {"string_value": None, "int_value": ms}})
    day = dt.datetime.fromtimestamp(t / 1e6, dt.timezone.utc).strftime("%Y%m%d")
    device = {"category": "desktop", "operating_system": "Windows", "web_info": {"browser": "Chrome"},
              "mobile_brand_name": None, "mobile_model_name": None, "language": None, "screen_resolution": None}
    return (day, day, t, name, user, device, None, {"source": source[0], "medium": source[1], "name": None}, params)


@pytest.fixture(scope="module")
def ev(spark):
    # Made-up visitors and pages for the test.
    rows = [
        row("u1", us(1, 7, 10, 0, 0.9), "first_visit", 100),
        row("u1", us(1, 7, 10, 0, 1.0), "session_start", 100),
        row("u1", us(1, 7, 10, 0, 30.0), "page_view", 100, "Library", "/a", 60000),
        row("u1", us(1, 7, 10, 2, 0.1), "page_view", 100, "Student login", "/b", 120000),
        row("u1", us(1, 8, 9, 0, 0.0), "session_start", 200),
        row("u2", us(1, 7, 10, 30, 0.0), "first_visit", 100),
        row("u2", us(1, 7, 10, 31, 0.0), "page_view", 100, "Library", "/c", 60000),
        row("u3", us(1, 8, 23, 0, 0.0), "user_engagement", None, "Library", "/a", 720000,
            source=("facebook", "referral")),
        row("u4", us(1, 29, 0, 0, 0.0), "page_view", 300, "Library", "/a", 60000),
    ]
    raw = spark.createDataFrame(rows, RAW_EVENT_SCHEMA)
    return flatten_events(scan_date_range(raw, WINDOW.start, WINDOW.end)).cache()


def test_sessions(ev):
    s = {(r.user_pseudo_id, r.session_id): r for r in M.user_sessions(ev).collect()}
    assert {k: r.session_duration_sec for k, r in s.items()} == {("u1", 100): 119, ("u1", 200): 0, ("u2", 100): 60}
    assert s[("u1", 100)].landing_page_title == "Student login"
    c = {(r.user_pseudo_id, r.session_id): r for r in M.user_sessions(ev, corrected=True).collect()}
    assert (c[("u1", 100)].landing_page_title, c[("u1", 100)].landing_page_url) == ("Library", "/a")


def test_segments(ev):
    seg = {r.user_pseudo_id: (r.user_segment, r.engagement_score) for r in M.user_segmentation(ev).collect()}
    assert seg == {"u1": ("Inactive", 27.5), "u2": ("One-Time Visitor", 13.5), "u3": ("Casual Reader", 16.5)}
    cor = {r.user_pseudo_id: r.engagement_score for r in M.user_segmentation(ev, corrected=True).collect()}
    assert cor == {"u1": 11.7, "u2": 5.74, "u3": 7.02}


def test_segment_means_per_event_and_per_user(ev):
    """A made-up fifth visitor with one event of four minutes joins u2, who has two events and one minute in all."""
    fifth = ev.where("user_pseudo_id = 'u2' and event_name = 'page_view'").withColumn("user_pseudo_id", F.lit("u5")).withColumn(
        "engagement_time_msec", F.lit(240_000).cast("long"))
    for corrected, minutes in ((False, 2.0), (True, 2.5)):
        found = {r.user_segment: r for r in R.report_user_segments(ev.union(fifth), corrected=corrected).collect()}
        r = found["One-Time Visitor"]
        assert (r.segment_size, r.avg_active_days, r.avg_sessions, r.avg_engagement_minutes, r.acquisition_channels) == (2, 1.0, 1.0, minutes, 1)
        r = found["Inactive"]
        assert (r.segment_size, r.avg_active_days, r.avg_sessions, r.avg_engagement_minutes, r.avg_engagement_score) == (1, 2.0, 2.0, 3.0, 27.5)


def test_executive_summary(ev):
    r = R.report_executive_summary(ev).first()
    assert (r.total_active_users, r.total_new_users, r.total_sessions, r.total_page_views) == (3, 2, 2, 5)
    assert (r.avg_engagement_minutes, r.unique_content_pieces, r.avg_sessions_per_user) == (2.73, 2, 0.67)
    c = R.report_executive_summary(ev, corrected=True).first()
    assert (c.total_sessions, c.total_page_views, c.avg_engagement_minutes, c.avg_sessions_per_user) == (3, 3, 2.0, 1.0)


def test_platform(ev):
    r = R.report_platform_performance(ev).first()
    assert (r.active_users, r.total_sessions, r.avg_session_minutes) == (2, 2, 1.42)
    assert (r.total_engagement_hours, r.device_performance_score) == (4.0, 49.5)
    c = R.report_platform_performance(ev, corrected=True).first()
    assert (c.total_sessions, c.avg_session_minutes, c.total_engagement_hours) == (3, 0.99, 0.07)


def test_content_and_retention(ev):
    content = M.content_performance(ev)
    rows = R.report_content_performance(ev, content, WINDOW).collect()
    assert len(rows) == 2
    assert {r.page_title: r.seconds_since_last_view for r in rows} == {"Library": 1_731_600, "Student login": 1_864_680}
    # Both addresses of the library page have one view of a minute, so they share a row.
    assert {r.page_title: (r.total_views, r.unique_viewers, r.avg_time_minutes, r.views_per_user) for r in rows} == {
        "Library": (1, 1, 1.0, 1.0), "Student login": (1, 1, 2.0, 1.0)}
    cohorts = M.user_retention_cohorts(M.user_first_visit(ev), M.user_daily_activity(ev))
    r = R.report_retention(cohorts, WINDOW).first()
    assert (str(r.cohort_date), r.cohort_size, r.day_1_retention, r.day_7_retention, r.day_30_retention) == (
        "2024-01-07", 2, 50.0, 0.0, 0.0)
    c = R.report_retention(cohorts, WINDOW, corrected=True).first()
    assert (c.day_7_retention, c.day_30_retention) == (0.0, None)


def test_daily_and_time_of_day(ev):
    d = {str(r.activity_date): (r.daily_active_users, r.daily_new_users, r.daily_sessions, r.daily_page_views,
                                r.engaged_readers) for r in R.report_daily_trends(ev).collect()}
    assert d == {"2024-01-07": (2, 2, 2, 3, 2), "2024-01-08": (2, 0, 1, 0, 1)}
    t = {(r.day_name, r.hour_of_day): (r.active_readers, r.total_sessions, r.page_views, r.avg_engagement_minutes)
         for r in R.report_time_of_day(ev).collect()}
    assert t == {("Sunday", 10): (2, 1, 3, 1.0), ("Monday", 9): (1, 1, 0, 0.0), ("Monday", 23): (1, 0, 0, 12.0)}


def test_lifetime_value_and_quality(ev):
    ltv = {r.user_segment: r.predicted_ltv_score
           for r in R.report_lifetime_value(M.user_lifetime_metrics(ev, WINDOW.end_date)).collect()}
    assert ltv == {"Inactive": 13.75, "Casual Reader": 12.75, "One-Time Visitor": 8.75}
    q = R.report_data_quality(ev).first()
    assert (q.total_events, q.distinct_users, q.distinct_sessions, q.pct_missing_engagement_time) == (8, 3, 2, 50.0)
    assert R.report_content_recommendations(ev, M.content_performance(ev)).count() == 0
