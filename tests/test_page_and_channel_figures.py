"""Page, channel and hourly figures of a few made-up events, worked out by hand."""

import datetime as dt

import pytest

from readerlens.operators import models as M
from readerlens.operators import reports as R

TEN = 1_704_621_600_000_000  # Sunday 7 January 2024, 10:00 UTC
HOUR = 3_600_000_000
SUNDAY = dt.date(2024, 1, 7)


@pytest.fixture(scope="module")
def ev(spark):
    """Two visitors share a session number; one event has no user, one no title, and one row comes with a NULL URL."""
    search = ("google", "organic")
    rows = [
        (TEN, "page_view", "u1", 1, "Library", "/a", 60_000, *search, None),
        (TEN, "page_view", "u1", 1, "Library", "/a", None, *search, None),
        (TEN, "page_view", "u2", 1, "Library", "/a", 120_000, *search, "spring"),
        (TEN, "page_view", None, None, "Library", None, 0, None, None, None),
        (TEN + HOUR, "page_view", "u1", 2, None, "/a", 30_000, *search, None),
        (TEN, "session_start", "u3", 3, "library ", "/a", None, "facebook", None, None),
        (TEN, "first_visit", "u1", 1, None, None, None, *search, None),
        (TEN, "session_start", "u1", 1, None, None, None, *search, None),
    ]
    return spark.createDataFrame(rows, "event_timestamp long, event_name string, user_pseudo_id string, session_id long, "
                                       "page_title string, page_url string, engagement_time_msec long, "
                                       "acquisition_source string, acquisition_medium string, campaign_name string")


def test_pages_and_their_share_of_the_audience(ev):
    content = M.content_performance(ev)
    assert sorted(map(tuple, content.collect()), key=str) == [
        ("Library", "/a", 3, 2, 1.0, 1, "Library"), ("Library", None, 1, 0, 0.0, 0, "Library")]
    assert {r.page_url: (r.unique_viewers, r.penetration_rate) for r in R.content_penetration(ev, content).collect()} == {
        "/a": (2, 100.0), None: (0, 0.0)}
    nobody = ev.where("event_name != 'session_start'")
    assert {r.penetration_rate for r in R.content_penetration(nobody, content).collect()} == {None}


def test_channels_with_and_without_a_campaign(ev):
    report = R.report_acquisition(M.acquisition_analysis(ev))
    assert {(r.acquisition_source, r.campaign_name): tuple(r)[1:2] + tuple(r)[5:] for r in report.collect()} == {
        ("google", None): ("Organic Search", 1, 1, 2, 3, 0.3, 2.0, 1.5),
        ("google", "spring"): ("Organic Search", 1, 0, 1, 1, 2.0, 1.0, 1.0),
        ("facebook", None): ("Organic Social", 1, 0, 1, 0, 0.0, 1.0, 0.0)}


def test_reading_per_hour(ev):
    assert set(map(tuple, M.reading_engagement(ev).collect())) == {
        ("u1", SUNDAY, 10, 1, 1, 2, 1.0, 1), ("u1", SUNDAY, 11, 1, 1, 1, 0.5, 0),
        ("u2", SUNDAY, 10, 1, 1, 1, 2.0, 1), (None, SUNDAY, 10, 1, 0, 1, 0.0, 1)}


def test_equally_popular_pages_come_by_title_and_address(spark, ev):
    """Ten views are too few, however long they last; three pages score 11.9 and two of them fit."""
    rows = [("B", "/b", 20, 3, 0.5), ("A", None, 17, 7, 0.5), ("A", "/z", 20, 3, 0.5), ("C", "/c", 10, 9, 99.0), ("D", "/d", 11, 5, 2.0)]
    content = spark.createDataFrame([(*r, "Other") for r in rows], "page_title string, page_url string, total_views long, "
                                    "unique_viewers long, avg_time_on_page_minutes double, content_category string")
    found = R.report_content_recommendations(ev, content, k=3).collect()
    assert [(r.page_title, r.unique_viewers, r.penetration_rate, r.content_popularity_score) for r in found] == [
        ("D", 5, 250.0, 17.9), ("A", 3, 150.0, 11.9), ("A", 7, 350.0, 11.9)]
