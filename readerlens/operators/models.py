"""Analytical models over the flat event model.

Each model is one grouped aggregation of the flat events.  Spark plans the
exact distinct counts with an ``Expand`` and two aggregation levels, so each
distinct count is first reduced to (group, value) pairs with a map-side
partial aggregate before anything is shuffled by the group key alone; a hot
user or page therefore never sends its raw events to a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerlens.functions.classify import classify_channel, classify_content, classify_user_segment
from readerlens.functions.scores import score_device, score_engagement
from readerlens.functions.timeparts import (
    micros_to_timestamp, utc_date, utc_day_of_week, utc_hour,
)

PAGE_VIEW = "page_view"
USER_ENGAGEMENT = "user_engagement"
FIRST_VISIT = "first_visit"
SESSION_START = "session_start"



def ms0() -> Column:
    """Engagement milliseconds with a missing value counted as 0."""
    return F.coalesce(F.col("engagement_time_msec"), F.lit(0))


def is_event(name: str) -> Column:
    return F.col("event_name") == F.lit(name)


def count_events(name: str) -> Column:
    return F.count_if(is_event(name))


def mean_minutes() -> Column:
    return F.avg(ms0()) / 60000.0


def sum_minutes() -> Column:
    return F.sum(ms0()) / 60000.0


def whole_seconds_between(first_us: Column, last_us: Column) -> Column:
    """Whole seconds elapsed, truncated; both are epoch microseconds, last >= first."""
    delta = last_us - first_us
    return ((delta - F.pmod(delta, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")


def _date_lit(d: dt.date) -> Column:
    return F.lit(d).cast("date")


# --- sessions ---------------------------------------------------------------

def user_sessions(ev: DataFrame, corrected: bool = False) -> DataFrame:
    """One row per (user, exported session id): bounds, duration, counts, attributes.

    Rows without a session id are left out; a NULL user is a user of its own.
    Device, OS, source and landing page are each the greatest value in the
    session, chosen independently.  With ``corrected=True`` the landing title
    and URL both come from the earliest titled event, by the smallest
    (time, title, URL).
    """
    aggs = [
        F.min(F.col("event_timestamp")).alias("_first_us"),
        F.max(F.col("event_timestamp")).alias("_last_us"),
        F.count_distinct(F.col("event_name")).alias("unique_events"),
        count_events(PAGE_VIEW).alias("page_views"),
        count_events(USER_ENGAGEMENT).alias("engagement_events"),
        F.max("device_category").alias("device_category"),
        F.max("operating_system").alias("operating_system"),
        F.max("acquisition_source").alias("acquisition_source"),
    ]
    if corrected:
        landing = F.min(F.when(F.col("page_title").isNotNull(), F.struct(F.col("event_timestamp").alias("ts"), F.col("page_title").alias("t"), F.col("page_url").alias("u"))))
        aggs.append(landing.alias("_landing"))
        landing_cols = [F.col("_landing.t").alias("landing_page_title"), F.col("_landing.u").alias("landing_page_url")]
    else:
        aggs += [F.max("page_title").alias("landing_page_title"), F.max("page_url").alias("landing_page_url")]
        landing_cols = [F.col("landing_page_title"), F.col("landing_page_url")]
    grouped = ev.where(F.col("session_id").isNotNull()).groupBy("user_pseudo_id", "session_id").agg(*aggs)
    return grouped.select(
        "user_pseudo_id", "session_id",
        micros_to_timestamp("_first_us").alias("session_start"),
        micros_to_timestamp("_last_us").alias("session_end"),
        whole_seconds_between(F.col("_first_us"), F.col("_last_us")).alias("session_duration_sec"),
        "unique_events", "page_views", "engagement_events",
        "device_category", "operating_system", "acquisition_source",
        *landing_cols,
    )


# --- daily activity ---------------------------------------------------------

def daily_metrics(ev: DataFrame, corrected: bool = False) -> DataFrame:
    """Site activity per UTC day.

    As exported, ``daily_sessions`` counts user id and session id glued
    together as text and ``daily_new_users`` counts first-visit events.  With
    ``corrected=True`` sessions are distinct (user, session) pairs and new
    users are distinct users with a first visit that day.
    """
    if corrected:
        sessions = F.count_distinct(F.col("user_pseudo_id"), F.col("session_id"))
        new_users = F.count_distinct(F.when(is_event(FIRST_VISIT), F.col("user_pseudo_id")))
    else:
        sessions = F.count_distinct(F.concat(F.col("user_pseudo_id"), F.col("session_id").cast("string")))
        new_users = count_events(FIRST_VISIT)
    engaged = F.count_distinct(F.when(F.col("event_name").isin(PAGE_VIEW, USER_ENGAGEMENT), F.col("user_pseudo_id")))
    return (
        ev.groupBy(utc_date(F.col("event_timestamp")).alias("activity_date"))
        .agg(
            F.count_distinct(F.col("user_pseudo_id")).alias("daily_active_users"),
            sessions.alias("daily_sessions"),
            count_events(PAGE_VIEW).alias("daily_page_views"),
            new_users.alias("daily_new_users"),
            mean_minutes().alias("avg_engagement_minutes"),
            engaged.alias("engaged_users"),
        )
    )


# --- content and acquisition ------------------------------------------------

def content_performance(ev: DataFrame) -> DataFrame:
    """Per page (exact title and URL, a NULL URL being a page): views, viewers,
    mean time on page, sessions (bare session ids) and content category."""
    return (
        ev.where(is_event(PAGE_VIEW) & F.col("page_title").isNotNull())
        .groupBy("page_title", "page_url")
        .agg(
            F.count(F.lit(1)).alias("total_views"),
            F.count_distinct(F.col("user_pseudo_id")).alias("unique_viewers"),
            mean_minutes().alias("avg_time_on_page_minutes"),
            F.count_distinct(F.col("session_id")).alias("sessions_with_page"),
        )
        .withColumn("content_category", classify_content("page_title"))
    )


def acquisition_analysis(ev: DataFrame) -> DataFrame:
    """Per traffic source, medium and campaign: users, new users, sessions,
    views, mean engagement and channel group.  Rows without a source are left out."""
    return (
        ev.where(F.col("acquisition_source").isNotNull())
        .groupBy("acquisition_source", "acquisition_medium", "campaign_name")
        .agg(
            F.count_distinct(F.col("user_pseudo_id")).alias("total_users"),
            F.count_distinct(F.when(is_event(FIRST_VISIT), F.col("user_pseudo_id"))).alias("new_users"),
            F.count_distinct(F.col("session_id")).alias("total_sessions"),
            count_events(PAGE_VIEW).alias("total_page_views"),
            mean_minutes().alias("avg_engagement_minutes"),
        )
        .withColumn("channel_group", classify_channel("acquisition_source", "acquisition_medium"))
    )


# --- retention --------------------------------------------------------------

def user_first_visit(ev: DataFrame) -> DataFrame:
    """Each user's earliest UTC first-visit date (the NULL user is one row)."""
    return (
        ev.where(is_event(FIRST_VISIT))
        .groupBy("user_pseudo_id")
        .agg(F.min(F.col("event_timestamp")).alias("_first_us"))
        .select("user_pseudo_id", utc_date("_first_us").alias("first_visit_date"))
    )


def user_daily_activity(ev: DataFrame) -> DataFrame:
    """Distinct (user, UTC day) pairs with a session start."""
    return (
        ev.where(is_event(SESSION_START))
        .select("user_pseudo_id", utc_date(F.col("event_timestamp")).alias("activity_date"))
        .distinct()
    )


def user_retention_cohorts(first_visits: DataFrame, activity: DataFrame) -> DataFrame:
    """User-days on or after each user's first visit, with the offset in days.

    A left equi-join on the user with the date range kept in the join
    condition, so a user with no later activity keeps one row with NULL
    activity.  Both sides are at most one row per user-day, so the join is
    bounded by the number of active user-days, not events.
    """
    f = first_visits.alias("f")
    a = activity.alias("a")
    cond = (F.col("f.user_pseudo_id") == F.col("a.user_pseudo_id")) & (
        F.col("a.activity_date") >= F.col("f.first_visit_date"))
    return f.join(a, cond, "left").select(
        F.col("f.first_visit_date").alias("cohort_date"),
        F.col("f.user_pseudo_id").alias("user_pseudo_id"),
        F.col("a.activity_date").alias("activity_date"),
        F.datediff(F.col("a.activity_date"), F.col("f.first_visit_date")).alias("days_since_first_visit"),
    )


# --- devices and reading patterns ------------------------------------------

def technology_stack(ev: DataFrame) -> DataFrame:
    """Per device category, OS and browser (NULL OS or browser being groups):
    users, sessions, mean engagement, views and a device performance score."""
    return (
        ev.where(F.col("device_category").isNotNull())
        .groupBy("device_category", "operating_system", "browser")
        .agg(
            F.count_distinct(F.col("user_pseudo_id")).alias("unique_users"),
            F.count_distinct(F.col("session_id")).alias("total_sessions"),
            mean_minutes().alias("avg_engagement_minutes"),
            count_events(PAGE_VIEW).alias("total_page_views"),
            F.avg(ms0()).alias("_mean_ms"),
        )
        .withColumn("device_performance_score",
                    score_device(F.col("unique_users"), F.col("_mean_ms"), F.col("total_sessions")))
        .drop("_mean_ms")
    )


def reading_engagement(ev: DataFrame) -> DataFrame:
    """Per user, UTC date, hour and weekday: sessions, views, engagement
    minutes and distinct titles over page views and engagement events.
    (The ``daily_*`` names are kept from the site's reports; figures are hourly.)"""
    return (
        ev.where(F.col("event_name").isin(PAGE_VIEW, USER_ENGAGEMENT))
        .groupBy(
            "user_pseudo_id",
            utc_date(F.col("event_timestamp")).alias("engagement_date"),
            utc_hour(F.col("event_timestamp")).alias("hour_of_day"),
            utc_day_of_week(F.col("event_timestamp")).alias("day_of_week"),
        )
        .agg(
            F.count_distinct(F.col("session_id")).alias("daily_sessions"),
            count_events(PAGE_VIEW).alias("daily_page_views"),
            sum_minutes().alias("total_engagement_minutes"),
            F.count_distinct(F.col("page_title")).alias("unique_pages_viewed"),
        )
    )


# --- readers ------------------------------------------------------------------

def user_activity(ev: DataFrame) -> DataFrame:
    """Per-user totals every reader model derives from, in one aggregation:
    active days, sessions, views, engagement (as integer milliseconds and as
    minutes), distinct titles, first UTC day and event count."""
    return (
        ev.groupBy("user_pseudo_id")
        .agg(
            F.count_distinct(utc_date(F.col("event_timestamp"))).alias("active_days"),
            F.count_distinct(F.col("session_id")).alias("total_sessions"),
            count_events(PAGE_VIEW).alias("total_page_views"),
            F.sum(ms0()).alias("total_engagement_ms"),
            F.count_distinct(F.col("page_title")).alias("unique_content_viewed"),
            F.min(F.col("event_timestamp")).alias("_first_us"),
            F.count(F.lit(1)).alias("events"),
        )
        .withColumn("total_engagement_minutes", F.col("total_engagement_ms") / 60000.0)
        .withColumn("first_day", utc_date("_first_us"))
        .drop("_first_us")
    )


def user_engagement_metrics(ev: DataFrame, end_date: dt.date) -> DataFrame:
    """Per user: active days, sessions, views, engagement minutes, titles and
    days from the first UTC event day to ``end_date``."""
    return user_activity(ev).select(
        "user_pseudo_id", "active_days", "total_sessions", "total_page_views",
        "total_engagement_minutes", "unique_content_viewed",
        F.datediff(_date_lit(end_date), F.col("first_day")).alias("days_since_first_visit"),
    )


def segment_users(activity: DataFrame, corrected: bool = False) -> DataFrame:
    """Add the reader segment and engagement score to per-user activity rows."""
    d, s = F.col("active_days"), F.col("total_sessions")
    m, t = F.col("total_engagement_minutes"), F.col("unique_content_viewed")
    return activity.withColumns({
        "user_segment": classify_user_segment(d, m),
        "engagement_score": score_engagement(d, s, m, t, rescale_to_100=corrected),
    })


SEGMENTATION_COLUMNS = [
    "user_pseudo_id", "active_days", "total_sessions", "total_page_views",
    "total_engagement_minutes", "unique_content_viewed", "user_segment", "engagement_score",
]


def user_segmentation(ev: DataFrame, corrected: bool = False) -> DataFrame:
    """Each user's activity with a reader segment and an engagement score.

    The score is on a 0..235 point scale as published; ``corrected=True``
    rescales it to 0..100.
    """
    return segment_users(user_activity(ev), corrected).select(*SEGMENTATION_COLUMNS)


def user_lifetime_metrics(ev: DataFrame, end_date: dt.date, corrected: bool = False,
                          activity: DataFrame | None = None) -> DataFrame:
    """Per identified user: segment, score, minutes, days, sessions, titles and
    tenure in days from the first UTC event day to ``end_date``.  ``activity``
    is the stored result of ``user_activity``, if there is one."""
    return (
        segment_users(user_activity(ev) if activity is None else activity, corrected)
        .where(F.col("user_pseudo_id").isNotNull())
        .select(
            "user_pseudo_id", "user_segment", "engagement_score", "total_engagement_minutes",
            "active_days", "total_sessions", "unique_content_viewed",
            F.datediff(_date_lit(end_date), F.col("first_day")).alias("user_tenure_days"),
        )
    )
