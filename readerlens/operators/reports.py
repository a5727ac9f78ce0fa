"""The eleven overview reports.

Each report is a DataFrame whose first column, ``report_type``, names it.
Where the published report joins events to a model only to count each event
once per matching model row, the join is replaced by a per-key weight or a
pre-aggregate so that no event-sized relation is multiplied or shuffled by a
hot page title (see each function).  Results are the published figures; the
``corrected`` options give the intended ones where the published formula
measures something else than its name says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from readerlens.config import DEFAULT_WINDOW, ReportWindow
from readerlens.functions.classify import weekday_name
from readerlens.functions.rounding import ratio, round_half_away
from readerlens.functions.scores import score_content_popularity, score_device, score_lifetime_value
from readerlens.functions.timeparts import utc_day_of_week, utc_hour, whole_seconds
from readerlens.operators import models as M
from readerlens.operators.models import (
    FIRST_VISIT, PAGE_VIEW, SESSION_START, USER_ENGAGEMENT,
    count_events, is_event, mean_minutes, ms0,
)

r2 = round_half_away


def _tag(name: str):
    return F.lit(name).alias("report_type")


# --- executive summary ------------------------------------------------------

def report_executive_summary(ev: DataFrame, corrected: bool = False) -> DataFrame:
    """One row of site totals.

    As published, events are left-joined to the page table on the title, so an
    event repeats once per URL its title has; that inflates views and weights
    the mean engagement.  The same figures come from per-title partial sums
    weighted by the title's URL count ``w`` (1 when unmatched): views are the
    sum of ``w`` over page views and the mean is ``sum(w*ms) / sum(w)``.
    One grouping per title yields both the partial sums and ``w``, and the
    weighted totals enter as one scalar subquery, so nothing is joined and
    only title-sized rows are shuffled however many titles or events there
    are.  With ``corrected=True`` each event counts once and sessions are
    (user, session) pairs.
    """
    titles_seen = F.count_distinct(F.when(is_event(PAGE_VIEW) & F.col("page_title").isNotNull(), F.col("page_title")))
    users = F.count_distinct(F.col("user_pseudo_id"))
    if corrected:
        sessions = F.count_distinct(F.col("user_pseudo_id"), F.col("session_id"))
        agg = ev.agg(
            users.alias("total_active_users"),
            F.count_distinct(F.when(is_event(FIRST_VISIT), F.col("user_pseudo_id"))).alias("total_new_users"),
            sessions.alias("total_sessions"),
            count_events(PAGE_VIEW).alias("total_page_views"),
            F.avg(ms0()).alias("_mean_ms"),
            titles_seen.alias("unique_content_pieces"),
        )
    else:
        titled_view = is_event(PAGE_VIEW) & F.col("page_title").isNotNull()
        per_title = ev.groupBy("page_title").agg(
            count_events(PAGE_VIEW).alias("_views"),
            F.sum(ms0()).alias("_ms"),
            F.count(F.lit(1)).alias("_rows"),
            F.count_distinct(F.when(titled_view, F.coalesce(F.col("page_url"), F.lit(""))),
                             F.when(titled_view, F.col("page_url").isNull())).alias("_urls"),
        )
        # A title without page views matches no page row and counts once.
        w = F.greatest(F.col("_urls"), F.lit(1))
        weighted = per_title.agg(F.struct(
            F.sum(F.col("_views") * w).alias("views"),
            F.sum(F.col("_ms") * w).alias("ms"),
            F.sum(F.col("_rows") * w).alias("rows"),
        )).scalar()
        # The subquery is bound once as a struct column so it runs once; its
        # fields are read from that column.
        agg = ev.agg(
            users.alias("total_active_users"),
            F.count_distinct(F.when(is_event(FIRST_VISIT), F.col("user_pseudo_id"))).alias("total_new_users"),
            F.count_distinct(F.col("session_id")).alias("total_sessions"),
            titles_seen.alias("unique_content_pieces"),
        ).withColumn("_w", weighted).select(
            "*",
            F.coalesce(F.col("_w.views"), F.lit(0).cast("long")).alias("total_page_views"),
            (F.col("_w.ms") / F.col("_w.rows")).alias("_mean_ms"),
        )
    return agg.select(
        _tag("EXECUTIVE_SUMMARY"),
        "total_active_users", "total_new_users", "total_sessions", "total_page_views",
        r2(F.col("_mean_ms") / 60000.0).alias("avg_engagement_minutes"),
        "unique_content_pieces",
        r2(ratio(F.col("total_sessions"), F.col("total_active_users"))).alias("avg_sessions_per_user"),
    )


# --- platform performance ---------------------------------------------------

def report_platform_performance(ev: DataFrame, corrected: bool = False) -> DataFrame:
    """Usage per device category, OS and browser.

    As published, events are inner-joined to their session (for its duration)
    and to the device table (for its score), so events with a NULL user,
    session, category, OS or browser drop out, and the mean session length is
    weighted by events.  Here events are reduced once to one row per
    (user, session, device triple) with an event count ``n``; the session's
    duration comes from a window over the session's reduced rows, and the
    event-weighted mean is ``sum(n * duration) / sum(n)``.  The device score
    comes from the same grouping over every reduced row with a category, as
    the device table does, while the report's figures count only the rows
    the joins keep; so events are read and shuffled once and everything
    after that is session-sized.

    ``corrected=True``: sessions are (user, session) pairs, the mean length is
    per session, and engagement is in hours.
    """
    keys = ["device_category", "operating_system", "browser"]
    reduced = ev.groupBy("user_pseudo_id", "session_id", *keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(ms0()).alias("ms"),
        F.min(F.col("event_timestamp")).alias("first_us"),
        F.max(F.col("event_timestamp")).alias("last_us"),
    )
    session = Window.partitionBy("user_pseudo_id", "session_id")
    identified = F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull()
    # Rows the published inner joins keep: a known session and a full device triple.
    kept = identified & F.col("operating_system").isNotNull() & F.col("browser").isNotNull()
    # A session's length spans all its events, with or without a device category.
    rows = reduced.withColumn(
        "duration_sec", M.whole_seconds_between(F.min("first_us").over(session), F.max("last_us").over(session))
    ).where(F.col("device_category").isNotNull())

    def when_kept(c: Column) -> Column:
        return F.when(kept, c)

    if corrected:
        sessions = F.count_distinct(when_kept(F.col("user_pseudo_id")), when_kept(F.col("session_id")))
        # Each (user, session) of the group once: its reduced row is unique per triple.
        mean_sec = F.avg(when_kept(F.col("duration_sec")))
        hours = F.sum(when_kept(F.col("ms"))) / 3_600_000.0
    else:
        sessions = F.count_distinct(when_kept(F.col("session_id")))
        mean_sec = F.sum(when_kept(F.col("n") * F.col("duration_sec"))) / F.sum(when_kept(F.col("n")))
        hours = F.sum(when_kept(F.col("ms"))) / 60000.0
    # One grouping gives the report's figures over the kept rows and the
    # device score of the technology table over every row with a category:
    # distinct users and bare session ids per triple, mean engagement per event.
    grouped = rows.groupBy(*keys).agg(
        F.count_if(kept).alias("_kept"),
        F.count_distinct(when_kept(F.col("user_pseudo_id"))).alias("active_users"),
        sessions.alias("total_sessions"),
        mean_sec.alias("_mean_sec"),
        hours.alias("_hours"),
        F.count_distinct("user_pseudo_id").alias("_u"),
        F.count_distinct("session_id").alias("_s"),
        (F.sum("ms") / F.sum("n")).alias("_mean_ms"),
    )
    return grouped.where(F.col("_kept") > 0).select(
        _tag("PLATFORM_PERFORMANCE"), *keys, "active_users", "total_sessions",
        r2(F.col("_mean_sec") / 60.0).alias("avg_session_minutes"),
        r2(F.col("_hours")).alias("total_engagement_hours"),
        score_device(F.col("_u"), F.col("_mean_ms"), F.col("_s")).alias("device_performance_score"),
    ).orderBy(F.desc("active_users"))


# --- acquisition ------------------------------------------------------------

def report_acquisition(acquisition: DataFrame) -> DataFrame:
    """Campaign report: the acquisition rows with sessions per user and pages
    per session, largest audience first."""
    return acquisition.select(
        _tag("ACQUISITION_ANALYSIS"), "channel_group", "acquisition_source", "acquisition_medium",
        "campaign_name", "total_users", "new_users", "total_sessions", "total_page_views",
        "avg_engagement_minutes",
        r2(ratio(F.col("total_sessions"), F.col("total_users"))).alias("sessions_per_user"),
        r2(ratio(F.col("total_page_views"), F.col("total_sessions"))).alias("pages_per_session"),
    ).orderBy(F.desc("total_users"))


# --- content ------------------------------------------------------------------

def report_content_performance(ev: DataFrame, content: DataFrame, window: ReportWindow = DEFAULT_WINDOW) -> DataFrame:
    """Page report with views per user and seconds since the title was last seen.

    URLs of a title whose figures are identical merge into one row.  The last
    sighting is the latest event of any name with that exact title, computed
    as a per-title maximum before the join, so the join is page-sized.
    """
    pages = content.select(
        "content_category", "page_title", "total_views", "unique_viewers", "avg_time_on_page_minutes",
    ).distinct()
    last_seen = ev.where(F.col("page_title").isNotNull()).groupBy("page_title").agg(F.max(F.col("event_timestamp")).alias("_last_us"))
    return pages.join(last_seen, "page_title").select(
        _tag("CONTENT_PERFORMANCE"), "content_category", "page_title", "total_views", "unique_viewers",
        r2(F.col("avg_time_on_page_minutes")).alias("avg_time_minutes"),
        r2(ratio(F.col("total_views"), F.col("unique_viewers"))).alias("views_per_user"),
        (F.lit(window.as_of_epoch_seconds).cast("long") - whole_seconds("_last_us")).alias("seconds_since_last_view"),
    ).orderBy(F.desc("total_views"))


def session_audience(ev: DataFrame):
    """Distinct identified users with a session start, as a scalar subquery column."""
    return ev.where(is_event(SESSION_START)).agg(F.count_distinct(F.col("user_pseudo_id"))).scalar()


def content_penetration(ev: DataFrame, content: DataFrame) -> DataFrame:
    """Share of the session-starting audience that viewed each page, in percent.

    The audience is a scalar subquery evaluated once.  Viewers need not have
    started a session, so rates above 100 occur.
    """
    audience = session_audience(ev)
    return content.select(
        "page_title", "page_url", "unique_viewers",
        r2(ratio(F.col("unique_viewers"), audience) * 100.0).alias("penetration_rate"),
    )


def report_content_recommendations(ev: DataFrame, content: DataFrame, k: int = 50,
                                   min_views: int = 10) -> DataFrame:
    """The ``k`` most popular pages with more than ``min_views`` views.

    Ties are broken by title, then URL with NULL last, so the cut is
    deterministic; Spark plans sort-and-limit as a per-partition top-k.
    """
    audience = session_audience(ev)
    scored = content.where(F.col("total_views") > min_views).select(
        _tag("CONTENT_RECOMMENDATIONS"), "content_category", "page_title", "unique_viewers",
        "avg_time_on_page_minutes",
        r2(ratio(F.col("unique_viewers"), audience) * 100.0).alias("penetration_rate"),
        score_content_popularity(F.col("total_views"), F.col("unique_viewers"),
                                 F.col("avg_time_on_page_minutes")).alias("content_popularity_score"),
        "page_url",
    )
    top = scored.orderBy(
        F.desc("content_popularity_score"), F.asc("page_title"), F.asc_nulls_last("page_url"),
    ).limit(k)
    return top.drop("page_url")


# --- retention ----------------------------------------------------------------

def report_retention(cohorts: DataFrame, window: ReportWindow = DEFAULT_WINDOW,
                     corrected: bool = False) -> DataFrame:
    """Share of each first-visit cohort active exactly N days later.

    Cohorts from ``cohort_lookback_days`` before the window start onwards.
    With ``corrected=True`` a share is NULL when the cohort's day N lies after
    the window's end date, since its users could not have returned yet.
    """
    recent = cohorts.where(F.col("cohort_date") >= F.lit(window.cohort_floor).cast("date"))
    aggs = [F.count_distinct(F.col("user_pseudo_id")).alias("cohort_size")]
    for n in window.retention_days:
        aggs.append(F.count_distinct(F.when(F.col("days_since_first_visit") == n, F.col("user_pseudo_id"))).alias(f"_back_{n}"))
    grouped = recent.groupBy("cohort_date").agg(*aggs)
    cols = [_tag("RETENTION_ANALYSIS"), "cohort_date", "cohort_size"]
    for n in window.retention_days:
        share = r2(ratio(F.col(f"_back_{n}"), F.col("cohort_size")) * 100.0)
        if corrected:
            observable = F.date_add(F.col("cohort_date"), n) <= F.lit(window.end_date).cast("date")
            share = F.when(observable, share)
        cols.append(share.alias(f"day_{n}_retention"))
    return grouped.select(*cols).orderBy(F.desc("cohort_date"))


# --- segments -----------------------------------------------------------------

def report_user_segments(ev: DataFrame, corrected: bool = False, activity: DataFrame | None = None) -> DataFrame:
    """Segment sizes, activity means and the number of acquisition sources.

    As published, the segment table is left-joined to the events, so each
    user's means are weighted by their event count.  Here each user row
    carries that count as a weight (1 for the NULL user, which matches no
    event), and the sources come from distinct (user, source) pairs, so no
    event-sized join is needed.  ``corrected=True`` weighs each user once.

    Users are read twice, for sizes and for sources; ``activity``, the stored
    result of ``user_activity``, spares working them out from events each time.
    """
    users = M.segment_users(M.user_activity(ev) if activity is None else activity)
    weight = F.when(F.col("user_pseudo_id").isNull(), F.lit(1)).otherwise(F.col("events")) if not corrected else F.lit(1)
    users = users.withColumn("_w", weight)

    def mean(c: str):
        return F.sum(F.col(c) * F.col("_w")) / F.sum("_w")

    sizes = users.groupBy("user_segment").agg(
        F.count_distinct(F.col("user_pseudo_id")).alias("segment_size"),
        mean("active_days").alias("_d"),
        mean("total_sessions").alias("_s"),
        mean("total_engagement_minutes").alias("_m"),
        mean("engagement_score").alias("_e"),
    )
    pairs = ev.where(F.col("user_pseudo_id").isNotNull() & F.col("acquisition_source").isNotNull()).select(
        "user_pseudo_id", "acquisition_source").distinct()
    sources = (
        pairs.join(users.where(F.col("user_pseudo_id").isNotNull()).select("user_pseudo_id", "user_segment"), "user_pseudo_id")
        .groupBy("user_segment")
        .agg(F.count_distinct("acquisition_source").alias("acquisition_channels"))
    )
    return sizes.join(sources, "user_segment", "left").select(
        _tag("USER_SEGMENTATION"), "user_segment", "segment_size",
        r2(F.col("_d")).alias("avg_active_days"),
        r2(F.col("_s")).alias("avg_sessions"),
        r2(F.col("_m")).alias("avg_engagement_minutes"),
        r2(F.col("_e")).alias("avg_engagement_score"),
        F.coalesce(F.col("acquisition_channels"), F.lit(0).cast("long")).alias("acquisition_channels"),
    ).orderBy(F.desc("segment_size"))


# --- daily trends ---------------------------------------------------------------

def report_daily_trends(ev: DataFrame, corrected: bool = False) -> DataFrame:
    """Daily series with ratios and engaged readers, oldest day first.

    Engaged readers are the distinct users with a page view or engagement
    event that day, which the daily model already counts, so the published
    join to the hourly reading table is not needed.
    """
    daily = M.daily_metrics(ev, corrected)
    return daily.select(
        _tag("DAILY_TRENDS"), "activity_date", "daily_active_users", "daily_new_users",
        "daily_sessions", "daily_page_views", "avg_engagement_minutes",
        r2(ratio(F.col("daily_sessions"), F.col("daily_active_users"))).alias("sessions_per_user"),
        r2(ratio(F.col("daily_page_views"), F.col("daily_sessions"))).alias("pages_per_session"),
        F.col("engaged_users").alias("engaged_readers"),
    ).orderBy("activity_date")


# --- time of day ----------------------------------------------------------------

def report_time_of_day(ev: DataFrame) -> DataFrame:
    """Activity per UTC weekday and hour over session starts, page views and
    engagement events, ordered by weekday then hour."""
    return (
        ev.where(F.col("event_name").isin(SESSION_START, PAGE_VIEW, USER_ENGAGEMENT))
        .groupBy(utc_hour(F.col("event_timestamp")).alias("hour_of_day"), utc_day_of_week(F.col("event_timestamp")).alias("day_of_week"))
        .agg(
            F.count_distinct(F.col("user_pseudo_id")).alias("active_readers"),
            F.count_distinct(F.col("session_id")).alias("total_sessions"),
            count_events(PAGE_VIEW).alias("page_views"),
            mean_minutes().alias("_minutes"),
        )
        .select(
            _tag("TIME_ANALYSIS"), "hour_of_day", "day_of_week", "active_readers", "total_sessions",
            "page_views", r2(F.col("_minutes")).alias("avg_engagement_minutes"),
            weekday_name("day_of_week").alias("day_name"),
        )
        .orderBy("day_of_week", "hour_of_day")
    )


# --- lifetime value ---------------------------------------------------------------

def report_lifetime_value(lifetime: DataFrame) -> DataFrame:
    """Per segment: users, mean tenure, engagement and titles, and a weighted
    lifetime-value score from the unrounded means; best segment first."""
    g = lifetime.groupBy("user_segment").agg(
        F.count(F.lit(1)).alias("users_in_segment"),
        F.avg("user_tenure_days").alias("_tenure"),
        F.avg("total_engagement_minutes").alias("_minutes"),
        F.avg("unique_content_viewed").alias("_titles"),
        F.avg("engagement_score").alias("_score"),
    )
    return g.select(
        _tag("LIFETIME_VALUE"), "user_segment", "users_in_segment",
        r2(F.col("_tenure")).alias("avg_tenure_days"),
        r2(F.col("_minutes")).alias("avg_total_engagement"),
        r2(F.col("_titles")).alias("avg_content_consumed"),
        score_lifetime_value(F.col("_score"), F.col("_tenure"), F.col("_titles"),
                             F.col("_minutes")).alias("predicted_ltv_score"),
    ).orderBy(F.desc("predicted_ltv_score"))


# --- data quality ---------------------------------------------------------------------

def report_data_quality(ev: DataFrame) -> DataFrame:
    """One row of event totals and missing-value counts."""
    return ev.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct(F.col("user_pseudo_id")).alias("distinct_users"),
        F.count_distinct(F.col("session_id")).alias("distinct_sessions"),
        F.count_if(F.col("event_name").isNull()).alias("missing_event_names"),
        F.count_if(F.col("device_category").isNull()).alias("missing_device_info"),
        F.count_if(F.col("acquisition_source").isNull()).alias("missing_acquisition_data"),
        F.count_if(F.col("engagement_time_msec").isNull()).alias("_missing_ms"),
    ).select(
        _tag("DATA_QUALITY"), "total_events", "distinct_users", "distinct_sessions",
        "missing_event_names", "missing_device_info", "missing_acquisition_data",
        r2(ratio(F.col("_missing_ms"), F.col("total_events")) * 100.0).alias("pct_missing_engagement_time"),
    )


def cohort_retention_curve(cohorts: DataFrame, window: ReportWindow = DEFAULT_WINDOW,
                           max_day: int = 30) -> DataFrame:
    """Share of each first-visit cohort with a session start on every day
    0..``max_day`` after the first visit, one row per cohort and day, with 0
    where nobody came back.

    Days after the window's end date are left out rather than shown as 0,
    since the cohort's users could not have returned yet.  Cohort sizes are a
    per-cohort aggregate joined back on the cohort date, a table of one row
    per day.
    """
    recent = cohorts.where(F.col("cohort_date") >= F.lit(window.cohort_floor).cast("date"))
    sizes = recent.groupBy("cohort_date").agg(F.count_distinct("user_pseudo_id").alias("cohort_size"))
    active = (
        recent.where(F.col("days_since_first_visit").between(0, max_day)
                     & (F.col("activity_date") <= F.lit(window.end_date).cast("date")))
        .groupBy("cohort_date", "days_since_first_visit")
        .agg(F.count_distinct("user_pseudo_id").alias("active_users"))
    )
    last_day = F.least(F.lit(max_day), F.datediff(F.lit(window.end_date).cast("date"), "cohort_date"))
    days = sizes.where(last_day >= 0).withColumn("days_since_first_visit", F.explode(F.sequence(F.lit(0), last_day)))
    complete = days.join(active, ["cohort_date", "days_since_first_visit"], "left").fillna(0, ["active_users"])
    return complete.select(
        "cohort_date", "days_since_first_visit", "cohort_size", "active_users",
        r2(ratio(F.col("active_users"), F.col("cohort_size")) * 100.0).alias("retention_pct"),
    )
