"""Audience breakdowns: geography, weekdays, dominant browsers, searches and downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerlens.functions.classify import classify_content, weekday_name
from readerlens.functions.params import first_param
from readerlens.functions.timeparts import utc_date, utc_day_of_week
from readerlens.operators.models import PAGE_VIEW, count_events, is_event, sum_minutes

GEO_LEVELS = ["continent", "country", "region", "city"]


def geo_engagement(ev: DataFrame) -> DataFrame:
    """Users, page views and engagement minutes per continent, country, region
    and city, with subtotals at every level of that hierarchy and a grand total.

    ``level`` is the number of geo columns a row is grouped by (4..0); a NULL
    geo value is an ordinary group, told apart from a subtotal by the level.
    One ``rollup`` aggregation: Spark expands each event once per level
    before the map-side partial aggregate.
    """
    grouped = ev.rollup(*GEO_LEVELS).agg(
        F.grouping_id(*GEO_LEVELS).alias("_gid"),
        F.count_distinct(F.col("user_pseudo_id")).alias("users"),
        count_events(PAGE_VIEW).alias("page_views"),
        sum_minutes().alias("engagement_minutes"),
    )
    # grouping_id sets one bit per rolled-up column; rollup only clears them from the left.
    level = F.lit(4) - F.bit_count(F.col("_gid")).cast("int")
    return grouped.select(level.cast("int").alias("level"), *GEO_LEVELS, "users", "page_views", "engagement_minutes")


def weekday_activity(raw: DataFrame) -> DataFrame:
    """Events per UTC weekday (1 = Sunday .. 7 = Saturday) with the weekday's name."""
    return (
        raw.groupBy(utc_day_of_week(F.col("event_timestamp")).alias("day_of_week"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select("day_of_week", weekday_name("day_of_week").alias("day_name"), "events")
    )


def kiosk_traffic_share(ev: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Browser ids whose events make up at least ``min_share`` of a UTC day.

    Shared kiosks and bots show up here.  Events are reduced to one row per
    (day, user) with map-side partial aggregation before any shuffle, and the
    day totals are a second small aggregate joined back on the day, so a
    dominant browser never puts its raw events into one task.
    """
    day = utc_date(F.col("event_timestamp")).alias("activity_date")
    per_user = ev.groupBy(day, "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.col("session_id")).alias("sessions"),
    )
    per_day = ev.groupBy(utc_date(F.col("event_timestamp")).alias("activity_date")).agg(F.count(F.lit(1)).alias("_day_events"))
    share = F.col("events") / F.col("_day_events")
    return (
        per_user.where(F.col("user_pseudo_id").isNotNull())
        .join(per_day, "activity_date")
        .withColumn("share", share)
        .where(F.col("share") >= F.lit(min_share))
        .select("activity_date", "user_pseudo_id", "events", "share", "sessions")
    )


def search_terms(raw: DataFrame) -> DataFrame:
    """Site search terms as typed (trimmed), with searches and distinct searchers."""
    term = F.trim(first_param("event_params", "search_term", "string_value"))
    return (
        raw.where(F.col("event_name") == "view_search_results")
        .select(term.alias("search_term"), "user_pseudo_id")
        .where(F.col("search_term").isNotNull() & (F.col("search_term") != ""))
        .groupBy("search_term")
        .agg(F.count(F.lit(1)).alias("searches"), F.count_distinct(F.col("user_pseudo_id")).alias("searchers"))
    )


def file_downloads(raw: DataFrame) -> DataFrame:
    """Downloads per file name and the content category of the page they came from."""
    title = first_param("event_params", "page_title", "string_value")
    rows = raw.where(F.col("event_name") == "file_download").select(
        first_param("event_params", "file_name", "string_value").alias("file_name"),
        F.when(title.isNotNull(), classify_content(title)).alias("content_category"),
        "user_pseudo_id",
    )
    return rows.groupBy("file_name", "content_category").agg(
        F.count(F.lit(1)).alias("downloads"), F.count_distinct(F.col("user_pseudo_id")).alias("users"))


def content_category_trends(ev: DataFrame) -> DataFrame:
    """Page views and distinct identified viewers per UTC day and content
    category of the viewed title, to see which sections of the site grow."""
    views = ev.where(is_event(PAGE_VIEW) & F.col("page_title").isNotNull())
    return views.groupBy(
        utc_date("event_timestamp").alias("activity_date"),
        classify_content("page_title").alias("content_category"),
    ).agg(
        F.count(F.lit(1)).alias("page_views"),
        F.count_distinct("user_pseudo_id").alias("viewers"),
    )


def language_breakdown(ev: DataFrame) -> DataFrame:
    """Users, sessions, page views and engagement minutes per browser language
    folded to its base code (``ar-EG``, ``AR-eg`` and ``ar`` all count as ``ar``)."""
    base = F.lower(F.trim(F.split(F.col("language"), "-").getItem(0)))
    return ev.groupBy(F.when(base != "", base).alias("language_code")).agg(
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_distinct("user_pseudo_id", "session_id").alias("sessions"),
        F.count_if(is_event(PAGE_VIEW)).alias("page_views"),
        (F.sum(F.coalesce(F.col("engagement_time_msec"), F.lit(0))) / 60000.0).alias("engagement_minutes"),
    )
