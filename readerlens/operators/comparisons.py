"""Site figures side by side: two reporting windows, and two ways to count sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerlens.functions.rounding import ratio, round_half_away
from readerlens.functions.timeparts import utc_day_of_week, utc_hour
from readerlens.operators.models import PAGE_VIEW, SESSION_START, USER_ENGAGEMENT, is_event
from readerlens.operators.reports import report_executive_summary

SUMMARY_METRICS = ["total_active_users", "total_new_users", "total_sessions", "total_page_views",
                   "avg_engagement_minutes", "unique_content_pieces", "avg_sessions_per_user"]


def _summary_metrics(ev: DataFrame, value: str) -> DataFrame:
    """The executive summary as (metric, value) rows."""
    pairs = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias(value)) for m in SUMMARY_METRICS]
    return report_executive_summary(ev).select(F.inline(F.array(*pairs)))


def report_window_comparison(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Each executive summary figure in two windows of flat events, with its
    change in absolute terms and in percent of the previous value (NULL when that is 0)."""
    both = _summary_metrics(previous, "previous_value").join(_summary_metrics(current, "current_value"), "metric")
    change = F.col("current_value") - F.col("previous_value")
    return both.select(
        F.lit("WINDOW_COMPARISON").alias("report_type"), "metric", "previous_value", "current_value",
        round_half_away(change).alias("change"),
        round_half_away(ratio(change, F.col("previous_value")) * 100.0).alias("change_pct"),
    )


def _group(report: str, counted: Column, *keys: Column) -> Column:
    """The report group an event counts in, NULL when the report leaves the event out."""
    texts = [k.cast("string") for k in keys] + [F.lit(None).cast("string")] * (3 - len(keys))
    names = ["key_1", "key_2", "key_3"]
    return F.when(counted, F.struct(F.lit(report).alias("report"), *[t.alias(n) for t, n in zip(texts, names)]))


def session_count_audit(ev: DataFrame) -> DataFrame:
    """How far reports that count bare session ids are from sessions per user.

    Session ids are start times, so different users share them.  Per group of
    five reports: distinct session ids (as reported), distinct (user, session)
    pairs, and the difference.  Events are read once: each is reduced to the
    distinct (group, user, session) rows it takes part in before any shuffle.
    """
    time_events = F.col("event_name").isin(SESSION_START, PAGE_VIEW, USER_ENGAGEMENT)
    quality = _group("report_data_quality", F.lit(True))
    groups = F.array(
        _group("content_performance", is_event(PAGE_VIEW) & F.col("page_title").isNotNull(),
               F.col("page_title"), F.col("page_url")),
        _group("acquisition_analysis", F.col("acquisition_source").isNotNull(),
               F.col("acquisition_source"), F.col("acquisition_medium"), F.col("campaign_name")),
        _group("technology_stack", F.col("device_category").isNotNull(),
               F.col("device_category"), F.col("operating_system"), F.col("browser")),
        _group("report_time_of_day", time_events, utc_day_of_week("event_timestamp"), utc_hour("event_timestamp")),
        quality,
    )
    ids = ["user_pseudo_id", "session_id"]
    members = ev.select(*ids, F.explode(F.array_compact(groups)).alias("g")).select("g.*", *ids)
    # The data quality report has its row even without events.
    always = ev.sparkSession.range(1).select(
        quality.alias("g"), F.lit(None).cast("string").alias(ids[0]), F.lit(None).cast("long").alias(ids[1]),
    ).select("g.*", *ids)
    return (
        members.unionByName(always).distinct()
        .groupBy("report", "key_1", "key_2", "key_3")
        .agg(F.count_distinct("session_id").alias("reported_sessions"),
             F.count_if(F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull()).alias("user_sessions"))
        .withColumn("difference", F.col("user_sessions") - F.col("reported_sessions"))
    )
