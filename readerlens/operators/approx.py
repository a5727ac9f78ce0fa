"""Sketch-based figures for dashboards at scale.

Exact distinct counts need every (group, value) pair shuffled; these use
HyperLogLog and quantile sketches, which merge, so each task ships one small
sketch per group however many events it read.  The distinct-count sketches
start as short lists, so rarely viewed pages cost little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerlens.functions.classify import classify_channel, classify_content
from readerlens.functions.timeparts import utc_date
from readerlens.operators.models import PAGE_VIEW, is_event

# Distinct-count sketches have up to 2^14 buckets: a relative error below 1%,
# well inside 5% of the exact count.
SKETCH_BITS = 14
# Rank accuracy of the quantile summaries: 1/10000 of the rows.
QUANTILE_ACCURACY = 10_000


def _distinct_users(sketch_bits: int) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg("user_pseudo_id", sketch_bits))


def approx_daily_users(ev: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct identified users per UTC day."""
    return ev.groupBy(utc_date("event_timestamp").alias("activity_date")).agg(
        _distinct_users(sketch_bits).alias("approx_users"))


def approx_page_viewers(ev: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct identified viewers per exact page title."""
    return (ev.where(is_event(PAGE_VIEW) & F.col("page_title").isNotNull())
            .groupBy("page_title")
            .agg(_distinct_users(sketch_bits).alias("approx_viewers")))


def engagement_time_quantiles(ev: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact event counts and approximate median, 90th and 99th percentile of
    engagement milliseconds per content category of the page title."""
    rows = ev.where(F.col("engagement_time_msec").isNotNull() & F.col("page_title").isNotNull())
    q = F.percentile_approx("engagement_time_msec", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy(classify_content("page_title").alias("content_category"))
            .agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
            .select("content_category", "events",
                    F.col("_q")[0].cast("long").alias("p50_ms"),
                    F.col("_q")[1].cast("long").alias("p90_ms"),
                    F.col("_q")[2].cast("long").alias("p99_ms")))


def audience_summaries(ev: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """A sketch of the identified users of each day and acquisition channel.

    Theta sketches can be united and intersected later, so questions about
    audiences are answered from this small table without reading events again.
    """
    known = ev.where("event_date is not null and acquisition_source is not null and user_pseudo_id is not null")
    channel = classify_channel("acquisition_source", "acquisition_medium")
    return known.groupBy(F.col("event_date").alias("day"), channel.alias("channel")).agg(
        F.theta_sketch_agg("user_pseudo_id", sketch_bits).alias("users"))


def audience_overlap(summaries: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """How many users each two audiences share, where an audience is a channel's users of one month.

    ``summaries`` comes from :func:`audience_summaries`.  There are as many
    audiences as months times channels, a few hundred at most.
    """
    months = summaries.groupBy(F.trunc("day", "month").alias("month"), "channel").agg(F.theta_union_agg("users", sketch_bits).alias("users"))
    a, b = (months.select(*(F.col(c).alias(f"{c}_{side}") for c in months.columns)) for side in "ab")
    earlier = (F.col("month_a") < F.col("month_b")) | ((F.col("month_a") == F.col("month_b")) & (F.col("channel_a") < F.col("channel_b")))
    estimate = F.theta_sketch_estimate
    return a.join(b, earlier).select(
        "month_a", "channel_a", "month_b", "channel_b", estimate("users_a").alias("users_a"), estimate("users_b").alias("users_b"),
        estimate(F.theta_intersection("users_a", "users_b")).alias("shared"),
        estimate(F.theta_union("users_a", "users_b", sketch_bits)).alias("combined"))
