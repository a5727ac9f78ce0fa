"""How long new visitors take to come back, and how many sessions the site serves at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readerlens.functions.classify import classify_channel
from readerlens.functions.timeparts import MICROS_PER_HOUR, micros_to_timestamp, utc_date
from readerlens.operators.models import FIRST_VISIT, is_event, user_daily_activity


def visitor_waits(ev: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """Days until each new visitor came back, per user.

    Visitors are users whose first visit lies from ``first`` to the day before
    ``end``; their channel is that of the first visit.  ``returned`` tells whether
    ``days`` is the wait until the next day with a session, or the days that a
    visitor without one was observed up to ``end``.
    """
    channel = F.when(F.col("acquisition_source").isNotNull(), classify_channel("acquisition_source", "acquisition_medium"))
    earliest = F.min(F.struct(F.col("event_timestamp").alias("at"), channel.isNull().alias("unknown"), channel.alias("channel_group")))
    visitors = (ev.where(is_event(FIRST_VISIT) & F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id").agg(earliest.alias("visit"))
                .select("user_pseudo_id", "visit.channel_group", utc_date("visit.at").alias("first_visit_date"))
                .where(F.col("first_visit_date").between(first, end - dt.timedelta(days=1))))
    active = user_daily_activity(ev).where(F.col("activity_date") <= F.lit(end)).withColumnRenamed("user_pseudo_id", "active_user")
    later = (F.col("user_pseudo_id") == F.col("active_user")) & (F.col("activity_date") > F.col("first_visit_date"))
    back = visitors.join(active, later, "left").groupBy("user_pseudo_id", "channel_group", "first_visit_date").agg(
        F.min("activity_date").alias("back"))
    return back.select("user_pseudo_id", "channel_group", F.col("back").isNotNull().alias("returned"),
                       F.datediff(F.coalesce("back", F.lit(end)), "first_visit_date").alias("days"))


def time_to_return(waits: DataFrame) -> DataFrame:
    """Share of visitors not yet back after each number of days, per channel.

    The product-limit estimate: visitors who were observed for a short time only
    count as long as they were observed, so recent ones aren't taken for lost.
    """
    days = waits.groupBy("channel_group", F.col("days").alias("day")).agg(F.count("*").alias("leaving"), F.count_if("returned").alias("returned"))
    from_day = Window.partitionBy("channel_group").orderBy(F.desc("day"))
    at_risk = days.withColumn("at_risk", F.sum("leaving").over(from_day)).where("returned > 0")
    staying = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.partitionBy("channel_group").orderBy("day"))
    return at_risk.select("channel_group", "day", "at_risk", "returned", staying.alias("not_returned_share"))


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """The most sessions open at one instant of each UTC hour, and when.

    ``sessions`` has ``session_start`` and ``session_end``, both included.  Each
    session is cut at full hours, so every hour is swept on its own: its openings
    and closings are added up instant by instant.
    """
    start, end = F.unix_micros("session_start"), F.unix_micros("session_end")
    hours = F.sequence(F.floor(start / MICROS_PER_HOUR), F.floor(end / MICROS_PER_HOUR))
    cut = sessions.select(start.alias("start"), end.alias("end"), F.explode(hours).alias("hour"))
    opened = F.greatest("start", F.col("hour") * MICROS_PER_HOUR)
    closed = F.when(F.col("end") < (F.col("hour") + 1) * MICROS_PER_HOUR, F.col("end"))
    moves = cut.select("hour", F.inline(F.array(
        F.struct(opened.alias("at"), F.lit(1).alias("opens"), F.lit(0).alias("closes")),
        F.struct(closed.alias("at"), F.lit(0).alias("opens"), F.lit(1).alias("closes"))))).where("at is not null")
    instants = moves.groupBy("hour", "at").agg(F.sum("opens").alias("opens"), F.sum("closes").alias("closes"))
    so_far = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    open_now = F.sum(F.col("opens") - F.col("closes")).over(so_far) + F.col("closes")  # those that end at this instant are still open
    peak = F.max(F.struct("open", (-F.col("at")).alias("earlier")))
    return (instants.withColumn("open", open_now).groupBy("hour").agg(F.sum("opens").alias("open_sessions"), peak.alias("peak"))
            .select(micros_to_timestamp(F.col("hour") * MICROS_PER_HOUR).alias("hour_start"), "open_sessions",
                    F.col("peak.open").alias("peak_sessions"), micros_to_timestamp(-F.col("peak.earlier")).alias("peak_at")))
