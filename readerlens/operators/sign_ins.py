"""Site activity of students, known from their sign-ins on the site's portal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from readerlens.functions.classify import classify_channel, classify_content
from readerlens.functions.rounding import ratio
from readerlens.functions.timeparts import MICROS_PER_HOUR
from readerlens.operators.models import PAGE_VIEW, count_events, is_event, sum_minutes
from readerlens.operators.programme import distinct_activities

REGISTRATION = "Registration"
SESSION = ["user_pseudo_id", "session_id"]


def _hour() -> Column:
    return F.floor(F.col("event_timestamp") / F.lit(MICROS_PER_HOUR))


def with_student(ev: DataFrame, logins: DataFrame) -> DataFrame:
    """Events with the ``student_id`` of the latest sign-in on the same browser
    between the session's start and the event (ties: largest login id), else NULL.

    The latest sign-in before an event decides: if it precedes the session, so
    do all others.  It is looked up among the sign-ins of the same hour, or
    else taken from a summary with one row per browser and hour, so a shared
    browser's history is spread over tasks.
    """
    columns = ["user_pseudo_id", "session_id", "event_timestamp", "event_name", "page_title", "engagement_time_msec"]
    events = ev.select(*columns)
    in_session = F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull()
    at = F.unix_micros("logged_in_at")
    sign_ins = logins.where("user_pseudo_id IS NOT NULL").select(
        "user_pseudo_id", at.alias("event_timestamp"),
        F.struct(at.alias("at"), "login_id", "student_id").alias("login")).distinct()

    timeline = (events.where(in_session).withColumn("is_event", F.lit(True))
                .unionByName(sign_ins, allowMissingColumns=True).withColumn("hour", _hour()))
    until_now = Window.partitionBy("user_pseudo_id", "hour").orderBy("event_timestamp").rangeBetween(
        Window.unboundedPreceding, 0)
    hours = timeline.groupBy("user_pseudo_id", "hour").agg(F.max("login").alias("last_login"))
    before = Window.partitionBy("user_pseudo_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = hours.select("user_pseudo_id", "hour", F.max("last_login").over(before).alias("earlier_login"))
    starts = events.where(in_session).groupBy(*SESSION).agg(F.min("event_timestamp").alias("session_start"))

    latest = F.coalesce("login_so_far", "earlier_login")
    attributed = (
        timeline.withColumn("login_so_far", F.max("login").over(until_now)).where("is_event")
        .join(earlier, ["user_pseudo_id", "hour"]).join(starts, SESSION)
        .select(*columns, F.when(latest["at"] >= F.col("session_start"), latest["student_id"]).alias("student_id"))
    )
    return attributed.unionByName(events.where(~in_session), allowMissingColumns=True)


def student_web_engagement(ev: DataFrame, logins: DataFrame) -> DataFrame:
    """Events, sessions, page views, titles and minutes per student; the row
    with a NULL student holds everything that belongs to nobody."""
    return with_student(ev, logins).groupBy("student_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(*SESSION).alias("sessions"),
        count_events(PAGE_VIEW).alias("page_views"),
        F.count_distinct("page_title").alias("titles"),
        sum_minutes().alias("engagement_minutes"),
    )


def student_activity(activities: DataFrame, engagement: DataFrame) -> DataFrame:
    """Reading activities (cleaned) and web engagement of every student named in either."""
    read = activities.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("activities"),
        F.sum(F.when(F.col("plausible"), F.col("minutes"))).alias("reading_minutes"),
        F.min("activity_date").alias("first_activity"), F.max("activity_date").alias("last_activity"))
    web = engagement.where("student_id IS NOT NULL").select(
        "student_id", F.col("sessions").alias("web_sessions"), F.col("page_views").alias("web_page_views"),
        F.col("engagement_minutes").alias("web_minutes"))
    return read.join(web, "student_id", "full").fillna(
        0, ["activities", "reading_minutes", "web_sessions", "web_page_views", "web_minutes"])


def student_profiles(students: DataFrame, activity: DataFrame) -> DataFrame:
    """Every (cleaned) student with their activity, 0 where there is none."""
    counts = ["activities", "reading_minutes", "web_sessions", "web_page_views", "web_minutes"]
    return (students.select("student_id", "institution_id", "gov_id", "stage", "registered")
            .join(activity, "student_id", "left").fillna(0, counts))


def campaign_conversion(ev: DataFrame, logins: DataFrame, students: DataFrame, activities: DataFrame) -> DataFrame:
    """Per acquisition channel: visitors, those who saw a registration page, and
    the students who signed in on their browsers, took part and read.

    Visitors and students are counted apart and their figures added up per
    channel, so the browsers' events never meet the sign-ins.
    """
    channel = F.when(F.col("acquisition_source").isNotNull(),
                     classify_channel("acquisition_source", "acquisition_medium"))
    registration = is_event(PAGE_VIEW) & (classify_content("page_title") == REGISTRATION)
    visitors = (ev.where("user_pseudo_id IS NOT NULL").groupBy(channel.alias("channel_group"), "user_pseudo_id")
                .agg(F.bool_or(F.coalesce(registration, F.lit(False))).alias("saw_registration")))
    readers = distinct_activities(activities).select("student_id").distinct().withColumn("reads", F.lit(True))
    enrolled = students.select("student_id", "registered").join(readers, "student_id", "left")
    signed_in = (visitors.join(logins.select("user_pseudo_id", "student_id").distinct(), "user_pseudo_id")
                 .select("channel_group", "student_id").distinct().join(enrolled, "student_id"))
    counts = visitors.groupBy("channel_group").agg(
        F.count(F.lit(1)).alias("visitors"), F.count_if("saw_registration").alias("registration_viewers"),
    ).unionByName(signed_in.groupBy("channel_group").agg(
        F.count(F.lit(1)).alias("students"), F.count_if("registered").alias("participants"),
        F.count_if("reads").alias("readers")), allowMissingColumns=True)
    figures = ["visitors", "registration_viewers", "students", "participants", "readers"]
    return (counts.groupBy("channel_group").agg(*[F.coalesce(F.sum(f), F.lit(0)).cast("long").alias(f) for f in figures])
            .withColumn("readers_per_100_visitors", ratio(F.col("readers"), F.col("visitors")) * 100.0))
