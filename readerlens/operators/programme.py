"""Enrolment analytics for the reading programme: students, educators, books, activities.

The enrolment exports are typed by hand, so records are first standardised
(governorate text resolved to the reference list, stages normalised, one row
per person) and only then counted.  The governorate list is a fixed reference
table of a few dozen rows; every other input is joined by key and left to the
optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from readerlens.functions.rounding import ratio

# The four education stages, in the spelling reports use.
STAGES: tuple[str, ...] = ("Primary", "Intermediate", "Secondary", "Technical")
OTHER_STAGE = "Other"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_place(text: Column | str) -> Column:
    """Comparable form of a governorate name typed on a form.

    Trimmed, lower-cased, without a trailing " governorate", and with the
    Arabic alef forms أ إ آ read as ا.
    """
    t = F.lower(F.trim(_col(text)))
    t = F.regexp_replace(t, r"\s+governorate$", "")
    return F.trim(F.translate(t, "أإآ", "ااا"))


def normalise_stage(text: Column | str) -> Column:
    """One of the four stages in their report spelling, else NULL."""
    t = F.lower(F.trim(_col(text)))
    expr = None
    for stage in STAGES:
        cond = t == F.lit(stage.lower())
        expr = F.when(cond, F.lit(stage)) if expr is None else expr.when(cond, F.lit(stage))
    return expr


def governorate_names(governorates: DataFrame) -> DataFrame:
    """(name_key, gov_id) for each governorate's English and Arabic names."""
    english = governorates.select(normalise_place("gov_name").alias("name_key"), "gov_id")
    arabic = governorates.select(normalise_place("gov_name_ar").alias("name_key"), "gov_id")
    return english.unionByName(arabic).distinct()


def _agreed(c: Column | str) -> Column:
    """The value when all non-NULL records agree on it, else NULL."""
    c = _col(c)
    return F.when(F.count_distinct(c) == 1, F.max(c))


def resolve_governorates(students: DataFrame, governorates: DataFrame) -> DataFrame:
    """Student records with ``gov_id`` resolved from their governorate text (NULL if unknown)."""
    names = governorate_names(governorates)
    keyed = students.withColumn("name_key", normalise_place("governorate"))
    return keyed.join(names, "name_key", "left").drop("name_key")


def clean_students(students: DataFrame, governorates: DataFrame) -> DataFrame:
    """One row per student: governorate resolved, stage normalised, records merged.

    ``registered`` is true when any record says so; institution, governorate,
    stage, grade and gender are kept when the student's records agree, else
    NULL, and a student whose records name different institutions is
    ``moved``.  Grouping by student id lets the map-side partial aggregate
    merge repeated records before the shuffle.
    """
    resolved = resolve_governorates(students, governorates).select(
        "student_id", "institution_id", "gov_id",
        normalise_stage("stage").alias("stage"), "grade",
        F.upper(F.col("gender")).alias("gender"), "registered",
    )
    return resolved.groupBy("student_id").agg(
        _agreed("institution_id").alias("institution_id"),
        _agreed("gov_id").alias("gov_id"),
        _agreed("stage").alias("stage"),
        _agreed("grade").alias("grade"),
        _agreed("gender").alias("gender"),
        F.bool_or("registered").alias("registered"),
        (F.count_distinct("institution_id") > 1).alias("moved"),
    ).select("student_id", "institution_id", "gov_id", "stage", "grade", "gender", "registered", "moved")


def unresolved_governorates(students: DataFrame, governorates: DataFrame) -> DataFrame:
    """Governorate texts that match no governorate, with their record counts, for review."""
    return (
        resolve_governorates(students, governorates)
        .where(F.col("governorate").isNotNull() & F.col("gov_id").isNull())
        .groupBy("governorate").agg(F.count(F.lit(1)).alias("records"))
    )


def distinct_educators(educators: DataFrame) -> DataFrame:
    """One row per educator id (repeated ids are copies) with the stage normalised."""
    return educators.dropDuplicates(["educator_id"]).withColumn("stage", normalise_stage("stage"))


def program_kpis(students: DataFrame, educators: DataFrame, institutions: DataFrame) -> DataFrame:
    """One row: enrolled students, participants, registration rate (percent),
    institutions and educators.  The institution and educator counts are
    scalar subqueries evaluated once."""
    n_institutions = institutions.agg(F.count_distinct("institution_id")).scalar()
    n_educators = educators.agg(F.count_distinct("educator_id")).scalar()
    return students.agg(
        F.count_distinct("student_id").alias("enrolled_students"),
        F.count_distinct(F.when(F.col("registered"), F.col("student_id"))).alias("participants"),
    ).select(
        "enrolled_students", "participants",
        (ratio(F.col("participants"), F.col("enrolled_students")) * 100.0).alias("registration_rate"),
        n_institutions.alias("institutions"),
        n_educators.alias("educators"),
    )


def regional_participation(clean: DataFrame) -> DataFrame:
    """Students, participants and registration rate per governorate, with dense
    ranks by participants and by rate (1 = largest).  The ranking window runs
    over the per-governorate result, at most one row per governorate."""
    g = clean.groupBy("gov_id").agg(
        F.count(F.lit(1)).alias("students"),
        F.count_if(F.col("registered")).alias("participants"),
    ).withColumn("rate", ratio(F.col("participants"), F.col("students")) * 100.0)
    return g.select(
        "gov_id", "students", "participants", "rate",
        F.dense_rank().over(Window.orderBy(F.desc("participants"))).alias("rank_by_participants"),
        F.dense_rank().over(Window.orderBy(F.desc("rate"))).alias("rank_by_rate"),
    )


def stage_distribution(clean: DataFrame, educators: DataFrame) -> DataFrame:
    """Count and share (percent of the population) of students and educators per stage.

    Stages outside the four, and unknown stages, count as Other, so each
    population's shares add up to 100.
    """
    people = clean.select(F.lit("student").alias("population"),
                          F.coalesce("stage", F.lit(OTHER_STAGE)).alias("stage")).unionByName(
        distinct_educators(educators).select(F.lit("educator").alias("population"),
                                             F.coalesce("stage", F.lit(OTHER_STAGE)).alias("stage")))
    counts = people.groupBy("population", "stage").agg(F.count(F.lit(1)).alias("people"))
    total = F.sum("people").over(Window.partitionBy("population"))
    return counts.withColumn("share", F.col("people") / total * 100.0)


def educators_by_region(educators: DataFrame, institutions: DataFrame) -> DataFrame:
    """Distinct educators with the governorate of their institution (NULL when unknown)."""
    return distinct_educators(educators).join(
        institutions.select("institution_id", "gov_id"), "institution_id", "left")


def facilitator_ratio(clean: DataFrame, educators: DataFrame, institutions: DataFrame) -> DataFrame:
    """Students per educator by governorate and stage, for every (governorate,
    stage) present on either side; NULL keys are groups of their own."""
    s = clean.groupBy("gov_id", "stage").agg(F.count(F.lit(1)).alias("students")).alias("s")
    e = (educators_by_region(educators, institutions)
         .groupBy("gov_id", "stage").agg(F.count(F.lit(1)).alias("educators")).alias("e"))
    cond = F.col("s.gov_id").eqNullSafe(F.col("e.gov_id")) & F.col("s.stage").eqNullSafe(F.col("e.stage"))
    joined = s.join(e, cond, "full")
    students = F.coalesce(F.col("s.students"), F.lit(0).cast("long"))
    educators_n = F.coalesce(F.col("e.educators"), F.lit(0).cast("long"))
    return joined.select(
        F.coalesce(F.col("s.gov_id"), F.col("e.gov_id")).alias("gov_id"),
        F.when(F.col("s.students").isNotNull(), F.col("s.stage")).otherwise(F.col("e.stage")).alias("stage"),
        students.alias("students"),
        educators_n.alias("educators"),
        ratio(students, educators_n).alias("students_per_educator"),
    )


def book_movements(distributions: DataFrame) -> DataFrame:
    """Shipments that moved books: delivered ones and returns (negative copies), with copies known."""
    return distributions.where(F.col("status").isin("delivered", "returned") & F.col("copies").isNotNull())


def material_access_gaps(clean: DataFrame, distributions: DataFrame, institutions: DataFrame) -> DataFrame:
    """Net delivered copies per student by governorate and stage, flagging
    groups below the programme-wide rate.

    The overall rate divides all moved copies, a scalar subquery, by the sum of
    the groups' students, at most one row per governorate and stage.
    """
    moved = book_movements(distributions).join(
        institutions.select("institution_id", "gov_id"), "institution_id", "left")
    copies = moved.groupBy("gov_id", "stage").agg(F.sum("copies").alias("copies"))
    students = clean.groupBy("gov_id", "stage").agg(F.count(F.lit(1)).alias("students"))
    overall = ratio(book_movements(distributions).agg(F.sum("copies")).scalar(),
                    F.sum("students").over(Window.partitionBy()))
    out = students.join(copies, ["gov_id", "stage"], "left").select(
        "gov_id", "stage", "students",
        F.coalesce(F.col("copies"), F.lit(0)).cast("long").alias("copies"),
    )
    per_student = ratio(F.col("copies"), F.col("students"))
    return out.withColumn("copies_per_student", per_student).withColumn(
        "below_overall", F.col("copies_per_student") < overall)


def institution_book_balance(distributions: DataFrame) -> DataFrame:
    """Per institution and exact book title: copies delivered, copies returned
    (as a positive number), net copies and shipments."""
    delivered = F.sum(F.when(F.col("status") == "delivered", F.col("copies")))
    returned = F.sum(F.when(F.col("status") == "returned", F.col("copies")))
    g = book_movements(distributions).groupBy("institution_id", "book_title").agg(
        F.coalesce(delivered, F.lit(0)).cast("long").alias("delivered"),
        (-F.coalesce(returned, F.lit(0))).cast("long").alias("returned"),
        F.count(F.lit(1)).alias("shipments"),
    )
    return g.select("institution_id", "book_title", "delivered", "returned",
                    (F.col("delivered") - F.col("returned")).alias("net"), "shipments")


def distinct_activities(activities: DataFrame) -> DataFrame:
    """One row per activity id; rows sharing an id are double submissions."""
    return activities.dropDuplicates(["activity_id"])


def seasonal_participation(activities: DataFrame) -> DataFrame:
    """Activities, participating students and recorded minutes per calendar month."""
    return (
        distinct_activities(activities)
        .groupBy(F.year("activity_date").alias("year"), F.month("activity_date").alias("month"))
        .agg(
            F.count_distinct("activity_id").alias("activities"),
            F.count_distinct("student_id").alias("participants"),
            F.sum("minutes").cast("long").alias("minutes"),
        )
    )


def clean_reading_activities(activities: DataFrame, students: DataFrame,
                             max_minutes: int = 600) -> DataFrame:
    """Distinct activities with the channel lower-cased and two checks:
    ``known`` (the student is enrolled) and ``plausible`` (length unknown or
    between 1 and ``max_minutes`` minutes)."""
    enrolled = students.select("student_id").distinct().withColumn("known", F.lit(True))
    minutes = F.col("minutes")
    return (
        distinct_activities(activities)
        .join(enrolled, "student_id", "left")
        .select(
            "activity_id", "student_id", "activity_date", "kind", "minutes",
            F.lower("channel").alias("channel"), "recorded_at",
            F.coalesce(F.col("known"), F.lit(False)).alias("known"),
            (minutes.isNull() | minutes.between(1, max_minutes)).alias("plausible"),
        )
    )


def regional_web_vs_enrolment(ev: DataFrame, governorates: DataFrame, participation: DataFrame,
                              country: str = "Egypt") -> DataFrame:
    """Web users per governorate (from the event region) beside programme participants."""
    web = (
        ev.where(F.col("country") == country)
        .join(governorates.select("gov_id", F.col("web_region").alias("region")), "region")
        .groupBy("gov_id").agg(F.count_distinct("user_pseudo_id").alias("web_users"))
    )
    parts = participation.select("gov_id", "participants")
    out = (governorates.select("gov_id", "gov_name")
           .join(web, "gov_id", "left").join(parts, "gov_id", "left")
           .select("gov_id", "gov_name",
                   F.coalesce("web_users", F.lit(0).cast("long")).alias("web_users"),
                   F.coalesce("participants", F.lit(0).cast("long")).alias("participants")))
    return out.withColumn("web_users_per_participant", ratio(F.col("web_users"), F.col("participants")))
