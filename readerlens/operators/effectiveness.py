"""What helps institutions to read more: training of educators, and models to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD_DAYS = 90


def first_trainings(educators: DataFrame) -> DataFrame:
    """The first day on which an educator of each institution was trained."""
    trained = educators.where("trained and trained_on is not null and institution_id is not null")
    return trained.groupBy("institution_id").agg(F.min("trained_on").alias("first_trained"))


def daily_reading(activities: DataFrame, students: DataFrame, institutions: DataFrame, educators: DataFrame) -> DataFrame:
    """Activities per institution and day, with the institution's ``first_trained`` or NULL.

    ``activities`` and ``students`` are cleaned.  An institution without any has one
    row without a day.
    """
    read = (activities.where("known").join(students.select("student_id", "institution_id"), "student_id")
            .groupBy("institution_id", "activity_date").agg(F.count("*").alias("activities")))
    return (institutions.select("institution_id").join(first_trainings(educators), "institution_id", "left")
            .join(read, "institution_id", "left"))


def educator_training_effect(daily: DataFrame, first_day, last_day, days: int = PERIOD_DAYS) -> DataFrame:
    """Reading before and after an institution's first training, beside peers not yet trained.

    ``daily`` comes from :func:`daily_reading`; activities are known from
    ``first_day`` to ``last_day``.  Institutions are listed if both periods of
    ``days`` days lie within that time.  Peers are those without training until both
    are over.  They are the same for all institutions first trained on a day, so
    daily sums by day of training, not institutions, are matched with each other.
    """
    start, end = F.date_sub("first_trained", days), F.date_add("first_trained", days - 1)
    own = (daily.where(F.col("first_trained").isNotNull() & (start >= F.lit(first_day)) & (end <= F.lit(last_day)))
           .groupBy("institution_id", "first_trained").agg(
               *(F.coalesce(F.sum(F.when(inside, F.col("activities"))), F.lit(0)).alias(name) for name, inside in (
                   ("activities_before", (F.col("activity_date") >= start) & (F.col("activity_date") < F.col("first_trained"))),
                   ("activities_after", (F.col("activity_date") >= F.col("first_trained")) & (F.col("activity_date") <= end))))))
    dates = own.select("first_trained").distinct()
    later = F.col("peer_trained").isNull() | (F.col("peer_trained") > end)

    sizes = daily.groupBy(F.col("first_trained").alias("peer_trained")).agg(F.count_distinct("institution_id").alias("n"))
    peers = dates.join(sizes, later).groupBy("first_trained").agg(F.sum("n").alias("peers"))
    read = daily.groupBy(F.col("first_trained").alias("peer_trained"), "activity_date").agg(F.sum("activities").alias("n"))
    after = F.col("activity_date") >= F.col("first_trained")
    peer_reading = (dates.withColumn("activity_date", F.explode(F.sequence(start, end))).join(read, "activity_date").where(later)
                    .groupBy("first_trained").agg(F.sum(F.when(~after, F.col("n"))).alias("peer_before"), F.sum(F.when(after, F.col("n"))).alias("peer_after")))

    joined = own.join(peers, "first_trained", "left").join(peer_reading, "first_trained", "left").na.fill(0, ["peers", "peer_before", "peer_after"])
    grew = F.try_divide("activities_after", "activities_before")
    return joined.select("institution_id", "first_trained", "activities_before", "activities_after", "peers", "peer_before", "peer_after",
                         F.try_divide(grew, F.try_divide("peer_after", "peer_before")).alias("effect"))


def assign_model_institutions(institutions: DataFrame, students: DataFrame) -> DataFrame:
    """For each institution with low participation, the one of nearest size that does better than all together.

    ``students`` are cleaned.  Models have the same kind and stage.  Of equally near
    ones, that with the higher rate counts, then the smaller id.  In order of size,
    the nearest models are the last before and the first after an institution, so
    no pairs are tried; windows cover the institutions of one kind and stage.
    """
    enrolled = students.groupBy("institution_id").agg(F.count("*").alias("students"), F.count_if("registered").alias("participants"))
    rated = institutions.select("institution_id", "kind", "stage").join(enrolled, "institution_id")
    rated = rated.withColumn("rate", F.col("participants") / F.col("students") * 100)
    total = rated.agg(F.sum("participants").alias("participants"), F.sum("students").alias("students")).first()
    all_participants, all_students = total["participants"] or 0, total["students"] or 0
    ahead = F.col("participants") * F.lit(all_students) - F.col("students") * F.lit(all_participants)

    best = F.struct(F.col("rate"), (-F.col("institution_id")).alias("minus_id"), F.col("students"))
    of_size = Window.partitionBy("kind", "stage", "students")
    in_order = Window.partitionBy("kind", "stage").orderBy("students")
    sized = rated.withColumn("ahead", ahead).withColumn("model", F.max(F.when(F.col("ahead") > 0, best)).over(of_size))
    near = (sized.withColumn("smaller", F.last("model", ignorenulls=True).over(in_order.rangeBetween(Window.unboundedPreceding, 0)))
            .withColumn("larger", F.first("model", ignorenulls=True).over(in_order.rangeBetween(0, Window.unboundedFollowing))))

    def offer(side: str):
        distance = -F.abs(F.col(f"{side}.students") - F.col("students"))
        return F.when(F.col(side).isNotNull(), F.struct(distance.alias("nearness"), F.col(f"{side}.rate"), F.col(f"{side}.minus_id"), F.col(f"{side}.students")))

    return near.where("ahead < 0").withColumn("chosen", F.greatest(offer("smaller"), offer("larger"))).select(
        "institution_id", "students", F.col("rate").alias("participation_rate"), (-F.col("chosen.minus_id")).alias("model_id"),
        F.col("chosen.students").alias("model_students"), F.col("chosen.rate").alias("model_rate"))
