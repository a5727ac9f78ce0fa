"""How steadily students read, from month to month.

Inputs are cleaned reading activities (one row per activity, ``known`` telling
whether the student is enrolled).  Activities are first reduced to one row per
student and calendar month, so the ordered work per student covers as many
rows as there are months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from readerlens.functions.rounding import ratio


def reader_months(activities: DataFrame) -> DataFrame:
    """One row per enrolled student and calendar month with an activity."""
    return (activities.where("known")
            .groupBy("student_id", F.trunc("activity_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("activities"))
            .withColumn("month_number", F.year("month") * 12 + F.month("month")))


def student_reading_habits(activities: DataFrame) -> DataFrame:
    """Per student: activities, active months, the first and last of them, and
    the longest unbroken run of months."""
    by_month = Window.partitionBy("student_id").orderBy("month_number")
    # Consecutive months differ from their rank by the same number.
    runs = (reader_months(activities)
            .withColumn("run", F.col("month_number") - F.row_number().over(by_month))
            .groupBy("student_id", "run")
            .agg(F.sum("activities").alias("activities"), F.count(F.lit(1)).alias("months"),
                 F.min("month").alias("first_month"), F.max("month").alias("last_month")))
    return runs.groupBy("student_id").agg(
        F.sum("activities").alias("activities"), F.sum("months").alias("active_months"),
        F.min("first_month").alias("first_month"), F.max("last_month").alias("last_month"),
        F.max("months").alias("longest_run"))


def monthly_reader_return(activities: DataFrame, students: DataFrame) -> DataFrame:
    """Readers per month and governorate, how many are new, and how many read
    again in the following month.

    Nobody can have returned yet after the latest month, so its figures are NULL.
    """
    by_month = Window.partitionBy("student_id").orderBy("month_number")
    months = (reader_months(activities)
              .withColumn("is_new", F.row_number().over(by_month) == 1)
              .withColumn("comes_back", F.lead("month_number").over(by_month) == F.col("month_number") + 1))
    latest = F.trunc(activities.where("known").agg(F.max("activity_date")).scalar(), "month")
    counts = months.join(students.select("student_id", "gov_id"), "student_id").groupBy("month", "gov_id").agg(
        F.count(F.lit(1)).alias("readers"), F.count_if("is_new").alias("new_readers"),
        F.count_if("comes_back").alias("_returned"))
    return (counts.withColumn("returned", F.when(F.col("month") < latest, F.col("_returned"))).drop("_returned")
            .withColumn("return_rate", ratio(F.col("returned"), F.col("readers")) * 100.0))
