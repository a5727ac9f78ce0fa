"""Programme participation per day and governorate, kept up to date while activities arrive.

Double submissions of an activity may arrive far apart, so every micro-batch
keeps its distinct activities as files, and the days it touched are
counted again from those of all batches.  A batch that is replayed after a stop rewrites its
own files, so each activity counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from readerlens.operators.programme import distinct_activities
from readerlens.streaming.batch_files import BatchFiles, LatestFiles
from readerlens.streaming.incremental import table_stream

# Declared, so that tables without a row can be read back too.
SEEN = "activity_id long, student_id long, activity_date date, minutes int, day int"
RESULT = "activity_date date, gov_id int, activities long, participants long, minutes long, day int"


def reading_participation(activities: DataFrame, students: DataFrame, max_minutes: int = 600) -> DataFrame:
    """Distinct activities, students and plausible minutes per day and governorate
    (NULL for unknown students and governorates)."""
    minutes = F.when(F.col("minutes").between(1, max_minutes), F.col("minutes"))
    return (distinct_activities(activities).join(students.select("student_id", "gov_id"), "student_id", "left")
            .groupBy("activity_date", "gov_id")
            .agg(F.count(F.lit(1)).alias("activities"), F.count_distinct("student_id").alias("participants"),
                 F.coalesce(F.sum(minutes), F.lit(0)).cast("long").alias("minutes")))


def _results(out: str) -> LatestFiles:
    return LatestFiles(out, "day", RESULT, rows_in="result")


def fold_activities(batch: DataFrame, batch_id: int, students: DataFrame, out: str) -> None:
    """Add one micro-batch to the activities under ``out`` and count its days again."""
    arrived = (distinct_activities(batch).select("activity_id", "student_id", "activity_date", "minutes")
               .withColumn("day", F.unix_date("activity_date")))
    touched = BatchFiles(f"{out}/activities", "day", SEEN, distinct_activities).add(arrived, batch_id)
    counts = reading_participation(touched, students).withColumn("day", F.unix_date("activity_date"))
    _results(out).replace(counts, batch_id)


def run_reading_participation(spark: SparkSession, source: str, students: DataFrame, out: str) -> StreamingQuery:
    """Start or resume the stream over the activities present now."""
    return (table_stream(spark, source).writeStream
            .foreachBatch(lambda batch, batch_id: fold_activities(batch, batch_id, students, out))
            .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())


def result(spark: SparkSession, out: str) -> DataFrame:
    """The maintained result table."""
    return _results(out).rows(spark).drop("day")
