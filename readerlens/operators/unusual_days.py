"""Days on which a governorate read far more or less than its season and weekday suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREND_DAYS = 14
LEAST_DISTANCE = 2
USUAL_DISTANCES = 5


def unusual_reading_days(daily: DataFrame) -> DataFrame:
    """Split each governorate's series into trend, weekday pattern and rest, and mark days whose rest stands out.

    ``daily`` has ``gov_id``, ``activity_date`` and ``activities``; days without a
    row count as 0, from the first to the last date of the whole table.  The trend
    is the median of the days up to two weeks away, a weekday's factor the median
    of its share of the trend.  The rest compares square roots, which vary alike
    on busy and quiet days.  A day is unusual if its rest is far from the median
    rest, also measured by the median distance, so a few extreme days don't hide
    others.
    """
    first, last = daily.agg(F.min("activity_date"), F.max("activity_date")).first()
    day = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    zeros = daily.select("gov_id").distinct().select("gov_id", day.alias("activity_date"), F.lit(0).cast("long").alias("activities"))
    days = daily.select(*zeros.columns).union(zeros).groupBy("gov_id", "activity_date").agg(F.sum("activities").alias("activities"))

    place = Window.partitionBy("gov_id")
    around = place.orderBy("activity_date").rowsBetween(-TREND_DAYS, TREND_DAYS)
    same_weekday = Window.partitionBy("gov_id", F.dayofweek("activity_date"))
    share = F.when(F.col("trend") > 0, F.col("activities") / F.col("trend"))
    factor = F.coalesce(F.median("share").over(same_weekday), F.lit(0.0))
    rest = F.round(F.sqrt("activities") - F.sqrt("expected"), 6)
    near = F.sort_array(F.collect_list("activities").over(around))  # Spark's median takes no sliding window
    lower, upper = (F.get("near", F.floor((F.size("near") - 1 + k) / 2).cast("int")) for k in (0, 1))
    return (days.withColumn("near", near).withColumn("trend", (lower + upper) / 2).withColumn("share", share)
            .withColumn("expected", F.col("trend") * factor).withColumn("rest", rest)
            .withColumn("distance", F.abs(F.col("rest") - F.median("rest").over(place)))
            .withColumn("usual", F.median("distance").over(place))
            .select("gov_id", "activity_date", "activities", "expected",
                    ((F.col("distance") > LEAST_DISTANCE) & (F.col("distance") > USUAL_DISTANCES * F.col("usual"))).alias("unusual")))
