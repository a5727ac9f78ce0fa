"""Institutions of the programme: teachers, effectiveness and books to pass on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from readerlens.functions.rounding import ratio
from readerlens.operators import programme as P


def _count0(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)


def educator_involvement(educators: DataFrame, institutions: DataFrame) -> DataFrame:
    """Educators per governorate, stage and role, and the share of them that is
    trained, among those whose training is known."""
    grouped = (
        P.educators_by_region(educators, institutions)
        .groupBy("gov_id", "stage", F.lower(F.trim("role")).alias("role"))
        .agg(F.count(F.lit(1)).alias("educators"), F.count_if("trained").alias("trained"),
             F.count_if(F.col("trained").isNull()).alias("unknown"))
    )
    known = F.col("educators") - F.col("unknown")
    return grouped.withColumn("trained_share", ratio(F.col("trained"), known) * 100.0)


def net_copies(distributions: DataFrame) -> DataFrame:
    """Net book copies per institution after deliveries and returns."""
    return P.institution_book_balance(distributions).groupBy("institution_id").agg(F.sum("net").alias("net_copies"))


def institution_scorecard(institutions: DataFrame, students: DataFrame, educators: DataFrame,
                          activities: DataFrame, distributions: DataFrame) -> DataFrame:
    """Participation, trained educators, reading activity and books of every institution.

    ``students`` are cleaned.  Activities are counted per student first, so
    one pass over the students gives all their figures.  Counts are 0 where
    nothing matches, ratios NULL where their divisor is 0.
    """
    read = P.distinct_activities(activities).groupBy("student_id").agg(F.count(F.lit(1)).alias("n"))
    people = students.join(read, "student_id", "left").groupBy("institution_id").agg(
        F.count(F.lit(1)).alias("students"), F.count_if("registered").alias("participants"),
        F.sum(F.when(F.col("registered"), F.col("n"))).alias("activities"))
    staff = P.distinct_educators(educators).groupBy("institution_id").agg(
        F.count(F.lit(1)).alias("educators"), F.count_if("trained").alias("trained_educators"))
    figures = ["students", "participants", "educators", "trained_educators", "activities", "net_copies"]
    joined = institutions.select("institution_id", "gov_id", "stage")
    for part in (people, staff, net_copies(distributions)):
        joined = joined.join(part, "institution_id", "left")
    return joined.select("institution_id", "gov_id", "stage", *[_count0(f) for f in figures]).select(
        "institution_id", "gov_id", "stage", "students", "participants",
        (ratio(F.col("participants"), F.col("students")) * 100.0).alias("participation_rate"),
        "educators", "trained_educators", "activities",
        ratio(F.col("activities"), F.col("participants")).alias("activities_per_participant"),
        "net_copies", ratio(F.col("net_copies"), F.col("students")).alias("copies_per_student"),
    )


def plan_book_transfers(institutions: DataFrame, students: DataFrame, distributions: DataFrame) -> DataFrame:
    """Which institutions pass how many surplus books to which others in their
    governorate, so that copies per student even out.

    Surplus and needed copies are laid end to end in order of institution.
    Between two neighbouring ends, all copies have one giver and one receiver,
    so there are no more transfers than institutions, and no pairs are tried.
    Windows cover one governorate's institutions.
    """
    enrolled = students.groupBy("institution_id").agg(F.count(F.lit(1)).alias("students"))
    gov = Window.partitionBy("gov_id")
    stock = (
        institutions.where("gov_id IS NOT NULL").select("institution_id", "gov_id")
        .join(enrolled, "institution_id", "left").join(net_copies(distributions), "institution_id", "left")
        .select("gov_id", "institution_id", _count0("students"),
                F.greatest(_count0("net_copies"), F.lit(0)).cast("long").alias("copies"))
        .withColumn("all_students", F.sum("students").over(gov)).withColumn("all_copies", F.sum("copies").over(gov))
        .where("all_students > 0")
        .withColumn("excess", F.expr("copies - students * all_copies div all_students"))
        .where("excess != 0").withColumn("gives", F.expr("excess > 0"))
    )
    in_order = Window.partitionBy("gov_id", "gives").orderBy("institution_id")
    ends = stock.withColumn("end", F.sum(F.abs("excess")).over(in_order))
    from_here = Window.partitionBy("gov_id").orderBy("end").rangeBetween(0, Window.unboundedFollowing)

    def holder(side: Column) -> Column:
        """The institution whose copies reach up to this end or beyond it first."""
        return F.min(F.when(side, F.struct("end", "institution_id"))).over(from_here)["institution_id"]

    stretches = ends.select(
        "gov_id", "end", holder(F.col("gives")).alias("from_institution_id"),
        holder(~F.col("gives")).alias("to_institution_id")).distinct()
    length = F.col("end") - F.lag("end", 1, 0).over(Window.partitionBy("gov_id").orderBy("end"))
    return (stretches.withColumn("copies", length)
            .where("from_institution_id IS NOT NULL AND to_institution_id IS NOT NULL")
            .select("gov_id", "from_institution_id", "to_institution_id", "copies"))
