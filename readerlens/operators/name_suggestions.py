"""The governorate that a misspelt name on a form probably means, for a person to confirm.

Two names that differ by at most two typing errors become equal once up to two
letters are left out of each.  Names are therefore joined by what is left of them,
and only those that meet are measured against each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerlens.operators.programme import governorate_names

MOST_ERRORS = 2


def _without_one(text: Column) -> Column:
    """The text without its first letter, without its second, and so on."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _remainders(text: Column) -> Column:
    """The text and all that is left of it without one or two letters."""
    one = _without_one(text)
    return F.array_distinct(F.concat(F.array(text), one, F.flatten(F.transform(one, _without_one))))


def suggest_governorates(typed: DataFrame, governorates: DataFrame) -> DataFrame:
    """Suggest a governorate for each different text that names none.

    ``typed`` has ``student_id`` and ``name_text``, normalised like the names of
    ``governorates``.  Returns each unknown ``name_text`` with the number of
    ``students`` who gave it, the ``gov_id`` meant and the ``distance`` in single
    letters.  Both are null if the nearest name is more than two letters away, at
    least half the text's length away, or shared by two governorates.  Nulls and
    empty texts are left out.
    """
    names = governorate_names(governorates).where("name_key != ''")
    texts = (typed.where("name_text != ''").join(names, F.col("name_text") == F.col("name_key"), "left_anti")
             .groupBy("name_text").agg(F.count_distinct("student_id").alias("students")))
    longest = names.agg(F.max(F.length("name_key"))).first()[0] or 0
    near = texts.where(F.length("name_text") <= longest + MOST_ERRORS).select("name_text", F.explode(_remainders(F.col("name_text"))).alias("rest"))
    met = near.join(names.select("gov_id", "name_key", F.explode(_remainders(F.col("name_key"))).alias("rest")), "rest").select(
        "name_text", "gov_id", "name_key").distinct()
    distance = F.levenshtein("name_text", "name_key")
    nearest = (met.groupBy("name_text", distance.alias("distance")).agg(F.min("gov_id").alias("gov_id"), F.max("gov_id").alias("other"))
               .groupBy("name_text").agg(F.min(F.struct("distance", "gov_id", "other")).alias("best"))
               .where((F.col("best.distance") <= MOST_ERRORS) & (F.col("best.distance") * 2 < F.length("name_text"))
                      & (F.col("best.gov_id") == F.col("best.other"))))
    return texts.join(nearest, "name_text", "left").select("name_text", "students", "best.gov_id", "best.distance")
