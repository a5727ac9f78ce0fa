"""How likely each student is to join the programme.

A logistic regression learns from the students whose registration is known:
governorate, stage, grade and gender, and how many educators, trained
educators and book copies their institution has per student.  Nothing that
follows from joining is used.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerlens.functions.rounding import ratio

CATEGORIES = ["gov_id", "stage", "grade", "gender", "kind"]
PER_STUDENT = ["educators", "trained_educators", "net_copies"]


def participation_features(students: DataFrame, institutions: DataFrame, scorecard: DataFrame) -> DataFrame:
    """One row per (cleaned) student: what the model may know, nothing missing.

    One in five students with known registration is held out, by a hash of the id.
    """
    schools = institutions.select("institution_id", "kind").join(scorecard.select(
        "institution_id", *[ratio(F.col(c), F.col("students")).alias(c) for c in PER_STUDENT]), "institution_id")
    fifth = F.pmod(F.xxhash64("student_id"), F.lit(5)) == 0
    return students.join(schools, "institution_id", "left").select(
        "student_id", "registered", (F.col("registered").isNotNull() & fifth).alias("held_out"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(c) for c in CATEGORIES],
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in PER_STUDENT])


def predict_participation(features: DataFrame) -> DataFrame:
    """Probability of joining for every student.  The features are read several
    times, so they should come from a written table.

    Without any student to learn from, the probability is 0.5 throughout.
    """
    train = features.where("registered IS NOT NULL AND NOT held_out").withColumn(
        "label", F.col("registered").cast("double"))
    columns = ["student_id", "registered", "held_out"]
    if train.isEmpty():
        return features.select(*columns, F.lit(0.5).alias("probability"))
    numbers, vectors = [f"{c}_number" for c in CATEGORIES], [f"{c}_vector" for c in CATEGORIES]
    model = Pipeline(stages=[
        StringIndexer(inputCols=CATEGORIES, outputCols=numbers, handleInvalid="keep"),
        OneHotEncoder(inputCols=numbers, outputCols=vectors, handleInvalid="keep"),
        VectorAssembler(inputCols=vectors + PER_STUDENT, outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.001),
    ]).fit(train)
    scored = model.transform(features)
    return scored.select(*columns, vector_to_array("probability")[1].alias("probability"))
