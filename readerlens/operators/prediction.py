"""Which first-week behaviour predicts that a new visitor comes back.

New visitors are users with a first visit whose 30-day follow-up lies inside
the data.  Features describe their first seven days (day 0 = first-visit
day): active days, sessions, page views, engagement minutes, distinct titles
and events, plus device category and channel group.  The label is any
activity on days 7 to 30.  A logistic regression (Spark ML, distributed
gradient steps over the feature rows) is fitted on a deterministic hash
split of users and scored on the held-out users.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerlens.functions.classify import classify_channel
from readerlens.functions.timeparts import utc_date
from readerlens.operators.models import PAGE_VIEW, is_event, ms0

NUMERIC = ["first_week_days", "first_week_sessions", "first_week_views", "first_week_minutes",
           "first_week_titles", "first_week_events"]
CATEGORICAL = ["device_category", "channel_group"]


def first_week_features(ev: DataFrame, end_date: dt.date, follow_up_days: int = 30,
                        first_week_days: int = 7) -> DataFrame:
    """One row per new visitor: first-week features and the ``returned`` label."""
    first = (ev.where(is_event("first_visit") & F.col("user_pseudo_id").isNotNull())
             .groupBy("user_pseudo_id").agg(F.min("event_timestamp").alias("_fv"))
             .withColumn("first_visit_date", utc_date("_fv"))
             .where(F.date_add("first_visit_date", follow_up_days) <= F.lit(end_date).cast("date"))
             .drop("_fv"))
    rows = (ev.where(F.col("user_pseudo_id").isNotNull()).join(first, "user_pseudo_id")
            .withColumn("day", F.datediff(utc_date("event_timestamp"), F.col("first_visit_date"))))
    week = F.col("day").between(0, first_week_days - 1)
    later = F.col("day").between(first_week_days, follow_up_days)
    return rows.groupBy("user_pseudo_id").agg(
        F.count_distinct(F.when(week, F.col("day"))).cast("double").alias("first_week_days"),
        F.count_distinct(F.when(week, F.col("session_id"))).cast("double").alias("first_week_sessions"),
        F.count_if(week & is_event(PAGE_VIEW)).cast("double").alias("first_week_views"),
        (F.sum(F.when(week, ms0()).otherwise(0)) / 60000.0).alias("first_week_minutes"),
        F.count_distinct(F.when(week, F.col("page_title"))).cast("double").alias("first_week_titles"),
        F.count_if(week).cast("double").alias("first_week_events"),
        F.coalesce(F.max(F.when(week, F.col("device_category"))), F.lit("unknown")).alias("device_category"),
        F.coalesce(F.max(F.when(week, classify_channel("acquisition_source", "acquisition_medium"))),
                   F.lit("unknown")).alias("channel_group"),
        F.max(later).cast("double").alias("returned"),
    )


def held_out(users: DataFrame, percent: int = 20) -> tuple[DataFrame, DataFrame]:
    """(train, test): a user is held out when the hash of its id falls in the
    first ``percent`` of 100 buckets, so the split is stable under retries."""
    bucket = F.pmod(F.xxhash64("user_pseudo_id"), F.lit(100))
    return users.where(bucket >= percent), users.where(bucket < percent)


def fit_return_model(data: DataFrame) -> DataFrame:
    """Fit the return model on first-week features, which are read several times
    and so should come from a written table.  Rows are (kind, name, value): one
    per coefficient, plus the intercept and the train and held-out AUC, row
    counts and return rate."""
    train, test = held_out(data)
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], dropLast=True, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(labelCol="returned", featuresCol="features", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(train)
    evaluator = BinaryClassificationEvaluator(labelCol="returned", metricName="areaUnderROC")
    auc_train = evaluator.evaluate(model.transform(train))
    auc_test = evaluator.evaluate(model.transform(test))
    fitted = model.stages[-1]
    names = list(NUMERIC)
    for ix, c in zip(model.stages[: len(CATEGORICAL)], CATEGORICAL):
        names += [f"{c}={label}" for label in ix.labels]  # dropLast drops the extra invalid slot
    coefs = fitted.coefficients.toArray().tolist()
    spark = data.sparkSession
    counts = data.agg(F.count(F.lit(1)).alias("n"), F.avg("returned").alias("rate")).first()
    rows = [("coefficient", n, float(v)) for n, v in zip(names, coefs)]
    rows += [("coefficient", "intercept", float(fitted.intercept)),
             ("metric", "auc_train", float(auc_train)), ("metric", "auc_held_out", float(auc_test)),
             ("metric", "new_visitors", float(counts.n)), ("metric", "return_rate", float(counts.rate or 0.0))]
    return spark.createDataFrame(rows, "kind string, name string, value double")
