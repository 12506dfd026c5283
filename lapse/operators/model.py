"""Churn risk: learn which active students churn within the next 30 days.

Training examples are the students active at a cutoff 30 days before the
reference instant, described by the features they had at the cutoff and
labelled by whether a churn event falls in the 30 days after it.  A logistic
regression (Spark ML, trained across the cluster) then scores the students
active at the reference instant.  Features and labels are ordinary
aggregations of the timeline and the event fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.functions.timeutil import instant, whole_days
from lapse.operators import lifecycle as lc
from lapse.operators.analytics import student_features
from lapse.schemas import CHURN, INACTIVE_DAYS
from lapse.session import cut_lineage

FEATURES = [
    "n_lessons",
    "n_tutors",
    "n_subjects",
    "days_since_last",
    "mean_gap_days",
    "max_gap_days",
    "n_churns",
    "n_reactivations",
    "tenure_days",
]


def features_at(completed: DataFrame, at: dt.datetime, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """Model features of the students active at ``at`` (last lesson < ``inactive_days`` ago)."""
    seen = lc.lessons_until(completed, at)
    timeline = lc.finish_timeline(seen)
    events = lc.lifecycle_events(timeline, at, inactive_days)
    feats = student_features(seen, timeline, events, at)
    return (
        feats.where(F.col("days_since_last") < inactive_days)
        .withColumn("tenure_days", whole_days("first_finished_at", instant(at)))
        .select(
            "student_id",
            *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES],
        )
    )


def training_set(
    completed: DataFrame, as_of: dt.datetime, horizon_days: int = 30, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Students active at ``as_of - horizon``, labelled 1 if they churn before ``as_of``."""
    cutoff = as_of - dt.timedelta(days=horizon_days)
    x = features_at(completed, cutoff, inactive_days)
    # A churn after the cutoff follows a lesson of the ``inactive_days`` before it, or a later one.
    recent = lc.lessons_after(completed, cutoff - dt.timedelta(days=inactive_days))
    timeline = lc.finish_timeline(lc.lessons_until(recent, as_of))
    return with_outcome(x, lc.lifecycle_events(timeline, as_of, inactive_days), cutoff, as_of)


def with_outcome(students: DataFrame, events: DataFrame, after: dt.datetime, until: dt.datetime) -> DataFrame:
    """``students`` with ``label``: 1 if they have a churn after ``after`` and by ``until``, else 0."""
    churned = (
        events.where(
            (F.col("event_type") == F.lit(CHURN))
            & (F.col("event_at") > instant(after))
            & (F.col("event_at") <= instant(until))
            & F.col("student_id").isNotNull()
        )
        .select("student_id")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    return students.join(churned, "student_id", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))


def fit(train: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Scale the features and fit a logistic regression."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50),
        ]
    )
    return pipeline.fit(train)


def score(model: PipelineModel, features: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Churn probability and prediction per student."""
    scored = model.transform(features)
    p = vector_to_array("probability")[1]
    return scored.select(
        "student_id",
        p.alias("churn_probability"),
        (p >= threshold).alias("predicted_churn"),
        F.col("days_since_last").cast("long").alias("days_since_last"),
    )


def churn_risk(
    completed: DataFrame, as_of: dt.datetime, horizon_days: int = 30, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Train on the cutoff before ``as_of`` and score the students active at ``as_of``."""
    model = fit(cut_lineage(training_set(completed, as_of, horizon_days, inactive_days)))
    return score(model, features_at(completed, as_of, inactive_days))


def scored_outcomes(
    completed: DataFrame, events: DataFrame, at: dt.datetime, horizon_days: int = 30
) -> DataFrame:
    """The risk scores given at ``at``, next to what happened in the ``horizon_days`` after it.

    The model learns only from what was known at ``at``; ``events`` reach past
    the horizon's end.
    """
    scores = churn_risk(completed, at, horizon_days)
    return with_outcome(scores, events, at, at + dt.timedelta(days=horizon_days)).select(
        *scores.columns, (F.col("label") == 1).alias("churned")
    )


def area_under_curve(rows: DataFrame, score: str, outcome: str) -> Column:
    """The area under the ROC curve of a score, as a literal; null unless both outcomes occur.  Tied scores count half."""
    labelled = rows.select(F.col(score).cast("double").alias("score"), F.col(outcome).cast("double").alias("label"))
    if labelled.select("label").distinct().count() < 2:
        return F.lit(None).cast("double")
    # Without bins every distinct score is a point of the curve.
    area = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    return F.lit(area.evaluate(labelled))


def model_quality(outcomes: DataFrame) -> DataFrame:
    """One row: area under the ROC curve and accuracy over :func:`scored_outcomes`.

    ``baseline_auc`` ranks students by days since their last lesson alone.
    Both areas are null unless some students churned and some stayed; tied
    scores count half.  Accuracy is null without students.
    """
    return outcomes.agg(
        F.count(F.lit(1)).alias("n_students"),
        F.count_if("churned").alias("n_churned"),
        F.avg((F.col("predicted_churn") == F.col("churned")).cast("double")).alias("accuracy"),
    ).select(
        "n_students",
        "n_churned",
        area_under_curve(outcomes, "churn_probability", "churned").alias("auc"),
        "accuracy",
        area_under_curve(outcomes, "days_since_last", "churned").alias("baseline_auc"),
    )
