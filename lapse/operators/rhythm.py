"""The chance that a student, however long away, takes another lesson.

Each student is judged by their own rhythm, with the BG/NBD model: while active
they take lessons at a rate of their own, after any lesson they may drop out for
good, and both rates vary between students as gamma and beta distributions.
Someone who came weekly and has been away for two months has probably left;
someone who comes every other month has not.  The four parameters maximise the
likelihood of all histories, which Spark sums over groups of equal ones.

Students here do come back after long breaks, which the model takes for the end.
So its chances are compared with what happened over the last months before the
scoring instant, and a logistic regression corrects them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.functions.timeutil import add_days, instant, to_utc, utc_day_number, whole_days
from lapse.operators.model import area_under_curve
from lapse.session import cut_lineage

HORIZON_DAYS = 90
SCORE_COLUMNS = ["scored_at", "student_id", "n_lessons", "days_since_last", "active_probability", "active"]
# First guess of the logarithms of r, alpha, a and b, with times in weeks.
START = (0.0, 0.0, 0.0, 1.0)
FIRST_STEP, LAST_STEP = 1.0, 0.1
MOST_ROUNDS = 30


def histories(completed: DataFrame, at: dt.datetime, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Each non-null student's lessons up to ``at``, and whether another one follows within the horizon.

    Columns: student_id, n_lessons, days_since_last; repeats (days with lessons
    after the first such day), recency and age (weeks from the first lesson to the
    last one and to ``at``); and returned.
    """
    at = to_utc(at)
    finish = F.col("lesson_finished_at")
    known = finish <= instant(at)
    seen = F.when(known, finish)
    weeks = lambda a, b: (F.unix_micros(b) - F.unix_micros(a)) / F.lit(7 * 86_400e6)
    return (
        completed.where(F.col("student_id").isNotNull() & (finish <= add_days(instant(at), horizon_days)))
        .groupBy("student_id", utc_day_number("lesson_finished_at").alias("day"))
        .agg(F.count_if(known).alias("lessons"), F.min(seen).alias("first"), F.max(seen).alias("last"), F.bool_or(~known).alias("later"))
        .groupBy("student_id")
        .agg(
            F.sum("lessons").alias("n_lessons"),
            (F.count("first") - 1).alias("repeats"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.bool_or("later").alias("returned"),
        )
        .where("n_lessons > 0")
        .select(
            "student_id",
            "n_lessons",
            whole_days("last", instant(at)).alias("days_since_last"),
            "repeats",
            weeks(F.col("first"), F.col("last")).alias("recency"),
            weeks(F.col("first"), instant(at)).alias("age"),
            "returned",
        )
    )


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for positive numbers, by Stirling's series above 8."""
    steps = sum(np.log(x + k) for k in range(8))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - steps


def log_likelihood(parameters: np.ndarray, repeats: np.ndarray, recency: np.ndarray, age: np.ndarray) -> np.ndarray:
    """One row for each set of (log) parameters r, alpha, a and b, one column for each history."""
    r, alpha, a, b = (np.exp(parameters[:, k, None]) for k in range(4))
    rate = log_gamma(r + repeats) - log_gamma(r) + r * np.log(alpha)
    leaving = log_gamma(a + b) + log_gamma(b + repeats) - log_gamma(b) - log_gamma(a + b + repeats)
    still_here = -(r + repeats) * np.log(alpha + age)
    gone = np.log(a) - np.log(b + np.maximum(repeats, 1) - 1) - (r + repeats) * np.log(alpha + recency)
    return rate + leaving + np.where(repeats > 0, np.logaddexp(still_here, gone), still_here)


def fit_rhythms(known: DataFrame) -> np.ndarray:
    """The logarithms of r, alpha, a and b that make the histories likeliest.

    Histories are grouped by whole weeks first.  Each round tries the points of a
    grid around the best ones so far, all in one pass over the groups.
    """
    whole = [F.round(c).alias(c) for c in ("recency", "age")]
    groups = cut_lineage(known.groupBy("repeats", *whole).agg(F.count("*").alias("students")))
    best, step = np.array(START), FIRST_STEP
    for _ in range(MOST_ROUNDS):
        tried = best + step * np.array(list(product((0, -1, 1), repeat=4)))

        def sums(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in parts:
                values = log_likelihood(tried, *(part[c].to_numpy(float) for c in ("repeats", "recency", "age")))
                yield pd.DataFrame({"point": range(len(tried)), "total": values @ part["students"].to_numpy(float)})

        totals = groups.mapInPandas(sums, "point int, total double").groupBy("point").agg(F.sum("total")).collect()
        if not totals:
            break
        found = max(totals, key=lambda row: (row[1], -row[0]))[0]
        best = tried[found]
        if found == 0:
            step /= 2
            if step < LAST_STEP:
                break
    return best


def return_chance(parameters: np.ndarray, horizon_days: int = HORIZON_DAYS) -> Column:
    """The model's chance of another lesson within the horizon, for columns as from :func:`histories`."""
    r, alpha, a, b = (F.lit(float(x)) for x in np.exp(parameters))
    repeats, recency, age = F.col("repeats"), F.col("recency"), F.col("age")
    odds_gone = a / (b + repeats - 1) * F.pow((alpha + age) / (alpha + recency), r + repeats)
    here = F.when(repeats > 0, 1 / (1 + odds_gone)).otherwise(1.0)
    none = F.pow((alpha + age) / (alpha + age + horizon_days / 7), r + repeats)
    return here * (1 - none)


def _features(known: DataFrame, parameters: np.ndarray, horizon_days: int) -> DataFrame:
    chance = F.least(F.greatest(return_chance(parameters, horizon_days), F.lit(1e-6)), F.lit(1 - 1e-6))
    usual_gap = F.greatest(F.col("recency") * 7 / F.greatest("repeats", F.lit(1)), F.lit(1.0))
    described = known.withColumns(
        {
            "model": F.log(chance / (1 - chance)),
            "away": F.log1p("days_since_last"),
            "missed": F.log1p(F.col("days_since_last") / usual_gap),
            "experience": F.log1p("repeats"),
        }
    )
    return VectorAssembler(inputCols=["model", "away", "missed", "experience"], outputCol="features").transform(described)


def active_probability(
    completed: DataFrame, at: dt.datetime, as_of: dt.datetime, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Each student's chance of another lesson within ``horizon_days`` of ``at``; see ``SCORE_COLUMNS``.

    Everything learned rests on lessons finished by ``at``: the correction compares
    the chances of one horizon earlier with what happened until ``at``.  ``active``
    tells whether the lesson came; it is null if the horizon ends after ``as_of``.
    """
    at = to_utc(at)
    earlier = cut_lineage(histories(completed, at - dt.timedelta(days=horizon_days), horizon_days))
    now = cut_lineage(histories(completed, at, horizon_days))
    parameters = fit_rhythms(now)
    chance = return_chance(parameters, horizon_days)
    outcomes = [r[0] for r in earlier.select("returned").distinct().collect()]
    if len(outcomes) == 2:
        past = _features(earlier, parameters, horizon_days).withColumn("label", F.col("returned").cast("double"))
        model = LogisticRegression(regParam=1e-3, maxIter=50).fit(past)
        now, chance = model.transform(_features(now, parameters, horizon_days)), vector_to_array("probability")[1]
    over = at + dt.timedelta(days=horizon_days) <= to_utc(as_of)
    return now.select(
        instant(at).alias("scored_at"),
        "student_id",
        "n_lessons",
        "days_since_last",
        chance.alias("active_probability"),
        (F.col("returned") if over else F.lit(None).cast("boolean")).alias("active"),
    )


def ranking_quality(scores: DataFrame) -> DataFrame:
    """How well scores whose outcome is known rank the students who came back, beside days since the last lesson alone.

    One row: students, share_active, mean_probability, auc and baseline_auc.
    """
    known = scores.where("active IS NOT NULL").withColumn("recent", -F.col("days_since_last"))
    return known.agg(
        F.count("*").alias("students"),
        F.avg(F.col("active").cast("double")).alias("share_active"),
        F.avg("active_probability").alias("mean_probability"),
    ).select(
        "*",
        area_under_curve(known, "active_probability", "active").alias("auc"),
        area_under_curve(known, "recent", "active").alias("baseline_auc"),
    )
