"""Months in which a subject's churn level shifted.

A subject's months are cut into stretches with one churn level each.  More
stretches fit the counts better; each cut has a price that grows with the length
of the series, so that noise alone doesn't pay for one.  The cheapest cutting
is found by dynamic programming over the series, which has one entry for each
month and thus fits into a task however many lessons there are.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.timeutil import add_days, instant, utc_month
from lapse.schemas import INACTIVE_DAYS

# Totals this close count as equal.
TOLERANCE = 1e-9


def monthly_losses(
    completed: DataFrame, spells: DataFrame, as_of: dt.datetime | str, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Lessons of each subject and UTC month, and those after which the student left: subject_id, month, lessons, lost.

    A lesson counts once ``inactive_days`` have passed since it; null students
    are left out.  ``spells`` are the students' spells of activity by ``as_of``.
    """
    month = utc_month("lesson_finished_at").alias("month")
    counted = F.col("student_id").isNotNull() & (add_days("lesson_finished_at", inactive_days) <= instant(as_of))
    taught = completed.where(counted).groupBy("subject_id", month).agg(F.count("*").alias("lessons"))
    left = spells.where("ends_at IS NOT NULL").select("last.*").groupBy("subject_id", month).agg(F.count("*").alias("lost"))
    return (
        taught.unionByName(left, allowMissingColumns=True)
        .groupBy("subject_id", "month")
        .agg(F.sum("lessons").alias("lessons"), F.coalesce(F.sum("lost"), F.lit(0)).alias("lost"))
    )


def stretch_cost(lessons: int, lost: int) -> float:
    """How badly one churn level explains these counts: minus twice their log-likelihood."""
    return -2 * sum(k * math.log(k / lessons) for k in (lost, lessons - lost) if k)


def cut_series(lessons: list[int], lost: list[int]) -> list[int]:
    """Where the cheapest stretches begin; of equal cuttings, the one with the fewest and then the earliest cuts."""
    months = len(lessons)
    price = 2 * math.log(months) if months else 0.0
    # The best cutting from each month on: its cost, its number of stretches, and where its second one begins.
    best = [(0.0, 0, months)] * (months + 1)
    for begin in range(months - 1, -1, -1):
        chosen, n, k = None, 0, 0
        for end in range(begin + 1, months + 1):
            n, k = n + lessons[end - 1], k + lost[end - 1]
            cost = stretch_cost(n, k) + best[end][0] + (price if end < months else 0)
            found = (cost, best[end][1] + 1, end)
            if (
                chosen is None
                or cost < chosen[0] - TOLERANCE
                or (cost <= chosen[0] + TOLERANCE and found[1] < chosen[1])
            ):
                chosen = found
        best[begin] = chosen
    begins, at = [], 0
    while at < months:
        begins.append(at)
        at = best[at][2]
    return begins


def churn_change_points(losses: DataFrame) -> DataFrame:
    """Each subject's stretches of months with one churn level.

    ``losses`` is as from :func:`monthly_losses`; a null subject is one of its own.
    Returns subject_id, from_month, to_month, lessons, lost and churn_level.
    """

    def stretches(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("month")
        begins = cut_series(series["lessons"].tolist(), series["lost"].tolist())
        rows = []
        for a, b in zip(begins, [*begins[1:], len(series)]):
            part = series.iloc[a:b]
            n, k = int(part["lessons"].sum()), int(part["lost"].sum())
            rows.append((part["subject_id"].iloc[0], part["month"].iloc[0], part["month"].iloc[-1], n, k, k / n))
        return pd.DataFrame(rows, columns=["subject_id", "from_month", "to_month", "lessons", "lost", "churn_level"])

    return losses.groupBy("subject_id").applyInPandas(
        stretches, "subject_id long, from_month date, to_month date, lessons long, lost long, churn_level double"
    )
