"""Next months' churns of each subject.

A subject's level is the mean of its monthly counts, in which older months weigh
less and less; it is folded over the ordered series, which has one entry for
each month.  Months of the year that are usually busier raise the forecast.  How
fast old months fade, and how much of the seasonal pattern to believe, is what
would have served best for the months just before the forecast.
"""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.functions.timeutil import instant, to_utc, utc_month
from lapse.schemas import CHURN
from lapse.session import cut_lineage

MONTHS_AHEAD = 6
# What a month's weight loses with each month that follows, and the share of the seasonal pattern believed.
FADING = (0.05, 0.1, 0.2, 0.3, 0.5)
SEASON = (0.0, 0.5, 1.0)


def _month_number(month: dt.date) -> int:
    return month.year * 12 + month.month - 1


def _numbered(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month) - 1


def monthly_churns(events: DataFrame, until: dt.datetime | str) -> DataFrame:
    """Churns of each subject and UTC month before an instant: subject_id, event_month, churns."""
    return (
        events.where((F.col("event_type") == CHURN) & (F.col("event_at") < instant(until)))
        .groupBy("subject_id", utc_month("event_at").alias("event_month"))
        .agg(F.count("*").alias("churns"))
    )


def season_factors(totals: dict[int, int], share: float) -> list[float]:
    """How busy each month of the year is beside the year around it; 1 where a whole year is not known."""
    if not totals or not share:
        return [1.0] * 12
    first, last = min(totals), max(totals)
    counts = np.array([totals.get(m, 0) for m in range(first, last + 1)], dtype=float)
    ratios: list[list[float]] = [[] for _ in range(12)]
    for k in range(6, len(counts) - 6):
        year = counts[k - 6 : k + 7].sum() - (counts[k - 6] + counts[k + 6]) / 2
        if year:
            ratios[(first + k) % 12].append(12 * counts[k] / year)
    return [max(0.1, 1 + share * (float(np.mean(r)) - 1)) if r else 1.0 for r in ratios]


def _choices(totals: dict[int, int], choices: list[tuple[float, float]]) -> Column:
    """An array of choice (its number), fading and season (factors of the twelve months)."""
    return F.array(
        *[
            F.struct(
                F.lit(k).alias("choice"),
                F.lit(fading).alias("fading"),
                F.array(*map(F.lit, season_factors(totals, share))).alias("season"),
            )
            for k, (fading, share) in enumerate(choices)
        ]
    )


def _level(end: int) -> Column:
    """The faded mean of the counts from a subject's first month up to month ``end``, without the season."""
    counts = F.transform(
        F.sequence("first_month", F.lit(end - 1)),
        lambda m: F.coalesce(F.col("counts")[m], F.lit(0)) / F.get("season", m % 12),
    )
    kept = 1 - F.col("fading")
    return F.aggregate(
        counts,
        F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("weight")),
        lambda s, n: F.struct((s["total"] * kept + n).alias("total"), (s["weight"] * kept + 1).alias("weight")),
        lambda s: s["total"] / s["weight"],
    )


def _best_choice(series: DataFrame, totals: dict[int, int], end: int, months: int) -> tuple[float, float]:
    """The fading and season that would have foretold the ``months`` before ``end`` best; the first of equals."""
    begin = end - months
    choices = list(itertools.product(FADING, SEASON))
    tried = _choices({m: n for m, n in totals.items() if m < begin}, choices)
    missed = F.aggregate(
        F.sequence(F.lit(begin), F.lit(end - 1)),
        F.lit(0.0),
        lambda s, m: s + F.abs(F.coalesce(F.col("counts")[m], F.lit(0)) - F.col("level") * F.get("season", m % 12)),
    )
    errors = (
        series.where(F.col("first_month") < begin)
        .select("first_month", "counts", F.inline(tried))
        .withColumn("level", _level(begin))
        .groupBy("choice")
        .agg(F.sum(missed).alias("missed"))
        .collect()
    )
    return choices[min(errors, key=lambda e: (e.missed, e.choice)).choice] if errors else (0.2, 0.0)


def churn_forecast(churns: DataFrame, made_at: dt.datetime | str, months: int = MONTHS_AHEAD) -> DataFrame:
    """Expected churns of each subject in the ``months`` from ``made_at``, the start of a month.

    ``churns`` is as from :func:`monthly_churns` and holds only what was known
    then; a null subject is one of its own.  Returns made_at, subject_id,
    event_month, forecast and last_year, the subject's count a year before.
    """
    at = to_utc(made_at)
    end = _month_number(at.date())
    series = cut_lineage(
        churns.withColumn("month", _numbered(F.col("event_month")))
        .groupBy("subject_id")
        .agg(
            F.min("month").alias("first_month"),
            F.map_from_entries(F.collect_list(F.struct("month", "churns"))).alias("counts"),
        )
    )
    # One row for each month of the calendar.
    by_month = series.select(F.explode("counts").alias("month", "churns")).groupBy("month").agg(F.sum("churns"))
    totals = {m: n for m, n in by_month.collect()}
    best = _choices(totals, [_best_choice(series, totals, end, months)])
    ahead = F.transform(
        F.sequence(F.lit(end), F.lit(end + months - 1)),
        lambda m: F.struct(
            F.make_date(F.floor(m / 12).cast("int"), m % 12 + 1, F.lit(1)).alias("event_month"),
            (F.col("level") * F.get("season", m % 12)).alias("forecast"),
            F.coalesce(F.col("counts")[m - 12], F.lit(0)).alias("last_year"),
        ),
    )
    return (
        series.select("*", F.inline(best))
        .withColumn("level", _level(end))
        .select(instant(at).alias("made_at"), "subject_id", F.inline(ahead))
    )


def with_actual(forecasts: DataFrame, churns: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """``forecasts`` with the churns that came, as known at ``as_of``; null for months not over by then."""
    f, c = forecasts.alias("f"), churns.alias("c")
    same = F.col("f.subject_id").eqNullSafe(F.col("c.subject_id")) & (F.col("f.event_month") == F.col("c.event_month"))
    over = F.add_months("f.event_month", 1) <= F.lit(to_utc(as_of).date())
    return f.join(c, same, "left").select("f.*", F.when(over, F.coalesce("c.churns", F.lit(0))).alias("actual"))


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """For each ``made_at``: churns that came, the sum of misses, and that of repeating last year's counts."""
    return (
        forecasts.where("actual IS NOT NULL")
        .groupBy("made_at")
        .agg(
            F.sum("actual").alias("churns"),
            F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("missed"),
            F.sum(F.abs(F.col("last_year") - F.col("actual"))).alias("missed_by_last_year"),
        )
    )
