"""Retention analytics built on the finish timeline and the event fact.

Per-student figures are aggregations keyed by student whose partial step
runs map-side; per-month and per-bucket figures aggregate to one row per
month or bucket.  Tables with one row per calendar month or per bucket are
bounded by the calendar, not by the data, so ordering them in one task is
cheap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.timeutil import instant, utc_month, whole_days
from lapse.schemas import CHURN, REACTIVATION


def at_risk_students(
    timeline: DataFrame, as_of: dt.datetime | str, min_days: int = 21, max_days: int = 29
) -> DataFrame:
    """Students whose latest completed lesson is ``min_days``..``max_days`` whole days old.

    An intervention list of students about to churn: one row per non-null
    student, with the latest lesson's tutor, subject and id, the days
    inactive and the student's number of completed lesson rows.
    """
    days = whole_days("lesson_finished_at", instant(as_of))
    return (
        timeline.where(F.col("is_latest") & F.col("student_id").isNotNull())
        .withColumn("days_inactive", days)
        .where(F.col("days_inactive").between(min_days, max_days))
        .select(
            "student_id",
            F.col("last.tutor_id").alias("tutor_id"),
            F.col("last.subject_id").alias("subject_id"),
            F.col("last.lesson_id").alias("last_lesson_id"),
            F.col("lesson_finished_at").alias("last_lesson_finished_at"),
            "days_inactive",
            F.col("student_lessons").alias("completed_lessons"),
        )
    )


def at_risk_by_tutor(at_risk: DataFrame) -> DataFrame:
    """The at-risk list summarised per tutor of the students' latest lessons.

    One row per tutor_id (null is a group): at_risk_students, their mean
    days inactive, and the completed lessons those students have taken in
    all, so tutors with many about-to-churn students can be contacted first.
    """
    return at_risk.groupBy("tutor_id").agg(
        F.count(F.lit(1)).alias("at_risk_students"),
        F.avg("days_inactive").cast("double").alias("mean_days_inactive"),
        F.sum("completed_lessons").cast("long").alias("completed_lessons"),
    )


def student_features(
    completed: DataFrame, timeline: DataFrame, events: DataFrame, as_of: dt.datetime | str
) -> DataFrame:
    """Per-student activity and lifecycle features, for modelling churn.

    ``completed``, ``timeline`` and ``events`` must all be built from the
    lessons finished at or before ``as_of``.  Gap figures are over the
    student's non-null lesson gaps: every lesson row but the first.  Only the
    first row at a finish instant can have a positive gap (later rows at the
    same instant have 0), so the sum and maximum come from the timeline and
    the zero gaps are counted from row totals, without revisiting rows.
    """
    at = instant(as_of)
    taught = (
        completed.where(F.col("student_id").isNotNull())
        .select("student_id", "tutor_id", "subject_id")
        .distinct()
        .groupBy("student_id")
        .agg(F.count_distinct("tutor_id").alias("n_tutors"), F.count_distinct("subject_id").alias("n_subjects"))
    )
    gap = whole_days("prev_finish", "lesson_finished_at")
    steps = (
        timeline.where(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(
            F.max("student_lessons").alias("n_lessons"),
            F.min("lesson_finished_at").alias("first_finished_at"),
            F.max("lesson_finished_at").alias("last_finished_at"),
            F.count(F.lit(1)).alias("n_instants"),
            F.sum(gap).alias("gap_sum"),
            F.max(gap).alias("gap_max"),
        )
    )
    counts = (
        events.where(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(
            F.count_if(F.col("event_type") == F.lit(CHURN)).alias("n_churns"),
            F.count_if(F.col("event_type") == F.lit(REACTIVATION)).alias("n_reactivations"),
        )
    )
    n_gaps = F.col("n_lessons") - 1
    zero_gaps = F.col("n_lessons") - F.col("n_instants")
    # greatest() skips nulls: a zero gap counts only when one exists.
    max_gap = F.when(n_gaps > 0, F.greatest(F.col("gap_max"), F.when(zero_gaps > 0, F.lit(0))))
    return (
        taught.join(steps, "student_id", "inner")
        .join(counts, "student_id", "left")
        .select(
            "student_id",
            "n_lessons",
            "n_tutors",
            "n_subjects",
            "first_finished_at",
            "last_finished_at",
            whole_days("last_finished_at", at).alias("days_since_last"),
            F.when(n_gaps > 0, F.coalesce("gap_sum", F.lit(0)) / n_gaps).cast("double").alias("mean_gap_days"),
            max_gap.cast("long").alias("max_gap_days"),
            F.coalesce("n_churns", F.lit(0)).cast("long").alias("n_churns"),
            F.coalesce("n_reactivations", F.lit(0)).cast("long").alias("n_reactivations"),
        )
    )


def student_cycles(events: DataFrame) -> DataFrame:
    """Churn and return cycles per student, and whether the student is churned now.

    total_days_away sums the gaps of the student's reactivations (0 if none).
    """
    react = F.col("event_type") == F.lit(REACTIVATION)
    open_churn = (F.col("event_type") == F.lit(CHURN)) & F.col("current_lesson_finished_at").isNull()
    return (
        events.where(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(
            F.count_if(react).alias("n_reactivations"),
            F.count_if(F.col("event_type") == F.lit(CHURN)).alias("n_churns"),
            F.max(open_churn).alias("currently_churned"),
            F.coalesce(
                F.sum(F.when(react, F.col("days_since_previous_completed_lesson"))), F.lit(0)
            ).cast("long").alias("total_days_away"),
        )
    )


def monthly_active_students(completed: DataFrame) -> DataFrame:
    """Distinct active students and completed lesson rows per UTC month."""
    return completed.groupBy(utc_month("lesson_finished_at").alias("activity_month")).agg(
        F.count_distinct("student_id").alias("active_students"),
        F.count(F.lit(1)).alias("completed_lessons"),
    )


def student_movement_monthly(timeline: DataFrame, events: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Monthly balance of active students, up to the last month that ends by ``as_of``.

    closing_active = opening_active + new_students + returned - churned, and each
    month opens with what the one before closed with.  Months without movement
    are kept.  A student who churns and returns within a month counts in both
    columns.  Rows without a student take no part.
    """
    firsts = (
        timeline.where(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(F.min("lesson_finished_at").alias("first"))
        .groupBy(utc_month("first").alias("event_month"))
        .agg(F.count(F.lit(1)).alias("new_students"))
    )
    moves = (
        events.where(F.col("student_id").isNotNull())
        .groupBy(utc_month("event_at").alias("event_month"))
        .agg(
            F.count_if(F.col("event_type") == REACTIVATION).alias("returned"),
            F.count_if(F.col("event_type") == CHURN).alias("churned"),
        )
    )
    last = F.add_months(utc_month(instant(as_of)), -1)
    months = (
        firsts.agg(F.min("event_month").alias("begin"))
        .where(F.col("begin") <= last)
        .select(F.explode(F.sequence("begin", last, F.expr("interval 1 month"))).alias("event_month"))
    )
    counts = months.join(firsts, "event_month", "left").join(moves, "event_month", "left").fillna(0)
    change = F.col("new_students") + F.col("returned") - F.col("churned")
    # One row for each calendar month, so one task can sum them up in order.
    closing = F.sum(change).over(Window.orderBy("event_month"))
    return counts.withColumn("closing_active", closing).select(
        "event_month",
        (F.col("closing_active") - change).alias("opening_active"),
        "new_students",
        "returned",
        "churned",
        "closing_active",
    )


def cohort_retention(completed: DataFrame) -> DataFrame:
    """Share of each first-lesson cohort with a completed lesson k months later.

    A student's cohort is the UTC month of the first finish.  Offsets run
    from 0 to the last month with any finish, zeros included.  The work is a
    distinct (student, month) set, a per-student minimum and a grouped count;
    the offset grid has one row per cohort and month, bounded by the calendar.
    """
    student_months = (
        completed.where(F.col("student_id").isNotNull())
        .select("student_id", utc_month("lesson_finished_at").alias("month"))
        .distinct()
    )
    cohorts = student_months.groupBy("student_id").agg(F.min("month").alias("cohort_month"))
    offsets = (
        student_months.join(cohorts, "student_id")
        .select("cohort_month", F.months_between("month", "cohort_month").cast("long").alias("month_offset"))
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_students"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_active = offsets.groupBy("cohort_month").agg(
        F.max(F.add_months("cohort_month", F.col("month_offset").cast("int"))).alias("last_month")
    )
    # One row per cohort month, bounded by the calendar: one task is enough.
    grid = sizes.join(last_active, "cohort_month").select(
        "cohort_month",
        "cohort_size",
        F.max("last_month").over(Window.partitionBy()).alias("last_month"),
    )
    grid = grid.select(
        "cohort_month",
        "cohort_size",
        F.explode(
            F.sequence(F.lit(0).cast("long"), F.months_between("last_month", "cohort_month").cast("long"))
        ).alias("month_offset"),
    )
    return (
        grid.join(offsets, ["cohort_month", "month_offset"], "left")
        .select(
            "cohort_month",
            "month_offset",
            "cohort_size",
            F.coalesce("active_students", F.lit(0)).cast("long").alias("active_students"),
        )
        .withColumn("retention", (F.col("active_students") / F.col("cohort_size")).cast("double"))
    )


def churn_rate_monthly(completed: DataFrame, events: DataFrame) -> DataFrame:
    """Churned students per month over the students active the month before.

    Months are those with activity, after the first; churn_rate is null when
    the previous month had no active students.
    """
    active = monthly_active_students(completed).select("activity_month", "active_students")
    churned = (
        events.where((F.col("event_type") == F.lit(CHURN)) & F.col("student_id").isNotNull())
        .groupBy(utc_month("event_at").alias("event_month"))
        .agg(F.count_distinct("student_id").alias("churned_students"))
    )
    # One row per month: bounded by the calendar.
    months = active.select(
        F.col("activity_month").alias("event_month"),
        F.min("activity_month").over(Window.partitionBy()).alias("first_month"),
    ).where(F.col("event_month") > F.col("first_month"))
    prior = active.select(
        F.add_months("activity_month", 1).alias("event_month"), F.col("active_students").alias("prior_active")
    )
    return (
        months.join(churned, "event_month", "left")
        .join(prior, "event_month", "left")
        .select(
            "event_month",
            F.coalesce("churned_students", F.lit(0)).cast("long").alias("churned_students"),
            F.coalesce("prior_active", F.lit(0)).cast("long").alias("prior_active"),
        )
        .withColumn(
            "churn_rate",
            F.when(F.col("prior_active") > 0, F.col("churned_students") / F.col("prior_active")).cast("double"),
        )
    )


# Gap buckets in whole days: (label, first day, last day or None).
GAP_BUCKETS = [
    ("0-6", 0, 6),
    ("7-13", 7, 13),
    ("14-20", 14, 20),
    ("21-29", 21, 29),
    ("30-59", 30, 59),
    ("60-89", 60, 89),
    ("90-179", 90, 179),
    ("180+", 180, None),
]


def gap_histogram(timeline: DataFrame) -> DataFrame:
    """Distribution of whole days between consecutive completed lessons.

    Always one row per bucket.  The positive gaps sit on the timeline (the
    first row at each finish instant); every other non-first row has gap 0
    and is counted from the row totals.  One global aggregation, then split.
    """
    gap = whole_days("prev_finish", "lesson_finished_at")
    has_prev = F.col("prev_finish").isNotNull()
    zeros = F.col("rows_here") - F.lit(1)

    def in_bucket(lo, hi):
        cond = gap >= lo if hi is None else gap.between(lo, hi)
        return F.sum(F.when(has_prev & cond, 1).otherwise(0) + (zeros if lo == 0 else F.lit(0)))

    t = timeline.select("prev_finish", "lesson_finished_at", F.col("rows_here"))
    agg = t.agg(*[in_bucket(lo, hi).cast("long").alias(f"b{i}") for i, (_, lo, hi) in enumerate(GAP_BUCKETS)])
    total = sum((F.col(f"b{i}") for i in range(len(GAP_BUCKETS))), F.lit(0))
    pairs = F.array(
        *[
            F.struct(
                F.lit(label).alias("bucket"),
                F.lit(lo).cast("long").alias("bucket_start"),
                F.coalesce(F.col(f"b{i}"), F.lit(0)).cast("long").alias("n_gaps"),
                F.when(total > 0, F.col(f"b{i}") / total).cast("double").alias("share"),
            )
            for i, (label, lo, _) in enumerate(GAP_BUCKETS)
        ]
    )
    return agg.select(F.inline(pairs))


def gap_quantiles_approx(gaps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the gap per subject.

    ``percentile_approx`` keeps a mergeable summary per group (relative rank
    error about 1/``accuracy``), so hot subjects combine map-side.
    """
    g = F.col("days_since_previous_completed_lesson")
    return (
        gaps.where(g.isNotNull())
        .groupBy("subject_id")
        .agg(
            F.count(F.lit(1)).alias("n_gaps"),
            F.percentile_approx(g, 0.5, accuracy).cast("long").alias("p50_gap_days"),
            F.percentile_approx(g, 0.9, accuracy).cast("long").alias("p90_gap_days"),
        )
    )


def tutor_churn_share(completed: DataFrame, events: DataFrame) -> DataFrame:
    """Per tutor: completed lessons, churns and reactivations, churns per 100 lessons."""
    lessons = completed.groupBy("tutor_id").agg(F.count(F.lit(1)).alias("lessons"))
    ev = events.groupBy("tutor_id").agg(
        F.count_if(F.col("event_type") == F.lit(CHURN)).alias("churns"),
        F.count_if(F.col("event_type") == F.lit(REACTIVATION)).alias("reactivations"),
    )
    a, b = lessons.alias("a"), ev.alias("b")
    return a.join(b, F.col("a.tutor_id").eqNullSafe(F.col("b.tutor_id")), "left").select(
        F.col("a.tutor_id").alias("tutor_id"),
        F.col("a.lessons").alias("lessons"),
        F.coalesce(F.col("b.churns"), F.lit(0)).cast("long").alias("churns"),
        F.coalesce(F.col("b.reactivations"), F.lit(0)).cast("long").alias("reactivations"),
        (F.lit(100.0) * F.coalesce(F.col("b.churns"), F.lit(0)) / F.col("a.lessons"))
        .cast("double")
        .alias("churns_per_100_lessons"),
    )


def reactivation_lag_by_subject(events: DataFrame) -> DataFrame:
    """Per subject: reactivations, returning students, mean and longest time away."""
    d = F.col("days_since_previous_completed_lesson")
    return (
        events.where(F.col("event_type") == F.lit(REACTIVATION))
        .groupBy("subject_id")
        .agg(
            F.count(F.lit(1)).alias("reactivations"),
            F.count_distinct("student_id").alias("students"),
            F.avg(d).cast("double").alias("mean_days_away"),
            F.max(d).alias("max_days_away"),
        )
    )


def approx_students_monthly(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Monthly summary with distinct students estimated by an HLL sketch.

    Sketches merge map-side and stay a few kilobytes per group however many
    students a group has.  Small groups are held as an exact list inside the
    sketch, so counts below a few hundred come out exact.
    """
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.col("student_id"), lg_config_k))
    return events.groupBy(utc_month("event_at").alias("event_month"), "event_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        est.cast("long").alias("approx_student_count"),
    )
