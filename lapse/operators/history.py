"""Student histories: spells of activity, dated status periods and what follows from them.

A *spell* is a run of completed lessons of one student without a gap of 30 x
24 hours.  Spells are found from one row per student and UTC day: a spell can
only begin with the first lesson of a day, because the gap before it spans
many days.  The daily rows come from an aggregation whose map-side step
absorbs students with very many lessons, and a window over a student's days
is bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.timeutil import add_days, instant, utc_day_number, utc_month, whole_days
from lapse.operators.lifecycle import lessons_until
from lapse.schemas import INACTIVE_DAYS, LESSON_ORDER_TAIL, NEW_STUDENT_DAYS
from lapse.session import cut_lineage

ACTIVE = "active"
CHURNED = "churned"


def activity_spells(
    completed: DataFrame, as_of: dt.datetime | str, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Each non-null student's spells of activity among lessons finished by ``as_of``.

    Columns:
      student_id
      first, last      the spell's first and last lesson row in lesson order
      lessons          lesson rows in the spell, repeats included
      ends_at          ``inactive_days`` after the last finish; null if that is after ``as_of``
      next_start       the finish that begins the student's next spell; null for the last one
      student_start    the student's first finish
    """
    lesson = F.struct("lesson_finished_at", *LESSON_ORDER_TAIL)
    days = (
        lessons_until(completed, as_of)
        .where(F.col("student_id").isNotNull())
        .groupBy("student_id", utc_day_number("lesson_finished_at").alias("day"))
        .agg(F.min(lesson).alias("first"), F.max(lesson).alias("last"), F.count(F.lit(1)).alias("lessons"))
    )
    by_day = Window.partitionBy("student_id").orderBy("day")
    previous = F.lag("last.lesson_finished_at").over(by_day)
    begins = previous.isNull() | (whole_days(previous, "first.lesson_finished_at") >= inactive_days)
    spells = (
        days.withColumn("begins", begins.cast("int"))
        .withColumn("spell", F.sum("begins").over(by_day))
        .groupBy("student_id", "spell")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("lessons").alias("lessons"))
    )
    by_spell = Window.partitionBy("student_id").orderBy("spell")
    end = add_days("last.lesson_finished_at", inactive_days)
    return spells.select(
        "student_id",
        "first",
        "last",
        "lessons",
        F.when(end <= instant(as_of), end).alias("ends_at"),
        F.lead("first.lesson_finished_at").over(by_spell).alias("next_start"),
        F.first("first.lesson_finished_at").over(by_spell).alias("student_start"),
    )


def student_status_periods(spells: DataFrame) -> DataFrame:
    """Periods of being active or churned, without gaps or overlaps; the current one has no end.

    A student who returns at the very instant of the churn has two active
    periods in a row.
    """
    start = F.col("first.lesson_finished_at")
    active = F.struct(
        F.lit(ACTIVE).alias("status"),
        start.alias("valid_from"),
        F.col("ends_at").alias("valid_to"),
        F.col("lessons").alias("completed_lessons"),
    )
    churned = F.struct(
        F.lit(CHURNED).alias("status"),
        F.col("ends_at").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.lit(0).cast("long").alias("completed_lessons"),
    )
    away = F.col("ends_at").isNotNull() & (
        F.col("next_start").isNull() | (F.col("next_start") > F.col("ends_at"))
    )
    periods = F.when(away, F.array(active, churned)).otherwise(F.array(active))
    return spells.select("student_id", F.inline(periods))


def first_churn_survival(spells: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Share of students not yet churned by days since their first lesson, per first subject.

    The product-limit estimate: students who never churned count as at risk up
    to ``as_of``.  One row per subject and number of days at which a student
    first churned.
    """
    start = F.col("first.lesson_finished_at")
    students = spells.where(start == F.col("student_start")).select(
        F.col("first.subject_id").alias("subject_id"),
        whole_days(start, F.coalesce("ends_at", instant(as_of))).alias("days"),
        F.col("ends_at").isNotNull().cast("long").alias("churned"),
    )
    counts = students.groupBy("subject_id", "days").agg(
        F.count(F.lit(1)).alias("leaving"), F.sum("churned").alias("churned")
    )
    # One row per subject and day count: a group is bounded by the calendar.
    by_days = Window.partitionBy("subject_id").orderBy("days")
    still_there = by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    up_to_here = by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        counts.withColumn("at_risk", F.sum("leaving").over(still_there))
        .where(F.col("churned") > 0)
        .withColumn("survival", F.product(1 - F.col("churned") / F.col("at_risk")).over(up_to_here))
        .select("subject_id", "days", "at_risk", "churned", "survival")
    )


def tutor_expected_churn(
    completed: DataFrame,
    spells: DataFrame,
    as_of: dt.datetime | str,
    inactive_days: int = INACTIVE_DAYS,
    new_days: int = NEW_STUDENT_DAYS,
) -> DataFrame:
    """Each tutor's churns against those expected from their subjects and new students.

    A lesson counts once ``inactive_days`` have passed since it; it is lost if
    the student took none in that time.  The expected number adds up, over the
    tutor's lessons, the share lost among all lessons of the same subject with
    students equally new or established.
    """
    started = spells.where(F.col("first.lesson_finished_at") == F.col("student_start")).select(
        "student_id", "student_start"
    )
    is_new = (whole_days("student_start", "lesson_finished_at") < new_days).alias("is_new")
    taught = (
        completed.where(add_days("lesson_finished_at", inactive_days) <= instant(as_of))
        .join(started, "student_id")
        .groupBy("tutor_id", "subject_id", is_new)
        .agg(F.count(F.lit(1)).alias("lessons"))
    )
    # The last lesson of a spell that has ended is the one after which the student left.
    lost = (
        spells.where(F.col("ends_at").isNotNull())
        .select("student_start", "last.*")
        .groupBy("tutor_id", "subject_id", is_new)
        .agg(F.count(F.lit(1)).alias("churns"))
    )
    cell = ["subject_id", "is_new"]
    tutors = cut_lineage(
        taught.unionByName(lost, allowMissingColumns=True)
        .groupBy("tutor_id", *cell)
        .agg(
            F.sum("lessons").alias("lessons"),
            F.coalesce(F.sum("churns"), F.lit(0)).alias("churns"),
        )
    )
    rates = tutors.groupBy(*cell).agg((F.sum("churns") / F.sum("lessons")).alias("rate")).alias("r")
    t = tutors.alias("t")
    same_cell = F.col("t.subject_id").eqNullSafe(F.col("r.subject_id")) & (F.col("t.is_new") == F.col("r.is_new"))
    return (
        t.join(rates, same_cell)
        .groupBy("tutor_id")
        .agg(
            F.sum("lessons").alias("lessons"),
            F.sum("churns").alias("churns"),
            F.sum(F.col("lessons") * F.col("rate")).alias("expected_churns"),
        )
        .withColumn(
            "churn_ratio", F.when(F.col("expected_churns") > 0, F.col("churns") / F.col("expected_churns"))
        )
    )


def restated_months(reported: DataFrame, restated: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """How the monthly event counts reported earlier differ from a recomputation.

    Only events before ``as_of`` count.  An event is the same on both sides if
    student, type and instant agree; it has moved if its tutor or subject
    changed.  Months without any change are kept.
    """
    key = ["student_id", "event_type", "event_at"]

    def side(events: DataFrame, is_restated: bool) -> DataFrame:
        return events.where(F.col("event_at") < instant(as_of)).select(
            *key, F.struct("tutor_id", "subject_id").alias("owner"), F.lit(is_restated).alias("is_restated")
        )

    # An event occurs once on each side, so a group has one or two rows.
    events = (
        side(reported, False)
        .unionByName(side(restated, True))
        .groupBy(*key)
        .agg(
            F.bool_or(~F.col("is_restated")).alias("before"),
            F.bool_or("is_restated").alias("after"),
            (~F.min("owner").eqNullSafe(F.max("owner"))).alias("differs"),
        )
    )
    before, after = F.col("before"), F.col("after")
    return events.groupBy(utc_month("event_at").alias("event_month"), "event_type").agg(
        F.count_if(before).alias("reported_events"),
        F.count_if(after).alias("restated_events"),
        F.count_if(after & ~before).alias("added"),
        F.count_if(before & ~after).alias("removed"),
        F.count_if(before & after & F.col("differs")).alias("moved"),
    )
