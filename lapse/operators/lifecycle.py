"""Completed lessons, lesson gaps and the student lifecycle event fact.

A student *churns* when 30 whole days (of 24 hours) pass without a completed
lesson, and *reactivates* at the first completed lesson after such a gap.
A gap of any length gives one churn, dated 30 days after the lesson before
it, and one reactivation; a student whose latest lesson is at least 30 days
before the reference instant has an *open* churn.

Scale design.  The naive plan is one window partitioned by student.  One
student (a school account) can own a large share of all lessons, and a window
puts a whole partition-by group into one task, so that plan does not scale.
Instead the lessons are dealt out by student and *block* of sixteen weeks, so a
student's history is spread over many tasks.  Each block finds its previous
instants by itself; only the first one needs the end of the student's block
before, which comes from a small table with one row per student and block.
The lessons are shuffled once.  Events come from the *finish timeline*, which
has one row per (student, finish instant).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.timeutil import add_days, instant, utc_day_number, whole_days
from lapse.schemas import (
    CHURN,
    COMPLETED_COLUMNS,
    ESTABLISHED,
    EVENT_COLUMNS,
    GAP_COLUMNS,
    INACTIVE_DAYS,
    LESSON_ORDER_TAIL,
    NEW,
    NEW_STUDENT_DAYS,
    REACTIVATION,
    TENURE_COLUMNS,
)

COMPLETED = "completed"
ROW_ID = "_row_id"


def completed_lessons(bookings: DataFrame, lessons: DataFrame, relationships: DataFrame) -> DataFrame:
    """Completed bookings with a finish, joined to their lesson and relationship.

    Status is lower-cased but not trimmed, so padded, annotated or null
    statuses drop out.  Inner joins: null or unmatched ids drop the row, ids
    with several rows multiply it, repeats stay repeated.

    The two dimension tables are joined first (both far smaller than the
    bookings), then the bookings join that on lesson_id.  Adaptive execution
    broadcasts the dimension side when its runtime size is small and
    otherwise splits the hot lesson's partition across tasks.
    """
    b = bookings.where(
        (F.lower(F.col("status")) == F.lit(COMPLETED)) & F.col("finish_at").isNotNull()
    ).select(
        "booking_id",
        "lesson_id",
        F.col("start_at").alias("lesson_start_at"),
        F.col("finish_at").alias("lesson_finished_at"),
        F.col("status").alias("booking_status"),
    )
    lr = lessons.select("lesson_id", "relationship_id", "subject_id").join(
        relationships.select("relationship_id", "tutor_id", "student_id"), "relationship_id", "inner"
    )
    return b.join(lr, "lesson_id", "inner").select(*COMPLETED_COLUMNS)


# Longer blocks make the table of blocks smaller, and a task's share of a very busy student larger.
BLOCK_DAYS = 112
BLOCK = ["_student", "_unknown", "_block"]


def _with_block(completed: DataFrame) -> DataFrame:
    """The lessons with the :data:`BLOCK` columns instead of ``student_id``.

    These are never null, so joins on them compare null students as equal
    without another shuffle; :func:`_student` gives the student back.
    """
    return completed.select(
        *[c for c in completed.columns if c != "student_id"],
        F.coalesce("student_id", F.lit(0)).alias("_student"),
        F.col("student_id").isNull().alias("_unknown"),
        F.floor(utc_day_number("lesson_finished_at") / BLOCK_DAYS).cast("int").alias("_block"),
    )


def _student() -> Column:
    return F.when(~F.col("_unknown"), F.col("_student")).alias("student_id")


def _blocks(rows: DataFrame) -> DataFrame:
    """One row per student and block: the finish before the block, and the student's figures over all blocks.

    ``rows`` are not dealt out yet, so that each task sums up its lessons before they are shuffled.
    """
    ends = rows.groupBy(*BLOCK).agg(
        F.min("lesson_finished_at").alias("block_first"),
        F.max("lesson_finished_at").alias("block_last"),
        F.count(F.lit(1)).alias("block_rows"),
    )
    by_block = Window.partitionBy("_student", "_unknown").orderBy("_block")
    whole = by_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return ends.select(
        *BLOCK,
        F.lag("block_last").over(by_block).alias("finish_before"),
        F.min("block_first").over(whole).alias("student_first_finish"),
        F.max("block_last").over(whole).alias("student_last_finish"),
        F.sum("block_rows").over(whole).alias("student_lessons"),
    )


def finish_timeline(completed: DataFrame) -> DataFrame:
    """One row per (student_id, lesson_finished_at) of completed lessons.

    Columns:
      student_id, lesson_finished_at
      first        struct of the group's first row in lesson order (ids ...)
      last         struct of the group's last row in lesson order
      prev_finish  the student's previous finish instant; null for the first
      student_first_finish  the student's earliest finish
      is_latest    true on the student's latest finish instant
      rows_here    completed lesson rows at this instant
      student_lessons  the student's completed lesson rows in all

    Lesson order is finish, then lesson_id, booking_id, start,
    relationship_id, tutor_id, subject_id, ascending with nulls first; null
    students form one group.
    """
    rows = _with_block(completed)
    tail = F.struct(*LESSON_ORDER_TAIL)
    in_block = Window.partitionBy(*BLOCK).orderBy("lesson_finished_at")
    instants = (
        rows.repartition(*BLOCK)
        .groupBy(*BLOCK, "lesson_finished_at")
        .agg(F.min(tail).alias("first"), F.max(tail).alias("last"), F.count(F.lit(1)).alias("rows_here"))
        .withColumn("prev_in_block", F.lag("lesson_finished_at").over(in_block))
    )
    return instants.join(_blocks(rows), BLOCK, "inner").select(
        _student(),
        "lesson_finished_at",
        "first",
        "last",
        F.coalesce("prev_in_block", "finish_before").alias("prev_finish"),
        "student_first_finish",
        (F.col("lesson_finished_at") == F.col("student_last_finish")).alias("is_latest"),
        "rows_here",
        "student_lessons",
    )


def with_stored_position(stored: DataFrame, name: str = ROW_ID) -> DataFrame:
    """A Parquet table read from storage, with each row's file and row index.

    The position is part of the stored data, so it is the same on every
    read and every retried task; it tells exact repeats apart.
    """
    # The path's hash, not its text, goes through the shuffles.
    position = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index"))
    return stored.select("*", position.alias(name))


def lesson_gaps(completed: DataFrame) -> DataFrame:
    """Each completed lesson with the student's previous finish and whole days since.

    Both are null on a student's first lesson; a repeated row's later copies
    follow an equal finish, so they get 0 days.
    """
    rows = _with_block(completed.select(*GAP_COLUMNS[:-2]))
    in_order = Window.partitionBy(*BLOCK).orderBy("lesson_finished_at", *LESSON_ORDER_TAIL)
    in_blocks = rows.repartition(*BLOCK).withColumn("prev_in_block", F.lag("lesson_finished_at").over(in_order))
    previous = F.coalesce("prev_in_block", "finish_before")
    return (
        in_blocks.join(_blocks(rows), BLOCK, "inner")
        .select(_student(), *GAP_COLUMNS[1:-2], previous.alias("previous_lesson_finished_at"))
        .withColumn(
            "days_since_previous_completed_lesson",
            whole_days("previous_lesson_finished_at", "lesson_finished_at"),
        )
    )


def _event(
    student: Column,
    ids: str,
    event_type: str,
    event_at: Column,
    previous: Column,
    current: Column,
    days: Column,
) -> Column:
    return F.struct(
        student.alias("student_id"),
        F.col(f"{ids}.relationship_id").alias("relationship_id"),
        F.col(f"{ids}.tutor_id").alias("tutor_id"),
        F.col(f"{ids}.lesson_id").alias("anchor_lesson_id"),
        F.col(f"{ids}.subject_id").alias("subject_id"),
        F.lit(event_type).alias("event_type"),
        event_at.alias("event_at"),
        previous.alias("previous_lesson_finished_at"),
        current.alias("current_lesson_finished_at"),
        days.cast("long").alias("days_since_previous_completed_lesson"),
    )


CLOSED_CHURN = "closed_churn"
OPEN_CHURN = "open_churn"
ALL_KINDS = (CLOSED_CHURN, REACTIVATION, OPEN_CHURN)


def _events(
    timeline: DataFrame,
    kinds: tuple[str, ...],
    as_of: dt.datetime | str | None = None,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Events of the given kinds in one pass over the timeline.

    A row yields a closed churn and a reactivation when the gap before it is
    at least ``inactive_days``, and an open churn when it is the student's
    latest instant and ``inactive_days`` have passed by ``as_of``.  The
    student's earliest finish is kept as ``student_first_finish``.
    """
    student = F.col("student_id")
    prev = F.col("prev_finish")
    f = F.col("lesson_finished_at")
    gap = whole_days(prev, f)
    closed = prev.isNotNull() & (gap >= F.lit(inactive_days))
    made, conds = [], []
    if CLOSED_CHURN in kinds:
        made.append(F.when(closed, _event(student, "first", CHURN, add_days(prev, inactive_days), prev, f, gap)))
        conds.append(closed)
    if REACTIVATION in kinds:
        made.append(F.when(closed, _event(student, "first", REACTIVATION, f, prev, f, gap)))
        conds.append(closed)
    if OPEN_CHURN in kinds:
        at = instant(as_of)
        is_open = F.col("is_latest") & (add_days(f, inactive_days) <= at)
        no_finish = F.lit(None).cast("timestamp")
        churn_at = add_days(f, inactive_days)
        made.append(F.when(is_open, _event(student, "last", CHURN, churn_at, f, no_finish, whole_days(f, at))))
        conds.append(is_open)
    keep = conds[0]
    for c in conds[1:]:
        keep = keep | c
    return timeline.where(keep).select(
        F.inline(F.filter(F.array(*made), lambda e: e.isNotNull())), F.col("student_first_finish")
    )


def reactivation_events(timeline: DataFrame, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """One reactivation per completed lesson after a gap of ``inactive_days`` or more.

    Dated at the returning lesson's finish, with its ids.  Exactly the
    threshold counts; a first lesson never reactivates.
    """
    return _events(timeline, (REACTIVATION,), inactive_days=inactive_days).select(*EVENT_COLUMNS)


def closed_churn_events(timeline: DataFrame, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """One churn per qualifying gap, dated ``inactive_days`` x 24 h after the earlier lesson.

    The ids are those of the returning lesson.
    """
    return _events(timeline, (CLOSED_CHURN,), inactive_days=inactive_days).select(*EVENT_COLUMNS)


def latest_lesson(timeline: DataFrame) -> DataFrame:
    """Each student's latest completed lesson (null students as one group)."""
    return timeline.where(F.col("is_latest")).select(
        "student_id",
        F.col("last.relationship_id").alias("relationship_id"),
        F.col("last.tutor_id").alias("tutor_id"),
        F.col("last.lesson_id").alias("lesson_id"),
        F.col("last.subject_id").alias("subject_id"),
        "lesson_finished_at",
    )


def open_churn_events(
    timeline: DataFrame, as_of: dt.datetime | str, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """A churn for each student whose latest finish + ``inactive_days`` is <= ``as_of``.

    Previous finish is the latest finish, current finish is null, and the
    days run from the latest finish to ``as_of``.
    """
    return _events(timeline, (OPEN_CHURN,), as_of, inactive_days).select(*EVENT_COLUMNS)


def lifecycle_events(
    timeline: DataFrame,
    as_of: dt.datetime | str,
    inactive_days: int = INACTIVE_DAYS,
    with_first_finish: bool = False,
) -> DataFrame:
    """The event fact: closed churns, reactivations and open churns together.

    All three kinds come from one pass over the timeline.
    ``with_first_finish`` keeps the student's earliest finish as
    ``student_first_finish`` for :func:`tenure_events`.
    """
    cols = EVENT_COLUMNS + (["student_first_finish"] if with_first_finish else [])
    return _events(timeline, ALL_KINDS, as_of, inactive_days).select(*cols)


def events_of_gaps(gaps: DataFrame, as_of: dt.datetime | str, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """The event fact from :func:`lesson_gaps`, equal to :func:`lifecycle_events` of the timeline.

    A gap of ``inactive_days`` stands on the lesson that ends it, so only each
    student's latest lesson has to be looked for.
    """
    tail = LESSON_ORDER_TAIL
    none = F.lit(None).cast("timestamp")
    after_gap = gaps.where(F.col("days_since_previous_completed_lesson") >= inactive_days).select(
        "student_id",
        "lesson_finished_at",
        F.struct(*tail).alias("first"),
        F.struct(*tail).alias("last"),
        F.col("previous_lesson_finished_at").alias("prev_finish"),
        none.alias("student_first_finish"),
        F.lit(False).alias("is_latest"),
    )
    latest = gaps.groupBy("student_id").agg(F.max(F.struct("lesson_finished_at", *tail)).alias("last"))
    at_end = latest.select(
        "student_id",
        F.col("last.lesson_finished_at").alias("lesson_finished_at"),
        F.struct(*[F.col(f"last.{c}").alias(c) for c in tail]).alias("first"),
        F.struct(*[F.col(f"last.{c}").alias(c) for c in tail]).alias("last"),
        none.alias("prev_finish"),
        none.alias("student_first_finish"),
        F.lit(True).alias("is_latest"),
    )
    return lifecycle_events(after_gap.unionByName(at_end), as_of, inactive_days)


def student_first_finishes(completed: DataFrame) -> DataFrame:
    """Each non-null student's earliest completed finish."""
    return (
        completed.where(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(F.min("lesson_finished_at").alias("first_completed_lesson_at"))
    )


def tenure_events(
    events: DataFrame,
    first_finishes: DataFrame | None = None,
    new_days: int = NEW_STUDENT_DAYS,
) -> DataFrame:
    """Events of non-null students with tenure in whole days and a segment.

    Tenure runs from the student's first completed lesson to ``event_at``;
    below ``new_days`` is ``new``, otherwise ``established``.  First finishes
    come from ``first_finishes`` (see :func:`student_first_finishes`) or, when
    omitted, from the events' own ``student_first_finish`` column.
    """
    ev = events.where(F.col("student_id").isNotNull())
    if first_finishes is None:
        ev = ev.withColumnRenamed("student_first_finish", "first_completed_lesson_at")
    else:
        ev = ev.join(first_finishes, "student_id", "inner")
    tenure = whole_days("first_completed_lesson_at", "event_at")
    return (
        ev.withColumn("student_tenure_days", tenure)
        .withColumn(
            "student_tenure_segment",
            F.when(F.col("student_tenure_days") < F.lit(new_days), F.lit(NEW)).otherwise(F.lit(ESTABLISHED)),
        )
        .select(*TENURE_COLUMNS)
    )


def previous_lesson_churns(timeline: DataFrame, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """Closed churns credited to the lesson before the gap, not the returning one.

    Same instants and days as :func:`closed_churn_events`; the ids are those
    of the last row at the previous finish instant, found by joining each
    qualifying instant to the student's previous instant on the timeline.
    """
    prev = F.col("r.prev_finish")
    days = whole_days(prev, F.col("r.lesson_finished_at"))
    returning = timeline.alias("r").where(prev.isNotNull() & (days >= F.lit(inactive_days)))
    before = timeline.select("student_id", "lesson_finished_at", "last").alias("b")
    j = returning.join(
        before,
        F.col("r.student_id").eqNullSafe(F.col("b.student_id"))
        & (F.col("r.prev_finish") == F.col("b.lesson_finished_at")),
        "inner",
    )
    ev = _event(F.col("r.student_id"), "b.last", CHURN, add_days(prev, inactive_days), prev,
                F.col("r.lesson_finished_at"), days)
    return j.select(F.inline(F.array(ev))).select(*EVENT_COLUMNS)


def lessons_until(completed: DataFrame, at: dt.datetime | str) -> DataFrame:
    """Completed lessons finished at or before an instant (a point-in-time view)."""
    return completed.where(F.col("lesson_finished_at") <= instant(at))


def lessons_after(completed: DataFrame, at: dt.datetime | str) -> DataFrame:
    """Completed lessons finished after an instant."""
    return completed.where(F.col("lesson_finished_at") > instant(at))
