"""Refresh the event fact for a delivery by recomputing only affected students.

A delivery of booking rows can change any event of the students it touches,
however old (a late lesson splits a gap; a cancellation joins two), so those
students' whole histories are recomputed.  Everyone else keeps their closed
events; only their open churns depend on the reference instant, and those
are re-derived from the stored latest lesson per student.  The result equals
a full rebuild with no stale rows, while the expensive part (the timeline)
runs over the affected students only.

State kept in the store: closed events and each student's latest lesson, both
in buckets of students, and the open churns.  A delivery replaces only the
buckets of its students; the open churns, at most one row per student, are
written anew because their days run up to the reference instant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.functions.timeutil import add_days, instant, whole_days
from lapse.operators import lifecycle as lc
from lapse.operators.upsert import merge
from lapse.schemas import BOOKING_KEY, CHURN, EVENT_TYPES, INACTIVE_DAYS, LATEST_LESSON_TYPES
from lapse.session import cut_lineage
from lapse.sources.store import TableStore

CLOSED = "closed_events"
OPEN = "open_churns"
LATEST = "latest_lesson"
BUCKET = "student_bucket"


def student_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("student_id"), F.lit(buckets)).alias(BUCKET)


def buckets_of(students: DataFrame, buckets: int) -> list[int]:
    """The buckets that hold ``students``: a list no longer than ``buckets``."""
    return sorted(r[0] for r in students.select(student_bucket(buckets)).distinct().collect())


def initialise(
    store: TableStore,
    bookings: DataFrame,
    lessons: DataFrame,
    relationships: DataFrame,
    as_of: dt.datetime,
    buckets: int,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Build and store the staged bookings, the events and the latest lessons; return the events.

    Later deliveries must name the same number of ``buckets``.
    """
    staged = store.write(bookings, "staging", "bookings")
    # The timeline feeds two stored tables: compute it once.
    timeline = cut_lineage(lc.finish_timeline(lc.completed_lessons(staged, lessons, relationships)))
    _replace(store, timeline, None, list(range(buckets)), as_of, buckets, inactive_days)
    return _date_open_churns(store, as_of, inactive_days)


def _replace(
    store: TableStore,
    timeline: DataFrame,
    students: DataFrame | None,
    touched: list[int],
    as_of: dt.datetime,
    buckets: int,
    inactive_days: int,
) -> None:
    """Store the closed events and latest lessons of ``students`` (None: of everyone) anew."""
    events = lc.lifecycle_events(timeline, as_of, inactive_days)
    closed = events.where(F.col("current_lesson_finished_at").isNotNull())
    tables = ((CLOSED, closed, EVENT_TYPES), (LATEST, lc.latest_lesson(timeline), LATEST_LESSON_TYPES))
    for name, rows, schema in tables:
        if students is not None:
            before = store.read_groups("curated", name, BUCKET, schema, touched)
            rows = rows.unionByName(for_students(before, students, keep=False))
        store.replace_groups(rows.select("*", student_bucket(buckets)), "curated", name, BUCKET, touched)


def _date_open_churns(store: TableStore, as_of: dt.datetime, inactive_days: int) -> DataFrame:
    latest = store.read_groups("curated", LATEST, BUCKET, LATEST_LESSON_TYPES)
    store.write(open_churn_from_latest(latest, as_of, inactive_days), "curated", OPEN)
    return stored_events(store)


def stored_events(store: TableStore) -> DataFrame:
    """The stored event fact: closed events and open churns."""
    closed = store.read_groups("curated", CLOSED, BUCKET, EVENT_TYPES)
    return closed.unionByName(store.read("curated", OPEN))


def affected_students(delivery: DataFrame, lessons: DataFrame, relationships: DataFrame) -> DataFrame:
    """Students linked to any lesson of the delivery, through every lesson and relationship row."""
    touched = delivery.select("lesson_id").where(F.col("lesson_id").isNotNull()).distinct()
    return (
        lessons.select("lesson_id", "relationship_id")
        .join(touched, "lesson_id", "left_semi")
        .join(relationships.select("relationship_id", "student_id"), "relationship_id", "inner")
        .select("student_id")
        .distinct()
    )


def for_students(df: DataFrame, students: DataFrame, keep: bool) -> DataFrame:
    a, s = df.alias("a"), students.alias("s")
    how = "left_semi" if keep else "left_anti"
    return a.join(s, F.col("a.student_id").eqNullSafe(F.col("s.student_id")), how).select("a.*")


def open_churn_from_latest(latest: DataFrame, as_of: dt.datetime, inactive_days: int) -> DataFrame:
    f = F.col("lesson_finished_at")
    return latest.where(add_days(f, inactive_days) <= instant(as_of)).select(
        "student_id",
        "relationship_id",
        "tutor_id",
        F.col("lesson_id").alias("anchor_lesson_id"),
        "subject_id",
        F.lit(CHURN).alias("event_type"),
        add_days(f, inactive_days).alias("event_at"),
        f.alias("previous_lesson_finished_at"),
        F.lit(None).cast("timestamp").alias("current_lesson_finished_at"),
        whole_days(f, instant(as_of)).alias("days_since_previous_completed_lesson"),
    )


def apply_delivery(
    store: TableStore,
    delivery: DataFrame,
    lessons: DataFrame,
    relationships: DataFrame,
    as_of: dt.datetime,
    buckets: int,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Merge a staged delivery into the staged bookings and refresh the fact.

    Returns the stored fact after the refresh.
    """
    bookings = store.write(merge(store.read("staging", "bookings"), delivery, BOOKING_KEY), "staging", "bookings")
    affected = cut_lineage(affected_students(delivery, lessons, relationships))
    # Only these students' relationships, so that few lessons meet the bookings.
    theirs = for_students(relationships, affected, keep=True)
    timeline = cut_lineage(lc.finish_timeline(lc.completed_lessons(bookings, lessons, theirs)))
    _replace(store, timeline, affected, buckets_of(affected, buckets), as_of, buckets, inactive_days)
    return _date_open_churns(store, as_of, inactive_days)
