"""Column lists, merge keys and parameters shared by the whole package."""

from __future__ import annotations

import datetime as dt

# Raw export columns, in header order.
RAW_COLUMNS = {
    "bookings": ["booking_id", "lesson_id", "start_at", "finish_at", "status"],
    "lessons": ["lesson_id", "relationship_id", "subject_id"],
    "relationship": ["relationship_id", "tutor_id", "student_id"],
    "subjects": ["subject_id", "subject_name", "left", "right", "roll_up_to"],
}

# Merge keys of the staged tables: bookings update status in place; subjects
# key on the whole row, so an edit adds a row rather than replacing one.
BOOKING_KEY = ["booking_id", "lesson_id", "start_at", "finish_at"]
SUBJECT_KEY = RAW_COLUMNS["subjects"]

COMPLETED_COLUMNS = [
    "student_id",
    "relationship_id",
    "tutor_id",
    "lesson_id",
    "subject_id",
    "booking_id",
    "lesson_start_at",
    "lesson_finished_at",
    "booking_status",
]

GAP_COLUMNS = COMPLETED_COLUMNS[:-1] + [
    "previous_lesson_finished_at",
    "days_since_previous_completed_lesson",
]

# A student's completed lessons are ordered by finish, then these columns, all
# ascending with nulls first.  The tail after the finish breaks every tie a
# real row can have, so the order is total up to exact repeats.
LESSON_ORDER_TAIL = [
    "lesson_id",
    "booking_id",
    "lesson_start_at",
    "relationship_id",
    "tutor_id",
    "subject_id",
]

EVENT_COLUMNS = [
    "student_id",
    "relationship_id",
    "tutor_id",
    "anchor_lesson_id",
    "subject_id",
    "event_type",
    "event_at",
    "previous_lesson_finished_at",
    "current_lesson_finished_at",
    "days_since_previous_completed_lesson",
]
EVENT_TYPES = (
    "student_id bigint, relationship_id bigint, tutor_id bigint, anchor_lesson_id bigint, subject_id bigint, "
    "event_type string, event_at timestamp, previous_lesson_finished_at timestamp, "
    "current_lesson_finished_at timestamp, days_since_previous_completed_lesson bigint"
)
LATEST_LESSON_TYPES = (
    "student_id bigint, relationship_id bigint, tutor_id bigint, lesson_id bigint, subject_id bigint, "
    "lesson_finished_at timestamp"
)
EVENT_KEY = ["student_id", "anchor_lesson_id", "event_type", "event_at"]

TENURE_COLUMNS = EVENT_COLUMNS + [
    "first_completed_lesson_at",
    "student_tenure_days",
    "student_tenure_segment",
]

CHURN = "churn"
REACTIVATION = "reactivation"
NEW = "new"
ESTABLISHED = "established"

# Default thresholds: 30 whole days without a completed lesson is a churn;
# a student is "new" for the first 90 days after the first completed lesson.
INACTIVE_DAYS = 30
NEW_STUDENT_DAYS = 90


def utc(y: int, m: int, d: int) -> dt.datetime:
    return dt.datetime(y, m, d, tzinfo=dt.timezone.utc)
