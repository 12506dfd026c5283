"""A small hand-checked tutoring dataset with boundary cases.

The rows are made up for the tests.  Reference instant 2026-04-01 00:00 UTC,
report month February 2026.

  student 1  a gap of exactly 30 days; the churn goes to the lesson returned to
  student 2  a gap one minute short of 30 days gives no event; upper-case status
  student 3  cancelled and unfinished bookings are not activity
  student 4  two churn cycles; active at the reference instant
  student 5  tenure of exactly 90 days is established; churn on February's first instant
  student 6  tied finishes: lesson 602 wins; a churn on March's first instant
  student 7  open churn exactly at the reference instant; unknown subject 99
  bookings 19 and 20 match no relationship or lesson and drop out
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
MONTH = "2026-02"

BOOKINGS = [
    (1, 101, "05/01/2026 09:00", "05/01/2026 10:00", "completed"),
    (2, 102, "04/02/2026 09:00", "04/02/2026 10:00", "Completed"),
    (3, 201, "05/01/2026 09:00", "05/01/2026 10:00", "COMPLETED"),
    (4, 201, "04/02/2026 09:00", "04/02/2026 09:59", "completed"),
    (5, 301, "10/01/2026 11:00", "10/01/2026 12:00", "completed"),
    (6, 301, "01/02/2026 11:00", "01/02/2026 12:00", "cancelled"),
    (7, 301, "02/02/2026 11:00", None, "completed"),
    (8, 401, "01/09/2025 08:00", "01/09/2025 09:00", "completed"),
    (9, 401, "15/10/2025 08:00", "15/10/2025 09:00", "completed"),
    (10, 401, "20/02/2026 08:00", "20/02/2026 09:00", "completed"),
    (11, 401, "15/03/2026 08:00", "15/03/2026 09:00", "completed"),
    (12, 501, "02/11/2025 23:00", "03/11/2025 00:00", "completed"),
    (13, 501, "22/11/2025 23:00", "23/11/2025 00:00", "completed"),
    (14, 501, "12/12/2025 23:00", "13/12/2025 00:00", "completed"),
    (15, 501, "01/01/2026 23:00", "02/01/2026 00:00", "completed"),
    (16, 601, "29/01/2026 23:00", "30/01/2026 00:00", "completed"),
    (17, 602, "29/01/2026 23:00", "30/01/2026 00:00", "completed"),
    (18, 701, "01/03/2026 23:00", "02/03/2026 00:00", "completed"),
    (19, 801, "05/01/2026 09:00", "05/01/2026 10:00", "completed"),
    (20, 999, "05/01/2026 09:00", "05/01/2026 10:00", "completed"),
]

LESSONS = [
    (101, 11, 2),
    (102, 12, 3),
    (201, 21, 2),
    (301, 31, 2),
    (302, 31, 2),
    (401, 41, 5),
    (501, 51, 2),
    (601, 61, 2),
    (602, 61, 5),
    (701, 71, 99),
    (801, 88, 2),
]

RELATIONSHIPS = [
    (11, 901, 1),
    (12, 902, 1),
    (21, 901, 2),
    (31, 901, 3),
    (41, 903, 4),
    (51, 903, 5),
    (61, 902, 6),
    (71, 901, 7),
]

SUBJECTS = [
    (1, "Maths", 1, 6, None),
    (2, "Algebra", 2, 3, 1),
    (3, "Geometry", 4, 5, 1),
    (4, "Languages", 7, 10, None),
    (5, "French", 8, 9, 4),
]

# A later delivery: student 5 returns under the same lesson, student 3 under a new one.
LATER = [
    (21, 302, "05/04/2026 11:00", "05/04/2026 12:00", "completed"),
    (22, 501, "06/04/2026 11:00", "06/04/2026 12:00", "completed"),
]
LATER_AS_OF = dt.datetime(2026, 4, 10, tzinfo=dt.timezone.utc)

RAW_BOOKINGS_DDL = "booking_id bigint, lesson_id bigint, start_at string, finish_at string, status string"


def raw_tables(spark: SparkSession, bookings=BOOKINGS) -> dict[str, DataFrame]:
    return {
        "bookings": spark.createDataFrame(bookings, RAW_BOOKINGS_DDL),
        "lessons": spark.createDataFrame(LESSONS, "lesson_id bigint, relationship_id bigint, subject_id bigint"),
        "relationship": spark.createDataFrame(
            RELATIONSHIPS, "relationship_id bigint, tutor_id bigint, student_id bigint"
        ),
        "subjects": spark.createDataFrame(
            SUBJECTS, "subject_id bigint, subject_name string, left bigint, right bigint, roll_up_to bigint"
        ),
    }


def ts(text: str) -> dt.datetime:
    """A naive UTC datetime from 'YYYY-MM-DD HH:MM', as a UTC session returns it."""
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


# The expected events: (student, relationship, tutor, anchor lesson, subject,
# type, event_at, previous finish, current finish, days, tenure days).
EXPECTED_EVENTS = [
    (1, 12, 902, 102, 3, "churn", "2026-02-04 10:00", "2026-01-05 10:00", "2026-02-04 10:00", 30, 30),
    (1, 12, 902, 102, 3, "reactivation", "2026-02-04 10:00", "2026-01-05 10:00", "2026-02-04 10:00", 30, 30),
    (1, 12, 902, 102, 3, "churn", "2026-03-06 10:00", "2026-02-04 10:00", None, 55, 60),
    (2, 21, 901, 201, 2, "churn", "2026-03-06 09:59", "2026-02-04 09:59", None, 55, 59),
    (3, 31, 901, 301, 2, "churn", "2026-02-09 12:00", "2026-01-10 12:00", None, 80, 30),
    (4, 41, 903, 401, 5, "churn", "2025-10-01 09:00", "2025-09-01 09:00", "2025-10-15 09:00", 44, 30),
    (4, 41, 903, 401, 5, "reactivation", "2025-10-15 09:00", "2025-09-01 09:00", "2025-10-15 09:00", 44, 44),
    (4, 41, 903, 401, 5, "churn", "2025-11-14 09:00", "2025-10-15 09:00", "2026-02-20 09:00", 128, 74),
    (4, 41, 903, 401, 5, "reactivation", "2026-02-20 09:00", "2025-10-15 09:00", "2026-02-20 09:00", 128, 172),
    (5, 51, 903, 501, 2, "churn", "2026-02-01 00:00", "2026-01-02 00:00", None, 89, 90),
    (6, 61, 902, 602, 5, "churn", "2026-03-01 00:00", "2026-01-30 00:00", None, 61, 30),
    (7, 71, 901, 701, 99, "churn", "2026-04-01 00:00", "2026-03-02 00:00", None, 30, 30),
]


def expected_event_rows() -> list[tuple]:
    out = []
    for s, r, t, a, sub, kind, at, prev, cur, days, _ in EXPECTED_EVENTS:
        out.append((s, r, t, a, sub, kind, ts(at), ts(prev), ts(cur) if cur else None, days))
    return sorted(out, key=repr)
