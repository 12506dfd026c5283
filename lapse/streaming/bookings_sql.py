"""Plain-SQL statements (DuckDB dialect) of what the streams end with.

Once every delivery has been processed, each stream's stored table equals
the batch result over all delivered rows.
"""

from lapse.operators.lifecycle_sql import BASE, EVENT_SELECT, staged_cte, with_ctes

STREAM_BOOKING_INGEST_SQL = (
    with_ctes(staged_cte("a", "bookings"), staged_cte("b", "booking_updates"))
    + " SELECT * FROM a UNION ALL SELECT * FROM b"
)

STREAM_LIFECYCLE_EVENTS_SQL = BASE + f" SELECT {EVENT_SELECT} FROM events"

STREAM_DAILY_COMPLETIONS_SQL = BASE + """
SELECT CAST(lesson_finished_at AS DATE) AS activity_date, count(*) AS completed_lessons,
       count(DISTINCT student_id) AS active_students
FROM completed GROUP BY 1"""
