"""Plain-SQL statement (DuckDB dialect) of the sessions that overlap."""

from lapse.operators.lifecycle_sql import staged_cte, with_ctes

DOUBLE_BOOKED_TUTORS_SQL = with_ctes(staged_cte("staged_bookings", "bookings")) + """,
sessions AS (
  SELECT DISTINCT r.tutor_id, b.booking_id, b.start_at, b.finish_at
  FROM staged_bookings b JOIN lessons l USING (lesson_id) JOIN relationship r USING (relationship_id)
  WHERE lower(b.status) IN ('completed', 'booked') AND b.finish_at > b.start_at AND r.tutor_id IS NOT NULL
)
SELECT a.tutor_id, a.booking_id, a.start_at, a.finish_at, count(*) AS clashes
FROM sessions a JOIN sessions b ON a.tutor_id = b.tutor_id AND a.booking_id <> b.booking_id
 AND a.start_at < b.finish_at AND b.start_at < a.finish_at
GROUP BY ALL"""
