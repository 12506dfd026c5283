"""Plain-SQL statement (DuckDB dialect) of the churn alerts after two deliveries."""

from lapse.operators.lifecycle_sql import MERGED_BOOKINGS_CTES, with_ctes


def _due(name: str, bookings: str, clock: str) -> str:
    """A CTE of the alerts due at ``clock``, given the bookings known then."""
    return f"""
{name}_finishes AS (
  SELECT DISTINCT r.student_id, b.finish_at FROM {bookings} b
  JOIN lessons l USING (lesson_id) JOIN relationship r USING (relationship_id)
  WHERE lower(b.status) = 'completed' AND b.finish_at <= TIMESTAMP '{clock}' AND r.student_id IS NOT NULL
),
{name} AS (
  SELECT student_id, finish_at, next IS NOT NULL AS returned
  FROM (SELECT *, lead(finish_at) OVER (PARTITION BY student_id ORDER BY finish_at) AS next FROM {name}_finishes)
  WHERE finish_at + INTERVAL 720 HOUR <= TIMESTAMP '{clock}' AND (next IS NULL OR next >= finish_at + INTERVAL 720 HOUR)
)"""


STREAM_CHURN_ALERTS_SQL = with_ctes(
    MERGED_BOOKINGS_CTES,
    _due("first_due", "staged_bookings", "2026-07-01"),
    _due("second_due", "merged_bookings", "2026-08-01"),
) + """
SELECT student_id, finish_at AS last_lesson_finished_at, finish_at + INTERVAL 720 HOUR AS alert_at,
       CASE WHEN f.student_id IS NOT NULL THEN TIMESTAMP '2026-07-01' ELSE TIMESTAMP '2026-08-01' END AS raised_at,
       CASE WHEN s.student_id IS NULL THEN 'withdrawn' WHEN s.returned THEN 'returned' ELSE 'open' END AS state
FROM first_due f FULL JOIN second_due s USING (student_id, finish_at)"""
