"""Plain-SQL statement (DuckDB dialect) of the students in two neighbouring ranges of 30 days."""

from lapse.operators.lifecycle_sql import BASE

STUDENTS_IN_ANY_PERIOD_SQL = BASE + """,
seen AS (SELECT DISTINCT CAST(lesson_finished_at AS DATE) AS on_day, student_id FROM completed),
days AS (
  SELECT CAST(unnest(generate_series(min(on_day) + INTERVAL 30 DAY, TIMESTAMP '2026-06-01', INTERVAL 1 DAY)) AS DATE) AS day FROM seen
),
found AS (
  SELECT d.day, s.student_id, bool_or(s.on_day < d.day) AS earlier, bool_or(s.on_day >= d.day) AS later
  FROM days d LEFT JOIN seen s ON s.on_day >= d.day - 30 AND s.on_day < d.day + 30 AND s.student_id IS NOT NULL
  GROUP BY ALL
)
SELECT day, count(*) FILTER (earlier) AS earlier_students, count(*) FILTER (later) AS later_students,
       count(*) FILTER (earlier AND later) AS in_both, count(*) FILTER (earlier AND NOT later) AS earlier_only,
       count(*) FILTER (later AND NOT earlier) AS later_only
FROM found GROUP BY day"""
