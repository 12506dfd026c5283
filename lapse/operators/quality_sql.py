"""Plain-SQL statements (DuckDB dialect) of the staging splits and quality checks."""

from lapse.operators.lifecycle_sql import (
    BASE,
    COMPLETED_CTE,
    STAGED_BOOKINGS_CTE,
    STAGED_LESSONS_SQL,
    with_ctes,
)

PARSED = "try_strptime(trim({c}), '%d/%m/%Y %H:%M')"
BAD = "({c} IS NOT NULL AND trim({c}) <> 'NULL' AND " + PARSED + " IS NULL)"

VALIDATE_RAW_BOOKINGS_SQL = f"""
SELECT booking_id, lesson_id, start_at, finish_at, status, reason FROM (
  SELECT *, CASE
      WHEN {BAD.format(c='start_at')} THEN 'bad_start'
      WHEN {BAD.format(c='finish_at')} THEN 'bad_finish'
      WHEN lesson_id IS NULL THEN 'missing_lesson'
      WHEN {PARSED.format(c='finish_at')} < {PARSED.format(c='start_at')} THEN 'finish_before_start'
    END AS reason
  FROM bookings) WHERE reason IS NOT NULL"""

CHECK_NOT_NULL_SQL = f"""
WITH l AS ({STAGED_LESSONS_SQL})
SELECT 'lesson_id' AS column_name, count(*) FILTER (WHERE lesson_id IS NULL) AS failures FROM l
UNION ALL SELECT 'relationship_id', count(*) FILTER (WHERE relationship_id IS NULL) FROM l
UNION ALL SELECT 'subject_id', count(*) FILTER (WHERE subject_id IS NULL) FROM l"""

CHECK_UNIQUE_SQL = """
SELECT CAST(booking_id AS BIGINT) AS booking_id, count(*) AS n_rows
FROM bookings WHERE booking_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

EVENT_KEY_UNIQUENESS_SQL = BASE + """
SELECT student_id, anchor_lesson_id, event_type, event_at, count(*) AS n_rows
FROM events GROUP BY ALL HAVING count(*) > 1"""

ORPHAN_BOOKINGS_SQL = with_ctes(STAGED_BOOKINGS_CTE) + """
SELECT b.booking_id, b.lesson_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM lessons l WHERE l.lesson_id = b.lesson_id) THEN 'no_lesson'
            ELSE 'no_relationship' END AS reason
FROM staged_bookings b
WHERE lower(b.status) = 'completed' AND b.finish_at IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM lessons l JOIN relationship r ON l.relationship_id = r.relationship_id
                  WHERE l.lesson_id = b.lesson_id)"""

UNKNOWN_SUBJECTS_SQL = BASE + """,
used AS (SELECT subject_id, count(*) AS n_lessons FROM lessons GROUP BY 1),
ev AS (SELECT subject_id, count(*) AS n_events FROM events GROUP BY 1)
SELECT u.subject_id, u.n_lessons, coalesce(e.n_events, 0) AS n_events
FROM used u LEFT JOIN ev e ON u.subject_id IS NOT DISTINCT FROM e.subject_id
WHERE NOT EXISTS (SELECT 1 FROM subjects s WHERE s.subject_id = u.subject_id)"""

STATUS_PROFILE_SQL = """
SELECT status, count(*) AS n_rows, lower(status) = 'completed' AS counts_as_completed
FROM bookings GROUP BY status"""

DUPLICATE_ENTITIES_SQL = """
SELECT 'lessons' AS table_name, lesson_id AS id, count(*) AS n_rows,
       count(DISTINCT (lesson_id, relationship_id, subject_id)) AS n_distinct_rows
FROM lessons WHERE lesson_id IS NOT NULL GROUP BY lesson_id HAVING count(*) > 1
UNION ALL
SELECT 'relationship', relationship_id, count(*),
       count(DISTINCT (relationship_id, tutor_id, student_id))
FROM relationship WHERE relationship_id IS NOT NULL GROUP BY relationship_id HAVING count(*) > 1
UNION ALL
SELECT 'subjects', subject_id, count(*),
       count(DISTINCT (subject_id, subject_name, "left", "right", roll_up_to))
FROM subjects WHERE subject_id IS NOT NULL GROUP BY subject_id HAVING count(*) > 1"""

FUTURE_COMPLETED_LESSONS_SQL = (
    with_ctes(STAGED_BOOKINGS_CTE, COMPLETED_CTE)
    + " SELECT * FROM completed WHERE lesson_finished_at > TIMESTAMP '2026-07-01 00:00:00'"
)

INVALID_LESSON_TIMES_SQL = with_ctes(STAGED_BOOKINGS_CTE) + """
SELECT booking_id, lesson_id, start_at, finish_at,
       CASE WHEN finish_at IS NULL THEN 'no_finish' ELSE 'finish_before_start' END AS problem
FROM staged_bookings
WHERE lower(status) = 'completed'
  AND (finish_at IS NULL OR (start_at IS NOT NULL AND finish_at < start_at))"""

SUBJECT_TREE_CHECK_SQL = """
SELECT subject_id, subject_name, problem FROM (
  SELECT s.subject_id, s.subject_name, CASE
      WHEN s."left" IS NULL OR s."right" IS NULL THEN 'missing_bounds'
      WHEN s."left" >= s."right" THEN 'bad_bounds'
      WHEN s.roll_up_to IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM subjects p WHERE p.subject_id = s.roll_up_to) THEN 'unknown_parent'
      WHEN EXISTS (SELECT 1 FROM subjects p WHERE p.subject_id = s.roll_up_to
                   AND NOT coalesce(p."left" < s."left" AND p."right" > s."right", false)) THEN 'outside_parent'
      WHEN (SELECT count(*) FROM subjects d WHERE d.subject_id = s.subject_id) > 1 THEN 'duplicate_id'
    END AS problem
  FROM subjects s) WHERE problem IS NOT NULL"""
