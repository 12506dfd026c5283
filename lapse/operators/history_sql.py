"""Plain-SQL statements (DuckDB dialect) of the student histories.

Reference instant 2026-07-01 00:00 UTC.
"""

from lapse.operators.lifecycle_sql import (
    AS_OF_TEXT,
    BASE,
    LESSON_ORDER,
    MERGED_BOOKINGS_CTES,
    lifecycle_ctes,
    with_ctes,
)

AS_OF = f"TIMESTAMP '{AS_OF_TEXT}'"
DAYS = "CAST(floor((epoch_us({b}) - epoch_us({a})) / 86400000000) AS BIGINT)"

# Lessons finished by the reference instant, each with the student's neighbouring finishes.
SEEN = BASE + f""",
seen AS (
  SELECT *, lag(lesson_finished_at) OVER w AS before_at, lead(lesson_finished_at) OVER w AS after_at,
         first(lesson_finished_at) OVER w AS start_at, first(subject_id) OVER w AS start_subject,
         row_number() OVER w AS n
  FROM completed WHERE student_id IS NOT NULL AND lesson_finished_at <= {AS_OF}
  WINDOW w AS (PARTITION BY student_id ORDER BY {LESSON_ORDER})
)"""

STUDENT_STATUS_PERIODS_SQL = SEEN + f""",
starts AS (
  SELECT student_id, 'active' AS status, lesson_finished_at AS valid_from FROM seen
  WHERE before_at IS NULL OR lesson_finished_at >= before_at + INTERVAL 30 DAY
  UNION ALL
  SELECT student_id, 'churned', lesson_finished_at + INTERVAL 30 DAY FROM seen
  WHERE lesson_finished_at + INTERVAL 30 DAY <= {AS_OF}
    AND (after_at IS NULL OR after_at > lesson_finished_at + INTERVAL 30 DAY)
),
periods AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY student_id ORDER BY valid_from) AS valid_to FROM starts
)
SELECT p.student_id, p.status, p.valid_from, p.valid_to, count(s.student_id) AS completed_lessons
FROM periods p LEFT JOIN seen s ON s.student_id = p.student_id AND s.lesson_finished_at >= p.valid_from
  AND (p.valid_to IS NULL OR s.lesson_finished_at < p.valid_to)
GROUP BY ALL"""

FIRST_CHURN_SURVIVAL_SQL = SEEN + f""",
churns AS (
  SELECT student_id, min(lesson_finished_at) + INTERVAL 30 DAY AS churned_at FROM seen
  WHERE lesson_finished_at + INTERVAL 30 DAY <= coalesce(after_at, {AS_OF}) GROUP BY 1
),
students AS (
  SELECT s.start_subject AS subject_id, c.churned_at IS NOT NULL AS churned,
         {DAYS.format(a='s.start_at', b=f'coalesce(c.churned_at, {AS_OF})')} AS days
  FROM seen s LEFT JOIN churns c USING (student_id) WHERE s.n = 1
),
steps AS (
  SELECT c.subject_id, c.days,
         (SELECT count(*) FROM students a
          WHERE a.subject_id IS NOT DISTINCT FROM c.subject_id AND a.days >= c.days) AS at_risk,
         c.churned
  FROM (SELECT subject_id, days, count(*) AS churned FROM students WHERE churned GROUP BY ALL) c
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY subject_id ORDER BY days) AS survival
FROM steps"""

TUTOR_EXPECTED_CHURN_SQL = SEEN + f""",
counting AS (
  SELECT tutor_id, subject_id, lesson_finished_at < start_at + INTERVAL 90 DAY AS is_new,
         CAST(after_at IS NULL OR after_at >= lesson_finished_at + INTERVAL 30 DAY AS INT) AS lost
  FROM seen WHERE lesson_finished_at + INTERVAL 30 DAY <= {AS_OF}
),
rated AS (SELECT *, avg(lost) OVER (PARTITION BY subject_id, is_new) AS rate FROM counting)
SELECT tutor_id, count(*) AS lessons, CAST(sum(lost) AS BIGINT) AS churns, sum(rate) AS expected_churns,
       CASE WHEN sum(rate) > 0 THEN sum(lost) / sum(rate) END AS churn_ratio
FROM rated GROUP BY tutor_id"""

# Events over the exported bookings and over those merged with the later delivery.
RESTATED_MONTHS_SQL = with_ctes(
    MERGED_BOOKINGS_CTES,
    lifecycle_ctes("staged_bookings", AS_OF_TEXT, "_reported"),
    lifecycle_ctes("merged_bookings", AS_OF_TEXT, "_restated"),
) + f""",
o AS (SELECT *, true AS found FROM events_reported WHERE event_at < {AS_OF}),
n AS (SELECT *, true AS found FROM events_restated WHERE event_at < {AS_OF})
SELECT CAST(date_trunc('month', coalesce(o.event_at, n.event_at)) AS DATE) AS event_month,
       coalesce(o.event_type, n.event_type) AS event_type,
       count(o.found) AS reported_events, count(n.found) AS restated_events,
       count(*) FILTER (WHERE o.found IS NULL) AS added,
       count(*) FILTER (WHERE n.found IS NULL) AS removed,
       count(*) FILTER (WHERE o.found AND n.found AND (o.tutor_id IS DISTINCT FROM n.tutor_id
                                                      OR o.subject_id IS DISTINCT FROM n.subject_id)) AS moved
FROM o FULL JOIN n ON o.student_id IS NOT DISTINCT FROM n.student_id
  AND o.event_type = n.event_type AND o.event_at = n.event_at
GROUP BY 1, 2"""
