"""Plain-SQL statements (DuckDB dialect) of the analytics and subject roll-ups.

Reference instant 2026-07-01 00:00 UTC.
"""

from lapse.operators.lifecycle_sql import BASE

DAYS = "CAST(floor((epoch_us({b}) - epoch_us({a})) / 86400000000) AS BIGINT)"
AS_OF = "TIMESTAMP '2026-07-01 00:00:00'"
MONTH_OF = "CAST(date_trunc('month', {c}) AS DATE)"

AT_RISK_STUDENTS_SQL = BASE + f""",
counts AS (SELECT student_id, count(*) AS n FROM completed GROUP BY 1)
SELECT l.student_id, l.tutor_id, l.subject_id, l.lesson_id AS last_lesson_id,
       l.lesson_finished_at AS last_lesson_finished_at,
       {DAYS.format(a='l.lesson_finished_at', b=AS_OF)} AS days_inactive, c.n AS completed_lessons
FROM latest l JOIN counts c ON l.student_id = c.student_id
WHERE l.student_id IS NOT NULL
  AND {DAYS.format(a='l.lesson_finished_at', b=AS_OF)} BETWEEN 21 AND 29"""

AT_RISK_BY_TUTOR_SQL = f"""
SELECT tutor_id, count(*) AS at_risk_students, avg(days_inactive) AS mean_days_inactive,
       CAST(sum(completed_lessons) AS BIGINT) AS completed_lessons
FROM ({AT_RISK_STUDENTS_SQL}) GROUP BY tutor_id"""

STUDENT_CYCLES_SQL = BASE + """
SELECT student_id,
       count(*) FILTER (WHERE event_type = 'reactivation') AS n_reactivations,
       count(*) FILTER (WHERE event_type = 'churn') AS n_churns,
       bool_or(event_type = 'churn' AND current_lesson_finished_at IS NULL) AS currently_churned,
       CAST(coalesce(sum(days_since_previous_completed_lesson)
            FILTER (WHERE event_type = 'reactivation'), 0) AS BIGINT) AS total_days_away
FROM events WHERE student_id IS NOT NULL GROUP BY student_id"""

MONTHLY_ACTIVE_STUDENTS_SQL = BASE + f"""
SELECT {MONTH_OF.format(c='lesson_finished_at')} AS activity_month,
       count(DISTINCT student_id) AS active_students, count(*) AS completed_lessons
FROM completed GROUP BY 1"""

COHORT_RETENTION_SQL = BASE + f""",
sm AS (SELECT DISTINCT student_id, {MONTH_OF.format(c='lesson_finished_at')} AS month
       FROM completed WHERE student_id IS NOT NULL),
cohort AS (SELECT student_id, min(month) AS cohort_month FROM sm GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1),
last_month AS (SELECT max(month) AS m FROM sm),
grid AS (
  SELECT s.cohort_month, s.cohort_size, CAST(k.generate_series AS BIGINT) AS month_offset
  FROM sizes s, last_month lm,
       generate_series(0, date_diff('month', s.cohort_month, lm.m)) k
),
active AS (
  SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, sm.month) AS BIGINT) AS month_offset,
         count(*) AS active_students
  FROM sm JOIN cohort c USING (student_id) GROUP BY 1, 2
)
SELECT g.cohort_month, g.month_offset, g.cohort_size,
       CAST(coalesce(a.active_students, 0) AS BIGINT) AS active_students,
       coalesce(a.active_students, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN active a USING (cohort_month, month_offset)"""

CHURN_RATE_MONTHLY_SQL = BASE + f""",
mas AS (SELECT {MONTH_OF.format(c='lesson_finished_at')} AS m,
               count(DISTINCT student_id) AS active FROM completed GROUP BY 1),
ch AS (SELECT {MONTH_OF.format(c='event_at')} AS m, count(DISTINCT student_id) AS churned
       FROM events WHERE event_type = 'churn' AND student_id IS NOT NULL GROUP BY 1)
SELECT mas.m AS event_month, CAST(coalesce(ch.churned, 0) AS BIGINT) AS churned_students,
       CAST(coalesce(p.active, 0) AS BIGINT) AS prior_active,
       CASE WHEN coalesce(p.active, 0) > 0 THEN coalesce(ch.churned, 0) / p.active END AS churn_rate
FROM mas LEFT JOIN ch ON ch.m = mas.m
LEFT JOIN mas p ON p.m = CAST(mas.m - INTERVAL 1 MONTH AS DATE)
WHERE mas.m > (SELECT min(m) FROM mas)"""

GAP_HISTOGRAM_SQL = BASE + """,
b AS (
  SELECT * FROM (VALUES ('0-6', 0, 6), ('7-13', 7, 13), ('14-20', 14, 20), ('21-29', 21, 29),
                        ('30-59', 30, 59), ('60-89', 60, 89), ('90-179', 90, 179),
                        ('180+', 180, NULL)) t(bucket, lo, hi)
),
g AS (SELECT days_since_previous_completed_lesson AS d FROM gaps
      WHERE days_since_previous_completed_lesson IS NOT NULL),
counts AS (
  SELECT b.bucket, CAST(b.lo AS BIGINT) AS bucket_start,
         (SELECT count(*) FROM g WHERE g.d >= b.lo AND (b.hi IS NULL OR g.d <= b.hi)) AS n_gaps
  FROM b
)
SELECT bucket, bucket_start, n_gaps,
       CASE WHEN (SELECT count(*) FROM g) > 0 THEN n_gaps / (SELECT count(*) FROM g) END AS share
FROM counts"""

TUTOR_CHURN_SHARE_SQL = BASE + """,
l AS (SELECT tutor_id, count(*) AS lessons FROM completed GROUP BY 1),
e AS (SELECT tutor_id, count(*) FILTER (WHERE event_type = 'churn') AS churns,
             count(*) FILTER (WHERE event_type = 'reactivation') AS reactivations
      FROM events GROUP BY 1)
SELECT l.tutor_id, l.lessons, coalesce(e.churns, 0) AS churns,
       coalesce(e.reactivations, 0) AS reactivations,
       100.0 * coalesce(e.churns, 0) / l.lessons AS churns_per_100_lessons
FROM l LEFT JOIN e ON l.tutor_id IS NOT DISTINCT FROM e.tutor_id"""

REACTIVATION_LAG_BY_SUBJECT_SQL = BASE + """
SELECT subject_id, count(*) AS reactivations, count(DISTINCT student_id) AS students,
       avg(days_since_previous_completed_lesson) AS mean_days_away,
       max(days_since_previous_completed_lesson) AS max_days_away
FROM events WHERE event_type = 'reactivation' GROUP BY subject_id"""

PARENT_SUBJECT_MONTHLY_SQL = BASE + f""",
pm AS (SELECT DISTINCT subject_id, coalesce(roll_up_to, subject_id) AS parent_subject_id FROM subjects)
SELECT {MONTH_OF.format(c='e.event_at')} AS event_month, e.event_type, pm.parent_subject_id,
       count(*) AS event_count, count(DISTINCT e.student_id) AS student_count
FROM events e LEFT JOIN pm ON e.subject_id = pm.subject_id GROUP BY 1, 2, 3"""

ROOT_SUBJECT_MONTHLY_SQL = BASE + f""",
roots AS (SELECT subject_id, "left", "right" FROM subjects
          WHERE roll_up_to IS NULL AND "left" IS NOT NULL AND "right" IS NOT NULL),
rm AS (SELECT DISTINCT s.subject_id, r.subject_id AS root_subject_id
       FROM subjects s JOIN roots r ON r."left" <= s."left" AND r."right" >= s."right"
       WHERE s."left" IS NOT NULL AND s."right" IS NOT NULL)
SELECT {MONTH_OF.format(c='e.event_at')} AS event_month, e.event_type, rm.root_subject_id,
       count(*) AS event_count, count(DISTINCT e.student_id) AS student_count
FROM events e LEFT JOIN rm ON e.subject_id = rm.subject_id GROUP BY 1, 2, 3"""

SUBJECT_ANCESTORS_SQL = """
WITH RECURSIVE walk(subject_id, ancestor_id, depth) AS (
  SELECT DISTINCT subject_id, subject_id, CAST(0 AS BIGINT) FROM subjects
  UNION
  SELECT w.subject_id, e.roll_up_to, w.depth + 1
  FROM walk w JOIN (SELECT DISTINCT subject_id, roll_up_to FROM subjects
                    WHERE roll_up_to IS NOT NULL) e ON e.subject_id = w.ancestor_id
)
SELECT subject_id, ancestor_id, min(depth) AS depth FROM walk GROUP BY 1, 2"""

# Students with completed lessons by the reference instant, and their figures.
_FINISHED_BY_AS_OF = "b.finish_at IS NOT NULL AND b.finish_at <= TIMESTAMP '2026-07-01 00:00:00'"
STUDENT_FEATURES_SQL = BASE.replace("b.finish_at IS NOT NULL", _FINISHED_BY_AS_OF) + f"""
SELECT g.student_id, count(*) AS n_lessons, count(DISTINCT g.tutor_id) AS n_tutors,
       count(DISTINCT g.subject_id) AS n_subjects, min(g.lesson_finished_at) AS first_finished_at,
       max(g.lesson_finished_at) AS last_finished_at,
       {DAYS.format(a='max(g.lesson_finished_at)', b=AS_OF)} AS days_since_last,
       avg(g.days_since_previous_completed_lesson) AS mean_gap_days,
       max(g.days_since_previous_completed_lesson) AS max_gap_days,
       coalesce(any_value(e.n_churns), 0) AS n_churns,
       coalesce(any_value(e.n_reactivations), 0) AS n_reactivations
FROM gaps g LEFT JOIN (
  SELECT student_id, count(*) FILTER (WHERE event_type = 'churn') AS n_churns,
         count(*) FILTER (WHERE event_type = 'reactivation') AS n_reactivations
  FROM events GROUP BY 1) e ON g.student_id = e.student_id
WHERE g.student_id IS NOT NULL GROUP BY g.student_id"""

ANCESTOR_SUBJECT_MONTHLY_SQL = BASE.replace("WITH ", "WITH RECURSIVE ", 1) + f""",
walk(subject_id, ancestor_id) AS (
  SELECT DISTINCT subject_id, subject_id FROM subjects
  UNION
  SELECT w.subject_id, e.roll_up_to
  FROM walk w JOIN (SELECT DISTINCT subject_id, roll_up_to FROM subjects
                    WHERE roll_up_to IS NOT NULL) e ON e.subject_id = w.ancestor_id
)
SELECT {MONTH_OF.format(c='e.event_at')} AS event_month, e.event_type, w.ancestor_id AS ancestor_subject_id,
       count(*) AS event_count, count(DISTINCT e.student_id) AS student_count
FROM events e LEFT JOIN walk w ON e.subject_id = w.subject_id GROUP BY 1, 2, 3"""
