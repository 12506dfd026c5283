"""Plain-SQL statements (DuckDB dialect) of the summaries and reports.

Built on the event statements of :mod:`lapse.operators.lifecycle_sql`;
report month February 2026.
"""

from lapse.operators.lifecycle_sql import BASE, BASE_WITH_TENURE, EVENT_SELECT

MONTH_LO = "TIMESTAMP '2026-02-01 00:00:00'"
MONTH_HI = "TIMESTAMP '2026-03-01 00:00:00'"
IN_MONTH = f"event_at >= {MONTH_LO} AND event_at < {MONTH_HI}"

MONTH_OF = "CAST(date_trunc('month', event_at) AS DATE)"

LIFECYCLE_MONTHLY_SQL = BASE + f"""
SELECT {MONTH_OF} AS event_month, event_type, count(*) AS event_count,
       count(DISTINCT student_id) AS student_count
FROM events GROUP BY 1, 2"""

SUBJECT_MONTHLY_CTE = f""",
subject_monthly AS (
  SELECT {MONTH_OF} AS event_month, e.event_type, e.subject_id, s.subject_name,
         count(*) AS event_count, count(DISTINCT e.student_id) AS student_count
  FROM events e LEFT JOIN subjects s ON e.subject_id = s.subject_id
  GROUP BY 1, 2, 3, 4
)"""

SUBJECT_MONTHLY_SQL = BASE + SUBJECT_MONTHLY_CTE + " SELECT * FROM subject_monthly"

TUTOR_MONTHLY_CTE = f""",
tutor_monthly AS (
  SELECT {MONTH_OF} AS event_month, event_type, tutor_id, count(*) AS event_count,
         count(DISTINCT student_id) AS student_count
  FROM events GROUP BY 1, 2, 3
)"""

TUTOR_MONTHLY_SQL = BASE + TUTOR_MONTHLY_CTE + " SELECT * FROM tutor_monthly"

TENURE_MONTHLY_CTE = f""",
tenure_monthly AS (
  SELECT {MONTH_OF} AS event_month, event_type, student_tenure_segment,
         count(*) AS event_count, count(DISTINCT student_id) AS student_count,
         CAST(avg(student_tenure_days) AS DOUBLE) AS avg_student_tenure_days
  FROM tenure_events GROUP BY 1, 2, 3
)"""

TENURE_MONTHLY_SQL = BASE_WITH_TENURE + TENURE_MONTHLY_CTE + " SELECT * FROM tenure_monthly"

CHURN_IN_MONTH_SQL = BASE + f" SELECT {EVENT_SELECT} FROM events WHERE event_type = 'churn' AND {IN_MONTH}"

REACTIVATION_IN_MONTH_SQL = (
    BASE + f" SELECT {EVENT_SELECT} FROM events WHERE event_type = 'reactivation' AND {IN_MONTH}"
)

SUBJECT_MONTH_RANKED_SQL = BASE + SUBJECT_MONTHLY_CTE + """
SELECT subject_id, subject_name, event_type, event_count, student_count,
       CAST(row_number() OVER (PARTITION BY event_type ORDER BY event_count DESC,
            subject_id ASC NULLS FIRST, subject_name ASC NULLS FIRST) AS BIGINT) AS event_rank
FROM subject_monthly WHERE event_month = DATE '2026-02-01'"""

TUTOR_MONTH_RANKED_SQL = BASE + TUTOR_MONTHLY_CTE + """
SELECT tutor_id, event_type, event_count, student_count,
       CAST(row_number() OVER (PARTITION BY event_type ORDER BY event_count DESC,
            tutor_id ASC NULLS FIRST) AS BIGINT) AS event_rank
FROM tutor_monthly WHERE event_month = DATE '2026-02-01'"""

TENURE_IN_MONTH_SQL = BASE_WITH_TENURE + TENURE_MONTHLY_CTE + """
SELECT student_tenure_segment, event_type, event_count, student_count, avg_student_tenure_days
FROM tenure_monthly WHERE event_month = DATE '2026-02-01'"""

SUBJECT_RANK_ALL_MONTHS_SQL = BASE + SUBJECT_MONTHLY_CTE + """
SELECT event_month, subject_id, subject_name, event_type, event_count, student_count,
       CAST(row_number() OVER (PARTITION BY event_month, event_type ORDER BY event_count DESC,
            subject_id ASC NULLS FIRST, subject_name ASC NULLS FIRST) AS BIGINT) AS event_rank
FROM subject_monthly"""

MONTH_TOTALS_SQL = BASE + f"""
SELECT 'churn_feb2026' AS metric, count(*) AS total_events
FROM events WHERE event_type = 'churn' AND {IN_MONTH}
UNION ALL
SELECT 'reactivation_feb2026', count(*)
FROM events WHERE event_type = 'reactivation' AND {IN_MONTH}"""

DAILY_VOLUMES_SQL = BASE + f"""
SELECT CAST(event_at AS DATE) AS event_date, event_type, count(*) AS daily_events
FROM events WHERE {IN_MONTH} GROUP BY 1, 2 ORDER BY 1, 2"""
