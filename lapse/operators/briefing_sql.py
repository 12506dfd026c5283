"""Plain-SQL statements (DuckDB dialect) of the month's briefing and closing report."""

from lapse.operators.lifecycle_sql import (
    BASE,
    COMPLETED_CTE,
    EVENTS_CTE_TEMPLATE,
    GAPS_CTE,
    LATEST_CTE,
    STAGED_BOOKINGS_CTE,
    TENURE_CTE,
    with_ctes,
)

# Churn and reactivation events of February 2026, in all and by day.
CLOSING_REPORT_SQL = BASE + """,
of_month AS (
  SELECT event_type, CAST(event_at AS DATE) AS event_date FROM events
  WHERE event_at >= TIMESTAMP '2026-02-01' AND event_at < TIMESTAMP '2026-03-01'
)
SELECT 'overall' AS report, CAST(NULL AS DATE) AS event_date, t.event_type, count(m.event_type) AS total_events
FROM (VALUES ('churn'), ('reactivation')) t(event_type) LEFT JOIN of_month m USING (event_type) GROUP BY ALL
UNION ALL
SELECT 'daily', event_date, event_type, count(*) FROM of_month GROUP BY ALL"""

# March 2026 against February, from lessons finished by 2026-04-01.
MONTH_BRIEFING_SQL = with_ctes(
    STAGED_BOOKINGS_CTE,
    COMPLETED_CTE.replace(
        "b.finish_at IS NOT NULL", "b.finish_at IS NOT NULL AND b.finish_at <= TIMESTAMP '2026-04-01'"
    ),
    GAPS_CTE,
    LATEST_CTE,
    EVENTS_CTE_TEMPLATE.format(as_of="2026-04-01 00:00:00"),
    TENURE_CTE,
) + """,
grouped AS (
  SELECT 'overall' AS section, 'all' AS group_value, event_type, event_at, student_id FROM events
  UNION ALL SELECT 'subject', CAST(subject_id AS VARCHAR), event_type, event_at, student_id FROM events
  UNION ALL SELECT 'tutor', CAST(tutor_id AS VARCHAR), event_type, event_at, student_id FROM events
  UNION ALL SELECT 'tenure', student_tenure_segment, event_type, event_at, student_id FROM tenure_events
  UNION ALL SELECT 'overall', 'all', unnest(['churn', 'reactivation']), NULL, NULL
),
marked AS (
  SELECT *, coalesce(event_at >= TIMESTAMP '2026-03-01', false) AS this_month FROM grouped
  WHERE event_at IS NULL OR (event_at >= TIMESTAMP '2026-02-01' AND event_at < TIMESTAMP '2026-04-01')
)
SELECT section, group_value, event_type, count(*) FILTER (WHERE this_month) AS event_count,
       count(DISTINCT student_id) FILTER (WHERE this_month) AS student_count,
       count(event_at) FILTER (WHERE NOT this_month) AS previous_event_count,
       CASE WHEN section = 'subject' THEN
         (SELECT min(subject_name) FROM subjects s WHERE CAST(s.subject_id AS VARCHAR) = group_value)
       END AS subject_name
FROM marked GROUP BY section, group_value, event_type"""
