"""Plain-SQL statements (DuckDB dialect) of the refresh results.

The rebuild's row counts are the counts of each table's own statement; the
merge-mode fact is the recomputed fact after the later delivery plus every
earlier row whose key it no longer holds.
"""

from lapse.operators import lifecycle_sql as L
from lapse.operators import summaries_sql as S
from lapse.operators.lifecycle_sql import EVENT_SELECT, MERGED_BOOKINGS_CTES, lifecycle_ctes, with_ctes

# Statement of each stored table of a rebuild, in refresh order.
REBUILD_TABLE_SQL = {
    "stage_bookings": L.STAGED_BOOKINGS_SQL,
    "stage_lessons": L.STAGED_LESSONS_SQL,
    "stage_relationships": L.STAGED_RELATIONSHIPS_SQL,
    "stage_subjects": L.STAGED_SUBJECTS_SQL,
    "completed_lessons": L.COMPLETED_LESSONS_SQL,
    "lesson_gaps": L.LESSON_GAPS_SQL,
    "lifecycle_events": L.LIFECYCLE_EVENTS_SQL,
    "tenure_events": L.TENURE_EVENTS_SQL,
    "lifecycle_monthly": S.LIFECYCLE_MONTHLY_SQL,
    "subject_monthly": S.SUBJECT_MONTHLY_SQL,
    "tutor_monthly": S.TUTOR_MONTHLY_SQL,
    "tenure_monthly": S.TENURE_MONTHLY_SQL,
    "churn_in_month": S.CHURN_IN_MONTH_SQL,
    "reactivation_in_month": S.REACTIVATION_IN_MONTH_SQL,
    "subject_month_ranked": S.SUBJECT_MONTH_RANKED_SQL,
    "tutor_month_ranked": S.TUTOR_MONTH_RANKED_SQL,
    "tenure_in_month": S.TENURE_IN_MONTH_SQL,
}

REFRESH_REBUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"
    for name, sql in REBUILD_TABLE_SQL.items()
)

# Before and after the later delivery: events as of 2026-07-01 over the
# exported bookings, and as of 2026-08-01 over the merged bookings.
BEFORE_AND_AFTER = with_ctes(
    MERGED_BOOKINGS_CTES,
    lifecycle_ctes("staged_bookings", "2026-07-01 00:00:00", "_before"),
    lifecycle_ctes("merged_bookings", "2026-08-01 00:00:00", "_after"),
)

SAME_EVENT_KEY = """o.student_id IS NOT DISTINCT FROM n.student_id
  AND o.anchor_lesson_id IS NOT DISTINCT FROM n.anchor_lesson_id
  AND o.event_type IS NOT DISTINCT FROM n.event_type AND o.event_at IS NOT DISTINCT FROM n.event_at"""

REFRESH_MERGE_SQL = BEFORE_AND_AFTER + f"""
SELECT {EVENT_SELECT} FROM events_after
UNION ALL
SELECT {EVENT_SELECT} FROM events_before o
WHERE NOT EXISTS (SELECT 1 FROM events_after n WHERE {SAME_EVENT_KEY})"""

STALE_MERGE_EVENTS_SQL = BEFORE_AND_AFTER + f"""
SELECT {EVENT_SELECT} FROM events_before o
WHERE NOT EXISTS (SELECT 1 FROM events_after n WHERE {SAME_EVENT_KEY})"""

CHANGED_STUDENT_REFRESH_SQL = BEFORE_AND_AFTER + f" SELECT {EVENT_SELECT} FROM events_after"

# The declared not-null checks, each counted over its table's statement.
CURATED_NOT_NULL_CHECKS = [
    ("completed_lessons", "student_id"),
    ("completed_lessons", "lesson_id"),
    ("completed_lessons", "lesson_finished_at"),
    ("lesson_gaps", "student_id"),
    ("lesson_gaps", "lesson_id"),
    ("lifecycle_events", "student_id"),
    ("lifecycle_events", "event_type"),
    ("lifecycle_events", "event_at"),
    ("tenure_events", "student_id"),
    ("tenure_events", "event_type"),
    ("tenure_events", "student_tenure_segment"),
    ("lifecycle_monthly", "event_month"),
    ("lifecycle_monthly", "event_type"),
    ("subject_monthly", "event_month"),
    ("subject_monthly", "event_type"),
    ("subject_monthly", "subject_id"),
    ("tutor_monthly", "event_month"),
    ("tutor_monthly", "event_type"),
    ("tutor_monthly", "tutor_id"),
    ("tenure_monthly", "event_month"),
    ("tenure_monthly", "event_type"),
    ("tenure_monthly", "student_tenure_segment"),
    ("subject_month_ranked", "subject_id"),
    ("subject_month_ranked", "event_type"),
    ("subject_month_ranked", "event_rank"),
    ("tutor_month_ranked", "tutor_id"),
    ("tutor_month_ranked", "event_type"),
    ("tutor_month_ranked", "event_rank"),
    ("tenure_in_month", "student_tenure_segment"),
    ("tenure_in_month", "event_type"),
]

CURATED_CHECKS_SQL = "SELECT *, failures = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS failures "
    f"FROM ({REBUILD_TABLE_SQL[t]})"
    for t, c in CURATED_NOT_NULL_CHECKS
) + "\n)"
