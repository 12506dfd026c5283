"""Plain-SQL statements (DuckDB dialect) of the merges and their checks."""

from lapse.operators.lifecycle_sql import MERGED_BOOKINGS_CTES, STAGED_SUBJECTS_SQL, staged_cte, with_ctes

KEYED_UPSERT_SQL = with_ctes(MERGED_BOOKINGS_CTES) + " SELECT * FROM merged_bookings"

# Every subjects row matches itself null-safely, so the merge leaves the table as staged.
SUBJECTS_SELF_UPSERT_SQL = STAGED_SUBJECTS_SQL

UPSERT_CONFLICT_CHECK_SQL = with_ctes(staged_cte("staged_updates", "booking_updates")) + """
SELECT booking_id, lesson_id, start_at, finish_at, count(*) AS n_source_rows
FROM staged_updates GROUP BY ALL HAVING count(*) > 1"""
