"""Plain-SQL statements (DuckDB dialect) of the table access queries."""

from lapse.operators.lifecycle_sql import BASE, EVENT_SELECT

TABLE_SCAN_SQL = "SELECT lesson_id, relationship_id, subject_id FROM lessons"

VIEW_QUERY_SQL = BASE + " SELECT event_type, count(*) AS n FROM events GROUP BY event_type"

FULL_REFRESH_SQL = BASE + f" SELECT {EVENT_SELECT} FROM events"
