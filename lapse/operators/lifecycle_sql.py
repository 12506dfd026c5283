"""Plain-SQL statements (DuckDB dialect) of the staging and lifecycle results.

They state each result the direct way: one window per student over every
completed lesson, no timeline.  The tests run them over the raw export
tables, registered as views under their own names, and compare.  Parameters
are the jobs' standard ones: reference instant 2026-07-01 00:00 UTC, 30 days.
"""

# Staged bookings: trimmed day-first text parsed as UTC wall-clock; NULL text is null.
STAGED_BOOKINGS_CTE = """
staged_bookings AS (
  SELECT CAST(booking_id AS BIGINT) AS booking_id,
         CAST(lesson_id AS BIGINT) AS lesson_id,
         CASE WHEN start_at IS NULL OR trim(start_at) = 'NULL' THEN NULL
              ELSE strptime(trim(start_at), '%d/%m/%Y %H:%M') END AS start_at,
         CASE WHEN finish_at IS NULL OR trim(finish_at) = 'NULL' THEN NULL
              ELSE strptime(trim(finish_at), '%d/%m/%Y %H:%M') END AS finish_at,
         status
  FROM bookings
)"""

COMPLETED_CTE = """
completed AS (
  SELECT r.student_id, l.relationship_id, r.tutor_id, l.lesson_id, l.subject_id, b.booking_id,
         b.start_at AS lesson_start_at, b.finish_at AS lesson_finished_at, b.status AS booking_status
  FROM staged_bookings b
  JOIN lessons l ON b.lesson_id = l.lesson_id
  JOIN relationship r ON l.relationship_id = r.relationship_id
  WHERE lower(b.status) = 'completed' AND b.finish_at IS NOT NULL
)"""

LESSON_ORDER = """lesson_finished_at ASC NULLS FIRST, lesson_id ASC NULLS FIRST,
    booking_id ASC NULLS FIRST, lesson_start_at ASC NULLS FIRST,
    relationship_id ASC NULLS FIRST, tutor_id ASC NULLS FIRST, subject_id ASC NULLS FIRST"""

LESSON_ORDER_DESC = """lesson_finished_at DESC NULLS LAST, lesson_id DESC NULLS LAST,
    booking_id DESC NULLS LAST, lesson_start_at DESC NULLS LAST,
    relationship_id DESC NULLS LAST, tutor_id DESC NULLS LAST, subject_id DESC NULLS LAST"""

GAPS_CTE = f"""
gaps0 AS (
  SELECT student_id, relationship_id, tutor_id, lesson_id, subject_id, booking_id,
         lesson_start_at, lesson_finished_at,
         lag(lesson_finished_at) OVER (PARTITION BY student_id ORDER BY {LESSON_ORDER})
           AS previous_lesson_finished_at
  FROM completed
),
gaps AS (
  SELECT *, CAST(floor((epoch_us(lesson_finished_at) - epoch_us(previous_lesson_finished_at))
                       / 86400000000) AS BIGINT) AS days_since_previous_completed_lesson
  FROM gaps0
)"""

LATEST_CTE = f"""
latest AS (
  SELECT student_id, relationship_id, tutor_id, lesson_id, subject_id, lesson_finished_at FROM (
    SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY {LESSON_ORDER_DESC}) AS rn
    FROM gaps) WHERE rn = 1
)"""

EVENTS_CTE_TEMPLATE = """
events AS (
  SELECT student_id, relationship_id, tutor_id, lesson_id AS anchor_lesson_id, subject_id,
         'churn' AS event_type, previous_lesson_finished_at + INTERVAL 30 DAY AS event_at,
         previous_lesson_finished_at, lesson_finished_at AS current_lesson_finished_at,
         days_since_previous_completed_lesson
  FROM gaps WHERE days_since_previous_completed_lesson >= 30
  UNION ALL
  SELECT student_id, relationship_id, tutor_id, lesson_id, subject_id,
         'reactivation', lesson_finished_at, previous_lesson_finished_at, lesson_finished_at,
         days_since_previous_completed_lesson
  FROM gaps WHERE days_since_previous_completed_lesson >= 30
  UNION ALL
  SELECT student_id, relationship_id, tutor_id, lesson_id, subject_id,
         'churn', lesson_finished_at + INTERVAL 30 DAY, lesson_finished_at, CAST(NULL AS TIMESTAMP),
         CAST(floor((epoch_us(TIMESTAMP '{as_of}') - epoch_us(lesson_finished_at)) / 86400000000) AS BIGINT)
  FROM latest WHERE lesson_finished_at + INTERVAL 30 DAY <= TIMESTAMP '{as_of}'
)"""

AS_OF_TEXT = "2026-07-01 00:00:00"

EVENT_SELECT = """student_id, relationship_id, tutor_id, anchor_lesson_id, subject_id, event_type,
  event_at, previous_lesson_finished_at, current_lesson_finished_at,
  days_since_previous_completed_lesson"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


BASE = with_ctes(
    STAGED_BOOKINGS_CTE,
    COMPLETED_CTE,
    GAPS_CTE,
    LATEST_CTE,
    EVENTS_CTE_TEMPLATE.format(as_of=AS_OF_TEXT),
)

TENURE_CTE = """
firsts AS (
  SELECT student_id, min(lesson_finished_at) AS first_completed_lesson_at
  FROM completed WHERE student_id IS NOT NULL GROUP BY student_id
),
tenure AS (
  SELECT e.*, f.first_completed_lesson_at,
         CAST(floor((epoch_us(e.event_at) - epoch_us(f.first_completed_lesson_at)) / 86400000000)
              AS BIGINT) AS student_tenure_days
  FROM events e JOIN firsts f ON e.student_id = f.student_id
),
tenure_events AS (
  SELECT *, CASE WHEN student_tenure_days < 90 THEN 'new' ELSE 'established' END
           AS student_tenure_segment
  FROM tenure
)"""

BASE_WITH_TENURE = BASE + "," + TENURE_CTE

STAGED_BOOKINGS_SQL = with_ctes(STAGED_BOOKINGS_CTE) + " SELECT * FROM staged_bookings"

STAGED_LESSONS_SQL = """SELECT CAST(lesson_id AS BIGINT) AS lesson_id,
  CAST(relationship_id AS BIGINT) AS relationship_id, CAST(subject_id AS BIGINT) AS subject_id
FROM lessons"""

STAGED_RELATIONSHIPS_SQL = """SELECT CAST(relationship_id AS BIGINT) AS relationship_id,
  CAST(tutor_id AS BIGINT) AS tutor_id, CAST(student_id AS BIGINT) AS student_id
FROM relationship"""

STAGED_SUBJECTS_SQL = """SELECT CAST(subject_id AS BIGINT) AS subject_id, subject_name,
  CAST("left" AS BIGINT) AS "left", CAST("right" AS BIGINT) AS "right",
  CAST(roll_up_to AS BIGINT) AS roll_up_to
FROM subjects"""

COMPLETED_LESSONS_SQL = with_ctes(STAGED_BOOKINGS_CTE, COMPLETED_CTE) + " SELECT * FROM completed"

LESSON_GAPS_SQL = BASE + " SELECT * FROM gaps"

REACTIVATION_EVENTS_SQL = BASE + f" SELECT {EVENT_SELECT} FROM events WHERE event_type = 'reactivation'"

CLOSED_CHURN_EVENTS_SQL = (
    BASE + f" SELECT {EVENT_SELECT} FROM events WHERE event_type = 'churn'"
    " AND current_lesson_finished_at IS NOT NULL"
)

LATEST_LESSON_SQL = BASE + " SELECT * FROM latest"

OPEN_CHURN_EVENTS_SQL = (
    BASE + f" SELECT {EVENT_SELECT} FROM events WHERE event_type = 'churn'"
    " AND current_lesson_finished_at IS NULL"
)

LIFECYCLE_EVENTS_SQL = BASE + f" SELECT {EVENT_SELECT} FROM events"

TENURE_EVENTS_SQL = BASE_WITH_TENURE + """ SELECT student_id, relationship_id, tutor_id,
  anchor_lesson_id, subject_id, event_type, event_at, previous_lesson_finished_at,
  current_lesson_finished_at, days_since_previous_completed_lesson, first_completed_lesson_at,
  student_tenure_days, student_tenure_segment FROM tenure_events"""

# Lessons finished by 2026-01-01, with events as of that instant.
POINT_IN_TIME_LIFECYCLE_SQL = (
    with_ctes(
        STAGED_BOOKINGS_CTE,
        COMPLETED_CTE.replace(
            "b.finish_at IS NOT NULL", "b.finish_at IS NOT NULL AND b.finish_at <= TIMESTAMP '2026-01-01'"
        ),
        GAPS_CTE,
        LATEST_CTE,
        EVENTS_CTE_TEMPLATE.format(as_of="2026-01-01 00:00:00"),
    )
    + f" SELECT {EVENT_SELECT} FROM events"
)

# Closed churns with the ids of the lesson just before the gap.
CHURN_ATTRIBUTION_PREVIOUS_LESSON_SQL = BASE + f""",
ordered AS (
  SELECT *, lag(student_id) OVER w AS p_student, lag(relationship_id) OVER w AS p_rel,
         lag(tutor_id) OVER w AS p_tutor, lag(lesson_id) OVER w AS p_lesson,
         lag(subject_id) OVER w AS p_subject
  FROM gaps WINDOW w AS (PARTITION BY student_id ORDER BY {LESSON_ORDER})
)
SELECT p_student AS student_id, p_rel AS relationship_id, p_tutor AS tutor_id,
       p_lesson AS anchor_lesson_id, p_subject AS subject_id, 'churn' AS event_type,
       previous_lesson_finished_at + INTERVAL 30 DAY AS event_at, previous_lesson_finished_at,
       lesson_finished_at AS current_lesson_finished_at, days_since_previous_completed_lesson
FROM ordered WHERE days_since_previous_completed_lesson >= 30"""


def lifecycle_ctes(bookings_cte: str, as_of: str, suffix: str) -> str:
    """The completed, gaps, latest and events CTEs over a staged bookings CTE.

    Every CTE name gets ``suffix``, so two event sets (before and after a
    delivery) can live in one statement.
    """
    body = ",".join([COMPLETED_CTE, GAPS_CTE, LATEST_CTE, EVENTS_CTE_TEMPLATE.format(as_of=as_of)])
    for name in ("staged_bookings", "completed", "gaps0", "gaps", "latest", "events"):
        body = body.replace(f"{name} AS (", f"{name}{suffix} AS (")
        body = body.replace(f"FROM {name}\n", f"FROM {name}{suffix}\n")
        body = body.replace(f"FROM {name} ", f"FROM {name}{suffix} ")
        body = body.replace(f"FROM {name})", f"FROM {name}{suffix})")
    return body.replace(f"FROM staged_bookings{suffix} b", f"FROM {bookings_cte} b")


def staged_cte(name: str, table: str) -> str:
    """Staged bookings CTE ``name`` over raw table ``table``."""
    return STAGED_BOOKINGS_CTE.replace("staged_bookings AS (", f"{name} AS (").replace(
        "FROM bookings", f"FROM {table}"
    )


# Staged bookings after the later delivery: each key (null equal to null)
# present in the delivery takes its status; new keys are added.
MERGED_BOOKINGS_CTES = (
    staged_cte("staged_bookings", "bookings")
    + ","
    + staged_cte("staged_updates", "booking_updates")
    + """,
merged_bookings AS (
  SELECT t.booking_id, t.lesson_id, t.start_at, t.finish_at,
         CASE WHEN u.matched THEN u.status ELSE t.status END AS status
  FROM staged_bookings t LEFT JOIN (SELECT DISTINCT *, true AS matched FROM staged_updates) u
    ON t.booking_id IS NOT DISTINCT FROM u.booking_id AND t.lesson_id IS NOT DISTINCT FROM u.lesson_id
   AND t.start_at IS NOT DISTINCT FROM u.start_at AND t.finish_at IS NOT DISTINCT FROM u.finish_at
  UNION ALL
  SELECT DISTINCT u.* FROM staged_updates u WHERE NOT EXISTS (
    SELECT 1 FROM staged_bookings t
    WHERE t.booking_id IS NOT DISTINCT FROM u.booking_id AND t.lesson_id IS NOT DISTINCT FROM u.lesson_id
      AND t.start_at IS NOT DISTINCT FROM u.start_at AND t.finish_at IS NOT DISTINCT FROM u.finish_at)
)"""
)
