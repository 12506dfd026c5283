"""Data-quality checks and profiles of the inputs and derived tables.

All checks are single aggregations or key joins: a not-null check counts
every column in one pass, a uniqueness check is a grouped count whose
partial step runs map-side, so a key repeated on a third of all rows is
combined before it is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.timeutil import instant
from lapse.schemas import COMPLETED_COLUMNS

COMPLETED = "completed"


def check_not_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per checked column: column_name and failures (null rows).

    A column without nulls still gets a row, with 0.  All columns are counted
    by one aggregation over the table.
    """
    columns = columns or df.columns
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).cast("long").alias(f"c{i}") for i, c in enumerate(columns)]
    )
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("failures"))
            for i, c in enumerate(columns)
        ]
    )
    return counts.select(F.inline(pairs))


def check_unique(df: DataFrame, keys: list[str], count_name: str = "n_rows") -> DataFrame:
    """Key values held by two or more rows, with their row count.

    Rows with a null in any key column are ignored.
    """
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (
        df.where(present)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def repeated_keys(df: DataFrame, keys: list[str], count_name: str = "n_rows") -> DataFrame:
    """Key values (null equal to null) held by two or more rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def run_not_null_checks(tables: dict[str, DataFrame], checks: dict[str, list[str]]) -> DataFrame:
    """Run declared not-null checks over named tables.

    Returns table_name, column_name, failures and passed (failures = 0), one
    row per declared check, in declaration order.
    """
    parts = []
    for name, cols in checks.items():
        parts.append(
            check_not_null(tables[name], cols).select(
                F.lit(name).alias("table_name"), "column_name", "failures"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


# The not-null checks declared on the curated tables.
CURATED_NOT_NULL = {
    "completed_lessons": ["student_id", "lesson_id", "lesson_finished_at"],
    "lesson_gaps": ["student_id", "lesson_id"],
    "lifecycle_events": ["student_id", "event_type", "event_at"],
    "tenure_events": ["student_id", "event_type", "student_tenure_segment"],
    "lifecycle_monthly": ["event_month", "event_type"],
    "subject_monthly": ["event_month", "event_type", "subject_id"],
    "tutor_monthly": ["event_month", "event_type", "tutor_id"],
    "tenure_monthly": ["event_month", "event_type", "student_tenure_segment"],
    "subject_month_ranked": ["subject_id", "event_type", "event_rank"],
    "tutor_month_ranked": ["tutor_id", "event_type", "event_rank"],
    "tenure_in_month": ["student_tenure_segment", "event_type"],
}


def _completed_bookings(bookings: DataFrame) -> DataFrame:
    return bookings.where(F.lower(F.col("status")) == F.lit(COMPLETED))


def orphan_bookings(bookings: DataFrame, lessons: DataFrame, relationships: DataFrame) -> DataFrame:
    """Completed bookings lost from the lesson chain, with the reason.

    'no_lesson': no lessons row has the booking's lesson_id (null included).
    'no_relationship': lessons rows exist, but none has a known relationship.
    Each reason takes one join of the bookings with lesson ids, in a form in which
    adaptive execution can split a lesson that has many bookings.
    """
    b = _completed_bookings(bookings).where(F.col("finish_at").isNotNull()).select("booking_id", "lesson_id")
    known = lessons.select("lesson_id").where(F.col("lesson_id").isNotNull())
    linked = lessons.join(relationships, "relationship_id", "left_semi").select("lesson_id")
    unlinked = known.join(linked, "lesson_id", "left_anti")

    def matched(ids: DataFrame, how: str, reason: str) -> DataFrame:
        ids = ids.withColumnRenamed("lesson_id", "known_id")
        return b.join(ids, b["lesson_id"].eqNullSafe(ids["known_id"]), how).withColumn("reason", F.lit(reason))

    lost = matched(known, "left_anti", "no_lesson").unionByName(matched(unlinked, "left_semi", "no_relationship"))
    return lost.select("booking_id", "lesson_id", "reason")


def invalid_lesson_times(bookings: DataFrame) -> DataFrame:
    """Completed bookings with no finish, or a finish before the start."""
    problem = F.when(F.col("finish_at").isNull(), F.lit("no_finish")).when(
        F.col("start_at").isNotNull() & (F.col("finish_at") < F.col("start_at")),
        F.lit("finish_before_start"),
    )
    return (
        _completed_bookings(bookings)
        .withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("booking_id", "lesson_id", "start_at", "finish_at", "problem")
    )


def future_completed_lessons(completed: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Completed lessons that finish after the reference instant."""
    return completed.where(F.col("lesson_finished_at") > instant(as_of)).select(*COMPLETED_COLUMNS)


def status_profile(bookings: DataFrame) -> DataFrame:
    """Each distinct raw status, its row count, and whether it counts as completed.

    The test is the lower-cased text equal to 'completed' with no trimming;
    null status gives null.
    """
    return bookings.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_rows"),
    ).select(
        "status",
        "n_rows",
        (F.lower(F.col("status")) == F.lit(COMPLETED)).alias("counts_as_completed"),
    )


def duplicate_entities(lessons: DataFrame, relationships: DataFrame, subjects: DataFrame) -> DataFrame:
    """Ids held by several rows of a dimension table, so joins on them fan out.

    n_distinct_rows = 1 means the rows are exact repeats; more means edits.
    """

    def dupes(df: DataFrame, table: str, id_col: str) -> DataFrame:
        whole = F.struct(*[F.col(c) for c in df.columns])
        return (
            df.where(F.col(id_col).isNotNull())
            .groupBy(F.col(id_col).alias("id"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(whole).alias("n_distinct_rows"))
            .where(F.col("n_rows") > 1)
            .select(F.lit(table).alias("table_name"), "id", "n_rows", "n_distinct_rows")
        )

    return (
        dupes(lessons, "lessons", "lesson_id")
        .unionByName(dupes(relationships, "relationship", "relationship_id"))
        .unionByName(dupes(subjects, "subjects", "subject_id"))
    )


def unknown_subjects(lessons: DataFrame, subjects: DataFrame, events: DataFrame) -> DataFrame:
    """Subject ids used by lessons (null included) that the subject tree lacks.

    n_lessons counts lessons rows with the id, n_events event rows with it.
    """
    used = lessons.groupBy("subject_id").agg(F.count(F.lit(1)).alias("n_lessons"))
    unknown = used.join(subjects.select("subject_id").distinct(), "subject_id", "left_anti")
    per_subject = events.groupBy("subject_id").agg(F.count(F.lit(1)).alias("n_events"))
    u, e = unknown.alias("u"), per_subject.alias("e")
    return u.join(e, F.col("u.subject_id").eqNullSafe(F.col("e.subject_id")), "left").select(
        F.col("u.subject_id").alias("subject_id"),
        F.col("u.n_lessons").alias("n_lessons"),
        F.coalesce(F.col("e.n_events"), F.lit(0)).cast("long").alias("n_events"),
    )
