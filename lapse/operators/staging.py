"""Staging: type the raw exports, and split bad booking rows out with a reason.

Staging is row-at-a-time and JVM-side: casts, a pattern for the digits of times
and ``try_to_timestamp``.  No shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.ids import strict_long
from lapse.functions.timeutil import day_first_is_bad, parse_day_first, try_parse_day_first
from lapse.schemas import RAW_COLUMNS


def _ids(raw: DataFrame, table: str, keep_text: tuple[str, ...] = ()) -> list:
    types = dict((f.name, f.dataType) for f in raw.schema.fields)
    cols = []
    for c in RAW_COLUMNS[table]:
        if c in keep_text:
            cols.append(F.col(c).cast("string").alias(c))
        else:
            cols.append(strict_long(F.col(c), types[c], c).alias(c))
    return cols


def stage_bookings(raw: DataFrame) -> DataFrame:
    """Bookings with typed ids and UTC start and finish instants.

    One row per raw row, repeats included.  Times are trimmed; null or the
    text NULL gives null; any other unparseable text fails the whole query.
    A finish before its start is kept.  Status passes through unchanged.
    """
    types = dict((f.name, f.dataType) for f in raw.schema.fields)
    return raw.select(
        strict_long(F.col("booking_id"), types["booking_id"], "booking_id").alias("booking_id"),
        strict_long(F.col("lesson_id"), types["lesson_id"], "lesson_id").alias("lesson_id"),
        parse_day_first(F.col("start_at"), "start_at").alias("start_at"),
        parse_day_first(F.col("finish_at"), "finish_at").alias("finish_at"),
        F.col("status").cast("string").alias("status"),
    )


def stage_lessons(raw: DataFrame) -> DataFrame:
    """Lessons with lesson, relationship and subject ids as bigint; rows kept."""
    return raw.select(*_ids(raw, "lessons"))


def stage_relationships(raw: DataFrame) -> DataFrame:
    """Tutor-student pairs with all three ids as bigint; rows kept."""
    return raw.select(*_ids(raw, "relationship"))


def stage_subjects(raw: DataFrame) -> DataFrame:
    """The subject tree with integer bounds and parent; name kept as given."""
    return raw.select(*_ids(raw, "subjects", keep_text=("subject_name",)))


QUARANTINE_REASONS = ("bad_start", "bad_finish", "missing_lesson", "finish_before_start")


def split_raw_bookings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw bookings into (clean staged rows, quarantined raw rows).

    Each quarantined row carries the first reason that applies: bad_start,
    bad_finish, missing_lesson, finish_before_start.  Every raw row lands in
    exactly one output.  Both outputs are projections of one tagged scan.
    """
    start = try_parse_day_first(F.col("start_at"))
    finish = try_parse_day_first(F.col("finish_at"))
    reason = (
        F.when(day_first_is_bad("start_at"), F.lit("bad_start"))
        .when(day_first_is_bad("finish_at"), F.lit("bad_finish"))
        .when(F.col("lesson_id").isNull(), F.lit("missing_lesson"))
        .when(start.isNotNull() & finish.isNotNull() & (finish < start), F.lit("finish_before_start"))
    )
    tagged = raw.withColumn("reason", reason)
    clean = stage_bookings(tagged.where(F.col("reason").isNull()).drop("reason"))
    types = dict((f.name, f.dataType) for f in raw.schema.fields)
    quarantine = tagged.where(F.col("reason").isNotNull()).select(
        strict_long(F.col("booking_id"), types["booking_id"], "booking_id").alias("booking_id"),
        strict_long(F.col("lesson_id"), types["lesson_id"], "lesson_id").alias("lesson_id"),
        F.col("start_at").cast("string").alias("start_at"),
        F.col("finish_at").cast("string").alias("finish_at"),
        F.col("status").cast("string").alias("status"),
        F.col("reason"),
    )
    return clean, quarantine
