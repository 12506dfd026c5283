"""Rankings over many rows, unusual subject trees, lost bookings, strict times and monthly balances."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from lapse import jobs
from lapse.functions.timeutil import DAY_FIRST_FORMAT, day_first_is_bad, parse_day_first, try_parse_day_first
from lapse.operators import quality, subjects
from lapse.operators.summaries import numbered

TREE = "subject_id long, subject_name string, left long, right long, roll_up_to long"


def test_numbering_many_rows_equals_one_window(spark):
    rows = spark.range(400_000).select(
        F.when(F.col("id") % 3 == 0, "churn").otherwise("reactivation").alias("event_type"),
        F.col("id").alias("tutor_id"),
        F.pmod(F.xxhash64("id"), F.lit(50)).alias("event_count"),
    )
    order = [F.desc("event_count"), F.asc_nulls_first("tutor_id")]
    one = rows.withColumn("event_rank", F.row_number().over(Window.partitionBy("event_type").orderBy(*order)))
    many = numbered(rows, ["event_type"], order)
    both = one.join(many, ["tutor_id", "event_type", "event_count", "event_rank"])
    assert many.count() == both.count() == 400_000


def test_a_node_belongs_to_every_root_around_it(spark):
    tree = spark.createDataFrame(
        [(1, "outer", 1, 10, None), (2, "inner", 2, 5, None), (3, "leaf", 3, 4, 2), (4, "other", 6, 7, 1), (5, "retired", None, None, None)],
        TREE,
    )
    found = {tuple(r) for r in subjects.root_map(tree).collect()}
    assert found == {(1, 1), (2, 1), (2, 2), (3, 1), (3, 2), (4, 1)}


def test_a_tree_of_many_levels_is_walked_to_its_root(spark):
    levels = 70
    tree = spark.createDataFrame([(k, str(k), k, 200 - k, k - 1 or None) for k in range(1, levels + 1)], TREE)
    found = subjects.subject_ancestors(tree)
    assert found.count() == levels * (levels + 1) // 2
    assert found.where(f"subject_id = {levels} AND ancestor_id = 1").first()["depth"] == levels - 1


def test_each_lost_booking_has_its_reason(spark):
    at = dt.datetime(2026, 1, 1)
    bookings = spark.createDataFrame(
        [(1, 10, at, at, "completed"), (2, 11, at, at, "completed"), (3, 12, at, at, "Completed"), (4, None, at, at, "completed"), (5, 12, at, None, "completed"), (3, 12, at, at, "completed")],
        "booking_id long, lesson_id long, start_at timestamp, finish_at timestamp, status string",
    )
    lessons = spark.createDataFrame([(10, 100, 1), (12, 999, 1), (12, None, 2), (10, 999, 1)], "lesson_id long, relationship_id long, subject_id long")
    relationships = spark.createDataFrame([(100, 1, 1), (100, 2, 1)], "relationship_id long, tutor_id long, student_id long")
    found = sorted(tuple(r) for r in quality.orphan_bookings(bookings, lessons, relationships).collect() if r.lesson_id)
    assert found == [(2, 11, "no_lesson"), (3, 12, "no_relationship"), (3, 12, "no_relationship")]
    assert quality.orphan_bookings(bookings, lessons, relationships).where("lesson_id IS NULL").first()["reason"] == "no_lesson"


def test_times_need_their_digits_and_lose_outer_white_space(spark):
    texts = ["\t5/1/2026 9:00 \n", "005/1/2026 9:00", "5/1/2026 9:000", "31/02/2026 9:00", " NULL\t", None, "05/01/2026 09:05"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    read = rows.select(F.unix_seconds(try_parse_day_first("t")), day_first_is_bad("t")).collect()
    first = int(dt.datetime(2026, 1, 5, 9, tzinfo=dt.timezone.utc).timestamp())
    assert [tuple(r) for r in read] == [
        (first, False), (None, True), (None, True), (None, True), (None, False), (None, False), (first + 300, False)
    ]


def test_padded_times_are_read_as_the_format_reads_them_and_once(spark):
    texts = ["29/02/2024 00:00", "29/02/2023 00:00", "01/13/2023 10:00", "00/01/2023 10:00", "01/01/2023 24:00", "01/01/2023 23:60"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    leap_day = int(dt.datetime(2024, 2, 29, tzinfo=dt.timezone.utc).timestamp())
    assert [r[0] for r in rows.select(F.unix_seconds(try_parse_day_first("t"))).collect()] == [leap_day] + [None] * 5
    once, strict = [rows.select(c)._jdf.queryExecution().optimizedPlan().toString() for c in (try_parse_day_first("t"), parse_day_first("t"))]
    assert strict.count(DAY_FIRST_FORMAT) == once.count(DAY_FIRST_FORMAT) > 0


def test_monthly_balance_closes_with_the_students_active_then(spark, sf001):
    balance = jobs.student_movement_monthly(spark, sf001).orderBy("event_month").collect()
    lessons = jobs.completed_lessons(spark, sf001).where("student_id IS NOT NULL").select("student_id", "lesson_finished_at").toPandas()
    opening = 0
    for row in balance:
        end = dt.datetime(row.event_month.year + row.event_month.month // 12, row.event_month.month % 12 + 1, 1)
        recent = (lessons["lesson_finished_at"] < end) & (lessons["lesson_finished_at"] >= end - dt.timedelta(days=30))
        assert row.opening_active == opening
        assert row.closing_active == lessons[recent]["student_id"].nunique()
        opening = row.closing_active
    assert balance[-1].event_month == dt.date(2026, 6, 1)
