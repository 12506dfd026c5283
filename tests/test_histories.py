"""Histories, cohorts and model quality on a few hand-worked rows, made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from lapse.operators import analytics as an
from lapse.operators import history as hi
from lapse.operators import lifecycle as lc
from lapse.operators import model as ml
from lapse.operators import subjects as sj
from lapse.plans import incremental
from lapse.schemas import COMPLETED_COLUMNS
from lapse.sources.store import TableStore

AS_OF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def day(month: int, date: int) -> dt.datetime:
    return dt.datetime(2026, month, date, 10, tzinfo=dt.timezone.utc)


# (student, tutor, subject, finish)
LESSONS = [
    (1, 7, 2, day(1, 1)),
    (1, 7, 2, day(1, 1)),  # the same lesson twice
    (1, 8, 2, day(1, 31)),  # exactly 30 days later
    (1, 8, 3, day(5, 20)),
    (2, 7, 2, day(1, 10)),
    (2, 7, 2, day(2, 5)),
    (3, 8, 2, day(5, 25)),
    (None, 8, 2, day(1, 3)),
]


@pytest.fixture(scope="module")
def completed(spark):
    types = (
        "student_id long, relationship_id long, tutor_id long, lesson_id long, subject_id long, booking_id long, "
        "lesson_start_at timestamp, lesson_finished_at timestamp, booking_status string"
    )
    rows = [(s, 1, t, 1, j, 1, at, at, "completed") for s, t, j, at in LESSONS]
    return spark.createDataFrame(rows, types).select(*COMPLETED_COLUMNS)


@pytest.fixture(scope="module")
def spells(completed):
    return hi.activity_spells(completed, AS_OF)


def tuples(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_status_periods_follow_each_other(spells):
    found = hi.student_status_periods(spells).selectExpr(
        "student_id", "status", "date_format(valid_from, 'MM-dd HH')", "date_format(valid_to, 'MM-dd HH')", "completed_lessons"
    )
    assert tuples(found) == {
        (1, "active", "01-01 10", "01-31 10", 2),
        (1, "active", "01-31 10", "03-02 10", 1),
        (1, "churned", "03-02 10", "05-20 10", 0),
        (1, "active", "05-20 10", None, 1),
        (2, "active", "01-10 10", "03-07 10", 2),
        (2, "churned", "03-07 10", None, 0),
        (3, "active", "05-25 10", None, 1),
    }


def test_survival_counts_students_who_never_churned(spells):
    # Student 3 is at risk for 6 days only; 1 churns after 30 days, 2 after 56.
    assert tuples(hi.first_churn_survival(spells, AS_OF)) == {(2, 30, 2, 1, 0.5), (2, 56, 1, 1, 0.0)}


def test_expected_churns_add_up_to_the_churns(completed, spells):
    found = hi.tutor_expected_churn(completed, spells, AS_OF)
    # Five lessons of subject 2 with new students count, three are lost: a rate of 0.6.
    rows = {r.tutor_id: (r.lessons, r.churns, round(r.expected_churns, 9), round(r.churn_ratio, 9)) for r in found.collect()}
    assert rows == {7: (4, 2, 2.4, round(2 / 2.4, 9)), 8: (1, 1, 0.6, round(1 / 0.6, 9))}


def test_restated_months_name_what_changed(completed):
    def events(lessons):
        return lc.lifecycle_events(lc.finish_timeline(lessons), AS_OF)

    later = completed.where("student_id = 1 or student_id is null").union(
        completed.where("student_id = 3").selectExpr(
            "2L", "relationship_id", "9L", "lesson_id", "subject_id", "booking_id", "lesson_start_at",
            "timestamp_micros(unix_micros(lesson_finished_at) - 109 * 86400000000)", "booking_status",
        )
    )
    found = hi.restated_months(events(completed), events(later), AS_OF)
    # Student 2 now has one lesson on 5 February with tutor 9: the same churn, moved.
    assert tuples(found.where("event_month = '2026-03-01' and event_type = 'churn'").drop("event_month")) == {
        ("churn", 2, 2, 0, 0, 1)
    }


def test_cohorts_and_churn_rate(completed):
    cohorts = an.cohort_retention(completed).where("active_students > 0").selectExpr(
        "date_format(cohort_month, 'MM')", "month_offset", "cohort_size", "active_students", "retention"
    )
    assert tuples(cohorts) == {
        ("01", 0, 2, 2, 1.0),
        ("01", 1, 2, 1, 0.5),
        ("01", 4, 2, 1, 0.5),
        ("05", 0, 1, 1, 1.0),
    }
    events = lc.lifecycle_events(lc.finish_timeline(completed), AS_OF)
    rates = an.churn_rate_monthly(completed, events).selectExpr("date_format(event_month, 'MM')", "churned_students", "prior_active", "churn_rate")
    assert tuples(rates) == {("02", 0, 2, 0.0), ("05", 0, 0, None)}


def test_model_quality_counts_ties_half(spark):
    types = "student_id long, churn_probability double, predicted_churn boolean, days_since_last long, churned boolean"
    rows = [(1, 0.9, True, 9, True), (2, 0.4, False, 9, True), (3, 0.4, False, 9, False), (4, 0.1, False, 9, False)]
    outcomes = spark.createDataFrame(rows, types)
    assert tuples(ml.model_quality(outcomes)) == {(4, 2, 0.875, 0.75, 0.5)}
    assert tuples(ml.model_quality(outcomes.where("churned"))) == {(2, 2, None, 0.5, None)}
    assert tuples(ml.model_quality(outcomes.where("false"))) == {(0, 0, None, None, None)}


def test_replaced_groups_leave_the_others_alone(spark):
    store = TableStore(spark, os.path.join(tempfile.mkdtemp(prefix="lapse-groups-"), "store"))
    rows = spark.range(6).selectExpr("id", "id % 3 as part")
    schema = "id long"
    store.replace_groups(rows, "curated", "t", "part", [0, 1, 2])
    # Group 1 gets one row, group 2 none.
    store.replace_groups(spark.sql("select 10L as id, 1L as part"), "curated", "t", "part", [1, 2])
    assert tuples(store.read_groups("curated", "t", "part", schema)) == {(0,), (3,), (10,)}
    assert tuples(store.read_groups("curated", "t", "part", schema, [2])) == set()
    assert tuples(store.read_groups("curated", "t", "part", schema, upto=0)) == {(k,) for k in range(6)}
    assert tuples(store.read_groups("curated", "none", "part", schema)) == set()


def test_delivery_replaces_only_its_students_buckets(spark):
    store = TableStore(spark, os.path.join(tempfile.mkdtemp(prefix="lapse-delivery-"), "store"))
    types = "booking_id long, lesson_id long, start_at timestamp, finish_at timestamp, status string"

    def bookings(*rows):
        return spark.createDataFrame([(b, s, at, at, "completed") for b, s, at in rows], types)

    # Student, relationship and lesson share their id.
    lessons = spark.range(1, 5).selectExpr("id as lesson_id", "id as relationship_id", "2L as subject_id")
    pairs = spark.range(1, 5).selectExpr("id as relationship_id", "7L as tutor_id", "id as student_id")
    before = [(1, 1, day(1, 1)), (2, 1, day(3, 1)), (3, 2, day(1, 1)), (4, 3, day(4, 20))]
    late = (5, 1, day(1, 25))
    incremental.initialise(store, bookings(*before), lessons, pairs, day(5, 1), 16)
    found = incremental.apply_delivery(store, bookings(late), lessons, pairs, AS_OF, 16)
    done = lc.completed_lessons(bookings(*before, late), lessons, pairs)
    assert tuples(found) == tuples(lc.lifecycle_events(lc.finish_timeline(done), AS_OF))
    table = store.table_dir("curated", incremental.CLOSED)
    newest = max(os.listdir(table))
    assert len([d for d in os.listdir(f"{table}/{newest}") if "=" in d]) == 1


def test_tree_faults_are_named(spark):
    # 1 holds 2 and 3; the bounds of 4 are reversed.
    tree = [(1, "a", 1, 6, None), (2, "b", 2, 3, 1), (3, "c", 4, 5, 1), (4, "d", 9, 8, None)]
    subjects = spark.createDataFrame(tree, "subject_id long, subject_name string, left long, right long, roll_up_to long")
    assert {r.subject_id for r in sj.subject_tree_check(subjects).collect()} == {4}
