"""Golden rows on the hand-checked boundary dataset."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lapse.operators import lifecycle as lc
from lapse.operators import staging as st
from lapse.operators import summaries as sm
from lapse.schemas import EVENT_COLUMNS
from tests import fixture as fx


@pytest.fixture(scope="module")
def tables(spark):
    raw = fx.raw_tables(spark)
    bookings = st.stage_bookings(raw["bookings"])
    lessons = st.stage_lessons(raw["lessons"])
    rels = st.stage_relationships(raw["relationship"])
    subjects = st.stage_subjects(raw["subjects"])
    completed = lc.completed_lessons(bookings, lessons, rels)
    timeline = lc.finish_timeline(completed)
    events = lc.lifecycle_events(timeline, fx.AS_OF)
    tenure = lc.tenure_events(events, lc.student_first_finishes(completed))
    return {
        "completed": completed,
        "timeline": timeline,
        "events": events,
        "tenure": tenure,
        "subjects": subjects,
    }


def rows(df, cols=None):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=repr)


def test_completed_and_gaps_have_sixteen_rows(tables):
    assert tables["completed"].count() == 16
    assert lc.lesson_gaps(tables["completed"]).count() == 16


def test_events_match_golden_rows(tables):
    assert rows(tables["events"], EVENT_COLUMNS) == fx.expected_event_rows()


def test_parts_union_equals_fact(tables):
    tl = tables["timeline"]
    parts = (
        lc.closed_churn_events(tl)
        .unionByName(lc.reactivation_events(tl))
        .unionByName(lc.open_churn_events(tl, fx.AS_OF))
    )
    assert rows(parts) == rows(tables["events"])


def test_tenure_days_and_segments(tables):
    got = rows(tables["tenure"], ["student_id", "event_type", "event_at", "student_tenure_days", "student_tenure_segment"])
    want = sorted(
        (
            (s, kind, fx.ts(at), tenure, "new" if tenure < 90 else "established")
            for s, _, _, _, _, kind, at, _, _, _, tenure in fx.EXPECTED_EVENTS
        ),
        key=repr,
    )
    assert got == want


def test_monthly_counts(tables):
    got = {
        (r.event_month.isoformat()[:7], r.event_type): r.event_count
        for r in sm.lifecycle_monthly(tables["events"]).collect()
    }
    assert got == {
        ("2025-10", "churn"): 1,
        ("2025-11", "churn"): 1,
        ("2026-02", "churn"): 3,
        ("2026-03", "churn"): 3,
        ("2026-04", "churn"): 1,
        ("2025-10", "reactivation"): 1,
        ("2026-02", "reactivation"): 2,
    }


def test_month_lists_and_totals(tables):
    churn = sm.events_in_month(tables["events"], fx.MONTH, "churn")
    react = sm.events_in_month(tables["events"], fx.MONTH, "reactivation")
    assert sorted(r.student_id for r in churn.collect()) == [1, 3, 5]
    assert sorted(r.student_id for r in react.collect()) == [1, 4]
    totals = {r.metric: r.total_events for r in sm.month_totals(tables["events"], fx.MONTH).collect()}
    assert totals == {"churn_feb2026": 3, "reactivation_feb2026": 2}


def test_empty_month_still_gives_two_zero_totals(tables):
    totals = {r.metric: r.total_events for r in sm.month_totals(tables["events"], "2019-01").collect()}
    assert totals == {"churn_jan2019": 0, "reactivation_jan2019": 0}


def test_subject_ranking(tables):
    summary = sm.subject_monthly(tables["events"], tables["subjects"])
    ranked = sm.subject_month_ranked(summary, fx.MONTH).orderBy("event_type", "event_rank").collect()
    got = [(r.event_type, r.subject_name, r.event_count, r.event_rank) for r in ranked]
    assert got == [
        ("churn", "Algebra", 2, 1),
        ("churn", "Geometry", 1, 2),
        ("reactivation", "Geometry", 1, 1),
        ("reactivation", "French", 1, 2),
    ]


def test_tutor_ranking(tables):
    ranked = sm.tutor_month_ranked(sm.tutor_monthly(tables["events"]), fx.MONTH)
    got = [(r.event_type, r.tutor_id) for r in ranked.orderBy("event_type", "event_rank").collect()]
    assert got == [("churn", 901), ("churn", 902), ("churn", 903), ("reactivation", 902), ("reactivation", 903)]


def test_tenure_month(tables):
    month = sm.tenure_in_month(sm.tenure_monthly(tables["tenure"]), fx.MONTH)
    got = {(r.event_type, r.student_tenure_segment): (r.event_count, r.avg_student_tenure_days) for r in month.collect()}
    assert got == {
        ("churn", "new"): (2, 30.0),
        ("churn", "established"): (1, 90.0),
        ("reactivation", "new"): (1, 30.0),
        ("reactivation", "established"): (1, 172.0),
    }


def test_daily_volumes_sorted(tables):
    got = [(r.event_date.day, r.event_type, r.daily_events) for r in sm.daily_volumes(tables["events"], fx.MONTH).collect()]
    assert got == [(1, "churn", 1), (4, "churn", 1), (4, "reactivation", 1), (9, "churn", 1), (20, "reactivation", 1)]


def test_unknown_subject_keeps_null_name(tables):
    summary = sm.subject_monthly(tables["events"], tables["subjects"])
    row = summary.where(F.col("subject_id") == 99).collect()
    assert len(row) == 1 and row[0].subject_name is None


def test_results_do_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        raw = fx.raw_tables(spark)
        completed = lc.completed_lessons(
            st.stage_bookings(raw["bookings"]),
            st.stage_lessons(raw["lessons"]),
            st.stage_relationships(raw["relationship"]),
        )
        events = lc.lifecycle_events(lc.finish_timeline(completed), fx.AS_OF)
        micros = sorted(
            (r.student_id, r.event_type, r.m)
            for r in events.select("student_id", "event_type", F.unix_micros("event_at").alias("m")).collect()
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    epoch = dt.datetime(1970, 1, 1)
    want = sorted(
        (s, kind, int((fx.ts(at) - epoch).total_seconds()) * 1_000_000)
        for s, _, _, _, _, kind, at, _, _, _, _ in fx.EXPECTED_EVENTS
    )
    assert micros == want


def test_input_order_does_not_matter(spark, tables):
    raw = fx.raw_tables(spark, list(reversed(fx.BOOKINGS)))
    completed = lc.completed_lessons(
        st.stage_bookings(raw["bookings"].repartition(3)),
        st.stage_lessons(raw["lessons"]),
        st.stage_relationships(raw["relationship"]),
    )
    events = lc.lifecycle_events(lc.finish_timeline(completed), fx.AS_OF)
    assert rows(events) == rows(tables["events"])


def test_starter_table_checks(spark):
    from lapse.operators import quality as qa

    starter = spark.createDataFrame([(1,), (None,)], "id bigint")
    nulls = {r.column_name: r.failures for r in qa.check_not_null(starter).collect()}
    assert nulls == {"id": 1}
    assert qa.check_unique(starter, ["id"]).count() == 0


def test_summaries_add_up_to_the_events(tables):
    n = tables["events"].count()
    for summary in (
        sm.lifecycle_monthly(tables["events"]),
        sm.tutor_monthly(tables["events"]),
        sm.subject_monthly(tables["events"], tables["subjects"]),
    ):
        assert summary.agg(F.sum("event_count")).first()[0] == n
    assert sm.tenure_monthly(tables["tenure"]).agg(F.sum("event_count")).first()[0] == n


def test_not_null_checks_report_planted_faults(spark, tables):
    from lapse.operators import quality as qa

    planted = tables["events"].unionByName(
        tables["events"].limit(1).withColumn("student_id", F.lit(None).cast("long"))
    )
    got = {
        (r.table_name, r.column_name): (r.failures, r.passed)
        for r in qa.run_not_null_checks({"lifecycle_events": planted}, {"lifecycle_events": ["student_id", "event_at"]}).collect()
    }
    assert got == {("lifecycle_events", "student_id"): (1, False), ("lifecycle_events", "event_at"): (0, True)}


def test_distributed_numbering_equals_one_window(spark):
    from pyspark.sql import Window

    rows = [(t % 3, t, (t * 7919) % 50) for t in range(5000)] + [(None, None, 3)]
    df = spark.createDataFrame(rows, "g long, id long, event_count long")
    order = [F.desc("event_count"), F.asc_nulls_first("id")]
    spread = sm.numbered(df, ["g"], order)
    single = df.withColumn("event_rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("long"))
    assert rows_of(spread) == rows_of(single)


def rows_of(df):
    return sorted((tuple(r) for r in df.select("g", "id", "event_count", "event_rank").collect()), key=repr)


def test_events_of_gaps_equal_those_of_the_timeline(tables):
    completed = tables["completed"]
    got = lc.events_of_gaps(lc.lesson_gaps(completed), fx.AS_OF)
    want = lc.lifecycle_events(lc.finish_timeline(completed), fx.AS_OF)
    assert want.count() and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
