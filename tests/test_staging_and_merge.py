"""Typing, bad input, CSV loading, keyed merges and the two refresh modes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lapse import jobs
from lapse.operators import lifecycle as lc
from lapse.operators import staging as st
from lapse.operators import summaries as sm
from lapse.plans.refresh import Refresh, RefreshParams
from lapse.schemas import EVENT_COLUMNS
from lapse.session import new_run_dir
from lapse.sources.exports import read_csv_export
from lapse.sources.store import TableStore
from tests import fixture as fx


def staged_times(spark, texts):
    rows = [(i, 1, t, t, "completed") for i, t in enumerate(texts)]
    return st.stage_bookings(spark.createDataFrame(rows, fx.RAW_BOOKINGS_DDL))


def test_one_digit_fields_and_padding_parse(spark):
    got = [r.start_at for r in staged_times(spark, ["1/2/2026 5:00", " 01/02/2026 05:00 "]).collect()]
    assert got == [dt.datetime(2026, 2, 1, 5, 0)] * 2


@pytest.mark.parametrize("bad", ["31/02/2026 05:00", "01/02/2026 05:00:30", "soon"])
def test_unparseable_time_fails_the_job(spark, bad):
    with pytest.raises(Exception, match="unparseable"):
        staged_times(spark, [bad]).collect()


def test_null_and_null_text_give_null(spark):
    got = staged_times(spark, [None, "NULL", " NULL "]).select("start_at").collect()
    assert [r.start_at for r in got] == [None, None, None]


@pytest.mark.parametrize("bad", ["x", "12.0"])
def test_non_integer_id_fails(spark, bad):
    raw = spark.createDataFrame([(bad, "1", "2")], "lesson_id string, relationship_id string, subject_id string")
    with pytest.raises(Exception, match="not a whole number"):
        st.stage_lessons(raw).collect()


def test_quarantine_reasons(spark):
    rows = [
        (1, 1, "31/02/2026 05:00", "01/02/2026 06:00", "completed"),
        (2, 1, "01/02/2026 05:00", "bad", "completed"),
        (3, None, "01/02/2026 05:00", "01/02/2026 06:00", "completed"),
        (4, 1, "01/02/2026 07:00", "01/02/2026 06:00", "completed"),
        (5, 1, "NULL", None, "completed"),
    ]
    clean, quarantine = st.split_raw_bookings(spark.createDataFrame(rows, fx.RAW_BOOKINGS_DDL))
    assert sorted((r.booking_id, r.reason) for r in quarantine.collect()) == [
        (1, "bad_start"),
        (2, "bad_finish"),
        (3, "missing_lesson"),
        (4, "finish_before_start"),
    ]
    assert [r.booking_id for r in clean.collect()] == [5]


def write_csv(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_csv_round_trip_keeps_text(spark):
    folder = tempfile.mkdtemp(prefix="lapse-csv-")
    path = write_csv(
        folder,
        "bookings.csv",
        "booking_id,lesson_id,start_at,finish_at,status\n"
        '1,101, 05/01/2026 09:00 ,NULL,"completed - note, with a comma"\n'
        "2,,05/01/2026 09:00,05/01/2026 10:00, completed\n",
    )
    got = [tuple(r) for r in read_csv_export(spark, path, "bookings").orderBy("booking_id").collect()]
    assert got == [
        ("1", "101", " 05/01/2026 09:00 ", None, "completed - note, with a comma"),
        ("2", None, "05/01/2026 09:00", "05/01/2026 10:00", " completed"),
    ]


def test_csv_keeps_line_breaks_and_needs_exact_names(spark):
    folder = tempfile.mkdtemp(prefix="lapse-csv-")
    path = write_csv(folder, "kept.csv", 'lesson_id,relationship_id,subject_id\n1,"two\nlines",3\n4,5,6\n')
    assert {tuple(r) for r in read_csv_export(spark, path, "lessons").collect()} == {("1", "two\nlines", "3"), ("4", "5", "6")}
    path = write_csv(folder, "case.csv", "LESSON_ID,relationship_ID,subject_id\n1,2,3\n")
    with pytest.raises(ValueError, match="LESSON_ID"):
        read_csv_export(spark, path, "lessons")


def test_csv_file_without_line_breaks_in_cells_is_read_in_splits(spark):
    folder = tempfile.mkdtemp(prefix="lapse-csv-")
    lines = [f'{i},"{i}, ""{i}""",3' for i in range(2000)]
    path = write_csv(folder, "long.csv", "lesson_id,relationship_id,subject_id\n" + "\n".join(lines) + "\n")
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "8k")
    try:
        read = read_csv_export(spark, path, "lessons")
        assert read.rdd.getNumPartitions() > 1
        assert {tuple(r) for r in read.collect()} == {(str(i), f'{i}, "{i}"', "3") for i in range(2000)}
    finally:
        spark.conf.set(size, before)


def test_csv_line_of_white_space_fails(spark):
    path = write_csv(tempfile.mkdtemp(prefix="lapse-csv-"), "blank.csv", "lesson_id,relationship_id,subject_id\n1,2,3\n  \n")
    with pytest.raises(Exception):
        read_csv_export(spark, path, "lessons").collect()


def test_csv_header_in_another_order_fails(spark):
    folder = tempfile.mkdtemp(prefix="lapse-csv-")
    path = write_csv(folder, "lessons.csv", "relationship_id,lesson_id,subject_id\n1,2,3\n")
    with pytest.raises(Exception):
        read_csv_export(spark, path, "lessons").collect()


def test_csv_line_with_wrong_field_count_fails(spark):
    folder = tempfile.mkdtemp(prefix="lapse-csv-")
    path = write_csv(folder, "lessons.csv", "lesson_id,relationship_id,subject_id\n1,2\n")
    with pytest.raises(Exception):
        read_csv_export(spark, path, "lessons").collect()


def subjects(spark):
    return st.stage_subjects(fx.raw_tables(spark)["subjects"])


def second_run(spark, mode):
    store = TableStore(spark, new_run_dir(spark, f"second-run-{mode}"))
    raw = fx.raw_tables(spark)
    Refresh(store, RefreshParams(as_of=fx.AS_OF, month=fx.MONTH)).run(raw)
    later = spark.createDataFrame(fx.LATER, fx.RAW_BOOKINGS_DDL)
    params = RefreshParams(as_of=fx.LATER_AS_OF, month=fx.MONTH)
    if mode == "rebuild":
        Refresh(store, params, "rebuild").run(fx.raw_tables(spark, fx.BOOKINGS + fx.LATER))
    else:
        Refresh(store, params, "merge").run(raw, delivery=later)
    return store


@pytest.mark.parametrize("mode,events,feb_events,feb_students", [("rebuild", 14, 3, 3), ("merge", 15, 4, 3)])
def test_second_run_rebuild_and_merge(spark, mode, events, feb_events, feb_students):
    store = second_run(spark, mode)
    fact = store.read("curated", "lifecycle_events")
    assert fact.count() == events
    feb = (
        store.read("curated", "lifecycle_monthly")
        .where((F.col("event_month") == dt.date(2026, 2, 1)) & (F.col("event_type") == "churn"))
        .collect()
    )
    assert (feb[0].event_count, feb[0].student_count) == (feb_events, feb_students)


def test_merge_keeps_stale_open_churn(spark):
    store = second_run(spark, "merge")
    stale = store.read("curated", "lifecycle_events").where(
        (F.col("student_id") == 3) & (F.col("anchor_lesson_id") == 301) & (F.col("event_type") == "churn")
    )
    assert stale.count() == 1


def test_rebuild_counts_match_tables(spark):
    store = TableStore(spark, new_run_dir(spark, "counts"))
    counts = {r.table_name: r.row_count for r in Refresh(store, RefreshParams(fx.AS_OF, fx.MONTH)).run(fx.raw_tables(spark)).collect()}
    assert counts["lifecycle_events"] == 12
    assert counts["completed_lessons"] == 16
    assert counts["stage_bookings"] == 20
    assert len(counts) == 17


def test_restarted_refresh_equals_uninterrupted(spark):
    from lapse.plans.refresh import RefreshStopped

    raw = fx.raw_tables(spark)
    params = RefreshParams(fx.AS_OF, fx.MONTH)
    whole = TableStore(spark, new_run_dir(spark, "whole"))
    want = {r.table_name: r.row_count for r in Refresh(whole, params, run_key="a").run(raw).collect()}
    for stop_at in (3, 12):
        store = TableStore(spark, new_run_dir(spark, f"stopped-{stop_at}"))
        seen = []

        def stop(name, seen=seen, stop_at=stop_at):
            seen.append(name)
            if len(seen) == stop_at:
                raise RefreshStopped(name)

        with pytest.raises(RefreshStopped):
            Refresh(store, params, run_key="b", on_write=stop).run(raw)
        got = {r.table_name: r.row_count for r in Refresh(store, params, run_key="b").run(raw).collect()}
        assert got == want
        a = whole.read("curated", "lifecycle_events").drop("event_month")
        b = store.read("curated", "lifecycle_events").drop("event_month")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_point_in_time_uses_only_earlier_lessons(spark):
    raw = fx.raw_tables(spark)
    completed = lc.completed_lessons(
        st.stage_bookings(raw["bookings"]), st.stage_lessons(raw["lessons"]), st.stage_relationships(raw["relationship"])
    )
    at = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)
    events = lc.lifecycle_events(lc.finish_timeline(lc.lessons_until(completed, at)), at)
    # Student 4's gap closes on 20 February, after the instant: still an open churn then.
    s4 = events.where(F.col("student_id") == 4).where(F.col("current_lesson_finished_at").isNull()).collect()
    assert len(s4) == 1 and s4[0].days_since_previous_completed_lesson == 122
    assert sm.month_totals(events, fx.MONTH).count() == 2


def test_refresh_reports_month(spark):
    store = TableStore(spark, new_run_dir(spark, "reports"))
    r = Refresh(store, RefreshParams(fx.AS_OF, fx.MONTH))
    r.run(fx.raw_tables(spark))
    assert {row.metric: row.total_events for row in r.reports["month_totals"]} == {
        "churn_feb2026": 3,
        "reactivation_feb2026": 2,
    }
    assert len(r.reports["daily_volumes"]) == 5


def test_stale_events_come_from_the_lessons_that_the_merge_stored(spark, sf001, monkeypatch):
    joins = []
    join = lc.completed_lessons
    monkeypatch.setattr(lc, "completed_lessons", lambda *tables: joins.append(tables) or join(*tables))
    assert jobs.stale_merge_events(spark, sf001).columns == EVENT_COLUMNS
    assert len(joins) == 2  # the first refresh and the merge
