"""Streaming maintenance, approximate summaries, the churn model and plan shape."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lapse import jobs
from lapse.operators import analytics as an
from lapse.operators import lifecycle as lc
from lapse.operators import model as ml
from lapse.operators import staging as st
from lapse.operators import summaries as sm
from lapse.sources.store import TableStore
from lapse.streaming import bookings as streams
from tests import fixture as fx
from tests.conftest import data_root


def land(folder: str, name: str, rows: list[tuple]) -> None:
    pdf = pd.DataFrame(rows, columns=["booking_id", "lesson_id", "start_at", "finish_at", "status"])
    pdf = pdf.astype({"booking_id": "Int64", "lesson_id": "Int64"})
    tmp = os.path.join(folder, f".{name}.tmp")
    pdf.to_parquet(tmp, index=False)
    os.replace(tmp, os.path.join(folder, name))


def schema(spark):
    return spark.createDataFrame([], fx.RAW_BOOKINGS_DDL).schema


def batch_events(spark, rows, as_of):
    raw = fx.raw_tables(spark, rows)
    completed = lc.completed_lessons(
        st.stage_bookings(raw["bookings"]), st.stage_lessons(raw["lessons"]), st.stage_relationships(raw["relationship"])
    )
    return lc.lifecycle_events(lc.finish_timeline(completed), as_of)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_keeps_fact_equal_to_rebuild_across_restart(spark):
    base = tempfile.mkdtemp(prefix="lapse-stream-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    first, second = fx.BOOKINGS[:10], fx.BOOKINGS[10:]
    # A late, out-of-order delivery: student 4's old gap gets a lesson inside it.
    late = [(30, 401, "01/11/2025 08:00", "01/11/2025 09:00", "completed")]
    land(landing, "part-0.parquet", first)
    land(landing, "part-1.parquet", second)
    raw = fx.raw_tables(spark)
    lessons = st.stage_lessons(raw["lessons"])
    rels = st.stage_relationships(raw["relationship"])
    store = TableStore(spark, os.path.join(base, "store"))
    ckpt = os.path.join(base, "ckpt")

    def run():
        q = streams.maintain_lifecycle_events(
            streams.booking_stream(spark, landing, schema(spark)), store, lessons, rels, fx.AS_OF, ckpt, 16
        )
        q.awaitTermination()

    run()
    got = streams.lifecycle_events(store)
    assert sorted_rows(got) == sorted_rows(batch_events(spark, fx.BOOKINGS, fx.AS_OF))
    land(landing, "part-2.parquet", late)
    run()
    got = streams.lifecycle_events(store)
    assert sorted_rows(got) == sorted_rows(batch_events(spark, fx.BOOKINGS + late, fx.AS_OF))
    # The late lesson's batch holds the bucket of its student alone.
    batches = sorted(os.listdir(store.table_dir("curated", "lifecycle_events")))
    folders = [d for d in os.listdir(store.table_dir("curated", "lifecycle_events") + "/" + batches[2]) if "=" in d]
    assert len(batches) == 3 and len(folders) == 1


def test_stream_ingest_is_exactly_once(spark):
    base = tempfile.mkdtemp(prefix="lapse-ingest-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    land(landing, "a.parquet", fx.BOOKINGS[:7])
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    streams.ingest_bookings(streams.booking_stream(spark, landing, schema(spark)), out, ckpt).awaitTermination()
    land(landing, "b.parquet", fx.BOOKINGS[7:])
    for _ in range(2):
        streams.ingest_bookings(streams.booking_stream(spark, landing, schema(spark)), out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    want = st.stage_bookings(fx.raw_tables(spark)["bookings"])
    assert sorted_rows(got) == sorted_rows(want)


def test_stream_stops_on_unparseable_time(spark):
    base = tempfile.mkdtemp(prefix="lapse-bad-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    # A made-up corrupted row: the time text is not a day-first instant.
    land(landing, "bad.parquet", [(1, 101, "yesterday", "05/01/2026 10:00", "completed")])
    q = streams.ingest_bookings(
        streams.booking_stream(spark, landing, schema(spark)), os.path.join(base, "out"), os.path.join(base, "ckpt")
    )
    with pytest.raises(Exception):
        q.awaitTermination()


def test_daily_completions_count_late_rows(spark):
    base = tempfile.mkdtemp(prefix="lapse-daily-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    land(landing, "a.parquet", fx.BOOKINGS[10:])
    land(landing, "b.parquet", fx.BOOKINGS[:10])
    raw = fx.raw_tables(spark)
    store = TableStore(spark, os.path.join(base, "store"))
    streams.maintain_daily_completions(
        streams.booking_stream(spark, landing, schema(spark)),
        store,
        st.stage_lessons(raw["lessons"]),
        st.stage_relationships(raw["relationship"]),
        os.path.join(base, "ckpt"),
    ).awaitTermination()
    got = {r.activity_date: (r.completed_lessons, r.active_students) for r in streams.daily_completions(store).collect()}
    assert got[dt.date(2026, 1, 5)] == (2, 2)
    assert got[dt.date(2026, 1, 30)] == (2, 1)
    assert sum(v[0] for v in got.values()) == 16


@pytest.fixture(scope="module")
def sf01_inputs(spark):
    return jobs.Inputs(spark, os.path.join(data_root(), "sf0.01"))


def test_approximate_students_within_bounds(sf01_inputs):
    exact = {(r.event_month, r.event_type): (r.event_count, r.student_count) for r in sm.lifecycle_monthly(sf01_inputs.events).collect()}
    approx = {(r.event_month, r.event_type): (r.event_count, r.approx_student_count) for r in an.approx_students_monthly(sf01_inputs.events).collect()}
    assert set(approx) == set(exact)
    for k, (n, students) in exact.items():
        assert approx[k][0] == n
        if students < 100:
            assert approx[k][1] == students
        else:
            assert abs(approx[k][1] - students) <= 0.05 * students


def test_gap_quantiles_rank_error(sf01_inputs):
    gaps = lc.lesson_gaps(sf01_inputs.completed)
    est = {r.subject_id: r for r in an.gap_quantiles_approx(gaps).collect()}
    values: dict = {}
    for r in gaps.where(F.col("days_since_previous_completed_lesson").isNotNull()).select(
        "subject_id", "days_since_previous_completed_lesson"
    ).collect():
        values.setdefault(r.subject_id, []).append(r.days_since_previous_completed_lesson)
    for subject, vs in values.items():
        vs.sort()
        n = len(vs)
        e = est[subject]
        assert e.n_gaps == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, e.p50_gap_days), (0.9, e.p90_gap_days)):
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            assert lo - tol <= q * n <= hi + tol


def test_churn_model_beats_majority_on_held_out_students(sf01_inputs):
    data = ml.training_set(sf01_inputs.completed, jobs.AS_OF - dt.timedelta(days=60))
    train, test = data.randomSplit([0.7, 0.3], seed=7)
    model = ml.fit(train)
    scored = model.transform(test).select("label", "prediction").toPandas()
    accuracy = (scored.label == scored.prediction).mean()
    majority = max(scored.label.mean(), 1 - scored.label.mean())
    assert len(scored) > 50
    assert accuracy >= majority - 0.02
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.6


def test_event_plan_has_no_python_or_pairwise_steps(sf01_inputs):
    plan = sf01_inputs.events._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_lessons_are_shuffled_whole_only_once(sf01_inputs):
    """The table of blocks is summed up before its rows are shuffled."""
    for found in (lc.finish_timeline(sf01_inputs.completed), lc.lesson_gaps(sf01_inputs.completed)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("REPARTITION_BY_COL") == 1


def test_many_files_that_have_arrived_make_up_one_batch(spark):
    """The number of batches must not grow with the number of files: each one works on stored state again."""
    folder = tempfile.mkdtemp(prefix="lapse-files-")
    for name, table in fx.raw_tables(spark).items():
        table.repartition(5).write.parquet(f"{folder}/{name}.parquet")
    fx.raw_tables(spark)["bookings"].limit(0).write.parquet(f"{folder}/booking_updates.parquet")
    shared = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")

    def batches() -> set[str]:
        return set(glob.glob(f"{shared}/lapse/stream_*/_checkpoints/*/commits/[0-9]*"))

    for job in (jobs.stream_booking_ingest, jobs.stream_lifecycle_events, jobs.stream_daily_completions):
        before = batches()
        assert job(spark, folder).count()
        assert len(batches() - before) == 1
