"""The timeline-based engine against a plain per-student loop, on generated lessons.

Generated inputs mix ties, exact repeats, null students and ids, gaps just
under, at and over 30 days, and one student holding most of the lessons.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from lapse.operators import analytics as an
from lapse.operators import lifecycle as lc
from lapse.schemas import COMPLETED_COLUMNS, EVENT_COLUMNS

AS_OF = dt.datetime(2026, 7, 1)
DAY = dt.timedelta(days=1)
MINUTE = dt.timedelta(minutes=1)


def generate(seed: int, n: int = 400) -> list[tuple]:
    rnd = random.Random(seed)
    rows = []
    clock = dt.datetime(2024, 1, 1, 9, 0)
    for i in range(n):
        student = rnd.choice([1, 1, 1, 1, 2, 3, 4, None])
        step = rnd.choice([0, 1, 7, 29, 30, 31, 60, 200]) * DAY + rnd.choice([0 * MINUTE, 0 * MINUTE, -MINUTE, MINUTE, 3 * MINUTE])
        clock = clock + abs(step) if rnd.random() < 0.7 else clock - rnd.choice([1, 40]) * DAY
        finish = clock
        row = (
            student,
            rnd.choice([10, 11, None]),
            rnd.choice([100, 101, None]),
            rnd.choice([1000, 1001, 1002]),
            rnd.choice([5, 6, None]),
            i // 2,
            finish - dt.timedelta(hours=1) if rnd.random() < 0.9 else None,
            finish,
            "completed",
        )
        rows.append(row)
        if rnd.random() < 0.1:
            rows.append(row)
    return rows


def order_key(r):
    def k(v):
        return (v is not None, v if v is not None else 0)

    return (k(r[7]), k(r[3]), k(r[5]), k(r[6]), k(r[1]), k(r[2]), k(r[4]))


def days_between(a, b):
    return (b - a) // DAY


def brute_force(rows, as_of=AS_OF, n=30):
    by_student: dict = {}
    for r in rows:
        by_student.setdefault(r[0], []).append(r)
    gaps, events = [], []
    for s, rs in by_student.items():
        rs = sorted(rs, key=order_key)
        prev = None
        for r in rs:
            d = days_between(prev[7], r[7]) if prev else None
            gaps.append(r[:8] + (prev[7] if prev else None, d))
            if prev and d >= n:
                ids = (r[0], r[1], r[2], r[3], r[4])
                events.append(ids + ("churn", prev[7] + n * DAY, prev[7], r[7], d))
                events.append(ids + ("reactivation", r[7], prev[7], r[7], d))
            prev = r
        last = rs[-1]
        if last[7] + n * DAY <= as_of:
            events.append(
                (last[0], last[1], last[2], last[3], last[4], "churn", last[7] + n * DAY, last[7], None,
                 days_between(last[7], as_of))
            )
    return gaps, events


def as_rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


DDL = (
    "student_id bigint, relationship_id bigint, tutor_id bigint, lesson_id bigint, subject_id bigint, "
    "booking_id bigint, lesson_start_at timestamp, lesson_finished_at timestamp, booking_status string"
)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_events_and_gaps_equal_a_per_student_loop(spark, seed):
    rows = generate(seed)
    completed = spark.createDataFrame(rows, DDL).select(*COMPLETED_COLUMNS).repartition(5)
    timeline = lc.finish_timeline(completed)
    want_gaps, want_events = brute_force(rows)
    got_events = as_rows(lc.lifecycle_events(timeline, AS_OF.replace(tzinfo=dt.timezone.utc)), EVENT_COLUMNS)
    assert got_events == sorted(want_events, key=repr)
    gap_cols = COMPLETED_COLUMNS[:-1] + ["previous_lesson_finished_at", "days_since_previous_completed_lesson"]
    got_gaps = as_rows(lc.lesson_gaps(completed), gap_cols)
    assert got_gaps == sorted(want_gaps, key=repr)


@pytest.mark.parametrize("seed", [4, 5])
def test_event_laws(spark, seed):
    completed = spark.createDataFrame(generate(seed), DDL).select(*COMPLETED_COLUMNS)
    ev = lc.lifecycle_events(lc.finish_timeline(completed), AS_OF.replace(tzinfo=dt.timezone.utc)).collect()
    closed = [e for e in ev if e.event_type == "churn" and e.current_lesson_finished_at is not None]
    react = [e for e in ev if e.event_type == "reactivation"]
    assert len(closed) == len(react)
    opens: dict = {}
    for e in ev:
        if e.event_type == "churn" and e.current_lesson_finished_at is None:
            opens[e.student_id] = opens.get(e.student_id, 0) + 1
    assert all(v == 1 for v in opens.values())


def test_gap_histogram_equals_bucketed_gaps(spark):
    rows = generate(7)
    completed = spark.createDataFrame(rows, DDL).select(*COMPLETED_COLUMNS)
    gaps, _ = brute_force(rows)
    days = [g[9] for g in gaps if g[9] is not None]
    got = {r.bucket: r.n_gaps for r in an.gap_histogram(lc.finish_timeline(completed)).collect()}
    for label, lo, hi in an.GAP_BUCKETS:
        assert got[label] == sum(1 for d in days if d >= lo and (hi is None or d <= hi))
    assert sum(got.values()) == len(days)


def test_student_features_gap_figures(spark):
    rows = generate(8)
    completed = spark.createDataFrame(rows, DDL).select(*COMPLETED_COLUMNS)
    at = AS_OF.replace(tzinfo=dt.timezone.utc)
    seen = lc.lessons_until(completed, at)
    timeline = lc.finish_timeline(seen)
    feats = {r.student_id: r for r in an.student_features(seen, timeline, lc.lifecycle_events(timeline, at), at).collect()}
    gaps, _ = brute_force([r for r in rows if r[7] <= AS_OF])
    for s, f in feats.items():
        ds = [g[9] for g in gaps if g[0] == s and g[9] is not None]
        assert f.max_gap_days == (max(ds) if ds else None)
        assert f.mean_gap_days == (pytest.approx(sum(ds) / len(ds)) if ds else None)
