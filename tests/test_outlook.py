"""Forecasts of churns and the effect of a new tutor.  All events and lessons written out here are made up."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from lapse import jobs
from lapse.operators import forecast as fc
from lapse.operators import tutor_switch as ts
from lapse.operators.lifecycle_sql import BASE
from lapse.schemas import utc
from tests.sql_compare import duck

MONTHS = [dt.date(y, m, 1) for y in range(2021, 2026) for m in range(1, 13)]


def test_a_seasonal_series_is_continued(spark):
    busy = {12: 40, 1: 30, 6: 4}
    rows = [(s, m, scale * busy.get(m.month, 12)) for s, scale in ((1, 1), (None, 3)) for m in MONTHS]
    df = spark.createDataFrame([*rows, (2, MONTHS[-1], 5)], "subject_id long, event_month date, churns long")
    found = {(r.subject_id, r.event_month): r for r in fc.churn_forecast(df, utc(2026, 1, 1)).collect()}
    assert len(found) == 18
    for s, scale in ((1, 1), (None, 3)):
        for m in range(1, 7):
            row = found[s, dt.date(2026, m, 1)]
            want = scale * busy.get(m, 12)
            assert row.last_year == want and abs(row.forecast - want) < 0.1 * want
    assert found[2, dt.date(2026, 3, 1)].forecast > 0
    assert fc.churn_forecast(df.where("false"), utc(2026, 1, 1)).count() == 0


def test_forecasts_miss_less_than_last_year_does(spark, sf01):
    rows = jobs.churn_forecast_monthly(spark, sf01).collect()
    assert len({(r.made_at, r.subject_id, r.event_month) for r in rows}) == len(rows) and all(r.forecast >= 0 for r in rows)
    assert all((r.actual is None) == (r.event_month >= dt.date(2026, 7, 1)) for r in rows)
    at = utc(2026, 1, 1)
    before = fc.monthly_churns(jobs.point_in_time_events(jobs.Inputs(spark, sf01).completed, at), at)
    counts = {(r.subject_id, r.event_month): r.churns for r in before.collect()}
    past = [r for r in rows if r.actual is not None]
    assert {r.subject_id for r in past} == {s for s, _ in counts} and sum(r.actual for r in past) >= 500
    last_year = sum(abs(r.actual - counts.get((r.subject_id, r.event_month.replace(year=2025)), 0)) for r in past)
    assert sum(abs(r.actual - r.forecast) for r in past) <= last_year


def plain_quarters(folder: str, until: dt.datetime) -> dict[tuple, tuple]:
    lessons = defaultdict(list)
    rows = duck(folder, BASE + "SELECT student_id, lesson_finished_at, tutor_id FROM completed WHERE student_id IS NOT NULL")
    for student, finish, tutor in rows.astype(object).where(rows.notna(), None).itertuples(index=False, name=None):
        lessons[student].append((finish.to_pydatetime(), tutor))
    month, found = dt.timedelta(days=30), {}
    for quarter in [dt.datetime(y, m, 1) for y in range(2022, 2027) for m in (1, 4, 7, 10)]:
        end = (quarter + dt.timedelta(days=93)).replace(day=1)
        for student, all_lessons in lessons.items():
            past = [x for x in all_lessons if x[0] < end]
            if end > until or not past or min(past)[0] >= quarter or max(f for f, _ in past) <= end - month:
                continue
            first, latest = min(f for f, _ in past), max(f for f, _ in past)
            known = {t for f, t in past if f < quarter}
            switched = any(t is not None and t not in known for f, t in past if f >= quarter)
            churned = not any(latest < f < latest + month for f, _ in all_lessons)
            found[quarter.date(), student] = (len(past), (end - first).days, (end - latest).days, switched, churned)
    return found


def test_students_of_a_quarter_equal_a_plain_walk(spark, sf001):
    until = dt.datetime(2026, 4, 1)
    rows = ts.quarter_students(jobs.Inputs(spark, sf001).completed, utc(2026, 4, 1)).collect()
    found = {(r.quarter, r.student_id): (*(r[c] for c in ts.LIKENESS), r.switched, r.churned) for r in rows}
    assert len(found) == len(rows) and found == plain_quarters(sf001, until)


def test_students_with_a_new_tutor_are_matched_with_similar_ones(spark, sf01):
    students = ts.quarter_students(jobs.Inputs(spark, sf01).completed, utc(2026, 4, 1)).cache()
    known = {(r.quarter, r.student_id): r for r in students.collect()}
    rows = ts.matched_students(students).collect()
    pairs = [r for r in rows if r.matched_student_id is not None]
    assert {(r.quarter, r.student_id) for r in rows} == {k for k, r in known.items() if r.switched}
    assert len({(r.quarter, r.matched_student_id) for r in pairs}) == len(pairs) >= 0.8 * len(rows) and len(rows) >= 500
    assert all(not known[r.quarter, r.matched_student_id].switched for r in pairs)
    assert all(known[r.quarter, r.matched_student_id].churned == r.matched_churned for r in pairs)
    for c in ts.LIKENESS:
        own, other = [r[c] for r in pairs], [r[f"matched_{c}"] for r in pairs]
        mean = sum(own) / len(own)
        spread = math.sqrt(sum((x - mean) ** 2 for x in own) / len(own))
        assert abs(mean - sum(other) / len(other)) <= 0.1 * spread
    effect = ts.switch_effect(spark.createDataFrame(rows)).first()
    assert math.isclose(effect.difference, effect.churned_share - effect.matched_churned_share, abs_tol=1e-9)
    assert effect.pairs == len(pairs) and 0 < effect.standard_error < 0.1
    assert ts.matched_students(students.where("false")).count() == 0
