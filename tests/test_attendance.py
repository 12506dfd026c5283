"""Alerts, overlaps, periods, change points and return chances against plain versions.

All bookings, students and series written out here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from lapse import jobs
from lapse.operators import change_points as cp
from lapse.operators import presence as pr
from lapse.operators import rhythm as rh
from lapse.operators.presence_sql import STUDENTS_IN_ANY_PERIOD_SQL
from lapse.operators.timetable_sql import DOUBLE_BOOKED_TUTORS_SQL
from lapse.schemas import utc
from lapse.session import new_run_dir
from lapse.sources.store import TableStore
from lapse.streaming import alerts
from lapse.streaming.alerts_sql import STREAM_CHURN_ALERTS_SQL
from tests.sql_compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("double_booked_tutors", DOUBLE_BOOKED_TUTORS_SQL),
        ("stream_churn_alerts", STREAM_CHURN_ALERTS_SQL),
        ("students_in_any_period", STUDENTS_IN_ANY_PERIOD_SQL),
    ],
)
def test_jobs_match_statements(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    assert assert_same(getattr(jobs, name)(spark, path), path, sql) > 0


def lesson_rows(spark, rows):
    return spark.createDataFrame(rows, "student_id long, lesson_finished_at timestamp")


def test_periods_beyond_the_exact_size_stay_within_the_bound(spark):
    store = TableStore(spark, new_run_dir(spark, "presence"))
    day = lambda k: dt.datetime(2026, 1, 1 + k, 12)
    seen = [(k, s) for k in range(6) for s in range(k * 2000, k * 2000 + 6000)]
    for batch, days in enumerate([(0, 1, 2), (3, 4, 5), (5,)]):
        pr.add_days(store, lesson_rows(spark, [(s, day(k)) for k, s in seen if k in days]), batch)
    pr.add_days(store, lesson_rows(spark, [(99_999, day(0))]), 1)  # a repeated batch
    summaries = pr.stored_summaries(store)
    small = summaries.selectExpr("day", "students")
    assert small.selectExpr("max(length(students))").first()[0] < 9 * 2**pr.SKETCH_BITS
    periods = spark.createDataFrame(
        [(day(0).date(), day(0).date(), day(3).date(), day(2).date(), day(5).date()), (day(1).date(), *[dt.date(2025, 1, 1)] * 4)],
        "day date, earlier_from date, earlier_to date, later_from date, later_to date",
    )
    wide, none = pr.compare_periods(summaries, periods).orderBy("day").collect()
    for name, want in {"earlier_students": 12_000, "later_students": 12_000, "in_both": 8000, "earlier_only": 4000, "later_only": 4000}.items():
        assert abs(wide[name] - want) <= 0.05 * 16_000 and none[name] == 0


def test_series_are_cut_as_by_trying_all_cuttings():
    rng = random.Random(8)
    for _ in range(60):
        months = rng.randrange(1, 9)
        lessons = [rng.randrange(1, 60) for _ in range(months)]
        lost = [min(n, int(n * rng.choice([0, 0.1, 0.5, 1]))) for n in lessons]
        found = []
        for cuts in range(months):
            for places in itertools.combinations(range(1, months), cuts):
                edges = [0, *places, months]
                cost = sum(cp.stretch_cost(sum(lessons[a:b]), sum(lost[a:b])) for a, b in zip(edges, edges[1:]))
                found.append((cost + 2 * math.log(months) * cuts, cuts, places))
        least = min(found)[0]
        _, _, places = min((f for f in found if f[0] <= least + 1e-9), key=lambda f: f[1:])
        assert cp.cut_series(lessons, lost) == [0, *places]


def test_change_points_cover_each_month_once(spark, sf001):
    rows = jobs.churn_change_points(spark, sf001).collect()
    expected = {s: tuple(sum(x) for x in zip(*((r.lessons, r.lost) for r in rows if r.subject_id == s))) for s in {r.subject_id for r in rows}}
    assert None in expected and all(lost <= lessons for lessons, lost in expected.values())
    tutors = jobs.tutor_expected_churn(spark, sf001).selectExpr("sum(lessons)", "sum(churns)").first()
    assert tuple(tutors) == tuple(map(sum, zip(*expected.values())))
    for subject in expected:
        mine = sorted((r.from_month, r.to_month) for r in rows if r.subject_id == subject)
        assert all(a[1] < b[0] for a, b in zip(mine, mine[1:]))


def test_alerts_are_withdrawn_and_keep_their_first_instant(spark):
    row = "student_id long, last_lesson_finished_at timestamp, returned boolean"
    day = lambda k: dt.datetime(2026, 1, k)
    first = spark.createDataFrame([(1, day(1), False), (2, day(2), False), (3, day(3), True)], row)
    table = alerts.update_alerts(None, first, utc(2026, 3, 1))
    second = spark.createDataFrame([(1, day(1), True), (3, day(3), True), (4, day(4), False)], row)
    table = alerts.update_alerts(table, second, utc(2026, 4, 1))
    found = {r.student_id: (r.raised_at, r.state) for r in table.collect()}
    march, april = dt.datetime(2026, 3, 1), dt.datetime(2026, 4, 1)
    assert found == {1: (march, "returned"), 2: (march, "withdrawn"), 3: (march, "returned"), 4: (april, "open")}


def test_log_gamma_and_likelihood_of_one_history():
    x = np.array([0.01, 0.5, 1, 3.7, 400])
    assert np.allclose(rh.log_gamma(x), [math.lgamma(v) for v in x], rtol=1e-9, atol=1e-9)
    # Without repeats the likelihood is that of no lesson in the student's whole age.
    found = rh.log_likelihood(np.log([[2.0, 3.0, 1.0, 4.0]]), np.array([0.0]), np.array([0.0]), np.array([5.0]))
    assert math.isclose(found[0, 0], 2 * math.log(3 / 8))


def test_rhythms_of_simulated_students_are_found(spark):
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(4000):
        rate, leaves, t, n, last = rng.gamma(2.0, 1 / 4), rng.beta(1.0, 4.0), 0.0, 0, 0.0
        while (t := t + rng.exponential(1 / rate)) < 100:
            n, last = n + 1, t
            if rng.random() < leaves:
                break
        rows.append((n, last, 100.0))
    known = spark.createDataFrame(rows, "repeats long, recency double, age double")
    r, alpha, a, b = np.exp(rh.fit_rhythms(known))
    assert abs(r / alpha - 0.5) < 0.1 and abs(a / (a + b) - 0.2) < 0.05


def test_return_chances_hold_on_a_later_period(spark, sf01):
    scores = jobs.active_probability(spark, sf01)
    assert scores.columns == rh.SCORE_COLUMNS
    assert scores.where("scored_at = timestamp'2026-07-01' AND active IS NOT NULL").count() == 0
    assert scores.where("active_probability IS NULL OR active_probability NOT BETWEEN 0 AND 1").count() == 0
    quality = rh.ranking_quality(scores).first()
    assert quality.auc >= quality.baseline_auc and abs(quality.mean_probability - quality.share_active) < 0.05


def test_return_chances_without_lessons(spark):
    none = lesson_rows(spark, [])
    assert rh.active_probability(none, utc(2026, 1, 1), utc(2026, 7, 1)).count() == 0
