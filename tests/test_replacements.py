"""Replacements of lost sessions against a plain walk.  All bookings written out here are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from lapse import jobs
from lapse.operators import replacements as rp

WEEK = dt.timedelta(days=7)


def plain_replacements(rows: list[tuple]) -> dict[tuple, tuple]:
    said = defaultdict(set)
    for lesson, booking, start, status in rows:
        if lesson is not None and start is not None:
            said[lesson, booking, start].add((status or "").lower())
    order = sorted(said, key=lambda s: (s[0], s[2], s[1] is not None, s[1] or 0))
    held = [s for s in order if said[s] & set(rp.HELD)]
    free = defaultdict(list)
    for s in held:
        free[s[0]].append(s)
    found = {}
    for s in order:
        if said[s] & set(rp.LOST) and not said[s] & set(rp.HELD):
            taken = next((h for h in free[s[0]] if s[2] < h[2] < s[2] + WEEK), None)
            if taken:
                free[s[0]].remove(taken)
            found[s] = taken[1:] if taken else (None, None)
    return found


def result(df) -> dict[tuple, tuple]:
    rows = df.collect()
    found = {(r.lesson_id, r.booking_id, r.start_at): (r.replacement_booking_id, r.replacement_start_at) for r in rows}
    assert len(found) == len(rows)
    return found


def test_crowded_lessons_equal_a_plain_walk(spark):
    rng = random.Random(5)
    begin = dt.datetime(2026, 3, 1)
    words = ["completed", "Booked", "cancelled", "NO_SHOW", "no_show", "rescheduled", " cancelled", None]
    rows = []
    for lesson, span in ((1, 10), (2, 60), (3, 400), (None, 20)):
        for _ in range(150):
            start = begin + dt.timedelta(hours=12 * rng.randrange(2 * span)) if rng.random() > 0.02 else None
            rows.append((lesson, rng.choice([None, *range(60)]), start, rng.choice(words)))
    rows += rows[:40]
    df = spark.createDataFrame(rows, "lesson_id long, booking_id long, start_at timestamp, status string")
    want = plain_replacements(rows)
    assert result(rp.replacement_bookings(rp.settled_sessions(df))) == want
    assert 0 < sum(w[1] is None for w in want.values()) < len(want)
    assert rp.replacement_bookings(rp.settled_sessions(df.where("false"))).count() == 0


def test_a_week_to_the_minute_is_too_late(spark):
    start = dt.datetime(2026, 3, 1, 9)
    rows = [(1, 1, start, "cancelled"), (1, 2, start, "completed"), (1, 3, start + WEEK, "completed")]
    df = spark.createDataFrame(rows, "lesson_id long, booking_id long, start_at timestamp, status string")
    assert result(rp.replacement_bookings(rp.settled_sessions(df))) == {(1, 1, start): (None, None)}


def test_the_exports_equal_a_plain_walk(spark, sf001, odd):
    for folder in (sf001, odd):
        staged = jobs.Inputs(spark, folder).bookings.select("lesson_id", "booking_id", "start_at", "status")
        assert result(jobs.replacement_bookings(spark, folder)) == plain_replacements([tuple(r) for r in staged.collect()])
