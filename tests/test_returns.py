"""Moves between tutors and paths of subjects against plain loops.  All moves and paths written out here are made up."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

from lapse import jobs
from lapse.operators import returns as rt
from lapse.operators.lifecycle_sql import BASE
from lapse.schemas import INACTIVE_DAYS
from tests.sql_compare import duck


def plain_scores(moves: dict[tuple, int]) -> dict[int, float]:
    tutors = {t for pair in moves for t in pair}
    lost = {t: sum(n for (a, _), n in moves.items() if a == t) for t in tutors}
    score = dict.fromkeys(tutors, 1 / len(tutors))
    for _ in range(400):
        free = sum(score[t] for t in tutors if not lost[t]) / len(tutors)
        new = dict.fromkeys(tutors, 0.15 / len(tutors) + 0.85 * free)
        for (a, b), n in moves.items():
            new[b] += 0.85 * score[a] * n / lost[a]
        score = new
    return score


def test_scores_follow_the_moves(spark):
    moves = {(1, 2): 3, (2, 1): 1, (2, 3): 4, (4, 3): 2, (5, 1): 1, (3, 6): 1, (1, 5): 2}
    df = spark.createDataFrame([(*pair, n) for pair, n in moves.items()], "lost_by long, won_by long, moves long")
    found = {r.tutor_id: r for r in rt.tutor_return_flow(df).collect()}
    want = plain_scores(moves)
    assert found.keys() == want.keys() and all(math.isclose(found[t].score, want[t], rel_tol=1e-6) for t in want)
    assert (found[3].won, found[3].lost, found[6].lost) == (6, 1, 0)
    assert rt.tutor_return_flow(df.where("false")).count() == 0


def lessons_in_order(folder: str) -> dict[int, list]:
    """Each student's lessons by the reference instant, from the raw tables."""
    rows = duck(
        folder,
        BASE + """
        SELECT student_id, epoch_us(lesson_finished_at) AS finish, tutor_id, subject_id FROM completed
        WHERE student_id IS NOT NULL AND lesson_finished_at <= TIMESTAMP '2026-07-01'
        ORDER BY student_id, lesson_finished_at, lesson_id NULLS FIRST, booking_id NULLS FIRST, lesson_start_at NULLS FIRST,
                 relationship_id NULLS FIRST, tutor_id NULLS FIRST, subject_id NULLS FIRST""",
    )
    found = defaultdict(list)
    for student, *lesson in rows.astype(object).where(rows.notna(), None).itertuples(index=False, name=None):
        found[student].append(lesson)
    return found


BREAK = INACTIVE_DAYS * 86_400_000_000


def test_tutors_and_paths_equal_a_walk_over_all_lessons(spark, sf001):
    moves, held = defaultdict(int), defaultdict(list)
    end = 1_782_864_000_000_000  # 2026-07-01
    for student, lessons in lessons_in_order(sf001).items():
        stretches = [[lessons[0]]]
        for before, lesson in zip(lessons, lessons[1:]):
            if lesson[0] - before[0] >= BREAK:
                stretches.append([])
                if None not in (before[1], lesson[1]) and before[1] != lesson[1]:
                    moves[before[1], lesson[1]] += 1
            stretches[-1].append(lesson)
        for k, stretch in enumerate(stretches):
            returned = k + 1 < len(stretches)
            if returned or stretch[-1][0] + BREAK <= end:
                path = list(dict.fromkeys(s for _, _, s in stretch if s is not None))
                for size in range(1, min(len(path), 5) + 1):
                    for part in itertools.combinations(path, size):
                        held[part].append((student, returned))
    flow = jobs.tutor_return_flow(spark, sf001).collect()
    assert {r.tutor_id: r.won for r in flow} == {t: sum(n for (_, b), n in moves.items() if b == t) for t in {t for p in moves for t in p}}
    assert sum(r.lost for r in flow) == sum(moves.values()) and math.isclose(sum(r.score for r in flow), 1)
    want = {
        part: (len(rows), len({s for s, _ in rows}), sum(r for _, r in rows)) for part, rows in held.items() if len({s for s, _ in rows}) >= 10
    }
    assert max(map(len, want)) < 5
    paths = jobs.subject_paths_before_churn(spark, sf001).collect()
    assert {tuple(r.subjects): (r.churns, r.students, r.returned) for r in paths} == want and len(paths) == len(want)


def test_long_paths_are_followed_as_far_as_they_are_shared(spark):
    rng = random.Random(2)
    shared = list(range(8))
    rows = [(k, sorted({*shared, *rng.sample(range(100, 160), 20)}), k % 2 == 0) for k in range(12)]
    df = spark.createDataFrame(rows, "student_id long, path array<long>, returned boolean")
    found = {tuple(r.subjects): r for r in rt.frequent_paths(df, 12).collect()}
    assert len(found) == 2**8 - 1 and found[tuple(shared)].return_share == 0.5
