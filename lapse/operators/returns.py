"""Who returns, to whom, and after which subjects: what lies around the breaks between spells of activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.timeutil import utc_day_number
from lapse.operators.lifecycle import lessons_until
from lapse.schemas import LESSON_ORDER_TAIL
from lapse.session import cut_lineage

# Share of a tutor's score that follows the students they lost; the rest is spread evenly.
FOLLOWED = 0.85
# Scores are summed until what is still on its way is less than this share.
PRECISION = 1e-9
# Steps along the moves between two looks at what is left.
STEPS = 6


def tutor_moves(spells: DataFrame) -> DataFrame:
    """How often students left one tutor and came back after a break to another: lost_by, won_by, moves.

    ``spells`` are the students' spells of activity.  A return without a known
    tutor on both sides is no move.
    """
    by_time = Window.partitionBy("student_id").orderBy("first.lesson_finished_at")
    return (
        spells.select(F.lag("last.tutor_id").over(by_time).alias("lost_by"), F.col("first.tutor_id").alias("won_by"))
        .where("lost_by != won_by")
        .groupBy("lost_by", "won_by")
        .agg(F.count("*").alias("moves"))
    )


def tutor_return_flow(moves: DataFrame) -> DataFrame:
    """Each tutor's moves won and lost, and a score that weighs whom they win from.

    A tutor passes 85 % of their score on to those who won their students, by
    share of moves; one who lost nobody passes it on to all alike.  Scores add up
    to 1.  Returns tutor_id, won, lost and score.
    """
    moves = cut_lineage(moves)
    sides = moves.select(F.col("won_by").alias("tutor_id"), F.col("moves").alias("won"), F.lit(0).alias("lost")).unionByName(
        moves.select(F.col("lost_by").alias("tutor_id"), F.lit(0).alias("won"), F.col("moves").alias("lost"))
    )
    tutors = cut_lineage(sides.groupBy("tutor_id").agg(F.sum("won").alias("won"), F.sum("lost").alias("lost")))
    lost = tutors.select(F.col("tutor_id").alias("lost_by"), "lost")
    shares = moves.join(lost, "lost_by").select("lost_by", "won_by", (F.lit(FOLLOWED) * F.col("moves") / F.col("lost")).alias("share"))
    shares = cut_lineage(shares)
    # What is spread evenly, dangling scores included, reaches all alike.  So every tutor starts with the
    # same amount, which is followed along the moves; the sums are then scaled to add up to 1.
    ahead = tutors.select("tutor_id", F.lit(1.0).alias("amount"))
    total = ahead
    while True:
        for _ in range(STEPS):
            passed = ahead.withColumnRenamed("tutor_id", "lost_by").join(shares, "lost_by")
            ahead = passed.groupBy(F.col("won_by").alias("tutor_id")).agg(F.sum(F.col("amount") * F.col("share")).alias("amount"))
            total = total.unionByName(ahead)
        ahead = cut_lineage(ahead)
        total = cut_lineage(total.groupBy("tutor_id").agg(F.sum("amount").alias("amount")))
        left, whole = (df.agg(F.coalesce(F.sum("amount"), F.lit(0.0))).first()[0] for df in (ahead, total))
        if left <= PRECISION * whole:
            break
    return tutors.join(total, "tutor_id").select("tutor_id", "won", "lost", (F.col("amount") / F.lit(whole or 1.0)).alias("score"))


def subject_paths(completed: DataFrame, spells: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The subjects of each spell that has ended, in order of first appearance: student_id, path, returned.

    ``spells`` are those by ``as_of``.  A spell whose lessons have no subject has
    an empty path.
    """
    ended = spells.where("ends_at IS NOT NULL").select(
        "student_id",
        F.col("first.lesson_finished_at").alias("begin"),
        F.col("last.lesson_finished_at").alias("end"),
        F.col("next_start").isNotNull().alias("returned"),
    )
    # One row for each student, day and subject, however many lessons there were.
    lesson = F.struct("lesson_finished_at", *LESSON_ORDER_TAIL)
    firsts = (
        lessons_until(completed, as_of)
        .where("student_id IS NOT NULL AND subject_id IS NOT NULL")
        .groupBy("student_id", "subject_id", utc_day_number("lesson_finished_at").alias("day"))
        .agg(F.min(lesson).alias("lesson"))
    )
    within = F.col("lesson.lesson_finished_at").between(F.col("begin"), F.col("end"))
    appeared = (
        ended.join(firsts, "student_id")
        .where(within)
        .groupBy("student_id", "begin", "returned", "subject_id")
        .agg(F.min("lesson").alias("lesson"))
    )
    return appeared.groupBy("student_id", "begin", "returned").agg(
        F.transform(F.array_sort(F.collect_list("lesson")), lambda x: x["subject_id"]).alias("path")
    ).select("student_id", "path", "returned")


def frequent_paths(paths: DataFrame, least_students: int = 10) -> DataFrame:
    """Every sequence of subjects that the paths of ``least_students`` or more students hold, with or without others between.

    Sequences grow by one subject at a time: each row keeps what follows a
    sequence in one path, and only rows of frequent sequences are continued.  A
    path has each subject once, so it holds a sequence in one way only.
    Returns subjects, churns (the paths), students, returned and return_share.
    """
    rest = F.col("rest")
    grown = paths.select("student_id", "returned", F.array().cast("array<bigint>").alias("subjects"), F.col("path").alias("rest"))
    found = []
    while True:
        grown = cut_lineage(
            grown.select("student_id", "returned", "subjects", "rest", F.posexplode("rest").alias("place", "subject")).select(
                "student_id",
                "returned",
                F.concat("subjects", F.array("subject")).alias("subjects"),
                F.slice(rest, F.col("place") + 2, F.size(rest)).alias("rest"),
            )
        )
        counts = cut_lineage(
            grown.groupBy("subjects", "student_id")
            .agg(F.count("*").alias("churns"), F.count_if("returned").alias("returned"))
            .groupBy("subjects")
            .agg(F.sum("churns").alias("churns"), F.count("*").alias("students"), F.sum("returned").alias("returned"))
            .where(F.col("students") >= least_students)
        )
        found.append(counts)
        if counts.isEmpty():
            break
        grown = grown.where(F.size("rest") > 0).join(counts.select("subjects"), "subjects", "left_semi")
    result = found[0]
    for counts in found[1:]:
        result = result.unionByName(counts)
    return result.withColumn("return_share", F.col("returned") / F.col("churns"))
