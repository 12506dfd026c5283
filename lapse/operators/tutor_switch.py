"""Do students who get a new tutor leave more often than similar students who don't?

Each quarter's students with a new tutor are paired with others of the same
quarter who are like them in lessons so far, days since the first and days since
the latest.  Pairs are found within cells of similar students: in narrow cells
first, then, for those left over, in wider ones.  Within a cell both sides are
numbered in an order drawn by hash, and equal numbers make a pair, so nobody is
compared with everybody and no one is used twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.timeutil import add_days, instant, whole_days
from lapse.operators.summaries import numbered
from lapse.schemas import INACTIVE_DAYS
from lapse.session import cut_lineage

# Widths of the cells, narrow to wide: steps of the logarithm of lessons and of days since the first
# lesson, and days since the latest.
CELLS = ((0.15, 0.15, 2), (0.3, 0.3, 5), (0.5, 0.5, 10))
LIKENESS = ["lessons", "days_since_first", "days_since_latest"]


def quarter_students(completed: DataFrame, until: dt.datetime | str, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """Students active at the end of each UTC quarter that ends by ``until`` and who began before it.

    Returns quarter (its first day), student_id, the three columns of
    ``LIKENESS`` at the quarter's end, switched (a lesson in the quarter with a
    tutor never had before) and churned (no lesson within ``inactive_days`` of
    the quarter's latest).
    """
    known = completed.where(F.col("student_id").isNotNull())
    finish = F.col("lesson_finished_at")
    quarter = F.trunc(finish.cast("date"), "quarter").alias("quarter")
    new_tutors = (
        known.where("tutor_id IS NOT NULL")
        .groupBy("student_id", "tutor_id")
        .agg(F.min(finish).alias("lesson_finished_at"))
        .select("student_id", quarter, F.lit(True).alias("switched"))
        .distinct()
    )
    in_order = Window.partitionBy("student_id").orderBy("quarter")
    end = F.add_months("quarter", 3).cast("timestamp")
    following = F.lead("earliest").over(in_order)
    return (
        known.groupBy("student_id", quarter)
        .agg(F.count("*").alias("n"), F.min(finish).alias("earliest"), F.max(finish).alias("latest"))
        .select(
            "quarter",
            "student_id",
            F.sum("n").over(in_order).alias("lessons"),
            F.first("earliest").over(in_order).alias("first"),
            "latest",
            (following.isNull() | (following >= add_days("latest", inactive_days))).alias("churned"),
        )
        .where((end <= instant(until)) & (F.col("first") < F.col("quarter").cast("timestamp")))
        .where(add_days("latest", inactive_days) > end)
        .withColumn("days_since_first", whole_days("first", end))
        .withColumn("days_since_latest", whole_days("latest", end))
        .join(new_tutors, ["student_id", "quarter"], "left")
        .select("quarter", "student_id", *LIKENESS, F.coalesce("switched", F.lit(False)).alias("switched"), "churned")
    )


def matched_students(students: DataFrame, cells: tuple = CELLS) -> DataFrame:
    """Each student with a new tutor beside a similar one without, or nulls.

    ``students`` is as from :func:`quarter_students`.  Returns quarter, and
    student_id, churned and ``LIKENESS`` of both; the other's begin with ``matched_``.
    """
    columns = ["student_id", "churned", *LIKENESS]
    left = cut_lineage(students)
    pairs = None
    for lessons, first, latest in cells:
        cell = F.struct(
            F.floor(F.log1p("lessons") / lessons).alias("lessons"),
            F.floor(F.log1p("days_since_first") / first).alias("first"),
            F.floor(F.col("days_since_latest") / latest).alias("latest"),
        )
        placed = cut_lineage(
            numbered(
                left.withColumn("cell", cell),
                ["quarter", "cell", "switched"],
                [F.xxhash64("quarter", "student_id"), F.col("student_id")],
            )
        )
        place = ["quarter", "cell", "event_rank"]
        others = placed.where("NOT switched").select(*place, *[F.col(c).alias(f"matched_{c}") for c in columns])
        found = cut_lineage(placed.where("switched").join(others, place).select("quarter", *columns, *others.columns[3:]))
        pairs = found if pairs is None else pairs.unionByName(found)
        gone = found.select("quarter", F.explode(F.array("student_id", "matched_student_id")).alias("student_id"))
        left = left.join(gone, ["quarter", "student_id"], "left_anti")
    alone = left.where("switched").select("quarter", *columns)
    return pairs.unionByName(alone, allowMissingColumns=True)


def switch_effect(pairs: DataFrame) -> DataFrame:
    """Shares churned with and without a new tutor over all pairs, their difference and its standard error.

    One row: switched, pairs, churned_share, matched_churned_share, difference, standard_error.
    """
    own, other = F.col("churned").cast("double"), F.col("matched_churned").cast("double")
    return pairs.agg(
        F.count("*").alias("switched"),
        F.count("matched_student_id").alias("pairs"),
        F.avg(F.when(other.isNotNull(), own)).alias("churned_share"),
        F.avg(other).alias("matched_churned_share"),
        F.avg(own - other).alias("difference"),
        (F.stddev(own - other) / F.sqrt(F.count("matched_student_id"))).alias("standard_error"),
    )
