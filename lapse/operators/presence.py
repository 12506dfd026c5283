"""Distinct students of any range of days, from one small stored summary for each day.

A summary is a theta sketch: the students whose hashes are smallest, up to a
fixed number.  Sketches of several days merge into that of their union, and one
can be taken away from another, so "active then but not now" needs no lesson to
be read again.  Up to ``2 ** SKETCH_BITS`` students every figure is exact; beyond
that its standard error is below 0.8 % of the students in both ranges together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.timeutil import utc_date
from lapse.sources.store import TableStore

SKETCH_BITS = 14
TABLE = "daily_students"
SUMMARY_TYPES = "day date, students binary"


def daily_summaries(completed: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """One row for each UTC day with lessons: day and students, a sketch that leaves out null students."""
    return completed.groupBy(utc_date("lesson_finished_at").alias("day")).agg(
        F.theta_sketch_agg("student_id", bits).alias("students")
    )


def add_days(store: TableStore, completed: DataFrame, batch: int) -> None:
    """Store the summaries of further lessons; earlier ones are neither read nor changed.

    A day may be added to: its summaries are merged when they are read.  A
    batch number that is already stored is skipped, so a step can be repeated.
    """
    store.append(daily_summaries(completed), "curated", TABLE, batch)


def stored_summaries(store: TableStore) -> DataFrame:
    """All stored summaries."""
    schema = store.spark.createDataFrame([], SUMMARY_TYPES).schema
    return store.read_batches("curated", TABLE, schema)


def compare_periods(summaries: DataFrame, periods: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Students in two ranges of days: all of each, those in both, and those in one only.

    ``periods`` has a unique ``day`` to name each row, and the first and last days
    of its ranges: earlier_from, earlier_to, later_from, later_to.  Returns day,
    earlier_students, later_students, in_both, earlier_only and later_only.
    """
    days = [
        F.transform(F.sequence(f"{side}_from", f"{side}_to"), lambda d: F.struct(d.alias("of"), F.lit(side).alias("side")))
        for side in ("earlier", "later")
    ]
    listed = periods.select("day", F.inline(F.concat(*days)))
    of_day = summaries.select(F.col("day").alias("of"), "students")
    side = lambda name: F.theta_union_agg(F.when(F.col("side") == name, F.col("students")), bits)
    none = F.theta_difference("either", "either")
    merged = (
        listed.join(of_day, "of", "left")
        .groupBy("day")
        .agg(side("earlier").alias("earlier"), side("later").alias("later"), F.theta_union_agg("students", bits).alias("either"))
        .withColumns({name: F.coalesce(name, none) for name in ("earlier", "later")})
    )
    size = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")
    return merged.select(
        "day",
        size(F.col("earlier")).alias("earlier_students"),
        size(F.col("later")).alias("later_students"),
        size(F.theta_intersection("earlier", "later")).alias("in_both"),
        size(F.theta_difference("earlier", "later")).alias("earlier_only"),
        size(F.theta_difference("later", "earlier")).alias("later_only"),
    )


def neighbouring_periods(summaries: DataFrame, until: dt.date, length: int) -> DataFrame:
    """For every day from ``length`` days after the first summary to ``until``: the days before it, and those from it on."""
    first = F.date_add(F.min("day"), length)
    day = summaries.agg(first.alias("first")).where(F.col("first") <= F.lit(until)).select(F.explode(F.sequence("first", F.lit(until))).alias("day"))
    return day.select(
        "day",
        F.date_sub("day", length).alias("earlier_from"),
        F.date_sub("day", 1).alias("earlier_to"),
        F.col("day").alias("later_from"),
        F.date_add("day", length - 1).alias("later_to"),
    )
