"""Summaries of the event fact: by month, subject, tutor and tenure, and reports.

Each summary is computed from events, never by adding up a finer summary,
because distinct students do not add up.  Distinct counts are planned by
Spark as a two-step aggregation (group keys plus student first), whose
partial step runs map-side, so a hot student or tutor does not load one task.
Rankings run after aggregation, over one row per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.sizing import broadcast_if_small
from lapse.functions.timeutil import in_month, month_label, parse_month, utc_date, utc_month
from lapse.session import cut_lineage
from lapse.schemas import CHURN, EVENT_COLUMNS, REACTIVATION


def _counts(extra: list | None = None) -> list:
    return [
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("student_id").alias("student_count"),
        *(extra or []),
    ]


def monthly(events: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Events and distinct non-null students per UTC month, event type and ``by``.

    Months without events have no row; null ``by`` values form their own group.
    """
    by = by or []
    return events.groupBy(utc_month("event_at").alias("event_month"), "event_type", *by).agg(*_counts())


def lifecycle_monthly(events: DataFrame) -> DataFrame:
    return monthly(events).select("event_month", "event_type", "event_count", "student_count")


def subject_names(subjects: DataFrame) -> DataFrame:
    """The (subject_id, subject_name) rows of the subject tree, size-checked for broadcast."""
    return broadcast_if_small(subjects.select("subject_id", "subject_name"))


def subject_monthly(events: DataFrame, subjects: DataFrame) -> DataFrame:
    """Monthly events per subject with its name.

    Left join: an unknown or null subject keeps the event once with a null
    name; an id with two names counts the event under each.
    """
    named = events.join(subject_names(subjects), "subject_id", "left")
    return monthly(named, ["subject_id", "subject_name"]).select(
        "event_month", "event_type", "subject_id", "subject_name", "event_count", "student_count"
    )


def tutor_monthly(events: DataFrame) -> DataFrame:
    return monthly(events, ["tutor_id"]).select(
        "event_month", "event_type", "tutor_id", "event_count", "student_count"
    )


def tenure_monthly(tenure_events: DataFrame) -> DataFrame:
    """Monthly events per tenure segment with the unrounded mean tenure."""
    return (
        tenure_events.groupBy(
            utc_month("event_at").alias("event_month"), "event_type", "student_tenure_segment"
        )
        .agg(*_counts([F.avg("student_tenure_days").cast("double").alias("avg_student_tenure_days")]))
        .select(
            "event_month",
            "event_type",
            "student_tenure_segment",
            "event_count",
            "student_count",
            "avg_student_tenure_days",
        )
    )


def _during(events: DataFrame, month: str | dt.date) -> DataFrame:
    """Events of one UTC month; of a fact stored in folders by month only that folder is read."""
    rows = events.where(in_month("event_at", month))
    if "event_month" in events.columns:
        rows = rows.where(F.col("event_month") == F.lit(parse_month(month)))
    return rows


def events_in_month(events: DataFrame, month: str | dt.date, event_type: str) -> DataFrame:
    """Events of one type whose instant lies in the month's half-open UTC range."""
    return _during(events, month).where(F.col("event_type") == F.lit(event_type)).select(*EVENT_COLUMNS)


def _of_month(summary: DataFrame, month: str | dt.date) -> DataFrame:
    return summary.where(F.col("event_month") == F.lit(parse_month(month))).drop("event_month")


def _rank(order_ids: list[str], partition: list[str]):
    order = [F.desc("event_count")] + [F.asc_nulls_first(c) for c in order_ids]
    return F.row_number().over(Window.partitionBy(*partition).orderBy(*order)).cast("long")


def numbered(df: DataFrame, group: list[str], order: list) -> DataFrame:
    """``df`` with ``event_rank``: row number within ``group`` in ``order``.

    The rows are range-partitioned on (group, order), so each partition holds
    a contiguous run of the global order; rows are numbered within their
    partition, and each partition's offset is the number of earlier rows of
    the same group, summed from a table with one row per partition and group.
    No task holds a whole group, however many rows it has.  ``order`` must be
    a total order within a group.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Spark draws the ranges' bounds anew each time the rows are read, so they are
    # stored with their partition before the two uses below.
    ranged = cut_lineage(
        cut_lineage(df)
        .repartitionByRange(parts, *[F.col(g) for g in group], *order)
        .withColumn("_part", F.spark_partition_id())
    )
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", *group).orderBy(*order))
    )
    sizes = ranged.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", *group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    # One row per partition and group: a bounded table, broadcast.  Null
    # group values match each other.
    a, b = local.alias("a"), F.broadcast(offsets).alias("b")
    cond = F.col("a._part") == F.col("b._part")
    for g in group:
        cond = cond & F.col(f"a.{g}").eqNullSafe(F.col(f"b.{g}"))
    joined = a.join(b, cond, "inner").select("a.*", "b._offset")
    return joined.withColumn("event_rank", (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_part", "_local", "_offset"
    )


def rank_month(
    summary: DataFrame, month: str | dt.date, ids: list[str], bounded: bool = False
) -> DataFrame:
    """One month of a summary, ranked within each event type.

    Rank 1 has the most events; ties go to the smaller id (nulls first), so
    every row gets its own rank and every row is kept.  ``bounded`` says the
    ids come from a fixed catalogue (subjects), so one window per event type
    suffices; otherwise (tutors, who grow with the data) the numbering goes
    through :func:`numbered`.
    """
    rows = _of_month(summary, month)
    cols = [*ids, "event_type", "event_count", "student_count", "event_rank"]
    if bounded:
        rank = _rank(ids, ["event_type"]).alias("event_rank")
        return rows.select(*ids, "event_type", "event_count", "student_count", rank)
    order = [F.desc("event_count")] + [F.asc_nulls_first(c) for c in ids]
    return numbered(rows, ["event_type"], order).select(*cols)


def subject_month_ranked(subject_summary: DataFrame, month: str | dt.date) -> DataFrame:
    """The month's subjects ranked per event type (one window per type: a fixed catalogue)."""
    return rank_month(subject_summary, month, ["subject_id", "subject_name"], bounded=True)


def tutor_month_ranked(tutor_summary: DataFrame, month: str | dt.date) -> DataFrame:
    """The month's tutors ranked per event type, numbered without a single-task group."""
    return rank_month(tutor_summary, month, ["tutor_id"])


def subject_rank_all_months(subject_summary: DataFrame) -> DataFrame:
    """The subject ranking of every month at once, ranked within month and type."""
    ids = ["subject_id", "subject_name"]
    return subject_summary.select(
        "event_month",
        *ids,
        "event_type",
        "event_count",
        "student_count",
        _rank(ids, ["event_month", "event_type"]).alias("event_rank"),
    )


def tenure_in_month(tenure_summary: DataFrame, month: str | dt.date) -> DataFrame:
    return _of_month(tenure_summary, month).select(
        "student_tenure_segment", "event_type", "event_count", "student_count", "avg_student_tenure_days"
    )


def month_totals(events: DataFrame, month: str | dt.date) -> DataFrame:
    """Churn and reactivation counts of one month: always exactly two rows.

    One global aggregation (which yields a row even over no input) counts
    both types in a single pass; the row is then split in two.
    """
    label = month_label(month)
    agg = _during(events, month).agg(
        F.count_if(F.col("event_type") == F.lit(CHURN)).alias("c"),
        F.count_if(F.col("event_type") == F.lit(REACTIVATION)).alias("r"),
    )
    pairs = F.array(
        F.struct(F.lit(f"{CHURN}_{label}").alias("metric"), F.col("c").cast("long").alias("total_events")),
        F.struct(
            F.lit(f"{REACTIVATION}_{label}").alias("metric"), F.col("r").cast("long").alias("total_events")
        ),
    )
    return agg.select(F.inline(pairs))


def daily_volumes(events: DataFrame, month: str | dt.date) -> DataFrame:
    """Events per UTC day and type within one month, sorted by day then type."""
    return (
        _during(events, month)
        .groupBy(utc_date("event_at").alias("event_date"), "event_type")
        .agg(F.count(F.lit(1)).alias("daily_events"))
        .orderBy("event_date", "event_type")
    )
