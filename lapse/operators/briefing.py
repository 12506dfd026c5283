"""The monthly business briefing and the closing report of a refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.timeutil import parse_month, utc_month
from lapse.operators.summaries import daily_volumes
from lapse.schemas import CHURN, REACTIVATION
from lapse.sources.store import TableStore

EVENTS = "lifecycle_events"
TENURE = "tenure_events"
BRIEFING = "month_briefing"


def store_events(store: TableStore, events: DataFrame, tenure: DataFrame) -> None:
    """Store the event tables that :func:`month_briefing` reads, in folders by month."""
    for name, table in ((EVENTS, events), (TENURE, tenure)):
        dated = table.withColumn("event_month", utc_month("event_at"))
        store.write(dated, "curated", name, partition_by=["event_month"])


def month_briefing(store: TableStore, subjects: DataFrame, month: str | dt.date) -> DataFrame:
    """One month's events against the month before: overall, by subject, tutor and tenure.

    Reads the stored event tables by name, only the folders of the two months,
    and stores the briefing.  Groups with events in either month have a row;
    the overall counts of both event types always do.  A subject with several
    names shows the first in text order.
    """
    this = F.lit(parse_month(month))
    current = F.col("event_month") == this

    def recent(name: str) -> DataFrame:
        months = F.col("event_month").isin(parse_month(month), previous_month(month))
        return store.read("curated", name).where(months)

    def section(events: DataFrame, name: str, group) -> DataFrame:
        return (
            events.groupBy(group.cast("string").alias("group_value"), "event_type")
            .agg(
                F.count_if(current).alias("event_count"),
                F.count_distinct(F.when(current, F.col("student_id"))).alias("student_count"),
                F.count_if(~current).alias("previous_event_count"),
            )
            .withColumn("section", F.lit(name))
        )

    events = recent(EVENTS)
    types = store.spark.range(1).select(F.explode(F.array(F.lit(CHURN), F.lit(REACTIVATION))).alias("event_type"))
    overall = (
        types.join(section(events, "overall", F.lit("all")), "event_type", "left")
        .fillna(0)
        .fillna({"section": "overall", "group_value": "all"})
    )
    names = subjects.groupBy(F.col("subject_id").cast("string").alias("group_value")).agg(
        F.min("subject_name").alias("subject_name")
    )
    by_subject = section(events, "subject", F.col("subject_id")).join(names, "group_value", "left")
    briefing = (
        overall.unionByName(by_subject, allowMissingColumns=True)
        .unionByName(section(events, "tutor", F.col("tutor_id")), allowMissingColumns=True)
        .unionByName(
            section(recent(TENURE), "tenure", F.col("student_tenure_segment")), allowMissingColumns=True
        )
        .select(
            "section",
            "group_value",
            "event_type",
            "event_count",
            "student_count",
            "previous_event_count",
            "subject_name",
        )
    )
    return store.write(briefing, "curated", BRIEFING)


def previous_month(month: str | dt.date) -> dt.date:
    return parse_month(parse_month(month) - dt.timedelta(days=1))


def closing_report(events: DataFrame, month: str | dt.date) -> DataFrame:
    """The month's events by type, in all (always two rows) and by UTC day."""
    daily = daily_volumes(events, month).select(
        F.lit("daily").alias("report"), "event_date", "event_type", F.col("daily_events").alias("total_events")
    )
    total = [
        F.struct(
            F.lit("overall").alias("report"),
            F.lit(None).cast("date").alias("event_date"),
            F.lit(t).alias("event_type"),
            F.coalesce(F.sum(F.when(F.col("event_type") == t, F.col("total_events"))), F.lit(0)).alias("total_events"),
        )
        for t in (CHURN, REACTIVATION)
    ]
    return daily.agg(F.array(*total).alias("totals")).select(F.inline("totals")).unionByName(daily)
