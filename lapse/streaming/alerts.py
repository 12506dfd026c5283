"""Alerts for students who pass 30 days without a lesson, kept right as deliveries stream in.

An alert is due 30 x 24 hours after a lesson that no other one of the student
follows in that time.  Each delivery is one batch, read against a clock.  It may
bring late lessons or take lessons back, and time alone makes more alerts due, so
each batch looks again at one row for each student and day.  An alert is written once and never deleted: if later data shows that it was wrong,
it is marked as withdrawn.  Tables are numbered by batch, so a batch that is
repeated after a stop changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapse.functions.timeutil import add_days, instant, utc_day_number
from lapse.operators import lifecycle as lc
from lapse.operators.staging import stage_bookings
from lapse.operators.upsert import merge
from lapse.schemas import BOOKING_KEY, INACTIVE_DAYS
from lapse.sources.store import TableStore

ALERTS = "churn_alerts"
OPEN, RETURNED, WITHDRAWN = "open", "returned", "withdrawn"
KEY = ["student_id", "last_lesson_finished_at"]


def due_alerts(completed: DataFrame, clock: dt.datetime, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """The alerts due by ``clock``: student_id, last_lesson_finished_at and returned, whether a later lesson exists.

    Only a day's last finish can be followed by so long a gap, so a window
    spans a student's days, not their lessons.
    """
    days = (
        lc.lessons_until(completed, clock)
        .where("student_id IS NOT NULL")
        .groupBy("student_id", utc_day_number("lesson_finished_at").alias("day"))
        .agg(F.min("lesson_finished_at").alias("first"), F.max("lesson_finished_at").alias("last"))
    )
    following = F.lead("first").over(Window.partitionBy("student_id").orderBy("day"))
    due_at = add_days("last", inactive_days)
    return (
        days.withColumn("next", following)
        .where((due_at <= instant(clock)) & (F.col("next").isNull() | (F.col("next") >= due_at)))
        .select("student_id", F.col("last").alias("last_lesson_finished_at"), F.col("next").isNotNull().alias("returned"))
    )


def update_alerts(alerts: DataFrame | None, due: DataFrame, clock: dt.datetime) -> DataFrame:
    """The alert table after a delivery: new alerts are raised at ``clock``, and those no longer due are withdrawn.

    An alert that was withdrawn and is due again keeps the instant at which it was first raised.
    """
    due = due.select(*KEY, F.when(F.col("returned"), RETURNED).otherwise(OPEN).alias("now"))
    if alerts is None:
        known = due.select(*KEY, instant(clock).alias("raised_at"), F.col("now").alias("state"))
    else:
        known = alerts.select(*KEY, "raised_at").join(due, KEY, "full").select(
            *KEY, F.coalesce("raised_at", instant(clock)).alias("raised_at"), F.coalesce("now", F.lit(WITHDRAWN)).alias("state")
        )
    alert_at = add_days("last_lesson_finished_at", INACTIVE_DAYS).alias("alert_at")
    return known.select(*KEY, alert_at, "raised_at", "state")


def maintain_churn_alerts(
    raw_stream: DataFrame,
    store: TableStore,
    lessons: DataFrame,
    relationships: DataFrame,
    clock: dt.datetime,
    checkpoint: str,
) -> StreamingQuery:
    """Take the delivery that has arrived into the stored bookings and bring the alert table up to ``clock``.

    Processes what is available and stops; run again, with a later clock, for
    the next delivery.  The first one is stored as it is; later ones are merged by
    the booking key.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        staged = stage_bookings(batch)
        if version not in store.versions("staging", "bookings"):
            if batch_id:
                staged = merge(store.read("staging", "bookings", batch_id), staged, BOOKING_KEY)
            store.write(staged, "staging", "bookings", version=version)
        if version in store.versions("curated", ALERTS):
            return
        bookings = store.read("staging", "bookings", version)
        due = due_alerts(lc.completed_lessons(bookings, lessons, relationships), clock)
        before = store.read("curated", ALERTS, batch_id) if batch_id else None
        store.write(update_alerts(before, due, clock), "curated", ALERTS, version=version)

    return (
        raw_stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def churn_alerts(store: TableStore) -> DataFrame:
    """The alerts as of the last delivery."""
    return store.read("curated", ALERTS)
