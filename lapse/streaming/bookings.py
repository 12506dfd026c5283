"""Structured Streaming over booking deliveries.

Deliveries arrive as files in a landing folder and are read with Spark's
file stream source, which records the files it has taken in the query's
checkpoint, so a restarted query resumes exactly where it stopped.

* :func:`ingest_bookings` stages rows into a Parquet file sink, whose commit
  log makes the output exactly-once.
* :func:`maintain_lifecycle_events` and :func:`maintain_daily_completions`
  keep derived tables current with ``foreachBatch``.  Exact distinct counts
  and per-student ordering (``lag``) are not available as streaming
  operators, and a late booking can change a student's events from years
  ago, so each micro-batch recomputes what it touched from stored state.
  Every stored state is written as a version numbered by the batch id, so a
  replayed batch finds its version committed and skips it: exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lapse.functions.timeutil import utc_date
from lapse.operators import lifecycle as lc
from lapse.operators.staging import stage_bookings
from lapse.plans.incremental import BUCKET, buckets_of, for_students, student_bucket
from lapse.schemas import EVENT_TYPES, INACTIVE_DAYS
from lapse.session import cut_lineage
from lapse.sources.store import TableStore


FACT = "lifecycle_events"

# As ``files_per_batch``: every file that has arrived goes into one batch.
WHOLE_DELIVERY = 2**31 - 1


def booking_stream(
    spark: SparkSession, source: str, schema: StructType, files_per_batch: int = 1
) -> DataFrame:
    """Raw booking rows from Parquet files landing under ``source`` (a folder or glob).

    Tables kept current from the stream do some work again for each batch, so a
    backlog of many files is best taken as one, with :data:`WHOLE_DELIVERY`.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def ingest_bookings(raw_stream: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Stage streamed raw bookings into a Parquet table, exactly once.

    Unparseable time text fails the batch and stops the query with the
    error; nothing of that batch is committed.  Processes what is available
    and stops; run again to take later deliveries.
    """
    return (
        stage_bookings(raw_stream)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _completed_schema(spark: SparkSession) -> StructType:
    ddl = (
        "student_id bigint, relationship_id bigint, tutor_id bigint, lesson_id bigint, subject_id bigint, "
        "booking_id bigint, lesson_start_at timestamp, lesson_finished_at timestamp, booking_status string"
    )
    return spark.createDataFrame([], ddl).schema


def maintain_lifecycle_events(
    raw_stream: DataFrame,
    store: TableStore,
    lessons: DataFrame,
    relationships: DataFrame,
    as_of: dt.datetime,
    checkpoint: str,
    buckets: int,
    inactive_days: int = INACTIVE_DAYS,
) -> StreamingQuery:
    """Keep the stored event fact equal to a rebuild over all streamed bookings.

    Per batch: join the batch's staged rows to the (static) lessons and
    relationships and append the completed lessons, filed by student bucket;
    recompute the events of the students in the batch from their completed
    lessons so far, reading only their buckets; replace those students' rows
    in the fact, which is stored in the same ``buckets``.  Other students'
    events cannot change (the reference instant is fixed), so buckets without
    a student of the batch stay as they are.  A restarted query must name the
    same number of buckets.
    """
    spark = raw_stream.sparkSession
    schema = _completed_schema(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        done = lc.completed_lessons(stage_bookings(batch), lessons, relationships)
        store.append(
            done.select("*", student_bucket(buckets)), "staging", "stream_completed", batch_id, partition_by=BUCKET
        )

        def stored(since: int, values: list[int] | None = None) -> DataFrame:
            return store.read_batches("staging", "stream_completed", schema, batch_id, BUCKET, values, since)

        arrived = stored(batch_id)
        touched = buckets_of(arrived, buckets)
        if batch_id == 0:  # all lessons so far are those of this batch's students
            events = lc.lifecycle_events(lc.finish_timeline(arrived), as_of, inactive_days)
        else:
            students = arrived.select("student_id").distinct()
            completed = for_students(stored(0, touched), students, keep=True)
            fresh = lc.lifecycle_events(lc.finish_timeline(completed), as_of, inactive_days)
            before = store.read_groups("curated", FACT, BUCKET, EVENT_TYPES, touched, upto=batch_id - 1)
            events = fresh.unionByName(for_students(before, students, keep=False))
        store.replace_groups(events.select("*", student_bucket(buckets)), "curated", FACT, BUCKET, touched, batch_id)

    return (
        raw_stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def lifecycle_events(store: TableStore) -> DataFrame:
    """The event fact as of the last batch."""
    return store.read_groups("curated", FACT, BUCKET, EVENT_TYPES)


def maintain_daily_completions(
    raw_stream: DataFrame,
    store: TableStore,
    lessons: DataFrame,
    relationships: DataFrame,
    checkpoint: str,
) -> StreamingQuery:
    """Keep per-day completed lesson counts and distinct students current.

    State: ``daily_pairs``, the distinct (activity_date, student_id) pairs of
    each batch, appended in activity-month folders; and ``daily_counts``
    (activity_date, completed_lessons, active_students), one row per day,
    rewritten per batch.  A batch adds its lesson counts to its days and
    recounts distinct students only for the months it touched, reading only
    those months' pairs; late rows for old days simply count there.
    """
    spark = raw_stream.sparkSession
    pair_schema = spark.createDataFrame([], "activity_date date, student_id bigint").schema
    month = F.trunc("activity_date", "month")

    def process(batch: DataFrame, batch_id: int) -> None:
        lesson_days = lc.completed_lessons(stage_bookings(batch), lessons, relationships).select(
            utc_date("lesson_finished_at").alias("activity_date"), "student_id"
        )
        done = cut_lineage(lesson_days)
        pairs = done.where(F.col("student_id").isNotNull()).distinct()
        store.append(pairs.withColumn("activity_month", month), "curated", "daily_pairs", batch_id, "activity_month")
        if batch_id + 1 in store.versions("curated", "daily_counts"):
            return
        added = done.groupBy("activity_date").agg(F.count(F.lit(1)).alias("added"))
        # One value per calendar month: a bounded list on the driver.
        months = sorted(str(r[0]) for r in done.select(month).distinct().collect())
        seen = store.read_batches(
            "curated", "daily_pairs", pair_schema, upto=batch_id, partition_by="activity_month", values=months
        )
        recounted = seen.groupBy("activity_date").agg(F.count_distinct("student_id").alias("recounted"))
        prior = [v for v in store.versions("curated", "daily_counts") if v <= batch_id]
        if prior:
            before = store.read("curated", "daily_counts", max(prior))
        else:
            before = spark.createDataFrame([], "activity_date date, completed_lessons bigint, active_students bigint")
        counts = (
            before.join(added, "activity_date", "full")
            .join(recounted, "activity_date", "full")
            .select(
                "activity_date",
                (F.coalesce("completed_lessons", F.lit(0)) + F.coalesce("added", F.lit(0)))
                .cast("long")
                .alias("completed_lessons"),
                F.coalesce("recounted", "active_students", F.lit(0)).cast("long").alias("active_students"),
            )
            .where(F.col("completed_lessons") > 0)
        )
        store.write(counts, "curated", "daily_counts", version=batch_id + 1)

    return (
        raw_stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def daily_completions(store: TableStore) -> DataFrame:
    """The current per-day completions: lesson rows and distinct active students."""
    return store.read("curated", "daily_counts").select("activity_date", "completed_lessons", "active_students")
