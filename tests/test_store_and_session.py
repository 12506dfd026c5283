"""The versioned store, stored row positions and shuffle sizing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lapse import jobs
from lapse.operators import lifecycle as lc
from lapse.schemas import EVENT_COLUMNS, utc
from lapse.session import new_run_dir, prepare, size_shuffles
from lapse.sources.store import TableStore
from lapse.sources.tables import read_table


def test_versions_and_idempotent_numbered_writes(spark):
    store = TableStore(spark, new_run_dir(spark, "store"))
    a = spark.createDataFrame([(1,), (2,)], "x long")
    b = spark.createDataFrame([(3,)], "x long")
    store.write(a, "curated", "t")
    store.write(b, "curated", "t")
    assert store.versions("curated", "t") == [1, 2]
    assert [r.x for r in store.read("curated", "t").collect()] == [3]
    # A numbered version that is already committed is kept as it is.
    store.write(a, "curated", "t", version=2)
    assert [r.x for r in store.read("curated", "t", 2).collect()] == [3]
    with pytest.raises(ValueError):
        store.read("nowhere", "t")
    with pytest.raises(LookupError):
        store.read("curated", "missing")


def test_batch_folders_read_once_and_by_value(spark):
    store = TableStore(spark, new_run_dir(spark, "batches"))
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    store.append(first, "staging", "s", 0, partition_by="k")
    store.append(first, "staging", "s", 0, partition_by="k")  # a replayed batch is skipped
    store.append(spark.createDataFrame([(1, "c")], "k long, v string"), "staging", "s", 1, partition_by="k")
    values_only = spark.createDataFrame([], "v string").schema
    everything = store.read_batches("staging", "s", values_only, partition_by="k")
    assert sorted(r.v for r in everything.collect()) == ["a", "b", "c"]
    only_one = store.read_batches("staging", "s", values_only, partition_by="k", values=[1])
    assert sorted(r.v for r in only_one.collect()) == ["a", "c"]
    up_to_first = store.read_batches("staging", "s", values_only, upto=0, partition_by="k")
    assert sorted(r.v for r in up_to_first.collect()) == ["a", "b"]


def test_stored_positions_are_unique_and_stable(spark):
    store = TableStore(spark, new_run_dir(spark, "positions"))
    rows = spark.createDataFrame([(1,)] * 50 + [(2,)] * 50, "x long").repartition(4)
    stored = store.write(rows, "curated", "copies")
    first = sorted(tuple(r[lc.ROW_ID]) for r in lc.with_stored_position(stored).collect())
    again = sorted(tuple(r[lc.ROW_ID]) for r in lc.with_stored_position(store.read("curated", "copies")).collect())
    assert len(set(first)) == 100 and first == again


def test_shuffle_sizing_only_raises(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert size_shuffles(spark, 10 << 20) == 8
        assert size_shuffles(spark, 10 << 30) == 80
        assert size_shuffles(spark, 1 << 60) == 200_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_hot_lesson_is_joined_by_several_tasks(spark):
    """Nine tenths of the rows, some 80 MB once shuffled, belong to one lesson."""
    prepare(spark)
    bookings = spark.range(6_000_000).select(
        F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(7).alias("lesson_id"),
        F.xxhash64("id").alias("booking_id"),
        F.xxhash64("id", F.lit(1)).alias("other"),
    )
    lessons = spark.range(1_000).withColumnRenamed("id", "lesson_id")
    largest = bookings.join(lessons.hint("merge"), "lesson_id").agg(F.max("booking_id"), F.max("other"))
    largest.collect()
    assert "skew=true" in largest._jdf.queryExecution().executedPlan().toString()


def test_jobs_leave_tables_in_a_named_store_and_take_instant_and_month(spark, sf001):
    folder = new_run_dir(spark, "shared")
    january = jobs.Settings(month="2026-01", store_dir=folder)
    jobs.lifecycle_events(spark, sf001, january)
    store = TableStore(spark, folder)
    fact = read_table(store, "curated", "lifecycle_events").select(*EVENT_COLUMNS)
    wanted = fact.where("event_type = 'churn' AND date_format(event_at, 'yyyy-MM') = '2026-01'")
    found = jobs.churn_in_month(spark, sf001, january)
    assert found.count() > 0 and sorted(map(str, found.collect())) == sorted(map(str, wanted.collect()))

    # Seen from an earlier instant, later open churns are not yet known.
    jobs.full_refresh(spark, sf001, jobs.Settings(as_of=utc(2025, 1, 1), store_dir=folder))
    assert store.versions("curated", "lifecycle_events") == [1, 2]
    assert store.read("curated", "lifecycle_events").count() < fact.count()
