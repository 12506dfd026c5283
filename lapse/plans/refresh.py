"""The whole refresh: raw, staging and curated layers, by rebuild or merge.

Each table is written to the store and read back before the next step uses
it, so every step starts from stored data: lineage stays short, a failed
step is retried from its stored inputs, and the stored tables are what
readers see.

Modes:
  rebuild  every table is replaced by its recomputation (a full refresh).
  merge    staged bookings take the delivery by their merge key; the event
           fact and every curated summary are merged into their stored
           versions by key, and downstream tables are computed from the
           stored (merged) tables.  Nothing is ever deleted, so rows made
           stale by new lessons remain.  Tables without a unique key (the
           completed lessons and their gaps) are recomputed.

Restart: with a ``run_key``, each finished table is recorded; running again
with the same key skips recorded tables and redoes the rest, so an
interrupted run completes to the same stored state.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.timeutil import utc_month
from lapse.operators import lifecycle as lc
from lapse.operators import staging as st
from lapse.operators import summaries as sm
from lapse.operators.briefing import closing_report
from lapse.operators.upsert import merge
from lapse.schemas import BOOKING_KEY, CHURN, EVENT_KEY, INACTIVE_DAYS, NEW_STUDENT_DAYS, REACTIVATION
from lapse.sources.exports import read_csv_export
from lapse.sources.store import TableStore

STAGING_TABLES = ("stage_bookings", "stage_lessons", "stage_relationships", "stage_subjects")
CURATED_TABLES = (
    "completed_lessons",
    "lesson_gaps",
    "lifecycle_events",
    "tenure_events",
    "lifecycle_monthly",
    "subject_monthly",
    "tutor_monthly",
    "tenure_monthly",
    "churn_in_month",
    "reactivation_in_month",
    "subject_month_ranked",
    "tutor_month_ranked",
    "tenure_in_month",
)
REPORTED_TABLES = STAGING_TABLES + CURATED_TABLES

# Merge keys of the curated tables kept by merge mode.
CURATED_KEYS = {
    "lifecycle_events": EVENT_KEY,
    "tenure_events": EVENT_KEY,
    "lifecycle_monthly": ["event_month", "event_type"],
    "subject_monthly": ["event_month", "event_type", "subject_id", "subject_name"],
    "tutor_monthly": ["event_month", "event_type", "tutor_id"],
    "tenure_monthly": ["event_month", "event_type", "student_tenure_segment"],
    "churn_in_month": EVENT_KEY,
    "reactivation_in_month": EVENT_KEY,
    "subject_month_ranked": ["event_type", "subject_id", "subject_name"],
    "tutor_month_ranked": ["event_type", "tutor_id"],
    "tenure_in_month": ["student_tenure_segment", "event_type"],
}

log = logging.getLogger(__name__)

# Tables stored partitioned, so month filters prune files.
PARTITIONS = {"lifecycle_events": ["event_month"]}


class RefreshStopped(RuntimeError):
    """Raised by a progress callback to stop a refresh between tables."""


@dataclass(frozen=True)
class RefreshParams:
    as_of: dt.datetime
    month: str
    inactive_days: int = INACTIVE_DAYS
    new_days: int = NEW_STUDENT_DAYS


class Refresh:
    """One refresh run over a store; see the module notes."""

    def __init__(
        self,
        store: TableStore,
        params: RefreshParams,
        mode: str = "rebuild",
        run_key: str | None = None,
        on_write: Callable[[str], None] | None = None,
    ):
        if mode not in ("rebuild", "merge"):
            raise ValueError(f"unknown mode {mode!r}")
        self.store = store
        self.p = params
        self.mode = mode
        self.run_key = run_key
        self.on_write = on_write
        self.reports: dict[str, DataFrame] = {}

    # -- one table step ------------------------------------------------------
    def _step(self, layer: str, name: str, make: Callable[[], DataFrame], key=None) -> DataFrame:
        if self.run_key and self.store.is_marked(self.run_key, name):
            return self.store.read(layer, name)
        df = make()
        if self.mode == "merge" and key is not None and self.store.exists(layer, name):
            df = merge(self._read(layer, name), df, key)
        part = PARTITIONS.get(name)
        if part:
            df = df.withColumn("event_month", utc_month("event_at"))
        stored = self.store.write(df, layer, name, part)
        if self.on_write:
            self.on_write(name)
        if self.run_key:
            self.store.mark(self.run_key, name)
        return stored

    def _read(self, layer: str, name: str) -> DataFrame:
        """A stored table without its folder column."""
        df = self.store.read(layer, name)
        if name in PARTITIONS:
            df = df.drop(*PARTITIONS[name])
        return df

    # -- the run -------------------------------------------------------------
    def run(self, raw: dict[str, DataFrame], delivery: DataFrame | None = None) -> DataFrame:
        """Run all layers; returns table_name and row_count per stored table.

        ``raw`` holds the raw bookings, lessons, relationship and subjects
        tables.  In merge mode ``delivery`` holds the raw booking rows of a
        later delivery to merge into the staged bookings.
        """
        s = self._step
        p = self.p
        for name in ("bookings", "lessons", "relationship", "subjects"):
            # A merge takes up the delivery alone, so stored raw tables stay as they are.
            if name in raw and not (self.mode == "merge" and self.store.exists("raw", name)):
                s("raw", name, lambda n=name: raw[n])
        if delivery is not None:
            s("raw", "booking_updates", lambda: delivery)

        def staged_bookings():
            staged = st.stage_bookings(self._read("raw", "bookings"))
            if self.mode == "merge" and delivery is not None and self.store.exists("staging", "stage_bookings"):
                upd = st.stage_bookings(self._read("raw", "booking_updates"))
                return merge(self._read("staging", "stage_bookings"), upd, BOOKING_KEY)
            return staged

        def keep_or(name: str, make):
            if self.mode == "merge" and self.store.exists("staging", name):
                return lambda: self._read("staging", name)
            return make

        bookings = s("staging", "stage_bookings", staged_bookings)
        lessons = s(
            "staging",
            "stage_lessons",
            keep_or("stage_lessons", lambda: st.stage_lessons(self._read("raw", "lessons"))),
        )
        rels = s(
            "staging",
            "stage_relationships",
            keep_or("stage_relationships", lambda: st.stage_relationships(self._read("raw", "relationship"))),
        )
        subjects = s(
            "staging",
            "stage_subjects",
            keep_or("stage_subjects", lambda: st.stage_subjects(self._read("raw", "subjects"))),
        )

        completed = s("curated", "completed_lessons", lambda: lc.completed_lessons(bookings, lessons, rels))
        gaps = s("curated", "lesson_gaps", lambda: lc.lesson_gaps(completed))
        events = s(
            "curated",
            "lifecycle_events",
            lambda: lc.events_of_gaps(gaps, p.as_of, p.inactive_days),
            CURATED_KEYS["lifecycle_events"],
        )
        # A student's first lesson is the one without a lesson before it.
        firsts = lc.student_first_finishes(gaps.where(F.col("previous_lesson_finished_at").isNull()))
        tenure = s(
            "curated",
            "tenure_events",
            lambda: lc.tenure_events(events, firsts, p.new_days),
            CURATED_KEYS["tenure_events"],
        )
        k = CURATED_KEYS
        s("curated", "lifecycle_monthly", lambda: sm.lifecycle_monthly(events), k["lifecycle_monthly"])
        subj = s("curated", "subject_monthly", lambda: sm.subject_monthly(events, subjects), k["subject_monthly"])
        tut = s("curated", "tutor_monthly", lambda: sm.tutor_monthly(events), k["tutor_monthly"])
        ten = s("curated", "tenure_monthly", lambda: sm.tenure_monthly(tenure), k["tenure_monthly"])
        s("curated", "churn_in_month", lambda: sm.events_in_month(events, p.month, CHURN), k["churn_in_month"])
        s(
            "curated",
            "reactivation_in_month",
            lambda: sm.events_in_month(events, p.month, REACTIVATION),
            k["reactivation_in_month"],
        )
        s(
            "curated",
            "subject_month_ranked",
            lambda: sm.subject_month_ranked(subj, p.month),
            k["subject_month_ranked"],
        )
        s("curated", "tutor_month_ranked", lambda: sm.tutor_month_ranked(tut, p.month), k["tutor_month_ranked"])
        s("curated", "tenure_in_month", lambda: sm.tenure_in_month(ten, p.month), k["tenure_in_month"])

        self.report(events)
        return self.row_counts()

    def report(self, events: DataFrame) -> dict[str, list]:
        """Compute and log the month's headline totals and daily volumes.

        Both are bounded by the calendar (two rows; at most two per day of
        the month), so their rows are brought back and logged.
        """
        self.reports = {
            "month_totals": sm.month_totals(events, self.p.month).collect(),
            "daily_volumes": sm.daily_volumes(events, self.p.month).collect(),
        }
        for name, rows in self.reports.items():
            log.info("%s %s: %s", name, self.p.month, [tuple(r) for r in rows])
        return self.reports

    def row_counts(self) -> DataFrame:
        """table_name and row_count of every stored table the refresh reports."""
        layer = {n: "staging" for n in STAGING_TABLES}
        parts = [
            self.store.read(layer.get(n, "curated"), n).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(n).alias("table_name"), "row_count"
            )
            for n in REPORTED_TABLES
        ]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


def refresh_from_csv(store: TableStore, csv_paths: dict[str, str], params: RefreshParams) -> DataFrame:
    """Rebuild every layer from CSV exports and report the month's churn and reactivation.

    ``csv_paths`` names the file or folder of each raw table: bookings, lessons,
    relationship and subjects.  A wrong header fails the run.
    """
    raw = {name: read_csv_export(store.spark, path, name) for name, path in csv_paths.items()}
    Refresh(store, params).run(raw)
    return closing_report(store.read("curated", "lifecycle_events"), params.month)
