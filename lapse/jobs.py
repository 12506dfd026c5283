"""Ready-to-run jobs: each takes a session and the folder of raw exports.

Every job reads the exports (``bookings.parquet``, ``lessons.parquet`` ...)
from ``exports_dir``, runs one query of the package with its standard
parameters and returns the result as a DataFrame.  Jobs whose purpose is to
persist a table return the stored table read back.

:class:`Settings` names the instants, the report month and the store folder;
without a folder each job writes to a fresh one under the cluster's shared
checkpoint folder.  A table in a named folder can be read by any later job:
``read_table(TableStore(spark, folder), "curated", "subject_monthly")``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions.timeutil import utc_month
from lapse.operators import analytics as an
from lapse.operators import briefing as br
from lapse.operators import change_points as cp
from lapse.operators import forecast as fc
from lapse.operators import history as hi
from lapse.operators import lifecycle as lc
from lapse.operators import model as ml
from lapse.operators import presence as pr
from lapse.operators import quality as qa
from lapse.operators import replacements as rp
from lapse.operators import returns as rt
from lapse.operators import rhythm as rh
from lapse.operators import staging as st
from lapse.operators import subjects as sj
from lapse.operators import summaries as sm
from lapse.operators import timetable as tt
from lapse.operators import tutor_switch as ts
from lapse.operators.upsert import conflicting_keys, merge
from lapse.plans import incremental
from lapse.plans.refresh import Refresh, RefreshParams, RefreshStopped
from lapse.schemas import (
    BOOKING_KEY,
    CHURN,
    EVENT_COLUMNS,
    EVENT_KEY,
    INACTIVE_DAYS,
    REACTIVATION,
    SUBJECT_KEY,
    utc,
)
from lapse.session import cut_lineage, input_bytes, new_run_dir, prepare, size_shuffles, student_buckets
from lapse.sources import tables
from lapse.sources.exports import read_export
from lapse.sources.store import TableStore
from lapse.streaming import alerts
from lapse.streaming import bookings as streams

AS_OF = utc(2026, 7, 1)
# Joined lessons take about so many times the bytes of the exported bookings while they are sorted.
UNPACKED = 16


@dataclass(frozen=True)
class Settings:
    """Parameters of a job; each job uses those it needs.

    as_of       reference instant: the time of the export
    next_as_of  reference instant once the later delivery (``booking_updates``) is in
    earlier     instant for results as they stood before
    month       report month, as ``YYYY-MM``
    store_dir   folder for the job's tables, which every executor can reach;
                one job at a time may write to it
    """

    as_of: dt.datetime = AS_OF
    next_as_of: dt.datetime = utc(2026, 8, 1)
    earlier: dt.datetime = utc(2026, 1, 1)
    month: str = "2026-02"
    store_dir: str | None = None

    @property
    def refresh(self) -> RefreshParams:
        return RefreshParams(as_of=self.as_of, month=self.month)


STANDARD = Settings()
PARAMS = STANDARD.refresh
# The month after the usual report month, as known when it ended.
BRIEFED = Settings(as_of=utc(2026, 4, 1), month="2026-03")
# An earlier instant whose outcomes are known by the reference instant.
SCORED = Settings(earlier=utc(2026, 4, 1))


class Inputs:
    """Staged inputs and derived tables of one job, built lazily and shared."""

    def __init__(self, spark: SparkSession, exports_dir: str, settings: Settings = STANDARD):
        self.spark = prepare(spark)
        self.dir = exports_dir
        self.settings = settings
        self.as_of = settings.as_of
        self._cache: dict[str, DataFrame] = {}
        booking_bytes = input_bytes(self.spark, f"{exports_dir.rstrip('/')}/bookings.parquet")
        size_shuffles(self.spark, booking_bytes * UNPACKED)
        self.buckets = student_buckets(booking_bytes)

    def _get(self, key, make):
        if key not in self._cache:
            self._cache[key] = make()
        return self._cache[key]

    def raw(self, name: str) -> DataFrame:
        return self._get(f"raw:{name}", lambda: read_export(self.spark, self.dir, name))

    @property
    def bookings(self) -> DataFrame:
        return self._get("bookings", lambda: st.stage_bookings(self.raw("bookings")))

    @property
    def updates(self) -> DataFrame:
        return self._get("updates", lambda: st.stage_bookings(self.raw("booking_updates")))

    @property
    def lessons(self) -> DataFrame:
        return self._get("lessons", lambda: st.stage_lessons(self.raw("lessons")))

    @property
    def relationships(self) -> DataFrame:
        return self._get("relationship", lambda: st.stage_relationships(self.raw("relationship")))

    @property
    def subjects(self) -> DataFrame:
        return self._get("subjects", lambda: st.stage_subjects(self.raw("subjects")))

    @property
    def completed(self) -> DataFrame:
        """Completed lessons, written once to the run's store and read back.

        Every later step scans this compact typed table instead of parsing
        and joining the raw bookings again; the written table also cuts the
        lineage, so a lost executor recomputes from it, not from the exports.
        """
        return self._get(
            "completed", lambda: self.work.write(self.completed_plan, "curated", "completed_lessons")
        )

    @property
    def completed_plan(self) -> DataFrame:
        return lc.completed_lessons(self.bookings, self.lessons, self.relationships)

    @property
    def work(self) -> TableStore:
        return self._get("work", lambda: self.run_store("work"))

    @property
    def timeline(self) -> DataFrame:
        return self._get("timeline", lambda: lc.finish_timeline(self.completed))

    @property
    def events(self) -> DataFrame:
        return self._get("events", lambda: lc.lifecycle_events(self.timeline, self.as_of))

    @property
    def tenure(self) -> DataFrame:
        return self._get(
            "tenure",
            lambda: lc.tenure_events(lc.lifecycle_events(self.timeline, self.as_of, with_first_finish=True)),
        )

    def store(self, label: str) -> TableStore:
        """The store named by the settings, or else one of this run."""
        if self.settings.store_dir:
            return TableStore(self.spark, self.settings.store_dir)
        return self.run_store(label)

    def run_store(self, label: str) -> TableStore:
        """A store of this run alone, for tables that no other job is to find."""
        return TableStore(self.spark, new_run_dir(self.spark, label))


def _persist(inp: Inputs, df: DataFrame, name: str, layer: str = "curated", partition_by=None) -> DataFrame:
    stored = inp.store(name).write(df, layer, name, partition_by=partition_by)
    return stored.select(*df.columns)


# -- staging -------------------------------------------------------------------


def stage_bookings(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Typed bookings, written to the staging layer."""
    inp = Inputs(spark, exports_dir, settings)
    return _persist(inp, inp.bookings, "bookings", "staging")


def stage_lessons(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Typed lessons (64-bit ids, rows as given), written to the staging layer."""
    inp = Inputs(spark, exports_dir, settings)
    return _persist(inp, inp.lessons, "lessons", "staging")


def stage_relationships(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Typed tutor-student pairs (64-bit ids, rows as given), written to the staging layer."""
    inp = Inputs(spark, exports_dir, settings)
    return _persist(inp, inp.relationships, "relationship", "staging")


def stage_subjects(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """The typed subject tree (integer bounds and parent, names as given), written to staging."""
    inp = Inputs(spark, exports_dir, settings)
    return _persist(inp, inp.subjects, "subjects", "staging")


# -- lessons and events ----------------------------------------------------------


def completed_lessons(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Completed lessons joined to lesson and relationship, stored."""
    inp = Inputs(spark, exports_dir, settings)
    return _persist(inp, inp.completed_plan, "completed_lessons")


def lesson_gaps(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Gaps between completed lessons, computed from the stored completed table."""
    inp = Inputs(spark, exports_dir, settings)
    return _persist(inp, lc.lesson_gaps(inp.completed), "lesson_gaps")


def reactivation_events(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """One reactivation per completed lesson that follows 30 or more whole days without one."""
    return lc.reactivation_events(Inputs(spark, exports_dir, settings).timeline)


def closed_churn_events(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """One churn per 30-day gap, dated 30 days after the lesson before it."""
    return lc.closed_churn_events(Inputs(spark, exports_dir, settings).timeline)


def latest_lesson(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Each student's latest completed lesson, in lesson order."""
    return lc.latest_lesson(Inputs(spark, exports_dir, settings).timeline)


def open_churn_events(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """A churn for each student whose latest lesson is 30 or more days before the reference instant."""
    return lc.open_churn_events(Inputs(spark, exports_dir, settings).timeline, settings.as_of)


def lifecycle_events(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """The event fact, stored partitioned by event month."""
    inp = Inputs(spark, exports_dir, settings)
    return _store_events(inp, inp.events, "lifecycle_events")


def _store_events(inp: Inputs, events: DataFrame, name: str) -> DataFrame:
    with_month = events.withColumn("event_month", utc_month("event_at"))
    return _persist(inp, with_month, name, partition_by=["event_month"]).select(*events.columns)


def tenure_events(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Events with the student's first lesson, tenure in days and new/established segment, stored."""
    inp = Inputs(spark, exports_dir, settings)
    return _persist(inp, inp.tenure, "tenure_events")


def point_in_time_events(completed: DataFrame, at: dt.datetime) -> DataFrame:
    """The event fact as it stood at an instant."""
    return lc.lifecycle_events(lc.finish_timeline(lc.lessons_until(completed, at)), at)


def point_in_time_lifecycle(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Events as they stood at an earlier instant, from lessons finished by then."""
    return point_in_time_events(Inputs(spark, exports_dir, settings).completed, settings.earlier)


def churn_attribution_previous_lesson(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Closed churns credited to the lesson before the gap instead of the returning one."""
    return lc.previous_lesson_churns(Inputs(spark, exports_dir, settings).timeline)


# -- summaries -----------------------------------------------------------------


def lifecycle_monthly(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Events and distinct students per UTC month and event type, stored."""
    inp = Inputs(spark, exports_dir, settings)
    return _persist(inp, sm.lifecycle_monthly(inp.events), "lifecycle_monthly")


def subject_monthly(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Monthly events and distinct students per subject, with the subject name, stored."""
    inp = Inputs(spark, exports_dir, settings)
    return _persist(inp, sm.subject_monthly(inp.events, inp.subjects), "subject_monthly")


def tutor_monthly(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Monthly events and distinct students per tutor, stored."""
    inp = Inputs(spark, exports_dir, settings)
    return _persist(inp, sm.tutor_monthly(inp.events), "tutor_monthly")


def tenure_monthly(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Monthly events per tenure segment with distinct students and mean tenure, stored."""
    inp = Inputs(spark, exports_dir, settings)
    return _persist(inp, sm.tenure_monthly(inp.tenure), "tenure_monthly")


def churn_in_month(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """The churn events of the report month."""
    return sm.events_in_month(Inputs(spark, exports_dir, settings).events, settings.month, CHURN)


def reactivation_in_month(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """The reactivation events of the report month."""
    return sm.events_in_month(Inputs(spark, exports_dir, settings).events, settings.month, REACTIVATION)


def subject_month_ranked(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """The report month's subject summary, ranked within each event type, stored."""
    inp = Inputs(spark, exports_dir, settings)
    ranked = sm.subject_month_ranked(sm.subject_monthly(inp.events, inp.subjects), settings.month)
    return _persist(inp, ranked, "subject_month_ranked")


def tutor_month_ranked(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """The report month's tutor summary, ranked within each event type, stored."""
    inp = Inputs(spark, exports_dir, settings)
    ranked = sm.tutor_month_ranked(sm.tutor_monthly(inp.events), settings.month)
    return _persist(inp, ranked, "tutor_month_ranked")


def tenure_in_month(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """The report month's tenure-segment summary, stored."""
    inp = Inputs(spark, exports_dir, settings)
    return _persist(inp, sm.tenure_in_month(sm.tenure_monthly(inp.tenure), settings.month), "tenure_in_month")


def subject_rank_all_months(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """The subject ranking of every month at once."""
    inp = Inputs(spark, exports_dir, settings)
    return sm.subject_rank_all_months(sm.subject_monthly(inp.events, inp.subjects))


def month_totals(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Headline churn and reactivation counts of the report month: always two rows."""
    return sm.month_totals(Inputs(spark, exports_dir, settings).events, settings.month)


def daily_volumes(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Events per UTC day and type in the report month, sorted."""
    return sm.daily_volumes(Inputs(spark, exports_dir, settings).events, settings.month)


def month_briefing(spark: SparkSession, exports_dir: str, settings: Settings = BRIEFED) -> DataFrame:
    """Any month's events by subject, tutor and tenure, against the month before.

    The events are those known at ``settings.as_of``.  They are stored first; the briefing
    then finds them by name.
    """
    inp = Inputs(spark, exports_dir, settings)
    store = inp.store("month_briefing")
    timeline = lc.finish_timeline(lc.lessons_until(inp.completed, inp.as_of))
    events = cut_lineage(lc.lifecycle_events(timeline, inp.as_of, with_first_finish=True))
    br.store_events(store, events.select(*EVENT_COLUMNS), lc.tenure_events(events))
    return br.month_briefing(store, inp.subjects, settings.month)


# -- quality -------------------------------------------------------------------


def validate_raw_bookings(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Quarantined raw bookings with reasons; clean rows go to staging."""
    inp = Inputs(spark, exports_dir, settings)
    clean, quarantine = st.split_raw_bookings(inp.raw("bookings"))
    store = inp.store("validate_raw_bookings")
    store.write(clean, "staging", "bookings")
    return store.write(quarantine, "staging", "bookings_quarantine").select(*quarantine.columns)


def check_not_null(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Null count of every column of the staged lessons."""
    return qa.check_not_null(Inputs(spark, exports_dir, settings).lessons)


def check_unique(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Booking ids held by more than one staged booking row, with the row count."""
    return qa.check_unique(Inputs(spark, exports_dir, settings).bookings, ["booking_id"])


def event_key_uniqueness(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Event-fact merge keys held by more than one event row."""
    return qa.repeated_keys(Inputs(spark, exports_dir, settings).events, EVENT_KEY)


def orphan_bookings(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Completed bookings that fall out of the lesson chain, with the reason."""
    inp = Inputs(spark, exports_dir, settings)
    return qa.orphan_bookings(inp.bookings, inp.lessons, inp.relationships)


def unknown_subjects(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Subject ids used by lessons but missing from the subject tree, with usage counts."""
    inp = Inputs(spark, exports_dir, settings)
    return qa.unknown_subjects(inp.lessons, inp.subjects, inp.events)


def status_profile(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Each raw booking status text, its count, and whether it counts as completed."""
    return qa.status_profile(Inputs(spark, exports_dir, settings).raw("bookings"))


def duplicate_entities(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Ids with several rows in lessons, relationship or subjects (joins fan out on them)."""
    inp = Inputs(spark, exports_dir, settings)
    return qa.duplicate_entities(inp.lessons, inp.relationships, inp.subjects)


def future_completed_lessons(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Completed lessons finishing after the reference instant; they still count."""
    return qa.future_completed_lessons(Inputs(spark, exports_dir, settings).completed, settings.as_of)


def invalid_lesson_times(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Completed bookings with no finish or a finish before the start."""
    return qa.invalid_lesson_times(Inputs(spark, exports_dir, settings).bookings)


def subject_tree_check(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Subject tree rows whose bounds or parent links break a rule, with the problem."""
    return sj.subject_tree_check(Inputs(spark, exports_dir, settings).subjects)


def curated_checks(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Every declared not-null check, run over the tables of a full rebuild."""
    inp = Inputs(spark, exports_dir, settings)
    store = inp.run_store("curated_checks")
    _rebuild(inp, store)
    stored = {n: store.read("curated", n) for n in qa.CURATED_NOT_NULL}
    stored["lifecycle_events"] = stored["lifecycle_events"].drop("event_month")
    return qa.run_not_null_checks(stored, qa.CURATED_NOT_NULL)


# -- subject tree ----------------------------------------------------------------


def subject_ancestors(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Every subject with each ancestor up to its root, and the depth."""
    return sj.subject_ancestors(Inputs(spark, exports_dir, settings).subjects)


def parent_subject_monthly(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Monthly events rolled up one level, to the parent subject."""
    inp = Inputs(spark, exports_dir, settings)
    return sj.parent_subject_monthly(inp.events, inp.subjects)


def ancestor_subject_monthly(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Monthly events under every ancestor subject, for reports at any tree level."""
    inp = Inputs(spark, exports_dir, settings)
    return sj.ancestor_subject_monthly(inp.events, inp.subjects)


def root_subject_monthly(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Monthly events per top-level subject area, found by nested-set containment."""
    inp = Inputs(spark, exports_dir, settings)
    return sj.root_subject_monthly(inp.events, inp.subjects)


# -- analytics -------------------------------------------------------------------


def at_risk_students(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Students 21 to 29 whole days past their latest lesson: an intervention list."""
    return an.at_risk_students(Inputs(spark, exports_dir, settings).timeline, settings.as_of)


def at_risk_by_tutor(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Per tutor: students 21 to 29 days past their latest lesson, for outreach."""
    return an.at_risk_by_tutor(an.at_risk_students(Inputs(spark, exports_dir, settings).timeline, settings.as_of))


def student_features(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Per-student features from lessons finished by the reference instant, stored."""
    inp = Inputs(spark, exports_dir, settings)
    seen = lc.lessons_until(inp.completed, settings.as_of)
    timeline = lc.finish_timeline(seen)
    feats = an.student_features(seen, timeline, lc.lifecycle_events(timeline, settings.as_of), settings.as_of)
    return _persist(inp, feats, "student_features")


def student_cycles(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Churn and return cycles per student, time away, and whether churned now."""
    return an.student_cycles(Inputs(spark, exports_dir, settings).events)


def cohort_retention(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Share of each first-lesson month cohort active in each later month."""
    return an.cohort_retention(Inputs(spark, exports_dir, settings).completed)


def monthly_active_students(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Distinct active students and completed lessons per UTC month."""
    return an.monthly_active_students(Inputs(spark, exports_dir, settings).completed)


def student_movement_monthly(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Monthly balance of active students: opening, new, returned, churned and closing."""
    inp = Inputs(spark, exports_dir, settings)
    return an.student_movement_monthly(inp.timeline, inp.events, settings.as_of)


def churn_rate_monthly(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Churned students per month over those active the month before."""
    inp = Inputs(spark, exports_dir, settings)
    return an.churn_rate_monthly(inp.completed, inp.events)


def approx_students_monthly(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """The monthly summary with distinct students estimated by a sketch."""
    return an.approx_students_monthly(Inputs(spark, exports_dir, settings).events)


def gap_quantiles_approx(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Gap quantiles per subject, from the stored gap table."""
    gaps = lesson_gaps(spark, exports_dir, settings)
    return an.gap_quantiles_approx(gaps)


def gap_histogram(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Distribution of days between consecutive lessons in eight fixed buckets."""
    return an.gap_histogram(Inputs(spark, exports_dir, settings).timeline)


def tutor_churn_share(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Per tutor: lessons taught, churns and reactivations, churns per 100 lessons."""
    inp = Inputs(spark, exports_dir, settings)
    return an.tutor_churn_share(inp.completed, inp.events)


def reactivation_lag_by_subject(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Per subject: reactivations, returning students, mean and longest time away."""
    return an.reactivation_lag_by_subject(Inputs(spark, exports_dir, settings).events)


def churn_risk_model(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Churn probability of each student active on the reference instant."""
    return ml.churn_risk(Inputs(spark, exports_dir, settings).completed, settings.as_of)


def churn_risk_model_quality(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """How well the risk scores of 30 days before the reference instant foretold the churns since."""
    inp = Inputs(spark, exports_dir, settings)
    scored_at = inp.as_of - dt.timedelta(days=INACTIVE_DAYS)
    # A churn after that instant follows a lesson of the 30 days before it, or a later one.
    recent = lc.lessons_after(inp.completed, scored_at - dt.timedelta(days=INACTIVE_DAYS))
    events = lc.lifecycle_events(lc.finish_timeline(recent), inp.as_of)
    outcomes = _persist(inp, ml.scored_outcomes(inp.completed, events, scored_at), "churn_risk_outcomes")
    return ml.model_quality(outcomes)


def active_probability(spark: SparkSession, exports_dir: str, settings: Settings = SCORED) -> DataFrame:
    """The chance that each student takes another lesson within 90 days, at two instants, stored.

    The scores of the earlier instant are compared with what happened since; the
    result is stored as ``active_probability_quality``.
    """
    inp = Inputs(spark, exports_dir, settings)
    store = inp.store("active_probability")
    scores = [rh.active_probability(inp.completed, at, inp.as_of) for at in (settings.earlier, inp.as_of)]
    stored = store.write(scores[0].unionByName(scores[1]), "curated", "active_probability")
    store.write(rh.ranking_quality(stored), "curated", "active_probability_quality")
    return stored


def churn_forecast_monthly(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Each subject's expected churns in the six months from two instants, stored.

    The earlier forecast is held against the months that have passed since; its
    error, beside that of repeating last year, is stored as ``churn_forecast_error``.
    """
    inp = Inputs(spark, exports_dir, settings)
    store = inp.store("churn_forecast_monthly")
    before = fc.monthly_churns(point_in_time_events(inp.completed, settings.earlier), settings.earlier)
    now = cut_lineage(fc.monthly_churns(point_in_time_events(inp.completed, inp.as_of), inp.as_of))
    forecasts = fc.churn_forecast(before, settings.earlier).unionByName(fc.churn_forecast(now, inp.as_of))
    stored = store.write(fc.with_actual(forecasts, now, inp.as_of), "curated", "churn_forecast_monthly")
    store.write(fc.forecast_error(stored), "curated", "churn_forecast_error")
    return stored.drop("last_year")


def tutor_switch_effect(spark: SparkSession, exports_dir: str, settings: Settings = SCORED) -> DataFrame:
    """Students who got a new tutor beside similar ones who didn't, by quarter, stored.

    The shares churned on both sides are stored as ``tutor_switch_summary``.
    """
    inp = Inputs(spark, exports_dir, settings)
    store = inp.store("tutor_switch_effect")
    pairs = ts.matched_students(ts.quarter_students(inp.completed, settings.earlier))
    stored = store.write(pairs, "curated", "tutor_switch_effect")
    store.write(ts.switch_effect(stored), "curated", "tutor_switch_summary")
    return stored.select("quarter", "student_id", "churned", "matched_student_id", "matched_churned")


# -- student histories -------------------------------------------------------------


def student_status_periods(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Each student's history as dated periods of being active or churned, stored."""
    inp = Inputs(spark, exports_dir, settings)
    periods = hi.student_status_periods(hi.activity_spells(inp.completed, settings.as_of))
    return _persist(inp, periods, "student_status_periods")


def first_churn_survival(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Share of students not yet churned by days since their first lesson, per first subject."""
    completed = Inputs(spark, exports_dir, settings).completed
    return hi.first_churn_survival(hi.activity_spells(completed, settings.as_of), settings.as_of)


def tutor_expected_churn(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Each tutor's churns against those expected from their subjects and new students."""
    completed = Inputs(spark, exports_dir, settings).completed
    spells = cut_lineage(hi.activity_spells(completed, settings.as_of))
    return hi.tutor_expected_churn(completed, spells, settings.as_of)


def churn_change_points(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Each subject's stretches of months with one churn level, told apart from monthly noise."""
    completed = Inputs(spark, exports_dir, settings).completed
    spells = hi.activity_spells(completed, settings.as_of)
    return cp.churn_change_points(cp.monthly_losses(completed, spells, settings.as_of))


def tutor_return_flow(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Which tutors win back students who had left another tutor, weighing whom they win them from."""
    completed = Inputs(spark, exports_dir, settings).completed
    return rt.tutor_return_flow(rt.tutor_moves(hi.activity_spells(completed, settings.as_of)))


def subject_paths_before_churn(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Which orders of subjects students go through before they churn, and how often they come back."""
    completed = Inputs(spark, exports_dir, settings).completed
    spells = hi.activity_spells(completed, settings.as_of)
    return rt.frequent_paths(rt.subject_paths(completed, spells, settings.as_of))


def students_in_any_period(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Students in the 30 days before and from each day on, answered from stored daily summaries."""
    inp = Inputs(spark, exports_dir, settings)
    store = inp.run_store("students_in_any_period")
    pr.add_days(store, inp.completed, batch=0)
    summaries = pr.stored_summaries(store)
    until = (settings.as_of - dt.timedelta(days=30)).date()
    return pr.compare_periods(summaries, pr.neighbouring_periods(summaries, until, 30))


def double_booked_tutors(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Sessions that overlap another one of the same tutor, and with how many they do."""
    inp = Inputs(spark, exports_dir, settings)
    return tt.double_booked(tt.taught_sessions(inp.bookings, inp.lessons, inp.relationships))


def replacement_bookings(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Each cancelled or missed session with the one that made up for it within a week."""
    return rp.replacement_bookings(rp.settled_sessions(Inputs(spark, exports_dir, settings).bookings))


def restated_months(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Which monthly figures change when the later delivery arrives, and by how much."""
    inp = Inputs(spark, exports_dir, settings)
    return hi.restated_months(inp.events, _events_after_delivery(inp, settings.as_of), settings.as_of)


# -- tables and merges -------------------------------------------------------------


def table_scan(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Store the raw lessons export, then scan it back by layer and name."""
    inp = Inputs(spark, exports_dir, settings)
    store = inp.store("table_scan")
    store.write(inp.raw("lessons"), "raw", "lessons")
    return tables.read_table(store, "raw", "lessons")


def preview(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """The first 20 events in time order, for a quick look."""
    order = ["event_at", "student_id", "event_type", "anchor_lesson_id"]
    return tables.preview(Inputs(spark, exports_dir, settings).events, 20, order)


def view_query(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Publish the event fact as a view and count its events by type with SQL text."""
    inp = Inputs(spark, exports_dir, settings)
    tables.publish_view(inp.events, "lifecycle_events")
    return tables.query(
        spark, "select event_type, count(*) as n from lifecycle_events group by event_type"
    )


def full_refresh(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Replace the stored event fact with a recomputation; return it read back."""
    inp = Inputs(spark, exports_dir, settings)
    dated = inp.events.withColumn("event_month", utc_month("event_at"))
    stored = inp.store("full_refresh").write(dated, "curated", "lifecycle_events", partition_by=["event_month"])
    return stored.select(*EVENT_COLUMNS)


def keyed_upsert(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Merge the later delivery into the staged bookings by the booking merge key."""
    inp = Inputs(spark, exports_dir, settings)
    store = inp.store("keyed_upsert")
    target = store.write(inp.bookings, "staging", "bookings")
    return store.write(merge(target, inp.updates, BOOKING_KEY), "staging", "bookings")


def subjects_self_upsert(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """The subject tree merged onto itself by its whole-row key: nothing is added."""
    inp = Inputs(spark, exports_dir, settings)
    store = inp.store("subjects_self_upsert")
    target = store.write(inp.subjects, "staging", "subjects")
    return store.write(merge(target, inp.subjects, SUBJECT_KEY), "staging", "subjects")


def upsert_conflict_check(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Merge keys repeated within the later delivery (an ambiguous merge)."""
    return conflicting_keys(Inputs(spark, exports_dir, settings).updates, BOOKING_KEY)


# -- refreshes -------------------------------------------------------------------


def _raw_tables(inp: Inputs) -> dict[str, DataFrame]:
    return {n: inp.raw(n) for n in ("bookings", "lessons", "relationship", "subjects")}


def _rebuild(inp: Inputs, store: TableStore, run_key: str | None = None, on_write=None) -> DataFrame:
    return Refresh(store, inp.settings.refresh, "rebuild", run_key, on_write).run(_raw_tables(inp))


def refresh_rebuild(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """The whole refresh in rebuild mode; row counts of the stored tables."""
    inp = Inputs(spark, exports_dir, settings)
    return _rebuild(inp, inp.store("refresh_rebuild"))


def refresh_restart(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """A rebuild stopped after its ninth table write, then run again to completion."""
    inp = Inputs(spark, exports_dir, settings)
    store = inp.run_store("refresh_restart")
    writes: list[str] = []

    def stop_after_ninth(name: str) -> None:
        writes.append(name)
        if len(writes) == 9:
            raise RefreshStopped(f"stopped after writing {name}")

    try:
        _rebuild(inp, store, run_key="run", on_write=stop_after_ninth)
    except RefreshStopped:
        pass
    return _rebuild(inp, store, run_key="run")


def _merge_refresh(inp: Inputs, store: TableStore) -> DataFrame:
    _rebuild(inp, store)
    params = replace(inp.settings.refresh, as_of=inp.settings.next_as_of)
    Refresh(store, params, "merge").run(_raw_tables(inp), delivery=inp.raw("booking_updates"))
    return store.read("curated", "lifecycle_events").select(*EVENT_COLUMNS)


def refresh_merge(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """A rebuild, then a merge-mode refresh with the later delivery; the stored fact."""
    inp = Inputs(spark, exports_dir, settings)
    return _merge_refresh(inp, inp.store("refresh_merge"))


def _events_after_delivery(inp: Inputs, as_of) -> DataFrame:
    merged = merge(inp.bookings, inp.updates, BOOKING_KEY)
    completed = inp.work.write(
        lc.completed_lessons(merged, inp.lessons, inp.relationships), "curated", "completed_after_delivery"
    )
    return lc.lifecycle_events(lc.finish_timeline(completed), as_of)


def stale_merge_events(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Events a merge-mode refresh keeps that a rebuild on the same inputs lacks."""
    inp = Inputs(spark, exports_dir, settings)
    store = inp.run_store("stale_merge_events")
    merged = _merge_refresh(inp, store).alias("m")
    # The merge has stored the gaps of all bookings, from which a rebuild derives its events.
    gaps = store.read("curated", "lesson_gaps")
    rebuilt = lc.events_of_gaps(gaps, settings.next_as_of).select(*EVENT_KEY).alias("r")
    cond = None
    for k in EVENT_KEY:
        c = F.col(f"m.{k}").eqNullSafe(F.col(f"r.{k}"))
        cond = c if cond is None else cond & c
    return merged.join(rebuilt, cond, "left_anti").select(*EVENT_COLUMNS)


def changed_student_refresh(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Store the fact, then refresh it for the later delivery student by student."""
    inp = Inputs(spark, exports_dir, settings)
    store = inp.run_store("changed_student_refresh")
    incremental.initialise(store, inp.bookings, inp.lessons, inp.relationships, settings.as_of, inp.buckets)
    return incremental.apply_delivery(
        store, inp.updates, inp.lessons, inp.relationships, settings.next_as_of, inp.buckets
    )


# -- streaming -------------------------------------------------------------------


def _booking_stream(inp: Inputs, *names: str) -> DataFrame:
    """The rows of the named exports as a stream; all files that have arrived make up one batch."""
    # A glob, so the file stream source lists the exports as files of a folder.
    path = f"{inp.dir.rstrip('/')}/{{{','.join(names)}}}.parquet"
    return streams.booking_stream(inp.spark, path, inp.raw("bookings").schema, streams.WHOLE_DELIVERY)


def stream_booking_ingest(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Stream bookings and then the later delivery into staging, exactly once."""
    inp = Inputs(spark, exports_dir, settings)
    run = new_run_dir(spark, "stream_booking_ingest")
    source = _booking_stream(inp, "bookings", "booking_updates")
    q = streams.ingest_bookings(source, f"{run}/staging/bookings", f"{run}/_checkpoints/ingest")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/staging/bookings")


def stream_lifecycle_events(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Keep the event fact current from the booking stream; the stored fact at the end."""
    inp = Inputs(spark, exports_dir, settings)
    store = inp.run_store("stream_lifecycle_events")
    source = _booking_stream(inp, "bookings")
    q = streams.maintain_lifecycle_events(
        source, store, inp.lessons, inp.relationships, settings.as_of, f"{store.root}/_checkpoints/events", inp.buckets
    )
    q.awaitTermination()
    return streams.lifecycle_events(store)


def stream_daily_completions(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """Per-day completed lessons and active students, kept current from the stream."""
    inp = Inputs(spark, exports_dir, settings)
    store = inp.run_store("stream_daily_completions")
    source = _booking_stream(inp, "bookings")
    q = streams.maintain_daily_completions(
        source, store, inp.lessons, inp.relationships, f"{store.root}/_checkpoints/daily"
    )
    q.awaitTermination()
    return streams.daily_completions(store)


def stream_churn_alerts(spark: SparkSession, exports_dir: str, settings: Settings = STANDARD) -> DataFrame:
    """One alert for each 30 days without a lesson, after the bookings and again after the later delivery."""
    inp = Inputs(spark, exports_dir, settings)
    store = inp.run_store("stream_churn_alerts")
    deliveries = [(("bookings",), settings.as_of), (("bookings", "booking_updates"), settings.next_as_of)]
    for files, clock in deliveries:
        # Files taken before are known to the checkpoint.
        source = _booking_stream(inp, *files)
        alerts.maintain_churn_alerts(
            source, store, inp.lessons, inp.relationships, clock, f"{store.root}/_checkpoints/alerts"
        ).awaitTermination()
    return alerts.churn_alerts(store)
