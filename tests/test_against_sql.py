"""Every job with an exact answer against its plain-SQL statement on DuckDB.

The statements compute each result the direct way (one window per student
over every lesson); the jobs use the skew-proof timeline, partial
aggregation and stored intermediates.  Both run over the same export tables.
"""

from __future__ import annotations

import os

import pytest

from lapse import jobs
from lapse.operators import analytics_sql as A
from lapse.operators import briefing_sql as M
from lapse.operators import history_sql as H
from lapse.operators import lifecycle_sql as L
from lapse.operators import quality_sql as Q
from lapse.operators import summaries_sql as S
from lapse.operators import upsert_sql as U
from lapse.plans import refresh_sql as R
from lapse.sources import tables_sql as T
from lapse.streaming import bookings_sql as B
from tests.conftest import data_root
from tests.sql_compare import normalise, assert_same, duck

STATEMENTS = {
    "stage_bookings": L.STAGED_BOOKINGS_SQL,
    "stage_lessons": L.STAGED_LESSONS_SQL,
    "stage_relationships": L.STAGED_RELATIONSHIPS_SQL,
    "stage_subjects": L.STAGED_SUBJECTS_SQL,
    "completed_lessons": L.COMPLETED_LESSONS_SQL,
    "lesson_gaps": L.LESSON_GAPS_SQL,
    "reactivation_events": L.REACTIVATION_EVENTS_SQL,
    "closed_churn_events": L.CLOSED_CHURN_EVENTS_SQL,
    "latest_lesson": L.LATEST_LESSON_SQL,
    "open_churn_events": L.OPEN_CHURN_EVENTS_SQL,
    "lifecycle_events": L.LIFECYCLE_EVENTS_SQL,
    "tenure_events": L.TENURE_EVENTS_SQL,
    "point_in_time_lifecycle": L.POINT_IN_TIME_LIFECYCLE_SQL,
    "churn_attribution_previous_lesson": L.CHURN_ATTRIBUTION_PREVIOUS_LESSON_SQL,
    "lifecycle_monthly": S.LIFECYCLE_MONTHLY_SQL,
    "subject_monthly": S.SUBJECT_MONTHLY_SQL,
    "tutor_monthly": S.TUTOR_MONTHLY_SQL,
    "tenure_monthly": S.TENURE_MONTHLY_SQL,
    "churn_in_month": S.CHURN_IN_MONTH_SQL,
    "reactivation_in_month": S.REACTIVATION_IN_MONTH_SQL,
    "subject_month_ranked": S.SUBJECT_MONTH_RANKED_SQL,
    "tutor_month_ranked": S.TUTOR_MONTH_RANKED_SQL,
    "tenure_in_month": S.TENURE_IN_MONTH_SQL,
    "subject_rank_all_months": S.SUBJECT_RANK_ALL_MONTHS_SQL,
    "month_totals": S.MONTH_TOTALS_SQL,
    "daily_volumes": S.DAILY_VOLUMES_SQL,
    "validate_raw_bookings": Q.VALIDATE_RAW_BOOKINGS_SQL,
    "check_not_null": Q.CHECK_NOT_NULL_SQL,
    "check_unique": Q.CHECK_UNIQUE_SQL,
    "event_key_uniqueness": Q.EVENT_KEY_UNIQUENESS_SQL,
    "orphan_bookings": Q.ORPHAN_BOOKINGS_SQL,
    "unknown_subjects": Q.UNKNOWN_SUBJECTS_SQL,
    "status_profile": Q.STATUS_PROFILE_SQL,
    "duplicate_entities": Q.DUPLICATE_ENTITIES_SQL,
    "future_completed_lessons": Q.FUTURE_COMPLETED_LESSONS_SQL,
    "invalid_lesson_times": Q.INVALID_LESSON_TIMES_SQL,
    "subject_tree_check": Q.SUBJECT_TREE_CHECK_SQL,
    "at_risk_students": A.AT_RISK_STUDENTS_SQL,
    "at_risk_by_tutor": A.AT_RISK_BY_TUTOR_SQL,
    "student_cycles": A.STUDENT_CYCLES_SQL,
    "monthly_active_students": A.MONTHLY_ACTIVE_STUDENTS_SQL,
    "cohort_retention": A.COHORT_RETENTION_SQL,
    "churn_rate_monthly": A.CHURN_RATE_MONTHLY_SQL,
    "gap_histogram": A.GAP_HISTOGRAM_SQL,
    "tutor_churn_share": A.TUTOR_CHURN_SHARE_SQL,
    "reactivation_lag_by_subject": A.REACTIVATION_LAG_BY_SUBJECT_SQL,
    "parent_subject_monthly": A.PARENT_SUBJECT_MONTHLY_SQL,
    "root_subject_monthly": A.ROOT_SUBJECT_MONTHLY_SQL,
    "ancestor_subject_monthly": A.ANCESTOR_SUBJECT_MONTHLY_SQL,
    "subject_ancestors": A.SUBJECT_ANCESTORS_SQL,
    "student_features": A.STUDENT_FEATURES_SQL,
    "month_briefing": M.MONTH_BRIEFING_SQL,
    "student_status_periods": H.STUDENT_STATUS_PERIODS_SQL,
    "first_churn_survival": H.FIRST_CHURN_SURVIVAL_SQL,
    "tutor_expected_churn": H.TUTOR_EXPECTED_CHURN_SQL,
    "restated_months": H.RESTATED_MONTHS_SQL,
    "keyed_upsert": U.KEYED_UPSERT_SQL,
    "subjects_self_upsert": U.SUBJECTS_SELF_UPSERT_SQL,
    "upsert_conflict_check": U.UPSERT_CONFLICT_CHECK_SQL,
    "table_scan": T.TABLE_SCAN_SQL,
    "view_query": T.VIEW_QUERY_SQL,
    "full_refresh": T.FULL_REFRESH_SQL,
    "stream_booking_ingest": B.STREAM_BOOKING_INGEST_SQL,
    "stream_lifecycle_events": B.STREAM_LIFECYCLE_EVENTS_SQL,
    "stream_daily_completions": B.STREAM_DAILY_COMPLETIONS_SQL,
    "changed_student_refresh": R.CHANGED_STUDENT_REFRESH_SQL,
    "refresh_rebuild": R.REFRESH_REBUILD_SQL,
    "refresh_merge": R.REFRESH_MERGE_SQL,
    "stale_merge_events": R.STALE_MERGE_EVENTS_SQL,
    "curated_checks": R.CURATED_CHECKS_SQL,
}

# The heart of the fact, also run on the copy with extra nulls, repeats and
# repeated keys.
ODD = [
    "completed_lessons",
    "lesson_gaps",
    "lifecycle_events",
    "tenure_events",
    "subject_monthly",
    "subject_tree_check",
    "upsert_conflict_check",
    "student_features",
    "gap_histogram",
    "month_briefing",
    "student_status_periods",
    "first_churn_survival",
    "tutor_expected_churn",
]


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, name):
    folder = os.path.join(data_root(), "sf0.001")
    assert_same(getattr(jobs, name)(spark, folder), folder, STATEMENTS[name], ordered=name == "daily_volumes")


@pytest.mark.parametrize("name", ODD)
def test_job_matches_statement_on_odd_rows(spark, name):
    folder = os.path.join(data_root(), "odd")
    assert_same(getattr(jobs, name)(spark, folder), folder, STATEMENTS[name])


def test_cyclic_subject_tree_fails_ancestors(spark):
    # The odd copy holds a subject whose parent is itself.
    with pytest.raises(ValueError, match="cycle"):
        jobs.subject_ancestors(spark, os.path.join(data_root(), "odd")).collect()


def test_a_delivery_with_repeated_rows_is_merged_once(spark):
    # The odd copy's delivery repeats whole rows.
    folder = os.path.join(data_root(), "odd")
    assert jobs.upsert_conflict_check(spark, folder).count() > 0
    assert_same(jobs.keyed_upsert(spark, folder), folder, STATEMENTS["keyed_upsert"])


def test_preview_returns_the_first_sort_keys(spark):
    # Which tied rows appear at the cut is open; the sort keys are not.
    folder = os.path.join(data_root(), "sf0.01")
    keys = ["event_at", "student_id", "event_type", "anchor_lesson_id"]
    got = [tuple(r[k] for k in keys) for r in jobs.preview(spark, folder).collect()]
    events = duck(folder, L.LIFECYCLE_EVENTS_SQL)
    want = duck(
        folder,
        f"SELECT {', '.join(keys)} FROM ({L.LIFECYCLE_EVENTS_SQL}) "
        "ORDER BY event_at NULLS FIRST, student_id NULLS FIRST, event_type NULLS FIRST, "
        "anchor_lesson_id NULLS FIRST LIMIT 20",
    )
    assert len(got) == min(20, len(events))
    assert [tuple(normalise(v) for v in g) for g in got] == [
        tuple(normalise(v) for v in r) for r in want.astype(object).itertuples(index=False, name=None)
    ]
