"""Recovery, scores, quality, admin lists and table functions against reference SQL."""

import pytest
from helpers import assert_same_rows

from switchyard import jobs
from switchyard.plans import admin, dashboard, quality, recovery, scoring, table_functions

CASES = [
    ("missed_caller_recovery", recovery.MISSED_CALLER_RECOVERY_SQL, True),
    ("recovery_kpis", recovery.RECOVERY_KPIS_SQL, False),
    ("recovery_by_hour", recovery.RECOVERY_BY_HOUR_SQL, True),
    ("recovery_by_branch", recovery.RECOVERY_BY_BRANCH_SQL, True),
    ("branch_health", scoring.branch_health_sql(dashboard.BRANCH_SUMMARY_SQL), True),
    ("agent_coaching", scoring.coaching_sql(dashboard.AGENT_SUMMARY_SQL), False),
    ("coverage_hours", scoring.COVERAGE_HOURS_SQL, False),
    ("coverage_heat", scoring.COVERAGE_HEAT_SQL, True),
    ("branch_pressure", scoring.BRANCH_PRESSURE_SQL, True),
    ("quality_totals", quality.QUALITY_TOTALS_SQL, False),
    ("quality_unmapped_names", quality.QUALITY_UNMAPPED_NAMES_SQL, True),
    ("quality_issue_groups", quality.QUALITY_ISSUE_GROUPS_SQL, True),
    ("quality_duplicate_count", quality.QUALITY_DUPLICATE_COUNT_SQL, False),
    ("mapping_coverage", quality.MAPPING_COVERAGE_SQL, False),
    ("unmapped_district_names", quality.UNMAPPED_DISTRICT_NAMES_SQL, True),
    ("mapping_list_branches", admin.MAPPING_LIST_BRANCHES_SQL, True),
    ("mapping_list_staff", admin.MAPPING_LIST_STAFF_SQL, True),
    ("batch_list", admin.BATCH_LIST_SQL, True),
    ("issue_list", admin.ISSUE_LIST_SQL, True),
    ("deletion_log_list", admin.DELETION_LOG_LIST_SQL, True),
    ("table_kpis", table_functions.TABLE_KPIS_Q1_SQL, False),
    ("table_daily", table_functions.TABLE_DAILY_Q1_SQL, True),
    ("table_hourly", table_functions.TABLE_HOURLY_Q1_SQL, True),
    ("table_branches", table_functions.TABLE_BRANCHES_Q1_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, sql, ordered):
    assert_same_rows(getattr(jobs, name)(spark, sf_dir), duck, sql, ordered)


def test_unmapped_staff_names_counts_and_samples(spark, sf_dir, duck):
    df = jobs.unmapped_staff_names(spark, sf_dir)
    assert_same_rows(df.select("name", "calls"), duck, quality.UNMAPPED_STAFF_NAMES_COUNTS_SQL, True)
    # every sample number is one of the name's own numbers
    samples = {r["name"]: r["sample_tn"] for r in df.collect()}
    rows = duck.execute("""SELECT raw_user_name, list(DISTINCT coalesce(calling_tn, called_tn)) FROM cdr_records
        WHERE deleted_at IS NULL AND staff_id IS NULL AND branch_id IS NOT NULL GROUP BY 1""").fetchall()
    options = dict(rows)
    for name, tn in samples.items():
        assert tn is None or tn in options[name]


def test_branch_health_summary_agrees_with_health_rows(spark, sf_dir):
    rows = jobs.branch_health(spark, sf_dir).collect()
    summary = jobs.branch_health_summary(spark, sf_dir).collect()[0]
    assert summary["branches"] == len(rows)
    assert summary["best_branch_id"] == rows[0]["branch_id"]
    assert summary["worst_branch_id"] == rows[-1]["branch_id"]
    assert summary["critical"] == sum(1 for r in rows if r["status"] == "Critical")


def test_coaching_summary_agrees_with_rows(spark, sf_dir):
    rows = jobs.agent_coaching(spark, sf_dir).collect()
    s = jobs.agent_coaching_summary(spark, sf_dir).collect()[0]
    assert s["attention"] == sum(1 for r in rows if r["reasons"])
    assert s["high_missed"] == sum(1 for r in rows if "High missed inbound" in r["reasons"])
    assert s["low_outbound"] == sum(1 for r in rows if "Low outbound connect" in r["reasons"])
    assert s["talk_outliers"] == sum(1 for r in rows if "Talk-time outlier" in r["reasons"])


def test_sums_add_up_to_kpis(spark, sf_dir):
    k = jobs.kpis(spark, sf_dir).collect()[0]
    assert sum(r["total"] for r in jobs.daily_volume(spark, sf_dir).collect()) == k["total_calls"]
    assert sum(r["total"] for r in jobs.branch_summary(spark, sf_dir).collect()) == k["total_calls"]
    assert sum(r["total_calls"] for r in jobs.agent_summary(spark, sf_dir).collect()) == k["total_calls"]
