"""Composite reports read the call table once."""

import re

import pytest

from switchyard.plans import dashboard, recovery, scoring
from switchyard.sources.tables import CallStore


@pytest.mark.parametrize("report", [
    dashboard.longest_call_by_direction,
    dashboard.top_numbers_by_direction,
    dashboard.top_agents_by_direction,
    dashboard.kpis_by_user_scope,
    recovery.missed_caller_recovery,
    scoring.branch_health,
    scoring.branch_health_summary,
])
def test_calls_are_scanned_once(spark, small_dir, report):
    plan = report(CallStore(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet \[[^\]]*direction#", plan)) == 1
