"""Summaries, export rows and name remapping against their reference SQL on DuckDB."""

import pytest
from helpers import assert_same_rows

from switchyard import jobs
from switchyard.plans import dashboard, exports, maintenance, scoring

HEALTH = scoring.branch_health_sql(dashboard.BRANCH_SUMMARY_SQL)
COACHING = scoring.coaching_sql(dashboard.AGENT_SUMMARY_SQL)
CASES = [
    ("branch_health_summary", scoring.branch_health_summary_sql(dashboard.BRANCH_SUMMARY_SQL)),
    ("agent_coaching_summary", scoring.coaching_summary_sql(dashboard.AGENT_SUMMARY_SQL)),
    ("export_calls_csv", dashboard.NAMED_LIVE_CALLS_SQL),
    ("export_calls_html", dashboard.NAMED_LIVE_CALLS_SQL),
    ("export_branch_health_csv", exports.branch_health_export_sql(HEALTH)),
    ("export_agent_coaching_csv", exports.coaching_export_sql(COACHING)),
    ("remap_unmapped_names", maintenance.REMAP_UNMAPPED_NAMES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf_dir), duck, sql)
