"""Dashboard views against their reference SQL on DuckDB over the same tables."""

import pytest
from helpers import assert_same_rows

from switchyard import jobs
from switchyard.plans import dashboard as d

CASES = [
    ("kpis", d.KPIS_SQL, False),
    ("kpis_filtered", d.KPIS_SPRING_MISSED_SQL, False),
    ("daily_volume", d.DAILY_VOLUME_SQL, True),
    ("hourly_volume", d.HOURLY_VOLUME_SQL, True),
    ("duration_distribution", d.DURATION_DISTRIBUTION_SQL, True),
    ("call_heatmap", d.CALL_HEATMAP_SQL, True),
    ("branch_summary", d.BRANCH_SUMMARY_SQL, True),
    ("agent_summary", d.AGENT_SUMMARY_SQL, False),
    ("records_page", d.RECORDS_FIRST_PAGE_SQL, True),
    ("inbound_outcomes", d.INBOUND_OUTCOMES_SQL, False),
    ("outbound_outcomes", d.OUTBOUND_OUTCOMES_SQL, False),
    ("longest_call_by_direction", d.LONGEST_CALL_BY_DIRECTION_SQL, True),
    ("top_numbers_by_direction", d.TOP_NUMBERS_BY_DIRECTION_SQL, True),
    ("top_agents_by_direction", d.TOP_AGENTS_BY_DIRECTION_SQL, True),
    ("agent_detail", d.AGENT_DETAIL_SQL, True),
    ("filter_dates", d.FILTER_DATES_SQL, True),
    ("filter_managers", d.FILTER_MANAGERS_SQL, True),
    ("filter_branches", d.FILTER_BRANCHES_SQL, True),
    ("filter_staff", d.FILTER_STAFF_SQL, True),
    ("call_search", d.CALL_SEARCH_MAIN_SQL, True),
    ("user_scope_resolution", d.USER_SCOPE_RESOLUTION_SQL, True),
    ("kpis_by_user_scope", d.KPIS_BY_USER_SCOPE_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, sql, ordered):
    assert_same_rows(getattr(jobs, name)(spark, sf_dir), duck, sql, ordered)
