"""The upload row views against the cleaning rules restated in SQL, run on DuckDB."""

import pytest
from helpers import assert_same_rows

from switchyard import jobs
from switchyard.plans import uploads as u

CASES = [
    ("parse_upload_durations", u.PARSE_UPLOAD_DURATIONS_SQL),
    ("normalize_upload_dates", u.NORMALIZE_UPLOAD_DATES_SQL),
    ("normalize_upload_directions", u.NORMALIZE_UPLOAD_DIRECTIONS_SQL),
    ("upload_answered_flags", u.UPLOAD_ANSWERED_FLAGS_SQL),
    ("system_user_rows", u.SYSTEM_USER_ROWS_SQL),
    ("upload_call_hours", u.UPLOAD_CALL_HOURS_SQL),
    ("blank_user_fill", u.BLANK_USER_FILL_SQL),
    ("upload_dedup_keys", u.UPLOAD_DEDUP_KEYS_SQL),
    ("dedup_first_wins_in_file", u.DEDUP_FIRST_WINS_IN_FILE_SQL),
    ("store_conflict_rows", u.STORE_CONFLICT_ROWS_SQL),
    ("invalid_direction_issues", u.INVALID_DIRECTION_ISSUES_SQL),
    ("mapping_row_validation", u.MAPPING_ROW_VALIDATION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf_dir), duck, sql)
