"""Resolution rules and the file gate against their reference SQL on DuckDB."""

import pytest
from helpers import assert_same_rows

from switchyard import jobs
from switchyard.plans import ingest, uploads

CASES = [
    ("resolve_staff_by_name", ingest.RESOLVE_STAFF_BY_NAME_SQL),
    ("resolve_staff_by_alias", ingest.RESOLVE_STAFF_BY_ALIAS_SQL),
    ("resolve_staff_by_phone_suffix", ingest.RESOLVE_STAFF_BY_PHONE_SUFFIX_SQL),
    ("hunt_group_rollup", ingest.HUNT_GROUP_ROLLUP_SQL),
    ("branch_modal_prefix", ingest.BRANCH_MODAL_PREFIX_SQL),
    ("upload_file_gate", uploads.UPLOAD_FILE_GATE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf_dir), duck, sql, ordered=True)
