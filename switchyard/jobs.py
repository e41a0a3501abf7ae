"""Ready-to-run jobs: each takes a session and a store directory and returns a DataFrame.

A store directory holds one Parquet table per name (see `sources.tables.TABLE_NAMES`).
Jobs with parameters run here with fixed, documented defaults; the library functions in
`plans` take the parameters directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchyard.operators.scope import Filters
from switchyard.plans import (
    accounts,
    admin,
    call_times,
    constraints,
    dashboard,
    exports,
    ingest,
    maintenance,
    mapping,
    nightly,
    quality,
    recovery,
    rematch,
    scoring,
    table_functions,
    uploads,
)
from switchyard.session import apply_job_conf
from switchyard.sources.published import publish_tables
from switchyard.sources.store_writer import new_store_dir
from switchyard.sources.tables import CallStore
from switchyard.streaming.rollup import read_call_rollup, start_call_rollup

# Filter set of the filtered-kpis job: the inbound calls nobody answered in spring 2026.
SPRING_MISSED = Filters(start="2026-03-01", end="2026-05-31", direction="Inbound", outcome="missed")

# Free-text search of the call-search job: calls whose names or numbers mention 'main'.
SEARCH_TEXT = "main"


def store(spark: SparkSession, data_dir: str) -> CallStore:
    apply_job_conf(spark)
    return CallStore(spark, data_dir)


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.kpis(store(spark, data_dir))


def kpis_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.kpis(store(spark, data_dir), filters=SPRING_MISSED)


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.daily_volume(store(spark, data_dir))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.hourly_volume(store(spark, data_dir))


def duration_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.duration_distribution(store(spark, data_dir))


def call_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.call_heatmap(store(spark, data_dir))


def branch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.branch_summary(store(spark, data_dir))


def agent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.agent_summary(store(spark, data_dir))


def records_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.records_page(store(spark, data_dir), filters=Filters(page=1, page_size=50))


def kpis_by_user_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.kpis_by_user_scope(store(spark, data_dir))


def inbound_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.inbound_outcomes(store(spark, data_dir))


def outbound_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.outbound_outcomes(store(spark, data_dir))


def longest_call_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.longest_call_by_direction(store(spark, data_dir))


def top_numbers_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.top_numbers_by_direction(store(spark, data_dir))


def top_agents_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.top_agents_by_direction(store(spark, data_dir))


def agent_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.agent_detail(store(spark, data_dir))


def manager_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.manager_dashboard(store(spark, data_dir))


def filter_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.filter_dates(store(spark, data_dir))


def filter_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.filter_managers(store(spark, data_dir))


def filter_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.filter_branches(store(spark, data_dir))


def filter_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.filter_staff(store(spark, data_dir))


def call_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.call_search(store(spark, data_dir), SEARCH_TEXT)


def user_scope_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.user_scope_resolution(store(spark, data_dir))


# ---------------------------------------------------------------- recovery, scores, quality

def missed_caller_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return recovery.missed_caller_recovery(store(spark, data_dir))


def recovery_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return recovery.recovery_by_hour(store(spark, data_dir))


def recovery_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return recovery.recovery_by_branch(store(spark, data_dir))


def recovery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return recovery.recovery_kpis(store(spark, data_dir))


def branch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.branch_health(store(spark, data_dir))


def branch_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.branch_health_summary(store(spark, data_dir))


def agent_coaching(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.agent_coaching(store(spark, data_dir))


def agent_coaching_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.agent_coaching_summary(store(spark, data_dir))


def coverage_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.coverage_hours(store(spark, data_dir))


def coverage_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.coverage_heat(store(spark, data_dir))


def branch_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.branch_pressure(store(spark, data_dir))


def quality_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_totals(store(spark, data_dir))


def quality_unmapped_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_unmapped_names(store(spark, data_dir))


def quality_issue_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_issue_groups(store(spark, data_dir))


def quality_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_duplicate_count(store(spark, data_dir))


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.mapping_coverage(store(spark, data_dir))


def unmapped_district_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unmapped_district_names(store(spark, data_dir))


def unmapped_staff_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unmapped_staff_names(store(spark, data_dir))


# ---------------------------------------------------------------- admin lists

def mapping_list_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    return admin.mapping_list_branches(store(spark, data_dir))


def mapping_list_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return admin.mapping_list_staff(store(spark, data_dir))


def batch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return admin.batch_list(store(spark, data_dir))


def issue_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return admin.issue_list(store(spark, data_dir))


def deletion_log_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return admin.deletion_log_list(store(spark, data_dir))


# ---------------------------------------------------------------- table functions
# Selection of the table-function jobs: the first quarter of 2026, every branch.
Q1_START, Q1_END = "2026-01-01", "2026-03-31"


def table_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_functions.table_kpis(store(spark, data_dir), start=Q1_START, end=Q1_END)


def table_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_functions.table_daily(store(spark, data_dir), start=Q1_START, end=Q1_END)


def table_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_functions.table_hourly(store(spark, data_dir), start=Q1_START, end=Q1_END)


def table_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_functions.table_branches(store(spark, data_dir), start=Q1_START, end=Q1_END)


# ---------------------------------------------------------------- upload cleaning

def upload_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.upload_file_gate(store(spark, data_dir))


def upload_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.upload_required_columns(store(spark, data_dir))


def detect_upload_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.detect_upload_columns(store(spark, data_dir))


def parse_upload_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.parse_upload_durations(store(spark, data_dir))


def normalize_upload_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.normalize_upload_dates(store(spark, data_dir))


def normalize_upload_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.normalize_upload_directions(store(spark, data_dir))


def upload_answered_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.upload_answered_flags(store(spark, data_dir))


def system_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.system_user_rows(store(spark, data_dir))


def upload_call_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.upload_call_hours(store(spark, data_dir))


def blank_user_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.blank_user_fill(store(spark, data_dir))


def upload_row_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.upload_row_payloads(store(spark, data_dir))


def upload_dedup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.upload_dedup_keys(store(spark, data_dir))


def dedup_first_wins_in_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.dedup_first_wins_in_file(store(spark, data_dir))


def store_conflict_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.store_conflict_rows(store(spark, data_dir))


def invalid_direction_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.invalid_direction_issues(store(spark, data_dir))


def mapping_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.mapping_row_validation(store(spark, data_dir))


# ---------------------------------------------------------------- resolution and loading

def resolve_staff_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.resolve_staff_by_name(store(spark, data_dir))


def resolve_staff_by_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.resolve_staff_by_alias(store(spark, data_dir))


def resolve_staff_by_phone_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.resolve_staff_by_phone_suffix(store(spark, data_dir))


def hunt_group_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.hunt_group_rollup(store(spark, data_dir))


def branch_modal_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.branch_modal_prefix(store(spark, data_dir))


def resolve_numbered_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.resolve_numbered_positions(store(spark, data_dir))


def name_override_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.name_override_rule(store(spark, data_dir))


def resolve_system_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.resolve_system_rows(store(spark, data_dir))


def ingest_cdr_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_cdr_uploads(store(spark, data_dir), new_store_dir(spark, "load"))


def ingest_file_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_file_counters(store(spark, data_dir))


def upload_issue_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.upload_issue_capture(store(spark, data_dir))


# ---------------------------------------------------------------- roster uploads

def mapping_dm_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return mapping.mapping_dm_upsert(store(spark, data_dir))


def mapping_branch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return mapping.mapping_branch_upsert(store(spark, data_dir), new_store_dir(spark, "branches"))


def mapping_staff_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return mapping.mapping_staff_aliases(store(spark, data_dir))


def seed_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return mapping.seed_dimensions(store(spark, data_dir))


def ingest_mapping_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    return mapping.ingest_mapping_upload(store(spark, data_dir), new_store_dir(spark, "roster"))


# ---------------------------------------------------------------- maintenance and exports
# The batch-deletion job deletes the batch with the most stored calls, as this user.
DELETE_USER = "data-steward"


def delete_batch_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ["cdr_records", "ingestion_issues", "ingestion_batches", "deletion_log"]
    st = publish_tables(store(spark, data_dir), new_store_dir(spark, "delete-batch"), tables)
    return maintenance.publish_batch_deletion(st, maintenance.largest_batch(st) or "", DELETE_USER)


def remap_unmapped_names(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ["cdr_records", "ingestion_issues", "staff", "branches", "remap_requests"]
    return maintenance.publish_remap(publish_tables(store(spark, data_dir), new_store_dir(spark, "remap"), tables))


def export_calls_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_calls_csv(store(spark, data_dir), new_store_dir(spark, "export"))


def export_calls_html(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_calls_html(store(spark, data_dir), new_store_dir(spark, "export"))


def export_branch_health_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_branch_health_csv(store(spark, data_dir), new_store_dir(spark, "export"))


def export_agent_coaching_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_agent_coaching_csv(store(spark, data_dir), new_store_dir(spark, "export"))


def user_staff_link(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.user_staff_link(store(spark, data_dir))


def user_seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ["user_list", "staff", "app_users"]
    return accounts.publish_user_list(publish_tables(store(spark, data_dir), new_store_dir(spark, "users"), tables))


def staff_soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ["deactivation_requests", "staff", "branches", "district_managers"]
    return accounts.publish_deactivations(publish_tables(store(spark, data_dir), new_store_dir(spark, "deactivations"), tables))


def roster_load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ["upload_files", "upload_rows", "ingestion_batches", "ingestion_issues"]
    return accounts.publish_roster_ledger(publish_tables(store(spark, data_dir), new_store_dir(spark, "roster-ledger"), tables))


def missed_call_callbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    return call_times.missed_call_callbacks(store(spark, data_dir))


def branch_peak_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return call_times.branch_peak_calls(store(spark, data_dir))


def agent_talk_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return call_times.agent_talk_days(store(spark, data_dir))


def check_store_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.check_store_constraints(store(spark, data_dir), new_store_dir(spark, "constraints"))


def land_raw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.land_raw_exports(store(spark, data_dir), new_store_dir(spark, "raw-exports"))


def reresolve_stored_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ["cdr_records", "staff", "branches"]
    return rematch.publish_rematch(publish_tables(store(spark, data_dir), new_store_dir(spark, "rematch"), tables))


def maintain_call_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remapping names and deleting a batch change in the hourly rollup."""
    tables = ["cdr_records", "ingestion_issues", "ingestion_batches", "deletion_log", "staff", "branches", "remap_requests"]
    st = publish_tables(store(spark, data_dir), new_store_dir(spark, "rollup"), tables)
    return maintenance.maintain_call_rollup(st, DELETE_USER)


def nightly_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily report after a nightly run over the stored raw exports."""
    tables = ["cdr_records", "ingestion_issues", "ingestion_batches", "staff", "branches", "raw_uploads"]
    return nightly.nightly_publish(publish_tables(store(spark, data_dir), new_store_dir(spark, "nightly"), tables))


def roster_record_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return admin.roster_record_upsert(store(spark, data_dir), new_store_dir(spark, "roster-records"))


def stream_call_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly rollup after a stream has taken in every stored call."""
    apply_job_conf(spark)
    folder = new_store_dir(spark, "call-rollup")
    # As a pattern, the path may be one file or a folder of files.
    start_call_rollup(spark, f"{data_dir}/cdr_records{{.parquet}}", f"{folder}/rollup", f"{folder}/progress").awaitTermination()
    return read_call_rollup(spark, f"{folder}/rollup")
