"""Exports of call lists and score tables as files users open in spreadsheet programs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.operators.calls import live
from switchyard.operators.scope import Filters, Scope, scoped
from switchyard.plans.dashboard import RECORD_COLUMNS, newest_first, with_names
from switchyard.plans.scoring import agent_coaching, branch_health
from switchyard.sources.exports import write_csv_file, write_html_table_file
from switchyard.sources.tables import CallStore


def export_rows(store: CallStore, scope: Scope | None = None, filters: Filters | None = None) -> DataFrame:
    """Every visible live call with staff, branch and manager names (unordered)."""
    calls = scoped(store.cdr_records, scope, filters) if (scope or filters) else live(store.cdr_records)
    return with_names(store, calls).select(*RECORD_COLUMNS)


def export_calls_csv(store: CallStore, out_dir: str, scope: Scope | None = None,
                     filters: Filters | None = None) -> DataFrame:
    """Write calls.csv (newest first) under out_dir; return the exported rows in order."""
    rows = export_rows(store, scope, filters)
    write_csv_file(rows, newest_first(), os.path.join(out_dir, "calls.csv"))
    return rows.orderBy(*newest_first())


def export_calls_html(store: CallStore, out_dir: str, scope: Scope | None = None,
                      filters: Filters | None = None) -> DataFrame:
    """Write calls.xls (an HTML table) under out_dir; return the exported rows in order."""
    rows = export_rows(store, scope, filters)
    write_html_table_file(rows, newest_first(), os.path.join(out_dir, "calls.xls"))
    return rows.orderBy(*newest_first())


def health_export_order() -> list:
    return [F.col("health_score").desc(), F.col("total").desc(), F.col("branch_id").asc_nulls_last()]


def export_branch_health_csv(store: CallStore, out_dir: str, scope: Scope | None = None) -> DataFrame:
    rows = branch_health(store, scope)
    write_csv_file(rows, health_export_order(), os.path.join(out_dir, "branch_health.csv"))
    return rows.orderBy(*health_export_order())


def coaching_export_order() -> list:
    return [F.col("priority").desc(), F.col("total_calls").desc(), F.col("staff_name").asc(),
            F.col("staff_id").asc_nulls_last(), F.col("raw_user_name").asc_nulls_last(),
            F.col("branch_id").asc_nulls_last(), F.col("dm_id").asc_nulls_last()]


def export_agent_coaching_csv(store: CallStore, out_dir: str, scope: Scope | None = None) -> DataFrame:
    rows = agent_coaching(store, scope).withColumn("reasons", F.array_join("reasons", ","))
    write_csv_file(rows, coaching_export_order(), os.path.join(out_dir, "agent_coaching.csv"))
    return rows.orderBy(*coaching_export_order())


# ------------------------------------------------------------------ reference SQL
# The exported rows in plain SQL (DuckDB dialect); the files hold the same rows in order.

def branch_health_export_sql(health_sql: str) -> str:
    return f"SELECT * FROM ({health_sql}) ORDER BY health_score DESC, total DESC, branch_id ASC NULLS LAST"


def coaching_export_sql(coaching_sql: str) -> str:
    return f"""SELECT * REPLACE (array_to_string(reasons, ',') AS reasons) FROM ({coaching_sql})
ORDER BY priority DESC, total_calls DESC, staff_name"""
