"""Reading the stored call tables.

Tables are Parquet, one folder or file per table under a base directory. Reading is
lazy: a DataFrame is a plan, and Catalyst pushes filters and column pruning down to
the Parquet scan of whichever query uses it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Every table of the call-record store.
TABLE_NAMES = [
    "district_managers",
    "branches",
    "staff",
    "app_users",
    "remap_requests",
    "cdr_records",
    "ingestion_batches",
    "ingestion_issues",
    "deletion_log",
    "upload_files",
    "upload_rows",
    "raw_uploads",
    "deactivation_requests",
    "user_list",
]

# Columns of cdr_records in stored order.
CDR_COLUMNS = [
    "id", "call_date", "call_time", "direction", "call_result", "answered", "duration_secs", "hour",
    "calling_tn", "called_tn", "staff_id", "branch_id", "dm_id", "source_file", "batch_id", "dedup_key",
    "ingested_at", "raw_user_name", "caller_id_name", "local_call_id", "remote_call_id", "raw_payload",
    "deleted_at",
]

CDR_SCHEMA = (
    "id bigint, call_date date, call_time string, direction string, call_result string, answered boolean, "
    "duration_secs int, hour int, calling_tn string, called_tn string, staff_id bigint, branch_id bigint, "
    "dm_id bigint, source_file string, batch_id string, dedup_key string, ingested_at timestamp, "
    "raw_user_name string, caller_id_name string, local_call_id string, remote_call_id string, "
    "raw_payload string, deleted_at timestamp"
)


def table_path(base_dir: str, name: str) -> str:
    """Path of one table under base_dir: '<name>.parquet' when present, else '<name>'."""
    p = os.path.join(base_dir, f"{name}.parquet")
    if "://" in base_dir or os.path.exists(p):
        return p
    return os.path.join(base_dir, name)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark_safe(base_dir), name))


def spark_safe(path: str) -> str:
    return path.rstrip("/") if len(path) > 1 else path


@dataclass
class CallStore:
    """Lazy handles on every table of one store directory."""

    spark: SparkSession
    base_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        return self.table(name)
