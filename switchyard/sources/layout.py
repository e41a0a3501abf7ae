"""Laying out the call table for large stores.

`cdr_records` is written partitioned by call month (`call_month` = 'YYYY-MM', null dates in
Spark's default partition). Spark spreads a month over as many files as its size asks for, so
that no month is written by a single task and small ones give few files. Files are sorted by
branch and staff, so Parquet min/max statistics skip row groups on branch or staff filters. Reports read such a
store unchanged; `scoped` adds month bounds for date filters, which Spark turns into
partition pruning.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTH_COLUMN = "call_month"


def call_month(call_date: Column) -> Column:
    return F.date_format(call_date, "yyyy-MM")


def by_month(calls: DataFrame, dealt: bool = False) -> DataFrame:
    """Calls with their month, dealt (unless they are) and sorted for being written by it."""
    months = calls.withColumn(MONTH_COLUMN, call_month(F.col("call_date")))
    if not dealt:
        months = months.hint("rebalance", MONTH_COLUMN)
    return months.sortWithinPartitions(MONTH_COLUMN, "branch_id", "staff_id", "call_date")


def write_call_table(calls: DataFrame, store_dir: str) -> DataFrame:
    """Write calls as `cdr_records` under store_dir, partitioned by month; return it re-read."""
    path = os.path.join(store_dir, "cdr_records.parquet")
    by_month(calls).write.mode("errorifexists").partitionBy(MONTH_COLUMN).parquet(path)
    return calls.sparkSession.read.parquet(path)


def month_bounds(calls: DataFrame, date=None, start=None, end=None) -> Column:
    """Partition-pruning conditions on call_month implied by date filters (True when the
    table is not laid out by month or no date filter is given)."""
    if MONTH_COLUMN not in calls.columns:
        return F.lit(True)
    cond = F.lit(True)
    if date:
        cond = cond & (F.col(MONTH_COLUMN) == call_month(F.lit(date).cast("date")))
    if start:
        cond = cond & (F.col(MONTH_COLUMN) >= call_month(F.lit(start).cast("date")))
    if end:
        cond = cond & (F.col(MONTH_COLUMN) <= call_month(F.lit(end).cast("date")))
    return cond
