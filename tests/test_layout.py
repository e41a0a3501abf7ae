"""A store laid out by call month gives the same reports, and date filters prune months."""

import os
import shutil

import pyarrow.parquet as pq
from helpers import made_up_calls
from pyspark.sql import functions as F

from switchyard.operators.scope import Filters
from switchyard.plans import dashboard
from switchyard.session import apply_job_conf
from switchyard.sources.layout import by_month, write_call_table
from switchyard.sources.tables import CallStore


def test_month_layout_same_results_and_pruning(spark, sf_dir, tmp_path):
    out = str(tmp_path / "store")
    os.makedirs(out)
    for name in ("staff", "branches", "district_managers"):
        shutil.copytree(os.path.join(sf_dir, f"{name}.parquet"), os.path.join(out, f"{name}.parquet")) \
            if os.path.isdir(os.path.join(sf_dir, f"{name}.parquet")) else \
            shutil.copy(os.path.join(sf_dir, f"{name}.parquet"), os.path.join(out, f"{name}.parquet"))
    flat = CallStore(spark, sf_dir)
    laid = write_call_table(flat.cdr_records, out)
    assert laid.count() == flat.cdr_records.count()
    months = {r[0] for r in laid.select("call_month").distinct().collect()}
    assert None in months and len(months) >= 6
    store = CallStore(spark, out)
    f = Filters(start="2026-03-01", end="2026-03-31")
    a = dashboard.branch_summary(flat, filters=f).collect()
    b = dashboard.branch_summary(store, filters=f).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    plan = dashboard.kpis(store, filters=f)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(call_month" in plan
    assert dashboard.kpis(store).collect() == dashboard.kpis(flat).collect()
    assert laid.filter(F.col("call_month") == "2026-03").count() == flat.cdr_records.filter(
        F.date_format("call_date", "yyyy-MM") == "2026-03").count()


def test_calls_read_from_monthly_folders_are_not_shuffled_again(spark):
    calls = made_up_calls(spark, [{"id": 1}])
    plans = [by_month(calls, dealt)._jdf.queryExecution().executedPlan().toString() for dealt in (False, True)]
    assert ["Exchange" in plan for plan in plans] == [True, False]


def test_stored_tables_are_compressed_with_zstd(spark, tmp_path):
    apply_job_conf(spark)
    spark.range(10).coalesce(1).write.parquet(str(tmp_path / "rows"))
    (part,) = (tmp_path / "rows").glob("part-*.parquet")
    assert pq.ParquetFile(part).metadata.row_group(0).column(0).compression == "ZSTD"
