"""The nightly run: new raw exports, their ledger and issues, and the daily report, published together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.operators.calls import live
from switchyard.plans.ingest import add_load, batch_ids
from switchyard.sources.published import Change, PublishedStore
from switchyard.sources.raw_uploads import read_raw_uploads

REPORT = "daily_report"


def daily_report(calls: DataFrame, new_calls: DataFrame) -> DataFrame:
    """Calls per date: in all, added by this run, by direction, and answered."""
    columns = ["call_date", "direction", "answered"]
    every = live(calls).select(*columns, F.lit(False).alias("is_new")).unionByName(
        new_calls.select(*columns, F.lit(True).alias("is_new")))
    return every.groupBy("call_date").agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.count_if("is_new").alias("new_calls"),
        F.count_if(F.col("direction") == "Inbound").alias("inbound"),
        F.count_if(F.col("direction") == "Outbound").alias("outbound"),
        F.count_if("answered").alias("answered"),
    )


def nightly_publish(store: PublishedStore) -> DataFrame:
    """Load the raw exports that the ledger doesn't list yet and return the new daily report.

    Readers find the tables and the report of the run before until this one has finished. After
    a stop anywhere the run is simply started again: it begins from what is published.
    """
    raw = store.raw_uploads
    names = raw.filter(F.col("file_name").isNotNull()).groupBy("file_name").agg(F.min("uploaded_at").alias("uploaded_at"))
    ledger = store.ingestion_batches.select(F.col("id").alias("batch_id"))
    fresh = batch_ids(names).join(ledger, "batch_id", "left_anti")
    files, rows = read_raw_uploads(raw.join(fresh.select("file_name"), "file_name", "left_semi"))
    change = Change(store)
    calls = add_load(change, files, rows)
    change.replace(REPORT, daily_report(store.cdr_records, calls))
    return change.publish().table(REPORT)
