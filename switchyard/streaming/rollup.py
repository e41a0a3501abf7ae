"""An hourly call rollup per branch, kept up to date while calls arrive.

The totals are the state of one streaming aggregation, so a stopped stream goes on from its
checkpoint without counting a call twice. Each micro-batch writes the new totals of the hours
that it changed to `batch=<id>`; a micro-batch that runs again replaces its own folder. The
rollup is the latest total of every hour. Calls may arrive at any time after their date, so
hours never close: the state has one row for each date, hour and branch, not for each call.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from switchyard.operators.calls import live
from switchyard.sources.tables import CDR_SCHEMA

KEYS = ["call_date", "hour", "branch_id"]
TOTALS = ["total_calls", "inbound", "inbound_answered", "outbound", "outbound_answered", "total_duration_secs"]
ROLLUP_SCHEMA = "call_date date, hour int, branch_id bigint, " + ", ".join(f"{name} bigint" for name in TOTALS)


def hourly_totals(calls: DataFrame) -> DataFrame:
    """Totals of live calls per call_date, hour and branch_id; nulls form groups of their own."""
    inbound, outbound = F.col("direction") == "Inbound", F.col("direction") == "Outbound"
    return live(calls).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.count_if(inbound).alias("inbound"),
        F.count_if(inbound & F.col("answered")).alias("inbound_answered"),
        F.count_if(outbound).alias("outbound"),
        F.count_if(outbound & F.col("answered")).alias("outbound_answered"),
        F.coalesce(F.sum("duration_secs"), F.lit(0)).cast("long").alias("total_duration_secs"),
    )


def start_call_rollup(spark: SparkSession, calls_path: str, rollup_dir: str, checkpoint_location: str,
                      files_per_batch: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Start adding the call files at calls_path (a folder, or a pattern) to the rollup.

    available_now=True takes what has arrived and stops; False keeps running.
    """

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(os.path.join(rollup_dir, f"batch={batch_id}"))

    calls = spark.readStream.schema(CDR_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(calls_path)
    writer = hourly_totals(calls).writeStream.outputMode("update").foreachBatch(write_changes).option(
        "checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_call_rollup(spark: SparkSession, rollup_dir: str) -> DataFrame:
    """The rollup as of the last finished micro-batch."""
    changes = spark.read.schema(ROLLUP_SCHEMA + ", batch bigint").parquet(rollup_dir)
    latest = F.max(F.struct("batch", *TOTALS)).alias("latest")
    return changes.groupBy(*KEYS).agg(latest).select(*KEYS, *(f"latest.{name}" for name in TOTALS))


CALL_ROLLUP_SQL = """SELECT call_date, hour, branch_id, count(*) AS total_calls,
  count(*) FILTER (WHERE direction = 'Inbound') AS inbound,
  count(*) FILTER (WHERE direction = 'Inbound' AND answered) AS inbound_answered,
  count(*) FILTER (WHERE direction = 'Outbound') AS outbound,
  count(*) FILTER (WHERE direction = 'Outbound' AND answered) AS outbound_answered,
  CAST(sum(duration_secs) AS BIGINT) AS total_duration_secs
FROM cdr_records WHERE deleted_at IS NULL GROUP BY call_date, hour, branch_id"""
