"""Shared building blocks over the stored calls: live rows and the standard counts.

All counts are plain conditional sums, so they aggregate partially on the map side
before any shuffle: a hot group (one agent or hunt group with a large share of all
calls) only sends one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.functions.numeric import avg1, rate


def inbound() -> Column:
    return F.col("direction") == "Inbound"


def outbound() -> Column:
    return F.col("direction") == "Outbound"


def answered() -> Column:
    return F.col("answered") == F.lit(True)


def not_answered() -> Column:
    return F.col("answered") == F.lit(False)


def missed_inbound() -> Column:
    """Inbound calls nobody answered."""
    return inbound() & not_answered()


def live(cdr: DataFrame) -> DataFrame:
    """Calls not soft-deleted."""
    return cdr.filter(F.col("deleted_at").isNull())


def count_if(cond: Column) -> Column:
    """Number of rows where cond holds (0 over no rows)."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long")


def split_counts() -> list[Column]:
    """The four outcome splits shared by every call table."""
    return [
        count_if(inbound() & answered()).alias("inbound_answered"),
        count_if(inbound() & not_answered()).alias("inbound_missed"),
        count_if(outbound() & answered()).alias("outbound_answered"),
        count_if(outbound() & not_answered()).alias("outbound_no_response"),
    ]


def base_counts(total_name: str = "total_calls") -> list[Column]:
    """Partial-aggregable sums from which every call-table column is derived."""
    return [
        F.count(F.lit(1)).alias(total_name),
        count_if(inbound()).alias("inbound"),
        count_if(outbound()).alias("outbound"),
        count_if(answered()).alias("_answered"),
        *split_counts(),
        F.coalesce(F.sum(F.col("duration_secs").cast("long")), F.lit(0)).cast("long").alias("_dur_sum"),
    ]


def connect_rates() -> list[Column]:
    return [
        rate(F.col("inbound_answered"), F.col("inbound")).alias("inbound_connect_rate"),
        rate(F.col("outbound_answered"), F.col("outbound")).alias("outbound_connect_rate"),
    ]


KPI_COLUMNS = [
    "total_calls", "inbound", "outbound", "inbound_answered", "inbound_missed", "outbound_answered",
    "outbound_no_response", "answer_rate", "inbound_connect_rate", "outbound_connect_rate",
    "avg_duration_secs", "total_duration_secs",
]


def kpi_row(calls: DataFrame) -> DataFrame:
    """The headline row over some calls: counts, rates and durations, zeros when empty."""
    agg = calls.agg(*base_counts("total_calls"))
    return kpi_columns(agg)


def kpi_columns(agg: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Finish base_counts() sums into the kpis columns (keys are kept in front)."""
    keys = keys or []
    zero = F.lit(0).cast("long")
    return agg.select(
        *keys,
        F.coalesce(F.col("total_calls"), zero).alias("total_calls"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ["inbound", "outbound", "inbound_answered", "inbound_missed", "outbound_answered", "outbound_no_response"]],
        rate(F.col("_answered"), F.col("total_calls")).alias("answer_rate"),
        *connect_rates(),
        avg1(F.col("_dur_sum"), F.col("total_calls")).alias("avg_duration_secs"),
        F.coalesce(F.col("_dur_sum"), zero).alias("total_duration_secs"),
    )
