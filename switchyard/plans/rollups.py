"""The stored hourly call rollup, corrected by what changes instead of being rebuilt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.sources.published import Change, PublishedStore
from switchyard.streaming.rollup import KEYS, TOTALS, hourly_totals

ROLLUP = "call_rollup"


def begin_rollup(store: PublishedStore) -> PublishedStore:
    """Store the rollup of all calls. Loads, remapping and batch deletion keep it right from then on."""
    change = Change(store)
    change.replace(ROLLUP, hourly_totals(store.cdr_records))
    return change.publish()


def correct_rollup(change: Change, removed: DataFrame | None = None, added: DataFrame | None = None) -> None:
    """Take removed calls out of the stored rollup and add others to it; a changed call is both.

    Hours left without calls are dropped. A store without a rollup stays without one.
    """
    if ROLLUP not in change.store.folders:
        return
    parts = change.store.table(ROLLUP)
    for calls, sign in ((removed, -1), (added, 1)):
        if calls is not None:
            parts = parts.unionByName(hourly_totals(calls).select(*KEYS, *((F.col(t) * sign).alias(t) for t in TOTALS)))
    change.replace(ROLLUP, parts.groupBy(*KEYS).agg(*(F.sum(t).alias(t) for t in TOTALS)).filter("total_calls > 0"))


def rollup_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """The hours in which any figure differs, with the figures afterwards (0 where no call is left)."""
    both = before.withColumn("_now", F.lit(0)).unionByName(after.withColumn("_now", F.lit(1)))
    totals = both.groupBy(*KEYS).agg(
        *(F.sum(F.col(t) * F.col("_now")).alias(t) for t in TOTALS),
        *(F.sum(F.col(t) * (2 * F.col("_now") - 1)).alias(f"_{t}") for t in TOTALS))
    differs = F.greatest(*(F.abs(f"_{t}") for t in TOTALS)) > 0
    return totals.filter(differs).select(*KEYS, *TOTALS)
