"""Data-quality views: how much of the call data resolves to staff and branches, which raw
names do not, and which load issues remain for batches that still have calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.functions.numeric import rate
from switchyard.operators.calls import count_if, live
from switchyard.operators.scope import Scope, scoped
from switchyard.operators.shape import top_k
from switchyard.sources.tables import CallStore

TOP_UNMAPPED = 50
TOP_ISSUE_GROUPS = 150
TOP_NAMES = 500


def quality_totals(store: CallStore, scope: Scope | None = None) -> DataFrame:
    """Live calls, how many map to both staff and branch, coverage %, covered date range."""
    calls = scoped(store.cdr_records, scope)
    agg = calls.agg(
        F.count(F.lit(1)).alias("total_rows"),
        count_if(F.col("staff_id").isNotNull() & F.col("branch_id").isNotNull()).alias("mapped"),
        F.min("call_date").alias("start_date"),
        F.max("call_date").alias("end_date"),
    )
    return agg.select("total_rows", "mapped", rate(F.col("mapped"), F.col("total_rows")).alias("mapping_coverage"),
                      "start_date", "end_date")


def quality_unmapped_names(store: CallStore, scope: Scope | None = None, limit: int = TOP_UNMAPPED):
    """Raw names with the most live calls lacking staff or branch ('(blank)' for no name)."""
    calls = scoped(store.cdr_records, scope).filter(F.col("staff_id").isNull() | F.col("branch_id").isNull())
    groups = calls.groupBy(F.coalesce(F.col("raw_user_name"), F.lit("(blank)")).alias("raw_user")).agg(
        F.count(F.lit(1)).alias("calls"))
    order = [F.col("calls").desc(), F.col("raw_user").asc()]
    return top_k(groups, limit, order).orderBy(*order)


def batches_with_live_calls(store: CallStore, scope: Scope | None = None) -> DataFrame:
    """Distinct batch ids of visible live calls (reduced before any join)."""
    return scoped(store.cdr_records, scope).filter(F.col("batch_id").isNotNull()).select("batch_id").distinct()


def live_batch_issues(store: CallStore, scope: Scope | None = None) -> DataFrame:
    """Load issues of batches that still have live calls (a semi join on distinct batch ids)."""
    return store.ingestion_issues.join(batches_with_live_calls(store, scope), "batch_id", "left_semi")


def quality_issue_groups(store: CallStore, scope: Scope | None = None, limit: int = TOP_ISSUE_GROUPS):
    """The most frequent (type, severity, user, message) issue kinds of batches with live calls."""
    keys = ["issue_type", "severity", "raw_user", "message"]
    groups = live_batch_issues(store, scope).groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("issue_type").asc_nulls_first(), F.col("severity").asc_nulls_first(),
             F.col("raw_user").asc_nulls_first(), F.col("message").asc_nulls_first()]
    return top_k(groups, limit, order).orderBy(*order)


def quality_duplicate_count(store: CallStore, scope: Scope | None = None) -> DataFrame:
    """Recorded duplicate-row issues of batches with live calls."""
    issues = live_batch_issues(store, scope)
    return issues.agg(count_if(F.col("issue_type") == "duplicate_cdr_row").alias("duplicate_count"))


def mapping_coverage(store: CallStore) -> DataFrame:
    """Live calls resolved to a branch / a staff member, and distinct unresolved raw names."""
    calls = live(store.cdr_records)
    no_branch = F.col("branch_id").isNull()
    no_staff_with_branch = F.col("staff_id").isNull() & F.col("branch_id").isNotNull()
    return calls.agg(
        F.count(F.lit(1)).alias("total"),
        count_if(F.col("branch_id").isNotNull()).alias("mapped_branch"),
        count_if(F.col("staff_id").isNotNull()).alias("mapped_staff"),
        F.countDistinct(F.when(no_branch, F.col("raw_user_name"))).alias("unmapped_district_names"),
        F.countDistinct(F.when(no_staff_with_branch, F.col("raw_user_name"))).alias("unmapped_staff_names"),
    )


def unmapped_district_names(store: CallStore, limit: int = TOP_NAMES) -> DataFrame:
    """Raw names of live calls without a branch: calls and the most common internal number.

    The most common number is found in two aggregation steps, (name, number) counts and then
    the best count per name, so a name with a large share of all calls is still reduced on
    the map side instead of being gathered into one group.
    """
    calls = live(store.cdr_records).filter(F.col("branch_id").isNull() & F.col("raw_user_name").isNotNull())
    tn = F.when(F.col("direction") == "Inbound", F.col("called_tn")).otherwise(F.col("calling_tn"))
    pairs = calls.groupBy(F.col("raw_user_name").alias("name"), tn.alias("tn")).agg(F.count(F.lit(1)).alias("n"))
    per_name = pairs.groupBy("name").agg(
        F.sum("n").alias("calls"),
        F.min_by(F.col("tn"), F.when(F.col("tn").isNotNull(), F.struct(-F.col("n"), F.col("tn")))).alias("sample_tn"),
    )
    order = [F.col("calls").desc(), F.col("name").asc()]
    return top_k(per_name.select("name", F.col("calls").cast("long").alias("calls"), "sample_tn"), limit,
                 order).orderBy(*order)


def unmapped_staff_names(store: CallStore, limit: int = TOP_NAMES) -> DataFrame:
    """Raw names of live calls with a branch but no staff: calls and one sample number."""
    calls = live(store.cdr_records).filter(
        F.col("staff_id").isNull() & F.col("branch_id").isNotNull() & F.col("raw_user_name").isNotNull())
    per_name = calls.groupBy(F.col("raw_user_name").alias("name")).agg(
        F.count(F.lit(1)).alias("calls"), F.min("id").alias("id"))
    order = [F.col("calls").desc(), F.col("name").asc()]
    # The sample number is fetched for the listed names only, from each one's first call.
    numbers = calls.select("id", F.coalesce("calling_tn", "called_tn").alias("sample_tn"))
    top = F.broadcast(top_k(per_name, limit, order))  # at most `limit` rows
    return numbers.join(top, "id").select("name", "calls", "sample_tn").orderBy(*order)


# ------------------------------------------------------------------ reference SQL

QUALITY_TOTALS_SQL = """SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE staff_id IS NOT NULL AND branch_id IS NOT NULL) AS mapped,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * count(*) FILTER (WHERE staff_id IS NOT NULL
    AND branch_id IS NOT NULL) / count(*), 2) END AS mapping_coverage,
  min(call_date) AS start_date, max(call_date) AS end_date
FROM cdr_records WHERE deleted_at IS NULL"""

QUALITY_UNMAPPED_NAMES_SQL = """SELECT coalesce(raw_user_name, '(blank)') AS raw_user, count(*) AS calls
FROM cdr_records WHERE deleted_at IS NULL AND (staff_id IS NULL OR branch_id IS NULL)
GROUP BY 1 ORDER BY calls DESC, raw_user LIMIT 50"""

QUALITY_ISSUE_GROUPS_SQL = """SELECT issue_type, severity, raw_user, message, count(*) AS count
FROM ingestion_issues WHERE batch_id IN (SELECT batch_id FROM cdr_records WHERE deleted_at IS NULL)
GROUP BY issue_type, severity, raw_user, message
ORDER BY count DESC, issue_type NULLS FIRST, severity NULLS FIRST, raw_user NULLS FIRST, message NULLS FIRST
LIMIT 150"""

QUALITY_DUPLICATE_COUNT_SQL = """SELECT count(*) AS duplicate_count FROM ingestion_issues
WHERE issue_type = 'duplicate_cdr_row'
  AND batch_id IN (SELECT batch_id FROM cdr_records WHERE deleted_at IS NULL)"""

MAPPING_COVERAGE_SQL = """SELECT count(*) AS total,
  count(*) FILTER (WHERE branch_id IS NOT NULL) AS mapped_branch,
  count(*) FILTER (WHERE staff_id IS NOT NULL) AS mapped_staff,
  count(DISTINCT raw_user_name) FILTER (WHERE branch_id IS NULL) AS unmapped_district_names,
  count(DISTINCT raw_user_name) FILTER (WHERE staff_id IS NULL AND branch_id IS NOT NULL) AS unmapped_staff_names
FROM cdr_records WHERE deleted_at IS NULL"""

UNMAPPED_DISTRICT_NAMES_SQL = """WITH c AS (SELECT raw_user_name AS name,
    CASE WHEN direction = 'Inbound' THEN called_tn ELSE calling_tn END AS tn
  FROM cdr_records WHERE deleted_at IS NULL AND branch_id IS NULL AND raw_user_name IS NOT NULL),
p AS (SELECT name, tn, count(*) AS n FROM c GROUP BY name, tn),
m AS (SELECT name, tn, row_number() OVER (PARTITION BY name ORDER BY n DESC, tn) AS rn FROM p WHERE tn IS NOT NULL)
SELECT g.name, g.calls, m.tn AS sample_tn
FROM (SELECT name, count(*) AS calls FROM c GROUP BY name) g LEFT JOIN m ON m.name = g.name AND m.rn = 1
ORDER BY calls DESC, g.name LIMIT 500"""

UNMAPPED_STAFF_NAMES_COUNTS_SQL = """SELECT raw_user_name AS name, count(*) AS calls FROM cdr_records
WHERE deleted_at IS NULL AND staff_id IS NULL AND branch_id IS NOT NULL AND raw_user_name IS NOT NULL
GROUP BY 1 ORDER BY calls DESC, name LIMIT 500"""
