"""Missed-call recovery: who called in and was missed, and whether anyone called back.

A caller is identified by the digits of the calling number. "Called back" means some live
outbound call dialled the same digits after the caller's last missed call. Instead of a
range join between misses and callbacks, both sides are reduced per phone number with
partial aggregation (count/max) and joined once, one row per number on each side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.functions.text import digits
from switchyard.operators.calls import count_if, inbound, not_answered, outbound
from switchyard.operators.joins import lookup_join
from switchyard.operators.scope import Filters, Scope, scoped
from switchyard.operators.shape import attach_scalar, top_k
from switchyard.sources.tables import CallStore

# Length of the caller list shown to users.
TOP_CALLERS = 100
TOP_BRANCHES = 12


def time_value(call_date: Column, call_time: Column) -> Column:
    """The call's moment as an integer: YYYYMMDD followed by the digits of the time text
    (null time read as 00:00:00); null when the date is null."""
    text = F.concat(F.date_format(call_date, "yyyyMMdd"), digits(F.coalesce(call_time, F.lit("00:00:00"))))
    return F.when(call_date.isNotNull(), text.try_cast("decimal(38,0)"))


def missed_inbound_calls(store: CallStore, scope: Scope | None = None, filters: Filters | None = None):
    calls = scoped(store.cdr_records, scope, filters)
    return calls.filter(inbound() & not_answered())


def missed_callers(store: CallStore, scope: Scope | None = None, filters: Filters | None = None) -> DataFrame:
    """Every caller with missed inbound calls (not cut to the top list), from one pass over the calls."""
    is_missed = inbound() & not_answered()
    calls = scoped(store.cdr_records, scope, filters).filter(is_missed | outbound()).select(
        "id", "call_date", "call_time", "branch_id", "staff_id", is_missed.alias("missed"),
        digits(F.when(outbound(), F.col("called_tn")).otherwise(F.col("calling_tn"))).alias("caller_phone"),
        time_value(F.col("call_date"), F.col("call_time")).alias("tv"),
    ).filter(F.col("caller_phone") != "")
    miss = lambda column: F.when(F.col("missed"), column)
    # The latest miss: a null time value ranks above all, ties to the smallest id.
    latest = F.max_by(F.struct("branch_id", "staff_id"), miss(F.struct(F.col("tv").isNull(), F.col("tv"), -F.col("id"))))
    per_caller = calls.groupBy("caller_phone").agg(
        F.count_if("missed").alias("attempts"),
        F.max(miss(F.col("call_date"))).alias("last_missed_date"),
        F.max(miss(F.col("call_time"))).alias("last_missed_time"),
        latest.alias("_latest"),
        F.max(miss(F.col("tv"))).alias("_last_tv"),
        F.max(F.when(~F.col("missed"), F.col("tv"))).alias("_out_tv"),
    ).filter("attempts > 0")
    found = F.coalesce(F.col("_out_tv") > F.col("_last_tv"), F.lit(False))
    return per_caller.select(
        "caller_phone", "attempts", "last_missed_date", "last_missed_time",
        F.col("_latest.branch_id").alias("_branch_id"), F.col("_latest.staff_id").alias("_staff_id"),
        found.alias("callback_found"),
    )


def caller_order() -> list[Column]:
    return [F.col("attempts").desc(), F.col("last_missed_date").desc_nulls_first(), F.col("caller_phone").asc()]


def missed_caller_recovery(store: CallStore, scope: Scope | None = None, filters: Filters | None = None,
                           limit: int = TOP_CALLERS) -> DataFrame:
    """Top callers with missed inbound calls: attempts, last miss, who missed it, callback."""
    top = top_k(missed_callers(store, scope, filters), limit, caller_order())
    branches = store.branches.select(F.col("id").alias("_branch_id"), F.col("name").alias("branch_name"))
    staff = store.staff.select(F.col("id").alias("_staff_id"), F.col("name").alias("staff_name"))
    named = lookup_join(lookup_join(top, branches, "_branch_id", "left"), staff, "_staff_id", "left")
    return named.select("caller_phone", "attempts", "last_missed_date", "last_missed_time", "branch_name",
                        "staff_name", "callback_found").orderBy(*caller_order())


def recovery_by_hour(store: CallStore, scope: Scope | None = None, filters: Filters | None = None):
    """Missed inbound calls per stored hour."""
    missed = missed_inbound_calls(store, scope, filters).filter(F.col("hour").isNotNull())
    return missed.groupBy("hour").agg(F.count(F.lit(1)).alias("missed")).orderBy("hour")


def recovery_by_branch(store: CallStore, scope: Scope | None = None, filters: Filters | None = None,
                       limit: int = TOP_BRANCHES):
    """The branch names with the most missed inbound calls (equal names merge)."""
    per_id = missed_inbound_calls(store, scope, filters).groupBy("branch_id").agg(F.count(F.lit(1)).alias("missed"))
    branches = store.branches.select(F.col("id").alias("branch_id"), F.col("name").alias("branch_name"))
    per_name = lookup_join(per_id, branches, "branch_id", "left").groupBy("branch_name").agg(
        F.sum("missed").alias("missed"))
    order = [F.col("missed").desc(), F.col("branch_name").asc_nulls_last()]
    return top_k(per_name, limit, order).orderBy(*order)


def recovery_kpis(store: CallStore, scope: Scope | None = None, filters: Filters | None = None):
    """Counters shown above the recovery list: misses with an hour, and over the listed callers
    the number listed, repeat callers and callbacks found."""
    missed = missed_inbound_calls(store, scope, filters).filter(F.col("hour").isNotNull()).agg(
        F.count(F.lit(1)).alias("missed_inbound"))
    top = top_k(missed_callers(store, scope, filters), TOP_CALLERS, caller_order()).agg(
        F.count(F.lit(1)).alias("unique_missed_callers"),
        count_if(F.col("attempts") > 1).alias("repeat_missed_callers"),
        count_if(F.col("callback_found")).alias("callbacks_found"),
    )
    return attach_scalar(missed, top).select("missed_inbound", "unique_missed_callers", "repeat_missed_callers", "callbacks_found")


# ------------------------------------------------------------------ reference SQL

_MISSED_CALLERS_SQL = """WITH live AS (SELECT * FROM cdr_records WHERE deleted_at IS NULL),
m AS (SELECT id, call_date, call_time, branch_id, staff_id,
    regexp_replace(coalesce(calling_tn, ''), '[^0-9]', '', 'g') AS caller_phone,
    CASE WHEN call_date IS NULL THEN NULL ELSE CAST(strftime(call_date, '%Y%m%d') ||
      regexp_replace(coalesce(call_time, '00:00:00'), '[^0-9]', '', 'g') AS DECIMAL(38,0)) END AS tv
  FROM live WHERE direction = 'Inbound' AND NOT answered),
ranked AS (SELECT *, row_number() OVER (PARTITION BY caller_phone
    ORDER BY (tv IS NULL) DESC, tv DESC, id) AS rn FROM m WHERE caller_phone <> ''),
g AS (SELECT caller_phone, count(*) AS attempts, max(call_date) AS last_missed_date,
    max(call_time) AS last_missed_time, max(tv) AS last_tv,
    max(branch_id) FILTER (WHERE rn = 1) AS b_id, max(staff_id) FILTER (WHERE rn = 1) AS s_id
  FROM ranked GROUP BY caller_phone),
o AS (SELECT regexp_replace(coalesce(called_tn, ''), '[^0-9]', '', 'g') AS caller_phone,
    max(CASE WHEN call_date IS NULL THEN NULL ELSE CAST(strftime(call_date, '%Y%m%d') ||
      regexp_replace(coalesce(call_time, '00:00:00'), '[^0-9]', '', 'g') AS DECIMAL(38,0)) END) AS out_tv
  FROM live WHERE direction = 'Outbound' GROUP BY 1),
top AS (SELECT g.*, coalesce(o.out_tv > g.last_tv, false) AS callback_found
  FROM g LEFT JOIN o ON o.caller_phone = g.caller_phone
  ORDER BY attempts DESC, last_missed_date DESC NULLS FIRST, g.caller_phone LIMIT 100)"""

MISSED_CALLER_RECOVERY_SQL = _MISSED_CALLERS_SQL + """
SELECT top.caller_phone, attempts, last_missed_date, last_missed_time, b.name AS branch_name,
  st.name AS staff_name, callback_found
FROM top LEFT JOIN branches b ON b.id = top.b_id LEFT JOIN staff st ON st.id = top.s_id
ORDER BY attempts DESC, last_missed_date DESC NULLS FIRST, top.caller_phone"""

RECOVERY_KPIS_SQL = _MISSED_CALLERS_SQL + """
SELECT (SELECT count(*) FROM live WHERE direction = 'Inbound' AND NOT answered AND hour IS NOT NULL) AS missed_inbound,
  count(*) AS unique_missed_callers, count(*) FILTER (WHERE attempts > 1) AS repeat_missed_callers,
  count(*) FILTER (WHERE callback_found) AS callbacks_found FROM top"""

RECOVERY_BY_HOUR_SQL = """SELECT hour, count(*) AS missed FROM cdr_records
WHERE deleted_at IS NULL AND direction = 'Inbound' AND NOT answered AND hour IS NOT NULL
GROUP BY hour ORDER BY hour"""

RECOVERY_BY_BRANCH_SQL = """SELECT b.name AS branch_name, count(*) AS missed
FROM cdr_records c LEFT JOIN branches b ON b.id = c.branch_id
WHERE c.deleted_at IS NULL AND c.direction = 'Inbound' AND NOT c.answered
GROUP BY b.name ORDER BY missed DESC, branch_name ASC NULLS LAST LIMIT 12"""
