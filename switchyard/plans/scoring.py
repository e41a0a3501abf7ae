"""Scores built on the branch and agent tables: branch health, agent coaching, hour coverage.

The inputs are already aggregated (one row per branch or per agent group), so the scoring
is plain column arithmetic; the only global value (the largest missed count) is a one-row
aggregate attached by a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions.numeric import round2
from switchyard.operators.calls import count_if, inbound, not_answered
from switchyard.operators.joins import lookup_join
from switchyard.operators.scope import Filters, Scope, scoped
from switchyard.operators.shape import top_k
from switchyard.plans.dashboard import BRANCH_SUMMARY_COLUMNS, agent_summary, branch_summary, hourly_volume
from switchyard.sources.tables import CallStore

# Health status thresholds on the unrounded score.
HEALTHY_FROM = 80
WATCH_FROM = 60

# Coaching reasons, in the order they are listed.
REASON_HIGH_MISSED = "High missed inbound"
REASON_LOW_INBOUND = "Low inbound connect"
REASON_LOW_OUTBOUND = "Low outbound connect"
REASON_LOW_ACTIVITY = "Low activity"
REASON_TALK_TIME = "Talk-time outlier"


def health_order() -> list[Column]:
    return [F.col("health_score").desc(), F.col("total").desc(), F.col("branch_name").asc_nulls_last(),
            F.col("branch_id").asc_nulls_last()]


def branch_health(store: CallStore, scope: Scope | None = None, filters: Filters | None = None) -> DataFrame:
    """Branch rows with a 0-100 health score and a Healthy/Watch/Critical status."""
    rows = branch_summary(store, scope, filters, ordered=False)
    # One row per branch, so a window over all of them is small and saves a second pass over the calls.
    worst = F.max("inbound_missed").over(Window.partitionBy())
    rows = rows.withColumn("_max_missed", F.greatest(F.lit(1), worst))
    i = F.col("inbound_connect_rate")
    o = F.col("outbound_connect_rate")
    peak = F.when(i == 0, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), 100 - i))
    burden = 100 - 100 * F.col("inbound_missed") / F.col("_max_missed")
    raw = 0.4 * i + 0.2 * o + 0.25 * burden + 0.15 * (100 - peak)
    score = F.least(F.lit(100.0), F.greatest(F.lit(0.0), raw))
    status = F.when(score >= HEALTHY_FROM, "Healthy").when(score >= WATCH_FROM, "Watch").otherwise("Critical")
    return rows.select(
        *BRANCH_SUMMARY_COLUMNS, round2(peak).alias("peak_miss_rate"), round2(score).alias("health_score"),
        status.alias("status"),
    ).orderBy(*health_order())


def branch_health_summary(store: CallStore, scope: Scope | None = None, filters: Filters | None = None):
    """Best and worst branch by health, branch count and critical count (one row)."""
    rows = branch_health(store, scope, filters)
    first_key = F.struct(-F.col("health_score"), -F.col("total"), F.col("branch_name").isNull(),
                         F.col("branch_name"), F.col("branch_id").isNull(), F.col("branch_id"))
    return rows.agg(
        F.min_by("branch_id", first_key).alias("best_branch_id"),
        F.max_by("branch_id", first_key).alias("worst_branch_id"),
        F.count(F.lit(1)).alias("branches"),
        count_if(F.col("status") == "Critical").alias("critical"),
    )


def _hundredths(rate: Column) -> Column:
    return F.round(rate * 100).cast("long")


def agent_coaching(store: CallStore, scope: Scope | None = None, filters: Filters | None = None) -> DataFrame:
    """Every agent row with its coaching reasons and a priority score, most urgent first."""
    rows = agent_summary(store, scope, filters, ordered=False)
    n_in, n_out = F.col("inbound"), F.col("outbound")
    ir, orate = F.col("inbound_connect_rate"), F.col("outbound_connect_rate")
    t, a = F.col("total_calls"), F.col("avg_duration_secs")
    reasons = F.array_compact(F.array(
        F.when((n_in >= 10) & (F.col("inbound_missed") >= 10), F.lit(REASON_HIGH_MISSED)),
        F.when((n_in >= 10) & (ir < 40), F.lit(REASON_LOW_INBOUND)),
        F.when((n_out >= 10) & (orate < 60), F.lit(REASON_LOW_OUTBOUND)),
        F.when(t < 5, F.lit(REASON_LOW_ACTIVITY)),
        F.when((t >= 5) & ((a < 15) | (a > 180)), F.lit(REASON_TALK_TIME)),
    ))
    # Priority in half-hundredths, exact: rates are whole hundredths already.
    ih, oh = _hundredths(ir), _hundredths(orate)
    half_hundredths = (
        400 * F.col("inbound_missed") + 200 * F.col("outbound_no_response")
        + F.when(n_in >= 10, 2 * F.greatest(F.lit(0), 6000 - ih)).otherwise(0)
        + F.when(n_out >= 10, F.greatest(F.lit(0), 7000 - oh)).otherwise(0)
        + 1600 * F.size(reasons)
    ).cast("long")
    priority = ((half_hundredths + 1 - F.pmod(half_hundredths + 1, F.lit(2))) / 2) / 100.0
    return rows.select(
        "staff_id", "raw_user_name", "staff_name", "branch_id", "branch_name", "dm_id", "dm_name", "total_calls",
        "inbound", "outbound", "inbound_missed", "outbound_no_response", "inbound_connect_rate",
        "outbound_connect_rate", "avg_duration_secs", reasons.alias("reasons"), priority.alias("priority"),
    ).orderBy(F.col("priority").desc(), F.col("total_calls").desc(), F.col("staff_name").asc(),
              F.col("staff_id").asc_nulls_last(), F.col("raw_user_name").asc_nulls_last(),
              F.col("branch_id").asc_nulls_last(), F.col("dm_id").asc_nulls_last())


def agent_coaching_summary(store: CallStore, scope: Scope | None = None, filters: Filters | None = None):
    """How many agent rows need attention, and how many for each main reason."""
    rows = agent_coaching(store, scope, filters)
    return rows.agg(
        count_if(F.size("reasons") > 0).alias("attention"),
        count_if(F.array_contains("reasons", REASON_HIGH_MISSED)).alias("high_missed"),
        count_if(F.array_contains("reasons", REASON_LOW_OUTBOUND)).alias("low_outbound"),
        count_if(F.array_contains("reasons", REASON_TALK_TIME)).alias("talk_outliers"),
    )


def coverage_hours(store: CallStore, scope: Scope | None = None, filters: Filters | None = None) -> DataFrame:
    """Busiest hour, hour with most missed inbound calls, and the peak inbound miss-rate hour
    (hours with at least 5 inbound calls). Ties go to the smallest hour."""
    hours = hourly_volume(store, scope, filters)
    miss_rate = F.when(F.col("inbound") >= 5, 100.0 * F.col("inbound_missed") / F.col("inbound"))
    pick = hours.agg(
        F.max_by(F.struct("hour", "calls"), F.struct(F.col("calls"), -F.col("hour"))).alias("busy"),
        F.max_by(F.struct("hour", "inbound_missed"), F.struct(F.col("inbound_missed"), -F.col("hour"))).alias("worst"),
        F.max_by(F.struct(F.col("hour"), miss_rate.alias("rate")),
                 F.when(miss_rate.isNotNull(), F.struct(miss_rate, -F.col("hour")))).alias("peak"),
    )
    return pick.select(
        F.col("busy.hour").alias("busiest_hour"), F.col("busy.calls").alias("busiest_calls"),
        F.col("worst.hour").alias("worst_missed_hour"), F.col("worst.inbound_missed").alias("worst_missed"),
        F.col("peak.hour").alias("peak_rate_hour"), F.col("peak.rate").alias("peak_miss_rate"),
    )


def coverage_heat(store: CallStore, scope: Scope | None = None, filters: Filters | None = None) -> DataFrame:
    """Calls and missed inbound calls per (date, hour) cell."""
    calls = scoped(store.cdr_records, scope, filters).filter(
        F.col("call_date").isNotNull() & F.col("hour").isNotNull())
    return calls.groupBy("call_date", "hour").agg(
        F.count(F.lit(1)).alias("total"), count_if(inbound() & not_answered()).alias("missed")
    ).orderBy("call_date", "hour")


def branch_pressure(store: CallStore, scope: Scope | None = None, filters: Filters | None = None,
                    limit: int = 12) -> DataFrame:
    """The (branch name, hour) cells with the most missed inbound calls."""
    calls = scoped(store.cdr_records, scope, filters).filter(F.col("hour").isNotNull())
    per_id = calls.groupBy("branch_id", "hour").agg(
        F.count(F.lit(1)).alias("total"), count_if(inbound() & not_answered()).alias("missed"))
    names = store.branches.select(F.col("id").alias("branch_id"), F.col("name").alias("branch_name"))
    per_name = lookup_join(per_id, names, "branch_id", "left").groupBy("branch_name", "hour").agg(
        F.sum("total").alias("total"), F.sum("missed").alias("missed"))
    order = [F.col("missed").desc(), F.col("total").desc(), F.col("branch_name").asc_nulls_last(), F.col("hour")]
    return top_k(per_name, limit, order).select("branch_name", "hour", "total", "missed").orderBy(*order)


# ------------------------------------------------------------------ reference SQL

def _health_sql(branch_sql: str) -> str:
    return f"""WITH b AS ({branch_sql}),
m AS (SELECT greatest(1, coalesce(max(inbound_missed), 1)) AS mm FROM b),
s AS (SELECT b.*, CASE WHEN inbound_connect_rate = 0 THEN 0.0 ELSE greatest(0.0, 100 - inbound_connect_rate) END AS peak,
    least(100.0, greatest(0.0, 0.4 * inbound_connect_rate + 0.2 * outbound_connect_rate
      + 0.25 * (100 - 100.0 * inbound_missed / mm)
      + 0.15 * (100 - CASE WHEN inbound_connect_rate = 0 THEN 0.0 ELSE greatest(0.0, 100 - inbound_connect_rate) END)))
      AS score
  FROM b, m)"""


def branch_health_sql(branch_sql: str) -> str:
    return _health_sql(branch_sql) + """
SELECT branch_id, branch_name, dm_name, total, inbound, outbound, inbound_answered, inbound_missed,
  outbound_answered, outbound_no_response, inbound_connect_rate, outbound_connect_rate, avg_duration_secs,
  round(peak, 2) AS peak_miss_rate, round(score, 2) AS health_score,
  CASE WHEN score >= 80 THEN 'Healthy' WHEN score >= 60 THEN 'Watch' ELSE 'Critical' END AS status
FROM s ORDER BY health_score DESC, total DESC, branch_name ASC NULLS LAST, branch_id"""


def coaching_sql(agent_sql: str) -> str:
    return f"""WITH a AS ({agent_sql}),
r AS (SELECT a.*, list_filter([
    CASE WHEN inbound >= 10 AND inbound_missed >= 10 THEN 'High missed inbound' END,
    CASE WHEN inbound >= 10 AND inbound_connect_rate < 40 THEN 'Low inbound connect' END,
    CASE WHEN outbound >= 10 AND outbound_connect_rate < 60 THEN 'Low outbound connect' END,
    CASE WHEN total_calls < 5 THEN 'Low activity' END,
    CASE WHEN total_calls >= 5 AND (avg_duration_secs < 15 OR avg_duration_secs > 180) THEN 'Talk-time outlier' END
  ], lambda x: x IS NOT NULL) AS reasons FROM a),
h AS (SELECT r.*, 400 * inbound_missed + 200 * outbound_no_response
    + CASE WHEN inbound >= 10 THEN 2 * greatest(0, 6000 - CAST(round(inbound_connect_rate * 100) AS BIGINT)) ELSE 0 END
    + CASE WHEN outbound >= 10 THEN greatest(0, 7000 - CAST(round(outbound_connect_rate * 100) AS BIGINT)) ELSE 0 END
    + 1600 * len(reasons) AS hh FROM r)
SELECT staff_id, raw_user_name, staff_name, branch_id, branch_name, dm_id, dm_name, total_calls, inbound, outbound,
  inbound_missed, outbound_no_response, inbound_connect_rate, outbound_connect_rate, avg_duration_secs, reasons,
  ((hh + 1) // 2) / 100.0 AS priority
FROM h ORDER BY priority DESC, total_calls DESC, staff_name"""


COVERAGE_HEAT_SQL = """SELECT call_date, hour, count(*) AS total,
  count(*) FILTER (WHERE direction = 'Inbound' AND NOT answered) AS missed
FROM cdr_records WHERE deleted_at IS NULL AND call_date IS NOT NULL AND hour IS NOT NULL
GROUP BY call_date, hour ORDER BY call_date, hour"""

BRANCH_PRESSURE_SQL = """SELECT b.name AS branch_name, c.hour, count(*) AS total,
  count(*) FILTER (WHERE c.direction = 'Inbound' AND NOT c.answered) AS missed
FROM cdr_records c LEFT JOIN branches b ON b.id = c.branch_id
WHERE c.deleted_at IS NULL AND c.hour IS NOT NULL
GROUP BY b.name, c.hour ORDER BY missed DESC, total DESC, branch_name ASC NULLS LAST, hour LIMIT 12"""

COVERAGE_HOURS_SQL = """WITH h AS (SELECT hour, count(*) AS calls,
    count(*) FILTER (WHERE direction = 'Inbound') AS inbound,
    count(*) FILTER (WHERE direction = 'Inbound' AND NOT answered) AS inbound_missed
  FROM cdr_records WHERE deleted_at IS NULL AND hour IS NOT NULL GROUP BY hour)
SELECT (SELECT hour FROM h ORDER BY calls DESC, hour LIMIT 1) AS busiest_hour,
  (SELECT calls FROM h ORDER BY calls DESC, hour LIMIT 1) AS busiest_calls,
  (SELECT hour FROM h ORDER BY inbound_missed DESC, hour LIMIT 1) AS worst_missed_hour,
  (SELECT inbound_missed FROM h ORDER BY inbound_missed DESC, hour LIMIT 1) AS worst_missed,
  (SELECT hour FROM h WHERE inbound >= 5 ORDER BY 100.0 * inbound_missed / inbound DESC, hour LIMIT 1)
    AS peak_rate_hour,
  (SELECT 100.0 * inbound_missed / inbound FROM h WHERE inbound >= 5
    ORDER BY 100.0 * inbound_missed / inbound DESC, hour LIMIT 1) AS peak_miss_rate"""


def branch_health_summary_sql(branch_sql: str) -> str:
    return _health_sql(branch_sql) + """,
h AS (SELECT branch_id, branch_name, total, round(score, 2) AS health_score,
    CASE WHEN score >= 80 THEN 'Healthy' WHEN score >= 60 THEN 'Watch' ELSE 'Critical' END AS status FROM s),
o AS (SELECT *, row_number() OVER (ORDER BY health_score DESC, total DESC, branch_name ASC NULLS LAST,
    branch_id ASC NULLS LAST) AS pos, count(*) OVER () AS n FROM h)
SELECT max(branch_id) FILTER (WHERE pos = 1) AS best_branch_id, max(branch_id) FILTER (WHERE pos = n) AS worst_branch_id,
  count(*) AS branches, count(*) FILTER (WHERE status = 'Critical') AS critical FROM o"""


def coaching_summary_sql(agent_sql: str) -> str:
    return f"""WITH c AS ({coaching_sql(agent_sql)})
SELECT count(*) FILTER (WHERE len(reasons) > 0) AS attention,
  count(*) FILTER (WHERE list_contains(reasons, 'High missed inbound')) AS high_missed,
  count(*) FILTER (WHERE list_contains(reasons, 'Low outbound connect')) AS low_outbound,
  count(*) FILTER (WHERE list_contains(reasons, 'Talk-time outlier')) AS talk_outliers FROM c"""
