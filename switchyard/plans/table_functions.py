"""Parameterised table functions over all stored calls (soft-deleted ones included).

Each takes optional branches (list of ids), branch (one id), start and end (inclusive dates).
They are plain Python functions returning DataFrames; `register_sql_functions` also makes
them callable from Spark SQL as temporary SQL table functions over views of the tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.numeric import avg1, rate
from switchyard.operators.calls import base_counts, connect_rates, count_if
from switchyard.sources.layout import month_bounds
from switchyard.sources.tables import CallStore


def _selection(branches: Sequence[int] | None, branch: int | None, start, end, with_branch: bool = True) -> Column:
    cond = F.lit(True)
    if with_branch and branches is not None:
        ids = [int(b) for b in branches]
        cond = cond & (F.coalesce(F.col("branch_id").isin(*ids), F.lit(False)) if ids else F.lit(False))
    if with_branch and branch is not None:
        cond = cond & (F.col("branch_id") == F.lit(int(branch)))
    if start is not None:
        cond = cond & (F.col("call_date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("call_date") <= F.lit(end).cast("date"))
    return cond


def _calls(store: CallStore, start, end) -> DataFrame:
    """Stored calls, with month bounds added for date ranges on a month-partitioned store."""
    cdr = store.cdr_records
    return cdr.filter(month_bounds(cdr, None, start, end))


def table_kpis(store: CallStore, branches: Sequence[int] | None = None, branch: int | None = None,
               start: date | str | None = None, end: date | str | None = None) -> DataFrame:
    """Counts, answer rate and average duration of the selected stored calls (one row)."""
    agg = _calls(store, start, end).filter(_selection(branches, branch, start, end)).agg(*base_counts("total_calls"))
    return agg.select(
        "total_calls", "inbound", "outbound", "inbound_answered", "inbound_missed", "outbound_answered",
        "outbound_no_response", rate(F.col("_answered"), F.col("total_calls")).alias("answer_rate"),
        avg1(F.col("_dur_sum"), F.col("total_calls")).alias("avg_duration_secs"),
    )


def table_daily(store: CallStore, branches: Sequence[int] | None = None, branch: int | None = None,
                start: date | str | None = None, end: date | str | None = None) -> DataFrame:
    """Per call date: total, inbound, outbound, answered, average duration."""
    agg = _calls(store, start, end).filter(_selection(branches, branch, start, end)).groupBy("call_date").agg(
        *base_counts("total"))
    return agg.select("call_date", "total", "inbound", "outbound", F.col("_answered").alias("answered"),
                      avg1(F.col("_dur_sum"), F.col("total")).alias("avg_duration_secs")).orderBy(
        F.col("call_date").asc_nulls_last())


def table_hourly(store: CallStore, branches: Sequence[int] | None = None, branch: int | None = None,
                 start: date | str | None = None, end: date | str | None = None) -> DataFrame:
    """Calls per stored hour."""
    calls = _calls(store, start, end).filter(_selection(branches, branch, start, end) & F.col("hour").isNotNull())
    return calls.groupBy("hour").agg(F.count(F.lit(1)).alias("calls")).orderBy("hour")


def table_branches(store: CallStore, branches: Sequence[int] | None = None, branch: int | None = None,
                   start: date | str | None = None, end: date | str | None = None) -> DataFrame:
    """Every selected branch with its calls in the date range; zero-call branches show zeros."""
    dims = store.branches
    if branches is not None:
        ids = [int(b) for b in branches]
        dims = dims.filter(F.col("id").isin(*ids)) if ids else dims.filter(F.lit(False))
    if branch is not None:
        dims = dims.filter(F.col("id") == F.lit(int(branch)))
    calls = _calls(store, start, end).filter(
        F.col("branch_id").isNotNull() & _selection(None, None, start, end, False))
    agg = calls.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("total"),
        count_if(F.col("direction") == "Inbound").alias("inbound"),
        count_if(F.col("direction") == "Outbound").alias("outbound"),
        count_if((F.col("direction") == "Inbound") & F.col("answered")).alias("inbound_answered"),
        count_if((F.col("direction") == "Outbound") & F.col("answered")).alias("outbound_answered"),
        F.sum(F.col("duration_secs").cast("long")).alias("_dur_sum"),
    )
    named = dims.select(F.col("id").alias("branch_id"), F.col("name").alias("branch_name"))
    rows = named.join(agg, "branch_id", "left")
    zero = F.lit(0).cast("long")
    rows = rows.select("branch_id", "branch_name", F.coalesce("total", zero).alias("total"),
                       F.coalesce("inbound", zero).alias("inbound"), F.coalesce("outbound", zero).alias("outbound"),
                       F.coalesce("inbound_answered", zero).alias("inbound_answered"),
                       F.coalesce("outbound_answered", zero).alias("outbound_answered"),
                       F.coalesce("_dur_sum", zero).alias("_dur_sum"))
    return rows.select("branch_id", "branch_name", "total", *connect_rates(),
                       avg1(F.col("_dur_sum"), F.col("total")).alias("avg_duration_secs")).orderBy("branch_id")


def register_sql_functions(spark: SparkSession, calls_view: str = "cdr_records",
                           branches_view: str = "branches") -> None:
    """Register the four table functions as temporary SQL table functions over views of the
    stored calls and the branches: calls_kpis, calls_daily, calls_hourly, calls_branches,
    each taking (branch_ids ARRAY<BIGINT>, branch BIGINT, start_date DATE, end_date DATE),
    all optional, e.g. `SELECT * FROM calls_daily(NULL, NULL, DATE'2026-03-01', NULL)`."""
    params = ("branch_ids ARRAY<BIGINT> DEFAULT NULL, branch BIGINT DEFAULT NULL, "
              "start_date DATE DEFAULT NULL, end_date DATE DEFAULT NULL")
    dates = ("(start_date IS NULL OR call_date >= start_date) AND (end_date IS NULL OR call_date <= end_date)")
    picked = (f"(branch_ids IS NULL OR coalesce(array_contains(branch_ids, branch_id), false)) "
              f"AND (branch IS NULL OR branch_id = branch) AND {dates}")

    def rate(a: str, n: str) -> str:
        return f"CASE WHEN {n} = 0 THEN 0.0 ELSE ((20000 * {a} + {n}) div (2 * {n})) / 100.0 END"

    def avg1(total: str, n: str) -> str:
        return (f"CASE WHEN {n} = 0 THEN 0.0 ELSE "
                f"sign({total}) * ((20 * abs({total}) + {n}) div (2 * {n})) / 10.0 END")

    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION calls_kpis({params})
        RETURNS TABLE (total_calls BIGINT, inbound BIGINT, outbound BIGINT, inbound_answered BIGINT,
                       inbound_missed BIGINT, outbound_answered BIGINT, outbound_no_response BIGINT,
                       answer_rate DOUBLE, avg_duration_secs DOUBLE)
        RETURN SELECT n, i, o, ia, im, oa, onr, {rate('a', 'n')}, {avg1('d', 'n')} FROM (
          SELECT count(1) AS n, count_if(direction = 'Inbound') AS i, count_if(direction = 'Outbound') AS o,
                 count_if(direction = 'Inbound' AND answered) AS ia,
                 count_if(direction = 'Inbound' AND NOT answered) AS im,
                 count_if(direction = 'Outbound' AND answered) AS oa,
                 count_if(direction = 'Outbound' AND NOT answered) AS onr,
                 count_if(answered) AS a, coalesce(sum(CAST(duration_secs AS BIGINT)), 0) AS d
          FROM {calls_view} WHERE {picked})""")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION calls_daily({params})
        RETURNS TABLE (call_date DATE, total BIGINT, inbound BIGINT, outbound BIGINT, answered BIGINT,
                       avg_duration_secs DOUBLE)
        RETURN SELECT call_date, count(1), count_if(direction = 'Inbound'), count_if(direction = 'Outbound'),
                      count_if(answered), {avg1('sum(CAST(duration_secs AS BIGINT))', 'count(1)')}
               FROM {calls_view} WHERE {picked} GROUP BY call_date""")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION calls_hourly({params})
        RETURNS TABLE (hour INT, calls BIGINT)
        RETURN SELECT hour, count(1) FROM {calls_view} WHERE {picked} AND hour IS NOT NULL GROUP BY hour""")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION calls_branches({params})
        RETURNS TABLE (branch_id BIGINT, branch_name STRING, total BIGINT, inbound_connect_rate DOUBLE,
                       outbound_connect_rate DOUBLE, avg_duration_secs DOUBLE)
        RETURN SELECT b.id, b.name, coalesce(c.n, 0), {rate('coalesce(c.ia, 0)', 'coalesce(c.i, 0)')},
                      {rate('coalesce(c.oa, 0)', 'coalesce(c.o, 0)')}, {avg1('coalesce(c.d, 0)', 'coalesce(c.n, 0)')}
               FROM {branches_view} b LEFT JOIN (
                 SELECT branch_id, count(1) AS n, count_if(direction = 'Inbound') AS i,
                        count_if(direction = 'Outbound') AS o,
                        count_if(direction = 'Inbound' AND answered) AS ia,
                        count_if(direction = 'Outbound' AND answered) AS oa,
                        sum(CAST(duration_secs AS BIGINT)) AS d
                 FROM {calls_view} WHERE branch_id IS NOT NULL AND {dates} GROUP BY branch_id) c
               ON c.branch_id = b.id
               WHERE (branch_ids IS NULL OR array_contains(branch_ids, b.id)) AND (branch IS NULL OR b.id = branch)""")


# ------------------------------------------------------------------ reference SQL
# The jobs run these functions for a fixed selection: the first quarter of 2026, all branches.

_Q1 = "call_date >= DATE '2026-01-01' AND call_date <= DATE '2026-03-31'"

TABLE_KPIS_Q1_SQL = f"""SELECT count(*) AS total_calls,
  count(*) FILTER (WHERE direction = 'Inbound') AS inbound, count(*) FILTER (WHERE direction = 'Outbound') AS outbound,
  count(*) FILTER (WHERE direction = 'Inbound' AND answered) AS inbound_answered,
  count(*) FILTER (WHERE direction = 'Inbound' AND NOT answered) AS inbound_missed,
  count(*) FILTER (WHERE direction = 'Outbound' AND answered) AS outbound_answered,
  count(*) FILTER (WHERE direction = 'Outbound' AND NOT answered) AS outbound_no_response,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE ((20000 * count(*) FILTER (WHERE answered) + count(*)) // (2 * count(*))) / 100.0 END
    AS answer_rate,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE sign(sum(duration_secs)) * ((20 * abs(sum(duration_secs)) + count(*))
    // (2 * count(*))) / 10.0 END AS avg_duration_secs
FROM cdr_records WHERE {_Q1}"""

TABLE_DAILY_Q1_SQL = f"""SELECT call_date, count(*) AS total,
  count(*) FILTER (WHERE direction = 'Inbound') AS inbound, count(*) FILTER (WHERE direction = 'Outbound') AS outbound,
  count(*) FILTER (WHERE answered) AS answered,
  sign(sum(duration_secs)) * ((20 * abs(sum(duration_secs)) + count(*)) // (2 * count(*))) / 10.0 AS avg_duration_secs
FROM cdr_records WHERE {_Q1} GROUP BY call_date ORDER BY call_date NULLS LAST"""

TABLE_HOURLY_Q1_SQL = f"""SELECT hour, count(*) AS calls FROM cdr_records WHERE {_Q1} AND hour IS NOT NULL
GROUP BY hour ORDER BY hour"""

TABLE_BRANCHES_Q1_SQL = f"""WITH c AS (SELECT branch_id, count(*) AS total,
    count(*) FILTER (WHERE direction = 'Inbound') AS i, count(*) FILTER (WHERE direction = 'Outbound') AS o,
    count(*) FILTER (WHERE direction = 'Inbound' AND answered) AS ia,
    count(*) FILTER (WHERE direction = 'Outbound' AND answered) AS oa, sum(duration_secs) AS d
  FROM cdr_records WHERE {_Q1} AND branch_id IS NOT NULL GROUP BY branch_id)
SELECT b.id AS branch_id, b.name AS branch_name, coalesce(c.total, 0) AS total,
  CASE WHEN coalesce(c.i, 0) = 0 THEN 0.0 ELSE ((20000 * c.ia + c.i) // (2 * c.i)) / 100.0 END AS inbound_connect_rate,
  CASE WHEN coalesce(c.o, 0) = 0 THEN 0.0 ELSE ((20000 * c.oa + c.o) // (2 * c.o)) / 100.0 END AS outbound_connect_rate,
  CASE WHEN coalesce(c.total, 0) = 0 THEN 0.0
    ELSE sign(c.d) * ((20 * abs(c.d) + c.total) // (2 * c.total)) / 10.0 END AS avg_duration_secs
FROM branches b LEFT JOIN c ON c.branch_id = b.id ORDER BY b.id"""
