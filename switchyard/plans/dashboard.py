"""Dashboard views over the stored calls.

Every view starts from the live calls (optionally scoped and filtered), aggregates on ids
with partial (map-side) aggregation, and only then joins names from the small dimension
tables, so the joins touch aggregated rows, not calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions.numeric import avg0, avg1
from switchyard.operators.calls import (
    KPI_COLUMNS,
    answered,
    base_counts,
    connect_rates,
    count_if,
    kpi_columns,
    kpi_row,
    inbound,
    live,
    not_answered,
    outbound,
)
from switchyard.operators.joins import lookup_join
from switchyard.operators.scope import ALL_BRANCH_ROLES, DIRECTIONS, Filters, Scope, scoped
from switchyard.operators.shape import attach_scalar, top_k_per_value
from switchyard.session import materialize
from switchyard.sources.tables import CallStore

SPLITS = ["inbound_answered", "inbound_missed", "outbound_answered", "outbound_no_response"]


def kpis(store: CallStore, scope: Scope | None = None, filters: Filters | None = None) -> DataFrame:
    """Headline counts, connect rates and durations of the visible live calls (one row)."""
    return kpi_row(scoped(store.cdr_records, scope, filters))


def daily_volume(store: CallStore, scope: Scope | None = None, filters: Filters | None = None) -> DataFrame:
    """Volume and outcome splits per call date (null date is a row of its own)."""
    calls = scoped(store.cdr_records, scope, filters)
    agg = calls.groupBy("call_date").agg(*base_counts("total"))
    return agg.select(
        "call_date", "total", "inbound", "outbound", F.col("_answered").alias("answered"), *SPLITS,
        avg1(F.col("_dur_sum"), F.col("total")).alias("avg_duration_secs"),
    ).orderBy(F.col("call_date").asc_nulls_last())


def hourly_volume(store: CallStore, scope: Scope | None = None, filters: Filters | None = None) -> DataFrame:
    """Calls, inbound, missed inbound and distinct active agents per stored hour."""
    calls = scoped(store.cdr_records, scope, filters).filter(F.col("hour").isNotNull())
    return calls.groupBy("hour").agg(
        F.count(F.lit(1)).alias("calls"),
        count_if(inbound()).alias("inbound"),
        count_if(inbound() & not_answered()).alias("inbound_missed"),
        F.countDistinct("staff_id").alias("active_staff"),
    ).orderBy("hour")


# Talk-time bands in seconds: [lower, upper) per bucket.
DURATION_BANDS = [("under_20", None, 1200), ("m20_30", 1200, 1800), ("m30_40", 1800, 2400),
                  ("m40_50", 2400, 3000), ("m50_plus", 3000, None)]


def duration_distribution(store: CallStore, scope: Scope | None = None, filters: Filters | None = None):
    """Answered calls per date, bucketed by talk time in 20/30/40/50-minute bands."""
    calls = scoped(store.cdr_records, scope, filters).filter(answered() & F.col("call_date").isNotNull())
    d = F.col("duration_secs")
    buckets = []
    for name, lo, hi in DURATION_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (d >= lo)
        if hi is not None:
            cond = cond & (d < hi)
        buckets.append(count_if(cond).alias(name))
    return calls.groupBy("call_date").agg(*buckets).orderBy("call_date")


def call_heatmap(store: CallStore, scope: Scope | None = None, filters: Filters | None = None):
    """Calls per (date, hour) cell."""
    calls = scoped(store.cdr_records, scope, filters).filter(
        F.col("call_date").isNotNull() & F.col("hour").isNotNull())
    return calls.groupBy("call_date", "hour").agg(F.count(F.lit(1)).alias("calls")).orderBy("call_date", "hour")


def branch_names(store: CallStore) -> DataFrame:
    """branch id → branch name and its manager's name."""
    dms = store.district_managers.select(F.col("id").alias("_dm"), F.col("name").alias("dm_name"))
    br = store.branches.select(F.col("id").alias("branch_id"), F.col("name").alias("branch_name"),
                               F.col("dm_id").alias("_dm"))
    return lookup_join(br, dms, "_dm", "left").drop("_dm")


BRANCH_SUMMARY_COLUMNS = [
    "branch_id", "branch_name", "dm_name", "total", "inbound", "outbound", *SPLITS,
    "inbound_connect_rate", "outbound_connect_rate", "avg_duration_secs",
]


def branch_summary(store: CallStore, scope: Scope | None = None, filters: Filters | None = None,
                   ordered: bool = True) -> DataFrame:
    """Per-branch counts, splits, connect rates and average duration; busiest first."""
    calls = scoped(store.cdr_records, scope, filters)
    agg = calls.groupBy("branch_id").agg(*base_counts("total"))
    rows = lookup_join(agg, branch_names(store), "branch_id", "left").select(
        "branch_id", "branch_name", "dm_name", "total", "inbound", "outbound", *SPLITS,
        *connect_rates(), avg1(F.col("_dur_sum"), F.col("total")).alias("avg_duration_secs"),
    )
    if ordered:
        rows = rows.orderBy(F.col("total").desc(), F.col("branch_name").asc_nulls_last(),
                            F.col("branch_id").asc_nulls_last())
    return rows


AGENT_KEYS = ["staff_id", "raw_user_name", "branch_id", "dm_id"]
AGENT_SUMMARY_COLUMNS = [
    "staff_id", "raw_user_name", "staff_name", "branch_id", "branch_name", "dm_id", "dm_name",
    "total_calls", "inbound", "outbound", *SPLITS, "inbound_connect_rate", "outbound_connect_rate",
    "avg_duration_secs", "total_duration_secs",
]


def agent_groups(calls: DataFrame) -> DataFrame:
    """Partial sums per (staff_id, raw_user_name, branch_id, dm_id), nulls forming groups."""
    return calls.groupBy(*AGENT_KEYS).agg(*base_counts("total_calls"))


def name_agent_groups(store: CallStore, groups: DataFrame) -> DataFrame:
    """Finish agent group sums into agent_summary rows with staff, branch and manager names."""
    staff = store.staff.select(F.col("id").alias("staff_id"), F.col("name").alias("_staff_name"))
    branches = store.branches.select(F.col("id").alias("branch_id"), F.col("name").alias("branch_name"))
    dms = store.district_managers.select(F.col("id").alias("dm_id"), F.col("name").alias("dm_name"))
    named = lookup_join(groups, staff, "staff_id", "left")
    named = lookup_join(named, branches, "branch_id", "left")
    named = lookup_join(named, dms, "dm_id", "left")
    return named.select(
        "staff_id", "raw_user_name",
        F.coalesce(F.col("_staff_name"), F.col("raw_user_name"), F.lit("Unmapped")).alias("staff_name"),
        "branch_id", "branch_name", "dm_id", "dm_name", "total_calls", "inbound", "outbound", *SPLITS,
        *connect_rates(), avg1(F.col("_dur_sum"), F.col("total_calls")).alias("avg_duration_secs"),
        F.col("_dur_sum").alias("total_duration_secs"),
    )


def agent_order() -> list:
    """agent_summary order: busiest first, then by name; ids make it total."""
    return [F.col("total_calls").desc(), F.col("staff_name").asc(), F.col("staff_id").asc_nulls_last(),
            F.col("raw_user_name").asc_nulls_last(), F.col("branch_id").asc_nulls_last(),
            F.col("dm_id").asc_nulls_last()]


def agent_summary(store: CallStore, scope: Scope | None = None, filters: Filters | None = None,
                  ordered: bool = True) -> DataFrame:
    """Per-agent rows, split by raw exported name, branch and manager of the call."""
    rows = name_agent_groups(store, agent_groups(scoped(store.cdr_records, scope, filters)))
    return rows.orderBy(*agent_order()) if ordered else rows


RECORD_COLUMNS = [
    "id", "call_date", "call_time", "hour", "direction", "answered", "duration_secs", "calling_tn",
    "called_tn", "caller_id_name", "raw_user_name", "local_call_id", "remote_call_id", "source_file",
    "staff_id", "staff_name", "branch_id", "branch_name", "dm_id", "dm_name",
]

def newest_first() -> list:
    """Call order of record lists and exports: date, then time text, then id, all descending."""
    return [F.col("call_date").desc_nulls_last(), F.col("call_time").desc_nulls_last(), F.col("id").desc()]


def with_names(store: CallStore, calls: DataFrame) -> DataFrame:
    """Calls with staff, branch and manager names by id (null when unknown)."""
    staff = store.staff.select(F.col("id").alias("staff_id"), F.col("name").alias("staff_name"))
    branches = store.branches.select(F.col("id").alias("branch_id"), F.col("name").alias("branch_name"))
    dms = store.district_managers.select(F.col("id").alias("dm_id"), F.col("name").alias("dm_name"))
    out = lookup_join(calls, staff, "staff_id", "left")
    out = lookup_join(out, branches, "branch_id", "left")
    return lookup_join(out, dms, "dm_id", "left")


def records_page(store: CallStore, scope: Scope | None = None, filters: Filters | None = None) -> DataFrame:
    """One page of live calls, newest first, with names and the total count on every row.

    The page is cut with a top-k (page * page_size rows per partition at most) before any
    name is joined, so the joins see one page of rows.
    """
    f = filters or Filters()
    calls = scoped(store.cdr_records, scope, f)
    page = calls.orderBy(*newest_first()).limit(f.page * f.page_size).offset((f.page - 1) * f.page_size)
    total = calls.agg(F.count(F.lit(1)).alias("total"))
    named = with_names(store, page)
    return attach_scalar(named, total).select(*RECORD_COLUMNS, "total").orderBy(*newest_first())


def inbound_outcomes(store: CallStore, scope: Scope | None = None, filters: Filters | None = None):
    """Outcome counts of live inbound calls, answered-after-disposition transfers included."""
    calls = scoped(store.cdr_records, scope, filters, with_direction=False).filter(inbound())
    after = answered() & F.coalesce(F.lower(F.col("call_result")).contains("extension"), F.lit(False))
    return calls.agg(
        F.count(F.lit(1)).alias("total"), count_if(answered()).alias("answered"),
        count_if(after).alias("after_disposition"), count_if(not_answered()).alias("unanswered"),
    )


def outbound_outcomes(store: CallStore, scope: Scope | None = None, filters: Filters | None = None):
    """Outcome counts of live outbound calls."""
    calls = scoped(store.cdr_records, scope, filters, with_direction=False).filter(outbound())
    return calls.agg(F.count(F.lit(1)).alias("total"), count_if(answered()).alias("answered"),
                     count_if(not_answered()).alias("no_response"))


def longest_call_by_direction(store: CallStore, scope: Scope | None = None, filters: Filters | None = None):
    """The longest live call of each direction (ties to the smallest id)."""
    calls = scoped(store.cdr_records, scope, filters, with_direction=False).filter(inbound() | outbound())
    row = F.struct("direction", "id", "duration_secs", "calling_tn", "called_tn", "call_date", "staff_id", "raw_user_name")
    longest = [F.max_by(row, F.when(F.col("direction") == d, F.struct("duration_secs", -F.col("id")))) for d in DIRECTIONS]
    best = calls.agg(F.array_compact(F.array(*longest)).alias("_best")).select(F.inline("_best"))
    staff = store.staff.select(F.col("id").alias("staff_id"), F.col("name").alias("staff_name"))
    return lookup_join(best, staff, "staff_id", "left").select(
        "direction", "id", "duration_secs", "calling_tn", "called_tn",
        F.date_format("call_date", "yyyy-MM-dd").alias("call_date"), "staff_name", "raw_user_name",
    ).orderBy("direction")


def _talk_time_groups(store: CallStore, calls: DataFrame, key: str, label) -> DataFrame:
    """Per (direction, label): calls, total/avg/max duration and the sorted branch names."""
    per_branch = calls.groupBy("direction", label.alias(key), "branch_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(F.col("duration_secs").cast("long")).alias("total_dur"),
        F.max("duration_secs").alias("max_dur"),
    )
    branches = store.branches.select(F.col("id").alias("branch_id"), F.col("name").alias("_bname"))
    named = lookup_join(per_branch, branches, "branch_id", "left")
    grouped = named.groupBy("direction", key).agg(
        F.sum("calls").alias("calls"),
        F.sum("total_dur").alias("total_dur"),
        F.max("max_dur").alias("max_dur"),
        F.array_sort(F.collect_set("_bname")).alias("_bnames"),
    )
    return grouped.select(
        "direction", key, "calls", "total_dur", avg0(F.col("total_dur"), F.col("calls")).alias("avg_dur"),
        F.col("max_dur").cast("int").alias("max_dur"),
        F.when(F.size("_bnames") > 0, F.array_join("_bnames", ", ")).alias("branches"),
    )


def top_numbers_by_direction(store: CallStore, scope: Scope | None = None, filters: Filters | None = None):
    """Ten external numbers with the most talk time per direction."""
    calls = scoped(store.cdr_records, scope, filters, with_direction=False).filter(inbound() | outbound())
    tn = F.when(inbound(), F.col("calling_tn")).otherwise(F.col("called_tn"))
    calls = calls.filter(tn.isNotNull() & (tn != ""))
    groups = _talk_time_groups(store, calls, "tn", tn)
    order = [F.col("total_dur").desc(), F.col("tn").asc()]
    top = top_k_per_value(groups, "direction", ["Inbound", "Outbound"], 10, order)
    return top.select("direction", F.col("rank").cast("int"), "tn", "calls", "total_dur", "avg_dur", "max_dur",
                      "branches").orderBy("direction", "rank")


def top_agents_by_direction(store: CallStore, scope: Scope | None = None, filters: Filters | None = None):
    """Ten agents (staff name, else raw name, else 'Unmapped') with the most talk time per direction."""
    calls = scoped(store.cdr_records, scope, filters, with_direction=False).filter(inbound() | outbound())
    staff = store.staff.select(F.col("id").alias("staff_id"), F.col("name").alias("_sname"))
    # Label per (staff_id, raw name) pair first: the join then sees aggregated rows.
    pre = calls.groupBy("direction", "staff_id", "raw_user_name", "branch_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("duration_secs").cast("long")).alias("_d"),
        F.max("duration_secs").alias("_m"))
    pre = lookup_join(pre, staff, "staff_id", "left")
    label = F.coalesce(F.col("_sname"), F.col("raw_user_name"), F.lit("Unmapped"))
    per_branch = pre.groupBy("direction", label.alias("agent"), "branch_id").agg(
        F.sum("_n").alias("calls"), F.sum("_d").alias("total_dur"), F.max("_m").alias("max_dur"))
    branches = store.branches.select(F.col("id").alias("branch_id"), F.col("name").alias("_bname"))
    named = lookup_join(per_branch, branches, "branch_id", "left")
    grouped = named.groupBy("direction", "agent").agg(
        F.sum("calls").alias("calls"), F.sum("total_dur").alias("total_dur"), F.max("max_dur").alias("max_dur"),
        F.array_sort(F.collect_set("_bname")).alias("_bnames"))
    groups = grouped.select(
        "direction", "agent", "calls", "total_dur", avg0(F.col("total_dur"), F.col("calls")).alias("avg_dur"),
        F.col("max_dur").cast("int").alias("max_dur"),
        F.when(F.size("_bnames") > 0, F.array_join("_bnames", ", ")).alias("branches"))
    order = [F.col("total_dur").desc(), F.col("agent").asc()]
    top = top_k_per_value(groups, "direction", ["Inbound", "Outbound"], 10, order)
    return top.select("direction", F.col("rank").cast("int"), "agent", "calls", "total_dur", "avg_dur", "max_dur",
                      "branches").orderBy("direction", "rank")


def agent_detail(store: CallStore, scope: Scope | None = None, filters: Filters | None = None):
    """Each staff member's largest agent_summary group (the one the detail page shows)."""
    groups = agent_groups(scoped(store.cdr_records, scope, filters)).filter(F.col("staff_id").isNotNull())
    key = F.struct(
        -F.col("total_calls"),
        F.col("raw_user_name").isNotNull(), F.col("raw_user_name"),
        F.col("branch_id").isNotNull(), F.col("branch_id"),
        F.col("dm_id").isNotNull(), F.col("dm_id"),
    )
    best = groups.groupBy("staff_id").agg(
        F.min_by(F.struct("raw_user_name", "branch_id", "dm_id", "total_calls", "inbound", "outbound",
                          "inbound_missed", "outbound_no_response", "_dur_sum"), key).alias("g"))
    staff = store.staff.select(F.col("id").alias("staff_id"), F.col("name").alias("staff_name"))
    return lookup_join(best.select("staff_id", "g.*"), staff, "staff_id", "left").select(
        "staff_id", "staff_name", "raw_user_name", "branch_id", "dm_id", "total_calls", "inbound", "outbound",
        "inbound_missed", "outbound_no_response", F.col("_dur_sum").alias("total_duration_secs"),
    ).orderBy("staff_id")


def filter_dates(store: CallStore, scope: Scope | None = None) -> DataFrame:
    """Distinct call dates of visible live calls, newest first, as 'YYYY-MM-DD'."""
    calls = scoped(store.cdr_records, scope).filter(F.col("call_date").isNotNull())
    return calls.select("call_date").distinct().orderBy(F.col("call_date").desc()).select(
        F.date_format("call_date", "yyyy-MM-dd").alias("call_date"))


def _used_ids(store: CallStore, column: str, scope: Scope | None) -> DataFrame:
    calls = scoped(store.cdr_records, scope).filter(F.col(column).isNotNull())
    return calls.select(F.col(column).alias("id")).distinct()


def filter_managers(store: CallStore, scope: Scope | None = None) -> DataFrame:
    """District managers that occur on visible live calls, by name."""
    used = _used_ids(store, "dm_id", scope)
    return store.district_managers.join(used, "id", "left_semi").select("id", "name").orderBy("name", "id")


def filter_branches(store: CallStore, scope: Scope | None = None) -> DataFrame:
    """Branches that occur on visible live calls, by id."""
    used = _used_ids(store, "branch_id", scope)
    return store.branches.join(used, "id", "left_semi").select("id", "name", "dm_id").orderBy("id")


def filter_staff(store: CallStore, scope: Scope | None = None) -> DataFrame:
    """Staff members that occur on visible live calls, by name."""
    used = _used_ids(store, "staff_id", scope)
    return store.staff.join(used, "id", "left_semi").select("id", "name", "branch_id", "dm_id").orderBy("name", "id")


def call_search(store: CallStore, search: str, scope: Scope | None = None) -> DataFrame:
    """Every live call where `search` occurs (any case; % and _ are wildcards) in a name,
    number or call id."""
    if not search:
        raise ValueError("search text must not be empty")
    calls = scoped(store.cdr_records, scope, Filters(search=search))
    return calls.select("id", "call_date", "direction", "raw_user_name", "calling_tn", "called_tn").orderBy(
        F.col("call_date").desc_nulls_last(), F.col("id").desc())


# ---------------------------------------------------------------- per-user scope

def user_scopes(store: CallStore) -> DataFrame:
    """Every app user with the branch set and staff id bounding the calls they may see.

    Columns: user_id, role, active, all_branches, allowed_branches, staff_filter, sees_nothing.
    """
    users = store.app_users
    staff = store.staff.select(F.col("id").alias("staff_id"), F.col("branch_id").alias("_own_branch"))
    all_ids = store.branches.agg(F.array_sort(F.collect_list("id")).alias("_all_ids"))
    u = lookup_join(users, staff, "staff_id", "left")
    u = attach_scalar(u, all_ids)
    all_br = F.col("role").isin(*ALL_BRANCH_ROLES)
    allowed = (
        F.when(all_br, F.col("_all_ids"))
        .when(F.col("role") == "district_manager", F.coalesce(F.col("branches_managed"), F.array().cast("array<bigint>")))
        .when(F.col("_own_branch").isNotNull(), F.array(F.col("_own_branch")))
        .otherwise(F.array().cast("array<bigint>"))
    )
    is_staff = F.col("role") == "staff"
    return u.select(
        F.col("id").alias("user_id"), "role", "active", all_br.alias("all_branches"),
        allowed.cast("array<bigint>").alias("allowed_branches"),
        F.when(is_staff, F.col("staff_id")).alias("staff_filter"),
        ((is_staff & F.col("staff_id").isNull()) | (~all_br & ~is_staff & (F.size(allowed) == 0))).alias(
            "sees_nothing"),
    )


def user_scope_resolution(store: CallStore) -> DataFrame:
    return user_scopes(store).drop("active").orderBy("user_id")


def _visible_sums(users: DataFrame, calls: DataFrame, by: list[str]) -> DataFrame:
    """base_counts sums of the calls each user may see.

    One pass over the calls sums them in all, by branch and by staff member; users are joined to
    those sums, never to calls.
    """
    grouped = calls.groupingSets([["branch_id"], ["staff_id"], []], "branch_id", "staff_id").agg(
        F.grouping_id().alias("_set"), *base_counts("total_calls"))
    sums = [c for c in grouped.columns if c not in ("branch_id", "staff_id", "_set")]
    by_branch, by_staff, overall = 1, 2, 3  # bits of the columns that are left out
    key = F.when(F.col("_set") == overall, F.lit(0)).when(F.col("_set") == by_staff, F.col("staff_id")).otherwise(F.col("branch_id"))
    grouped = grouped.select("_set", key.alias("_key"), *sums)

    entry = lambda number, key: F.struct(F.lit(number).cast("long").alias("_set"), key.cast("long").alias("_key"))
    seen = (
        F.when(F.col("sees_nothing"), F.array().cast("array<struct<_set: bigint, _key: bigint>>"))
        .when(F.col("all_branches"), F.array(entry(overall, F.lit(0))))
        .when(F.col("role") == "staff", F.array(entry(by_staff, F.col("staff_filter"))))
        .otherwise(F.transform(F.array_distinct("allowed_branches"), lambda branch: entry(by_branch, branch)))
    )
    wanted = users.select(*by, F.inline(seen))
    return wanted.join(grouped, ["_set", "_key"]).groupBy(*by).agg(*[F.sum(c).alias(c) for c in sums])


def kpis_by_user_scope(store: CallStore) -> DataFrame:
    """The kpis row of every active app user over the live calls that user may see."""
    users = user_scopes(store).filter(F.col("active"))
    calls = live(store.cdr_records)
    visible = _visible_sums(users, calls, ["user_id"])
    rows = users.select("user_id", "role").join(visible, "user_id", "left")
    return kpi_columns(rows, ["user_id", "role"]).select("user_id", "role", *KPI_COLUMNS).orderBy("user_id")


def manager_dashboard(store: CallStore, top_agents: int = 20) -> DataFrame:
    """Each active district manager's view of their branches, as one long table.

    section 'kpis' (one row), 'agent' (top agents by calls), 'branch' (branch table) and
    'hour' (hourly table); `label` names the row's agent, branch or hour and `rank` orders
    rows within a section.
    """
    users = user_scopes(store).filter(F.col("active") & (F.col("role") == "district_manager"))
    pairs = users.select("user_id", F.explode(F.array_distinct("allowed_branches")).alias("branch_id"))
    calls = live(store.cdr_records).filter(F.col("branch_id").isNotNull())

    metric_cols = ["total_calls", "inbound", "outbound", "inbound_missed", "outbound_no_response",
                   "inbound_connect_rate", "outbound_connect_rate", "avg_duration_secs"]

    # One pass over the calls: by agent, by branch and hour, and by branch. The sums are stored, as
    # each section reads its own.
    sets = [AGENT_KEYS, ["branch_id", "hour"], ["branch_id"]]
    grouped = materialize(calls.groupingSets(sets, *AGENT_KEYS, "hour").agg(
        F.grouping("staff_id").alias("_no_agent"), F.grouping("hour").alias("_no_hour"), *base_counts("total_calls")))
    keys = {*AGENT_KEYS, "hour", "_no_agent", "_no_hour"}
    sums = [c for c in grouped.columns if c not in keys]
    per_branch = grouped.filter("_no_agent = 1 and _no_hour = 1").select("branch_id", *sums)
    user_branch = pairs.join(per_branch, "branch_id")

    kp = kpi_columns(users.select("user_id").join(
        user_branch.groupBy("user_id").agg(*[F.sum(c).alias(c) for c in sums]), "user_id", "left"), ["user_id"])
    kp = kp.select("user_id", F.lit("kpis").alias("section"), F.lit(1).alias("rank"),
                   F.lit(None).cast("string").alias("label"), *metric_cols)

    names = branch_names(store)
    br = kpi_columns(user_branch, ["user_id", "branch_id"])
    br = lookup_join(br, names, "branch_id", "left")
    wb = Window.partitionBy("user_id").orderBy(F.col("total_calls").desc(), F.col("branch_name").asc_nulls_last(),
                                               F.col("branch_id"))
    br = br.select("user_id", F.lit("branch").alias("section"), F.row_number().over(wb).alias("rank"),
                   F.coalesce(F.col("branch_name"), F.col("branch_id").cast("string")).alias("label"), *metric_cols)

    per_hour = grouped.filter("_no_hour = 0 and hour is not null").select("branch_id", "hour", *sums)
    hr = pairs.join(per_hour, "branch_id").groupBy("user_id", "hour").agg(
        *[F.sum(c).alias(c) for c in sums])
    hr = kpi_columns(hr, ["user_id", "hour"])
    hr = hr.select("user_id", F.lit("hour").alias("section"), F.col("hour").alias("rank"),
                   F.col("hour").cast("string").alias("label"), *metric_cols)

    groups = grouped.filter("_no_agent = 0").select(*AGENT_KEYS, *sums)
    ag = _named_user_agents(store, pairs.join(groups, "branch_id"))
    wa = Window.partitionBy("user_id").orderBy(*agent_order())
    ag = ag.withColumn("rank", F.row_number().over(wa)).filter(F.col("rank") <= top_agents)
    ag = ag.select("user_id", F.lit("agent").alias("section"), "rank", F.col("staff_name").alias("label"),
                   *metric_cols)
    return kp.unionByName(ag).unionByName(br).unionByName(hr).orderBy("user_id", "section", "rank")


def _named_user_agents(store: CallStore, user_groups: DataFrame) -> DataFrame:
    staff = store.staff.select(F.col("id").alias("staff_id"), F.col("name").alias("_staff_name"))
    named = lookup_join(user_groups, staff, "staff_id", "left")
    return named.select(
        "user_id", *AGENT_KEYS,
        F.coalesce(F.col("_staff_name"), F.col("raw_user_name"), F.lit("Unmapped")).alias("staff_name"),
        "total_calls", "inbound", "outbound", "inbound_missed", "outbound_no_response", *connect_rates(),
        avg1(F.col("_dur_sum"), F.col("total_calls")).alias("avg_duration_secs"),
    )


# ------------------------------------------------------------------ reference SQL
# Plain-SQL statements of what the views above return, for checking them against an
# independent engine (DuckDB) over the same Parquet tables. Rates use exact integer
# arithmetic: round-half-up of 100*a/b to 2 decimals is (20000a + b) // 2b / 100.

def _rate_sql(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) = 0 THEN 0.0 ELSE ((20000 * ({a}) + ({b})) // (2 * ({b}))) / 100.0 END"


def _avg1_sql(s: str, n: str) -> str:
    return f"CASE WHEN ({n}) = 0 THEN 0.0 ELSE sign({s}) * ((20 * abs({s}) + ({n})) // (2 * ({n}))) / 10.0 END"


def _avg0_sql(s: str, n: str) -> str:
    return f"CAST(sign({s}) * ((2 * abs({s}) + ({n})) // (2 * ({n}))) AS INTEGER)"


_KPI_SUMS = """
    count(*) AS total_calls,
    count(*) FILTER (WHERE direction = 'Inbound') AS inbound,
    count(*) FILTER (WHERE direction = 'Outbound') AS outbound,
    count(*) FILTER (WHERE answered) AS answered_n,
    count(*) FILTER (WHERE direction = 'Inbound' AND answered) AS inbound_answered,
    count(*) FILTER (WHERE direction = 'Inbound' AND NOT answered) AS inbound_missed,
    count(*) FILTER (WHERE direction = 'Outbound' AND answered) AS outbound_answered,
    count(*) FILTER (WHERE direction = 'Outbound' AND NOT answered) AS outbound_no_response,
    coalesce(sum(duration_secs), 0) AS dur_sum"""

_KPI_FINISH = f"""
    total_calls, inbound, outbound, inbound_answered, inbound_missed, outbound_answered, outbound_no_response,
    {_rate_sql('answered_n', 'total_calls')} AS answer_rate,
    {_rate_sql('inbound_answered', 'inbound')} AS inbound_connect_rate,
    {_rate_sql('outbound_answered', 'outbound')} AS outbound_connect_rate,
    {_avg1_sql('dur_sum', 'total_calls')} AS avg_duration_secs,
    dur_sum AS total_duration_secs"""

KPIS_SQL = f"SELECT {_KPI_FINISH} FROM (SELECT {_KPI_SUMS} FROM cdr_records WHERE deleted_at IS NULL) s"

KPIS_SPRING_MISSED_SQL = f"""SELECT {_KPI_FINISH} FROM (SELECT {_KPI_SUMS} FROM cdr_records
WHERE deleted_at IS NULL AND call_date >= DATE '2026-03-01' AND call_date <= DATE '2026-05-31'
  AND direction = 'Inbound' AND NOT answered) s"""

DAILY_VOLUME_SQL = f"""SELECT call_date, total_calls AS total, inbound, outbound, answered_n AS answered,
  inbound_answered, inbound_missed, outbound_answered, outbound_no_response,
  {_avg1_sql('dur_sum', 'total_calls')} AS avg_duration_secs
FROM (SELECT call_date, {_KPI_SUMS} FROM cdr_records WHERE deleted_at IS NULL GROUP BY call_date) s
ORDER BY call_date NULLS LAST"""

HOURLY_VOLUME_SQL = """SELECT hour, count(*) AS calls,
  count(*) FILTER (WHERE direction = 'Inbound') AS inbound,
  count(*) FILTER (WHERE direction = 'Inbound' AND NOT answered) AS inbound_missed,
  count(DISTINCT staff_id) AS active_staff
FROM cdr_records WHERE deleted_at IS NULL AND hour IS NOT NULL GROUP BY hour ORDER BY hour"""

DURATION_DISTRIBUTION_SQL = """SELECT call_date,
  count(*) FILTER (WHERE duration_secs < 1200) AS under_20,
  count(*) FILTER (WHERE duration_secs >= 1200 AND duration_secs < 1800) AS m20_30,
  count(*) FILTER (WHERE duration_secs >= 1800 AND duration_secs < 2400) AS m30_40,
  count(*) FILTER (WHERE duration_secs >= 2400 AND duration_secs < 3000) AS m40_50,
  count(*) FILTER (WHERE duration_secs >= 3000) AS m50_plus
FROM cdr_records WHERE deleted_at IS NULL AND answered AND call_date IS NOT NULL
GROUP BY call_date ORDER BY call_date"""

CALL_HEATMAP_SQL = """SELECT call_date, hour, count(*) AS calls FROM cdr_records
WHERE deleted_at IS NULL AND call_date IS NOT NULL AND hour IS NOT NULL
GROUP BY call_date, hour ORDER BY call_date, hour"""

BRANCH_SUMMARY_SQL = f"""SELECT s.branch_id, b.name AS branch_name, d.name AS dm_name, total_calls AS total,
  inbound, outbound, inbound_answered, inbound_missed, outbound_answered, outbound_no_response,
  {_rate_sql('inbound_answered', 'inbound')} AS inbound_connect_rate,
  {_rate_sql('outbound_answered', 'outbound')} AS outbound_connect_rate,
  {_avg1_sql('dur_sum', 'total_calls')} AS avg_duration_secs
FROM (SELECT branch_id, {_KPI_SUMS} FROM cdr_records WHERE deleted_at IS NULL GROUP BY branch_id) s
LEFT JOIN branches b ON b.id = s.branch_id LEFT JOIN district_managers d ON d.id = b.dm_id
ORDER BY total DESC, branch_name ASC NULLS LAST, s.branch_id"""

AGENT_SUMMARY_SQL = f"""SELECT g.staff_id, g.raw_user_name, coalesce(st.name, g.raw_user_name, 'Unmapped') AS staff_name,
  g.branch_id, b.name AS branch_name, g.dm_id, d.name AS dm_name, total_calls, inbound, outbound,
  inbound_answered, inbound_missed, outbound_answered, outbound_no_response,
  {_rate_sql('inbound_answered', 'inbound')} AS inbound_connect_rate,
  {_rate_sql('outbound_answered', 'outbound')} AS outbound_connect_rate,
  {_avg1_sql('dur_sum', 'total_calls')} AS avg_duration_secs, dur_sum AS total_duration_secs
FROM (SELECT staff_id, raw_user_name, branch_id, dm_id, {_KPI_SUMS} FROM cdr_records WHERE deleted_at IS NULL
      GROUP BY staff_id, raw_user_name, branch_id, dm_id) g
LEFT JOIN staff st ON st.id = g.staff_id LEFT JOIN branches b ON b.id = g.branch_id
LEFT JOIN district_managers d ON d.id = g.dm_id
ORDER BY total_calls DESC, staff_name"""

_NAMED_CALLS = """SELECT c.id, c.call_date, c.call_time, c.hour, c.direction, c.answered, c.duration_secs,
  c.calling_tn, c.called_tn, c.caller_id_name, c.raw_user_name, c.local_call_id, c.remote_call_id,
  c.source_file, c.staff_id, st.name AS staff_name, c.branch_id, b.name AS branch_name, c.dm_id,
  d.name AS dm_name
FROM cdr_records c LEFT JOIN staff st ON st.id = c.staff_id LEFT JOIN branches b ON b.id = c.branch_id
LEFT JOIN district_managers d ON d.id = c.dm_id WHERE c.deleted_at IS NULL"""

NAMED_LIVE_CALLS_SQL = _NAMED_CALLS + " ORDER BY c.call_date DESC NULLS LAST, c.call_time DESC NULLS LAST, c.id DESC"

RECORDS_FIRST_PAGE_SQL = f"""SELECT *, (SELECT count(*) FROM cdr_records WHERE deleted_at IS NULL) AS total
FROM ({_NAMED_CALLS} ORDER BY c.call_date DESC NULLS LAST, c.call_time DESC NULLS LAST, c.id DESC LIMIT 50) p
ORDER BY call_date DESC NULLS LAST, call_time DESC NULLS LAST, id DESC"""

INBOUND_OUTCOMES_SQL = """SELECT count(*) AS total, count(*) FILTER (WHERE answered) AS answered,
  count(*) FILTER (WHERE answered AND lower(call_result) LIKE '%extension%') AS after_disposition,
  count(*) FILTER (WHERE NOT answered) AS unanswered
FROM cdr_records WHERE deleted_at IS NULL AND direction = 'Inbound'"""

OUTBOUND_OUTCOMES_SQL = """SELECT count(*) AS total, count(*) FILTER (WHERE answered) AS answered,
  count(*) FILTER (WHERE NOT answered) AS no_response
FROM cdr_records WHERE deleted_at IS NULL AND direction = 'Outbound'"""

LONGEST_CALL_BY_DIRECTION_SQL = """SELECT direction, id, duration_secs, calling_tn, called_tn,
  strftime(call_date, '%Y-%m-%d') AS call_date, staff_name, raw_user_name FROM (
  SELECT c.*, st.name AS staff_name,
    row_number() OVER (PARTITION BY c.direction ORDER BY c.duration_secs DESC, c.id) AS rn
  FROM cdr_records c LEFT JOIN staff st ON st.id = c.staff_id
  WHERE c.deleted_at IS NULL AND c.direction IN ('Inbound', 'Outbound')) x
WHERE rn = 1 ORDER BY direction"""

TOP_NUMBERS_BY_DIRECTION_SQL = f"""WITH c AS (
  SELECT c.direction, CASE WHEN c.direction = 'Inbound' THEN c.calling_tn ELSE c.called_tn END AS tn,
    c.duration_secs, b.name AS bname
  FROM cdr_records c LEFT JOIN branches b ON b.id = c.branch_id
  WHERE c.deleted_at IS NULL AND c.direction IN ('Inbound', 'Outbound')),
g AS (SELECT direction, tn, count(*) AS calls, sum(duration_secs) AS total_dur,
    max(duration_secs) AS max_dur,
    string_agg(DISTINCT bname, ', ' ORDER BY bname) AS branches
  FROM c WHERE tn IS NOT NULL AND tn <> '' GROUP BY direction, tn),
r AS (SELECT *, row_number() OVER (PARTITION BY direction ORDER BY total_dur DESC, tn) AS rank FROM g)
SELECT direction, CAST(rank AS INTEGER) AS rank, tn, calls, total_dur, {_avg0_sql('total_dur', 'calls')} AS avg_dur,
  max_dur, branches FROM r WHERE rank <= 10 ORDER BY direction, rank"""

TOP_AGENTS_BY_DIRECTION_SQL = f"""WITH c AS (
  SELECT c.direction, coalesce(st.name, c.raw_user_name, 'Unmapped') AS agent, c.duration_secs, b.name AS bname
  FROM cdr_records c LEFT JOIN staff st ON st.id = c.staff_id LEFT JOIN branches b ON b.id = c.branch_id
  WHERE c.deleted_at IS NULL AND c.direction IN ('Inbound', 'Outbound')),
g AS (SELECT direction, agent, count(*) AS calls, sum(duration_secs) AS total_dur, max(duration_secs) AS max_dur,
    string_agg(DISTINCT bname, ', ' ORDER BY bname) AS branches FROM c GROUP BY direction, agent),
r AS (SELECT *, row_number() OVER (PARTITION BY direction ORDER BY total_dur DESC, agent) AS rank FROM g)
SELECT direction, CAST(rank AS INTEGER) AS rank, agent, calls, total_dur, {_avg0_sql('total_dur', 'calls')} AS avg_dur,
  max_dur, branches FROM r WHERE rank <= 10 ORDER BY direction, rank"""

AGENT_DETAIL_SQL = f"""WITH g AS (SELECT staff_id, raw_user_name, branch_id, dm_id, {_KPI_SUMS}
  FROM cdr_records WHERE deleted_at IS NULL AND staff_id IS NOT NULL GROUP BY staff_id, raw_user_name, branch_id, dm_id),
r AS (SELECT *, row_number() OVER (PARTITION BY staff_id ORDER BY total_calls DESC, raw_user_name NULLS FIRST,
  branch_id NULLS FIRST, dm_id NULLS FIRST) AS rn FROM g)
SELECT r.staff_id, st.name AS staff_name, r.raw_user_name, r.branch_id, r.dm_id, total_calls, inbound, outbound,
  inbound_missed, outbound_no_response, dur_sum AS total_duration_secs
FROM r LEFT JOIN staff st ON st.id = r.staff_id WHERE rn = 1 ORDER BY r.staff_id"""

FILTER_DATES_SQL = """SELECT strftime(call_date, '%Y-%m-%d') AS call_date FROM (SELECT DISTINCT call_date
FROM cdr_records WHERE deleted_at IS NULL AND call_date IS NOT NULL) d ORDER BY 1 DESC"""

FILTER_MANAGERS_SQL = """SELECT id, name FROM district_managers WHERE id IN
(SELECT dm_id FROM cdr_records WHERE deleted_at IS NULL) ORDER BY name, id"""

FILTER_BRANCHES_SQL = """SELECT id, name, dm_id FROM branches WHERE id IN
(SELECT branch_id FROM cdr_records WHERE deleted_at IS NULL) ORDER BY id"""

FILTER_STAFF_SQL = """SELECT id, name, branch_id, dm_id FROM staff WHERE id IN
(SELECT staff_id FROM cdr_records WHERE deleted_at IS NULL) ORDER BY name, id"""

CALL_SEARCH_MAIN_SQL = """SELECT id, call_date, direction, raw_user_name, calling_tn, called_tn FROM cdr_records
WHERE deleted_at IS NULL AND (raw_user_name ILIKE '%main%' OR calling_tn ILIKE '%main%' OR called_tn ILIKE '%main%'
  OR caller_id_name ILIKE '%main%' OR local_call_id ILIKE '%main%' OR remote_call_id ILIKE '%main%')
ORDER BY call_date DESC NULLS LAST, id DESC"""

_SCOPES_SQL = """WITH u AS (
  SELECT a.*, st.branch_id AS own_branch,
    a.role IN ('superadmin', 'executive', 'viewer') AS all_branches
  FROM app_users a LEFT JOIN staff st ON st.id = a.staff_id),
s AS (SELECT id AS user_id, role, active, all_branches,
  CASE WHEN all_branches THEN (SELECT list(id ORDER BY id) FROM branches)
       WHEN role = 'district_manager' THEN branches_managed
       WHEN own_branch IS NOT NULL THEN [own_branch]
       ELSE CAST([] AS BIGINT[]) END AS allowed_branches,
  CASE WHEN role = 'staff' THEN staff_id END AS staff_filter
  FROM u)"""

USER_SCOPE_RESOLUTION_SQL = _SCOPES_SQL + """
SELECT user_id, role, all_branches, allowed_branches, staff_filter,
  (role = 'staff' AND staff_filter IS NULL)
  OR (NOT all_branches AND role <> 'staff' AND len(allowed_branches) = 0) AS sees_nothing
FROM s ORDER BY user_id"""

KPIS_BY_USER_SCOPE_SQL = _SCOPES_SQL + f"""
, v AS (SELECT s.user_id, c.* FROM s JOIN cdr_records c ON c.deleted_at IS NULL AND (
    (s.all_branches)
    OR (s.role = 'staff' AND c.staff_id = s.staff_filter)
    OR (NOT s.all_branches AND s.role <> 'staff' AND list_contains(s.allowed_branches, c.branch_id)))
  WHERE s.active),
k AS (SELECT user_id, {_KPI_SUMS} FROM v GROUP BY user_id)
SELECT s.user_id, s.role,
  coalesce(total_calls, 0) AS total_calls, coalesce(inbound, 0) AS inbound, coalesce(outbound, 0) AS outbound,
  coalesce(inbound_answered, 0) AS inbound_answered, coalesce(inbound_missed, 0) AS inbound_missed,
  coalesce(outbound_answered, 0) AS outbound_answered, coalesce(outbound_no_response, 0) AS outbound_no_response,
  coalesce({_rate_sql('answered_n', 'total_calls')}, 0.0) AS answer_rate,
  coalesce({_rate_sql('inbound_answered', 'inbound')}, 0.0) AS inbound_connect_rate,
  coalesce({_rate_sql('outbound_answered', 'outbound')}, 0.0) AS outbound_connect_rate,
  coalesce({_avg1_sql('dur_sum', 'total_calls')}, 0.0) AS avg_duration_secs,
  coalesce(dur_sum, 0) AS total_duration_secs
FROM s LEFT JOIN k ON k.user_id = s.user_id WHERE s.active ORDER BY s.user_id"""
