"""Matching stored calls that have no agent against the current roster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.functions.text import norm
from switchyard.operators import resolve as rs
from switchyard.operators.joins import derived_hint, lookup_join
from switchyard.operators.shape import attach_scalar
from switchyard.plans.ingest import _norm_sql
from switchyard.plans.maintenance import months_of
from switchyard.session import materialize
from switchyard.sources.published import Change, PublishedStore
from switchyard.sources.store_writer import write_table
from switchyard.sources.tables import CDR_COLUMNS, CallStore

# Names like HG-Oakvale stand for a branch; HG-Seat... and HG-Hunt... may still lead to an agent.
BRANCH_NAME_PATTERN = "(?i)^hg-(?!seat|hunt)"


def is_open():
    """Live calls without an agent whose name does not stand for a branch."""
    branch_name = F.coalesce(F.col("raw_user_name").rlike(BRANCH_NAME_PATTERN), F.lit(False))
    return F.col("deleted_at").isNull() & F.col("staff_id").isNull() & ~branch_name


def match_open_calls(store: CallStore) -> DataFrame:
    """Every open call with the agent found for it: _staff, _branch, _dm and matched_by, all null
    (ids: the call's own) where no rule finds one.

    The rules run in this order: the hunt group, the agent's name, an alias, the extension at
    the end of the staff-side number, a numbered seat. Names are looked up once each; calls
    meet only broadcast tables, so a name that many calls share is never gathered in one task.
    """
    c, staff, branches = F.col, store.staff, store.branches
    calls = store.cdr_records.filter(is_open())
    roster = derived_hint(staff, branches)
    names = materialize(calls.select("raw_user_name").distinct().filter(norm(c("raw_user_name")) != ""))
    found = rs.with_name_match(names, c("raw_user_name"), rs.name_keys(staff), rs.alias_keys(staff), roster)
    found = attach_scalar(attach_scalar(found, rs.hunt_targets(staff, branches)), rs.override_target(branches))
    seats = rs.numbered_positions(names, "raw_user_name", staff, branches, roster)
    found = found.join(seats.select("raw_user_name", c("staff_id").alias("_seat")), "raw_user_name", "left")
    forced = rs.has_override(c("raw_user_name"))
    found = found.select(
        "raw_user_name", "_by_name", "_by_alias", "_seat",
        F.when(rs.is_hunt_name(c("raw_user_name")), c("hunt_staff_id")).alias("_hunt"),
        F.when(forced, c("o_branch")).alias("_o_branch"), F.when(forced, c("o_dm")).alias("_o_dm"))
    calls = lookup_join(calls, found, "raw_user_name", "left")
    staff_side = F.when(c("direction") == "Inbound", c("called_tn")).otherwise(c("calling_tn"))
    calls = rs.with_suffix_match(calls, staff_side, "_extension", rs.suffix_keys(staff), roster)
    rules = {"hunt": "_hunt", "name": "_by_name", "alias": "_by_alias", "extension": "_extension", "position": "_seat"}
    calls = calls.withColumns({
        "_staff": F.coalesce(*rules.values()),
        "matched_by": F.coalesce(*(F.when(c(column).isNotNull(), F.lit(rule)) for rule, column in rules.items())),
    })
    homes = staff.select(c("id").alias("_staff"), c("branch_id").alias("_s_branch"), c("dm_id").alias("_s_dm"))
    matched = c("matched_by").isNotNull()
    return calls.join(roster(homes), "_staff", "left").select(
        *CDR_COLUMNS, "_staff", "matched_by",
        F.when(matched, F.coalesce("_o_branch", "_s_branch", "branch_id")).otherwise(c("branch_id")).alias("_branch"),
        F.when(matched, F.coalesce("_o_dm", "_s_dm", "dm_id")).otherwise(c("dm_id")).alias("_dm"))


def reresolve_stored_calls(store: CallStore, out_dir: str) -> DataFrame:
    """Write cdr_records with the agents found to out_dir and return the calls that gained one.

    Run on the written table it finds nothing more. Other calls are copied as they are,
    without a shuffle.
    """
    matched = match_open_calls(store)
    new_ids = {"staff_id": "_staff", "branch_id": "_branch", "dm_id": "_dm"}
    rewritten = matched.select(*(F.col(new_ids.get(name, name)).alias(name) for name in CDR_COLUMNS))
    write_table(store.cdr_records.filter(~is_open()).select(*CDR_COLUMNS).unionByName(rewritten), out_dir, "cdr_records")
    return matched.filter(F.col("matched_by").isNotNull()).select(
        "id", F.col("_staff").alias("staff_id"), F.col("_branch").alias("branch_id"), F.col("_dm").alias("dm_id"),
        "matched_by")


def publish_rematch(store: PublishedStore) -> DataFrame:
    """Give open calls of a published store the agents found and return the calls that gained one.

    Calls are matched once; only the months of those that gained an agent are written.
    """
    found = materialize(match_open_calls(store).filter(F.col("matched_by").isNotNull()).select(
        "id", "call_date", F.col("_staff").alias("staff_id"), F.col("_branch").alias("branch_id"),
        F.col("_dm").alias("dm_id"), "matched_by"))
    new_ids = {"staff_id": "_staff", "branch_id": "_branch", "dm_id": "_dm"}
    gained = found.select("id", F.lit(True).alias("_gained"), *(F.col(name).alias(new) for name, new in new_ids.items()))
    calls = lookup_join(store.cdr_records, gained, "id").withColumns(
        {name: F.when(F.col("_gained"), F.col(new)).otherwise(F.col(name)) for name, new in new_ids.items()})
    change = Change(store)
    change.replace_months(calls, months_of(found))
    change.publish()
    return found.drop("call_date")


# Calls without an agent and their first match by name or alias, for checking on another engine.
MATCHED_BY_NAME_SQL = f"""WITH k AS (SELECT {_norm_sql('name')} AS k, min(id) AS sid FROM staff WHERE active GROUP BY 1),
a AS (SELECT {_norm_sql('alias')} AS k, min(id) AS sid
    FROM (SELECT id, unnest(cdr_aliases) AS alias FROM staff WHERE active) GROUP BY 1)
SELECT c.id, coalesce(k.sid, a.sid) AS staff_id, CASE WHEN k.sid IS NOT NULL THEN 'name' ELSE 'alias' END AS matched_by
FROM cdr_records c LEFT JOIN k ON k.k = {_norm_sql('raw_user_name')} LEFT JOIN a ON a.k = {_norm_sql('raw_user_name')}
WHERE c.deleted_at IS NULL AND c.staff_id IS NULL AND {_norm_sql('raw_user_name')} <> ''
  AND NOT regexp_matches(lower(trim(raw_user_name)), '^(hunt|hg)') AND coalesce(k.sid, a.sid) IS NOT NULL"""
