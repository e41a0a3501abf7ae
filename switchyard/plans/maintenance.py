"""Data maintenance: deleting a load batch into an archive, and remapping raw agent names.

Both plan new contents of the affected tables: the calls that stay, the archive rows, the
remaining issues and ledger rows, and an audit row. In a published store (`sources.published`)
only the months of the affected calls are written, and all tables change together; elsewhere
whole new tables are written to another folder.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.operators.calls import live
from switchyard.operators.joins import lookup_join
from switchyard.operators.shape import attach_scalar
from switchyard.plans.rollups import ROLLUP, begin_rollup, correct_rollup, rollup_differences
from switchyard.sources.layout import call_month
from switchyard.sources.published import Change, PublishedStore
from switchyard.sources.store_writer import write_table
from switchyard.sources.tables import CDR_COLUMNS, CallStore


@dataclass
class BatchDeletion:
    archived: DataFrame
    cdr_records: DataFrame
    ingestion_issues: DataFrame
    ingestion_batches: DataFrame
    deletion_log: DataFrame


def delete_batch(store: CallStore, batch_id: str, user: str, run_time: datetime | None = None) -> BatchDeletion:
    """Plan the deletion of one load batch.

    Every call of the batch (deleted or not) moves to the archive with the deleting user and
    one run time; the batch's issues and ledger row go; one audit row is appended, also when
    the batch is unknown or already deleted (then with 0 rows archived).
    """
    when = run_time or datetime.now(timezone.utc)
    stamp = F.lit(when).cast("timestamp")
    cdr = store.cdr_records
    archived = cdr.filter(F.col("batch_id") == batch_id).select(
        *CDR_COLUMNS, F.lit(user).alias("archived_by"), stamp.alias("archived_at"))
    kept = cdr.filter(F.col("batch_id").isNull() | (F.col("batch_id") != batch_id))
    issues = store.ingestion_issues.filter(F.col("batch_id").isNull() | (F.col("batch_id") != batch_id))
    batches = store.ingestion_batches
    remaining = batches.filter(F.col("id") != batch_id)
    the_batch = batches.filter(F.col("id") == batch_id).agg(
        F.first("file_name", ignorenulls=True).alias("file_name"), F.first("kind", ignorenulls=True).alias("kind"))
    counted = archived.agg(F.count(F.lit(1)).cast("int").alias("rows_archived"))
    next_id = store.deletion_log.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("id"))
    row = attach_scalar(attach_scalar(next_id, the_batch), counted).select(
        F.col("id").cast("long").alias("id"), F.lit(batch_id).alias("batch_id"), "file_name", "kind", "rows_archived",
        F.lit(user).alias("deleted_by"), stamp.alias("deleted_at"))
    log = store.deletion_log.unionByName(row.select(*store.deletion_log.columns))
    return BatchDeletion(archived, kept, issues, remaining, log)


def apply_batch_deletion(plan: BatchDeletion, out_dir: str) -> DataFrame:
    """Write the archive and the new table versions to out_dir; return the archived rows."""
    archived = write_table(plan.archived, out_dir, "cdr_records_archive")
    write_table(plan.cdr_records, out_dir, "cdr_records")
    write_table(plan.ingestion_issues, out_dir, "ingestion_issues")
    write_table(plan.ingestion_batches, out_dir, "ingestion_batches")
    write_table(plan.deletion_log, out_dir, "deletion_log")
    return archived


def months_of(calls: DataFrame) -> list[str | None]:
    """The call months that occur in calls."""
    return [row[0] for row in calls.select(call_month(F.col("call_date"))).distinct().collect()]


def publish_batch_deletion(store: PublishedStore, batch_id: str, user: str,
                           run_time: datetime | None = None) -> DataFrame:
    """Delete a load batch from a published store and return the archived calls."""
    plan = delete_batch(store, batch_id, user, run_time)
    change = Change(store)
    change.append("cdr_records_archive", plan.archived)
    change.replace_months(plan.cdr_records, months_of(plan.archived), dealt=True)
    for name in ("ingestion_issues", "ingestion_batches", "deletion_log"):
        change.replace(name, getattr(plan, name))
    correct_rollup(change, removed=plan.archived)
    change.publish()
    return plan.archived


def largest_batch(store: CallStore) -> str | None:
    """The batch id with the most stored calls (ties: smallest id)."""
    top = store.cdr_records.filter(F.col("batch_id").isNotNull()).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "batch_id").limit(1).collect()
    return top[0]["batch_id"] if top else None


@dataclass
class Remap:
    """calls: the re-pointed calls with their new ids; before, after: the same calls as they were
    stored and as they will be."""

    calls: DataFrame
    before: DataFrame
    after: DataFrame
    cdr_records: DataFrame
    staff: DataFrame
    ingestion_issues: DataFrame


def remap_unmapped_names(store: CallStore) -> Remap:
    """Attach requested raw names to a branch's staff and re-point their unresolved calls.

    Requests are taken in request_id order; names match exactly. For each (name, branch) the
    staff member is the lowest-id staff of the branch whose name or an alias equals the name,
    else a new active staff row created once. A name's calls (live, lacking staff or branch)
    go to its earliest request. Matched staff gain the name as alias and become active; the
    name's unmapped-user issues are dropped.
    """
    branches = store.branches.select(F.col("id").alias("branch_id"), F.col("dm_id").alias("branch_dm"))
    reqs = store.remap_requests.filter(F.col("raw_user_name").isNotNull() & (F.col("raw_user_name") != ""))
    reqs = reqs.join(branches, "branch_id", "inner")
    pairs = reqs.groupBy(F.col("raw_user_name").alias("name"), "branch_id").agg(
        F.min("request_id").alias("first_request"), F.first("branch_dm").alias("branch_dm"))

    staff = store.staff
    known = staff.select("id", "branch_id", F.explode(F.array_union(F.array("name"), F.coalesce(
        "cdr_aliases", F.array().cast("array<string>")))).alias("name")).groupBy("branch_id", "name").agg(
        F.min("id").alias("match_id"))
    pairs = pairs.join(known, ["branch_id", "name"], "left")
    base = staff.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    w = Window.orderBy("first_request", "name", "branch_id")
    fresh = pairs.filter(F.col("match_id").isNull()).withColumn("_n", F.row_number().over(w))
    fresh = attach_scalar(fresh, base).select("name", "branch_id", (F.col("_base") + F.col("_n")).alias("new_id"))
    pairs = pairs.join(fresh, ["name", "branch_id"], "left").withColumn(
        "staff_id", F.coalesce("match_id", "new_id"))

    decided = pairs.groupBy("name").agg(F.min_by(F.struct("staff_id", "branch_id", "branch_dm"),
                                                  "first_request").alias("d")).select(
        F.col("name").alias("raw_user_name"), F.col("d.staff_id").alias("_new_staff"),
        F.col("d.branch_id").alias("_new_branch"), F.col("d.branch_dm").alias("_new_dm"))
    cdr = store.cdr_records
    unresolved = F.col("deleted_at").isNull() & (F.col("staff_id").isNull() | F.col("branch_id").isNull())
    targets = lookup_join(cdr, decided, "raw_user_name", "left")
    hit = unresolved & F.col("_new_staff").isNotNull()
    replaced = {"staff_id": "_new_staff", "branch_id": "_new_branch", "dm_id": "_new_dm"}
    rewritten = targets.select(*[
        F.when(hit, F.col(replaced[c])).otherwise(F.col(c)).alias(c) if c in replaced else F.col(c)
        for c in cdr.columns])
    found = live(cdr).join(decided, "raw_user_name", "inner").filter(
        F.col("staff_id").isNull() | F.col("branch_id").isNull())
    calls = found.select(
        "id", "raw_user_name", F.col("_new_staff").alias("staff_id"), F.col("_new_branch").alias("branch_id"),
        F.col("_new_dm").alias("dm_id"))

    added = pairs.groupBy(F.col("staff_id").alias("id")).agg(F.collect_set("name").alias("_names"))
    updated = staff.join(added, "id", "left").select(
        "id", "name", "username", "extension", "branch_id", "dm_id",
        F.when(F.col("_names").isNotNull(), F.lit(True)).otherwise(F.col("active")).alias("active"),
        F.when(F.col("_names").isNotNull(), F.array_distinct(F.concat(
            F.coalesce("cdr_aliases", F.array().cast("array<string>")), F.array_sort("_names")))).otherwise(
            F.col("cdr_aliases")).alias("cdr_aliases"),
        "created_at", F.when(F.col("_names").isNotNull(), F.current_timestamp()).otherwise(
            F.col("updated_at")).alias("updated_at"))
    created = pairs.filter(F.col("new_id").isNotNull()).select(
        F.col("new_id").alias("id"), "name", F.lit(None).cast("string").alias("username"),
        F.lit(None).cast("string").alias("extension"), "branch_id", F.col("branch_dm").alias("dm_id"),
        F.lit(True).alias("active"), F.array("name").alias("cdr_aliases"), F.current_timestamp().alias("created_at"),
        F.current_timestamp().alias("updated_at"))
    new_staff = updated.unionByName(created.select(*updated.columns))

    used = pairs.select(F.col("name").alias("raw_user")).distinct()
    issues = store.ingestion_issues
    dropped = issues.filter(F.col("issue_type") == "unmapped_cdr_user").join(used, "raw_user", "left_semi")
    kept_issues = issues.join(dropped.select("id"), "id", "left_anti")
    repointed = found.withColumns({name: F.col(new) for name, new in replaced.items()})
    return Remap(calls=calls.orderBy("id"), before=found, after=repointed, cdr_records=rewritten,
                 staff=new_staff, ingestion_issues=kept_issues)


def apply_remap(plan: Remap, out_dir: str) -> DataFrame:
    """Write the remapped calls, staff and issues to out_dir; return the re-pointed calls."""
    write_table(plan.staff, out_dir, "staff")
    write_table(plan.cdr_records, out_dir, "cdr_records")
    write_table(plan.ingestion_issues, out_dir, "ingestion_issues")
    return plan.calls


def publish_remap(store: PublishedStore) -> DataFrame:
    """Remap the requested names in a published store and return the re-pointed calls."""
    plan, change = remap_unmapped_names(store), Change(store)
    change.replace_months(plan.cdr_records, months_of(plan.before), dealt=True)
    change.replace("staff", plan.staff)
    change.replace("ingestion_issues", plan.ingestion_issues)
    correct_rollup(change, removed=plan.before, added=plan.after)
    change.publish()
    return plan.calls


def maintain_call_rollup(store: PublishedStore, user: str, batch_id: str | None = None) -> DataFrame:
    """Remap the requested names, delete a load batch (by default the one with the smallest id), and
    return what both changed in the stored rollup."""
    if ROLLUP not in store.folders:
        store = begin_rollup(store)
    if batch_id is None:
        batch_id = store.cdr_records.agg(F.min("batch_id")).first()[0]
    publish_remap(store)
    publish_batch_deletion(PublishedStore(store.spark, store.base_dir), batch_id or "", user)
    return rollup_differences(store.table(ROLLUP), PublishedStore(store.spark, store.base_dir).table(ROLLUP))


# ------------------------------------------------------------------ reference SQL

REMAP_UNMAPPED_NAMES_SQL = """WITH req AS (SELECT r.request_id, r.raw_user_name AS name, r.branch_id, b.dm_id
    FROM remap_requests r JOIN branches b ON b.id = r.branch_id
    WHERE r.raw_user_name IS NOT NULL AND r.raw_user_name <> ''),
pairs AS (SELECT name, branch_id, min(request_id) AS first_req, any_value(dm_id) AS dm FROM req GROUP BY name, branch_id),
known AS (SELECT branch_id, name, min(id) AS mid FROM (SELECT id, branch_id,
    unnest(list_concat([name], coalesce(cdr_aliases, CAST([] AS VARCHAR[])))) AS name FROM staff) GROUP BY branch_id, name),
p2 AS (SELECT pairs.*, known.mid FROM pairs LEFT JOIN known ON known.branch_id = pairs.branch_id AND known.name = pairs.name),
base AS (SELECT coalesce(max(id), 0) AS b FROM staff),
fresh AS (SELECT p2.name, p2.branch_id, base.b + row_number() OVER (ORDER BY first_req, p2.name, p2.branch_id) AS nid
    FROM p2, base WHERE p2.mid IS NULL),
p3 AS (SELECT p2.*, coalesce(p2.mid, fresh.nid) AS sid FROM p2
    LEFT JOIN fresh ON fresh.name = p2.name AND fresh.branch_id = p2.branch_id),
d AS (SELECT name, arg_min(sid, first_req) AS sid, arg_min(branch_id, first_req) AS bid, arg_min(dm, first_req) AS dm
    FROM p3 GROUP BY name)
SELECT c.id, c.raw_user_name, d.sid AS staff_id, d.bid AS branch_id, d.dm AS dm_id
FROM cdr_records c JOIN d ON d.name = c.raw_user_name
WHERE c.deleted_at IS NULL AND (c.staff_id IS NULL OR c.branch_id IS NULL) ORDER BY c.id"""
