"""User accounts and roster flags: links to staff, a stored user list, deactivations, roster ledger.

The functions that change a store write their tables and the rows they refuse as one new version
of it, and return a report. Run again, they change nothing more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.functions.text import trim_text
from switchyard.operators.joins import lookup_join
from switchyard.operators.shape import attach_scalar
from switchyard.plans.ingest import batch_ids
from switchyard.plans.mapping import usable_files
from switchyard.plans.uploads import mapping_row_validation
from switchyard.session import materialize
from switchyard.sources.published import Change, PublishedStore
from switchyard.sources.tables import CallStore
from switchyard.sources.uploads import distinct_rows, file_gate, required_columns, row_payloads

ROLES = ("superadmin", "executive", "district_manager", "staff", "viewer")


def user_staff_link(store: CallStore) -> DataFrame:
    """Each account's staff member: the stored id, else the active staff member of that name."""
    name = lambda c: F.lower(F.trim(c))
    staff = store.staff.filter("active").groupBy(name("name").alias("_name")).agg(F.min("id").alias("name_staff_id"))
    users = store.app_users.withColumn("_name", F.when(F.trim("name") != "", name("name")))
    return lookup_join(users, staff, "_name").select(
        F.col("id").alias("user_id"), F.coalesce("staff_id", "name_staff_id").alias("staff_id"), "name_staff_id")


def listed_users(store: CallStore) -> DataFrame:
    """The entries of the stored JSON user list: entry_id, the fields of an account, active, and ok.

    ok is false for entries that are no object or lack a non-blank text for name, username or a
    known role. Only the value false makes an entry inactive, not a text or number like it. No
    password is read.
    """
    entry = F.try_parse_json("entry")
    type_of = lambda key: F.schema_of_variant(F.try_variant_get(entry, f"$.{key}", "variant"))
    text = lambda key: F.when(type_of(key) == "STRING", F.try_variant_get(entry, f"$.{key}", "string"))
    listed = store.user_list.select(
        "entry_id", text("name").alias("name"), text("username").alias("username"), text("role").alias("role"),
        F.coalesce(F.try_variant_get(entry, "$.branches_managed", "array<bigint>"),
                   F.array().cast("array<bigint>")).alias("branches_managed"),
        F.coalesce((type_of("active") != "BOOLEAN") | F.try_variant_get(entry, "$.active", "boolean"), F.lit(True)).alias("active"))
    ok = (trim_text("name") != "") & (trim_text("username") != "") & F.col("role").isin(*ROLES)
    return listed.withColumn("ok", F.coalesce(ok, F.lit(False)))


def user_seed_load(store: CallStore, domain: str = "calls.invalid") -> DataFrame:
    """The accounts that the stored user list creates or updates, the last entry of an email deciding.

    Inactive entries are skipped and unusable ones refused (see listed_users).
    """
    accepted = listed_users(store).filter("active and ok")
    last = accepted.groupBy(F.concat(F.lower(trim_text("username")), F.lit(f"@{domain}")).alias("email")).agg(
        F.max_by(F.struct("name", "username", "role", "branches_managed"), "entry_id").alias("u")).select("email", "u.*")
    staff = store.staff.groupBy("username").agg(F.min("id").alias("staff_id"))
    known = store.app_users.select("email", F.lit(True).alias("existed")).distinct()
    return lookup_join(lookup_join(last, staff, "username"), known, "email").select(
        "email", "username", "name", "role", "staff_id", "branches_managed", F.coalesce("existed", F.lit(False)).alias("existed"))


def publish_user_list(store: PublishedStore, domain: str = "calls.invalid") -> DataFrame:
    """Write the listed accounts to app_users and the refused entries to refused_users; return the
    accounts. Updated ones keep their id and become active."""
    accounts = materialize(user_seed_load(store, domain))
    users, now = store.app_users, F.current_timestamp()
    fields = ["username", "name", "role", "staff_id", "branches_managed"]
    new = accounts.select("email", F.lit(True).alias("active"), *fields)
    both = users.alias("old").join(new.alias("new"), "email", "full")
    known, listed = F.col("old.id").isNotNull(), F.col("new.active").isNotNull()
    differs = ~F.struct(*(f"old.{f}" for f in [*fields, "active"])).eqNullSafe(F.struct(*(f"new.{f}" for f in [*fields, "active"])))
    number = F.sha2("email", 256)
    parts = F.concat_ws("-", *(F.substring(number, start, n) for start, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))))
    values = {
        "id": F.coalesce("old.id", parts),
        "email": F.col("email"),
        **{f: F.when(listed, F.col(f"new.{f}")).otherwise(F.col(f"old.{f}")) for f in [*fields, "active"]},
        "created_at": F.coalesce("old.created_at", now),
        "updated_at": F.when(known & (~listed | ~differs), F.col("old.updated_at")).otherwise(now),
    }
    change = Change(store)
    change.replace("app_users", both.select(*(values.get(c, F.col(f"old.{c}")).alias(c) for c in users.columns)))
    change.replace("refused_users", listed_users(store).filter("active and not ok").join(store.user_list, "entry_id").select(
        "entry_id", "entry"))
    change.publish()
    return accounts.drop("username")


def staff_soft_delete(store: CallStore) -> DataFrame:
    """The staff and branch lists after the stored deactivation requests; no row is deleted."""
    managers = store.district_managers.select(F.col("id").alias("dm_id"), F.col("name").alias("dm_name"))
    branches = store.branches.select(F.col("id").alias("branch_id"), F.col("name").alias("branch_name"))

    def after(rows: DataFrame, kind: str) -> DataFrame:
        return lookup_join(asked_off(store, rows, kind), managers, "dm_id").select(
            F.lit(kind).alias("kind"), "id", "name", "branch_name", "dm_name",
            (F.col("active") & ~F.col("_off")).alias("active"), (F.col("active") & F.col("_off")).alias("deactivated"))

    return after(lookup_join(store.staff, branches, "branch_id"), "staff").unionByName(
        after(store.branches.withColumn("branch_name", F.lit(None).cast("string")), "branch"))


def asked_off(store: CallStore, rows: DataFrame, kind: str) -> DataFrame:
    """rows of staff or branches with _off: whether a request asks for their deactivation. A request
    with a staff id is about that staff row only."""
    asked = store.deactivation_requests
    asked = asked if kind == "staff" else asked.filter("staff_id is null")
    ids = asked.select(F.col(f"{kind}_id").alias("id")).filter("id is not null").distinct()
    return lookup_join(rows, ids.withColumn("_off", F.lit(True)), "id").withColumn("_off", F.coalesce("_off", F.lit(False)))


def publish_deactivations(store: PublishedStore) -> DataFrame:
    """Store the flags of deactivated staff and branches, and requests that name neither in
    refused_requests; return the lists afterwards."""
    report, change = materialize(staff_soft_delete(store)), Change(store)
    for table, kind in (("staff", "staff"), ("branches", "branch")):
        rows = asked_off(store, store.table(table), kind)
        changed = F.col("active") & F.col("_off")
        change.replace(table, rows.withColumns({
            "updated_at": F.when(changed, F.current_timestamp()).otherwise(F.col("updated_at")),
            "active": F.col("active") & ~F.col("_off"),
        }).select(*store.table(table).columns))
    change.replace("refused_requests", store.deactivation_requests.filter("staff_id is null and branch_id is null"))
    change.publish()
    return report


def roster_load_ledger(store: CallStore) -> DataFrame:
    """One ledger row for each roster file: refused files take nothing, others count their rows."""
    files = store.upload_files.filter("kind = 'mapping'").select("file_name")
    rows = distinct_rows(store.upload_rows).join(files, "file_name", "left_semi").groupBy("file_name").agg(
        F.count("*").alias("n"))
    bad = mapping_row_validation(store).groupBy("file_name").agg(F.count("*").alias("bad"))
    reasons = file_gate(store.upload_files).select("file_name", "reason").join(
        required_columns(store.upload_files).select("file_name", "missing"), "file_name")
    usable = usable_files(store).withColumn("_ok", F.lit(True))
    every = files.join(rows, "file_name", "left").join(bad, "file_name", "left").join(usable, "file_name", "left").join(
        reasons, "file_name", "left")
    ok = F.col("_ok").isNotNull()
    count = lambda c: F.when(ok, F.coalesce(c, F.lit(0))).otherwise(0).cast("int")
    return every.select(
        "file_name", F.when(ok, "completed").otherwise("failed").alias("status"),
        F.when(~ok, F.coalesce("reason", F.concat(F.lit("Missing required columns: "), F.array_join("missing", ", ")))).alias("error"),
        count(F.col("n")).alias("rows_total"), count(F.col("n") - F.coalesce("bad", F.lit(0))).alias("rows_inserted"),
        count(F.col("bad")).alias("rows_failed"))


def publish_roster_ledger(store: PublishedStore) -> DataFrame:
    """Add the ledger rows of roster files to ingestion_batches and their rejected rows to
    ingestion_issues; return the ledger. Files that the ledger lists already are left out."""
    report = materialize(roster_load_ledger(store))
    files = store.upload_files.filter("kind = 'mapping'")
    fresh = batch_ids(files).join(store.ingestion_batches.select(F.col("id").alias("batch_id")), "batch_id", "left_anti")
    none, now, zero = F.lit(None), F.current_timestamp(), F.lit(0)
    ledger = report.join(files.select("file_name", "file_type", "uploaded_by", "uploaded_at"), "file_name").join(fresh, "file_name")
    rejected = mapping_row_validation(store).join(report.filter("status = 'completed'").select("file_name"), "file_name", "left_semi")
    cells = row_payloads(files, store.upload_rows)
    last = store.ingestion_issues.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_last"))
    issues = attach_scalar(materialize(rejected.join(fresh, "file_name").join(cells, ["file_name", "row_number"])), last)
    change = Change(store)
    change.append("ingestion_batches", ledger.select(
        "*", F.col("batch_id").alias("id"), F.lit("").alias("gcs_path"), F.lit("mapping").alias("kind"),
        F.col("uploaded_at").alias("created_at"), none.alias("deleted_at"),
        *(zero.alias(c) for c in ("rows_duplicate", "rows_unmapped", "rows_system"))))
    change.append("ingestion_issues", issues.select(
        "*", (F.col("_last") + 1 + F.monotonically_increasing_id()).alias("id"), none.alias("raw_user"), now.alias("created_at")))
    change.publish()
    return report
