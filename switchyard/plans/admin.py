"""Administration: roster and ledger lists, and roster edits (soft delete, admin upserts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions.text import first_word_key, nullif_empty, to_username
from switchyard.operators.joins import derived_hint, lookup_join
from switchyard.operators.shape import attach_scalar, top_k
from switchyard.plans.mapping import manager_ids
from switchyard.plans.uploads import MAPPING_CELLS_SQL, _norm_sql
from switchyard.session import materialize
from switchyard.sources.keywords import MAPPING_HEADER_KEYWORDS
from switchyard.sources.store_writer import write_table
from switchyard.sources.tables import CallStore
from switchyard.sources.uploads import field_cells

BATCH_LIST_SIZE = 100
ISSUE_LIST_SIZE = 500
DELETION_LIST_SIZE = 100


def mapping_list_branches(store: CallStore) -> DataFrame:
    """Every branch (active or not) with its district manager's name."""
    dms = store.district_managers.select(F.col("id").alias("dm_id"), F.col("name").alias("dm_name"))
    out = lookup_join(store.branches, dms, "dm_id", "left")
    return out.select("id", "name", "dm_id", "address", "phone", "fax", "opened", "active", "created_at",
                      "updated_at", "dm_name").orderBy("id")


def mapping_list_staff(store: CallStore) -> DataFrame:
    """Every staff row with its branch name and its own manager's name."""
    branches = store.branches.select(F.col("id").alias("branch_id"), F.col("name").alias("branch_name"))
    dms = store.district_managers.select(F.col("id").alias("dm_id"), F.col("name").alias("dm_name"))
    out = lookup_join(lookup_join(store.staff, branches, "branch_id", "left"), dms, "dm_id", "left")
    return out.select("id", "name", "username", "extension", "branch_id", "dm_id", "active", "cdr_aliases",
                      "branch_name", "dm_name").orderBy(F.col("branch_id").asc_nulls_last(), "name", "id")


def _user_names(store: CallStore, key: str, alias: str) -> DataFrame:
    return store.app_users.select(F.col("id").alias(key), F.col("name").alias(alias))


def batch_list(store: CallStore, limit: int = BATCH_LIST_SIZE) -> DataFrame:
    """The newest live load batches with the uploader's name."""
    batches = store.ingestion_batches.filter(F.col("deleted_at").isNull())
    order = [F.col("created_at").desc(), F.col("id").asc()]
    top = top_k(batches, limit, order)
    out = lookup_join(top, _user_names(store, "uploaded_by", "uploaded_by_name"), "uploaded_by", "left")
    return out.select("id", "kind", "file_name", "file_type", "gcs_path", "status", "rows_total", "rows_inserted",
                      "rows_duplicate", "rows_unmapped", "rows_failed", "rows_system", "error", "created_at",
                      "uploaded_by_name").orderBy(*order)


def issue_list(store: CallStore, batch_id: str | None = None, issue_type: str | None = None,
               limit: int = ISSUE_LIST_SIZE) -> DataFrame:
    """The newest load issues, optionally of one batch and/or type, with the batch's file."""
    issues = store.ingestion_issues
    if batch_id:
        issues = issues.filter(F.col("batch_id") == batch_id)
    if issue_type:
        issues = issues.filter(F.col("issue_type") == issue_type)
    order = [F.col("created_at").desc(), F.col("id").desc()]
    top = top_k(issues, limit, order)
    files = store.ingestion_batches.select(F.col("id").alias("batch_id"), "file_name", "kind")
    out = lookup_join(top, files, "batch_id", "left")
    return out.select("id", "batch_id", "issue_type", "severity", "row_number", "raw_user", "message", "payload",
                      "created_at", "file_name", "kind").orderBy(*order)


def deletion_log_list(store: CallStore, limit: int = DELETION_LIST_SIZE) -> DataFrame:
    """The newest batch deletions with the deleting user's name."""
    order = [F.col("deleted_at").desc_nulls_first(), F.col("id").desc()]
    top = top_k(store.deletion_log, limit, order)
    out = lookup_join(top, _user_names(store, "deleted_by", "deleted_by_name"), "deleted_by", "left")
    return out.select("id", "batch_id", "file_name", "kind", "rows_archived", "deleted_at",
                      "deleted_by_name").orderBy(*order)


# ------------------------------------------------------------------ reference SQL

MAPPING_LIST_BRANCHES_SQL = """SELECT b.id, b.name, b.dm_id, b.address, b.phone, b.fax, b.opened, b.active,
  b.created_at, b.updated_at, d.name AS dm_name
FROM branches b LEFT JOIN district_managers d ON d.id = b.dm_id ORDER BY b.id"""

MAPPING_LIST_STAFF_SQL = """SELECT s.id, s.name, s.username, s.extension, s.branch_id, s.dm_id, s.active,
  s.cdr_aliases, b.name AS branch_name, d.name AS dm_name
FROM staff s LEFT JOIN branches b ON b.id = s.branch_id LEFT JOIN district_managers d ON d.id = s.dm_id
ORDER BY s.branch_id NULLS LAST, s.name, s.id"""

BATCH_LIST_SQL = """SELECT b.id, b.kind, b.file_name, b.file_type, b.gcs_path, b.status, b.rows_total,
  b.rows_inserted, b.rows_duplicate, b.rows_unmapped, b.rows_failed, b.rows_system, b.error, b.created_at,
  u.name AS uploaded_by_name
FROM ingestion_batches b LEFT JOIN app_users u ON u.id = b.uploaded_by
WHERE b.deleted_at IS NULL ORDER BY b.created_at DESC, b.id LIMIT 100"""

ISSUE_LIST_SQL = """SELECT i.id, i.batch_id, i.issue_type, i.severity, i.row_number, i.raw_user, i.message,
  i.payload, i.created_at, b.file_name, b.kind
FROM ingestion_issues i LEFT JOIN ingestion_batches b ON b.id = i.batch_id
ORDER BY i.created_at DESC, i.id DESC LIMIT 500"""

DELETION_LOG_LIST_SQL = """SELECT l.id, l.batch_id, l.file_name, l.kind, l.rows_archived, l.deleted_at,
  u.name AS deleted_by_name
FROM deletion_log l LEFT JOIN app_users u ON u.id = l.deleted_by
ORDER BY l.deleted_at DESC NULLS FIRST, l.id DESC LIMIT 100"""


# ---------------------------------------------------------------- roster edits

def staff_by_exact_name(store: CallStore, names: DataFrame, name_col: str = "name") -> DataFrame:
    """For each name: the lowest-id active staff member whose name equals it, ignoring case
    and surrounding spaces (used to link a user account to a staff row)."""
    staff = store.staff.filter(F.col("active")).groupBy(F.lower(F.trim(F.col("name"))).alias("_k")).agg(
        F.min("id").alias("staff_id"))
    keyed = names.withColumn("_k", F.lower(F.trim(F.col(name_col))))
    return lookup_join(keyed, staff, "_k", "left").drop("_k")


def deactivate(store: CallStore, staff_ids=(), branch_ids=()) -> tuple[DataFrame, DataFrame]:
    """Soft-delete staff and/or branches by id: (new staff table, new branches table)."""
    now = F.current_timestamp()
    staff_hit = F.col("id").isin(*[int(i) for i in staff_ids]) if staff_ids else F.lit(False)
    branch_hit = F.col("id").isin(*[int(i) for i in branch_ids]) if branch_ids else F.lit(False)
    staff = store.staff.withColumn("active", F.when(staff_hit, F.lit(False)).otherwise(F.col("active"))).withColumn(
        "updated_at", F.when(staff_hit, now).otherwise(F.col("updated_at")))
    branches = store.branches.withColumn("active", F.when(branch_hit, F.lit(False)).otherwise(
        F.col("active"))).withColumn("updated_at", F.when(branch_hit, now).otherwise(F.col("updated_at")))
    return staff.select(*store.staff.columns), branches.select(*store.branches.columns)


def upsert_mapping_records(store: CallStore, records: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply admin mapping records in `record_no` order: upsert the manager (first-name key,
    later record wins the name) and the branch (by its id, later record wins), and insert a
    staff row for every record naming a staff member. Records lacking branch_id, branch_name
    or dm_name are skipped. Returns (district_managers, branches, staff)."""
    ok = records.filter(F.col("branch_id").isNotNull() & (F.trim(F.col("branch_name")) != "")
                        & (F.trim(F.col("dm_name")) != "")).withColumn("dm_key", first_word_key(F.col("dm_name")))
    rows = ok.withColumnRenamed("record_no", "row_number")
    dms = manager_ids(rows, store.district_managers)
    old_dm = store.district_managers
    dm_table = old_dm.join(dms.select(F.col("dm_key").alias("key")), "key", "left_anti").select(
        "id", "key", "name", "created_at").unionByName(
        dms.join(old_dm.select(F.col("key").alias("dm_key"), "created_at"), "dm_key", "left").select(
            F.col("dm_id").alias("id"), F.col("dm_key").alias("key"), "name",
            F.coalesce("created_at", F.current_timestamp()).alias("created_at")))
    rows = rows.join(dms.select("dm_key", "dm_id"), "dm_key")
    touched = rows.groupBy(F.col("branch_id").alias("id")).agg(F.max_by(F.struct(
        F.col("branch_name").alias("name"), "dm_id", "address", "phone", "fax", "opened"), "row_number").alias("b")
    ).select("id", "b.*")
    old_b = store.branches
    branches = old_b.join(touched.select("id"), "id", "left_anti").unionByName(
        touched.join(old_b.select("id", "created_at"), "id", "left").select(
            "id", "name", "dm_id", "address", "phone", "fax", "opened", F.lit(True).alias("active"),
            F.coalesce("created_at", F.current_timestamp()).alias("created_at"),
            F.current_timestamp().alias("updated_at"))).select(*old_b.columns)
    people = rows.filter(F.coalesce(F.col("staff_name"), F.lit("")) != "")
    base = store.staff.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    numbered = people.withColumn("_n", F.row_number().over(Window.orderBy("row_number")))
    new_staff = attach_scalar(numbered, base).select(
        (F.col("_base") + F.col("_n")).alias("id"), F.col("staff_name").alias("name"),
        nullif_empty(to_username(F.col("staff_name"))).alias("username"), "extension", "branch_id", "dm_id",
        F.lit(True).alias("active"),
        F.coalesce(F.col("cdr_aliases"), F.array(F.col("staff_name"))).alias("cdr_aliases"),
        F.current_timestamp().alias("created_at"), F.current_timestamp().alias("updated_at"))
    staff = store.staff.unionByName(new_staff.select(*store.staff.columns))
    return dm_table, branches, staff


def roster_records(store: CallStore) -> DataFrame:
    """The rows of accepted mapping files as administrators' records, with a reason where refused.

    record_no orders them by upload time, file and row. Empty cells are null. A record needs a
    branch name, a manager and a whole Branch # above 0.
    """
    headers = {field: keywords[:1] for field, keywords in MAPPING_HEADER_KEYWORDS.items()}
    cells = field_cells(store.upload_files, store.upload_rows, "mapping", headers, accepted_only=True)
    uploaded = derived_hint(store.upload_files, per_row=1)(store.upload_files.select("file_name", "uploaded_at"))
    number = F.when(F.col("branch_id").rlike("^[0-9]+$"), F.col("branch_id").try_cast("long"))
    reason = (F.when(F.col("branch_name") == "", F.lit("no branch name"))
              .when(F.col("dm_name") == "", F.lit("no district manager"))
              .when(F.coalesce(number, F.lit(0)) <= 0, F.lit("Branch # is not a whole number above 0")))
    texts = [nullif_empty(F.col(name)).alias(name) for name in headers if name not in ("branch_id", "cdr_name")]
    return cells.join(uploaded, "file_name").select(
        F.struct("uploaded_at", "file_name", "row_number").alias("record_no"), number.alias("branch_id"), *texts,
        F.when(F.col("cdr_name") != "", F.array("cdr_name")).alias("cdr_aliases"), reason.alias("refused"))


def roster_record_upsert(store: CallStore, out_dir: str) -> DataFrame:
    """Apply the roster records and return the branches they touched.

    Writes the new district_managers, branches and staff tables and the refused records to
    out_dir. Columns: the branch as stored afterwards, its manager's key and name, and
    staff_added, the number of staff rows that its records added.
    """
    records = materialize(roster_records(store))
    accepted = records.filter(F.col("refused").isNull())
    managers, branches, staff = upsert_mapping_records(store, accepted)
    managers = write_table(managers, out_dir, "district_managers")
    branches = write_table(branches, out_dir, "branches")
    write_table(staff, out_dir, "staff")
    write_table(records.filter(F.col("refused").isNotNull()).select("record_no.*", "refused"), out_dir, "refused_records")
    added = accepted.groupBy("branch_id").agg(F.count("staff_name").alias("staff_added"))
    names = managers.select(F.col("id").alias("dm_id"), F.col("key").alias("dm_key"), F.col("name").alias("dm_name"))
    touched = branches.withColumnRenamed("id", "branch_id").join(added, "branch_id")
    return touched.join(names, "dm_id").select(
        "branch_id", "name", "dm_key", "dm_name", "address", "phone", "fax", "opened", "staff_added")


ROSTER_RECORD_UPSERT_SQL = MAPPING_CELLS_SQL + f""",
rec AS (SELECT CAST(branch_id AS BIGINT) AS bid, c.*, row_number() OVER (ORDER BY uploaded_at, file_name, row_number) AS n,
    split_part({_norm_sql('dm_name')}, ' ', 1) AS dm_key
    FROM c JOIN upload_files f USING (file_name)
    WHERE regexp_matches(lower(file_name), '\\.(csv|xlsx|xlsm)$') AND branch_name <> '' AND dm_name <> ''
      AND regexp_full_match(branch_id, '0*[1-9][0-9]*')),
m AS (SELECT dm_key, arg_max(dm_name, n) AS dm_name FROM rec GROUP BY dm_key),
b AS (SELECT bid, max(n) AS n, count(*) FILTER (WHERE staff_name <> '') AS staff_added FROM rec GROUP BY bid)
SELECT b.bid AS branch_id, branch_name AS name, dm_key, m.dm_name, nullif(address, '') AS address,
  nullif(phone, '') AS phone, nullif(fax, '') AS fax, nullif(opened, '') AS opened, staff_added
FROM b JOIN rec USING (n) JOIN m USING (dm_key)"""
