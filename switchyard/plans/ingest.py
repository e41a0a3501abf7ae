"""Loading uploaded call exports into the call store.

The load of one or many files is a single Spark plan:

1. `cleaned_cdr_rows` detects columns and types every cell (see `plans.uploads`).
2. `resolve_rows` runs the resolution cascade for every row at once: each candidate
   (agent by answered-by extension, branch named inside a hunt-group name, agent by called
   number, hunt-group roll-up, agent by name / alias / phone suffix, numbered seat, branch
   override) is a column from a broadcast lookup join, and one `when` chain picks.
3. Rows are tagged failed (no direction), system (an unresolvable system row) or ok.
4. Within a file the first row of each dedup key wins; keys already stored are conflicts.
5. Counters per file come from one aggregation; issues are capped per file.

Nothing is collected to the Spark driver. New call ids are derived from the file's place in
upload order and the row's line number, so they are deterministic and need no global sort.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions.text import digits, norm, nullif_empty
from switchyard.functions.upload_fields import is_system_user
from switchyard.operators import resolve as rs
from switchyard.operators.joins import derived_hint, lookup_join
from switchyard.operators.shape import attach_scalar
from switchyard.session import materialize
from switchyard.plans.rollups import correct_rollup
from switchyard.plans.uploads import (
    CDR_CELLS_SQL,
    INVALID_CDR_MESSAGE,
    SYSTEM_ROW_MESSAGE,
    UNMAPPED_MESSAGE,
    call_key,
    cleaned_cdr_rows,
    taken_keys,
)
from switchyard.sources import uploads as src
from switchyard.sources.layout import MONTH_COLUMN, call_month
from switchyard.sources.published import Change
from switchyard.sources.raw_uploads import read_raw_uploads
from switchyard.sources.tables import CDR_COLUMNS, CallStore, table_path

# Stored issue detail per file is capped; the counters stay exact.
ISSUE_CAP = 2000

# Rows per bucket when cutting the first N issues of a file (bounds one task's work).
CAP_BUCKET_ROWS = 10_000


def resolve_rows(rows: DataFrame, staff: DataFrame, branches: DataFrame) -> DataFrame:
    """Resolve each cleaned row (with a direction) to staff, branch and manager.

    Adds: dedup_key, raw_user_name (final name, null if empty), staff_id, branch_id, dm_id,
    system_dropped (a system row with no usable number), unmapped (nothing resolved).
    """
    c = F.col
    names, aliases, suffixes = rs.name_keys(staff), rs.alias_keys(staff), rs.suffix_keys(staff)
    roster = derived_hint(staff, branches)
    staff_attr = staff.select(F.col("id").alias("_sid"), F.col("branch_id").alias("_s_branch"),
                              F.col("dm_id").alias("_s_dm"))

    df = rs.with_system_users(rows, staff, branches, suffixes, roster)

    # Hunt-group roll-up of still unresolved hunt-like names.
    df = attach_scalar(df, rs.hunt_targets(staff, branches))
    open_ = c("_staff0").isNull() & c("_hg_branch0").isNull()
    hunt = open_ & rs.is_hunt_name(c("_u1"))
    df = df.select(
        "*",
        F.when(hunt & c("hunt_staff_id").isNotNull(), c("hunt_staff_id")).otherwise(c("_staff0")).alias("_staff1"),
        F.when(hunt & c("hunt_staff_id").isNull(), c("hunt_branch_id")).otherwise(c("_hg_branch0")).alias(
            "_hg_branch1"),
        F.when(hunt & c("hunt_staff_id").isNull(), c("hunt_branch_dm")).otherwise(c("_hg_dm0")).alias("_hg_dm1"),
    )

    # General match: by name, by alias, by the staff-side number's extension suffix.
    df = rs.with_name_match(df, c("_u1"), names, aliases, roster)
    staff_side = F.when(c("call_direction") == "Inbound", c("called_tn")).otherwise(c("calling_tn"))
    df = rs.with_suffix_match(df, staff_side, "_side_staff", suffixes, roster)
    open1 = c("_staff1").isNull() & c("_hg_branch1").isNull()
    general = F.coalesce(c("_by_name"), c("_by_alias"), c("_side_staff"))
    df = df.withColumn("_staff2", F.when(open1, general).otherwise(c("_staff1")))

    # Numbered seats ('<branch> Front Three') for names still unresolved.
    # Only names left unchanged by the system-row steps can reach this step, so the seat
    # lookup is built from the input names.
    seat_names = rows.filter(c("user_name") != "").select(c("user_name").alias("_u1"))
    seats = rs.numbered_positions(seat_names, "_u1", staff, branches, roster).select(
        "_u1", F.col("branch_id").alias("_pos_branch"), F.col("dm_id").alias("_pos_dm"),
        F.col("staff_id").alias("_pos_staff"))
    df = lookup_join(df, seats, "_u1", "left")
    open2 = c("_staff2").isNull() & c("_hg_branch1").isNull() & (c("_u1") != "")
    df = df.select(
        "*",
        F.when(open2 & c("_pos_branch").isNotNull(), c("_pos_staff")).otherwise(c("_staff2")).alias("_staff3"),
        F.when(open2 & c("_pos_branch").isNotNull() & c("_pos_staff").isNull(), c("_pos_branch")).otherwise(
            c("_hg_branch1")).alias("_hg_branch3"),
        F.when(open2 & c("_pos_branch").isNotNull() & c("_pos_staff").isNull(), c("_pos_dm")).otherwise(
            c("_hg_dm1")).alias("_hg_dm3"),
    )

    # Branch override by street number and word, then the final ids.
    df = attach_scalar(df, rs.override_target(branches))
    force = rs.has_override(c("_u1")) & c("o_branch").isNotNull()
    df = df.join(roster(staff_attr.withColumnRenamed("_sid", "_staff3")), "_staff3", "left")
    unmapped = c("_staff3").isNull() & c("_hg_branch3").isNull()
    out = df.select(
        *rows.columns,
        call_key(c("_u1")).alias("dedup_key"),
        nullif_empty(c("_u1")).alias("raw_user_name"),
        c("_staff3").alias("staff_id"),
        F.when(force, c("o_branch")).otherwise(F.coalesce(c("_s_branch"), c("_hg_branch3"))).alias("branch_id"),
        F.when(force, c("o_dm")).otherwise(F.coalesce(c("_s_dm"), c("_hg_dm3"))).alias("dm_id"),
        "system_dropped",
        unmapped.alias("unmapped"),
    )
    return out


def resolve_system_rows(store: CallStore) -> DataFrame:
    """Hunt-group / auto-attendant rows of CDR uploads and what they resolve to.

    Columns: file_name, row_number, user_name (as uploaded), raw_user_name (after
    resolution: unchanged for an agent, HG-<branch>, HG-Seat-<digits>), staff_id, branch_id,
    dm_id, dropped (no usable number: the row is skipped).
    """
    rows = cleaned_cdr_rows(store.upload_files, store.upload_rows, accepted_only=True).filter(
        F.col("call_direction").isNotNull() & (F.col("user_name") != "") & is_system_user(F.col("user_name")))
    out = resolve_rows(materialize(rows), store.staff, store.branches)
    return out.select("file_name", "row_number", "user_name", "raw_user_name", "staff_id", "branch_id", "dm_id",
                      F.col("system_dropped").alias("dropped")).orderBy("file_name", "row_number")


@dataclass
class LoadResult:
    """What a load produces: new calls, issue rows and one ledger row per file.

    landed holds the new calls with the row_number of the line that each came from."""

    calls: DataFrame
    landed: DataFrame
    issues: DataFrame
    ledger: DataFrame
    tagged: DataFrame


def batch_ids(files: DataFrame) -> DataFrame:
    """A stable uuid-shaped batch id per file, from its name and upload time."""
    h = F.sha2(F.concat_ws("|", F.col("file_name"), F.col("uploaded_at").cast("string")), 256)
    uuid = F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
    return files.select("file_name", uuid.alias("batch_id"))


def first_n_per_group(df: DataFrame, group: str, order: str, n: int, bucket_rows: int = CAP_BUCKET_ROWS):
    """The n rows with the smallest `order` value of each group, without putting a whole
    group in one task: rows are counted per (group, bucket of `order`), the bucket holding
    the n-th row is found on those small counts, and only that bucket is ranked row by row."""
    b = F.floor(F.col(order) / bucket_rows)
    keyed = df.withColumn("_bucket", b)
    counts = keyed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumn("_upto", F.sum("_n").over(w)).withColumn("_before", F.col("_upto") - F.col("_n"))
    counts = counts.filter(F.col("_before") < n)
    kept = keyed.join(counts, [group, "_bucket"], "inner")
    wr = Window.partitionBy(group, "_bucket").orderBy(order)
    kept = kept.withColumn("_rank", F.col("_before") + F.row_number().over(wr)).filter(F.col("_rank") <= n)
    return kept.drop("_bucket", "_n", "_upto", "_before", "_rank")


def load_cdr_uploads(upload_files: DataFrame, upload_rows: DataFrame, staff: DataFrame, branches: DataFrame,
                     cdr_records: DataFrame, issue_cap: int = ISSUE_CAP,
                     find_taken: Callable[[DataFrame], DataFrame] | None = None) -> LoadResult:
    """Load every accepted CDR upload: resolve, de-duplicate, and count, per file.

    find_taken gives those of some keys that stored calls have; by default it looks in cdr_records.
    Calls are resolved against the active roster, so a load with no active staff at all is
    refused (load a roster first).
    """
    if staff.filter(F.col("active") == F.lit(True)).limit(1).count() == 0:
        raise ValueError("no active staff: load a branch/staff roster before loading calls")
    files = upload_files.filter(F.col("kind") == "cdr")
    per_file = derived_hint(files, per_row=1)
    gate = src.file_gate(files)
    required = src.required_columns(files)
    ok_files = gate.filter("accepted").join(required.filter("ok").select("file_name"), "file_name", "inner").select(
        "file_name")
    ids = batch_ids(files)

    rows = cleaned_cdr_rows(files.join(ok_files, "file_name", "left_semi"), upload_rows, keep_raw=True)
    rows = materialize(rows.withColumn("raw_payload", src.payload_json(F.col("header"), F.col("cells")))
                       .drop("header", "cells"))
    valid = rows.filter(F.col("call_direction").isNotNull())
    # Only what resolution finds is stored; the cells and payloads are joined to the calls and issues kept.
    resolved = materialize(resolve_rows(valid, staff, branches).select(
        "file_name", "row_number", "user_name", "dedup_key", "raw_user_name", "staff_id", "branch_id", "dm_id",
        "system_dropped", "unmapped"))
    failed = rows.filter(F.col("call_direction").isNull())

    # The first row of a key over all files of the load wins, unless the store holds the key.
    ok = resolved.filter(~F.col("system_dropped"))
    placed = ok.select("file_name", "row_number", "dedup_key").join(
        per_file(files.select("file_name", "uploaded_at")), "file_name")
    firsts = materialize(placed.groupBy("dedup_key").agg(
        F.min(F.struct("uploaded_at", "file_name", "row_number")).alias("_first")))
    taken = find_taken(firsts) if find_taken else taken_keys(firsts, cdr_records)
    winners = firsts.join(taken, "dedup_key", "left_anti").select(
        "_first.file_name", "_first.row_number", F.lit(True).alias("_wins"))
    ok = ok.join(winners, ["file_name", "row_number"], "left").withColumn("inserted", F.col("_wins").isNotNull())

    tagged = (
        failed.select("file_name", "row_number", F.lit("failed").alias("status"), F.lit(False).alias("unmapped"),
                      F.col("user").alias("raw_user"))
        .unionByName(resolved.filter(F.col("system_dropped")).select(
            "file_name", "row_number", F.lit("system").alias("status"), F.lit(False).alias("unmapped"),
            F.col("user_name").alias("raw_user")))
        .unionByName(ok.select(
            "file_name", "row_number",
            F.when(F.col("inserted"), F.lit("inserted")).otherwise(F.lit("duplicate")).alias("status"),
            "unmapped", F.coalesce(F.col("raw_user_name"), F.lit("(blank)")).alias("raw_user")))
    )

    counts = tagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.sum(F.when(F.col("status") == "inserted", 1).otherwise(0)).alias("rows_inserted"),
        F.sum(F.when(F.col("status") == "duplicate", 1).otherwise(0)).alias("rows_duplicate"),
        F.sum(F.when(F.col("unmapped"), 1).otherwise(0)).alias("rows_unmapped"),
        F.sum(F.when(F.col("status") == "failed", 1).otherwise(0)).alias("rows_failed"),
        F.sum(F.when(F.col("status") == "system", 1).otherwise(0)).alias("rows_system"),
    )
    ledger = _ledger(files, gate, required, counts, ids)

    # New call ids: above every stored id, offset by the file's place in upload order.
    max_id = cdr_records.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max_id"))
    spans = rows.groupBy("file_name").agg(F.max("row_number").alias("_span")).join(
        files.select("file_name", "uploaded_at"), "file_name")
    wf = Window.orderBy("uploaded_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_base", F.coalesce(F.sum("_span").over(wf), F.lit(0)))
    spans = attach_scalar(spans, max_id).select("file_name", (F.col("_max_id") + F.col("_base")).alias("_base"))
    new = rows.join(ok.filter("inserted").drop("user_name"), ["file_name", "row_number"])
    new = new.join(per_file(spans), "file_name", "inner").join(per_file(ids), "file_name", "left")
    landed = new.select(
        (F.col("_base") + F.col("row_number")).cast("long").alias("id"),
        "call_date", "call_time", F.col("call_direction").alias("direction"),
        nullif_empty(F.col("call_result")).alias("call_result"), F.col("is_answered").alias("answered"),
        "duration_secs", "hour", nullif_empty(F.col("calling_tn")).alias("calling_tn"),
        nullif_empty(F.col("called_tn")).alias("called_tn"), "staff_id", "branch_id", "dm_id",
        F.col("file_name").alias("source_file"), "batch_id", "dedup_key",
        F.current_timestamp().alias("ingested_at"), "raw_user_name",
        nullif_empty(F.col("caller_id_name")).alias("caller_id_name"),
        nullif_empty(F.col("local_call_id")).alias("local_call_id"),
        nullif_empty(F.col("remote_call_id")).alias("remote_call_id"), "raw_payload",
        F.lit(None).cast("timestamp").alias("deleted_at"), "row_number",
    )

    payloads = rows.select("file_name", "row_number", "raw_payload")
    issues = _issues(tagged, per_file(ids), issue_cap, payloads, derived_hint(files, per_row=max(issue_cap, 1)))
    return LoadResult(calls=landed.select(*CDR_COLUMNS), landed=landed, issues=issues, ledger=ledger, tagged=tagged)


def _issues(tagged: DataFrame, ids: DataFrame, cap: int, payloads: DataFrame, few) -> DataFrame:
    """Issue rows of a load; few marks the rows kept for broadcast if the cap keeps them few."""
    kinds = (
        F.when(F.col("status") == "failed", F.struct(F.lit("invalid_cdr_row").alias("issue_type"),
                                                     F.lit("high").alias("severity"),
                                                     F.lit(INVALID_CDR_MESSAGE).alias("message")))
        .when(F.col("status") == "system", F.struct(F.lit("system_cdr_row").alias("issue_type"),
                                                    F.lit("low").alias("severity"),
                                                    F.lit(SYSTEM_ROW_MESSAGE).alias("message")))
        .when(F.col("unmapped"), F.struct(F.lit("unmapped_cdr_user").alias("issue_type"),
                                          F.lit("high").alias("severity"), F.lit(UNMAPPED_MESSAGE).alias("message")))
    )
    rows = tagged.withColumn("_k", kinds).filter(F.col("_k").isNotNull())
    kept = payloads.join(few(first_n_per_group(rows, "file_name", "row_number", cap)), ["file_name", "row_number"])
    kept = kept.join(ids, "file_name", "left")
    return kept.select("batch_id", "file_name", F.col("_k.issue_type").alias("issue_type"),
                       F.col("_k.severity").alias("severity"), "row_number",
                       F.when(F.col("raw_user") != "", F.col("raw_user")).alias("raw_user"),
                       F.col("_k.message").alias("message"), F.col("raw_payload").alias("payload"),
                       F.current_timestamp().alias("created_at"))


def _ledger(files, gate, required, counts, ids) -> DataFrame:
    zero = F.lit(0)
    base = files.select("file_name", "file_type", "uploaded_by", "uploaded_at", "header").join(
        gate.select("file_name", "accepted"), "file_name").join(required.select("file_name", "ok"), "file_name")
    base = base.join(counts, "file_name", "left").join(ids, "file_name", "left")
    error = (F.when(~F.col("accepted"), F.lit("unsupported file type"))
             .when(~F.col("ok"), F.concat(F.lit("Missing required CDR column: direction. Found: "),
                                          F.array_join("header", ", "))))
    return base.select(
        F.col("batch_id").alias("id"), "file_name", "file_type", F.lit("").alias("gcs_path"),
        F.when(error.isNull(), F.lit("completed")).otherwise(F.lit("failed")).alias("status"),
        *[F.coalesce(F.col(n), zero).cast("int").alias(n) for n in
          ["rows_total", "rows_inserted", "rows_duplicate", "rows_unmapped", "rows_failed", "rows_system"]],
        error.alias("error"), "uploaded_by", F.col("uploaded_at").alias("created_at"), F.lit("cdr").alias("kind"),
        F.lit(None).cast("timestamp").alias("deleted_at"),
    )


def append_load(result: LoadResult, store: CallStore, out_dir: str) -> DataFrame:
    """Append a load's calls, issues and ledger rows to the tables under out_dir, and return
    its calls with their row_number.

    out_dir may be the store's own folder, if its tables are folders of files. The calls are
    stored first, since the load must not see them when it is read again.
    """
    landed = materialize(result.landed)
    last = store.ingestion_issues.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_last"))
    issues = attach_scalar(materialize(result.issues), last).withColumn(
        "id", F.col("_last") + 1 + F.monotonically_increasing_id())
    tables = {"cdr_records": landed, "ingestion_issues": issues, "ingestion_batches": materialize(result.ledger)}
    for name, rows in tables.items():
        stored = store.table(name)
        by_month = [MONTH_COLUMN] if MONTH_COLUMN in stored.columns else []
        if by_month:
            rows = rows.withColumn(MONTH_COLUMN, call_month(F.col("call_date")))
        rows.select(*(F.col(f.name).cast(f.dataType) for f in stored.schema)).write.mode("append").partitionBy(
            *by_month).parquet(table_path(out_dir, name))
    return landed


def add_load(change: Change, upload_files: DataFrame, upload_rows: DataFrame) -> DataFrame:
    """Load upload rows into a published store: add their calls, issues and ledger rows to a change, and
    return the calls. Keys are compared with those that the store keeps in buckets; its calls aren't read."""
    store = change.store
    load = load_cdr_uploads(
        upload_files, upload_rows, store.staff, store.branches, store.cdr_records,
        find_taken=lambda keys: taken_keys(keys, store.call_keys(), buckets=store.key_buckets))
    calls = materialize(load.calls)
    last = store.ingestion_issues.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_last"))
    change.append("cdr_records", calls)
    change.append("ingestion_issues", attach_scalar(materialize(load.issues), last).withColumn(
        "id", F.col("_last") + 1 + F.monotonically_increasing_id()))
    change.append("ingestion_batches", load.ledger)
    correct_rollup(change, added=calls)
    return calls


def land_raw_exports(store: CallStore, out_dir: str) -> DataFrame:
    """Load the stored raw export files, append the result to the tables under out_dir, and
    return the new calls: each call once over all files and the calls already stored."""
    files, rows = read_raw_uploads(store.raw_uploads)
    landed = append_load(load_cdr_uploads(files, rows, store.staff, store.branches, store.cdr_records), store, out_dir)
    return landed.select("dedup_key", F.col("source_file").alias("file_name"), "row_number", "direction", "call_date",
                         "duration_secs", "calling_tn", "called_tn")


def load_store_uploads(store: CallStore) -> LoadResult:
    return load_cdr_uploads(store.upload_files, store.upload_rows, store.staff, store.branches, store.cdr_records)


def ingest_cdr_uploads(store: CallStore, out_dir: str) -> DataFrame:
    """Load every uploaded CDR file, append the calls, issues and ledger rows to the tables under
    out_dir, and return the new calls."""
    return append_load(load_store_uploads(store), store, out_dir).select(*CDR_COLUMNS)


def ingest_file_counters(store: CallStore) -> DataFrame:
    """Ledger row per CDR file: status and the six row counters."""
    led = load_store_uploads(store).ledger
    return led.select("file_name", "status", "rows_total", "rows_inserted", "rows_duplicate", "rows_unmapped",
                      "rows_failed", "rows_system", "error").orderBy("file_name")


def upload_issue_capture(store: CallStore) -> DataFrame:
    """Per-row load issues (invalid, system, unmapped), at most the cap per file."""
    return load_store_uploads(store).issues.orderBy("file_name", "row_number")


# ---------------------------------------------------------------- resolution views over stored calls

def _distinct_names(cdr: DataFrame) -> DataFrame:
    return cdr.select("raw_user_name").filter(F.col("raw_user_name").isNotNull()).distinct().filter(
        norm(F.col("raw_user_name")) != "")


def resolve_staff_by_name(store: CallStore) -> DataFrame:
    names = _distinct_names(store.cdr_records)
    out = rs.with_name_match(names, F.col("raw_user_name"), rs.name_keys(store.staff), rs.alias_keys(store.staff))
    return out.select("raw_user_name", F.col("_by_name").alias("staff_id")).orderBy("raw_user_name")


def resolve_staff_by_alias(store: CallStore) -> DataFrame:
    names = _distinct_names(store.cdr_records)
    out = rs.with_name_match(names, F.col("raw_user_name"), rs.name_keys(store.staff), rs.alias_keys(store.staff))
    return out.select("raw_user_name", F.col("_by_alias").alias("staff_id")).orderBy("raw_user_name")


def resolve_staff_by_phone_suffix(store: CallStore) -> DataFrame:
    cdr = store.cdr_records
    tn = F.when(F.col("direction") == "Inbound", F.col("called_tn")).otherwise(F.col("calling_tn"))
    tns = cdr.select(tn.alias("tn")).filter(F.col("tn").isNotNull()).distinct().filter(digits(F.col("tn")) != "")
    out = rs.with_suffix_match(tns, F.col("tn"), "staff_id", rs.suffix_keys(store.staff))
    return out.select("tn", "staff_id", F.col("staff_id_len").cast("int").alias("match_len")).orderBy("tn")


def hunt_group_rollup(store: CallStore) -> DataFrame:
    names = store.cdr_records.select("raw_user_name").filter(F.col("raw_user_name").isNotNull()).distinct()
    names = names.filter(rs.is_hunt_name(F.col("raw_user_name")))
    out = attach_scalar(names, rs.hunt_targets(store.staff, store.branches))
    return out.select("raw_user_name", F.col("hunt_staff_id").alias("staff_id"),
                      F.when(F.col("hunt_staff_id").isNull(), F.col("hunt_branch_id")).alias("branch_id")).orderBy(
        "raw_user_name")


def branch_modal_prefix(store: CallStore) -> DataFrame:
    return rs.modal_prefixes(store.staff, store.branches).orderBy("branch_id")


def _upload_users(store: CallStore) -> DataFrame:
    return cleaned_cdr_rows(store.upload_files, store.upload_rows).select(F.col("user").alias("user_name"))


def resolve_numbered_positions(store: CallStore) -> DataFrame:
    users = _upload_users(store).filter(F.col("user_name") != "")
    out = rs.numbered_positions(users, "user_name", store.staff, store.branches)
    return out.select("user_name", "position", "branch_id", "staff_id").orderBy("user_name")


def name_override_rule(store: CallStore, number: str = rs.OVERRIDE_NUMBER, word: str = rs.OVERRIDE_WORD,
                       branch_name: str = rs.OVERRIDE_BRANCH) -> DataFrame:
    users = _upload_users(store).filter(rs.has_override(F.col("user_name"), number, word)).distinct()
    out = attach_scalar(users, rs.override_target(store.branches, branch_name))
    return out.select("user_name", F.col("o_branch").alias("branch_id"), F.col("o_dm").alias("dm_id")).orderBy(
        "user_name")


# ------------------------------------------------------------------ reference SQL
# Resolution rules stated over the stored tables, for checking on another engine (DuckDB).

def _norm_sql(x: str) -> str:
    ws = r"[\s\pZ\x{feff}]"
    return f"lower(regexp_replace(regexp_replace(coalesce({x}, ''), '^{ws}+|{ws}+$', '', 'g'), '{ws}+', ' ', 'g'))"


RESOLVE_STAFF_BY_NAME_SQL = f"""WITH n AS (SELECT DISTINCT raw_user_name FROM cdr_records
    WHERE raw_user_name IS NOT NULL AND {_norm_sql('raw_user_name')} <> ''),
k AS (SELECT {_norm_sql('name')} AS k, min(id) AS staff_id FROM staff WHERE active GROUP BY 1)
SELECT n.raw_user_name, k.staff_id FROM n LEFT JOIN k ON k.k = {_norm_sql('n.raw_user_name')}
ORDER BY n.raw_user_name"""

RESOLVE_STAFF_BY_ALIAS_SQL = f"""WITH n AS (SELECT DISTINCT raw_user_name FROM cdr_records
    WHERE raw_user_name IS NOT NULL AND {_norm_sql('raw_user_name')} <> ''),
a AS (SELECT id, unnest(cdr_aliases) AS alias FROM staff WHERE active),
k AS (SELECT {_norm_sql('alias')} AS k, min(id) AS staff_id FROM a GROUP BY 1)
SELECT n.raw_user_name, k.staff_id FROM n LEFT JOIN k ON k.k = {_norm_sql('n.raw_user_name')} AND k.k <> ''
ORDER BY n.raw_user_name"""

RESOLVE_STAFF_BY_PHONE_SUFFIX_SQL = """WITH t AS (SELECT DISTINCT CASE WHEN direction = 'Inbound' THEN called_tn
    ELSE calling_tn END AS tn FROM cdr_records),
td AS (SELECT tn, regexp_replace(tn, '[^0-9]', '', 'g') AS d FROM t
    WHERE tn IS NOT NULL AND regexp_replace(tn, '[^0-9]', '', 'g') <> ''),
sd AS (SELECT id, regexp_replace(coalesce(extension, ''), '[^0-9]', '', 'g') AS e FROM staff WHERE active),
lens AS (SELECT unnest([7, 6, 5, 4, 3]) AS l),
m AS (SELECT td.tn, lens.l, min(sd.id) AS sid FROM td, lens, sd
    WHERE length(td.d) >= lens.l AND length(sd.e) >= lens.l AND right(sd.e, lens.l) = right(td.d, lens.l)
    GROUP BY td.tn, lens.l),
b AS (SELECT tn, l, sid, row_number() OVER (PARTITION BY tn ORDER BY l DESC) AS rn FROM m)
SELECT td.tn, b.sid AS staff_id, CAST(b.l AS INTEGER) AS match_len FROM td LEFT JOIN b ON b.tn = td.tn AND b.rn = 1
ORDER BY td.tn"""

HUNT_GROUP_ROLLUP_SQL = f"""WITH n AS (SELECT DISTINCT raw_user_name FROM cdr_records WHERE raw_user_name IS NOT NULL
    AND regexp_matches(lower(trim(raw_user_name)), '^(hunt|hg[-\\s]?(seat|hunt))')),
hs AS (SELECT min(id) AS sid FROM staff WHERE active AND {_norm_sql('name')} = 'hunt group'),
hb AS (SELECT min(id) AS bid FROM branches WHERE active AND replace({_norm_sql('name')}, ' ', '') = 'hunt')
SELECT n.raw_user_name, hs.sid AS staff_id, CASE WHEN hs.sid IS NULL THEN hb.bid END AS branch_id
FROM n, hs, hb ORDER BY n.raw_user_name"""

BRANCH_MODAL_PREFIX_SQL = """WITH a AS (SELECT s.id, s.branch_id, substr(s.extension, 1, 4) AS prefix FROM staff s
    JOIN branches b ON b.id = s.branch_id AND b.active
    WHERE s.active AND regexp_full_match(s.extension, '[0-9]{5}') AND lower(trim(s.name)) <> 'main'),
p AS (SELECT branch_id, prefix, count(*) AS n, min(id) AS first_id FROM a GROUP BY branch_id, prefix),
r AS (SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY n DESC, first_id) AS rn,
    sum(n) OVER (PARTITION BY branch_id) AS agents FROM p)
SELECT branch_id, prefix, n AS prefix_count, CAST(agents AS BIGINT) AS agents FROM r WHERE rn = 1 ORDER BY branch_id"""

NAME_OVERRIDE_RULE_SQL = CDR_CELLS_SQL + f""",
u AS (SELECT DISTINCT "user" AS user_name FROM c WHERE contains("user", '4333') AND contains(lower("user"), 'kedzie')),
t AS (SELECT id, dm_id FROM branches WHERE active AND replace({_norm_sql('name')}, ' ', '') = 'archer'
    ORDER BY id LIMIT 1)
SELECT u.user_name, t.id AS branch_id, t.dm_id FROM u LEFT JOIN t ON true ORDER BY u.user_name"""

_POSITION_CASE = "CASE lower(regexp_extract(user_name, '(?i)(one|two|three|four|five)\\s*$', 1)) " + " ".join(
    f"WHEN '{w}' THEN {n}" for w, n in rs.POSITION_WORDS.items()) + " END"

RESOLVE_NUMBERED_POSITIONS_SQL = CDR_CELLS_SQL + f""",
u AS (SELECT DISTINCT "user" AS user_name FROM c WHERE "user" <> ''),
seat AS (SELECT user_name, {_POSITION_CASE} AS position FROM u),
bk AS (SELECT id, replace({_norm_sql('name')}, ' ', '') AS k FROM branches WHERE active
    AND length(replace({_norm_sql('name')}, ' ', '')) >= 3),
hit AS (SELECT seat.user_name, seat.position, min(bk.id) AS bid FROM seat
    JOIN bk ON contains(replace({_norm_sql('seat.user_name')}, ' ', ''), bk.k) WHERE seat.position IS NOT NULL
    GROUP BY seat.user_name, seat.position),
a AS (SELECT s.id, s.branch_id, substr(s.extension, 1, 4) AS prefix FROM staff s
    JOIN branches b ON b.id = s.branch_id AND b.active
    WHERE s.active AND regexp_full_match(s.extension, '[0-9]{{5}}') AND lower(trim(s.name)) <> 'main'),
pc AS (SELECT branch_id, prefix, count(*) AS n, min(id) AS first_id FROM a GROUP BY branch_id, prefix),
pre AS (SELECT branch_id, prefix FROM (SELECT *, row_number() OVER (PARTITION BY branch_id
    ORDER BY n DESC, first_id) AS rn FROM pc) WHERE rn = 1),
ext AS (SELECT branch_id, extension, min(id) AS sid FROM staff WHERE active
    AND regexp_full_match(extension, '[0-9]{{5}}') AND lower(trim(name)) <> 'main' GROUP BY branch_id, extension)
SELECT hit.user_name, CAST(hit.position AS INTEGER) AS position, hit.bid AS branch_id, ext.sid AS staff_id
FROM hit LEFT JOIN pre ON pre.branch_id = hit.bid
LEFT JOIN ext ON ext.branch_id = hit.bid AND ext.extension = pre.prefix || CAST(hit.position AS VARCHAR)
ORDER BY hit.user_name"""
