"""Roster upserts, batch deletion, name remapping and export files."""

import csv
import glob
import os
import re

import brute_force as bf
import pytest
from pyspark.sql import functions as F

from switchyard import jobs
from switchyard.plans import exports, maintenance
from switchyard.sources import exports as export_files
from switchyard.sources.keywords import MAPPING_HEADER_KEYWORDS
from switchyard.sources.tables import CallStore


def mapping_rows(data_dir, latest):
    files = [f for f in bf.read(data_dir, "upload_files") if f["kind"] == "mapping"]
    pick = (max if latest else min)(files, key=lambda f: (f["uploaded_at"], f["file_name"]))
    pos = bf.detect(pick["header"], MAPPING_HEADER_KEYWORDS)
    seen, out = set(), []
    for r in sorted(bf.read(data_dir, "upload_rows"), key=lambda r: r["row_number"]):
        if r["file_name"] != pick["file_name"] or r["row_number"] in seen:
            continue
        seen.add(r["row_number"])
        cells = r["cells"]
        out.append({"row_number": r["row_number"], **{f: bf.trim(cells[i]) if i < len(cells) else ""
                                                     for f, i in pos.items()}})
    return out


def lead_id(text):
    m = re.match(r"^\+?(\d+)", text or "")
    return int(m.group(1)) if m and int(m.group(1)) > 0 else None


def test_seed_dimensions(spark, sf_dir):
    rows = [r for r in mapping_rows(sf_dir, latest=False)
            if lead_id(r["branch_id"]) and r["branch_name"] and r["dm_name"]]
    names, staff = {}, {}
    for r in rows:
        b = lead_id(r["branch_id"])
        names.setdefault(b, r["branch_name"])
        if r["staff_name"] and r["extension"]:
            staff[(b, r["extension"])] = (bf.norm(r["dm_name"]).split(" ")[0], r["staff_name"])
    want = {(b, e): (names[b], k, s) for (b, e), (k, s) in staff.items()}
    got = {(r["branch_id"], r["extension"]): (r["branch_name"], r["dm_key"], r["staff_name"])
           for r in jobs.seed_dimensions(spark, sf_dir).collect()}
    assert got == want


def test_dm_and_branch_upserts(spark, sf_dir):
    rows = [r for r in mapping_rows(sf_dir, latest=True) if r["branch_name"] and r["dm_name"]]
    old_dms = {d["key"]: d for d in bf.read(sf_dir, "district_managers")}
    last = {}
    for r in rows:
        last[bf.norm(r["dm_name"]).split(" ")[0]] = r["dm_name"]
    got = {r["key"]: r for r in jobs.mapping_dm_upsert(spark, sf_dir).collect()}
    for key, name in last.items():
        assert got[key]["name"] == name
        if key in old_dms:
            assert got[key]["id"] == old_dms[key]["id"]
        else:
            assert got[key]["id"] > max(d["id"] for d in old_dms.values())
    for key, d in old_dms.items():
        if key not in last:
            assert (got[key]["id"], got[key]["name"]) == (d["id"], d["name"])
    dm_id = {k: v["id"] for k, v in got.items()}
    old_b = {b["id"]: b for b in bf.read(sf_dir, "branches")}
    by_lower = {}
    for b in sorted(old_b.values(), key=lambda b: b["id"]):
        by_lower.setdefault(b["name"].lower(), b["id"])
    branches = {r["id"]: r for r in jobs.mapping_branch_upsert(spark, sf_dir).collect()}
    touched = {}
    for r in rows:
        bid = lead_id(r["branch_id"]) or by_lower.get(r["branch_name"].lower())
        if bid is not None:
            touched[bid] = (r["branch_name"], dm_id[bf.norm(r["dm_name"]).split(" ")[0]])
    for bid, v in touched.items():
        assert (branches[bid]["name"], branches[bid]["dm_id"]) == v
    for bid, b in old_b.items():
        if bid not in touched:
            assert (branches[bid]["name"], branches[bid]["dm_id"]) == (b["name"], b["dm_id"])
    new_ids = set(branches) - set(old_b) - set(touched)
    assert all(i > max(old_b) for i in new_ids)


def test_staff_aliases(spark, sf_dir):
    got = {(r["branch_id"], r["extension"]): r["aliases"] for r in jobs.mapping_staff_aliases(spark, sf_dir).collect()}
    staff = bf.read(sf_dir, "staff")
    want = {}
    for latest in (False, True):
        for r in mapping_rows(sf_dir, latest):
            b = lead_id(r["branch_id"])
            if not (b and r["branch_name"] and r["dm_name"] and r["extension"]
                    and r["staff_name"].lower() != "open desk"):
                continue
            names = want.setdefault((b, r["extension"]), set())
            names.update(x for x in (r["staff_name"], r.get("cdr_name", "")) if x)
    for (b, e), names in want.items():
        for s in staff:
            if s["branch_id"] == b and s["extension"] == e:
                names.update(a for a in s["cdr_aliases"] if a)
    assert got == {k: sorted(v) for k, v in want.items()}


def test_mapping_apply_keeps_ids_unique(spark, sf_dir):
    staff = jobs.ingest_mapping_upload(spark, sf_dir).collect()
    ids = [r["id"] for r in staff]
    assert len(ids) == len(set(ids))
    old = {s["id"] for s in bf.read(sf_dir, "staff")}
    assert old <= set(ids)
    assert any(r["active"] for r in staff) and any(not r["active"] for r in staff)


def test_batch_deletion_archives_and_logs(spark, sf_dir, tmp_path):
    st = CallStore(spark, sf_dir)
    batch = maintenance.largest_batch(st)
    n = st.cdr_records.filter(F.col("batch_id") == batch).count()
    out = str(tmp_path / "after")
    archived = maintenance.apply_batch_deletion(maintenance.delete_batch(st, batch, "tester"), out)
    assert archived.count() == n > 0
    assert archived.select("archived_at").distinct().count() == 1
    after = CallStore(spark, out)
    assert after.cdr_records.filter(F.col("batch_id") == batch).count() == 0
    assert after.cdr_records.count() == st.cdr_records.count() - n
    assert after.ingestion_issues.filter(F.col("batch_id") == batch).count() == 0
    log = after.deletion_log.orderBy(F.col("id").desc()).first()
    assert (log["batch_id"], log["rows_archived"], log["deleted_by"]) == (batch, n, "tester")
    # the deleted batch again: nothing archived, one more log row
    second_dir = str(tmp_path / "again")
    for name in ("district_managers", "branches", "staff"):
        st.table(name).write.parquet(os.path.join(out, f"{name}.parquet"))
    again = maintenance.apply_batch_deletion(maintenance.delete_batch(after, batch, "tester"), second_dir)
    assert again.count() == 0
    log2 = CallStore(spark, second_dir).deletion_log
    assert log2.count() == after.deletion_log.count() + 1
    assert log2.orderBy(F.col("id").desc()).first()["rows_archived"] == 0


def test_remap_rules(spark, sf_dir):
    st = CallStore(spark, sf_dir)
    plan = maintenance.remap_unmapped_names(st)
    calls = plan.calls.collect()
    reqs = sorted(bf.read(sf_dir, "remap_requests"), key=lambda r: r["request_id"])
    branch_ids = {b["id"]: b["dm_id"] for b in bf.read(sf_dir, "branches")}
    first = {}
    for r in reqs:
        if r["raw_user_name"] and r["branch_id"] in branch_ids:
            first.setdefault(r["raw_user_name"], r["branch_id"])
    live = {c["id"]: c for c in bf.read(sf_dir, "cdr_records") if c["deleted_at"] is None}
    want = {i for i, c in live.items() if c["raw_user_name"] in first and (c["staff_id"] is None or c["branch_id"] is None)}
    assert {c["id"] for c in calls} == want and want
    for c in calls:
        assert c["branch_id"] == first[c["raw_user_name"]] and c["dm_id"] == branch_ids[c["branch_id"]]
    staff = {s["id"]: s for s in plan.staff.collect()}
    for c in calls:
        s = staff[c["staff_id"]]
        assert s["active"] and s["branch_id"] == c["branch_id"]
        assert c["raw_user_name"] == s["name"] or c["raw_user_name"] in s["cdr_aliases"]
    left = plan.ingestion_issues.filter((F.col("issue_type") == "unmapped_cdr_user")
                                        & F.col("raw_user").isin(list(first))).count()
    assert left == 0


def test_csv_export_file(spark, sf_dir, tmp_path):
    st = CallStore(spark, sf_dir)
    rows = exports.export_calls_csv(st, str(tmp_path))
    path = tmp_path / "calls.csv"
    text = path.read_text(encoding="utf-8")
    lines = text.rstrip("\n").split("\n")
    data = list(csv.reader(lines))
    expected = rows.collect()
    assert len(data) == len(expected) + 1
    assert data[0] == rows.columns
    assert all(line.startswith('"') and line.endswith('"') for line in lines[1:])
    assert [int(r[0]) for r in data[1:]] == [r["id"] for r in expected]
    assert not glob.glob(str(tmp_path / "calls.csv.parts"))


def test_html_export_file(spark, sf_dir, tmp_path):
    st = CallStore(spark, sf_dir)
    rows = exports.export_calls_html(st, str(tmp_path))
    raw = (tmp_path / "calls.xls").read_text(encoding="utf-8")
    assert raw.startswith("\ufeff<html")
    body = raw.split("\n")
    assert body[-1].strip() == "</table></body></html>" or body[-2].strip() == "</table></body></html>"
    data_lines = [line for line in body if line.startswith("<tr><td>")]
    assert len(data_lines) == rows.count()
    assert "<" not in re.sub(r"</?t[rdh][^>]*>", "", "".join(data_lines))


def part_files_joined(monkeypatch):
    """A list that gets the number of part files of every export."""
    joined, join_parts = [], export_files._join_parts

    def count_parts(spark, folder, *rest):
        joined.append(len(glob.glob(f"{folder}/part-*")))
        return join_parts(spark, folder, *rest)

    monkeypatch.setattr(export_files, "_join_parts", count_parts)
    return joined


def test_html_export_is_written_by_several_tasks_in_order(spark, tmp_path, monkeypatch):
    joined = part_files_joined(monkeypatch)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(1000).select("id", F.lit("<a & b>").alias("text"))
        export_files.write_html_table_file(rows, [F.col("id").desc()], str(tmp_path / "rows.xls"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    lines = (tmp_path / "rows.xls").read_text(encoding="utf-8").split("\n")
    assert joined[0] > 1
    assert lines[1:-2] == [f"<tr><td>{i}</td><td>&lt;a &amp; b&gt;</td></tr>" for i in range(999, -1, -1)]
    assert lines[0].startswith("\ufeff<html") and lines[-2:] == ["</table></body></html>", ""]


def test_csv_export_is_written_by_several_tasks_in_order(spark, tmp_path, monkeypatch):
    joined = part_files_joined(monkeypatch)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(1000).select("id", F.lit('two\n"lines"').alias("text"), F.lit(None).cast("int").alias("none"))
        export_files.write_csv_file(rows, [F.col("id").desc()], str(tmp_path / "rows.csv"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    with open(tmp_path / "rows.csv", encoding="utf-8", newline="") as file:
        got = list(csv.reader(file))
    assert joined[0] > 1
    assert got == [["id", "text", "none"]] + [[str(i), 'two\n"lines"', ""] for i in range(999, -1, -1)]


def test_score_exports(spark, sf_dir, tmp_path):
    st = CallStore(spark, sf_dir)
    health = exports.export_branch_health_csv(st, str(tmp_path)).collect()
    with open(tmp_path / "branch_health.csv", encoding="utf-8") as fh:
        assert len(list(csv.reader(fh))) == len(health) + 1
    coach = exports.export_agent_coaching_csv(st, str(tmp_path)).collect()
    with open(tmp_path / "agent_coaching.csv", encoding="utf-8") as fh:
        got = list(csv.reader(fh))
    assert len(got) == len(coach) + 1
    reasons_at = got[0].index("reasons")
    assert [r[reasons_at] for r in got[1:]] == [r["reasons"] for r in coach]


@pytest.mark.parametrize("name", ["ingest_mapping_upload", "mapping_branch_upsert"])
def test_roster_jobs_run_on_odd_tables(spark, name):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    getattr(jobs, name)(spark, odd).collect()
