"""Upload cleaning and staff resolution, checked against a row-by-row restatement of the
rules (tests/brute_force.py) over whole tables, plus hand-picked value cases."""

import brute_force as bf
import pytest
from pyspark.sql import functions as F

from switchyard import jobs
from switchyard.functions import upload_fields as uf
from switchyard.functions.text import norm


def test_duration_values(spark):
    cases = ["00:01:30", "1:00:00", "45", "", "45.9", "abc", "2:05", "-12", "1:2:3:7", " 7 :x: 3", "1e3", "-3.7",
             "12.5", "0x10", "Infinity", "99999999999"]
    df = spark.createDataFrame([(c,) for c in cases], "d string")
    got = [r[0] for r in df.select(uf.parse_duration(F.col("d"))).collect()]
    assert got == [min(bf.duration(c), 2**31 - 1) for c in cases]
    assert got[:5] == [90, 3600, 45, 0, 45]


def test_overlong_durations_stay_apart(spark):
    cases = ["600000:00:00", "9999999999:00:00", "99999999999", "9999999999999999:00:00"]
    df = spark.createDataFrame([(c,) for c in cases], "d string")
    exact = uf.clock_or_number(F.col("d"), F.split("d", ":"))
    same, no_date = F.lit(""), F.lit(None).cast("date")
    key = uf.dedup_key(same, same, same, same, no_date, same, exact, same, same)
    keys = df.select(uf.parse_duration(F.col("d")).alias("secs"), key.alias("key")).collect()
    assert {r.secs for r in keys} == {2**31 - 1} and len({r.key for r in keys}) == len(cases)


def test_date_values(spark):
    cases = ["06/17/2026", "2026-06-17", "not a date", "6-7-2026", "02/30/2026", "2026-02-30", "Mar 5 2026",
             "Foo 5 2026", "", "2026-6-17"]
    df = spark.createDataFrame([(c,) for c in cases], "d string")
    got = [r[0] for r in df.select(uf.parse_date(F.col("d"))).collect()]
    assert got == [bf.parse_date(c) for c in cases]
    assert str(got[0]) == "2026-06-17" and got[2] is None


def test_direction_answer_system_values(spark):
    rows = [("Inbound Call", "Yes-Direct", "Hunt Group 422"), ("outbound", "Answered After Disposition", "AA) Main Menu"),
            ("transfer", "No", "Main Office"), (" IN", "1", "Hunter Vale"), ("", "", ""),
            ("Internal", "connected", "Jo  Smith")]
    df = spark.createDataFrame(rows, "d string, a string, u string")
    got = df.select(uf.direction(F.col("d")), uf.answered(F.col("a")), uf.is_system_user(F.col("u"))).collect()
    assert [tuple(r) for r in got] == [(bf.direction(d), bf.answered(a), bf.is_system(u)) for d, a, u in rows]
    assert [r[0] for r in got] == ["Inbound", "Outbound", None, "Inbound", None, "Inbound"]
    assert [r[2] for r in got] == [True, True, True, False, False, False]


def test_norm_handles_unicode_spaces(spark):
    # made-up names with a byte-order mark, no-break spaces and tabs
    vals = ["\ufeff  Orner\u00a0 Kaan ", "A\tB", None, "  "]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    assert [r[0] for r in df.select(norm(F.col("s"))).collect()] == [bf.norm(v) for v in vals]


@pytest.fixture(scope="module")
def rows(sf_dir):
    return {(r["file_name"], r["row_number"]): r for r in bf.cdr_rows(sf_dir)}


def _by_key(df):
    return {(r["file_name"], r["row_number"]): r for r in df.collect()}


@pytest.mark.parametrize("job,field,col", [
    ("parse_upload_durations", "duration_secs", "duration_secs"),
    ("normalize_upload_dates", "call_date", "call_date"),
    ("normalize_upload_directions", "direction", "direction"),
    ("upload_answered_flags", "answered", "answered"),
    ("blank_user_fill", "user_name", "user_name"),
    ("system_user_rows", "is_system", "is_system"),
])
def test_row_rule_matches_brute_force(spark, sf_dir, rows, job, field, col):
    got = _by_key(getattr(jobs, job)(spark, sf_dir))
    assert set(got) == set(rows)
    bad = [(k, got[k][col], rows[k][field]) for k in rows if got[k][col] != rows[k][field]]
    assert not bad, bad[:5]


def test_call_hours_match(spark, sf_dir, rows):
    got = _by_key(jobs.upload_call_hours(spark, sf_dir))
    for k, r in rows.items():
        assert (got[k]["call_time"], got[k]["hour"]) == (r["call_time"], r["hour"]), k


def test_dedup_keys_and_first_wins(spark, sf_dir, rows):
    keys = _by_key(jobs.upload_dedup_keys(spark, sf_dir))
    valid = {k: r for k, r in rows.items() if r["direction"]}
    assert {k: v["dedup_key"] for k, v in keys.items()} == {k: r["dedup_key"] for k, r in valid.items()}
    first = {}
    for (f, n), r in sorted(valid.items()):
        first.setdefault((f, r["dedup_key"]), n)
    marks = _by_key(jobs.dedup_first_wins_in_file(spark, sf_dir))
    for (f, n), r in valid.items():
        assert marks[(f, n)]["first_row_number"] == first[(f, r["dedup_key"])]
        assert marks[(f, n)]["kept"] == (first[(f, r["dedup_key"])] == n)


def test_store_conflicts(spark, sf_dir, rows):
    stored = {r["dedup_key"]: r["id"] for r in bf.read(sf_dir, "cdr_records")}
    want = {k: stored[r["dedup_key"]] for k, r in rows.items() if r["direction"] and r["dedup_key"] in stored}
    got = {k: r["existing_id"] for k, r in _by_key(jobs.store_conflict_rows(spark, sf_dir)).items()}
    assert got == want and want


def test_invalid_direction_issues(spark, sf_dir, rows):
    files = {f["file_name"]: f for f in bf.read(sf_dir, "upload_files")}
    ok = {n for n, f in files.items() if "direction" in bf.detect(f["header"], {"direction": bf.CDR_HEADER_KEYWORDS["direction"]})}
    want = {k: r["cells"]["user"] for k, r in rows.items() if r["direction"] is None and k[0] in ok}
    got = {k: r["raw_user"] for k, r in _by_key(jobs.invalid_direction_issues(spark, sf_dir)).items()}
    assert got == want


def test_payloads(spark, sf_dir):
    files = {f["file_name"]: f for f in bf.read(sf_dir, "upload_files")}
    got = _by_key(jobs.upload_row_payloads(spark, sf_dir))
    for r in bf.read(sf_dir, "upload_rows"):
        want = bf.payload(files[r["file_name"]]["header"], r["cells"])
        assert bf.as_json(got[(r["file_name"], r["row_number"])]["payload"]) == want


def test_file_gate_and_required_columns(spark, sf_dir):
    gate = {r["file_name"]: r for r in jobs.upload_file_gate(spark, sf_dir).collect()}
    for name, r in gate.items():
        ext = name.rsplit(".", 1)[-1].lower() if "." in name else ""
        assert r["accepted"] == (ext in ("csv", "xlsx", "xlsm"))
        assert (r["reason"] is None) == r["accepted"]
    req = {r["file_name"]: r for r in jobs.upload_required_columns(spark, sf_dir).collect()}
    assert any(not r["ok"] for r in req.values() if r["kind"] == "cdr")
    for f in bf.read(sf_dir, "upload_files"):
        if f["kind"] == "mapping":
            found = bf.detect(f["header"], bf.MAPPING_HEADER_KEYWORDS)
            want = [m for m in ("branch_name", "dm_name") if m not in found]
            assert req[f["file_name"]]["missing"] == want


def test_resolution_by_name_alias_suffix(spark, sf_dir):
    staff = bf.read(sf_dir, "staff")
    by_name = {r["raw_user_name"]: r["staff_id"] for r in jobs.resolve_staff_by_name(spark, sf_dir).collect()}
    by_alias = {r["raw_user_name"]: r["staff_id"] for r in jobs.resolve_staff_by_alias(spark, sf_dir).collect()}
    names = {c["raw_user_name"] for c in bf.read(sf_dir, "cdr_records") if c["raw_user_name"] and bf.norm(c["raw_user_name"])}
    assert set(by_name) == names == set(by_alias)
    for n in names:
        assert by_name[n] == bf.staff_by_name(staff, n), n
        assert by_alias[n] == bf.staff_by_alias(staff, n), n
    suffix = {r["tn"]: (r["staff_id"], r["match_len"]) for r in jobs.resolve_staff_by_phone_suffix(spark, sf_dir).collect()}
    for tn, got in suffix.items():
        assert got == bf.staff_by_suffix(staff, tn), tn


def test_modal_prefix_and_positions(spark, sf_dir):
    staff = [s for s in bf.read(sf_dir, "staff") if s["active"]]
    branches = {b["id"]: b for b in bf.read(sf_dir, "branches") if b["active"]}
    got = {r["branch_id"]: r for r in jobs.branch_modal_prefix(spark, sf_dir).collect()}
    for bid in branches:
        agents = sorted((s for s in staff if s["branch_id"] == bid and s["extension"] and len(s["extension"]) == 5
                         and s["extension"].isdigit() and s["name"].strip().lower() != "main"), key=lambda s: s["id"])
        if not agents:
            assert bid not in got
            continue
        counts = {}
        for s in agents:
            counts[s["extension"][:4]] = counts.get(s["extension"][:4], 0) + 1
        best = max(counts.values())
        prefix = next(s["extension"][:4] for s in agents if counts[s["extension"][:4]] == best)
        assert (got[bid]["prefix"], got[bid]["prefix_count"], got[bid]["agents"]) == (prefix, best, len(agents))
    positions = jobs.resolve_numbered_positions(spark, sf_dir).collect()
    assert positions
    for r in positions:
        key = bf.norm(r["user_name"]).replace(" ", "")
        matches = sorted(b for b, v in branches.items()
                         if len(bf.norm(v["name"]).replace(" ", "")) >= 3 and bf.norm(v["name"]).replace(" ", "") in key)
        assert r["branch_id"] == matches[0]
        want_ext = got[r["branch_id"]]["prefix"] + str(r["position"]) if r["branch_id"] in got else None
        ids = [s["id"] for s in staff if s["branch_id"] == r["branch_id"] and s["extension"] == want_ext
               and s["name"].strip().lower() != "main"]
        assert r["staff_id"] == (min(ids) if ids else None)


def test_hunt_rollup(spark, sf_dir):
    rows = jobs.hunt_group_rollup(spark, sf_dir).collect()
    assert rows
    staff = [s for s in bf.read(sf_dir, "staff") if s["active"] and bf.norm(s["name"]) == "hunt group"]
    for r in rows:
        assert r["raw_user_name"].strip().lower().startswith(("hunt", "hgseat", "hg-seat", "hg seat", "hghunt",
                                                               "hg-hunt", "hg hunt"))
        assert r["staff_id"] == (min(s["id"] for s in staff) if staff else None)
