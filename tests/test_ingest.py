"""The CDR load: each resolution step on hand-built rows, and whole-store invariants."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from switchyard.plans.ingest import first_n_per_group, load_cdr_uploads, load_store_uploads
from switchyard.sources.tables import CallStore

TS = dt.datetime(2026, 1, 1, 8, 0)
STAFF_SCHEMA = ("id bigint, name string, username string, extension string, branch_id bigint, dm_id bigint, "
                "active boolean, cdr_aliases array<string>, created_at timestamp, updated_at timestamp")
BRANCH_SCHEMA = ("id bigint, name string, dm_id bigint, address string, phone string, fax string, opened string, "
                 "active boolean, created_at timestamp, updated_at timestamp")


def branch(i, name, dm, active=True):
    return (i, name, dm, None, None, None, None, active, TS, TS)


def person(i, name, ext, b, dm, active=True, aliases=()):
    return (i, name, None, ext, b, dm, active, list(aliases), TS, TS)


HEADER = ["User Name", "Direction", "Answered", "Duration", "Date", "Time", "Calling TN", "Called TN",
          "Answered By Extension", "Local Call ID"]

# Made-up export rows, one per resolution path.
ROWS = {
    2: ["Jo Smith", "Inbound", "yes", "0:01:00", "2026-03-02", "09:00:00", "3125550000", "10101", "", "L2"],
    3: ["smith,  JO", "Outbound", "no", "30", "2026-03-02", "09:05:00", "10101", "3125550001", "", "L3"],
    4: ["", "Inbound", "yes", "10", "2026-03-02", "09:06:00", "3125550002", "(773) 10101", "", "L4"],
    5: ["Hunt Group Oakvale", "Inbound", "no", "5", "2026-03-02", "09:07:00", "3125550003", "", "", "L5"],
    6: ["AA) Menu", "Inbound", "yes", "5", "2026-03-02", "09:08:00", "3125550004", "", "10102", "L6"],
    7: ["Main Office", "Inbound", "yes", "5", "2026-03-02", "09:09:00", "3125550005", "10101", "", "L7"],
    8: ["Auto Attendant", "Inbound", "no", "5", "2026-03-02", "09:10:00", "", "(555) 000-1234", "", "L8"],
    9: ["Auto Attendant", "Inbound", "no", "5", "2026-03-02", "09:11:00", "", "", "", "L9"],
    10: ["Oakvale Front Two", "Outbound", "yes", "5", "2026-03-02", "09:12:00", "", "3125550006", "", "L10"],
    11: ["4333 S Kedzie", "Inbound", "yes", "5", "2026-03-02", "09:13:00", "3125550007", "", "", "L11"],
    12: ["Jo Smith", "transfer", "yes", "5", "2026-03-02", "09:14:00", "3125550008", "10101", "", "L12"],
    13: ["Jo Smith", "Inbound", "yes", "0:01:00", "2026-03-02", "09:00:00", "3125550000", "10101", "", "L2"],
    14: ["Hunter Vale", "Inbound", "yes", "5", "2026-03-02", "09:15:00", "3125550009", "", "", "L14"],
    15: ["Nobody Known", "Inbound", "yes", "5", "2026-03-02", "09:16:00", "3125550010", "", "", "L15"],
}


@pytest.fixture(scope="module")
def tiny(spark):
    branches = spark.createDataFrame([branch(1, "Archer", 10), branch(2, "Oakvale", 20), branch(3, "Hunt", 30),
                                      branch(4, "Kadr", 40), branch(5, "Kadrubrook", 50)], BRANCH_SCHEMA)
    staff = spark.createDataFrame([
        person(100, "Jo Smith", "10101", 2, 20, aliases=["SMITH, JO"]),
        person(101, "Hunt Group", "999", 3, 30),
        person(102, "Al Two", "10102", 2, 20),
        person(103, "Main", "10100", 2, 20),
        person(104, "Inactive Person", "10103", 2, 20, active=False),
    ], STAFF_SCHEMA)
    files = spark.createDataFrame([("2026-03-03_calls.csv", "cdr", "csv", HEADER, None, TS)],
                                  "file_name string, kind string, file_type string, header array<string>, "
                                  "uploaded_by string, uploaded_at timestamp")
    rows = spark.createDataFrame([("2026-03-03_calls.csv", n, cells) for n, cells in ROWS.items()],
                                 "file_name string, row_number int, cells array<string>")
    empty_store = spark.createDataFrame([], "id bigint, dedup_key string")
    return load_cdr_uploads(files, rows, staff, branches, empty_store)


def test_each_resolution_path(tiny):
    calls = {r["local_call_id"]: r for r in tiny.calls.collect()}
    expect = {
        "L2": ("Jo Smith", 100, 2, 20),
        "L3": ("smith,  JO", 100, 2, 20),
        "L4": ("7310101", 100, 2, 20),
        "L5": ("HG-Oakvale", None, 2, 20),
        "L6": ("AA) Menu", 102, 2, 20),
        "L7": ("HG-Oakvale", None, 2, 20),
        "L8": ("HG-Seat-01234", 101, 3, 30),
        "L10": ("Oakvale Front Two", 102, 2, 20),
        "L11": ("4333 S Kedzie", None, 1, 10),
        "L14": ("Hunter Vale", 101, 3, 30),
        "L15": ("Nobody Known", None, None, None),
    }
    got = {k: (r["raw_user_name"], r["staff_id"], r["branch_id"], r["dm_id"]) for k, r in calls.items()}
    assert got == expect


def test_counters_and_issues(tiny):
    ledger = tiny.ledger.collect()[0]
    assert (ledger["rows_total"], ledger["rows_inserted"], ledger["rows_duplicate"], ledger["rows_failed"],
            ledger["rows_system"], ledger["rows_unmapped"]) == (14, 11, 1, 1, 1, 2)
    assert ledger["status"] == "completed"
    issues = sorted((r["row_number"], r["issue_type"], r["severity"]) for r in tiny.issues.collect())
    assert issues == [(9, "system_cdr_row", "low"), (11, "unmapped_cdr_user", "high"), (12, "invalid_cdr_row", "high"),
                      (15, "unmapped_cdr_user", "high")]


def test_payloads_are_joined_to_the_issues_kept_and_not_carried_by_all_rows(tiny):
    assert "raw_payload" not in tiny.tagged.columns
    for issue in tiny.issues.collect():
        assert json.loads(issue["payload"]) == dict(zip(HEADER, ROWS[issue["row_number"]]))


def test_first_n_per_group_is_exact(spark):
    # one big group spread over many buckets, and a small one
    data = [("a", i) for i in range(1, 5001)] + [("b", i) for i in (7, 3, 9)]
    df = spark.createDataFrame(data, "g string, n int")
    kept = first_n_per_group(df, "g", "n", 2500, bucket_rows=300).collect()
    by_group = {}
    for r in kept:
        by_group.setdefault(r["g"], []).append(r["n"])
    assert sorted(by_group["a"]) == list(range(1, 2501))
    assert sorted(by_group["b"]) == [3, 7, 9]


@pytest.fixture(scope="module")
def loaded(spark, sf_dir):
    return load_store_uploads(CallStore(spark, sf_dir))


def test_store_load_invariants(spark, sf_dir, loaded):
    ledger = loaded.ledger.collect()
    for r in ledger:
        assert r["rows_total"] == r["rows_inserted"] + r["rows_duplicate"] + r["rows_failed"] + r["rows_system"]
    calls = loaded.calls
    assert calls.count() == sum(r["rows_inserted"] for r in ledger)
    stored = CallStore(spark, sf_dir).cdr_records
    max_id = stored.agg(F.max("id")).collect()[0][0]
    ids = calls.select("id", "dedup_key").collect()
    assert len({r["id"] for r in ids}) == len(ids) and min(r["id"] for r in ids) > max_id
    assert len({r["dedup_key"] for r in ids}) == len(ids)
    assert calls.join(stored, "dedup_key", "left_semi").count() == 0
    failed = [r for r in ledger if r["status"] == "failed"]
    assert {r["file_name"] for r in failed} == {"2026-03-29_cdr_u0_3.csv", "2026-06-27_cdr_u0_4.xls"}
    assert all(r["error"] for r in failed)


def test_loading_again_inserts_nothing(spark, sf_dir, loaded):
    st = CallStore(spark, sf_dir)
    grown = st.cdr_records.select("id", "dedup_key").unionByName(loaded.calls.select("id", "dedup_key"))
    again = load_cdr_uploads(st.upload_files, st.upload_rows, st.staff, st.branches, grown)
    assert again.calls.count() == 0
    assert sum(r["rows_inserted"] for r in again.ledger.collect()) == 0


def test_load_needs_an_active_roster(spark, tiny):
    inactive = spark.createDataFrame([person(1, "Old Timer", "10101", 2, 20, active=False)], STAFF_SCHEMA)
    files = spark.createDataFrame([], "file_name string, kind string, file_type string, header array<string>, "
                                      "uploaded_by string, uploaded_at timestamp")
    rows = spark.createDataFrame([], "file_name string, row_number int, cells array<string>")
    branches = spark.createDataFrame([branch(1, "Archer", 10)], BRANCH_SCHEMA)
    with pytest.raises(ValueError, match="no active staff"):
        load_cdr_uploads(files, rows, inactive, branches, spark.createDataFrame([], "id bigint, dedup_key string"))
