"""Re-matching stored calls, the streamed rollup, and administrators' roster records."""

import datetime as dt
from collections import Counter

import brute_force as bf
from helpers import assert_same_rows, made_up_calls

from switchyard import jobs
from switchyard.functions.text import norm
from switchyard.plans import admin, rematch
from switchyard.sources.tables import CallStore
from switchyard.streaming.rollup import CALL_ROLLUP_SQL, hourly_totals, read_call_rollup, start_call_rollup


def test_each_rule_finds_its_agent(spark, tmp_path):
    store = str(tmp_path)
    # Made-up roster and calls.
    spark.createDataFrame([
        (1, "Hunt Group", None, 9, 90, True, []), (2, "Ann Lee", "41231", 5, 50, True, ["A. Lee"]),
        (3, "Bo Ray", "41233", 5, 50, True, []), (4, "Cy Fox", "7777", None, None, True, []),
        (5, "main", "41234", 5, 50, True, []), (6, "Gone", "55555", 5, 50, False, [])],
        "id long, name string, extension string, branch_id long, dm_id long, active boolean, cdr_aliases array<string>",
    ).write.parquet(f"{store}/staff.parquet")
    spark.createDataFrame([(5, "Oak Vale", 50, True), (8, "Archer", 80, True)],
                          "id long, name string, dm_id long, active boolean").write.parquet(f"{store}/branches.parquet")
    call = lambda id, name, **more: {"id": id, "raw_user_name": name, "direction": "Inbound", **more}
    made_up_calls(spark, [
        call(1, "HG-Seat-01"), call(2, " ann  LEE"), call(3, "a. lee"), call(4, None, called_tn="555-7777", branch_id=6, dm_id=60),
        call(5, "Oakvale Front Three"), call(6, "Oakvale Front Four"), call(7, "hg-Oak Vale", called_tn="41231"),
        call(8, "Gone"), call(9, "Ann Lee", deleted_at=dt.datetime(2026, 1, 1)), call(10, "Bo Ray", staff_id=2),
        call(11, "4333 Kedzie", called_tn="41233"), call(12, "x", direction=None, calling_tn="41231"),
    ]).write.parquet(f"{store}/cdr_records.parquet")
    found = rematch.reresolve_stored_calls(CallStore(spark, store), f"{store}/new").collect()
    assert sorted(map(tuple, found)) == [
        (1, 1, 9, 90, "hunt"), (2, 2, 5, 50, "name"), (3, 2, 5, 50, "alias"), (4, 4, 6, 60, "extension"),
        (5, 3, 5, 50, "position"), (11, 3, 8, 80, "extension"), (12, 2, 5, 50, "extension")]
    written = spark.read.parquet(f"{store}/new/cdr_records.parquet")
    assert written.count() == 12 and written.where("staff_id is null").count() == 4
    for name in ("staff", "branches"):
        spark.read.parquet(f"{store}/{name}.parquet").write.parquet(f"{store}/new/{name}.parquet")
    assert rematch.reresolve_stored_calls(CallStore(spark, f"{store}/new"), f"{store}/newer").count() == 0


def test_name_and_alias_matches_agree_with_sql(spark, sf_dir, duck):
    found = jobs.reresolve_stored_calls(spark, sf_dir).where("matched_by in ('name', 'alias')")
    names = CallStore(spark, sf_dir).cdr_records.where(~norm("raw_user_name").rlike("^(hunt|hg)")).select("id")
    assert_same_rows(found.join(names, "id").select("id", "staff_id", "matched_by"), duck, rematch.MATCHED_BY_NAME_SQL)


def test_rollup_of_all_calls(spark, sf_dir, duck):
    assert_same_rows(jobs.stream_call_rollup(spark, sf_dir), duck, CALL_ROLLUP_SQL)


def test_rollup_goes_on_after_a_stop_with_late_calls(spark, tmp_path):
    landing, out, progress = (str(tmp_path / name) for name in ("landing", "rollup", "progress"))
    day = dt.date(2026, 1, 5)
    call = lambda id, **more: {"id": id, "call_date": day, "hour": 9, "branch_id": 1, "direction": "Inbound",
                               "answered": True, "duration_secs": 60, **more}
    first = made_up_calls(spark, [call(i) for i in range(40)] + [call(40, hour=None, branch_id=None, direction=None)])
    late = made_up_calls(spark, [call(41, duration_secs=-5), call(42, deleted_at=dt.datetime(2026, 2, 1)), call(43, hour=10)])
    for calls in (first.repartition(3), late):
        calls.write.mode("append").parquet(landing)
        start_call_rollup(spark, landing, out, progress, files_per_batch=1).awaitTermination()
    start_call_rollup(spark, landing, out, progress).awaitTermination()
    rows = lambda df: Counter(map(tuple, df.collect()))
    assert rows(read_call_rollup(spark, out)) == rows(hourly_totals(first.unionByName(late)))


def test_roster_records(spark, sf_dir, duck, tmp_path):
    store = CallStore(spark, sf_dir)
    touched = admin.roster_record_upsert(store, str(tmp_path))
    assert_same_rows(touched, duck, admin.ROSTER_RECORD_UPSERT_SQL)
    assert touched.count() > 0
    new_staff = spark.read.parquet(f"{tmp_path}/staff.parquet")
    assert new_staff.count() == len(bf.read(sf_dir, "staff")) + sum(r["staff_added"] for r in touched.collect())
    assert new_staff.select("id").distinct().count() == new_staff.count()
    assert spark.read.parquet(f"{tmp_path}/refused_records.parquet").where("refused is null").count() == 0
