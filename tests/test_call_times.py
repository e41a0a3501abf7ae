"""Calls back, peaks of running calls, accounts and roster flags against reference SQL and row-by-row rules."""

import os
from collections import defaultdict
from datetime import date

import duckdb
import pytest

from switchyard import jobs

DATA = os.environ["TEST_DATA_DIR"]


def rows(query, folder):
    return duckdb.connect().execute(query.replace("@", f"{folder}/")).fetchall()


def moment(day, text):
    import re

    found = re.fullmatch(r"(\d{1,2}):(\d\d)(?::(\d\d))?(?:\s*([ap])m)?", (text or "").strip().lower())
    if day is None or not found:
        return None
    hour, minute, second = int(found[1]), int(found[2]), int(found[3] or 0)
    if minute > 59 or second > 59 or not (1 <= hour <= 12 if found[4] else hour <= 23):
        return None
    hour = hour % 12 + 12 * (found[4] == "p") if found[4] else hour
    return day * 86400 + hour * 3600 + minute * 60 + second


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return f"{DATA}/{request.param}"


@pytest.fixture(scope="module")
def calls(folder):
    return rows("select id, date_diff('day', date '1970-01-01', call_date), call_time, direction, answered, calling_tn,"
                " called_tn, branch_id, duration_secs from '@cdr_records.parquet' where deleted_at is null", folder)


def test_callbacks_match_a_search_of_all_later_calls(spark, folder, calls):
    digits = lambda text: "".join(c for c in text or "" if "0" <= c <= "9")
    backs = defaultdict(list)
    for id, day, time, direction, _, _, called, *_ in calls:
        if direction == "Outbound" and moment(day, time) is not None and digits(called):
            backs[digits(called)].append((moment(day, time), id))
    expected = []
    for id, day, time, direction, answered, calling, *_ in calls:
        if direction == "Inbound" and answered is False and digits(calling):
            at = moment(day, time)
            back = min((b for b in backs[digits(calling)] if at is not None and b[0] > at), default=None)
            expected.append((id, digits(calling), back and back[1], back and back[0] - at))
    found = [tuple(r) for r in jobs.missed_call_callbacks(spark, folder).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_peaks_match_counting_at_every_start(spark, folder, calls):
    by_branch = defaultdict(list)
    for _, day, time, _, _, _, _, branch, seconds in calls:
        at = moment(day, time)
        if branch is not None and seconds is not None and seconds > 0 and at is not None:
            by_branch[branch].append((at, at + seconds))
    expected = {}
    for branch, spans in by_branch.items():
        for at in sorted({start for start, _ in spans}):
            running = sum(start <= at < end for start, end in spans)
            if running > expected.get((branch, at // 86400), (0,))[0]:
                expected[branch, at // 86400] = (running, at % 86400)
    found = {(r.branch_id, (r.call_date - date(1970, 1, 1)).days): (r.peak_calls, r.peak_second)
             for r in jobs.branch_peak_calls(spark, folder).collect()}
    assert found == expected


def test_accounts_link_to_staff_by_id_or_name(spark, folder):
    expected = rows(
        "with s as (select lower(trim(name)) n, min(id) id from '@staff.parquet' where active group by 1) "
        "select u.id, coalesce(u.staff_id, s.id), s.id from '@app_users.parquet' u "
        "left join s on s.n = lower(trim(u.name)) and trim(u.name) <> ''", folder)
    assert sorted(map(tuple, jobs.user_staff_link(spark, folder).collect()), key=str) == sorted(expected, key=str)


def test_deactivation_keeps_all_rows_and_spares_staff_of_a_branch(spark, folder):
    expected = rows(
        "with r as (from '@deactivation_requests.parquet') "
        "select 'staff', s.id, active and s.id not in (select staff_id from r where staff_id is not null) from '@staff.parquet' s "
        "union all select 'branch', b.id, active and b.id not in "
        "(select branch_id from r where staff_id is null and branch_id is not null) from '@branches.parquet' b", folder)
    found = jobs.staff_soft_delete(spark, folder)
    assert sorted(map(tuple, found.select("kind", "id", "active").collect()), key=str) == sorted(expected, key=str)


def test_user_list_takes_the_last_valid_entry(spark, folder):
    import json

    expected = {}
    for _, text in sorted(rows("select entry_id, entry from '@user_list.parquet' where entry is not null", folder)):
        try:
            entry = json.loads(text)
        except ValueError:
            continue
        if isinstance(entry, dict) and entry.get("active") is not False and entry.get("role") in (
                "superadmin", "executive", "district_manager", "staff", "viewer") and all(
                isinstance(entry.get(k), str) and entry[k].strip() for k in ("name", "username")):
            expected[entry["username"].strip().lower() + "@calls.invalid"] = (
                entry["name"], entry["role"], entry.get("branches_managed") or [])
    found = {r.email: (r.name, r.role, r.branches_managed) for r in jobs.user_seed_load(spark, folder).collect()}
    assert found == expected


def test_roster_ledger_counts_add_up(spark, folder):
    for row in jobs.roster_load_ledger(spark, folder).collect():
        assert row.rows_inserted + row.rows_failed == row.rows_total
        assert (row.status == "failed") == (row.error is not None)


def test_talk_days_count_each_second_once(spark, folder):
    calls = rows("select staff_id, call_date, call_time, duration_secs from '@cdr_records.parquet' where deleted_at is null"
                 " and answered and staff_id is not null and duration_secs > 0 and call_date is not null", folder)
    days = defaultdict(list)
    for staff, day, time, seconds in calls:
        if (at := moment(0, time)) is not None:
            days[staff, day].append((at, at + seconds))
    expected = {}
    for key, spans in days.items():
        busy = {second for start, end in spans for second in range(start, end)}
        first, last = min(busy), max(busy) + 1
        pause = longest = 0
        for second in range(first, last):
            pause = 0 if second in busy else pause + 1
            longest = max(longest, pause)
        expected[key] = (len(spans), len(busy), first, last, longest)
    found = {(r.staff_id, r.call_date): tuple(r)[2:] for r in jobs.agent_talk_days(spark, folder).collect()}
    assert found == expected and found


def test_constraints_count_values_and_broken_ones(spark, folder):
    reference = lambda table, column, other: (
        f"select '{table}', '{column}', 'reference', count({column}), count({column}) filter ({column} not in "
        f"(select id from '@{other}.parquet' where id is not null)) from '@{table}.parquet'")
    value = lambda table, column, values: (
        f"select '{table}', '{column}', 'value', count({column}), count({column}) filter ({column} not in {values}) from '@{table}.parquet'")
    unique = lambda table, column: (
        f"select '{table}', '{column}', 'unique', count({column}), count({column}) filter (n > 1) from "
        f"(select {column}, count(*) over (partition by {column}) n from '@{table}.parquet')")
    queries = [reference(*r.split()) for r in (
        "branches dm_id district_managers", "staff dm_id district_managers", "cdr_records dm_id district_managers",
        "staff branch_id branches", "cdr_records branch_id branches", "app_users staff_id staff",
        "cdr_records staff_id staff", "cdr_records batch_id ingestion_batches", "ingestion_issues batch_id ingestion_batches")]
    queries += [unique("district_managers", "key"), unique("app_users", "email"), unique("cdr_records", "dedup_key")]
    queries += [value("cdr_records", "direction", "('Inbound', 'Outbound')"),
                value("ingestion_batches", "status", "('pending', 'processing', 'completed', 'failed')"),
                value("app_users", "role", "('superadmin', 'executive', 'district_manager', 'staff', 'viewer')")]
    found = sorted(map(tuple, jobs.check_store_constraints(spark, folder).collect()))
    assert len(found) == 15 and found == sorted(rows(" union all ".join(queries), folder))
