"""Who sees which calls, every filter, and the manager view, on made-up rows."""

import datetime as dt

import pytest
from helpers import made_up_calls

from switchyard.operators.scope import Filters, Scope, scoped
from switchyard.plans import dashboard, quality
from switchyard.sources.tables import CallStore

DAY = dt.date(2026, 3, 2)


def call(id, branch, staff, direction="Inbound", answered=True, **more):
    return {"id": id, "branch_id": branch, "staff_id": staff, "direction": direction, "answered": answered,
            "duration_secs": 10 * id, "dm_id": 7 if branch == 1 else None, "call_date": DAY, "hour": 9, **more}


CALLS = [
    call(1, 1, 11), call(2, 1, None, answered=False, raw_user_name="Ann"), call(3, 2, 12, "Outbound"),
    call(4, 2, 12, "Outbound", False, call_date=dt.date(2026, 3, 5)), call(5, None, None, call_date=None, hour=None),
    call(6, None, 11, None), call(7, 1, 11, deleted_at=dt.datetime(2026, 4, 1)),
]


@pytest.fixture(scope="module")
def calls(spark):
    return made_up_calls(spark, CALLS)


@pytest.mark.parametrize("filters,ids", [
    (dict(), {1, 2, 3, 4, 5, 6}), (dict(branch_id=1), {1, 2}), (dict(dm_id=7), {1, 2}), (dict(staff_id=11), {1, 6}),
    (dict(date="2026-03-02"), {1, 2, 3, 6}), (dict(start="2026-03-03"), {4}), (dict(end=DAY), {1, 2, 3, 6}),
    (dict(direction="Outbound"), {3, 4}), (dict(direction="all"), {1, 2, 3, 4, 5, 6}),
    (dict(outcome="answered"), {1, 3, 5, 6}), (dict(outcome="missed"), {2}), (dict(outcome="noresp"), {4}),
    (dict(mapping="nodistrict"), {5, 6}), (dict(mapping="nostaff"), {2, 5}), (dict(mapping="unmapped"), {2, 5, 6}),
    (dict(search="aNN"), {2}), (dict(branch_id=2, outcome="answered"), {3}),
])
def test_filters(calls, filters, ids):
    assert {r.id for r in scoped(calls, filters=Filters(**filters)).collect()} == ids


@pytest.mark.parametrize("scope,ids", [
    (Scope.everything(), {1, 2, 3, 4, 5, 6}), (Scope.branches([1]), {1, 2}), (Scope.branches([1, 2]), {1, 2, 3, 4}),
    (Scope.branches([]), set()), (Scope.staff(11), {1, 6}), (Scope.staff(None), set()),
])
def test_scopes(calls, scope, ids):
    assert {r.id for r in scoped(calls, scope).collect()} == ids


@pytest.fixture(scope="module")
def store(spark, calls, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("store"))
    calls.write.parquet(f"{folder}/cdr_records.parquet")
    spark.createDataFrame([(1, "Oak", 7), (2, "Elm", None), (3, "Ash", 7)], "id long, name string, dm_id long").write.parquet(
        f"{folder}/branches.parquet")
    spark.createDataFrame([(7, "Di")], "id long, name string").write.parquet(f"{folder}/district_managers.parquet")
    spark.createDataFrame([(11, "Bo", 1), (12, "Cy", 2)], "id long, name string, branch_id long").write.parquet(f"{folder}/staff.parquet")
    spark.createDataFrame(
        [("a", "district_manager", True, None, [1, 2, 2]), ("b", "district_manager", True, None, None),
         ("c", "district_manager", False, None, [1]), ("d", "staff", True, 11, [])],
        "id string, role string, active boolean, staff_id long, branches_managed array<long>",
    ).write.parquet(f"{folder}/app_users.parquet")
    return CallStore(spark, folder)


def test_manager_dashboard(store):
    rows = dashboard.manager_dashboard(store).collect()
    of = lambda user, section: [(r.label, r.total_calls, r.inbound, r.outbound) for r in rows if (r.user_id, r.section) == (user, section)]
    assert {r.user_id for r in rows} == {"a", "b"}
    assert of("a", "kpis") == [(None, 4, 2, 2)] and of("b", "kpis")[0][1] == 0
    assert of("a", "branch") == [("Elm", 2, 0, 2), ("Oak", 2, 2, 0)]
    assert of("a", "hour") == [("9", 4, 2, 2)]
    assert sorted(of("a", "agent")) == [("Ann", 1, 1, 0), ("Bo", 1, 1, 0), ("Cy", 2, 0, 2)]


def test_kpis_of_each_user(store):
    assert {r.user_id: r.total_calls for r in dashboard.kpis_by_user_scope(store).collect()} == {"a": 4, "b": 0, "d": 2}


def test_longest_calls_and_unmapped_names(store):
    assert [(r.direction, r.id) for r in dashboard.longest_call_by_direction(store).collect()] == [("Inbound", 5), ("Outbound", 4)]
    assert [tuple(r) for r in quality.unmapped_staff_names(store).collect()] == [("Ann", 1, None)]
