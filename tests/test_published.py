"""Published stores: changes appear as a whole, and write only the months that they touch."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from switchyard.plans import accounts, dashboard, maintenance, rematch, uploads
from switchyard.plans.nightly import REPORT, nightly_publish
from switchyard.plans.rollups import ROLLUP
from switchyard.sources.published import Change, PublishedStore, publish_tables
from switchyard.sources.tables import CallStore
from switchyard.streaming.rollup import hourly_totals
from switchyard.streaming.uploads import load_micro_batch

TABLES = ["cdr_records", "ingestion_issues", "ingestion_batches", "deletion_log", "staff", "branches",
          "district_managers", "remap_requests", "raw_uploads", "app_users", "user_list", "deactivation_requests",
          "upload_files", "upload_rows"]


@pytest.fixture
def published(spark, small_dir, tmp_path):
    return publish_tables(CallStore(spark, small_dir), str(tmp_path / "store"), TABLES, key_buckets=4)


def rows(df):
    return sorted(map(str, df.collect()))


def test_reports_are_those_of_the_plain_store(spark, small_dir, published):
    plain = CallStore(spark, small_dir)
    assert dashboard.kpis(published).collect() == dashboard.kpis(plain).collect()
    assert rows(dashboard.branch_summary(published)) == rows(dashboard.branch_summary(plain))


def test_deleting_a_batch_leaves_other_months_alone(spark, small_dir, published):
    # A made-up batch: copies of some calls of two months.
    change = Change(published)
    copies = published.cdr_records.where("call_month in ('2026-02', '2026-04') and id % 7 = 0")
    change.append("cdr_records", copies.withColumns({"batch_id": F.lit("made-up"), "dedup_key": F.concat("dedup_key", F.lit("x"))}))
    loaded = change.publish()
    archived = maintenance.publish_batch_deletion(loaded, "made-up", "tester").collect()
    after = PublishedStore(spark, published.base_dir)
    of = lambda store, *months: {f for f in store.folders["cdr_records"] if f.endswith(months)}
    assert len(of(loaded, "2026-02", "2026-04")) == 4 and len(of(after, "2026-02", "2026-04")) == 2
    assert not of(loaded, "2026-02", "2026-04") & of(after, "2026-02", "2026-04")
    others = ("2026-01", "2026-03", "2026-05", "2026-06", "PARTITION__")
    assert of(after, *others) == of(published, *others) and len(of(after, *others)) == 5
    assert rows(after.cdr_records) == rows(published.cdr_records)
    assert after.table("cdr_records_archive").count() == len(archived) == copies.count() > 0
    log = after.deletion_log.orderBy(F.desc("id")).first()
    assert (log.batch_id, log.rows_archived, log.deleted_by) == ("made-up", len(archived), "tester")
    assert rows(loaded.cdr_records.where("batch_id = 'made-up'").select("id")) == rows(copies.select("id"))  # still readable


def test_remapping_and_rematching_equal_the_plain_plans(spark, small_dir, published, tmp_path):
    plan = maintenance.remap_unmapped_names(published)
    expected = rows(plan.cdr_records.drop("call_month")), rows(plan.calls)
    assert rows(maintenance.publish_remap(published)) == expected[1]
    after = PublishedStore(spark, published.base_dir)
    assert rows(after.cdr_records.drop("call_month")) == expected[0]
    found = rows(rematch.reresolve_stored_calls(published, str(tmp_path / "plain")))
    whole = rows(spark.read.parquet(str(tmp_path / "plain" / "cdr_records.parquet")))
    again = publish_tables(CallStore(spark, small_dir), str(tmp_path / "other"), TABLES)
    assert rows(rematch.publish_rematch(again)) == found
    assert rows(PublishedStore(spark, again.base_dir).cdr_records.drop("call_month")) == whole


def test_a_stopped_nightly_run_changes_nothing_and_can_be_repeated(spark, published, monkeypatch):
    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(Change, "replace", stop)  # after calls, issues and ledger were written
        with pytest.raises(InterruptedError):
            nightly_publish(published)
    assert len(glob.glob(f"{published.base_dir}/cdr_records/version=*")) == 2
    seen = PublishedStore(spark, published.base_dir)
    assert (seen.number, seen.folders) == (published.number, published.folders)
    report = nightly_publish(seen).orderBy("call_date").collect()
    after = PublishedStore(spark, published.base_dir)
    added = after.cdr_records.count() - published.cdr_records.count()
    assert sum(r.new_calls for r in report) == added > 0
    assert sum(r.total_calls for r in report) == after.cdr_records.where("deleted_at is null").count()
    assert after.ingestion_batches.count() == published.ingestion_batches.count() + published.raw_uploads.count()
    again = nightly_publish(after).orderBy("call_date").collect()
    assert again == [type(r)(**{**r.asDict(), "new_calls": 0}) for r in report]
    newest = PublishedStore(spark, published.base_dir)
    assert rows(newest.table(REPORT)) == rows(spark.createDataFrame(again)) and newest.cdr_records.count() == after.cdr_records.count()


def test_only_one_of_two_changes_wins(spark, published):
    first, second = Change(published), Change(published)
    first.replace("staff", published.staff.limit(1))
    first.publish()
    second.replace("staff", published.staff.limit(2))
    with pytest.raises(RuntimeError, match="published by another run"):
        second.publish()
    assert PublishedStore(spark, published.base_dir).staff.count() == 1
    assert not os.path.exists(f"{published.base_dir}/versions/000000003.json")


def test_user_list_is_stored_once(spark, published):
    # Made-up entries: an inactive one, two that only look so, and two without a usable name.
    entry = '{"name": "%s", "username": "%s", "role": "viewer", "active": %s}'
    listed = [entry % ("A B", "a.b", "false"), entry % ("C D", "C.D ", '"false"'), entry % ("E F", "e.f", "0"),
              entry % ("\\t", "g.h", "true"), "[1]"]
    change = Change(published)
    change.replace("user_list", spark.createDataFrame(list(enumerate(listed)), "entry_id long, entry string"))
    store = change.publish()
    found = accounts.publish_user_list(store).collect()
    assert {r.email: r.existed for r in found} == {"c.d@calls.invalid": False, "e.f@calls.invalid": False}
    after = PublishedStore(spark, store.base_dir)
    assert after.app_users.count() == store.app_users.count() + 2 == after.app_users.select("id").distinct().count()
    assert {r.entry_id for r in after.table("refused_users").collect()} == {3, 4}
    assert all(r.existed for r in accounts.publish_user_list(after).collect())
    assert rows(PublishedStore(spark, store.base_dir).app_users) == rows(after.app_users)


def test_deactivations_are_stored(spark, published):
    report = accounts.publish_deactivations(published).collect()
    after = PublishedStore(spark, published.base_dir)
    for table, kind in (("staff", "staff"), ("branches", "branch")):
        active = {r.id: r.active for r in report if r.kind == kind}
        changed = {r.id for r in report if r.kind == kind and r.deactivated}
        old = {r.id: r for r in published.table(table).collect()}
        new = {r.id: r for r in after.table(table).collect()}
        assert {i: r.active for i, r in new.items()} == active
        assert changed == {i for i in old if old[i].updated_at != new[i].updated_at}
        assert changed == {i for i in old if old[i] != new[i]}
    refused = after.table("refused_requests").collect()
    assert refused and all(r.staff_id is None and r.branch_id is None for r in refused)
    assert not any(r.deactivated for r in accounts.publish_deactivations(after).collect())


def test_roster_ledger_is_stored_once(spark, published):
    report = accounts.publish_roster_ledger(published).collect()
    after = PublishedStore(spark, published.base_dir)
    stored = after.ingestion_batches.where("kind = 'mapping'").join(
        published.ingestion_batches.select("id"), "id", "left_anti").select("file_name", "status", "error", "rows_total", "rows_inserted", "rows_failed")
    assert rows(stored) == sorted(map(str, report)) and report
    added = after.ingestion_issues.count() - published.ingestion_issues.count()
    assert added == sum(r.rows_failed for r in report)
    accounts.publish_roster_ledger(after)
    again = PublishedStore(spark, published.base_dir)
    assert again.ingestion_batches.count() == after.ingestion_batches.count()
    assert again.ingestion_issues.count() == after.ingestion_issues.count()


def test_large_loads_compare_keys_without_shuffling_stored_ones(spark, published, monkeypatch):
    keys = published.cdr_records.select("dedup_key")
    assert rows(published.call_keys()) == rows(keys)
    load = keys.where("dedup_key < '2'").union(spark.createDataFrame([("new",)], "dedup_key string"))
    expected = rows(uploads.taken_keys(load, published.call_keys()))
    monkeypatch.setattr(uploads, "is_small", lambda df: False)  # as for a load beyond the broadcast bound
    found = uploads.taken_keys(load, published.call_keys(), buckets=published.key_buckets)
    assert rows(found) == expected == rows(keys.where("dedup_key < '2'"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    stored_side = plan[plan.index("ShuffledHashJoin"):].split("Exchange")[0]
    assert "call_keys" in stored_side and "Bucketed: true" in stored_side

    # The keys of deleted calls are free again.
    batch = maintenance.largest_batch(published)
    maintenance.publish_batch_deletion(published, batch, "tester")
    after = PublishedStore(spark, published.base_dir)
    assert rows(after.call_keys()) == rows(after.cdr_records.select("dedup_key"))


def test_a_replayed_micro_batch_is_stored_once(spark, published, tmp_path):
    files = published.upload_files.where("kind = 'cdr'").orderBy("uploaded_at").limit(2)
    landed = published.upload_rows.join(files, "file_name", "left_semi")
    load_micro_batch(spark, published.base_dir, landed, 0, "uploads")
    after = PublishedStore(spark, published.base_dir)
    assert after.cdr_records.count() > published.cdr_records.count()
    load_micro_batch(spark, published.base_dir, landed, 0, "uploads")
    assert PublishedStore(spark, published.base_dir).number == after.number
    load_micro_batch(spark, published.base_dir, landed, 1, "uploads")  # the same rows sent again
    again = PublishedStore(spark, published.base_dir)
    assert again.number == after.number + 1 and again.cdr_records.count() == after.cdr_records.count()


def test_the_rollup_stays_right_without_being_rebuilt(spark, published):
    before = rows(hourly_totals(published.cdr_records))
    found = maintenance.maintain_call_rollup(published, "tester").collect()
    after = PublishedStore(spark, published.base_dir)
    anew = hourly_totals(after.cdr_records)
    assert rows(after.table(ROLLUP)) == rows(anew) != before
    key = lambda r: (r.call_date, r.hour, r.branch_id)
    old, new = ({key(r): tuple(r)[3:] for r in df.collect()} for df in (hourly_totals(published.cdr_records), anew))
    assert {key(r): tuple(r)[3:] for r in found} == {
        k: new.get(k, (0,) * 6) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    nightly_publish(after)
    newest = PublishedStore(spark, published.base_dir)
    assert rows(newest.table(ROLLUP)) == rows(hourly_totals(newest.cdr_records)) != rows(anew)
