"""Roster edits and the user-list source on hand-built rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from switchyard.plans import admin
from switchyard.sources.tables import CallStore
from switchyard.sources.user_list import read_user_list


def test_deactivate_and_exact_name(spark, sf_dir):
    st = CallStore(spark, sf_dir)
    some = st.staff.filter("active").orderBy("id").first()
    staff, branches = admin.deactivate(st, staff_ids=[some["id"]], branch_ids=[1])
    assert staff.filter(F.col("id") == some["id"]).first()["active"] is False
    assert staff.filter("active").count() == st.staff.filter("active").count() - 1
    assert branches.filter(F.col("id") == 1).first()["active"] is False
    names = spark.createDataFrame([(f"  {some['name'].upper()} ",), ("Nobody At All",)], "name string")
    got = {r["name"]: r["staff_id"] for r in admin.staff_by_exact_name(st, names).collect()}
    want = st.staff.filter("active").filter(F.lower(F.trim("name")) == some["name"].strip().lower()).agg(
        F.min("id")).first()[0]
    assert got[f"  {some['name'].upper()} "] == want and got["Nobody At All"] is None


def test_upsert_mapping_records(spark, sf_dir):
    st = CallStore(spark, sf_dir)
    # made-up admin records: an existing branch renamed twice, a new branch with a new manager
    recs = spark.createDataFrame([
        (1, 1, "Renamed Once", " Zed Quill", None, None, None, None, "New Person", "19999", None),
        (2, 1, "Renamed Twice", "Zed Quill", None, None, None, None, None, None, None),
        (3, 500, "Brand New", "Ith Someone", "1 Main St", None, None, None, "Other Person", None, ["OP"]),
        (4, None, "No Id", "Ith Someone", None, None, None, None, "Skipped", None, None),
    ], "record_no int, branch_id bigint, branch_name string, dm_name string, address string, phone string, "
       "fax string, opened string, staff_name string, extension string, cdr_aliases array<string>")
    dms, branches, staff = admin.upsert_mapping_records(st, recs)
    d = {r["key"]: r for r in dms.collect()}
    assert d["zed"]["name"] == "Zed Quill" and d["zed"]["id"] > max(x["id"] for x in st.district_managers.collect())
    assert d["ith"]["id"] == 1 and d["ith"]["name"] == "Ith Someone"
    b = {r["id"]: r for r in branches.collect()}
    assert b[1]["name"] == "Renamed Twice" and b[1]["dm_id"] == d["zed"]["id"]
    assert b[500]["name"] == "Brand New" and b[500]["dm_id"] == 1 and b[500]["active"]
    new = staff.join(st.staff, "id", "left_anti").orderBy("id").collect()
    assert [(r["name"], r["username"], r["cdr_aliases"]) for r in new] == [
        ("New Person", "new.person", ["New Person"]), ("Other Person", "other.person", ["OP"])]


def test_user_list(spark, sf_dir, tmp_path):
    st = CallStore(spark, sf_dir)
    someone = st.staff.filter(F.col("username").isNotNull()).orderBy("id").first()
    # made-up user list; passwords are placeholders and must not be read
    users = [
        {"name": "Pat Admin", "username": "Pat.Admin ", "password": "placeholder", "role": "superadmin",
         "branches_managed": []},
        {"name": someone["name"], "username": someone["username"], "password": "placeholder", "role": "staff",
         "branches_managed": []},
        {"name": "Gone", "username": "gone", "password": "placeholder", "role": "viewer", "active": False},
    ]
    path = tmp_path / "users.json"
    path.write_text(json.dumps(users, indent=2))
    got = {r["email"]: r for r in read_user_list(spark, str(path), st.staff, st.app_users, "example.test").collect()}
    assert set(got) == {"pat.admin@example.test", f"{someone['username'].strip().lower()}@example.test"}
    assert got[f"{someone['username'].strip().lower()}@example.test"]["staff_id"] == someone["id"]
    assert "password" not in next(iter(got.values())).asDict()
    assert isinstance(next(iter(got.values()))["created_at"], dt.datetime)
