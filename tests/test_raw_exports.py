"""Loading raw export files as they were sent."""

import datetime as dt

import brute_force as bf
from switchyard.plans.ingest import land_raw_exports
from switchyard.sources.raw_uploads import file_lines, read_raw_uploads
from switchyard.sources.tables import CallStore


def test_lines_of_text_files():
    # Made-up file contents.
    text = '\ufeff\r\nUser;Note, more;Direction\r\n"A ""B""; C";"two\r\nlines";in\r\n\r\n;;\r\n'.encode()
    assert list(file_lines("x.CSV", text)) == [["User", "Note, more", "Direction"], ['A "B"; C', "two\r\nlines", "in"], ["", "", ""]]
    assert list(file_lines("x.csv", b"")) == list(file_lines("x.xlsx", b"no workbook")) == []
    wide = ",".join(map(str, range(100))).encode()
    assert len(next(file_lines("x.csv", wide))) == 100


def test_refused_and_unreadable_files_have_no_rows(spark):
    day = dt.datetime(2026, 1, 1)
    raw = spark.createDataFrame(
        [("a.csv", b"User,Direction\nx,in\n", day)] * 2 + [("b.xls", b"User,Direction\nx,in\n", day), ("c.xlsx", b"PK", day),
         ("d.csv", None, day), (None, b"Direction\nin\n", day)], "file_name string, content binary, uploaded_at timestamp")
    files, rows = read_raw_uploads(raw)
    assert {r.file_name: r.header for r in files.collect()} == {"a.csv": ["User", "Direction"], "b.xls": [], "c.xlsx": [], "d.csv": []}
    assert {(r.file_name, r.row_number, *r.cells) for r in rows.collect()} == {("a.csv", 2, "x", "in")}


def test_a_second_load_stores_nothing(spark, small_dir, tmp_path):
    store, out = CallStore(spark, small_dir), str(tmp_path)
    for name in ("cdr_records", "ingestion_issues", "ingestion_batches", "staff", "branches", "raw_uploads"):
        store.table(name).write.parquet(f"{out}/{name}.parquet")
    before = store.cdr_records.count()
    landed = land_raw_exports(CallStore(spark, out), out)
    keys = landed.select("dedup_key").distinct().count()
    assert keys == landed.count() > 0
    loaded = CallStore(spark, out)
    assert loaded.cdr_records.count() == before + keys
    ledger = loaded.ingestion_batches.join(landed.select("file_name").distinct(), "file_name")
    assert ledger.where("status = 'completed'").agg({"rows_inserted": "sum"}).first()[0] == keys
    assert loaded.ingestion_issues.select("id").distinct().count() == loaded.ingestion_issues.count()
    assert land_raw_exports(loaded, str(tmp_path / "again")).count() == 0

    # The calls are those that a row-by-row reading of the same lines finds first.
    files, rows = read_raw_uploads(store.raw_uploads)
    for name, df in (("upload_files", files), ("upload_rows", rows)):
        df.write.parquet(f"{out}/plain/{name}.parquet")
    for name in ("staff", "branches"):
        store.table(name).write.parquet(f"{out}/plain/{name}.parquet")
    uploaded = {r.file_name: r.uploaded_at for r in files.collect()}
    staff, branches = bf.read(small_dir, "staff"), sorted(bf.read(small_dir, "branches"), key=lambda b: b["id"])
    stored, first = {r["dedup_key"] for r in bf.read(small_dir, "cdr_records")}, {}
    for r in sorted(bf.cdr_rows(f"{out}/plain"), key=lambda r: (uploaded[r["file_name"]], r["file_name"], r["row_number"])):
        cells, key = r["cells"], r["dedup_key"]
        lost = (r["is_system"] and bf.system_name(r["user_name"], cells, staff, branches) == r["user_name"]
                and not bf.staff_by_suffix(staff, cells["answered_ext"])[0])
        if key and key not in stored and not lost:
            first.setdefault(key, (r["file_name"], r["row_number"], r["direction"], r["call_date"], r["duration_secs"],
                                   cells["calling_tn"] or None, cells["called_tn"] or None))
    assert {r[0]: tuple(r)[1:] for r in landed.collect()} == first
