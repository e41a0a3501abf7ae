"""Raw CSV uploads read back into upload rows: an exact round trip, odd cells included."""

import csv

import brute_force as bf

from switchyard.plans.uploads import cleaned_cdr_rows
from switchyard.sources.csv_uploads import read_csv_uploads

HEADER = ["\ufeffUser Name", "Direction ", "", "Duration", "Notes"]
# Made-up export rows with quotes, separators, line breaks and blanks inside cells.
ROWS = [
    ["Jo Smith", "Inbound", "", "0:01:00", "plain"],
    ["  Al  Two ", "outbound call", "x", "45", 'says "hi", twice'],
    ["", "IN", "", "", "two\nlines"],
    ["Ann, Lee", "transfer", "", "abc", ""],
]


def write(path, header, rows):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL, lineterminator="\n")
        w.writerow(header)
        fh.write("\n")  # a blank line, skipped by readers
        w.writerows(rows)


def test_round_trip_keeps_cells_and_numbers(spark, tmp_path):
    write(tmp_path / "2026-03-01_calls.csv", HEADER, ROWS)
    write(tmp_path / "2026-03-02_calls.csv", ["User", "Direction"], [["B", "in"], ["C", "out"]])
    files, rows = read_csv_uploads(spark, str(tmp_path), kind="cdr")
    got_files = {r["file_name"]: r for r in files.collect()}
    assert set(got_files) == {"2026-03-01_calls.csv", "2026-03-02_calls.csv"}
    assert [bf.norm(h) for h in got_files["2026-03-01_calls.csv"]["header"]] == [bf.norm(h) for h in HEADER]
    got = sorted((r["file_name"], r["row_number"], list(r["cells"])) for r in rows.collect())
    want = [("2026-03-01_calls.csv", i + 2, r) for i, r in enumerate(ROWS)] + [
        ("2026-03-02_calls.csv", 2, ["B", "in"]), ("2026-03-02_calls.csv", 3, ["C", "out"])]
    assert got == sorted(want)
    cleaned = {r["row_number"]: r for r in cleaned_cdr_rows(files, rows).collect()
               if r["file_name"] == "2026-03-01_calls.csv"}
    assert [cleaned[n]["call_direction"] for n in (2, 3, 4, 5)] == ["Inbound", "Outbound", "Inbound", None]
    assert cleaned[3]["user"] == "Al  Two" and cleaned[3]["duration_secs"] == 45


def test_wide_files_and_other_separators_are_read_whole(spark, tmp_path):
    wide = [f"Column {i}" for i in range(100)]
    (tmp_path / "wide.csv").write_text(",".join(wide) + "\n" + ",".join(map(str, range(100))) + "\n")
    for name, sep in {"semi colon.csv": ";", "tab.csv": "\t", "bar.csv": "|"}.items():
        (tmp_path / name).write_text(sep.join(["User", "Notes, other", "Direction"]) + "\r\n" + sep.join(["A", f'"x{sep}y"', "in"]) + "\r\n")
    files, rows = read_csv_uploads(spark, str(tmp_path))
    assert {r["file_name"]: len(r["header"]) for r in files.collect()} == {
        "wide.csv": 100, "semi colon.csv": 3, "tab.csv": 3, "bar.csv": 3}
    assert {r["file_name"]: r["cells"] for r in rows.collect()} == {
        "wide.csv": [str(i) for i in range(100)], "semi colon.csv": ["A", "x;y", "in"],
        "tab.csv": ["A", "x\ty", "in"], "bar.csv": ["A", "x|y", "in"]}
