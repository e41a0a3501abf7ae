"""Row-by-row restatement of the upload rules in plain Python, used as an independent check.

Written straight from the rule descriptions, one row at a time, with no Spark involved.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re

import pyarrow.parquet as pq

from switchyard.sources.keywords import CDR_HEADER_KEYWORDS, MAPPING_HEADER_KEYWORDS

EDGE = re.compile("^[\\s\\ufeff]+|[\\s\\ufeff]+$")
RUNS = re.compile("[\\s\\ufeff]+")


def trim(s) -> str:
    """Leading/trailing white space (Unicode) and byte-order marks removed; None as ''."""
    return EDGE.sub("", s or "")


def norm(s) -> str:
    """trim, white-space runs collapsed to one space, lower case."""
    return RUNS.sub(" ", trim(s)).lower()


def digits(s) -> str:
    return re.sub(r"[^0-9]", "", s or "")


def detect(headers: list[str], spec: dict[str, list[str]]) -> dict[str, int]:
    normed = [norm(h) for h in headers]
    found = {}
    for field, kws in spec.items():
        pos = next((i for i, h in enumerate(normed) if h in kws), None)
        if pos is None:
            for i, h in enumerate(normed):
                if any(len(k) > 2 and re.search(r"(^|[^a-z0-9])" + re.escape(k) + r"([^a-z0-9]|$)", h) for k in kws):
                    pos = i
                    break
        if pos is not None:
            found[field] = pos
    return found


def duration(s: str) -> int:
    if s == "":
        return 0
    if ":" in s:
        parts = []
        for p in s.split(":"):
            m = re.match(r"^\s*([+-]?\d+)", p)
            parts.append(int(m.group(1)) if m else 0)
        while len(parts) < 3:
            parts.insert(0, 0)
        h, m_, sec = parts[-3:]
        return h * 3600 + m_ * 60 + sec
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", s):
        v = float(s)
        return int(math.trunc(v)) if math.isfinite(v) else 0
    return 0


MONTHS = {m: i + 1 for i, m in enumerate(["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct",
                                          "nov", "dec"])}


def parse_date(t: str):
    try:
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
            return dt.date(int(t[:4]), int(t[5:7]), int(t[8:10]))
        m = re.fullmatch(r"(\d{1,2})[-/](\d{1,2})[-/](\d{4})", t)
        if m:
            return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
        m = re.fullmatch(r"([A-Za-z]{3})\s+(\d{1,2}),?\s+(\d{4})", t)
        if m and m.group(1).lower() in MONTHS:
            return dt.date(int(m.group(3)), MONTHS[m.group(1).lower()], int(m.group(2)))
    except ValueError:
        return None
    return None


def direction(cell: str):
    v = norm(cell)
    return "Inbound" if v.startswith("in") else "Outbound" if v.startswith("out") else None


def answered(cell: str) -> bool:
    v = norm(cell)
    return bool(v) and (v.startswith(("yes", "answer", "connect")) or v in ("yes", "y", "true", "1"))


def is_system(user: str) -> bool:
    return bool(re.search(r"hunt group|auto attendant|hg\)|aa\)", user, re.I)) or user.strip().lower().startswith(
        "main")


def hour(t):
    m = re.match(r"^(\d{1,2}):", t or "")
    return int(m.group(1)) if m else None


def last_digits(s: str, n: int) -> str:
    d = digits(s)
    return d[-n:] if len(d) > n else d


def read(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def system_name(user: str, row: dict, staff: list[dict], branches: list[dict]) -> str:
    """The name under which a hunt-group, attendant or main-line user's call is keyed."""
    if not is_system(user) or staff_by_suffix(staff, row["answered_ext"])[0]:
        return user
    text = norm(user).replace(" ", "")
    for b in branches:
        key = norm(b["name"]).replace(" ", "")
        if b["active"] and len(key) >= 3 and key in text:
            return "HG-" + b["name"]
    called = staff_by_suffix(staff, row["called_tn"])[0]
    branch = next((s["branch_id"] for s in staff if s["id"] == called), None)
    if branch is not None:
        return "HG-" + next((b["name"] for b in branches if b["id"] == branch and b["active"]), str(branch))
    seat = digits(row["called_tn"]) or digits(row["calling_tn"])
    return "HG-Seat-" + seat[-5:] if seat else user


def cdr_rows(data_dir: str) -> list[dict]:
    """Every distinct row of CDR files with its derived fields."""
    files = {f["file_name"]: f for f in read(data_dir, "upload_files") if f["kind"] == "cdr"}
    staff, branches = read(data_dir, "staff"), sorted(read(data_dir, "branches"), key=lambda b: b["id"])
    seen = set()
    out = []
    for r in read(data_dir, "upload_rows"):
        f = files.get(r["file_name"])
        if f is None or (r["file_name"], r["row_number"]) in seen:
            continue
        seen.add((r["file_name"], r["row_number"]))
        pos = detect(f["header"], CDR_HEADER_KEYWORDS)
        cells = r["cells"]

        def cell(field):
            i = pos.get(field)
            return trim(cells[i]) if i is not None and i < len(cells) and cells[i] is not None else ""

        row = {k: cell(k) for k in CDR_HEADER_KEYWORDS}
        d = direction(row["direction"])
        fallback = row["source_file"][:10] if row["source_file"] else r["file_name"][:10]
        call_date = parse_date(row["date"]) or parse_date(fallback)
        secs = duration(row["duration"])
        user = row["user"] or last_digits(row["called_tn"] if d == "Inbound" else row["calling_tn"], 7)
        if row["local_call_id"] or row["remote_call_id"]:
            parts = [row["local_call_id"], row["remote_call_id"], d or ""]
        else:
            parts = [system_name(user, row, staff, branches), d or "", call_date.isoformat() if call_date else "", row["time"], str(secs),
                     row["calling_tn"], row["called_tn"]]
        out.append({
            "file_name": r["file_name"], "row_number": r["row_number"], "cells": row, "direction": d,
            "answered": answered(row["answered"]), "duration_secs": secs, "call_date": call_date,
            "call_time": row["time"] or None, "hour": hour(row["time"]), "user_name": user,
            "is_system": is_system(row["user"]),
            "dedup_key": hashlib.sha256("|".join(parts).encode()).hexdigest() if d else None,
        })
    return out


def payload(header: list[str], cells: list[str]) -> dict:
    names = [header[0].lstrip("\ufeff")] + header[1:50] if header else []
    out = {}
    for i, n in enumerate(names[:50]):
        out[n] = cells[i] if i < len(cells) and cells[i] is not None else ""
    return out


def staff_by_name(staff: list[dict], name: str):
    key = norm(name)
    ids = [s["id"] for s in staff if s["active"] and key and norm(s["name"]) == key]
    return min(ids) if ids else None


def staff_by_alias(staff: list[dict], name: str):
    key = norm(name)
    ids = [s["id"] for s in staff if s["active"] and key and any(norm(a) == key for a in (s["cdr_aliases"] or []))]
    return min(ids) if ids else None


def staff_by_suffix(staff: list[dict], tn: str):
    d = digits(tn)
    for n in range(min(7, len(d)), 2, -1):
        suffix = d[-n:]
        ids = [s["id"] for s in staff if s["active"] and digits(s["extension"]).endswith(suffix)]
        if ids:
            return min(ids), n
    return None, None


def as_json(text: str) -> dict:
    return json.loads(text)
