"""Reading .xlsx / .xlsm uploads into the stored upload form (upload_files + upload_rows).

Spark has no workbook source, so files are read with the `binaryFile` source (one row per
file) and parsed in `mapInPandas` with the standard library's zip and XML readers. Each task
parses whole workbooks, which the upload size limit bounds; the parsed rows are ordinary
DataFrame rows from then on. Rules: the first sheet only; row 1 holds the headers; columns
with a blank header are dropped; rows whose kept cells are all blank are dropped and not
numbered; date-formatted numbers become ISO days, formulas give their cached result, rich
text is joined, booleans read 'true'/'false'.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}

# Built-in number formats that display dates.
DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}

PARSED_SCHEMA = "file_name string, kind string, line int, header array<string>, cells array<string>"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for fmt in root.iterfind("m:numFmts/m:numFmt", NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", ""))
        custom[int(fmt.get("numFmtId"))] = bool(re.search(r"[dmy]", code, re.I))
    out = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMAT_IDS or custom.get(fid):
            out.add(i)
    return out


def _first_sheet(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", NS)
    rid = sheet.get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iterfind("p:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def _number_text(v: str) -> str:
    f = float(v)
    return str(int(f)) if f.is_integer() and abs(f) < 1e15 else repr(f)


def workbook_lines(data: bytes) -> list[list[str]]:
    """The first sheet's rows as lists of cell texts (row 1 first), blank rows kept as []."""
    z = zipfile.ZipFile(io.BytesIO(data))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iterfind("m:si", NS)]
    dates = _date_styles(z)
    sheet = ET.fromstring(z.read(_first_sheet(z)))
    out: dict[int, dict[int, str]] = {}
    for row in sheet.iterfind("m:sheetData/m:row", NS):
        r = int(row.get("r"))
        cells = out.setdefault(r, {})
        for c in row.iterfind("m:c", NS):
            kind, style = c.get("t", "n"), int(c.get("s", "0"))
            v = c.find("m:v", NS)
            raw = v.text if v is not None else None
            if kind == "s" and raw is not None:
                text = shared[int(raw)]
            elif kind == "inlineStr":
                is_el = c.find("m:is", NS)
                text = _text(is_el) if is_el is not None else ""
            elif kind == "b":
                text = "true" if raw == "1" else "false"
            elif raw is None:
                text = ""
            elif kind == "n" and style in dates:
                text = (dt.date(1899, 12, 30) + dt.timedelta(days=int(float(raw)))).isoformat()
            elif kind == "n":
                text = _number_text(raw)
            else:
                text = raw
            cells[_col_index(c.get("r"))] = text
    if not out:
        return []
    width = max((max(c) + 1 for c in out.values() if c), default=0)
    return [[out.get(r, {}).get(i, "") for i in range(width)] for r in range(1, max(out) + 1)]


def _parse(batches: Iterator[pd.DataFrame], kind: str) -> Iterator[pd.DataFrame]:
    for batch in batches:
        records = []
        for path, content in zip(batch["path"], batch["content"]):
            name = path.rsplit("/", 1)[-1]
            lines = workbook_lines(bytes(content))
            if not lines:
                continue
            header = [h.lstrip("\ufeff").strip() for h in lines[0]]
            keep = [i for i, h in enumerate(header) if h]
            kept_header = [header[i] for i in keep]
            n = 1
            for line in lines[1:]:
                cells = [line[i] if i < len(line) else "" for i in keep]
                if any(str(c).strip() for c in cells):
                    n += 1
                    records.append((name, kind, n, kept_header, cells))
            if n == 1:
                records.append((name, kind, 1, kept_header, None))
        yield pd.DataFrame.from_records(records, columns=["file_name", "kind", "line", "header", "cells"])


def read_workbook_uploads(spark: SparkSession, paths: str | list[str], kind: str = "cdr",
                          uploaded_by: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Read .xlsx/.xlsm files into (upload_files, upload_rows)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xls[xm]").load(paths)
             .select("path", "content", F.col("modificationTime").alias("uploaded_at")))
    parsed = files.select("path", "content").mapInPandas(lambda it: _parse(it, kind), PARSED_SCHEMA)
    meta = files.select(F.substring_index("path", "/", -1).alias("file_name"), "uploaded_at")
    upload_files = parsed.filter(F.col("line") <= 2).groupBy("file_name", "kind").agg(
        F.first("header").alias("header")).join(meta, "file_name").select(
        "file_name", "kind", F.lower(F.substring_index("file_name", ".", -1)).alias("file_type"), "header",
        F.lit(uploaded_by).cast("string").alias("uploaded_by"), "uploaded_at")
    upload_rows = parsed.filter(F.col("cells").isNotNull()).select(
        "file_name", F.col("line").alias("row_number"), "cells")
    return upload_files, upload_rows
