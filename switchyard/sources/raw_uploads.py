"""Reading stored upload files, kept as bytes in a table, into upload_files and upload_rows.

Each file is parsed whole within the task that reads it, which the upload size limit bounds;
its rows are ordinary DataFrame rows from then on.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.session import materialize
from switchyard.sources.csv_uploads import SEPARATORS
from switchyard.sources.keywords import ACCEPTED_FILE_TYPES
from switchyard.sources.uploads import file_extension
from switchyard.sources.workbook_uploads import workbook_lines

ROWS_PER_BATCH = 5000


def text_lines(data: bytes) -> Iterator[list[str]]:
    """The cells of each line of a UTF-8 text, separated by what its first line has most of."""
    text = data.decode("utf-8-sig", errors="replace").lstrip("\r\n")
    header = text.splitlines()[0] if text else ""
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))
    return csv.reader(io.StringIO(text, newline=""), delimiter=max(SEPARATORS, key=header.count))


def file_lines(name: str, data: bytes) -> Iterator[list[str]]:
    """The lines of a text or workbook that hold anything; none of a damaged workbook."""
    if name.lower().endswith(".csv"):
        yield from (line for line in text_lines(data) if line)
        return
    try:
        lines = workbook_lines(data)
    except (zipfile.BadZipFile, ElementTree.ParseError, KeyError, ValueError, AttributeError, IndexError):
        return
    yield from (line for line in lines if any(cell.strip() for cell in line))


def read_raw_uploads(raw: DataFrame, kind: str = "cdr") -> tuple[DataFrame, DataFrame]:
    """(upload_files, upload_rows) of a table of file_name, content and uploaded_at.

    row_number counts the lines that hold anything, the header being 1. A file of a refused
    type, an unreadable and an empty one have an empty header and no rows. Files without a name
    are left out; repeated rows of one file count once.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                numbers, cells = [], []
                for number, line in enumerate(file_lines(name.as_py(), content.as_py()), 1):
                    numbers.append(number)
                    cells.append(line)
                    if len(numbers) == ROWS_PER_BATCH:
                        yield rows_of(name.as_py(), numbers, cells)
                        numbers, cells = [], []
                if numbers:
                    yield rows_of(name.as_py(), numbers, cells)

    def rows_of(name: str, numbers: list[int], cells: list[list[str]]) -> pa.RecordBatch:
        columns = [pa.array([name] * len(numbers)), pa.array(numbers, pa.int32()), pa.array(cells, pa.list_(pa.string()))]
        return pa.RecordBatch.from_arrays(columns, ["file_name", "row_number", "cells"])

    readable = raw.filter(file_extension(F.col("file_name")).isin(*ACCEPTED_FILE_TYPES) & F.col("content").isNotNull())
    lines = materialize(readable.select("file_name", "content").mapInArrow(
        parse, "file_name string, row_number int, cells array<string>"))
    headers = lines.filter("row_number = 1").groupBy("file_name").agg(F.first("cells").alias("header"))
    files = raw.filter(F.col("file_name").isNotNull()).groupBy("file_name").agg(F.min("uploaded_at").alias("uploaded_at"))
    upload_files = files.join(headers, "file_name", "left").select(
        "file_name", F.lit(kind).alias("kind"), file_extension(F.col("file_name")).alias("file_type"),
        F.coalesce("header", F.array().cast("array<string>")).alias("header"),
        F.lit(None).cast("string").alias("uploaded_by"), "uploaded_at")
    return materialize(upload_files), lines.filter("row_number > 1")
