"""Reading raw CSV uploads into the stored upload form (upload_files + upload_rows).

Exports differ in their columns and separators. The first line of each file is its header: it
shows the separator and how many columns to read. Files of one separator are then read together
with Spark's CSV reader against an all-string schema as wide as their widest header (missing
trailing cells are null; an unquoted empty trailing header cell cannot be told apart from a
missing one). `multiLine` keeps quoted line breaks inside cells and makes each file a single,
ordered read, so a row's line number follows from its position in the file (blank lines are
skipped and not numbered). A header must not contain line breaks.
Upload files are bounded by the upload size limit, so one file per task is fine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.operators.joins import lookup_join

# Possible separators; of those that a header has equally often, the first is taken.
SEPARATORS = [",", "\t", "|", ";"]


def header_layouts(spark: SparkSession, paths: str | list[str], separators: list[str]) -> dict[str, tuple[int, list[str]]]:
    """For each separator in use: the most columns of a header, and the files that it separates."""
    lines = spark.read.text(paths).where(F.trim("value") != "").select(
        F.col("_metadata.file_path").alias("path"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"),
                 "value").alias("line"))
    headers = lines.groupBy("path").agg(F.min("line")["value"].alias("header"))
    found = F.array_max(F.array(*(
        F.struct((F.length("header") - F.length(F.replace("header", F.lit(sep)))).alias("n"), F.lit(-i).alias("order"), F.lit(sep).alias("sep"))
        for i, sep in enumerate(separators))))
    layouts = headers.select("path", found.alias("found")).groupBy("found.sep").agg(
        F.max("found.n") + 1, F.collect_list("path"))
    return {sep: (width, files) for sep, width, files in layouts.collect()}


def read_csv_uploads(spark: SparkSession, paths: str | list[str], kind: str = "cdr", sep: str | None = None,
                     uploaded_by: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Read CSV files into (upload_files, upload_rows).

    Without sep, each file's separator is the one that its header has most of.
    upload_files: file_name, kind, file_type, header (as written), uploaded_by,
    uploaded_at (the file's modification time). upload_rows: file_name, row_number (file line
    from 2), cells (aligned with the header).
    """
    layouts = header_layouts(spark, paths, [sep] if sep else SEPARATORS)
    lines = None
    for used, (width, members) in (layouts or {sep or ",": (1, [])}).items():
        raw = (spark.read.schema(", ".join(f"c{i} string" for i in range(width))).option("header", False)
               .option("multiLine", True).option("escape", '"').option("sep", used)
               .option("maxColumns", max(20480, width + 1)).option("ignoreLeadingWhiteSpace", False)
               .option("ignoreTrailingWhiteSpace", False).option("mode", "PERMISSIVE")
               # A quoted empty field reads as ''; an unquoted empty one, like a missing column, as null.
               .option("nullValue", "\u0000")
               .csv(paths))
        if len(layouts) > 1:
            raw = raw.where(F.col("_metadata.file_path").isin(members))
        part = raw.select(
            # The metadata column percent-encodes file names.
            F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("file_name"),
            F.col("_metadata.file_modification_time").alias("modified"),
            F.monotonically_increasing_id().alias("_seq"), F.array(*(f"c{i}" for i in range(width))).alias("_cells"))
        lines = part if lines is None else lines.unionByName(part)
    w = Window.partitionBy("file_name").orderBy("_seq")
    numbered = lines.withColumn("_line", F.row_number().over(w))

    first = numbered.filter(F.col("_line") == 1)
    # The header runs to its last non-empty cell; empty cells inside it are kept as ''.
    last = F.size("_cells") - F.array_position(F.transform(F.reverse("_cells"), lambda c: c.isNotNull()),
                                               F.lit(True)) + 1
    header = F.transform(F.slice("_cells", 1, last), lambda c: F.coalesce(c, F.lit("")))
    files = first.select(
        "file_name", F.lit(kind).alias("kind"),
        F.lower(F.substring_index("file_name", ".", -1)).alias("file_type"),
        header.alias("header"),
        F.lit(uploaded_by).cast("string").alias("uploaded_by"),
        F.col("modified").alias("uploaded_at"))
    widths = files.select("file_name", F.size("header").alias("_width"))
    rows = lookup_join(numbered.filter(F.col("_line") > 1), widths, "file_name", "inner")
    rows = rows.select("file_name", (F.col("_line")).cast("int").alias("row_number"),
                       F.transform(F.slice("_cells", 1, F.col("_width")), lambda c: F.coalesce(c, F.lit(""))).alias(
                           "cells"))
    return files, rows
