"""File sinks for exports: one CSV file (header, every value quoted) or one HTML table file.

The rows are sorted and written in parallel, one part file for each range of the order. The parts are
then joined in order, without one task or Spark's driver reading them all: on a mounted file system every
part is copied to its place in the file by a task of its own, and HDFS joins files without copying them.
Stores that can do neither are refused.
"""

from __future__ import annotations

import shutil
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.sources.published import file_system, names_in

# Byte-order mark that makes spreadsheet programs read the HTML export as UTF-8.
BOM = "\ufeff"

HTML_HEAD = ('<html xmlns:o="urn:schemas-microsoft-com:office:office" '
             'xmlns:x="urn:schemas-microsoft-com:office:excel"><head><meta charset="UTF-8"></head>'
             '<body><table border="1">')
HTML_TAIL = "</table></body></html>"
HEADER_CELL_STYLE = "background:#eee;font-weight:bold"


def _join_parts(spark: SparkSession, folder: str, head: str, tail: str, target: str) -> str:
    """Make one file at target of a head, the part files in folder and a tail; the folder goes."""
    files, hadoop_folder = file_system(spark, folder)
    parts = [name for name in names_in(spark, folder) if name.startswith("part-")]
    for name, text in (("head", head), ("tail", tail)):
        out = files.create(file_system(spark, f"{folder}/{name}")[1])
        out.write(bytearray(text.encode()))
        out.close()
    found = [files.getFileStatus(file_system(spark, f"{folder}/{name}")[1]) for name in ["head", *parts, "tail"]]
    found = [status for status in found if status.getLen()]
    if files.getUri().getScheme() == "file":
        joined = file_system(spark, f"{folder}/joined")[1]
        _copy_to_places(spark, [(f.getPath().toUri().getPath(), f.getLen()) for f in found], joined.toUri().getPath())
    else:
        joined = found[0].getPath()
        others = spark.sparkContext._gateway.new_array(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, len(found) - 1)
        for i, status in enumerate(found[1:]):
            others[i] = status.getPath()
        files.concat(joined, others)
    if not files.rename(joined, file_system(spark, target)[1]):
        raise RuntimeError(f"could not move {joined} to {target}")
    files.delete(hadoop_folder, True)
    return target


def _copy_to_places(spark: SparkSession, parts: list[tuple[str, int]], joined: str) -> None:
    """Copy files (path, length) to one file, one after another, each in a task."""
    open(joined, "wb").close()
    starts = accumulate((length for _, length in parts), initial=0)

    def copy(place: tuple[str, int]) -> None:
        path, start = place
        with open(path, "rb") as part, open(joined, "r+b") as out:
            out.seek(start)
            shutil.copyfileobj(part, out, 1 << 20)

    places = [(path, start) for (path, _), start in zip(parts, starts)]
    spark.sparkContext.parallelize(places, len(places)).foreach(copy)


def write_csv_file(df: DataFrame, order: list[Column], target: str) -> str:
    """Write df in `order` as one CSV file at target: header line, all values double-quoted,
    inner quotes doubled, nulls as empty quoted values."""
    parts = target + ".parts"
    text_cols = [F.col(c).cast("string").alias(c) for c in df.columns]
    (df.orderBy(*order).select(*text_cols).write
     .option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", "").csv(parts))
    header = ",".join('"' + c.replace('"', '""') + '"' for c in df.columns)
    return _join_parts(df.sparkSession, parts, f"{header}\n", "", target)


def html_escape(c: Column) -> Column:
    """&, < and > as entities; null as ''."""
    text = F.coalesce(c.cast("string"), F.lit(""))
    return F.replace(F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                     F.lit(">"), F.lit("&gt;"))


def write_html_table_file(df: DataFrame, order: list[Column], target: str) -> str:
    """Write df in `order` as one HTML table file (BOM, bold header row, one row per line)."""
    header = "".join(f'<th style="{HEADER_CELL_STYLE}">{c.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")}</th>'
                     for c in df.columns)
    cells = [F.concat(F.lit("<td>"), html_escape(F.col(c)), F.lit("</td>")) for c in df.columns]
    parts = target + ".parts"
    df.orderBy(*order).select(F.concat(F.lit("<tr>"), *cells, F.lit("</tr>")).alias("value")).write.text(parts)
    return _join_parts(df.sparkSession, parts, f"{BOM}{HTML_HEAD}<tr>{header}</tr>\n", f"{HTML_TAIL}\n", target)
