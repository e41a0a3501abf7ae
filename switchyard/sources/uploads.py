"""Uploaded call exports and roster files, as stored rows of text cells.

An upload is described by one `upload_files` row (name, kind, type and its header row as
written) and many `upload_rows` rows (file line number and the cells of that line). Exports
come from different systems, so the same field goes by different header names; the file's
header is matched to canonical fields by keyword (`keywords.py`).

Header matching is done once per file, as a Spark job over `upload_files` with higher-order
array functions: each file gets one column per field holding the 1-based position of the
header that serves it. Rows then pick their cells by position after a join on file_name.
Nothing is collected to the Spark driver, so any number of files can be handled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.functions.text import norm, trim_text
from switchyard.operators.joins import derived_hint
from switchyard.sources.keywords import (
    ACCEPTED_FILE_TYPES,
    CDR_HEADER_KEYWORDS,
    CDR_REQUIRED_FIELDS,
    MAPPING_HEADER_KEYWORDS,
    MAPPING_REQUIRED_FIELDS,
)

# Largest number of upload_files rows joined to upload_rows as a broadcast side.
MAX_BROADCAST_FILES = 200_000


def file_extension(file_name: Column) -> Column:
    """Text after the last '.', lower-cased; '' when there is no '.'."""
    return F.when(file_name.contains("."), F.lower(F.substring_index(file_name, ".", -1))).otherwise(F.lit(""))


def file_gate(upload_files: DataFrame) -> DataFrame:
    """Accept csv, xlsx and xlsm uploads; refuse everything else (legacy .xls included)."""
    ext = file_extension(F.col("file_name"))
    accepted = ext.isin(*ACCEPTED_FILE_TYPES)
    return upload_files.select(
        "file_name",
        ext.alias("extension"),
        accepted.alias("accepted"),
        F.when(~accepted, F.lit("unsupported file type")).alias("reason"),
    )


def whole_word_pattern(keywords: list[str]) -> str | None:
    """Regex matching any keyword longer than 2 characters as a whole word, or None."""
    longs = [k for k in keywords if len(k) > 2]
    if not longs:
        return None
    alternatives = "|".join(f"\\Q{k}\\E" for k in longs)
    return f"(^|[^a-z0-9])({alternatives})([^a-z0-9]|$)"


def header_positions(upload_files: DataFrame, spec: dict[str, list[str]]) -> DataFrame:
    """One row per file: file_name, kind, file_type, header and `pos_<field>` for each field.

    A field's header is the first header (in file order) whose normalised text equals one of
    the field's keywords; failing that, the first header containing one of its keywords as
    a whole word. Each file's header is one array, matched with array functions row by row:
    no shuffle, whatever the number of files.
    """
    staged = upload_files.select("file_name", "kind", "file_type", "header",
                                 F.transform("header", lambda h: norm(h)).alias("_nh"))
    cols = []
    for field, keywords in spec.items():
        nh = F.col("_nh")
        hits = [F.when(F.array_position(nh, k) > 0, F.array_position(nh, k)) for k in keywords]
        exact = F.least(*hits) if len(hits) > 1 else hits[0]
        pattern = whole_word_pattern(keywords)
        if pattern is not None:
            hit = F.array_position(F.transform(nh, lambda h: h.rlike(pattern)), F.lit(True))
            exact = F.coalesce(exact, F.when(hit > 0, hit))
        cols.append(exact.cast("int").alias(f"pos_{field}"))
    return staged.select("file_name", "kind", "file_type", "header", *cols)


def required_columns(upload_files: DataFrame) -> DataFrame:
    """Per file: ok and the list of required fields its header lacks."""
    cdr = header_positions(upload_files, {f: CDR_HEADER_KEYWORDS[f] for f in CDR_REQUIRED_FIELDS})
    mapping = header_positions(upload_files, {f: MAPPING_HEADER_KEYWORDS[f] for f in MAPPING_REQUIRED_FIELDS})
    cdr_missing = F.array_compact(F.array(*[F.when(F.col(f"pos_{f}").isNull(), F.lit(f)) for f in CDR_REQUIRED_FIELDS]))
    map_missing = F.array_compact(
        F.array(*[F.when(F.col(f"m_pos_{f}").isNull(), F.lit(f)) for f in MAPPING_REQUIRED_FIELDS])
    )
    both = cdr.join(
        mapping.select("file_name", *[F.col(f"pos_{f}").alias(f"m_pos_{f}") for f in MAPPING_REQUIRED_FIELDS]),
        "file_name",
    )
    missing = (
        F.when(F.col("kind") == "cdr", cdr_missing)
        .when(F.col("kind") == "mapping", map_missing)
        .otherwise(F.array().cast("array<string>"))
    )
    return both.select("file_name", "kind", missing.alias("missing")).select(
        "file_name", "kind", (F.size("missing") == 0).alias("ok"), "missing"
    )


def distinct_rows(upload_rows: DataFrame) -> DataFrame:
    """One row per (file_name, row_number): repeated copies of a stored line collapse."""
    return upload_rows.dropDuplicates(["file_name", "row_number"])


def field_cells(
    upload_files: DataFrame,
    upload_rows: DataFrame,
    kind: str,
    spec: dict[str, list[str]],
    accepted_only: bool = False,
    keep_raw: bool = False,
) -> DataFrame:
    """Rows of `kind` files with one trimmed text column per field ('' when the file lacks it).

    Output: file_name, row_number, <field>... (and header, cells when keep_raw).
    """
    files = upload_files.filter(F.col("kind") == kind)
    if accepted_only:
        files = files.filter(file_extension(F.col("file_name")).isin(*ACCEPTED_FILE_TYPES))
    positions = header_positions(files, spec).drop("kind", "file_type")
    if not keep_raw:
        positions = positions.drop("header")
    per_file = derived_hint(upload_files, max_rows=MAX_BROADCAST_FILES, per_row=1)
    if keep_raw:
        positions = positions.dropDuplicates(["file_name"])
        upload_rows = distinct_rows(upload_rows.join(per_file(positions.select("file_name")), "file_name", "left_semi"))
    joined = upload_rows.join(per_file(positions), "file_name", "inner")
    cells = [trim_text(F.try_element_at(F.col("cells"), F.col(f"pos_{f}"))).alias(f) for f in spec]
    raw = [F.col("header"), F.col("cells")] if keep_raw else []
    # Copies of a stored line are collapsed after the cells are picked, so only the fields a
    # query uses travel through the shuffle. Where the raw cells are kept, they alone do.
    picked = joined.select("file_name", "row_number", *cells, *raw)
    return picked if keep_raw else distinct_rows(picked)


def cdr_cells(upload_files: DataFrame, upload_rows: DataFrame, accepted_only: bool = False, keep_raw: bool = False):
    return field_cells(upload_files, upload_rows, "cdr", CDR_HEADER_KEYWORDS, accepted_only, keep_raw)


def mapping_cells(upload_files: DataFrame, upload_rows: DataFrame, accepted_only: bool = False, keep_raw: bool = False):
    return field_cells(upload_files, upload_rows, "mapping", MAPPING_HEADER_KEYWORDS, accepted_only, keep_raw)


# Payloads keep at most this many leading cells of a row.
PAYLOAD_FIELDS = 50


def payload_json(header: Column, cells: Column) -> Column:
    """JSON object of the first 50 header names (BOM removed) paired with the row's cells.

    Missing trailing cells are ''. When a header name repeats, the later cell wins (the
    session builds maps with last-wins key de-duplication, see `session.JOB_CONF`).
    """
    first = F.regexp_replace(F.try_element_at(header, F.lit(1)), r"^\x{FEFF}", "")
    names = F.concat(F.array(first), F.slice(header, 2, PAYLOAD_FIELDS - 1))
    n = F.size(names)
    padded = F.slice(F.concat(F.coalesce(cells, F.array().cast("array<string>")),
                              F.array_repeat(F.lit(""), n)), 1, n)
    values = F.transform(padded, lambda v: F.coalesce(v, F.lit("")))
    return F.when(F.size(header) > 0, F.to_json(F.map_from_arrays(names, values))).otherwise(F.lit("{}"))


def row_payloads(upload_files: DataFrame, upload_rows: DataFrame) -> DataFrame:
    """Each upload row's original cells as a JSON object, for audit."""
    rows = distinct_rows(upload_rows)
    files = upload_files.select("file_name", "header")
    joined = rows.join(derived_hint(upload_files, max_rows=MAX_BROADCAST_FILES, per_row=1)(files),
                       "file_name", "inner")
    return joined.select("file_name", "row_number", payload_json(F.col("header"), F.col("cells")).alias("payload"))
