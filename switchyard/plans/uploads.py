"""Cleaning uploaded call exports row by row, before any resolution against staff.

Row-level views are keyed by (file_name, row_number) and returned unordered: sorting
millions of rows only to present them is left to the caller.

`cleaned_cdr_rows` is the one plan every upload view reads: it detects the file's columns,
picks each row's cells, and derives the typed call fields with built-in Column expressions.
The views below are projections and filters of it, so a rule is written once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.functions import upload_fields as uf
from switchyard.operators import resolve as rs
from switchyard.operators.joins import derived_hint, is_small, lookup_join
from switchyard.session import materialize
from switchyard.sources import uploads as src
from switchyard.sources.keywords import CDR_HEADER_KEYWORDS, MAPPING_HEADER_KEYWORDS
from switchyard.sources.tables import CallStore

# Issue texts recorded for rejected rows.
INVALID_CDR_MESSAGE = "CDR row has no recognizable direction."
INVALID_MAPPING_MESSAGE = "Mapping row is missing branch name or district manager."
SYSTEM_ROW_MESSAGE = "System/hunt-group row with no phone number skipped."
UNMAPPED_MESSAGE = "CDR user could not be mapped to active staff."


def cleaned_cdr_rows(upload_files: DataFrame, upload_rows: DataFrame, accepted_only: bool = False,
                     keep_raw: bool = False) -> DataFrame:
    """Every row of CDR files with its cells and the derived, typed call fields.

    Columns: file_name, row_number, the trimmed field cells (user, direction, answered,
    answered_ext, duration, date, time, source_file, caller_id_name, calling_tn, called_tn,
    local_call_id, remote_call_id, call_result), and call_direction, is_answered,
    exact_secs, duration_secs (the same within the range of an int), call_date, call_time, hour,
    user_name (blank users filled from the staff-side number), is_system.

    The fields are derived in stages: each stage refers to the previous stage's columns by
    name, so a cell's cleaning expression is evaluated once per row and the generated code
    stays small.
    """
    cells = src.cdr_cells(upload_files, upload_rows, accepted_only, keep_raw)
    c = F.col
    staged = cells.select(
        "*",
        uf.date_fallback_text(c("source_file"), c("file_name")).alias("_date_fallback"),
        F.split(c("duration"), ":").alias("_duration_parts"),
    )
    typed = staged.select(
        *cells.columns,
        uf.direction(c("direction")).alias("call_direction"),
        uf.answered(c("answered")).alias("is_answered"),
        uf.clock_or_number(c("duration"), c("_duration_parts")).alias("exact_secs"),
        uf.call_date(c("date"), c("_date_fallback")).alias("call_date"),
        uf.call_time(c("time")).alias("call_time"),
        uf.hour_of(c("time")).alias("hour"),
        uf.is_system_user(c("user")).alias("is_system"),
    )
    return typed.withColumns({
        "duration_secs": uf.stored_duration(c("exact_secs")),
        "user_name": uf.stand_in_user(c("user"), c("call_direction"), c("calling_tn"), c("called_tn")),
    })


def call_key(user: Column) -> Column:
    """The key by which a cleaned row's call is stored once; user is its name after hunt groups,
    attendants and main lines were resolved."""
    c = F.col
    return uf.dedup_key(c("local_call_id"), c("remote_call_id"), c("call_direction"), user, c("call_date"),
                        F.coalesce(c("call_time"), F.lit("")), c("exact_secs"), c("calling_tn"), c("called_tn"))


def keyed_rows(store: CallStore) -> DataFrame:
    """file_name, row_number and dedup_key of every row of CDR files with a direction, stored
    once because its readers need it more than once."""
    rows = materialize(_store_rows(store).filter(F.col("call_direction").isNotNull()).select(
        "file_name", "row_number", "local_call_id", "remote_call_id", "call_direction", "user_name", "call_date",
        "call_time", "exact_secs", "calling_tn", "called_tn", "answered_ext"))
    roster = derived_hint(store.staff, store.branches)
    named = rs.with_system_users(rows, store.staff, store.branches, rs.suffix_keys(store.staff), roster)
    return materialize(named.select("file_name", "row_number", call_key(F.col("_u1")).alias("dedup_key")))


def _store_rows(store: CallStore, accepted_only: bool = False, keep_raw: bool = False) -> DataFrame:
    return cleaned_cdr_rows(store.upload_files, store.upload_rows, accepted_only, keep_raw)


# ---------------------------------------------------------------- file level

def upload_file_gate(store: CallStore) -> DataFrame:
    """Accept or reject each uploaded file by its type."""
    return src.file_gate(store.upload_files).orderBy("file_name")


def upload_required_columns(store: CallStore) -> DataFrame:
    """Whether each file's header has the columns its load needs."""
    return src.required_columns(store.upload_files).orderBy("file_name")


def detect_upload_columns(store: CallStore) -> DataFrame:
    """Each file's canonical fields and the header (as written) that serves each.

    One row per (file, field) found: file_name, kind, field, header, position (1-based).
    """
    out = []
    for kind, spec in (("cdr", CDR_HEADER_KEYWORDS), ("mapping", MAPPING_HEADER_KEYWORDS)):
        files = store.upload_files.filter(F.col("kind") == kind)
        pos = src.header_positions(files, spec)
        pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"pos_{f}").alias("position")) for f in spec])
        found = pos.select("file_name", "kind", "header", F.inline(pairs)).filter(F.col("position").isNotNull())
        out.append(found.select("file_name", "kind", "field",
                                F.element_at("header", F.col("position")).alias("header"), "position"))
    return out[0].unionByName(out[1]).orderBy("file_name", "position", "field")


# ---------------------------------------------------------------- row level

def parse_upload_durations(store: CallStore) -> DataFrame:
    return _store_rows(store).select("file_name", "row_number", "duration_secs")


def normalize_upload_dates(store: CallStore) -> DataFrame:
    return _store_rows(store).select("file_name", "row_number", "call_date")


def normalize_upload_directions(store: CallStore) -> DataFrame:
    return _store_rows(store).select("file_name", "row_number", F.col("call_direction").alias("direction"))


def upload_answered_flags(store: CallStore) -> DataFrame:
    return _store_rows(store).select("file_name", "row_number", F.col("is_answered").alias("answered"))


def system_user_rows(store: CallStore) -> DataFrame:
    return _store_rows(store).select("file_name", "row_number", F.col("user").alias("user_name"),
                                     "is_system")


def upload_call_hours(store: CallStore) -> DataFrame:
    return _store_rows(store).select("file_name", "row_number", "call_time", "hour")


def blank_user_fill(store: CallStore) -> DataFrame:
    """User names with blanks filled from the last 7 digits of the staff-side number."""
    rows = _store_rows(store)
    return rows.select("file_name", "row_number", "user_name")


def upload_row_payloads(store: CallStore) -> DataFrame:
    return src.row_payloads(store.upload_files, store.upload_rows)


def upload_dedup_keys(store: CallStore) -> DataFrame:
    return keyed_rows(store)


def first_wins_in_file(rows: DataFrame) -> DataFrame:
    """Mark, per file, the first row (by row_number) of each dedup key as kept.

    The first row number of each (file, key) comes from an aggregation (map-side partial
    min), then joins back to the rows; a key repeated very often is split by the adaptive
    skew-join handling instead of one window partition holding all its rows.
    """
    firsts = rows.groupBy("file_name", "dedup_key").agg(F.min("row_number").alias("first_row_number"))
    marked = rows.join(firsts, ["file_name", "dedup_key"], "inner")
    return marked.withColumn("kept", F.col("row_number") == F.col("first_row_number"))


def dedup_first_wins_in_file(store: CallStore) -> DataFrame:
    return first_wins_in_file(keyed_rows(store)).select("file_name", "row_number", "dedup_key", "kept",
                                           "first_row_number")


def taken_keys(keys: DataFrame, cdr_records: DataFrame, with_id: bool = False, buckets: int | None = None) -> DataFrame:
    """The stored calls (deleted ones included) holding one of `keys` (a dedup_key column).

    The keys of one load are few next to the store, so they are broadcast after a size
    check and the store's key column is scanned once and probed map-side: the store is
    never shuffled. Beyond the size bound this is a shuffle semi-join. Only where the stored
    keys lie in buckets (`sources.published`), the load's keys are dealt to the same ones and
    the stored keys stay where they are.
    """
    wanted = keys.select("dedup_key").distinct()
    if is_small(wanted):
        wanted = F.broadcast(wanted)
    elif buckets:
        wanted = wanted.repartition(buckets, "dedup_key").hint("shuffle_hash")
    cols = ["dedup_key", F.col("id").alias("existing_id")] if with_id else ["dedup_key"]
    return cdr_records.select(*cols).join(wanted, "dedup_key", "left_semi")


def store_conflicts(rows: DataFrame, cdr_records: DataFrame) -> DataFrame:
    """Rows whose dedup_key is already taken by a stored call (deleted ones included)."""
    return rows.join(taken_keys(rows, cdr_records, with_id=True), "dedup_key", "inner")


def store_conflict_rows(store: CallStore) -> DataFrame:
    return store_conflicts(keyed_rows(store), store.cdr_records).select("file_name", "row_number", "dedup_key",
                                                           "existing_id")


def invalid_direction_issues(store: CallStore) -> DataFrame:
    """Rows without a recognisable direction, as load issues (files lacking a direction
    column fail as a whole and list no rows)."""
    ok_files = src.required_columns(store.upload_files).filter(F.col("ok")).select("file_name")
    rows = lookup_join(_store_rows(store), ok_files, "file_name", "left_semi", src.MAX_BROADCAST_FILES)
    bad = rows.filter(F.col("call_direction").isNull())
    return bad.select(
        "file_name", "row_number", F.lit("invalid_cdr_row").alias("issue_type"), F.lit("high").alias("severity"),
        F.lit(INVALID_CDR_MESSAGE).alias("message"), F.col("user").alias("raw_user"),
    )


def mapping_rows(store: CallStore, accepted_only: bool = False) -> DataFrame:
    """Rows of mapping files with their roster fields (trimmed, '' when absent)."""
    return src.mapping_cells(store.upload_files, store.upload_rows, accepted_only)


def mapping_row_validation(store: CallStore) -> DataFrame:
    """Mapping rows lacking a branch name or a district manager, as load issues."""
    rows = mapping_rows(store)
    bad = rows.filter((F.col("branch_name") == "") | (F.col("dm_name") == ""))
    return bad.select(
        "file_name", "row_number", F.lit("invalid_mapping_row").alias("issue_type"),
        F.lit("high").alias("severity"), F.lit(INVALID_MAPPING_MESSAGE).alias("message"),
    )


# ------------------------------------------------------------------ reference SQL

UPLOAD_FILE_GATE_SQL = """SELECT file_name,
  CASE WHEN contains(file_name, '.') THEN lower(regexp_extract(file_name, '\\.([^.]*)$', 1)) ELSE '' END AS extension,
  CASE WHEN contains(file_name, '.') THEN lower(regexp_extract(file_name, '\\.([^.]*)$', 1)) ELSE '' END
    IN ('csv', 'xlsx', 'xlsm') AS accepted,
  CASE WHEN CASE WHEN contains(file_name, '.') THEN lower(regexp_extract(file_name, '\\.([^.]*)$', 1)) ELSE '' END
    IN ('csv', 'xlsx', 'xlsm') THEN NULL ELSE 'unsupported file type' END AS reason
FROM upload_files ORDER BY file_name"""


# The cleaning rules restated in plain SQL (DuckDB dialect), for checking the row views on
# another engine. White space follows the Unicode definition, as in the Column helpers.
_WS = r"[\s\pZ\x{feff}]"


def _trim_sql(x: str) -> str:
    return f"regexp_replace(coalesce({x}, ''), '^{_WS}+|{_WS}+$', '', 'g')"


def _norm_sql(x: str) -> str:
    return f"lower(regexp_replace({_trim_sql(x)}, '{_WS}+', ' ', 'g'))"


def _position_sql(keywords: list[str]) -> str:
    exact = "least(" + ", ".join(f"list_position(nh, '{k}')" for k in keywords) + ", NULL)"
    pattern = src.whole_word_pattern(keywords)
    if pattern is None:
        return exact
    return f"coalesce({exact}, list_position(list_transform(nh, lambda h: regexp_matches(h, '{pattern}')), true))"


def _cells_sql(kind: str, spec: dict[str, list[str]]) -> str:
    positions = ",\n    ".join(f"{_position_sql(kws)} AS pos_{f}" for f, kws in spec.items())
    cells = ",\n    ".join(f"{_trim_sql(f'r.cells[p.pos_{f}]')} AS {f}" for f in spec)
    return f"""f AS (SELECT file_name, list_transform(header, lambda h: {_norm_sql('h')}) AS nh
    FROM upload_files WHERE kind = '{kind}'),
p AS (SELECT file_name,
    {positions}
    FROM f),
r AS (SELECT DISTINCT file_name, row_number, cells FROM upload_rows),
c AS (SELECT r.file_name, r.row_number,
    {cells}
    FROM r JOIN p ON p.file_name = r.file_name)"""


def _leading_int_sql(x: str) -> str:
    return f"coalesce(TRY_CAST(nullif(regexp_extract({x}, '^\\s*([+-]?\\d+)', 1), '') AS BIGINT), 0)"


def _date_sql(t: str) -> str:
    mdy = r"(\d{1,2})[-/](\d{1,2})[-/](\d{4})"
    mon = r"([A-Za-z]{3})\s+(\d{1,2}),?\s+(\d{4})"
    return f"""CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match({t}, '{mdy}') THEN CAST(try_strptime(regexp_extract({t}, '{mdy}', 3) || '-'
        || lpad(regexp_extract({t}, '{mdy}', 1), 2, '0') || '-' || lpad(regexp_extract({t}, '{mdy}', 2), 2, '0'),
        '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match({t}, '{mon}') THEN CAST(try_strptime(regexp_extract({t}, '{mon}', 1) || ' '
        || regexp_extract({t}, '{mon}', 2) || ' ' || regexp_extract({t}, '{mon}', 3), '%b %d %Y') AS DATE) END"""


_SP = "_sp"
CLEANED_CDR_ROWS_SQL = f"""WITH {_cells_sql('cdr', CDR_HEADER_KEYWORDS)},
s AS (SELECT *, string_split(duration, ':') AS {_SP},
    CASE WHEN source_file <> '' THEN substr(source_file, 1, 10) ELSE substr(file_name, 1, 10) END AS _fallback
    FROM c),
t AS (SELECT *,
    CASE WHEN starts_with({_norm_sql('direction')}, 'in') THEN 'Inbound'
         WHEN starts_with({_norm_sql('direction')}, 'out') THEN 'Outbound' END AS call_direction,
    ({_norm_sql('answered')} <> '' AND (starts_with({_norm_sql('answered')}, 'yes')
      OR starts_with({_norm_sql('answered')}, 'answer') OR starts_with({_norm_sql('answered')}, 'connect')
      OR {_norm_sql('answered')} IN ('yes', 'y', 'true', '1'))) AS is_answered,
    CASE WHEN duration = '' THEN 0
         WHEN contains(duration, ':') THEN TRY_CAST(
           (CASE WHEN len({_SP}) >= 3 THEN {_leading_int_sql(f'{_SP}[len({_SP}) - 2]')} ELSE 0 END) * 3600
           + (CASE WHEN len({_SP}) >= 2 THEN {_leading_int_sql(f'{_SP}[len({_SP}) - 1]')} ELSE 0 END) * 60
           + {_leading_int_sql(f'{_SP}[len({_SP})]')} AS INTEGER)
         WHEN regexp_full_match(duration, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
           THEN CASE WHEN isinf(CAST(duration AS DOUBLE)) THEN 0
                     ELSE TRY_CAST(trunc(CAST(duration AS DOUBLE)) AS INTEGER) END
         ELSE 0 END AS duration_secs,
    coalesce({_date_sql('date')}, {_date_sql('_fallback')}) AS call_date,
    CASE WHEN time <> '' THEN time END AS call_time,
    TRY_CAST(nullif(regexp_extract(time, '^(\\d{{1,2}}):', 1), '') AS INTEGER) AS hour,
    (regexp_matches(user, '(?i)hunt group|auto attendant|hg\\)|aa\\)')
      OR regexp_matches({_trim_sql('user')}, '(?i)^main')) AS is_system
    FROM s),
u AS (SELECT *, CASE WHEN user <> '' THEN user ELSE right(regexp_replace(
    CASE WHEN call_direction = 'Inbound' THEN called_tn ELSE calling_tn END, '[^0-9]', '', 'g'), 7) END AS user_name
    FROM t)"""


def _digits_sql(x: str) -> str:
    return f"regexp_replace(coalesce({x}, ''), '[^0-9]', '', 'g')"


def _extension_match_sql(number: str) -> str:
    return f"""(SELECT file_name, row_number, arg_max(sid, l) AS sid FROM sys
    JOIN sx ON length({number}) >= l AND right({number}, l) = suffix GROUP BY file_name, row_number)"""


# Rows with their call keys: system users count under the name of what they resolve to.
CALL_KEYS_SQL = CLEANED_CDR_ROWS_SQL + f""",
sd AS (SELECT id, {_digits_sql('extension')} AS e FROM staff WHERE active),
sx AS (SELECT l, right(e, l) AS suffix, min(id) AS sid FROM sd, (SELECT unnest([3, 4, 5, 6, 7]) AS l)
    WHERE length(e) >= l GROUP BY 1, 2),
sys AS (SELECT DISTINCT file_name, row_number, user_name, {_digits_sql('answered_ext')} AS answering,
    {_digits_sql('called_tn')} AS called, {_digits_sql('calling_tn')} AS calling
    FROM u WHERE is_system AND call_direction IS NOT NULL),
bk AS (SELECT id, name, replace({_norm_sql('name')}, ' ', '') AS k FROM branches WHERE active),
inside AS (SELECT user_name, arg_min(name, id) AS name FROM (SELECT DISTINCT user_name FROM sys)
    JOIN bk ON length(k) >= 3 AND contains(replace({_norm_sql('user_name')}, ' ', ''), k) GROUP BY user_name),
named AS (SELECT sys.file_name, sys.row_number, CASE WHEN a.sid IS NOT NULL THEN sys.user_name
      WHEN inside.name IS NOT NULL THEN 'HG-' || inside.name
      WHEN s.branch_id IS NOT NULL THEN 'HG-' || coalesce(b.name, CAST(s.branch_id AS VARCHAR))
      WHEN called || calling <> '' THEN 'HG-Seat-' || right(CASE WHEN called <> '' THEN called ELSE calling END, 5)
      ELSE sys.user_name END AS key_user
    FROM sys LEFT JOIN {_extension_match_sql('answering')} a USING (file_name, row_number)
    LEFT JOIN inside ON inside.user_name = sys.user_name
    LEFT JOIN {_extension_match_sql('called')} c USING (file_name, row_number)
    LEFT JOIN staff s ON s.id = c.sid LEFT JOIN bk b ON b.id = s.branch_id),
k AS (SELECT u.file_name, u.row_number, sha256(
    CASE WHEN local_call_id <> '' OR remote_call_id <> '' THEN concat_ws('|', local_call_id, remote_call_id, call_direction)
    ELSE concat_ws('|', coalesce(key_user, user_name), call_direction, coalesce(strftime(call_date, '%Y-%m-%d'), ''), time,
                   CAST(duration_secs AS VARCHAR), calling_tn, called_tn) END) AS dedup_key
    FROM u LEFT JOIN named USING (file_name, row_number) WHERE call_direction IS NOT NULL)"""

PARSE_UPLOAD_DURATIONS_SQL = CLEANED_CDR_ROWS_SQL + "\nSELECT file_name, row_number, duration_secs FROM u"
NORMALIZE_UPLOAD_DATES_SQL = CLEANED_CDR_ROWS_SQL + "\nSELECT file_name, row_number, call_date FROM u"
NORMALIZE_UPLOAD_DIRECTIONS_SQL = CLEANED_CDR_ROWS_SQL + (
    "\nSELECT file_name, row_number, call_direction AS direction FROM u")
UPLOAD_ANSWERED_FLAGS_SQL = CLEANED_CDR_ROWS_SQL + "\nSELECT file_name, row_number, is_answered AS answered FROM u"
SYSTEM_USER_ROWS_SQL = CLEANED_CDR_ROWS_SQL + "\nSELECT file_name, row_number, user AS user_name, is_system FROM u"
UPLOAD_CALL_HOURS_SQL = CLEANED_CDR_ROWS_SQL + "\nSELECT file_name, row_number, call_time, hour FROM u"
BLANK_USER_FILL_SQL = CLEANED_CDR_ROWS_SQL + "\nSELECT file_name, row_number, user_name FROM u"
UPLOAD_DEDUP_KEYS_SQL = CALL_KEYS_SQL + (
    "\nSELECT file_name, row_number, dedup_key FROM k")
DEDUP_FIRST_WINS_IN_FILE_SQL = CALL_KEYS_SQL + """
SELECT file_name, row_number, dedup_key,
  row_number = min(row_number) OVER (PARTITION BY file_name, dedup_key) AS kept,
  min(row_number) OVER (PARTITION BY file_name, dedup_key) AS first_row_number
FROM k"""
STORE_CONFLICT_ROWS_SQL = CALL_KEYS_SQL + """
SELECT k.file_name, k.row_number, k.dedup_key, s.id AS existing_id
FROM k JOIN cdr_records s ON s.dedup_key = k.dedup_key"""
INVALID_DIRECTION_ISSUES_SQL = CLEANED_CDR_ROWS_SQL + """
SELECT k.file_name, k.row_number, 'invalid_cdr_row' AS issue_type, 'high' AS severity,
  'CDR row has no recognizable direction.' AS message, k.user AS raw_user
FROM u k JOIN p ON p.file_name = k.file_name WHERE p.pos_direction IS NOT NULL AND k.call_direction IS NULL"""
MAPPING_ROW_VALIDATION_SQL = f"""WITH {_cells_sql('mapping', MAPPING_HEADER_KEYWORDS)}
SELECT file_name, row_number, 'invalid_mapping_row' AS issue_type, 'high' AS severity,
  'Mapping row is missing branch name or district manager.' AS message
FROM c WHERE branch_name = '' OR dm_name = ''"""


def _required_missing_sql() -> str:
    d = _position_sql(CDR_HEADER_KEYWORDS["direction"])
    b = _position_sql(MAPPING_HEADER_KEYWORDS["branch_name"])
    m = _position_sql(MAPPING_HEADER_KEYWORDS["dm_name"])
    return f"""WITH f AS (SELECT file_name, kind, list_transform(header, lambda h: {_norm_sql('h')}) AS nh FROM upload_files),
p AS (SELECT file_name, kind, {d} AS d, {b} AS b, {m} AS m FROM f),
q AS (SELECT file_name, kind,
  CASE WHEN kind = 'cdr' THEN CASE WHEN d IS NULL THEN ['direction'] ELSE CAST([] AS VARCHAR[]) END
       WHEN kind = 'mapping' THEN list_filter([CASE WHEN b IS NULL THEN 'branch_name' END,
                                               CASE WHEN m IS NULL THEN 'dm_name' END], lambda x: x IS NOT NULL)
       ELSE CAST([] AS VARCHAR[]) END AS missing FROM p)
SELECT file_name, kind, len(missing) = 0 AS ok, missing FROM q ORDER BY file_name"""


UPLOAD_REQUIRED_COLUMNS_SQL = _required_missing_sql()
MAPPING_CELLS_SQL = "WITH " + _cells_sql("mapping", MAPPING_HEADER_KEYWORDS)
CDR_CELLS_SQL = "WITH " + _cells_sql("cdr", CDR_HEADER_KEYWORDS)
