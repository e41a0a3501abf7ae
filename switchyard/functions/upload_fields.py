"""Cleaning rules for the text cells of an uploaded call export, as Column expressions.

Each rule turns one raw cell (already trimmed, '' when absent) into a typed call field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from switchyard.functions.text import digits, norm

# Exact answer values that mean "answered", besides the yes/answer/connect prefixes.
ANSWERED_TOKENS = ["yes", "y", "true", "1"]

# Seat position words at the end of a numbered seat name, and the digit each stands for.
POSITION_WORDS = {"one": 1, "two": 2, "three": 3, "four": 4, "five": 5}

# A system (non-person) user: hunt groups, auto attendants, or a main line.
SYSTEM_USER_PATTERN = r"(?i)hunt group|auto attendant|hg\)|aa\)"
MAIN_LINE_PATTERN = r"(?i)^main"

# Names that roll up to the hunt group: 'Hunt...', 'HG-Seat...', 'HG Hunt...' and the like.
HUNT_NAME_PATTERN = r"(?i)^(hunt|hg[-\s]?(seat|hunt))"

_DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _leading_int(part: Column) -> Column:
    """Leading optional sign and digits of a text as an integer, 0 when there are none."""
    lead = F.regexp_extract(part, r"^\s*([+-]?\d+)", 1)
    return F.coalesce(F.when(lead != "", lead.try_cast("long")), F.lit(0).cast("long"))


LONGEST = 2**63 - 1


def parse_duration(cell: Column) -> Column:
    """Duration text to whole seconds, as stored.

    '' is 0. With ':' the last three parts are h, m, s (missing parts are leading zeros),
    each read as its leading integer, giving 3600h + 60m + s. Otherwise a decimal number is
    truncated toward zero; other text is 0. Durations beyond the range of an int are stored as
    the nearest int.
    """
    parts = F.split(cell, ":")
    return stored_duration(clock_or_number(cell, parts))


def stored_duration(seconds: Column) -> Column:
    """Exact seconds as the int that is stored."""
    return F.least(F.greatest(seconds, F.lit(-(2**31))), F.lit(2**31 - 1)).cast("int")


def clock_or_number(cell: Column, parts: Column) -> Column:
    """The exact seconds of a duration text, with its ':'-split parts given (a column reference,
    used many times). What is too long for a long gives the largest long."""
    n = F.size(parts)

    def part(offset: int) -> Column:
        # offset 1 = last part, 2 = second last, 3 = third last
        return F.when(n >= offset, _leading_int(F.element_at(parts, n - offset + 1))).otherwise(F.lit(0).cast("long"))

    clock = F.try_add(F.try_add(F.try_multiply(part(3), F.lit(3600)), F.try_multiply(part(2), F.lit(60))), part(1))
    number = F.when(cell.rlike(_DECIMAL_NUMBER), cell.try_cast("double"))
    whole = F.when(F.abs(number) < 9.0e18, F.when(number < 0, F.ceil(number)).otherwise(F.floor(number)))
    # Text that is not a number gives 0.
    return (
        F.when(cell == "", F.lit(0).cast("long"))
        .when(cell.contains(":"), F.coalesce(clock, F.lit(LONGEST)))
        .when(number.isNull() | F.isnan(number) | (F.abs(number) == float("inf")), F.lit(0).cast("long"))
        .otherwise(F.coalesce(whole.cast("long"), F.lit(LONGEST)))
    )


def parse_date(t: Column) -> Column:
    """A trimmed date cell to a date: ISO 'YYYY-MM-DD', 'M/D/YYYY' or 'M-D-YYYY', or
    'Mon D YYYY'. Impossible days and any other text give null.

    `t` should be a column reference: it is used several times in the expression.
    """
    mdy = r"^(\d{1,2})([-/])(\d{1,2})\2(\d{4})$"
    mdy_iso = F.concat_ws(
        "-",
        F.regexp_extract(t, mdy, 4),
        F.lpad(F.regexp_extract(t, mdy, 1), 2, "0"),
        F.lpad(F.regexp_extract(t, mdy, 3), 2, "0"),
    )
    mon = r"^([A-Za-z]{3})\s+(\d{1,2})\s+(\d{4})$"
    mon_text = F.concat_ws(
        " ",
        F.initcap(F.lower(F.regexp_extract(t, mon, 1))),
        F.regexp_extract(t, mon, 2),
        F.regexp_extract(t, mon, 3),
    )
    return (
        F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(mdy), F.try_to_date(mdy_iso, "yyyy-MM-dd"))
        .when(t.rlike(mon), F.try_to_date(mon_text, "MMM d yyyy"))
    )


def date_fallback_text(source_cell: Column, file_name: Column) -> Column:
    """First 10 characters of the source-file cell, or of the file name when that cell is ''."""
    return F.when(source_cell != "", F.substring(source_cell, 1, 10)).otherwise(F.substring(file_name, 1, 10))


def call_date(date_cell: Column, fallback_text: Column) -> Column:
    """The call date from the date cell, else from the fallback text (see date_fallback_text)."""
    return F.coalesce(parse_date(date_cell), parse_date(fallback_text))


def direction(cell: Column) -> Column:
    """'Inbound' when the normalised text starts with 'in', 'Outbound' with 'out', else null."""
    v = norm(cell)
    return F.when(v.startswith("in"), F.lit("Inbound")).when(v.startswith("out"), F.lit("Outbound"))


def answered(cell: Column) -> Column:
    """True for yes/answer/connect prefixes or an exact yes, y, true, 1 (case and spaces ignored)."""
    v = norm(cell)
    return (
        v.startswith("yes") | v.startswith("answer") | v.startswith("connect") | v.isin(*ANSWERED_TOKENS)
    ) & (v != "")


def is_system_user(user: Column) -> Column:
    """Hunt group, auto attendant or main line rather than a person."""
    trimmed = F.regexp_replace(F.coalesce(user, F.lit("")), r"(?U)^\s+|\s+$", "")
    return user.rlike(SYSTEM_USER_PATTERN) | trimmed.rlike(MAIN_LINE_PATTERN)


def call_time(cell: Column) -> Column:
    """The time text, null when empty."""
    return F.when(cell != "", cell)


def hour_of(time_text: Column) -> Column:
    """The one or two leading digits of a time text when followed by ':'; AM/PM ignored."""
    lead = F.regexp_extract(F.coalesce(time_text, F.lit("")), r"^(\d{1,2}):", 1)
    return F.when(lead != "", lead.cast("int"))


def last_digits(c: Column, n: int) -> Column:
    """The last n digits of a text's digits (fewer if shorter); '' when there are none."""
    d = digits(c)
    return F.when(F.length(d) > n, F.substring(d, -n, n)).otherwise(d)


def stand_in_user(user_cell: Column, direction_col: Column, calling: Column, called: Column) -> Column:
    """The user cell, or for blank users the last 7 digits of the staff-side number."""
    staff_side = F.when(direction_col == "Inbound", called).otherwise(calling)
    return F.when(user_cell != "", user_cell).otherwise(last_digits(staff_side, 7))


def dedup_key(
    local_id: Column,
    remote_id: Column,
    direction_col: Column,
    user: Column,
    date_col: Column,
    time_cell: Column,
    exact_secs: Column,
    calling: Column,
    called: Column,
) -> Column:
    """SHA-256 hex of the call's identity, joined with '|'.

    Call ids identify a call when the export has them; otherwise the call's own fields do.
    """
    by_ids = F.concat_ws("|", local_id, remote_id, direction_col)
    by_fields = F.concat_ws(
        "|",
        user,
        direction_col,
        F.coalesce(F.date_format(date_col, "yyyy-MM-dd"), F.lit("")),
        time_cell,
        exact_secs.cast("string"),
        calling,
        called,
    )
    return F.sha2(F.when((local_id != "") | (remote_id != ""), by_ids).otherwise(by_fields), 256)
