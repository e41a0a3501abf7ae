"""Text helpers as Spark Column expressions.

Every helper here is built from built-in functions, so it stays inside whole-stage
code generation and runs on the executors; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, plus the byte-order mark, as a Java regex class.
_WS = r"[\s\x{FEFF}]"
_EDGE_WS = rf"(?U)^{_WS}+|{_WS}+$"
_RUN_WS = rf"(?U){_WS}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Null as '', leading/trailing white space (Unicode and BOM included) removed."""
    return F.regexp_replace(F.coalesce(_col(c), F.lit("")), _EDGE_WS, "")


def norm(c: Column | str) -> Column:
    """Null as '', BOM stripped, trimmed, white-space runs collapsed to one space, lower case."""
    return F.lower(F.regexp_replace(trim_text(c), _RUN_WS, " "))


def norm_compact(c: Column | str) -> Column:
    """norm() with every space removed: the key used to spot branch names inside other text."""
    return F.regexp_replace(norm(c), " ", "")


def digits(c: Column | str) -> Column:
    """Only the digits of a text; null as ''."""
    return F.regexp_replace(F.coalesce(_col(c), F.lit("")), r"[^0-9]", "")


def nullif_empty(c: Column | str) -> Column:
    """'' becomes null; other values stay."""
    c = _col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def first_word_key(c: Column | str) -> Column:
    """First word of norm(text): the district-manager key."""
    return F.split(norm(c), " ").getItem(0)


def to_username(c: Column | str) -> Column:
    """Runs of non-alphanumerics in norm(text) become '.', with dots trimmed at both ends."""
    dotted = F.regexp_replace(norm(c), r"[^a-z0-9]+", ".")
    return F.regexp_replace(dotted, r"^\.+|\.+$", "")


def ilike_any(columns: list[str], pattern: str) -> Column:
    """Case-insensitive LIKE of '%pattern%' over several columns; nulls never match.

    The wildcards % and _ inside the pattern stay active, as users expect of a search box.
    """
    like = f"%{pattern}%"
    cond = F.lit(False)
    for name in columns:
        cond = cond | F.coalesce(F.col(name).ilike(like), F.lit(False))
    return cond
